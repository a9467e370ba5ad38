"""Token counts and stored ids, held against the tokenizers library."""

from __future__ import annotations

import gc
import random
import sys
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from dealscope.llm.encoding import IdEncoder
from dealscope.llm.id_store import pack_block, store_and_read_back, unpack_block, write_id_store
from dealscope.llm.packing import pack_documents
from dealscope.llm.token_counts import count_tokens

PIECES = ["a", "the", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "'s", "<|endoftext|>", "é,", "中文", "😀.", "12,", "!!!", "aaaa", "\x00", "\r", "\n\n", "b."]


def odd_texts():
    rng = random.Random(5)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12))) for _ in range(2000)]
    return [None, "", "word " * 5000, "a" * 30000, *texts]


def test_token_counts_equal_the_library(documents, vocabulary):
    texts = odd_texts()
    library = Tokenizer.from_file(vocabulary)
    found = {r.doc_id: r for r in count_tokens(documents(texts), vocabulary).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (n, len((text or "").encode()), n > 1024)


def test_stored_ids_come_back_in_document_order(documents, vocabulary):
    texts = odd_texts()
    library = Tokenizer.from_file(vocabulary)
    start = 0
    for i, row in enumerate(store_and_read_back(documents(texts), vocabulary).orderBy("doc_id").collect()):
        ids = np.array([*library.encode(texts[i] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert tuple(row) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_tables_give_empty_results(documents, vocabulary):
    assert count_tokens(documents([]), vocabulary).count() == 0
    assert store_and_read_back(documents([]), vocabulary).count() == 0


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 2**32, 1001, dtype=np.uint32)
    for kind in ("byte", "bit"):
        assert (unpack_block(pack_block(ids, kind), len(ids), kind) == ids).all()


def test_workers_give_up_their_encoder_after_the_job(spark, documents, vocabulary, tmp_path):
    write_id_store(documents(["some made up words"] * 40).repartition(8), vocabulary, str(tmp_path / "ids"))
    pack_documents(documents(["some made up words"] * 40).repartition(8), vocabulary, str(tmp_path / "packed"))

    def encoders(batches):
        for _ in batches:
            pass
        yield pd.DataFrame({"n": [sum(type(x).__name__ == "IdEncoder" for x in gc.get_objects())]})

    assert {row.n for row in spark.range(0, 64, 1, 8).mapInPandas(encoders, "n long").collect()} == {0}


def test_new_words_are_encoded_together(vocabulary):
    # Made-up words, each met once, with marks, digits and line ends between them.
    rng = random.Random(7)
    words = ["".join(rng.choices("abdeilnorstuéß", k=9)) + rng.choice(["", "", ",", ".", "7", "'s", ".)"]) for _ in range(20_000)]
    texts = [rng.choice([" ", "\n"]).join(words[at : at + 100]) for at in range(0, len(words), 100)]
    encoder, calls = IdEncoder(vocabulary), 0

    def count(_frame, event, _arg):
        nonlocal calls
        calls += event in ("call", "c_call")

    sys.setprofile(count)
    try:
        found = [ids for part in encoder.encode(pa.array(texts)) for ids in part]
    finally:
        sys.setprofile(None)
    library = Tokenizer.from_file(vocabulary)
    assert found == [np.array(library.encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]
    assert calls < len(words) / 4


def test_texts_are_encoded_alike_when_their_words_are_known(vocabulary):
    texts, library, encoder = [t or "" for t in odd_texts()], Tokenizer.from_file(vocabulary), IdEncoder(vocabulary)
    wanted = [np.array(library.encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]
    for _ in range(2):
        assert [ids for part in encoder.encode(pa.array(texts)) for ids in part] == wanted
    assert list(encoder.encode(pa.array([], pa.string()))) == []
    assert [ids for part in encoder.encode(pa.array(["", ""])) for ids in part] == [b"", b""]
