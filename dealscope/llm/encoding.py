"""Token ids of many texts at once, with the tokenizers library.

Texts are cut into units that a byte-level BPE tokenizer encodes independently: a word with
the single space or newline before it. Arrow does the cutting and finds the distinct units
of a batch; only units that a worker has not met before reach the library. Units and their
ids stay in arrays throughout, as a corpus has too many new words to handle them one by one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, Split

from dealscope.llm.pretokens import END_OF_TEXT

MAX_CACHED_WORDS = 300_000
# Text that is cut at a time, in bytes; a longer text stands alone.
BYTES_AT_A_TIME = 4_000_000
# Units that the library gets as one text, and texts that it gets at a time.
UNITS_IN_A_TEXT = 200
TEXTS_AT_A_TIME = 50
# Longer runs of white space, which the tokenizer cuts in its own way, other white space, and special strings.
_ODD = (
    r"[ \n]{3}|^[ \n]{2}|[ \n]{2}$"
    r"|[\t\v\f\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
    f"|{re.escape(END_OF_TEXT)}"
)
# Letters under every version of Unicode, so that Arrow and the tokenizer agree on them.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]"
_MARKS = (",", ".")
_NO_TEXT = pa.scalar("", pa.large_string())
_NO_IDS = pa.scalar(b"", pa.large_binary())


class IdEncoder:
    """Encodes texts, remembering the ids of each unit it has met.

    A unit stands for itself with a space before it, unless it starts with a newline. A text's
    first word becomes such a unit by a newline before the text, whose id is dropped again.
    Texts with longer runs of white space, other white space or special strings are encoded whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        # The same vocabulary for words of letters alone, which are cut at their spaces only.
        self.of_letters = Tokenizer(self.tokenizer.model)
        self.of_letters.pre_tokenizer = Sequence([ByteLevel(add_prefix_space=False, use_regex=False), Split("Ġ", "merged_with_next")])
        # Tokens that begin with a space or a newline, as byte-level vocabularies write them.
        self.begins = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.begins[[i for token, i in self.tokenizer.get_vocab().items() if token[0] in "ĠĊ"]] = True
        self.marks = dict(zip(_MARKS, self._each(_MARKS)))
        # Units without a word are known from the start: among others, nothing would tell them apart.
        self.known = pa.array(["", "\n"], pa.large_string())
        self.known_ids = pa.array(list(self._each([" ", "\n"])), pa.large_binary())

    def _each(self, texts: Iterable[str]) -> Iterator[bytes]:
        texts = list(texts)
        for at in range(0, len(texts), 2_000):
            for encoding in self.tokenizer.encode_batch_fast(texts[at : at + 2_000], add_special_tokens=False):
                yield np.array(encoding.ids, dtype="<u4").tobytes()

    def _joined(self, tokenizer: Tokenizer, units: pa.Array) -> pa.Array:
        """Ids of units, encoded many at a time: white space only ever begins a unit, so the
        tokens that begin with it tell the units apart."""
        before = pc.if_else(pc.starts_with(units, "\n"), _NO_TEXT, pa.scalar(" ", units.type))
        _, offsets, data = pc.binary_join_element_wise(before, units, _NO_TEXT).buffers()
        edges = np.frombuffer(offsets, dtype=np.int64, count=len(units) + 1)
        edges = [*edges[:-1:UNITS_IN_A_TEXT].tolist(), int(edges[-1])]
        texts = [str(memoryview(data)[a:b], "utf-8") for a, b in zip(edges, edges[1:])]
        found = [np.empty(0, dtype="<u4")]
        for at in range(0, len(texts), TEXTS_AT_A_TIME):
            encodings = tokenizer.encode_batch_fast(texts[at : at + TEXTS_AT_A_TIME], add_special_tokens=False)
            found += [np.array(e.ids, dtype="<u4") for e in encodings]
        ids = np.concatenate(found)
        starts = np.append(np.flatnonzero(self.begins[ids]), len(ids)).astype(np.int64) * 4
        if len(starts) != len(units) + 1:
            raise ValueError("the tokenizer does not start a token at each single space or newline")
        return pa.Array.from_buffers(pa.large_binary(), len(units), [None, pa.py_buffer(starts), pa.py_buffer(ids)])

    def _words(self, units: pa.Array) -> pa.Array:
        """Ids of distinct units, those of letters alone by the shorter way."""
        letters = pc.match_substring_regex(units, f"^{_LETTER}+$")
        others = pc.invert(letters)
        ids = [self._joined(self.of_letters, units.filter(letters)), self._joined(self.tokenizer, units.filter(others))]
        order = np.concatenate([np.flatnonzero(letters), np.flatnonzero(others)])
        return pa.concat_arrays(ids).take(pa.array(np.argsort(order)))

    def _new(self, units: pa.Array) -> pa.Array:
        """Ids of distinct new units. A comma or full stop after a letter is always encoded on its
        own, so such a unit is put together from its word and the mark."""
        marked = pc.match_substring_regex(units, f"{_LETTER}[,.]$")
        words = pc.if_else(marked, pc.utf8_slice_codeunits(units, 0, -1), units)
        n_known = len(self.known)
        coded = pa.concat_arrays([self.known, words]).dictionary_encode()
        ids = pa.concat_arrays([self.known_ids, self._words(coded.dictionary.slice(n_known))]).take(coded.indices.slice(n_known))
        mark = _NO_IDS
        for text, raw in self.marks.items():
            mark = pc.if_else(pc.and_(marked, pc.ends_with(units, text)), pa.scalar(raw, pa.large_binary()), mark)
        return pc.binary_join_element_wise(ids, mark, _NO_IDS)

    def _encode(self, texts: pa.Array) -> list[bytes]:
        odd = pc.match_substring_regex(texts, _ODD)
        plain = pc.if_else(odd, _NO_TEXT, pc.replace_substring(texts, "\n", " \n"))
        cut = pc.split_pattern(pc.binary_join_element_wise(pa.scalar("\n", texts.type), plain, _NO_TEXT), " ")
        # Known units come first, so each keeps its place among the distinct ones.
        n_known = len(self.known)
        coded = pa.concat_arrays([self.known, cut.flatten()]).dictionary_encode()
        ids = pa.concat_arrays([self.known_ids, self._new(coded.dictionary.slice(n_known))])
        if n_known < MAX_CACHED_WORDS:
            self.known, self.known_ids = coded.dictionary, ids
        pieces = ids.take(coded.indices.slice(n_known))
        _, offsets, data = pieces.buffers()
        edges = np.frombuffer(offsets, dtype=np.int64, count=len(pieces) + 1)[cut.offsets.to_numpy()].tolist()
        whole, view = self._each(texts.filter(odd).to_pylist()), memoryview(data)
        # The first four bytes of a text are the id of the newline before it.
        return [next(whole) if o else bytes(view[a + 4 : b]) for o, a, b in zip(odd.to_pylist(), edges, edges[1:])]

    def encode(self, texts: pa.Array) -> Iterator[list[bytes]]:
        """Ids of each text as little-endian unsigned 32-bit integers, a slice of texts at a time."""
        texts = texts.cast(pa.large_string())
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) if len(texts) else np.empty(0)
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + BYTES_AT_A_TIME, side="right")))
            yield self._encode(texts.slice(start, stop - start))
            start = stop
        # Workers outlive their tasks, and Arrow would keep the memory of the arrays.
        pa.default_memory_pool().release_unused()


class SharedEncoder:
    """Builds the encoder of a tokenizer file once in each Python worker, when first asked."""

    def __init__(self, path: str):
        self.path = path

    @cached_property
    def encoder(self) -> IdEncoder:
        return IdEncoder(self.path)


def shared_encoder(spark: SparkSession, path: str) -> Broadcast:
    """An encoder for the tasks of one job. A worker's tasks share it with all that it remembers,
    and Spark drops it from the worker with the first task of another job."""
    return spark.sparkContext.broadcast(SharedEncoder(path))
