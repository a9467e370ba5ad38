"""Packed sequences: every id once, no gaps, and as full as can be."""

from __future__ import annotations

import itertools
import random

import numpy as np
from tokenizers import Tokenizer

from dealscope.llm import packing
from dealscope.llm.packing import Piece, fullest, pack_documents, packed


def test_fullest_choice_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        capacity, lengths = rng.randint(1, 40), [rng.randint(1, 30) for _ in range(rng.randint(0, 7))]
        counts = {n: lengths.count(n) for n in lengths}
        chosen = fullest(counts, sum(1 << n for n in counts), capacity)
        used = {}
        for length, many in chosen:
            used[length] = used.get(length, 0) + many
        assert all(many <= counts[length] for length, many in used.items())
        sums = {sum(c) for k in range(len(lengths) + 1) for c in itertools.combinations(lengths, k)}
        assert sum(n * many for n, many in used.items()) == max(s for s in sums if s <= capacity)


def test_every_id_lies_in_one_piece_and_sequences_are_full(documents, vocabulary, tmp_path):
    rng = random.Random(2)
    texts = [None, "", *[" ".join(rng.choice(["word", "é", "12", "\n\n"]) for _ in range(rng.choice([0, 1, 30, 60, 900]))) for _ in range(400)]]
    rows = pack_documents(documents(texts).repartition(3), vocabulary, str(tmp_path / "packed"), capacity=128).collect()
    library, pieces, sequences = Tokenizer.from_file(vocabulary), {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, r.doc_tokens, r.ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4").tobytes()
        found = sorted(pieces[i])
        assert b"".join(p for *_, p in found) == ids and all(n == len(ids) // 4 for _, n, _ in found)
        assert [s for s, *_ in found] == list(itertools.accumulate((len(p) // 4 for *_, p in found[:-1]), initial=0))
    short = 0
    for found in sequences.values():
        found.sort()
        sizes = [n for _, n in found]
        assert [at for at, _ in found] == list(itertools.accumulate(sizes[:-1], initial=0))
        assert sum(sizes) <= 128 and sum(sizes).bit_count() == 1
        short += sum(sizes) < 128
    assert short <= 3 * 7


def test_sequences_are_filled_while_pieces_still_arrive(monkeypatch):
    monkeypatch.setattr(packing, "WAITING_PIECES", 40)
    rng = random.Random(3)
    sizes = [rng.choice([1, 3, rng.randint(1, 200)]) for _ in range(2000)]
    found = [[len(p.ids) // 4 for p in pieces] for pieces in packed((Piece(i, 0, bytes(4 * n), n) for i, n in enumerate(sizes)), 64)]
    assert sum(map(sum, found)) == sum(sizes) and sum(sum(f) < 64 for f in found) <= 6


def test_an_empty_table_gives_no_piece(documents, vocabulary, tmp_path):
    assert pack_documents(documents([]), vocabulary, str(tmp_path / "packed")).count() == 0
