"""Mined phrases, held against counts of all phrases in a dictionary."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from dealscope.llm.phrases import Words, mine_phrases, read_phrases

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, phrase string"


def brute_force(rows, min_count, top):
    counts, out = defaultdict(Counter), []
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = [p for p, c in f.items() if len(p) > 1 and c >= min_count]
        found = []
        for p in candidates:
            inside = any(
                len(q) > len(p) and f[q] >= f[p] and any(q[i : i + len(p)] == p for i in range(len(q))) for q in candidates
            )
            if not inside:
                score, k = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def odd_rows():
    rng = random.Random(3)
    vocabulary = ["New", "york", "é", "of", "the", "a", "Ünder", "x\x85y", "b", "c"]
    texts = [None, "", " , ", "New\tYork  city!", "one"]
    for _ in range(150):
        texts.append("".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", " new york city "]) for _ in range(40)))
    return [(i, t, rng.choice(["en", "de", None]), None, None, "extra") for i, t in enumerate(texts)]


def test_phrases_match_brute_force(spark):
    rows = odd_rows()
    found = mine_phrases(spark.createDataFrame(rows, DOCUMENT), min_count=12, top=40).collect()
    assert sorted(tuple(r)[:8] for r in found) == brute_force(rows, 12, 40)


def test_phrases_with_equal_fingerprints_are_counted_apart(monkeypatch):
    whole = Words.runs
    monkeypatch.setattr(Words, "runs", lambda self, n: (whole(self, n)[0] % np.uint64(61), whole(self, n)[1]))
    texts = [t or "" for _, t, *_ in odd_rows()]
    batch = pa.RecordBatch.from_pydict({"text": [t.encode() for t in texts], "doc_id": list(range(len(texts))), "lang": ["en"] * len(texts)})
    counted, expected = Counter(), Counter()
    for part in read_phrases([], 3)(iter([batch])):
        for row in part.to_pylist():
            counted[row["phrase"]] += row["n"] if row["n_words"] else 0
    for text in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            expected.update(" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    assert +counted == expected


def test_tables_without_frequent_phrases_give_no_row(spark):
    assert mine_phrases(spark.createDataFrame([(1, "too few words", "en", None, None, "")], DOCUMENT)).count() == 0
    assert mine_phrases(spark.createDataFrame([], DOCUMENT)).count() == 0


def test_words_whose_hashes_collide_are_told_apart():
    words = Words([b"one two one three", b"two"], ["en", "en"])
    words.hashes = np.zeros_like(words.hashes)
    same = words.same_words()
    assert same[0] == same[2] and len({same[0], same[1], same[3]}) == 3
