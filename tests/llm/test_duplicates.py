"""Repeated text, near copies and benchmark items, held against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from dealscope.llm.decontamination import ContainmentIndex, drop_leaks, find_leaks
from dealscope.llm.near_duplicates import drop_near_duplicates, near_duplicates


def brute_force_repeats(texts):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for s in range(len(raw) - 99):
            window = raw[s : s + 100]
            if window in seen:
                gone[s : s + 100] = b"\1" * 100
            seen.add(window)
        runs = sum(1 for j, g in enumerate(gone) if g and not (j and gone[j - 1]))
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out[i] = (len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def brute_force_groups(texts, size):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))}


def test_near_copies_match_brute_force(documents):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    texts = [None, "", "two words", "Two  WORDS", "   "]
    for _ in range(12):
        base = [word() for _ in range(80)]
        for _ in range(rng.randint(1, 9)):
            copy = base.copy()
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(80)] = word()
            texts.append(" ".join(copy))
    found = near_duplicates(documents(texts), shingle_words=4).collect()
    expected = brute_force_groups(texts, 4)
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected
    kept = drop_near_duplicates(documents(texts), shingle_words=4)
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, (_, _, k) in expected.items() if k]


def test_families_on_one_template_match_brute_force(documents):
    # Made-up forms: all share a long template, each family has a passage of its own.
    rng = random.Random(5)
    prose = lambda n: ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]
    template, texts = prose(180), []
    for _ in range(60):
        family = template + prose(23)
        for _ in range(3):
            copy = family.copy()
            for _ in range(2):
                copy[rng.randrange(len(copy))] = prose(1)[0]
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    found = near_duplicates(documents(texts), shingle_words=4).collect()
    expected = brute_force_groups(texts, 4)
    assert 50 <= sum(kept for _, _, kept in expected.values()) <= 70
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected


def test_benchmark_items_are_found_inside_long_documents(spark, documents):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(n))
    items = [prose(n) for n in (5, 12, 40, 90, 300)]
    texts = [f"{prose(rng.randint(0, 3000))} {item} {prose(50)}" for item in items]
    half = items[3].split()[:45]
    texts += [None, "", prose(500), " ".join(half)]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "too short")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in find_leaks(documents(texts), benchmark).collect())
    assert found == [(i, i) for i in range(len(items))]
    assert sorted(r.doc_id for r in drop_leaks(documents(texts), benchmark).collect()) == [5, 6, 7, 8]
    assert find_leaks(documents(texts), benchmark.limit(0)).count() == 0


def test_benchmark_items_of_few_words_are_always_found():
    rng = random.Random(7)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    for _ in range(20):
        items = [prose(rng.randint(5, 24)) for _ in range(40)]
        index = ContainmentIndex([*enumerate(items), (99, items[0])])
        found = index.search([f"{prose(300)} {item} {prose(300)}" for item in items] + ["", prose(600)], 0.8)
        assert [[leak["item_id"] for leak in leaks] for leaks in found] == [[0, 99], *([i] for i in range(1, 40)), [], []]


def test_leaks_match_brute_force(spark, documents):
    rng = random.Random(8)
    words = lambda n: [rng.choice("abcdefghijklmnopqrstuvwxyz") * 3 for _ in range(n)]
    items = [words(rng.choice([4, 5, 6, 9, 30, 70])) for _ in range(60)]
    texts = []
    for _ in range(150):
        text = words(rng.randint(0, 400))
        for item in rng.choices(items, k=2):
            text += item[: rng.choice([len(item), len(item) - 1, len(item) // 2])] + words(20)
        texts.append(text)
    shingles = lambda t: {tuple(t[i : i + 5]) for i in range(len(t) - 4)}
    expected = []
    for i, text in enumerate(texts):
        held = shingles(text)
        for j, item in enumerate(items):
            wanted = shingles(item)
            if wanted and 5 * len(wanted & held) >= 4 * len(wanted):
                expected.append((i, j, round(len(wanted & held) / len(wanted), 9)))
    benchmark = spark.createDataFrame([(j, " ".join(item)) for j, item in enumerate(items)], "item_id long, text string")
    found = find_leaks(documents([" ".join(t) for t in texts]), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, round(r.containment, 9)) for r in found) == expected
