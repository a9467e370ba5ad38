"""The conversation trie, held against a dictionary of all openings."""

from __future__ import annotations

import hashlib
import random

import pytest

from dealscope.llm import conversation_trie as tries
from dealscope.llm.conversation_trie import conversation_trie, conversations_of

TURNS = "conv_id long, turn int, role string, text string, path string"


def brute_force(rows):
    turns = {}
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            turns.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = {}, {}
    for conv_id, found in turns.items():
        found = tuple(t[2:] for t in sorted(found))
        ends.setdefault(found, []).append(conv_id)
        for depth in range(len(found) + 1):
            members.setdefault(found[:depth], []).append(conv_id)
    children = {node: [c for c in members if len(c) == len(node) + 1 and c[:-1] == node] for node in members}

    def below(node):
        leaves, saved = 0 if children[node] else 1, (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    out = []
    for node, found in members.items():
        ended = ",".join(map(str, sorted(ends.get(node, []))))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(found), len(node), parent, len(found), len(children[node]), *below(node), hashlib.sha256(ended.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("block", [5_000, 10])
def test_nodes_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(tries, "BLOCK_CONVERSATIONS", block)
    monkeypatch.setattr(tries, "IDS_AT_A_TIME", 7)
    rng = random.Random(block)
    rows = [(None, 0, "user", "no id", ""), (0, 0, None, None, "x"), (1, None, "user", "first", "x"), (1, 0, "user", "a b", "x")]
    # Made-up chats: few different turns, so that many openings are shared.
    for conv_id in range(2, 80):
        for turn in range(rng.choice([1, 2, 3, 8])):
            rows.append((conv_id, turn, "user", rng.choice(["hello", "hello", "hello", "one two", None]), "x"))
    rows += [(conv_id, turn, "user", "same", "x") for conv_id in range(-30, 0) for turn in (0, 0, 1)]
    found = conversation_trie(conversations_of(spark.createDataFrame(rows, TURNS))).collect()
    assert sorted(map(tuple, found), key=repr) == brute_force(rows)


def test_conversations_without_turns_are_members_of_the_root(spark):
    turnless = spark.createDataFrame([(5, []), (3, []), (9, [("user", "hi there")])], "conv_id long, turns array<struct<role: string, text: string>>")
    root, child = sorted(conversation_trie(turnless).collect(), key=lambda r: r.depth)
    assert root[:7] == (3, 0, None, 3, 1, 1, 0) and root.ends_sha256 == hashlib.sha256(b"3,5").hexdigest()
    assert child[:7] == (9, 1, 3, 1, 0, 1, 0)
    assert conversation_trie(turnless.limit(0)).count() == 0
