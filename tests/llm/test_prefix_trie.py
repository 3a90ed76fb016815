"""The prefix trie of conversations against a dictionary of all prefixes."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest

from fraudscope.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, marks string, depth int"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members, ends = {}, {}
    for conv, said in conversations.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
        ends.setdefault(tuple(said), []).append(conv)
    kids: dict = {}
    for node in members:
        if node:
            kids.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = kids.get(node, [])
        leaves[node] = sum(leaves[k] for k in below) or 1
        saved[node] = sum(saved[k] for k in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    return Counter(
        (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(kids.get(node, [])), leaves[node],
         saved[node], sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest())
        for node, convs in members.items())


@pytest.mark.parametrize("shard", [1, 3, 1000])
def test_trie_equals_all_prefixes(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "ID_RANGE", 10)
    rng = random.Random(shard)
    # Made-up turns: few different ones, so that many conversations share long openings.
    said = {conv: [(rng.choice(["user", ""]), rng.choice(["Hello", "", "Grüße", "ok"])) for _ in range(rng.randrange(1, 6))]
            for conv in range(-5, 150)}
    said |= {conv: [("user", "Hello"), ("", "ok")] for conv in range(200, 260)}
    said[300] = [("user", "long")] * 400
    rows = [(conv, turn, role or None, text or None, "x", 1) for conv, turns in said.items()
            for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    got = prefix_trie.prefix_trie(prefix_trie.sequences(spark.createDataFrame(rows, TURNS)), shard, merge=2)
    assert Counter(map(tuple, got.collect())) == expected(said)


def test_null_turns_come_first_and_repeated_rows_are_turns(spark):
    rows = [(1, 0, "user", "b", None, None), (1, None, "user", "a", None, None), (1, 0, "user", "b", None, None),
            (None, 0, "user", "c", None, None)]
    got = prefix_trie.prefix_trie(prefix_trie.sequences(spark.createDataFrame(rows, TURNS)))
    assert Counter(map(tuple, got.collect())) == expected({1: [("user", "a"), ("user", "b"), ("user", "b")]})


def test_conversations_without_turns_end_at_the_root(spark):
    got = prefix_trie.prefix_trie(spark.createDataFrame([(4, []), (2, [])], "conv_id long, marks array<string>"))
    assert Counter(map(tuple, got.collect())) == expected({2: [], 4: []})


def test_empty_table_gives_no_rows(spark):
    assert prefix_trie.prefix_trie(prefix_trie.sequences(spark.createDataFrame([], TURNS))).count() == 0
