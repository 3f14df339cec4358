"""The tree of shared beginnings against a direct count over all pairs of beginnings."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from loanlens.llm import conversation_trie
from loanlens.llm.conversation_trie import prefix_tree, slots


def brute(turns, extra=()):
    talks = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple((r, t) for *_, r, t in sorted(rows)) for c, rows in talks.items()} | {c: () for c in extra if c not in talks}
    members = defaultdict(list)
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(conv)
    out = []
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        childless = [other for other in below if not any(len(x) == len(other) + 1 and x[:-1] == other for x in below)]
        ends = sorted(c for c in convs if talks[c] == node)
        out.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(x) == len(node) + 1 for x in below), len(childless),
            sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def chats():
    """Made-up chat turns: shared openings, copies, one very long chat, and odd rows."""
    rng = random.Random(8)
    rows = []
    for conv in range(-3, 120):
        for turn in range(rng.choice([1, 2, 3, 4, 6])):
            rows.append((conv, turn, "user" if turn % 2 == 0 else "assistant", rng.choice(["hello", "größe", ""]) if conv % 7 else "hello"))
    rows += [(200, t, "user", "again") for t in range(150)]
    return rows + [(300, None, "user", "first"), (300, 0, None, None), (301, None, "user", "first"), (None, 0, "user", "hello"), (302, 5, "us", "erhi"), (303, 5, "user", "hi")]


@pytest.mark.parametrize(("shard", "piece"), [(300_000, 50_000), (20, 3)])
def test_tree_matches_direct_count(spark, monkeypatch, shard, piece):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard)
    monkeypatch.setattr(conversation_trie, "IDS_A_PIECE", piece)
    turns = spark.createDataFrame([(*r, "x") for r in chats()], "conv_id long, turn int, role string, text string, node string").repartition(5)
    more = spark.createDataFrame([(5,), (400,), (401,), (None,)], "conv_id long")
    got = prefix_tree(turns, more)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute(chats(), [5, 400, 401])


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_tree(turns).count() == 0
    only = prefix_tree(turns, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only] == [(7, 0, None, 1, 0, 1, 0)]


def test_slots_are_dense_and_unique():
    rng = np.random.default_rng(4)
    keys = rng.integers(0, 2**63, (5000, 2), dtype=np.uint64)
    keys[:2000, 0] = 5
    rows = rng.integers(0, 5000, 20_000)
    found, count = slots(keys[rows])
    assert count == len(np.unique(rows))
    assert sorted({(int(r), int(s)) for r, s in zip(rows, found)}, key=lambda x: x[1]) == [(int(rows[found == s][0]), s) for s in range(count)]
