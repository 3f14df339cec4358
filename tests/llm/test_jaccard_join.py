"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from loanlens.llm import jaccard_join
from loanlens.llm.components import components
from loanlens.llm.jaccard_join import near_duplicates, without_near_copies


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute(rows):
    sets = [shingle_set(t) for _, t in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                parent[root(i)] = root(j)
    low = {}
    for i, (doc_id, _) in enumerate(rows):
        low.setdefault(root(i), []).append(doc_id)
    return sorted(((d, len(s), min((x for x in low[root(i)] if x is not None), default=None)) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=str)


def documents(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = rng.choices(vocabulary, k=40)
    rows = []
    for family in range(12):
        base = rng.choices(vocabulary, k=rng.choice([3, 6, 20, 60, 200]))
        if family % 2:
            base[2:2] = passage
        for _ in range(rng.choice([1, 4, 25])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, len(base) // 30, len(base) // 15])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            if rng.random() < 0.2:
                copy = [w.upper() for w in copy]
            if rng.random() < 0.3:
                base = copy
            rows.append((len(rows), rng.choice([" ", "\n", "  "]).join(copy)))
    rng.shuffle(rows)
    return [*rows, (900, None), (901, " \t"), (902, ""), (903, "One two"), (904, "one TWO"), (905, "é x y z é x y z"), (3, rows[3][1]), (rows[5][0], "a b c d e f"), (None, "one two"), (None, "none like it")]


@pytest.fixture()
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_components_match_all_pairs(spark, small_batches):
    for seed in (1, 2):
        rows = documents(seed)
        docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, node int").repartition(5)
        got = sorted((tuple(r) for r in near_duplicates(docs).collect()), key=str)
        assert got == brute(rows)
        kept = without_near_copies(docs)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == {c for _, _, c in got}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    # Texts made up for the test: four groups of near copies, told apart by their first letter.
    def copies(letter, ids):
        return [(i, " ".join([*(f"{letter}{k}" for k in range(60)), f"end{n}"])) for n, i in enumerate(ids)]

    rows = copies("a", [None, None, None]) + copies("b", [5, 5, 9]) + copies("c", [None, 7, 8]) + copies("d", [None]) + [(None, ""), (None, None)]
    kept = without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.text or "-")[0], r.doc_id) for r in kept if r.text) == [("a", None), ("b", 5), ("c", 7), ("d", None)]
    assert len(kept) == 6


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 200).selectExpr("id AS x", "id - 1 AS y").union(spark.createDataFrame([(500, 501), (501, 500), (7, 7)], "x long, y long"))
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 200)}, 501: 500}


def test_bitmaps_never_rule_out_a_link():
    """Bitmaps of different lengths differ in no more bits than the sets in shingles."""
    rng = np.random.default_rng(9)
    for size in (1, 200, 255, 257, 3000, 5000):
        one = rng.integers(0, 2**63, size, dtype=np.uint64)
        other = np.concatenate([one[: int(size * 0.9)], rng.integers(0, 2**63, size // 5, dtype=np.uint64)])
        lengths = [jaccard_join.bitmap_bits(len(s)) for s in (one, other)]
        bits = [np.packbits(np.bincount((s >> np.uint64(20)).astype(np.int64) % n, minlength=n) & 1).tobytes() for s, n in zip((one, other), lengths)]
        left, right = (jaccard_join._folded([b], min(lengths) // 8) for b in bits)
        apart = int(np.bitwise_count(left ^ right).sum())
        assert len(np.setxor1d(one, other)) * 0.6 <= apart <= len(np.setxor1d(one, other))
