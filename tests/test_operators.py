"""Distributed operators against brute-force answers on small rows built here."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanlens.operators.ranking import with_min_rank, with_position
from loanlens.operators.sketches import approx_distinct, heavy_hitters
from loanlens.operators.temporal import DAY_US, followed_within, trailing_sums
from loanlens.operators.versions import latest_per_key


def _events(seed: int, hot_share: float = 0.4):
    rng = random.Random(seed)
    rows = []
    for _ in range(600):
        key = 1 if rng.random() < hot_share else rng.randint(2, 12)
        t = rng.randint(0, 200) * DAY_US // 3 + rng.choice([0, 0, 1, 7])
        rows.append((key, t, rng.randint(0, 1)))
    rows += [(2, 0, 1), (2, 0, 1), (3, 90 * DAY_US, 0), (3, 0, 1)]  # ties and an exact window edge
    return rows


def test_trailing_sums_match_brute_force(spark):
    rows = _events(1)
    points = spark.createDataFrame(rows, "k long, t long, late long").groupBy("k", "t").agg(
        F.count(F.lit(1)).alias("n"), F.sum("late").alias("late")
    )
    window = 90 * DAY_US
    got = {(r.k, r.t): (r.n, r.late) for r in trailing_sums(points, "k", "t", ["n", "late"], window, DAY_US).collect()}
    want = {}
    for k, t in {(k, t) for k, t, _ in rows}:
        inside = [x for x in rows if x[0] == k and t - window < x[1] <= t]
        want[(k, t)] = (len(inside), sum(x[2] for x in inside))
    assert got == want


def test_followed_within_matches_brute_force(spark):
    rng = random.Random(2)
    rows = [(rng.choice([1, 1, 1, 2, 3]), rng.randint(0, 400) * DAY_US // 4, rng.random() < 0.4) for _ in range(300)]
    rows += [(4, 0, True), (4, 30 * DAY_US, False), (5, 0, True), (5, 30 * DAY_US + 1, False), (6, None, True)]
    df = spark.createDataFrame([(i, k, t, s) for i, (k, t, s) in enumerate(rows)], "id long, k long, t long, s boolean")
    got = {r.id: r.followed for r in followed_within(df, "k", "t", F.col("s"), 30 * DAY_US).collect()}
    for i, (k, t, s) in enumerate(rows):
        if not s:
            continue
        expect = t is not None and any(
            j != i and kk == k and tt is not None and t < tt <= t + 30 * DAY_US for j, (kk, tt, _) in enumerate(rows)
        )
        assert got[i] == expect, (i, k, t)
    assert len(got) == sum(1 for r in rows if r[2])


def test_with_position_is_a_gap_free_total_order(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, 0.0, 1.5, rng.random()])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v double").repartition(7)
    out = with_position(df, [F.desc_nulls_last("v"), F.asc("id")]).collect()
    ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    assert [(r.position, r.id) for r in sorted(out, key=lambda r: r.position)] == [(i + 1, r[0]) for i, r in enumerate(ordered)]


def test_min_rank_shares_lowest_position(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 7.0), (4, 1.0)], "id long, v double")
    ranked = with_min_rank(with_position(df, [F.asc("v"), F.asc("id")], "p"), "v", "p", "r")
    assert {r.id: r.r for r in ranked.collect()} == {4: 1, 1: 2, 2: 2, 3: 4}


def test_heavy_hitters_bounds(spark):
    rng = random.Random(4)
    values = [7] * 3000 + [8] * 400 + [9] * 90 + [rng.randint(100, 5000) for _ in range(6000)] + [None] * 50
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "k long").repartition(5)
    found = {r.item: r.est_rows for r in heavy_hitters(df, "k", 0.01, capacity=250).collect()}
    exact = Counter(v for v in values if v is not None)
    n = sum(exact.values())
    slack = n / 251
    for item, count in exact.items():
        if count >= 0.01 * n:
            assert item in found
    for item, est in found.items():
        assert exact[item] >= 0.005 * n
        assert abs(est - exact[item]) <= slack


def test_heavy_hitters_rejects_too_small_capacity(spark):
    df = spark.createDataFrame([(1,)], "k long")
    with pytest.raises(ValueError):
        heavy_hitters(df, "k", 0.01, capacity=50)


def test_approx_distinct_exact_when_small(spark):
    df = spark.createDataFrame([(g, i % (g * 30 + 1)) for g in range(4) for i in range(400)], "g long, v long")
    got = {r.g: r.e for r in df.groupBy("g").agg(approx_distinct("v").alias("e")).collect()}
    assert got == {0: 1, 1: 31, 2: 61, 3: 91}


def test_latest_per_key_keeps_greatest_version(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 1, "x"), (2, 1, "x")], "k long, v long, s string")
    assert sorted(tuple(r) for r in latest_per_key(df, "k", "v").collect()) == [(1, 3, "c"), (2, 1, "x")]


def test_ranking_auc_matches_pairwise_count(spark):
    from loanlens.operators.ranking import ranking_auc

    rng = random.Random(6)
    rows = [
        (rng.choice(["a", "b", None]), rng.choice([None, 300.0, 512.25, 512.75, 850.0, round(rng.uniform(300, 850), 2)]),
         rng.choice([0, 0, 0, 1, None]))
        for _ in range(600)
    ]
    df = spark.createDataFrame(rows, "g string, s double, y int")
    got = {r.g: (r.labeled, r.positives, r.auc) for r in ranking_auc(df, F.col("s"), F.col("y"), ["g"]).collect()}
    for group in ["a", "b", None]:
        labeled = [(s, y) for g, s, y in rows if g == group and s is not None and y is not None]
        pos = [s for s, y in labeled if y == 1]
        neg = [s for s, y in labeled if y == 0]
        wins = sum(1.0 if p < n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert got[group][:2] == (len(labeled), len(pos))
        assert abs(got[group][2] - wins / (len(pos) * len(neg))) < 1e-12
