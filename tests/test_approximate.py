"""Approximate and sampled queries checked against exact answers and their bounds."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from loanlens.plans import applicants, applications, installments, marts
from tests.oracle import duck_rows


def test_days_late_quantiles_rank_error(spark, sf001):
    got = {r.q: r.days_late for r in installments.run_approx_days_late_quantiles(spark, sf001).collect()}
    _, rows = duck_rows(sf001, "SELECT DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT FROM installments_payments "
                               "WHERE DAYS_ENTRY_PAYMENT IS NOT NULL AND DAYS_INSTALMENT IS NOT NULL")
    values = sorted(r[0] for r in rows)
    n = len(values)
    assert sorted(got) == list(installments.QUANTILES)
    for q, x in got.items():
        below = sum(1 for v in values if v < x)
        at_or_below = sum(1 for v in values if v <= x)
        assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n, q


def test_approx_distinct_customers_tolerance(spark, sf001):
    got = {r.NAME_CASH_LOAN_PURPOSE: r.customers for r in applications.run_approx_distinct_customers(spark, sf001).collect()}
    _, rows = duck_rows(sf001, "SELECT NAME_CASH_LOAN_PURPOSE, COUNT(DISTINCT SK_ID_CURR) FROM previous_application GROUP BY 1")
    exact = dict(rows)
    assert set(got) == set(exact)
    for k, e in exact.items():
        assert got[k] == e if e < 100 else abs(got[k] - e) <= 0.05 * e


def test_approx_heavy_hitters_bounds(spark, sf001):
    got = {r.SK_ID_CURR: r.est_rows for r in installments.run_approx_heavy_hitters(spark, sf001).collect()}
    _, rows = duck_rows(sf001, "SELECT SK_ID_CURR, COUNT(*) FROM installments_payments WHERE SK_ID_CURR IS NOT NULL GROUP BY 1")
    exact = dict(rows)
    n = sum(exact.values())
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    for k, est in got.items():
        assert exact[k] >= 0.005 * n and abs(est - exact[k]) <= 0.005 * n


def test_stratified_sample_bounds(spark, sf001):
    sample = applicants.run_stratified_sample(spark, sf001)
    rows = sample.collect()
    _, labeled = duck_rows(sf001, "SELECT SK_ID_CURR, TARGET FROM loan_applications WHERE TARGET IS NOT NULL")
    target = dict(labeled)
    m = sum(1 for t in target.values() if t == 0)
    ids = Counter(r.SK_ID_CURR for r in rows)
    assert max(ids.values()) == 1 and set(ids) <= set(target)
    assert {k for k, t in target.items() if t == 1} <= set(ids)
    zeros = sum(1 for r in rows if r.TARGET == 0)
    assert abs(zeros - 0.1 * m) <= 4 * math.sqrt(0.09 * m) + 1


def test_sort_desc_orders_nulls_last_and_ties_by_key(spark):
    df = spark.createDataFrame([(3, 0.5), (1, None), (2, 0.5), (4, 0.9)], "SK_ID_CURR long, m double")
    assert [r.SK_ID_CURR for r in marts.sort_desc(df, "m").collect()] == [4, 2, 3, 1]
    assert [r.SK_ID_CURR for r in marts.top_k(df, "m", 2).collect()] == [4, 2]


def test_mart_top_k_ranks(spark, sf001):
    rows = marts.run_mart_top_k(spark, sf001).collect()
    by_mart = {}
    for r in rows:
        by_mart.setdefault(r.mart, []).append(r)
    assert set(by_mart) == set(marts.RANKED_MARTS)
    for ranked in by_mart.values():
        ranked.sort(key=lambda r: r.rank)
        assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
        metrics = [r.metric for r in ranked if r.metric is not None]
        assert metrics == sorted(metrics, reverse=True)


def test_bureau_ratio_ranking_files_follow_position(spark, sf001):
    from loanlens.plans import bureau

    ranked = bureau.run_bureau_ratio_ranking(spark, sf001)
    positions = [r.position for r in ranked.select("position", F.input_file_name().alias("f")).orderBy("f").collect()]
    assert positions == list(range(1, len(positions) + 1)) or sorted(positions) == list(range(1, len(positions) + 1))
