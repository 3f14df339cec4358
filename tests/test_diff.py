"""Run-to-run comparison of the bureau debt mart on rows built here."""

from __future__ import annotations

from loanlens.plans.bureau import mart_run_diff

SCHEMA = "SK_ID_CURR bigint, total_credit double, total_debt double, bureau_debt_ratio double"


def test_added_removed_changed_and_equal_nulls(spark):
    run_a = spark.createDataFrame(
        [(1, 100.0, 10.0, 0.1), (2, 50.0, None, None), (3, 0.0, 5.0, None), (4, 10.0, 1.0, 0.1)], SCHEMA
    )
    run_b = spark.createDataFrame(
        [(1, 100.0, 10.0, 0.1), (2, 50.0, None, None), (3, 10.0, 5.0, 0.5), (5, 1.0, 1.0, 1.0), (4, 10.0 + 1e-13, 1.0, 0.1)],
        SCHEMA,
    )
    got = {r.SK_ID_CURR: (r.change, r.old_ratio, r.new_ratio) for r in mart_run_diff(run_a, run_b).collect()}
    assert got == {3: ("changed", None, 0.5), 5: ("added", None, 1.0)}
    large_a, large_b = (spark.createDataFrame([(7, 3e9, debt, debt / 3e9)], SCHEMA) for debt in (2e9, 2e9 + 1.5))
    assert [r.change for r in mart_run_diff(large_a, large_b).collect()] == ["changed"]
    removed = mart_run_diff(run_b, run_a).collect()
    assert {r.SK_ID_CURR: r.change for r in removed} == {3: "changed", 5: "removed"}
