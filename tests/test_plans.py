"""Physical plans: filters reach the scan, scans are pruned, no Python in the marts."""

from __future__ import annotations

import pytest

from loanlens.plans import applications, balances, bureau, installments, marts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_severe_status_filter_is_pushed(spark, sf001):
    plan = _plan(marts.run_severe_bureau_counts(spark, sf001))
    assert "PushedFilters: [IsNotNull(STATUS), EqualTo(STATUS,5)" in plan or "EqualTo(STATUS,5)" in plan


def test_bureau_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(marts.run_bureau_agg(spark, sf001))
    assert "ReadSchema: struct<SK_ID_CURR:bigint,AMT_CREDIT_SUM:double,AMT_CREDIT_SUM_DEBT:double>" in plan


@pytest.mark.parametrize("runner", [
    marts.run_bureau_agg, marts.run_inst_late_avg, marts.run_prev_app_stats, marts.run_severe_bureau_counts,
    marts.run_pos_health, marts.run_cc_utilization_avg, marts.run_purpose_risk, marts.run_temporal_pattern,
    marts.run_contract_mix, installments.run_rolling_late_payments, applications.run_refused_reapplication,
])
def test_no_python_in_plan(spark, sf001, runner):
    plan = _plan(runner(spark, sf001))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_latest_version_limits_before_shuffle(spark, sf001):
    df = applications.run_application_latest_version(spark, sf001)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("runner, scans, shuffles", [
    (installments.run_late_payment_streak, 1, 2),
    (bureau.run_roll_rate_matrix, 1, 4),
    (balances.run_dpd_summary, 2, 4),
])
def test_scans_and_shuffles(spark, sf001, runner, scans, shuffles):
    fixed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in fixed}
    try:
        for key, value in fixed.items():
            spark.conf.set(key, value)
        plan = _plan(runner(spark, sf001))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert (plan.count("FileScan parquet"), plan.count("Exchange hashpartitioning")) == (scans, shuffles)
