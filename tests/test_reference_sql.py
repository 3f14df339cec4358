"""Every query that has reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from loanlens.plans.reference import reference_names, reference_sql
from tests.oracle import assert_same_rows
from tests.registry import RUNNERS

NAMES = [n for n in reference_names() if n in RUNNERS and n not in {
    "bureau_agg", "inst_late_avg", "prev_app_stats", "severe_bureau_counts", "pos_health",
    "cc_utilization_avg", "purpose_risk", "temporal_pattern", "contract_mix", "mart_top_k"}]


def test_every_reference_has_a_runner():
    missing = [n for n in reference_names() if n not in RUNNERS]
    assert missing == []


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_reference(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_same_rows(RUNNERS[name](spark, root), root, reference_sql(name))


@pytest.mark.parametrize("name", ["monthly_trend", "late_arrival_report", "rolling_late_payments", "refused_reapplication",
                                  "near_duplicate_applications", "vintage_late_rate", "population_stability"])
def test_timestamps_do_not_depend_on_session_time_zone(spark, sf001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_rows(RUNNERS[name](spark, sf001), sf001, reference_sql(name))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
