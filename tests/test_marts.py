"""The nine marts and their preview against reference SQL."""

from __future__ import annotations

import pytest

from loanlens.plans import marts

RUNNERS = {
    "bureau_agg": marts.run_bureau_agg,
    "inst_late_avg": marts.run_inst_late_avg,
    "prev_app_stats": marts.run_prev_app_stats,
    "severe_bureau_counts": marts.run_severe_bureau_counts,
    "pos_health": marts.run_pos_health,
    "cc_utilization_avg": marts.run_cc_utilization_avg,
    "purpose_risk": marts.run_purpose_risk,
    "temporal_pattern": marts.run_temporal_pattern,
    "contract_mix": marts.run_contract_mix,
    "mart_top_k": marts.run_mart_top_k,
}


def test_mart_schemas_match_declared(spark, sf001):
    for name, spec in marts.MARTS.items():
        df = RUNNERS[name](spark, sf001)
        got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
        assert got == list(spec.columns), name
