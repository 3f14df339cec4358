"""Six tiny landing files through bronze, silver and gold, with hand-checked marts."""

from __future__ import annotations

import json
import os

import pytest

from loanlens.config import rule_file_text
from loanlens.plans import pipeline

# Landing files made up for this test; an empty field is NULL.
FEEDS = {
    "bureau": """SK_ID_CURR,SK_ID_BUREAU,AMT_CREDIT_SUM,AMT_CREDIT_SUM_DEBT
1,10,1000.0,250.0
1,11,3000.0,
2,20,0.0,50.0
3,30,500.0,
4,40,200.0,300.0
,50,900.0,900.0
""",
    "bureau_balance": """SK_ID_BUREAU,MONTHS_BALANCE,STATUS
10,-1,5
10,-2,5
11,-1,5
20,-1,C
40,-1,5
50,-1,5
99,-1,5
,-1,5
""",
    "installments_payments": """SK_ID_CURR,SK_ID_PREV,DAYS_INSTALMENT,DAYS_ENTRY_PAYMENT
1,100,-60.0,-50.0
1,100,-30.0,-28.0
2,200,-30.0,-33.0
2,200,-10.0,
3,300,-30.0,
,900,-30.0,-1.0
""",
    "previous_application": """SK_ID_CURR,SK_ID_PREV,AMT_APPLICATION,AMT_CREDIT,NAME_CONTRACT_TYPE,NAME_CASH_LOAN_PURPOSE,WEEKDAY_APPR_PROCESS_START
1,100,1000.0,800.0,cash,car,MON
1,101,500.0,600.0,cash,car,TUE
2,200,300.0,300.0,cash,car,MON
2,,400.0,,revolving,,TUE
3,300,100.0,150.0,,repair,WED
4,400,700.0,0.0,cash,travel,THU
4,400,700.0,0.0,cash,travel,THU
""",
    "pos_cash_balance": """SK_ID_CURR,MONTHS_BALANCE,CNT_INSTALMENT_FUTURE
1,-2,12.0
1,-1,11.0
2,-1,
abc,-1,5.0
""",
    "credit_card_balance": """SK_ID_CURR,SK_ID_PREV,MONTHS_BALANCE,AMT_DRAWINGS_CURRENT,AMT_CREDIT_LIMIT_ACTUAL
1,100,-3,50.0,100
1,100,-2,100.0,400
1,100,-1,70.0,0
2,200,-1,10.0,0
""",
}

EXPECTED = {
    "bureau_agg": [(1, 4000.0, 250.0, 0.0625), (2, 0.0, 50.0, None), (3, 500.0, None, None), (4, 200.0, 300.0, 1.5)],
    "inst_late_avg": [(1, 6.0), (2, -3.0), (3, None)],
    "prev_app_stats": [(1, 50.0), (2, 0.0), (3, -50.0), (4, 700.0)],
    "severe_bureau_counts": [(1, 3), (4, 1)],
    "pos_health": [(1, 23.0), (2, None)],
    "cc_utilization_avg": [(1, 0.375), (2, None)],
    "purpose_risk": [(None, -3.0), ("car", 3.0), ("repair", None)],
    "temporal_pattern": [("MON", 1.5), ("TUE", 1.5), ("WED", None)],
    "contract_mix": [(1, 2, 1), (2, 1, 2), (3, 1, 0), (4, 2, 1)],
}


def _key(row):
    return tuple((v is None, v if v is not None else "") for v in row)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    manifest = []
    for name, text in FEEDS.items():
        os.makedirs(f"{root}/landing", exist_ok=True)
        with open(f"{root}/landing/{name}.csv", "w") as fh:
            fh.write(text)
        manifest.append({"source_name": name, "input_path": f"{root}/landing/{name}.csv", "output_path": f"{root}/bronze/{name}"})
    with open(f"{root}/source_list.json", "w") as fh:
        json.dump(manifest, fh)
    with open(f"{root}/silver_rules.json", "w") as fh:
        fh.write(rule_file_text(f"{root}/bronze", f"{root}/silver"))
    summary = pipeline.end_to_end_refresh(spark, f"{root}/source_list.json", f"{root}/silver_rules.json", f"{root}/gold")
    return root, {r.mart: r.row_count for r in summary.collect()}


@pytest.mark.parametrize("mart", sorted(EXPECTED))
def test_golden_mart(spark, landed, mart):
    root, counts = landed
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/gold/{mart}").collect()]
    assert sorted(rows, key=_key) == sorted(EXPECTED[mart], key=_key)
    assert counts[mart] == len(EXPECTED[mart])


def test_published_tables_return_mart_rows(spark, landed):
    root, _ = landed
    summary = {r.table_name: r for r in pipeline.publish_marts(spark, f"{root}/gold").collect()}
    assert summary["bureau_agg_ext"].row_count == 4 and summary["contract_mix_ext"].column_count == 3
    again = {r.table_name: r.row_count for r in pipeline.publish_marts(spark, f"{root}/gold").collect()}
    assert again == {k: v.row_count for k, v in summary.items()}


def test_bronze_append_doubles_and_silver_rerun_is_stable(spark, landed):
    root, _ = landed
    before = spark.read.parquet(f"{root}/bronze/bureau").count()
    pipeline.bronze_ingest(spark, f"{root}/source_list.json").collect()
    assert spark.read.parquet(f"{root}/bronze/bureau").count() == 2 * before
    first = pipeline.silver_refresh(spark, f"{root}/silver_rules.json").collect()
    second = pipeline.silver_refresh(spark, f"{root}/silver_rules.json").collect()
    assert first == second


def test_gold_rebuild_in_overwrite_mode_is_stable(spark, landed, tmp_path):
    root, _ = landed
    target = str(tmp_path / "gold")

    def snapshot():
        pipeline.gold_build(spark, f"{root}/silver", target).collect()
        return {m: sorted((tuple(r) for r in spark.read.parquet(f"{target}/{m}").collect()), key=_key) for m in EXPECTED}

    assert snapshot() == snapshot()


def test_gold_append_mode_reports_rows_written(spark, landed, tmp_path):
    root, _ = landed
    target = str(tmp_path / "gold")
    once = {r.mart: r.row_count for r in pipeline.gold_build(spark, f"{root}/silver", target, "append").collect()}
    twice = {r.mart: r.row_count for r in pipeline.gold_build(spark, f"{root}/silver", target, "append").collect()}
    assert once == twice
    assert spark.read.parquet(f"{target}/bureau_agg").count() == 2 * once["bureau_agg"]


def test_marts_published_as_views(spark, landed, tmp_path):
    root, _ = landed
    target = str(tmp_path / "gold")
    pipeline.gold_build(spark, f"{root}/silver", target).collect()
    summary = {r.table_name: r.row_count for r in pipeline.publish_marts(spark, target, as_views=True).collect()}
    assert summary["prev_stats_ext"] == spark.read.parquet(f"{target}/prev_app_stats").count()
    assert len(summary) == 9


def test_repeat_safe_refresh_reruns_without_doubling(spark, tmp_path):
    root = str(tmp_path)
    manifest = []
    for name, text in FEEDS.items():
        os.makedirs(f"{root}/landing/{name}", exist_ok=True)
        with open(f"{root}/landing/{name}/{name}.csv", "w") as fh:
            fh.write(text)
        manifest.append({"source_name": name, "input_path": f"{root}/landing/{name}", "output_path": f"{root}/bronze/{name}"})
    with open(f"{root}/source_list.json", "w") as fh:
        json.dump(manifest, fh)
    with open(f"{root}/silver_rules.json", "w") as fh:
        fh.write(rule_file_text(f"{root}/bronze", f"{root}/silver"))

    def refresh():
        pipeline.end_to_end_refresh(spark, f"{root}/source_list.json", f"{root}/silver_rules.json", f"{root}/gold",
                                    repeat_safe=True, checkpoint_root=f"{root}/checkpoints").collect()
        return {m: sorted((tuple(r) for r in spark.read.parquet(f"{root}/gold/{m}").collect()), key=_key) for m in EXPECTED}

    first = refresh()
    assert first == {m: sorted(EXPECTED[m], key=_key) for m in EXPECTED}
    assert refresh() == first
    assert spark.read.parquet(f"{root}/bronze/bureau").count() == 6
