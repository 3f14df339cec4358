"""Current-state merge of application deliveries on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from loanlens.plans.applications import APPLICATION_COLUMNS, merge_delivery

SCHEMA = (
    "SK_ID_PREV long, SK_ID_CURR long, NAME_CONTRACT_TYPE string, AMT_APPLICATION double, AMT_CREDIT string, "
    "AMT_ANNUITY double, NAME_CASH_LOAN_PURPOSE string, WEEKDAY_APPR_PROCESS_START string, NAME_CONTRACT_STATUS string, "
    "DAYS_DECISION int, CNT_PAYMENT double, APPLICATION_TS timestamp_ntz, LAST_UPDATE_TS timestamp_ntz"
)


def _app(prev, status, day, cust=1):
    ts = dt.datetime(2024, 1, 1)
    return (prev, cust, "Cash loans", 100.0, " 90 ", None, "XAP", "MONDAY", status, -1, 12.0, ts, ts + dt.timedelta(days=day))


@pytest.mark.parametrize("folders", [1, 20])
def test_merge_updates_inserts_and_ignores_older(spark, scratch_dir, folders):
    # application records made up for the test
    first = [_app(1, "Approved", 1), _app(2, "Refused", 1), _app(2, "Refused", 1), _app(3, "Approved", 5)]
    second = [_app(1, "Canceled", 3), _app(3, "Refused", 2), _app(4, "Approved", 4, cust=None), _app(1, "Canceled", 3)]
    target = f"{scratch_dir}/current"
    merge_delivery(spark, target, spark.createDataFrame(first, SCHEMA), most_folders=folders)
    once = merge_delivery(spark, target, spark.createDataFrame(second, SCHEMA), most_folders=folders)
    state = {r.SK_ID_PREV: r.NAME_CONTRACT_STATUS for r in once.collect()}
    assert state == {1: "Canceled", 2: "Refused", 3: "Approved", 4: "Approved"}
    assert once.columns == list(APPLICATION_COLUMNS)
    again = merge_delivery(spark, target, spark.createDataFrame(second, SCHEMA), most_folders=folders)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in spark.createDataFrame(
        [_app(1, "Canceled", 3), _app(2, "Refused", 1), _app(3, "Approved", 5), _app(4, "Approved", 4, cust=None)], SCHEMA
    ).collect())
