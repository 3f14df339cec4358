"""Streaming and incremental jobs on small arriving files built here, with restarts."""

from __future__ import annotations

import datetime as dt
import os
import weakref

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from loanlens.streaming import applications, incremental, ingest, payments

SCHEMA = (
    "SK_ID_PREV long, SK_ID_CURR long, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER int, "
    "DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double, "
    "PAYMENT_TS timestamp_ntz, RECEIVED_TS timestamp_ntz"
)


def _row(prev, cust, n, due, paid, pay_ts, recv_ts):
    return (prev, cust, 1.0, n, due, paid, 100.0, 100.0 if paid is not None else None, pay_ts, recv_ts)


def _ts(day, hour=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour)


# Payment rows made up for the test: customer 1 pays 30+ days late four times, customer 2 twice.
ROUND_ONE = [
    _row(10, 1, 1, -100.0, -60.0, _ts(0), _ts(0, 2)),
    _row(10, 1, 2, -90.0, -50.0, _ts(1), _ts(1, 2)),
    _row(20, 2, 1, -100.0, -65.0, _ts(1), _ts(1, 3)),
    _row(20, 2, 1, -100.0, -65.0, _ts(1), _ts(1, 3)),
    _row(30, None, 1, -100.0, -10.0, _ts(2), _ts(2, 1)),
]
ROUND_TWO = [
    _row(10, 1, 3, -80.0, -40.0, _ts(3), _ts(3, 5)),
    _row(10, 1, 4, -70.0, -30.0, _ts(4), _ts(4, 5)),
    _row(20, 2, 2, -90.0, -60.0, _ts(40), _ts(40, 1)),
    _row(20, 2, 3, -80.0, None, None, _ts(41)),
]


def _deliver(spark, rows, folder, name, mtime):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_{name}")
    part = next(p for p in os.listdir(f"{folder}/_{name}") if p.endswith(".parquet"))
    os.makedirs(f"{folder}/in", exist_ok=True)
    target = f"{folder}/in/{name}.parquet"
    os.rename(f"{folder}/_{name}/{part}", target)
    os.utime(target, (mtime, mtime))
    return f"{folder}/in"


def test_late_alerts_fire_once_across_restarts(spark, scratch_dir):
    source = _deliver(spark, ROUND_ONE, scratch_dir, "a", 1_700_000_000)
    out, ckpt = f"{scratch_dir}/alerts", f"{scratch_dir}/ckpt"
    payments.run_late_alerts(spark, source, spark.createDataFrame([], SCHEMA).schema, out, ckpt)
    assert spark.read.parquet(out).count() == 0
    _deliver(spark, ROUND_TWO, scratch_dir, "b", 1_700_000_100)
    payments.run_late_alerts(spark, source, spark.createDataFrame([], SCHEMA).schema, out, ckpt)
    payments.run_late_alerts(spark, source, spark.createDataFrame([], SCHEMA).schema, out, ckpt)
    rows = {r.SK_ID_CURR: r.alert_ts for r in spark.read.parquet(out).collect()}
    assert rows == {1: _ts(3, 5), 2: _ts(40, 1)}


def test_earliest_times_hold_one_batch_at_a_time():
    batches = []

    def feed():
        for i in range(10):
            batch = pd.Series([_ts(20 - i), _ts(30 + i)])
            batches.append(weakref.ref(batch))
            yield batch
            del batch
            assert sum(b() is not None for b in batches) <= 1

    times, count = payments.earliest(feed(), 3)
    assert (list(times), count) == ([_ts(11), _ts(12), _ts(13)], 20)


def test_earliest_times_of_each_customer():
    feed = [pd.Series([_ts(9), _ts(4), _ts(7)], [1, 2, 1]), pd.Series([_ts(8), _ts(1)], [1, 3])]
    times, counts = payments.earliest(feed, 2, each=True)
    assert list(times.items()) == [(3, _ts(1)), (2, _ts(4)), (1, _ts(7)), (1, _ts(8))]
    assert counts.to_dict() == {1: 3, 2: 1, 3: 1}


def test_late_alerts_take_neighbouring_customers_together(spark, scratch_dir):
    """One state row for many customers; ids on both sides of zero and of a group's edge stay apart."""
    customers = [-1025, -1024, -1, 0, 1, 1023, 1024]
    out, ckpt = f"{scratch_dir}/alerts", f"{scratch_dir}/ckpt"
    for name, days in (("a", (1, 2)), ("b", (3, 4)), ("c", (5, 6))):
        rows = [_row(1, c, d, -90.0, -50.0, _ts(d), _ts(d, i)) for i, c in enumerate(customers) for d in days if c != 1 or d % 2]
        source = _deliver(spark, rows, scratch_dir, name, 1_700_000_000 + 100 * days[0])
        query = payments.run_late_alerts(spark, source, spark.createDataFrame([], SCHEMA).schema, out, ckpt)
    found = sorted((r.SK_ID_CURR, r.alert_ts) for r in spark.read.parquet(out).collect())
    assert found == [(c, _ts(5 if c == 1 else 3, i)) for i, c in enumerate(customers)]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 4


def test_dedup_keeps_each_record_once(spark, scratch_dir):
    schema = spark.createDataFrame([], SCHEMA).schema
    source = _deliver(spark, ROUND_ONE, scratch_dir, "a", 1_700_000_000)
    out, ckpt = f"{scratch_dir}/unique", f"{scratch_dir}/ckpt"
    payments.run_payment_dedup(spark, source, schema, out, ckpt)
    _deliver(spark, ROUND_TWO, scratch_dir, "b", 1_700_000_100)
    payments.run_payment_dedup(spark, source, schema, out, ckpt)
    assert spark.read.parquet(out).count() == len(set(ROUND_ONE + ROUND_TWO))


def test_daily_lateness_counts_every_day_once(spark, scratch_dir):
    schema = spark.createDataFrame([], SCHEMA).schema
    source = _deliver(spark, ROUND_ONE, scratch_dir, "a", 1_700_000_000)
    out, ckpt = f"{scratch_dir}/daily", f"{scratch_dir}/ckpt"
    payments.run_daily_lateness(spark, source, schema, out, ckpt)
    _deliver(spark, ROUND_TWO, scratch_dir, "b", 1_700_000_100)
    payments.run_daily_lateness(spark, source, schema, out, ckpt)
    got = {r.day: (r.payments, r.late_payments) for r in payments.daily_lateness_result(spark, out).collect()}
    rows = [r for r in ROUND_ONE + ROUND_TWO if r[8] is not None]
    want = {}
    for r in rows:
        day = dt.datetime.combine(r[8].date(), dt.time())
        n, late = want.get(day, (0, 0))
        want[day] = (n + 1, late + (1 if r[5] > r[4] else 0))
    assert got == want


def test_late_payments_count_for_written_days(spark, scratch_dir):
    schema = spark.createDataFrame([], SCHEMA).schema
    out, ckpt = f"{scratch_dir}/daily", f"{scratch_dir}/ckpt"
    # Payment rows made up for the test: day 0 gets rows before and long after day 400.
    files = [
        [_row(1, 1, 1, -9.0, -5.0, _ts(0), _ts(0))],
        [_row(1, 1, 2, -9.0, -9.0, _ts(400), _ts(400))],
        [_row(1, 1, 3, -9.0, -10.0, _ts(401), _ts(401))],
        [_row(1, 1, 4, -9.0, -7.0, _ts(0, 5), _ts(402)), _row(1, 1, 5, -9.0, None, _ts(2), _ts(402))],
    ]
    for i, rows in enumerate(files):
        source = _deliver(spark, rows, scratch_dir, f"f{i}", 1_700_000_000 + i)
        payments.run_daily_lateness(spark, source, schema, out, ckpt)
    want = {(_ts(0), 2, 2, 3.0), (_ts(400), 1, 0, 0.0), (_ts(401), 1, 0, -1.0), (_ts(2), 1, 0, None)}
    assert {tuple(r) for r in payments.daily_lateness_result(spark, out).collect()} == want
    last = spark.read.parquet(out).where("batch_id = 3")
    last.checkpoint().write.mode("append").parquet(out)  # as if the last micro-batch ran again after a stop
    assert {tuple(r) for r in payments.daily_lateness_result(spark, out).collect()} == want


def test_ingest_loads_each_file_once(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    # CSV deliveries made up for the test
    with open(f"{landing}/installments_2024_01.csv", "w") as fh:
        fh.write("SK_ID_CURR,AMT\n1,2.0\n1,2.0\n")
    schema = "SK_ID_CURR long, AMT double"
    bronze, ckpt = f"{scratch_dir}/bronze", f"{scratch_dir}/ckpt"
    ingest.ingest_new_files(spark, landing, schema, "installments_payments", bronze, ckpt)
    ingest.ingest_new_files(spark, landing, schema, "installments_payments", bronze, ckpt)
    with open(f"{landing}/installments_2024_02.csv", "w") as fh:
        fh.write("SK_ID_CURR,AMT\n2,1.0\n")
    ingest.ingest_new_files(spark, landing, schema, "installments_payments", bronze, ckpt)
    got = {r.file_name: r.rows for r in ingest.rows_per_file(spark, bronze).collect()}
    assert got == {"installments_2024_01.csv": 2, "installments_2024_02.csv": 1}
    assert spark.read.parquet(bronze).where(F.col("source") == "installments_payments").count() == 3


@pytest.mark.parametrize("folders", [1, 12])
def test_incremental_mart_equals_full_and_repeat_is_noop(spark, scratch_dir, monkeypatch, folders):
    monkeypatch.setattr(incremental, "MOST_FOLDERS", folders)
    state = f"{scratch_dir}/state"
    for i, rows in ((2, ROUND_TWO), (1, ROUND_ONE)):  # batches may come out of order
        assert incremental.apply_batch(spark, spark.createDataFrame(rows, SCHEMA), i, state)
    assert not incremental.apply_batch(spark, spark.createDataFrame(ROUND_TWO, SCHEMA), 2, state)
    got = {r.SK_ID_CURR: r.avg_days_late for r in incremental.lateness_mart(spark, state).collect()}
    all_rows = [r for r in ROUND_ONE + ROUND_TWO if r[1] is not None]
    want = {}
    for cust in {r[1] for r in all_rows}:
        diffs = [r[5] - r[4] for r in all_rows if r[1] == cust and r[5] is not None]
        want[cust] = sum(diffs) / len(diffs) if diffs else None
    assert got == want


def test_late_applications_count_for_written_days(spark, scratch_dir):
    schema = "SK_ID_CURR long, NAME_CONTRACT_TYPE string, APPLICATION_TS timestamp_ntz"
    arrived = f"{scratch_dir}/in"
    for day, rows in enumerate([[(1, "Cash loans", _ts(400))], [(2, "Cash loans", _ts(0)), (None, "Cash loans", _ts(0))], [(3, None, _ts(0)), (4, "Cash loans", _ts(400, 5))]]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(arrived)
        applications.run_application_counts(spark, arrived, spark.read.parquet(arrived).schema, f"{scratch_dir}/out", f"{scratch_dir}/ckpt")
    got = {(r.day, r.NAME_CONTRACT_TYPE): r.applications for r in applications.application_counts_result(spark, f"{scratch_dir}/out").collect()}
    assert got == {(_ts(400), "Cash loans"): 2, (_ts(0), "Cash loans"): 1, (_ts(0), None): 1}


def test_ingest_refuses_columns_in_another_order(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/swapped")
    with open(f"{scratch_dir}/swapped/a.csv", "w") as file:
        file.write("amount,id\n5,1\n")
    schema = spark.createDataFrame([], "id long, amount long").schema
    with pytest.raises(StreamingQueryException):
        ingest.ingest_new_files(spark, f"{scratch_dir}/swapped", schema, "x", f"{scratch_dir}/b", f"{scratch_dir}/c")
