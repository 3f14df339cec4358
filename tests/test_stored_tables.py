"""Stored tables, repeatable landing, and corrections that were stopped midway."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanlens.config import rule_file_text
from loanlens.plans import corrections, landing, pipeline
from loanlens.sources.files import SchemaConflict, read_csv_feed
from loanlens.sources.stored import StoredTable, VersionTaken, read_stored


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _file(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as out:
        out.write(text)
    return path


def test_versions_switch_in_one_step(spark, scratch_dir):
    table = StoredTable(spark, f"{scratch_dir}/t")
    one = spark.createDataFrame([(1, "a")], "k long, v string")
    table.append(one, "first")
    table.append(spark.createDataFrame([(2, None)], "k long, v string"))
    table.stage(one)  # a job that stops before its version file
    assert _rows(table.read()) == {(1, "a"): 1, (2, None): 1}
    late = table.current()
    table.replace(table.read().where("k = 2"), "second")
    with pytest.raises(VersionTaken):
        table.commit(late, (), late.schema)
    assert _rows(read_stored(spark, table.path)) == {(2, None): 1} and table.current().notes == ("first", "second")
    table.clear_old()
    table.clear_old()
    assert spark.read.option("recursiveFileLookup", "true").schema("k long, v string").parquet(*[f"{table.path}/{d}" for d in os.listdir(table.path) if d.startswith("data")]).count() == 1
    with pytest.raises(SchemaConflict):
        table.append(spark.createDataFrame([("x",)], "k string"))
    for k in range(3):
        table.append(spark.createDataFrame([(k, "c")], "k long, v string"))
    assert table.compact(3) and not table.compact(3)
    assert len(table.current().folders) == 1 and table.read().count() == 4


def test_landing_changes_no_value(spark, scratch_dir):
    # codes, long numbers and times made up for this test
    path = _file(f"{scratch_dir}/x.csv", "code,n,amount,long,at,none\n007,7,2.5,12345678901234567890,2024-03-10 02:30:00,\n010,,1e-3,1,2024-03-10 02:31:00,\n")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [tuple(r) for r in read_csv_feed(spark, path).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows == [("007", 7, 2.5, "12345678901234567890", "2024-03-10 02:30:00", None), ("010", None, 0.001, "1", "2024-03-10 02:31:00", None)]


def test_declared_columns_are_bound_by_name(spark, scratch_dir):
    path = _file(f"{scratch_dir}/x.csv", "note,AMOUNT,id\nhello,2.5,007\n")
    found = read_csv_feed(spark, path, "id string, amount double")
    assert found.columns == ["id", "amount", "note"] and _rows(found) == {("007", 2.5, "hello"): 1}
    with pytest.raises(SchemaConflict):
        read_csv_feed(spark, path, "id string, other int")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv_feed(spark, path, "note int, id string").collect()


def test_checked_columns(spark, scratch_dir):
    path = _file(f"{scratch_dir}/x.csv", "B,a,extra\n1.5, 7.5 ,x\n2,1e3,y\nz,,\n")
    found = landing.delivered_columns(spark, "s", path, {"a": "number text", "b": "double", "c": "int"})
    assert _rows(found) == {("s", "a", "ok", 1): 1, ("s", "b", "ok", 1): 1, ("s", "c", "missing", None): 1, ("s", "extra", "unexpected", None): 1}


@pytest.fixture()
def feed(spark, scratch_dir):
    """One made-up feed with its manifest."""
    path = f"{scratch_dir}/landing/bureau.csv"
    _file(f"{scratch_dir}/m.json", json.dumps([{"source_name": "bureau", "input_path": path, "output_path": f"{scratch_dir}/bronze/bureau"}]))
    return path, f"{scratch_dir}/m.json", StoredTable(spark, f"{scratch_dir}/bronze/bureau")


def test_each_delivery_lands_once(spark, feed):
    path, manifest, bronze = feed
    _file(path, "id\n1\n1\n")
    assert landing.land_new_deliveries(spark, manifest) == ["bureau"]
    assert landing.land_new_deliveries(spark, manifest) == []
    _file(path, "id\n1\n2\n")
    assert landing.land_new_deliveries(spark, manifest) == ["bureau"]
    assert landing.land_new_deliveries(spark, manifest) == []
    assert _rows(bronze.read().select("id")) == {(1,): 3, (2,): 1}


def test_only_the_first_load_of_a_file_stays(spark, feed, monkeypatch):
    path, manifest, bronze = feed
    monkeypatch.setattr(landing, "rebuild_marts", lambda *a: None)
    _file(path, "id\n1\n1\n")
    for _ in range(3):
        pipeline.bronze_ingest(spark, manifest, stored=True)
    first = bronze.read().agg(F.min("ingestion_timestamp")).first()[0]
    assert [tuple(r) for r in landing.double_load_repair(spark, manifest, "", "").collect()] == [("bureau", 3, 6, 2)]
    assert {r[0] for r in bronze.read().select("ingestion_timestamp").collect()} == {first}
    assert [tuple(r) for r in landing.double_load_repair(spark, manifest, "", "").collect()] == [("bureau", 1, 2, 2)]


def test_a_large_file_is_repaired_by_many_tasks(spark, feed, monkeypatch):
    _, manifest, bronze = feed
    monkeypatch.setattr(landing, "rebuild_marts", lambda *a: None)
    for day in (1, 2):
        load = spark.range(0, 400, 1, 4).selectExpr("id", "'bureau.csv' source_file", f"TIMESTAMP'2024-01-0{day} 00:00:00' ingestion_timestamp")
        bronze.append(load)
    # as if the table were too large for Spark to send a side of the join around by itself
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.files.openCostInBytes", str(128 << 20))
    try:
        assert [tuple(r) for r in landing.double_load_repair(spark, manifest, "", "").collect()] == [("bureau", 2, 800, 400)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert bronze.read().where("id is not null").select(F.input_file_name()).distinct().count() > 1


def test_compaction_keeps_rows_and_deliveries(spark, feed):
    path, manifest, bronze = feed
    for i in range(4):
        _file(path, f"id\n{i}\n{i}\n")
        landing.land_new_deliveries(spark, manifest)
    before = _rows(bronze.read())
    assert [tuple(r) for r in landing.bronze_compaction(spark, manifest).collect()] == [("bureau", 8, 8, 4, 1)]
    assert _rows(bronze.read()) == before
    assert [tuple(r) for r in landing.bronze_compaction(spark, manifest).collect()] == [("bureau", 8, 8, 1, 1)]
    assert landing.land_new_deliveries(spark, manifest) == []
    _file(path, "id\n9\n")
    assert landing.land_new_deliveries(spark, manifest) == ["bureau"] and bronze.read().count() == 9
    assert [r.files_after for r in landing.bronze_compaction(spark, manifest, file_bytes=1_000).collect()] == [2]


LOANS = "SK_ID_PREV long, SK_ID_CURR long, v string"


def test_erasure_finishes_after_a_stop(spark, scratch_dir, monkeypatch):
    """The second table's row is known to be customer 1's only through the first table, which is erased first."""
    rows = {
        "applications": ([(10, 1, "a"), (10, 1, "a"), (20, 2, "b"), (None, None, "c"), (30, None, "d")], LOANS),
        "payments": ([(10, None, "e"), (20, None, "f"), (20, 1, "g"), (30, 3, "h")], LOANS),
        "credits": ([(7, 1), (8, 2)], "SK_ID_BUREAU long, SK_ID_CURR long"),
        "months": ([(7, 1), (8, 1), (None, 1)], "SK_ID_BUREAU long, month int"),
    }
    paths = {name: f"{scratch_dir}/{name}" for name in rows}
    for name, (data, schema) in rows.items():
        StoredTable(spark, paths[name]).append(spark.createDataFrame(data, schema))
    asked = spark.createDataFrame([(1,), (99,), (None,)], "SK_ID_CURR long")
    run = lambda: {r.table_name: (r.rows_before, r.rows_erased, r.rows_left) for r in corrections.customer_erasure(spark, paths, asked, f"{scratch_dir}/keys", "", "").collect()}
    monkeypatch.setattr(corrections, "rebuild_marts", lambda *a: None)
    clear, calls = StoredTable.clear_old, []

    def stop(self):
        calls.append(self.path)
        if len(calls) == 1:
            clear(self)
            raise RuntimeError("stopped after the first table")
        clear(self)

    monkeypatch.setattr(StoredTable, "clear_old", stop)
    with pytest.raises(RuntimeError):
        run()
    assert run() == {"applications": (3, 0, 3), "payments": (4, 3, 1), "credits": (2, 1, 1), "months": (3, 1, 2)}
    assert _rows(StoredTable(spark, paths["applications"]).read()) == {(20, 2, "b"): 1, (None, None, "c"): 1, (30, None, "d"): 1}
    assert _rows(StoredTable(spark, paths["payments"]).read()) == {(30, 3, "h"): 1}
    assert all(erased == 0 for _, erased, _ in run().values())
    for path in paths.values():
        folders = [f"{path}/{d}" for d in os.listdir(path) if d.startswith("data")]
        assert sum(spark.read.parquet(f).count() for f in folders) == read_stored(spark, path).count()


def test_release_moves_each_row_once(spark, scratch_dir, monkeypatch):
    silver, held = ({"loans": f"{scratch_dir}/{layer}"} for layer in ("silver", "held"))
    clean, waiting = StoredTable(spark, silver["loans"]), StoredTable(spark, held["loans"])
    clean.append(spark.createDataFrame([(10, 1, "a"), (20, 2, "b"), (20, 3, "c")], LOANS))
    waiting.append(spark.createDataFrame([(10, None, "x", "missing"), (10, None, "x", "missing"), (20, None, "y", "missing"), (30, None, "z", "missing")], LOANS + ", reason string"))
    commit = StoredTable.commit

    def stop(self, base, *rest):
        if self.path == waiting.path:
            raise RuntimeError("stopped before leaving quarantine")
        commit(self, base, *rest)

    monkeypatch.setattr(StoredTable, "commit", stop)
    with pytest.raises(RuntimeError):
        corrections.quarantine_release(spark, held, silver)
    monkeypatch.setattr(StoredTable, "commit", commit)
    again = corrections.quarantine_release(spark, held, silver)
    assert _rows(again) == {("loans", 20, 2, None, 1): 1, ("loans", 30, 0, None, 1): 1}
    assert _rows(clean.read()) == {(10, 1, "a"): 1, (10, 1, "x"): 2, (20, 2, "b"): 1, (20, 3, "c"): 1}
    assert _rows(waiting.read().select("v")) == {("y",): 1, ("z",): 1}
    version = waiting.current().number
    corrections.quarantine_release(spark, held, silver)
    assert waiting.current().number == version


def test_refresh_of_single_files_doubles_nothing(spark, scratch_dir):
    from tests.test_golden import EXPECTED, FEEDS

    entries = [{"source_name": n, "input_path": _file(f"{scratch_dir}/landing/{n}.csv", text), "output_path": f"{scratch_dir}/bronze/{n}"} for n, text in FEEDS.items()]
    manifest = _file(f"{scratch_dir}/source_list.json", json.dumps(entries))
    rules = _file(f"{scratch_dir}/rules.json", rule_file_text(f"{scratch_dir}/bronze", f"{scratch_dir}/silver"))
    for _ in range(2):
        counts = pipeline.end_to_end_refresh(spark, manifest, rules, f"{scratch_dir}/gold", repeat_safe=True, checkpoint_root=f"{scratch_dir}/seen")
        assert {r.mart: r.row_count for r in counts.collect()} == {m: len(rows) for m, rows in EXPECTED.items()}
        assert spark.read.parquet(f"{scratch_dir}/bronze/bureau").count() == 6
