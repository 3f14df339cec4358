"""Rule cases for rename, cast and required columns, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from loanlens.operators.cleaning import CleanRules, cast_columns, clean, drop_nulls, parse_rule_file, rename_columns


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def _one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_text_to_int(spark, ansi):
    values = [" 7 ", "100.0", "12.7", "abc", "1e3", "3000000000", ".5", None]
    out = cast_columns(_one_column(spark, values, "string"), {"v": "int"}).collect()
    assert [r.v for r in out] == [7, 100, 12, None, None, None, None, None]


def test_numbers_to_int(spark, ansi):
    doubles = cast_columns(_one_column(spark, [12.7, -12.7, 3e9, float("nan")], "double"), {"v": "int"}).collect()
    assert [r.v for r in doubles] == [12, -12, None, None]
    longs = cast_columns(_one_column(spark, [3_000_000_000, 5], "bigint"), {"v": "int"}).collect()
    assert [r.v for r in longs] == [None, 5]


def test_text_to_double_plain_decimals_only(spark, ansi):
    values = [" 1250.50 ", "1250", "1,250.00", "n/a", "", "1e3", "-3.", None]
    out = cast_columns(_one_column(spark, values, "string"), {"v": "double"}).collect()
    assert [r.v for r in out] == [1250.5, 1250.0, None, None, None, None, -3.0, None]


def test_text_to_date(spark, ansi):
    out = cast_columns(_one_column(spark, ["2024-02-29", "2023-02-29"], "string"), {"v": "date"}).collect()
    assert [r.v for r in out] == [dt.date(2024, 2, 29), None]


def test_absent_or_empty_rules_change_nothing(spark):
    df = spark.createDataFrame([(1, "a")], "id int, s string")
    for rules in ({}, {"rename_columns": {}, "cast_columns": {}, "drop_nulls": []}):
        assert clean(df, CleanRules.from_obj(rules)).collect() == df.collect()


def test_rename_rules(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert rename_columns(df, {"a": "", "missing": "x", "B": None}).columns == ["a", "b"]
    assert rename_columns(df, {"a": "b", "b": "a"}).columns == ["b", "a"]
    assert rename_columns(df, {"A": "k"}).columns == ["k", "b"]
    with pytest.raises(ValueError):
        rename_columns(df, {"a": "b"})


def test_cast_and_required_errors(spark):
    df = spark.createDataFrame([(1,)], "a int")
    assert cast_columns(df, {"a": "", "b": None}).columns == ["a"]
    with pytest.raises(ValueError):
        cast_columns(df, {"missing": "int"})
    with pytest.raises(ValueError):
        drop_nulls(df, ["missing"])
    with pytest.raises(ValueError):
        CleanRules.from_obj({"drop_nulls": "a"})


def test_required_drops_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert [r.x for r in drop_nulls(df, ["x"]).collect()] == [1.0]


def test_rule_chain_rename_cast_require(spark, ansi):
    df = spark.createDataFrame([("1",), ("x",), (None,)], "id string")
    rules = parse_rule_file('[{"rename_columns": {"id": "k"}, "cast_columns": {"k": "int"}, "drop_nulls": ["k"]}]')[0]
    out = clean(df, rules)
    assert out.collect() == [(1,)] and out.columns == ["k"]


def test_required_filter_reaches_the_scan(spark, sf001):
    df = drop_nulls(spark.read.parquet(f"{sf001}/bureau.parquet"), ["SK_ID_CURR"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(SK_ID_CURR)" in plan


def test_nan_is_null_for_required(spark):
    assert math.isnan(float("nan"))
    df = spark.createDataFrame([(float("nan"), 1)], "x double, y int")
    assert drop_nulls(df, ["y"]).count() == 1
    assert df.where(F.col("x").isNotNull()).count() == 1


def test_quarantine_and_copies_go_where_the_caller_says(spark, odd, scratch_dir):
    from loanlens.plans import quality

    held = {r.source: (r.kept, r.quarantined) for r in quality.run_required_key_quarantine(spark, odd, scratch_dir).collect()}
    for name, counts in held.items():
        assert counts == tuple(spark.read.parquet(f"{scratch_dir}/{layer}/{name}").count() for layer in ("silver", "quarantine"))
    copies = {r.table_name: r.rows_out for r in quality.run_feed_dedup(spark, odd, f"{scratch_dir}/copies").collect()}
    assert all(spark.read.parquet(f"{scratch_dir}/copies/{name}").count() == rows for name, rows in copies.items())
