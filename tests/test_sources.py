"""Sources and sinks: schema checks on append, corrupt CSV records, catalog tables."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from loanlens.plans import pipeline
from loanlens.sources import catalog
from loanlens.sources.files import SchemaConflict, parse_typed_csv


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_conflicting_feed_fails_before_append_and_earlier_feeds_stay(spark, scratch_dir):
    # landing files made up for this test
    first = _write(f"{scratch_dir}/in1/a.csv", "id,amount\n1,2.5\n2,3.0\n")
    second = _write(f"{scratch_dir}/in2/b.csv", "id,amount\n1,2.5\n")
    manifest = [
        {"source_name": "a", "input_path": first, "output_path": f"{scratch_dir}/bronze/a"},
        {"source_name": "b", "input_path": second, "output_path": f"{scratch_dir}/bronze/b"},
    ]
    _write(f"{scratch_dir}/m.json", json.dumps(manifest))
    out = {r.source: (r.files, r.rows_written) for r in pipeline.bronze_ingest(spark, f"{scratch_dir}/m.json").collect()}
    assert out == {"a": (1, 2), "b": (1, 1)}
    # feed b now arrives with text in the amount column: its bronze folder holds doubles
    _write(second, "id,amount\n1,n/a\n")
    with pytest.raises(SchemaConflict):
        pipeline.bronze_ingest(spark, f"{scratch_dir}/m.json")
    assert spark.read.parquet(f"{scratch_dir}/bronze/a").count() == 4
    assert spark.read.parquet(f"{scratch_dir}/bronze/b").count() == 1


def test_lineage_columns_present(spark, scratch_dir):
    src = _write(f"{scratch_dir}/in/x.csv", "id\n1\n")
    _write(f"{scratch_dir}/m.json", json.dumps([{"source_name": "x", "input_path": src, "output_path": f"{scratch_dir}/b"}]))
    pipeline.bronze_ingest(spark, f"{scratch_dir}/m.json").collect()
    row = spark.read.parquet(f"{scratch_dir}/b").first()
    assert row.source == "x" and row.source_file.endswith("/in/x.csv") and row.ingestion_timestamp is not None


def test_corrupt_records_are_split(spark, scratch_dir):
    # records made up for this test: two bad amounts, one empty amount
    src = _write(
        f"{scratch_dir}/c.csv",
        'id,amount,label\n1, 12.50 ,a\n2,n/a,b\n3,"1,250.00",c\n4,,d\nx,5,e\n',
    )
    schema = StructType([StructField("id", LongType()), StructField("amount", DoubleType()), StructField("label", StringType())])
    kept, corrupt = parse_typed_csv(spark, src, schema)
    assert sorted(tuple(r) for r in kept.collect()) == [(1, 12.5, "a"), (4, None, "d")]
    assert corrupt.count() == 3
    assert kept.select("id").count() == 2


def test_plain_decimals_only(spark, scratch_dir):
    # amounts made up for this test; the CSV reader alone would take all but the last as numbers
    bad = ["1e3", "NaN", "12d", "Infinity", "0x1p3"]
    src = _write(f"{scratch_dir}/p.csv", "id,amount\n1, 7.5 \n2,\n" + "".join(f"3,{t}\n" for t in bad))
    schema = StructType([StructField("id", LongType()), StructField("amount", DoubleType())])
    kept, corrupt = parse_typed_csv(spark, src, schema, plain=("amount",))
    assert sorted(tuple(r) for r in kept.collect()) == [(1, 7.5), (2, None)]
    assert sorted(r[0] for r in corrupt.collect()) == sorted(f"3,{t}" for t in bad)


def test_load_table_modes(spark, scratch_dir):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS load_modes LOCATION '{scratch_dir}/db'")
    spec = catalog.TableSpec.from_obj(
        {"table": "t", "database": "load_modes", "columns": [{"name": "k", "type": "bigint"}, {"name": "v", "type": "double"}]}
    )
    df = spark.createDataFrame([(1, 2, "extra")], "k int, v int, other string")
    catalog.load_table(spark, df, spec, "create")
    with pytest.raises(Exception):
        catalog.load_table(spark, df, spec, "create")
    catalog.load_table(spark, df, spec, "replace")
    table = catalog.load_table(spark, df, spec, "append")
    assert table.columns == ["k", "v"] and table.count() == 2
    assert [f.dataType.simpleString() for f in table.schema.fields] == ["bigint", "double"]
    with pytest.raises(ValueError):
        catalog.conform(df, [("missing", "int")])


def test_external_table_rejects_missing_declared_column(spark, scratch_dir):
    spark.createDataFrame([(1,)], "k bigint").write.parquet(f"{scratch_dir}/p")
    with pytest.raises(ValueError):
        catalog.create_external_table(spark, "ext_missing", [("k", "bigint"), ("v", "double")], f"{scratch_dir}/p")
    name = catalog.create_external_table(spark, "ext_ok", [("k", "bigint")], f"{scratch_dir}/p")
    catalog.create_external_table(spark, "ext_ok", [("k", "bigint")], f"{scratch_dir}/p")
    assert spark.table(name).count() == 1


def test_external_view_declares_schema(spark, scratch_dir):
    spark.createDataFrame([(1, 2.0)], "k bigint, v double").write.parquet(f"{scratch_dir}/p")
    name = catalog.create_external_view(spark, "ext_view", [("k", "bigint"), ("v", "double")], f"{scratch_dir}/p")
    catalog.create_external_view(spark, "ext_view", [("k", "bigint"), ("v", "double")], f"{scratch_dir}/p")
    assert [tuple(r) for r in spark.table(name).collect()] == [(1, 2.0)]
    with pytest.raises(ValueError):
        catalog.create_external_view(spark, "ext_view_bad", [("k", "bigint"), ("w", "double")], f"{scratch_dir}/p")


def test_partitioned_sinks_prune(spark, scratch_dir):
    from loanlens.sources.files import append_parquet, overwrite_parquet

    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "k long, p string")
    append_parquet(spark, df, f"{scratch_dir}/app", partition_by=["p"])
    overwrite_parquet(df, f"{scratch_dir}/ow", partition_by=["p"])
    for path in (f"{scratch_dir}/app", f"{scratch_dir}/ow"):
        filtered = spark.read.parquet(path).where("p = 'a'")
        assert filtered.count() == 2
        assert "PartitionFilters: [isnotnull(p" in filtered._jdf.queryExecution().executedPlan().toString()


def test_declared_schema_binds_reordered_header(spark, scratch_dir):
    # landing file made up for this test, with its columns in another order than declared
    src = _write(f"{scratch_dir}/in/s.csv", "amount,id\n2.5,1\n")
    _write(f"{scratch_dir}/m.json", json.dumps([{"source_name": "s", "input_path": src, "output_path": f"{scratch_dir}/b"}]))
    declared = {"s": "id long, amount double"}
    pipeline.bronze_ingest(spark, f"{scratch_dir}/m.json", schemas=declared).collect()
    _write(src, "id,amount\n1,2.5\n")
    out = pipeline.bronze_ingest(spark, f"{scratch_dir}/m.json", schemas=declared).collect()
    assert [(r.source, r.rows_written) for r in out] == [("s", 1)]
    landed = spark.read.parquet(f"{scratch_dir}/b")
    assert landed.schema["amount"].dataType == DoubleType()
    assert [tuple(r) for r in landed.select("id", "amount").collect()] == [(1, 2.5)] * 2
    _write(src, "id\n1\n")
    with pytest.raises(SchemaConflict):
        pipeline.bronze_ingest(spark, f"{scratch_dir}/m.json", schemas=declared).collect()
