"""File sources and sinks: CSV feeds, JSON config, Parquet bronze/silver/gold folders."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loanlens.functions.columns import lenient_cast
from loanlens.session import checkpointed, has_data_files


class SchemaConflict(ValueError):
    """An append would mix incompatible column sets or types in one folder."""


# Text that a number gives back as it was: no leading zeros or plus sign, and few enough digits.
WHOLE_NUMBER = r"^(0|-?[1-9]\d{0,17})\z"
DECIMAL_NUMBER = r"^(?=.{1,18}\z)-?(0|[1-9]\d*)(\.\d+)?([eE]-?\d{1,2})?\z"


def read_csv_feed(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read CSV files with a header, without changing a value.

    With a schema, columns are bound by name, whatever their order and letter
    case. A missing column raises :class:`SchemaConflict`, and a field that
    doesn't fit its declared type fails the job that reads it. Columns that the
    schema doesn't list come last, as text. Without a schema, a column becomes a
    number if every field in it is one and keeps its digits (an extra pass);
    all others stay text, codes such as ``007`` and times included.

    All files of a folder must have the same header.
    """
    delivered = spark.read.option("header", "true").csv(path).columns
    reader = spark.read.option("header", "true").option("enforceSchema", "false").option("mode", "FAILFAST")
    if schema is None:
        text = reader.schema(StructType([StructField(c, StringType()) for c in delivered])).csv(path)
        return text.select(*[F.col(f"`{c}`").cast(kind).alias(c) for c, kind in _number_types(text).items()])
    declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    missing = [f.name for f in declared.fields if f.name.lower() not in {c.lower() for c in delivered}]
    if missing:
        raise SchemaConflict(f"{path} lacks declared columns {missing}")
    types = {f.name.lower(): f for f in declared.fields}
    fields = [StructField(types[c.lower()].name, types[c.lower()].dataType) if c.lower() in types else StructField(c, StringType()) for c in delivered]
    extra = [c for c in delivered if c.lower() not in types]
    return reader.schema(StructType(fields)).csv(path).select(*[f"`{c}`" for c in [*declared.names, *extra]])


def _number_types(text: DataFrame) -> dict[str, str]:
    """For each text column, ``bigint`` or ``double`` if all its fields can be that unchanged, else ``string``."""
    if not text.columns:
        return {}
    fits = [F.coalesce(F.every(F.coalesce(F.col(f"`{c}`").rlike(pattern), F.lit(True))), F.lit(False)) & (F.count(f"`{c}`") > 0) for c in text.columns for pattern in (WHOLE_NUMBER, DECIMAL_NUMBER)]
    found = text.agg(*[fit.alias(f"c{i}") for i, fit in enumerate(fits)]).first()
    return {c: "bigint" if found[2 * i] else "double" if found[2 * i + 1] else "string" for i, c in enumerate(text.columns)}


def read_json_config(spark: SparkSession, path: str) -> Any:
    """Decode a JSON config file read whole through Spark's file layer.

    The file is configuration (a few KB), so it is decoded on the driver
    with ``json``; nothing is merged or re-typed the way a JSON table scan
    would merge keys across objects.
    """
    rows = spark.read.text(path, wholetext=True).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one JSON config file at {path}, found {len(rows)}")
    return json.loads(rows[0][0])


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read every Parquet file in a folder (no schema merging)."""
    return spark.read.parquet(path)


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def same_shape(one: StructType, other: StructType) -> bool:
    """Whether two schemas have the same columns (in any letter case) and types, in order."""
    return _shape(one) == _shape(other)


def check_append_compatible(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Fail before writing if the folder already holds data of another shape."""
    if not has_data_files(spark, path):
        return
    existing = spark.read.parquet(path).schema
    if _shape(existing) != _shape(df.schema):
        raise SchemaConflict(
            f"{path} holds columns {_shape(existing)}; new rows have {_shape(df.schema)}"
        )


def append_parquet(
    spark: SparkSession, df: DataFrame, path: str, check: bool = True, partition_by: list[str] | None = None
) -> None:
    """Append rows as new Parquet files; writing twice doubles the rows.

    ``partition_by`` lays the folder out by those columns, so readers that
    filter on them skip whole partitions.
    """
    if check:
        check_append_compatible(spark, df, path)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole folder with these rows (optionally laid out by ``partition_by``)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


CORRUPT = "_corrupt_record"


def parse_typed_csv(
    spark: SparkSession, path: str, schema: StructType, plain: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """Parse CSV against a declared schema; split records that fit from those that do not.

    A record is corrupt when a non-empty field does not convert to its
    declared type; empty fields are NULL. The full parse (every column plus
    the corrupt-record text) is checkpointed before splitting, because the
    CSV reader only converts the columns a query needs and a later
    projection would otherwise change which rows count as corrupt.
    Fields named in ``plain`` must be plain decimal numbers: no exponents,
    ``NaN``, ``Infinity`` or type suffixes, which the CSV reader accepts.
    Returns ``(kept, corrupt)``: kept rows in declared columns and types,
    and the raw text of each corrupt record.
    """
    fields = [StructField(f.name, StringType()) if f.name in plain else f for f in schema.fields]
    with_corrupt = StructType(fields).add(CORRUPT, "string")
    parsed = (
        spark.read.option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .schema(with_corrupt)
        .csv(path)
    )
    numbers = {f.name: lenient_cast(F.col(f.name), StringType(), f.dataType) for f in schema.fields if f.name in plain}
    for name, number in numbers.items():
        bad = (F.trim(name) != "") & number.isNull()
        parsed = parsed.withColumn(CORRUPT, F.when(bad, F.coalesce(CORRUPT, F.to_csv(F.struct(*schema.names)))).otherwise(F.col(CORRUPT)))
    parsed = checkpointed(parsed.withColumns(numbers) if numbers else parsed)
    kept = parsed.where(F.col(CORRUPT).isNull()).select(*[f.name for f in schema.fields])
    corrupt = parsed.where(F.col(CORRUPT).isNotNull()).select(CORRUPT)
    return kept, corrupt
