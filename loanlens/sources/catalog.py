"""Catalog tables over Parquet folders: external tables and spec-driven loads."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _qualified(spark: SparkSession, name: str, database: str | None) -> str:
    """Database-qualified name, so a temporary view of the same name never shadows the table."""
    return f"{database or spark.catalog.currentDatabase()}.{name}"


def _table_type(spark: SparkSession, qname: str) -> str | None:
    if not spark.catalog.tableExists(qname):
        return None
    return spark.catalog.getTable(qname).tableType


def declared_columns_present(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]]) -> None:
    """Fail unless every declared column exists in the files with a readable type."""
    found = {f.name.lower(): f.dataType for f in spark.read.parquet(path).schema.fields}
    missing = [c for c, _ in columns if c.lower() not in found]
    if missing:
        raise ValueError(f"declared columns {missing} are not in the files at {path}")
    for name, type_string in columns:
        want = _parse_datatype_string(type_string)
        have = found[name.lower()]
        if have != want:
            raise ValueError(f"column {name} is {have.simpleString()} in {path}, declared {type_string}")


def create_external_table(
    spark: SparkSession,
    name: str,
    columns: Sequence[tuple[str, str]],
    path: str,
    database: str | None = None,
) -> str:
    """Bind a table name and declared schema to a Parquet folder, in place.

    Re-issuing replaces the binding: an existing external table is dropped
    (its files stay) and created again. A managed table of that name is
    refused, because dropping it would delete data.
    """
    declared_columns_present(spark, path, columns)
    qname = _qualified(spark, name, database)
    kind = _table_type(spark, qname)
    if kind is not None and kind.upper() != "EXTERNAL":
        raise ValueError(f"{qname} exists as a {kind} table; refusing to drop it")
    if kind is not None:
        spark.sql(f"DROP TABLE {_quote(qname)}")
    ddl = ", ".join(f"`{c}` {t}" for c, t in columns)
    escaped = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {_quote(qname)} ({ddl}) USING parquet LOCATION '{escaped}'")
    return qname


def create_external_view(spark: SparkSession, name: str, columns: Sequence[tuple[str, str]], path: str) -> str:
    """Bind a session-scoped view name and declared schema to a Parquet folder.

    ``CREATE OR REPLACE`` is a single statement, so a reader never sees the
    name missing; nothing is written to a catalog and no data is copied.
    """
    declared_columns_present(spark, path, columns)
    ddl = ", ".join(f"`{c}` {t}" for c, t in columns)
    escaped = path.replace("'", "\\'")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` ({ddl}) USING parquet OPTIONS (path '{escaped}')")
    return name


@dataclass(frozen=True)
class TableSpec:
    """A catalog table's declared name, columns (in order) and write mode."""

    table: str
    columns: tuple[tuple[str, str], ...]
    mode: str = "create"
    database: str | None = None

    @classmethod
    def from_obj(cls, obj: Mapping[str, Any]) -> "TableSpec":
        cols = obj["columns"]
        if isinstance(cols, Mapping):
            pairs = tuple((str(k), str(v)) for k, v in cols.items())
        else:
            pairs = tuple((str(c["name"]), str(c["type"])) for c in cols)
        mode = str(obj.get("mode", "create")).lower()
        if mode not in ("create", "replace", "append"):
            raise ValueError(f"unknown write mode {mode!r}")
        return cls(str(obj["table"]), pairs, mode, obj.get("database"))


_SAVE_MODES = {"create": "errorifexists", "replace": "overwrite", "append": "append"}


def conform(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Declared columns only, in declared order, cast to declared types."""
    present = {c.lower(): c for c in df.columns}
    missing = [c for c, _ in columns if c.lower() not in present]
    if missing:
        raise ValueError(f"declared columns {missing} are not in the data")
    return df.select(*[F.col(present[c.lower()]).try_cast(t).alias(c) for c, t in columns])


def load_table(spark: SparkSession, df: DataFrame, spec: TableSpec, mode: str | None = None) -> DataFrame:
    """Write a DataFrame into a catalog table as its spec declares.

    ``create`` fails if the table exists, ``replace`` swaps the content,
    ``append`` adds rows. Returns the table.
    """
    chosen = (mode or spec.mode).lower()
    qname = _qualified(spark, spec.table, spec.database)
    conform(df, spec.columns).write.mode(_SAVE_MODES[chosen]).saveAsTable(qname)
    return spark.table(qname)
