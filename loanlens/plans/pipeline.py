"""Bronze, silver and gold jobs, publication, and the end-to-end refresh.

Each job takes its folders and config files as arguments, reads and writes
through Spark's file layer, and returns a small summary DataFrame computed
from what it wrote.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import Any, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.lineage import add_lineage, run_timestamp
from loanlens.operators.cleaning import CleanRules, clean
from loanlens.plans.marts import MARTS, build_marts, inst_late_avg
from loanlens.session import checkpointed, has_data_files
from loanlens.sources.catalog import create_external_table, create_external_view
from loanlens.sources.files import append_parquet, check_append_compatible, read_csv_feed, read_json_config
from loanlens.sources.stored import StoredTable, read_stored
from loanlens.streaming.ingest import ingest_new_files


@dataclass(frozen=True)
class SourceSpec:
    """One manifest entry: a feed's name, landing path and bronze folder."""

    source_name: str
    input_path: str
    output_path: str

    @classmethod
    def from_obj(cls, obj: Mapping[str, Any]) -> "SourceSpec":
        return cls(str(obj["source_name"]), str(obj["input_path"]), str(obj["output_path"]))


def read_manifest(spark: SparkSession, path: str) -> list[SourceSpec]:
    """Manifest file: a JSON array of {source_name, input_path, output_path}."""
    decoded = read_json_config(spark, path)
    if isinstance(decoded, Mapping):
        decoded = [decoded]
    return [SourceSpec.from_obj(o) for o in decoded]


def read_rule_file(spark: SparkSession, path: str) -> list[CleanRules]:
    """Rule file: a JSON array of rule sets with input and output folders."""
    decoded = read_json_config(spark, path)
    if isinstance(decoded, Mapping):
        decoded = [decoded]
    return [CleanRules.from_obj(o) for o in decoded]


_BRONZE_SUMMARY = "source string, files bigint, rows_written bigint"


def ingest_feed(
    spark: SparkSession, spec: SourceSpec, ingested_at: dt.datetime, schema=None, stored: bool = False, note: str | None = None
) -> DataFrame:
    """Land one feed: CSV scan, lineage columns, schema check, Parquet append.

    With ``stored``, bronze is a :class:`StoredTable`: rows appear in one step,
    together with ``note``. Returns this run's rows of the feed in bronze (found
    by its ingestion time), from which the summary is computed.
    """
    landed = add_lineage(read_csv_feed(spark, spec.input_path, schema), spec.source_name, ingested_at)
    if stored:
        StoredTable(spark, spec.output_path).append(landed, note)
    else:
        check_append_compatible(spark, landed, spec.output_path)
        append_parquet(spark, landed, spec.output_path, check=False)
    stamp = F.lit(ingested_at).cast("timestamp")
    return read_stored(spark, spec.output_path).where(F.col("ingestion_timestamp") == stamp)


def bronze_ingest(
    spark: SparkSession, manifest_path: str, schemas: Mapping[str, Any] | None = None, stored: bool = False
) -> DataFrame:
    """Land every feed of a manifest into its append-only bronze folder.

    ``schemas`` declares columns by feed name (``config.landing_schemas()`` for
    the six credit feeds); other feeds land as described for
    :func:`read_csv_feed`. Either way no value changes. Feeds run in manifest order; the first failure stops the job and feeds
    already written stay written. Returns one row per feed: source, files
    (distinct source files landed in this run) and rows_written.
    """
    ingested_at = run_timestamp()
    parts = []
    for spec in read_manifest(spark, manifest_path):
        schema = (schemas or {}).get(spec.source_name)
        written = ingest_feed(spark, spec, ingested_at, schema, stored)
        parts.append(
            written.agg(
                F.lit(spec.source_name).alias("source"),
                F.count_distinct("source_file").alias("files"),
                F.count(F.lit(1)).alias("rows_written"),
            )
        )
    if not parts:
        return spark.createDataFrame([], _BRONZE_SUMMARY)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def silver_refresh(spark: SparkSession, rules_path: str, parallelism: int = 4) -> DataFrame:
    """Rebuild every silver table from all of its bronze folder, by the rule file.

    Rename, cast, then drop rows missing required columns; overwrite the
    silver folder. Feeds are independent, so up to ``parallelism`` of them
    are rebuilt at once. Returns one row per feed: source, rows_in (bronze
    rows) and rows_out (rows now in silver), counted from the stored files.
    """

    def rebuild(rules: CleanRules) -> DataFrame:
        clean(read_stored(spark, rules.input_path), rules).write.mode("overwrite").parquet(rules.output_path)
        rows_in = read_stored(spark, rules.input_path).agg(F.count(F.lit(1))).scalar()
        return spark.read.parquet(rules.output_path).agg(
            F.lit(rules.source_name).alias("source"), rows_in.alias("rows_in"), F.count(F.lit(1)).alias("rows_out")
        )

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(rebuild, read_rule_file(spark, rules_path)))
    return reduce(lambda a, b: a.unionByName(b), parts)


def _count(spark: SparkSession, path: str) -> int:
    if not has_data_files(spark, path):
        return 0
    return spark.read.parquet(path).count()


def gold_build(
    spark: SparkSession, silver_root: str, gold_root: str, mode: str = "overwrite", parallelism: int = 4
) -> DataFrame:
    """Write the nine marts from silver folders ``<silver_root>/<feed>`` to ``<gold_root>/<mart>``.

    Customer lateness feeds three marts; it is computed once and
    checkpointed to the shared checkpoint folder, then reused. The marts
    are independent, so up to ``parallelism`` of their write jobs run at
    once (Spark schedules jobs from several threads side by side); a
    failing mart fails the build. ``mode`` is ``overwrite`` (default) or
    ``append``. Returns mart and rows written (the folder's row count after
    the write, less the count before it when appending).
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")

    def silver(name: str) -> DataFrame:
        return read_stored(spark, f"{silver_root.rstrip('/')}/{name}")

    lateness = checkpointed(inst_late_avg(silver("installments_payments")))
    marts = build_marts(silver, lateness)

    def write(name: str) -> DataFrame:
        target = f"{gold_root.rstrip('/')}/{name}"
        before = _count(spark, target) if mode == "append" else 0
        columns = [c for c, _ in MARTS[name].columns]
        marts[name].select(*columns).write.mode(mode).parquet(target)
        # counted from the written files (Parquet footers)
        return spark.read.parquet(target).agg(
            F.lit(name).alias("mart"), (F.count(F.lit(1)) - F.lit(before)).cast("bigint").alias("row_count")
        )

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(write, marts))
    return reduce(lambda a, b: a.unionByName(b), parts)


def publish_marts(
    spark: SparkSession, gold_root: str, database: str | None = None, as_views: bool = False
) -> DataFrame:
    """Create or replace one external table per mart over its gold folder.

    Each table declares the mart's columns and types; a declared column the
    files lack is an error. No data is copied or deleted. With
    ``as_views`` the names are session-scoped temporary views instead of
    catalog tables. Returns table_name, column_count and row_count (rows the
    table returns).
    """
    parts = []
    for name, spec in MARTS.items():
        folder = f"{gold_root.rstrip('/')}/{name}"
        if as_views:
            qname = create_external_view(spark, spec.table, spec.columns, folder)
        else:
            qname = create_external_table(spark, spec.table, spec.columns, folder, database)
        parts.append(
            spark.table(qname).agg(
                F.lit(spec.table).alias("table_name"),
                F.lit(len(spec.columns)).cast("int").alias("column_count"),
                F.count(F.lit(1)).alias("row_count"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def bronze_ingest_new_files(
    spark: SparkSession, manifest_path: str, checkpoint_root: str, schemas: Mapping[str, Any] | None = None
) -> None:
    """Repeat-safe landing of every manifest feed: only files not loaded before.

    Each feed runs the file-stream ingest with its own checkpoint under
    ``checkpoint_root``. A feed without a declared schema gets the one
    Spark infers from its landing files (CSV streams need a schema up
    front). Its bronze folder is owned by the stream.
    """
    for spec in read_manifest(spark, manifest_path):
        schema = (schemas or {}).get(spec.source_name)
        if schema is None:
            schema = read_csv_feed(spark, spec.input_path).schema
        ingest_new_files(
            spark, spec.input_path, schema, spec.source_name, spec.output_path,
            f"{checkpoint_root.rstrip('/')}/{spec.source_name}",
        )


def end_to_end_refresh(
    spark: SparkSession,
    manifest_path: str,
    rules_path: str,
    gold_root: str,
    database: str | None = None,
    gold_mode: str = "overwrite",
    repeat_safe: bool = False,
    checkpoint_root: str | None = None,
) -> DataFrame:
    """Landing CSV to published marts in one session: bronze, silver, gold, publish.

    Stops at the first failing stage. By default bronze appends: running
    this twice on the same landing files doubles bronze and therefore
    every sum and count downstream. With ``repeat_safe`` bronze is landed
    by the file-stream ingest (checkpoints under ``checkpoint_root``), so a
    rerun loads only new files and leaves the marts as they were.
    """
    if repeat_safe:
        if not checkpoint_root:
            raise ValueError("repeat_safe needs a checkpoint_root that outlives the run")
        bronze_ingest_new_files(spark, manifest_path, checkpoint_root)
    else:
        bronze_ingest(spark, manifest_path).collect()
    silver_refresh(spark, rules_path).collect()
    rules = read_rule_file(spark, rules_path)
    silver_roots = {r.output_path.rstrip("/").rsplit("/", 1)[0] for r in rules}
    if len(silver_roots) != 1:
        raise ValueError("gold expects all silver folders under one root")
    built = gold_build(spark, silver_roots.pop(), gold_root, gold_mode)
    publish_marts(spark, gold_root, database).collect()
    return built
