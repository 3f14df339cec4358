"""Landing that can be checked, retried and repaired.

Bronze tables here are stored tables (:mod:`loanlens.sources.stored`): a load
appears in one step, so a run that stops leaves whole loads only.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, _parse_datatype_string

from loanlens.config import NUMBER_TEXT, landing_schemas
from loanlens.functions.columns import lenient_cast
from loanlens.functions.lineage import run_timestamp
from loanlens.plans.marts import MARTS
from loanlens.plans.pipeline import SourceSpec, gold_build, ingest_feed, publish_marts, read_manifest, read_rule_file, silver_refresh
from loanlens.sources.stored import StoredTable, read_stored


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def delivered_columns(spark: SparkSession, source: str, path: str, declared: Mapping[str, str]) -> DataFrame:
    """Each declared or delivered column of CSV files: ``ok``, ``missing`` or ``unexpected``, and its ill-typed fields.

    Names match in any order and letter case. Empty fields fit every type.
    """
    text = spark.read.option("header", "true").csv(path)
    delivered = {c.lower(): c for c in text.columns}
    counts = []
    for name, kind in declared.items():
        if name.lower() in delivered:
            field = F.col(f"`{delivered[name.lower()]}`")
            number = lenient_cast(field, StringType(), _parse_datatype_string("double"))
            value = number if kind == NUMBER_TEXT else field.try_cast(kind)
            counts.append((name, F.count(F.when((field != "") & value.isNull(), 1))))
    totals = text.agg(F.lit(0).alias("_"), *[count.alias(name) for name, count in counts])
    known = {name.lower() for name in declared}
    states = [F.struct(F.lit(name).alias("column_name"), F.lit("ok").alias("state"), F.col(f"`{name}`").alias("bad_values")) for name, _ in counts]
    absent = [(name, "missing") for name in declared if name.lower() not in delivered]
    absent += [(name, "unexpected") for name in text.columns if name.lower() not in known]
    states += [F.struct(F.lit(name).alias("column_name"), F.lit(state).alias("state"), F.lit(None).cast("bigint").alias("bad_values")) for name, state in absent]
    return totals.select(F.lit(source).alias("source"), F.inline(F.array(*states)))


def feed_schema_check(spark: SparkSession, manifest_path: str, declared: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Compare every feed of a manifest with its declared columns; nothing lands.

    Returns ``source``, ``column_name``, ``state`` and ``bad_values``. Landing
    with declared schemas refuses feeds with a missing column and binds the
    others by name.
    """
    return _union([delivered_columns(spark, spec.source_name, spec.input_path, declared[spec.source_name]) for spec in read_manifest(spark, manifest_path)])


def delivery_mark(spark: SparkSession, path: str) -> str:
    """Path and content of a delivery: the same file again has the same mark, a new file under the old name another one."""
    lines = spark.read.text(path)
    row = lines.agg(F.count("*"), F.sum(F.xxhash64("value").cast("decimal(38,0)")), F.sum(F.hash("value").cast("long"))).first()
    return f"{path} {row[0]} {row[1]} {row[2]}"


def land_new_deliveries(spark: SparkSession, manifest_path: str, schemas: Mapping[str, str] | None = None) -> list[str]:
    """Land each feed whose file was not landed before; returns the names of these feeds.

    The table's version records the delivery along with its rows, so a retry
    after a stop loads what is missing and nothing twice.
    """
    ingested_at, landed = run_timestamp(), []
    for spec in read_manifest(spark, manifest_path):
        mark = delivery_mark(spark, spec.input_path)
        version = StoredTable(spark, spec.output_path).current()
        if version is None or mark not in version.notes:
            ingest_feed(spark, spec, ingested_at, (schemas or {}).get(spec.source_name), stored=True, note=mark)
            landed.append(spec.source_name)
    return landed


def rebuild_marts(spark: SparkSession, rules_path: str, gold_root: str) -> str:
    """Rebuild silver from bronze and all marts from silver; returns silver's root folder."""
    silver_refresh(spark, rules_path).collect()
    roots = {rules.output_path.rstrip("/").rsplit("/", 1)[0] for rules in read_rule_file(spark, rules_path)}
    if len(roots) != 1:
        raise ValueError("gold expects all silver folders under one root")
    root = roots.pop()
    gold_build(spark, root, gold_root).collect()
    return root


def scheduled_refresh(spark: SparkSession, manifest_path: str, rules_path: str, gold_root: str, database: str | None = None) -> DataFrame:
    """Periodic refresh from landing files to published marts, safe to retry.

    The manifest names one fixed path per feed; each delivery replaces the file
    there. A delivery lands once, however often the job runs. Silver and gold
    are rebuilt from all of bronze. The first failing stage stops the run.
    Returns ``layer``, ``table_name`` and ``row_count`` of every stored table.
    """
    land_new_deliveries(spark, manifest_path, landing_schemas())
    silver_root = rebuild_marts(spark, rules_path, gold_root)
    publish_marts(spark, gold_root, database).collect()
    specs = read_manifest(spark, manifest_path)
    stored = [("bronze", spec.source_name, spec.output_path) for spec in specs]
    stored += [("silver", spec.source_name, f"{silver_root}/{spec.source_name}") for spec in specs]
    stored += [("gold", mart, f"{gold_root.rstrip('/')}/{mart}") for mart in MARTS]
    return _union([
        read_stored(spark, path).agg(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.count("*").alias("row_count")) for layer, name, path in stored
    ])


def _without_later_loads(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    table = StoredTable(spark, spec.output_path)
    before = table.read()
    loads = before.groupBy("source_file", "ingestion_timestamp").agg(F.count("*").alias("rows"))
    found = loads.agg(F.count_distinct("ingestion_timestamp").alias("loads"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.count_distinct("source_file").alias("files"), F.count("*").alias("pairs")).first()
    if found["pairs"] > found["files"]:
        first = loads.groupBy("source_file").agg(F.min("ingestion_timestamp").alias("ingestion_timestamp"))
        # one short row per file is sent to the rows; dealt out by file, all rows of a large one would meet in one task
        table.replace(before.join(F.broadcast(first), ["source_file", "ingestion_timestamp"], "left_semi").select(*before.columns))
    return table.read().agg(
        F.lit(spec.source_name).alias("source"), F.lit(found["loads"]).cast("bigint").alias("loads_found"), F.lit(found["rows"]).cast("bigint").alias("rows_before"), F.count("*").alias("rows_after")
    )


def double_load_repair(spark: SparkSession, manifest_path: str, rules_path: str, gold_root: str) -> DataFrame:
    """Take back repeated loads of the same file from bronze, then rebuild silver and the marts.

    Of each source file only the earliest load stays. This suits files that
    never change under their name. A repaired table is switched in one step, so
    a stop leaves it either as it was or repaired; another run does the rest.
    Returns ``source``, ``loads_found``, ``rows_before`` and ``rows_after``.
    """
    report = _union([_without_later_loads(spark, spec) for spec in read_manifest(spark, manifest_path)])
    rebuild_marts(spark, rules_path, gold_root)
    return report


def bronze_compaction(spark: SparkSession, manifest_path: str, file_bytes: int = 128 << 20) -> DataFrame:
    """Merge the small files of many loads into files of about ``file_bytes``, without changing a row.

    Readers switch to the merged files in one step, and the table still knows
    which deliveries it holds. The files that were replaced are emptied once all
    tables are done; run this when no long query still reads them. Returns
    ``source``, ``rows_before``, ``rows_after``, ``files_before`` and ``files_after``.
    """
    tables = {spec.source_name: StoredTable(spark, spec.output_path) for spec in read_manifest(spark, manifest_path)}
    report = []
    for name, table in tables.items():
        rows, sizes = table.read().count(), table.file_sizes()
        wanted = max(1, round(sum(sizes) / file_bytes))
        if len(sizes) > wanted:
            table.replace(table.read().repartition(wanted))
        report.append((name, rows, table.read().count(), len(sizes), len(table.file_sizes())))
    for table in tables.values():
        table.clear_old()
    return spark.createDataFrame(report, "source string, rows_before bigint, rows_after bigint, files_before bigint, files_after bigint")
