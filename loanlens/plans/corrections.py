"""Corrections of stored tables: erasing customers, releasing quarantined rows.

Tables are stored tables (:mod:`loanlens.sources.stored`). Every step can be
run again after a stop and then finishes what was begun.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.plans.landing import rebuild_marts
from loanlens.session import checkpointed
from loanlens.sources.stored import StoredTable

CUSTOMER, LOAN, CREDIT = "SK_ID_CURR", "SK_ID_PREV", "SK_ID_BUREAU"


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _keys_to_erase(tables: Mapping[str, DataFrame], customers: DataFrame) -> DataFrame:
    """The requested customers, and the loans and credits that stand on their rows."""
    asked = customers.select(F.col(CUSTOMER).cast("long").alias(CUSTOMER)).where(f"{CUSTOMER} is not null").distinct()
    keys = [asked.select(F.lit(CUSTOMER).alias("kind"), F.col(CUSTOMER).alias("id"))]
    for df in tables.values():
        for column in (LOAN, CREDIT):
            if {CUSTOMER, column} <= set(df.columns):
                linked = df.where(f"{column} is not null").join(asked, CUSTOMER, "left_semi")
                keys.append(linked.select(F.lit(column).alias("kind"), F.col(column).cast("long").alias("id")))
    return _union(keys).distinct()


def _without(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows that no key erases: by customer; by loan where the customer is NULL; by credit where there is no customer column."""
    ids = {kind: keys.where(F.col("kind") == kind).select(F.col("id").alias(f"_{kind}")) for kind in (CUSTOMER, LOAN, CREDIT)}
    if CUSTOMER not in df.columns:
        return df.join(ids[CREDIT], df[CREDIT] == F.col(f"_{CREDIT}"), "left_anti")
    kept = df.join(ids[CUSTOMER], df[CUSTOMER] == F.col(f"_{CUSTOMER}"), "left_anti")
    if LOAN in df.columns:
        kept = kept.join(ids[LOAN], (kept[LOAN] == F.col(f"_{LOAN}")) & kept[CUSTOMER].isNull(), "left_anti")
    return kept


def customer_erasure(
    spark: SparkSession, bronze: Mapping[str, str], customers: DataFrame, keys_path: str, rules_path: str, gold_root: str
) -> DataFrame:
    """Erase all records of some customers from every layer.

    ``bronze`` maps table names to stored tables. Loans and credits of the
    customers are collected first and kept at ``keys_path`` until the end:
    after a stop midway, rows that are known to belong to the customers only
    through rows already erased are still found. Then each bronze table switches
    to a version without the rows, and the files of older versions are emptied.
    Silver and the marts are rebuilt, and the keys are emptied too.

    Returns ``table_name``, ``rows_before``, ``rows_erased`` and ``rows_left``.
    """
    stored = {name: StoredTable(spark, path) for name, path in bronze.items()}
    keys_table = StoredTable(spark, keys_path)
    keys = _keys_to_erase({name: table.read() for name, table in stored.items()}, customers)
    if keys_table.current() is not None:
        keys = keys.union(keys_table.read()).distinct()
    keys_table.replace(keys)
    keys = keys_table.read()
    report = []
    for name, table in stored.items():
        before, kept = table.read(), _without(table.read(), keys)
        rows = before.count()
        folder = table.stage(kept)
        left = spark.read.parquet(f"{table.path}/{folder}").count()
        if left < rows:
            version = table.current()
            table.commit(version, (folder,), version.schema)
        table.clear_old()
        report.append((name, rows, rows - left, left))
    rebuild_marts(spark, rules_path, gold_root)
    keys_table.replace(keys.limit(0))
    keys_table.clear_old()
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_erased bigint, rows_left bigint")


def known_customers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per loan: how many customers its rows name, and one of them."""
    pairs = _union([df.where(f"{LOAN} is not null and {CUSTOMER} is not null").select(F.col(LOAN).cast("long").alias(LOAN), F.col(CUSTOMER).cast("long").alias(CUSTOMER)) for df in tables.values()])
    return pairs.distinct().groupBy(LOAN).agg(F.count("*").alias("known_customers"), F.min(CUSTOMER).alias("found"))


def _finish_release(quarantine: StoredTable, silver: StoredTable) -> None:
    """Take released rows out of quarantine if an earlier run stopped just before that."""
    version, notes = quarantine.current(), silver.current().notes
    begun = f"release from version {version.number}: rest in "
    for note in notes:
        if note.startswith(begun):
            quarantine.commit(version, (note.removeprefix(begun),), version.schema)


def quarantine_release(spark: SparkSession, quarantine: Mapping[str, str], silver: Mapping[str, str]) -> DataFrame:
    """Give quarantined loan records their customer back where other records of the loan name exactly one.

    Both arguments map table names to stored tables; customers are looked up in
    all tables of ``silver`` and ``quarantine``. Resolved rows are added to
    silver, and all others stay in quarantine. The step that adds them notes
    where the rest lies, so a run that stops in between is finished by the next
    one, and no row is lost or doubled.

    Returns, per ``source`` and ``SK_ID_PREV`` with quarantined rows,
    ``known_customers``, the recovered ``SK_ID_CURR`` (NULL if the rows stay)
    and ``quarantined_rows``.
    """
    held = {name: StoredTable(spark, path) for name, path in quarantine.items()}
    clean = {name: StoredTable(spark, path) for name, path in silver.items()}
    for name, table in held.items():
        _finish_release(table, clean[name])
    rows = {f"silver {name}": table.read() for name, table in clean.items()} | {f"held {name}": table.read() for name, table in held.items()}
    waiting = _union([table.read().select(F.col(LOAN).cast("long").alias(LOAN)) for table in held.values()]).distinct()
    known = checkpointed(waiting.join(known_customers(rows), LOAN, "left"))
    one = known.where("known_customers = 1").select(LOAN, "found")
    report = []
    for name, table in held.items():
        before, target = table.read(), clean[name]
        counts = before.groupBy(F.col(LOAN).cast("long").alias(LOAN)).agg(F.count("*").alias("quarantined_rows"))
        matched = counts.join(known, counts[LOAN].eqNullSafe(known[LOAN]), "left").drop(known[LOAN])
        report.append(checkpointed(matched.select(
            F.lit(name).alias("source"), LOAN, F.coalesce("known_customers", F.lit(0)).cast("bigint").alias("known_customers"),
            F.when(F.col("known_customers") == 1, F.col("found")).alias(CUSTOMER), "quarantined_rows",
        )))
        if one.join(counts, LOAN, "left_semi").isEmpty():
            continue
        columns = target.current().schema
        released = before.join(one, LOAN).withColumn(CUSTOMER, F.col("found")).select(*[F.col(f.name).cast(f.dataType) for f in columns.fields])
        version = table.current()
        rest = table.stage(before.join(one, LOAN, "left_anti").select(*before.columns))
        target.append(released, f"release from version {version.number}: rest in {rest}")
        table.commit(version, (rest,), version.schema)
    return _union(report)
