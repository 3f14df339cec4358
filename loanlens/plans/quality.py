"""Data-quality jobs over the feeds: profiles, orphans, repeats, quarantine, load audit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DatetimeType, DoubleType, FloatType, NumericType

from loanlens.config import silver_rules
from loanlens.operators.cleaning import split_required
from loanlens.plans.feeds import raw_feed
from loanlens.session import fresh_work_dir

FEED_TABLES = (
    "loan_applications",
    "previous_application",
    "bureau",
    "bureau_balance",
    "installments_payments",
    "pos_cash_balance",
    "credit_card_balance",
)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _profile_value(df: DataFrame, name: str) -> Column:
    """The column with NULL for NaN; text and nested values as exact text."""
    col = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(~F.isnan(col), col)
    return col if isinstance(dtype, (NumericType, DatetimeType, BooleanType)) else col.cast("string")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULL (or NaN) rows and exact distinct non-NULL values.

    Each column is read and counted by itself, so a task holds the distinct
    values of one column at a time, and a frequent value costs one partial
    row per task.
    """
    parts = []
    for name in df.columns:
        per_value = df.groupBy(_profile_value(df, name).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_value.agg(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_count"),
            F.count("_v").alias("distinct_count"),
        ))
    return _union_all(parts)


# child table, child column, parent table, parent column
FOREIGN_KEYS = (
    ("previous_application", "SK_ID_CURR", "loan_applications", "SK_ID_CURR"),
    ("bureau", "SK_ID_CURR", "loan_applications", "SK_ID_CURR"),
    ("installments_payments", "SK_ID_CURR", "loan_applications", "SK_ID_CURR"),
    ("bureau_balance", "SK_ID_BUREAU", "bureau", "SK_ID_BUREAU"),
    ("installments_payments", "SK_ID_PREV", "previous_application", "SK_ID_PREV"),
    ("pos_cash_balance", "SK_ID_PREV", "previous_application", "SK_ID_PREV"),
    ("credit_card_balance", "SK_ID_PREV", "previous_application", "SK_ID_PREV"),
)


def orphan_rows(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, link: str) -> DataFrame:
    """NULL-key rows, orphan rows and orphan ids of one child-to-parent link.

    Child rows are first counted per key (map-side combined, so a hot key
    is one row), then anti-joined to the parent keys; NULL keys never match
    and are reported separately.
    """
    per_key = child.groupBy(F.col(child_col).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_col).alias("_k"))
    unmatched = per_key.join(parents, "_k", "left_anti")
    known = F.col("_k").isNotNull()
    return unmatched.agg(
        F.lit(link).alias("link"),
        F.coalesce(F.sum(F.when(~known, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(known, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.when(known, 1)).alias("orphan_ids"),
    )


def dedup_feed(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (NULL equal to NULL)."""
    return df.dropDuplicates()


def bronze_load_audit(bronze: DataFrame) -> DataFrame:
    """Per source and landing file: loads (distinct ingestion times), rows, loaded more than once."""
    return bronze.groupBy("source", "source_file").agg(
        F.count_distinct("ingestion_timestamp").alias("loads"), F.count(F.lit(1)).alias("rows")
    ).withColumn("double_loaded", F.col("loads") > 1)


# --- runners over a folder of feed tables -------------------------------------


def run_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return _union_all([column_profile(raw_feed(spark, root, t), t) for t in FEED_TABLES])


def run_orphan_report(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        parts.append(orphan_rows(raw_feed(spark, root, child), ccol, raw_feed(spark, root, parent), pcol, f"{child}.{ccol}"))
    return _union_all(parts)


def run_feed_dedup(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write a deduplicated copy of each feed to ``<out_root>/<feed>``; report rows in and out.

    Without ``out_root`` the copies go to a new folder of the work area.
    """
    out_root = out_root or fresh_work_dir(spark, "feed-dedup")
    parts = []
    for table in FEED_TABLES:
        raw = raw_feed(spark, root, table)
        target = f"{out_root}/{table}"
        dedup_feed(raw).write.mode("overwrite").parquet(target)
        rows_in = raw.agg(F.count(F.lit(1))).scalar()
        parts.append(
            spark.read.parquet(target).agg(
                F.lit(table).alias("table_name"), rows_in.alias("rows_in"), F.count(F.lit(1)).alias("rows_out")
            )
        )
    return _union_all(parts)


def run_required_key_quarantine(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Silver cleaning that sends rows failing the required-column rule to a quarantine table.

    Tables go to ``<out_root>/silver`` and ``<out_root>/quarantine``, or to a
    new folder of the work area.
    """
    out_root = out_root or fresh_work_dir(spark, "quarantine")
    parts = []
    for name, rules in silver_rules().items():
        kept, quarantined = split_required(raw_feed(spark, root, name), rules)
        kept.write.mode("overwrite").parquet(f"{out_root}/silver/{name}")
        quarantined.write.mode("overwrite").parquet(f"{out_root}/quarantine/{name}")
        held = spark.read.parquet(f"{out_root}/quarantine/{name}").agg(F.count(F.lit(1))).scalar()
        parts.append(
            spark.read.parquet(f"{out_root}/silver/{name}").agg(
                F.lit(name).alias("source"), F.count(F.lit(1)).alias("kept"), held.alias("quarantined")
            )
        )
    return _union_all(parts)
