"""Monthly POS and credit-card snapshots: latest state, gaps, rolling sums, trends, DPD."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.operators.versions import latest_per_key
from loanlens.plans.feeds import raw_feed

LOAN = "SK_ID_PREV"
MONTH = "MONTHS_BALANCE"


def monthly_rows(snapshots: DataFrame) -> DataFrame:
    """One row per (loan, month), hash-partitioned by loan.

    Rows equal in loan and month are identical, so any survivor will do.
    Repeats are collapsed first with map-side combining, so a large group
    of copies never lands in one task; the distinct months are then
    partitioned by loan, and later per-loan windows and aggregates reuse
    that partitioning (a loan's history is bounded by its months).
    """
    return snapshots.dropDuplicates([LOAN, MONTH]).repartition(LOAN)


def pos_history_gaps(pos: DataFrame) -> DataFrame:
    """Per POS loan: first and last month, months reported, months missing inside the span."""
    return (
        pos.groupBy(F.col(LOAN).cast("bigint").alias(LOAN))
        .agg(
            F.min(MONTH).cast("int").alias("first_month"),
            F.max(MONTH).cast("int").alias("last_month"),
            F.count_distinct(MONTH).alias("months_reported"),
        )
        .withColumn(
            "missing_months",
            (F.col("last_month") - F.col("first_month") + 1 - F.col("months_reported")).cast("bigint"),
        )
    )


def pos_latest_snapshot(pos: DataFrame) -> DataFrame:
    """The latest monthly row of every POS loan."""
    return latest_per_key(pos, LOAN, MONTH).select(
        LOAN, "SK_ID_CURR", MONTH, "CNT_INSTALMENT_FUTURE", "NAME_CONTRACT_STATUS", "SK_DPD"
    )


def cc_latest_snapshot(cards: DataFrame) -> DataFrame:
    """The latest monthly row of every credit card."""
    return latest_per_key(cards, LOAN, MONTH).select(
        LOAN, "SK_ID_CURR", MONTH, "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL", "AMT_DRAWINGS_CURRENT"
    )


def cc_rolling_drawings(cards: DataFrame, months: int = 3) -> DataFrame:
    """Per card and month: drawings over that month and the two before it (missing months add nothing)."""
    frame = Window.partitionBy(LOAN).orderBy(MONTH).rangeBetween(-(months - 1), 0)
    return monthly_rows(cards).select(
        F.col(LOAN).cast("bigint").alias(LOAN),
        F.col(MONTH),
        F.sum(F.col("AMT_DRAWINGS_CURRENT").cast("double")).over(frame).alias("drawings_3m"),
    )


def credit_limit_changes(cards: DataFrame) -> DataFrame:
    """Per card: how often the limit changed from one reported month to the next, and its range."""
    prev = F.lag("AMT_CREDIT_LIMIT_ACTUAL").over(Window.partitionBy(LOAN).orderBy(MONTH))
    months = monthly_rows(cards).withColumn("_prev_limit", prev)
    changed = F.col("_prev_limit").isNotNull() & ~F.col("AMT_CREDIT_LIMIT_ACTUAL").eqNullSafe(F.col("_prev_limit"))
    return months.groupBy(F.col(LOAN).cast("bigint").alias(LOAN)).agg(
        F.count(F.when(changed, 1)).alias("limit_changes"),
        F.min("AMT_CREDIT_LIMIT_ACTUAL").cast("bigint").alias("min_limit"),
        F.max("AMT_CREDIT_LIMIT_ACTUAL").cast("bigint").alias("max_limit"),
    )


def cc_balance_trend(cards: DataFrame, last_months: int = 6) -> DataFrame:
    """Per card: balance change over its last six reported months and their average balance."""
    recent = Window.partitionBy(LOAN).orderBy(F.col(MONTH).desc())
    kept = monthly_rows(cards).withColumn("_recency", F.row_number().over(recent)).where(F.col("_recency") <= last_months)
    summary = kept.groupBy(F.col(LOAN).cast("bigint").alias(LOAN)).agg(
        F.count(F.lit(1)).cast("int").alias("months_used"),
        F.min_by("AMT_BALANCE", MONTH).alias("first_balance"),
        F.max_by("AMT_BALANCE", MONTH).alias("last_balance"),
        F.avg("AMT_BALANCE").alias("avg_balance"),
    )
    return summary.select(
        LOAN,
        "months_used",
        "first_balance",
        "last_balance",
        (F.col("last_balance") - F.col("first_balance")).alias("balance_change"),
        "avg_balance",
    )


def _dpd(snapshots: DataFrame, prefix: str) -> DataFrame:
    return snapshots.dropDuplicates([LOAN, MONTH]).groupBy(F.col("SK_ID_CURR").cast("bigint").alias("SK_ID_CURR")).agg(
        F.max("SK_DPD").cast("int").alias(f"{prefix}_max_dpd"),
        F.count(F.when(F.col("SK_DPD") > 0, 1)).alias(f"{prefix}_months_dpd"),
    )


def dpd_summary(pos: DataFrame, cards: DataFrame) -> DataFrame:
    """Per customer: worst days past due and months in arrears, from POS and card snapshots."""
    joined = _dpd(pos, "pos").join(_dpd(cards, "cc"), "SK_ID_CURR", "full_outer")
    return joined.select(
        "SK_ID_CURR",
        "pos_max_dpd",
        F.coalesce(F.col("pos_months_dpd"), F.lit(0)).cast("bigint").alias("pos_months_dpd"),
        "cc_max_dpd",
        F.coalesce(F.col("cc_months_dpd"), F.lit(0)).cast("bigint").alias("cc_months_dpd"),
    )


def collections_queue(pos: DataFrame, cards: DataFrame, installments: DataFrame, min_dpd: int = 30) -> DataFrame:
    """Customers with a loan now more than 30 days past due, for collections work lists.

    A loan is in arrears when its latest monthly snapshot (POS loans and
    cards alike) has SK_DPD above ``min_dpd``. Per such customer:
    loans_in_arrears, worst_dpd, and last_payment_ts (their latest
    instalment payment, NULL if none). Everything is aggregated per loan or
    customer before the join, so a customer with many loans or payments is
    one row on each side.
    """
    latest = pos_latest_snapshot(pos).select("SK_ID_CURR", "SK_DPD").unionByName(
        latest_per_key(cards, LOAN, MONTH).select("SK_ID_CURR", "SK_DPD")
    )
    arrears = latest.where(F.col("SK_DPD") > min_dpd).groupBy(F.col("SK_ID_CURR").cast("bigint").alias("SK_ID_CURR")).agg(
        F.count(F.lit(1)).alias("loans_in_arrears"), F.max("SK_DPD").cast("int").alias("worst_dpd")
    )
    last_paid = installments.where(F.col("SK_ID_CURR").isNotNull()).groupBy(
        F.col("SK_ID_CURR").cast("bigint").alias("SK_ID_CURR")
    ).agg(F.max("PAYMENT_TS").alias("last_payment_ts"))
    return arrears.join(last_paid, "SK_ID_CURR", "left")


# --- runners over a folder of feed tables -------------------------------------


def run_pos_history_gaps(spark: SparkSession, root: str) -> DataFrame:
    return pos_history_gaps(raw_feed(spark, root, "pos_cash_balance"))


def run_pos_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return pos_latest_snapshot(raw_feed(spark, root, "pos_cash_balance"))


def run_cc_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return cc_latest_snapshot(raw_feed(spark, root, "credit_card_balance"))


def run_cc_rolling_drawings(spark: SparkSession, root: str) -> DataFrame:
    return cc_rolling_drawings(raw_feed(spark, root, "credit_card_balance"))


def run_credit_limit_changes(spark: SparkSession, root: str) -> DataFrame:
    return credit_limit_changes(raw_feed(spark, root, "credit_card_balance"))


def run_cc_balance_trend(spark: SparkSession, root: str) -> DataFrame:
    return cc_balance_trend(raw_feed(spark, root, "credit_card_balance"))


def run_dpd_summary(spark: SparkSession, root: str) -> DataFrame:
    return dpd_summary(raw_feed(spark, root, "pos_cash_balance"), raw_feed(spark, root, "credit_card_balance"))


def run_collections_queue(spark: SparkSession, root: str) -> DataFrame:
    return collections_queue(
        raw_feed(spark, root, "pos_cash_balance"),
        raw_feed(spark, root, "credit_card_balance"),
        raw_feed(spark, root, "installments_payments"),
    )
