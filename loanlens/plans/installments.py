"""Instalment payments: shortfalls, lateness shares, streaks, vintages, rolling counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import epoch_micros, month_start, safe_ratio
from loanlens.operators.ranking import with_min_rank, with_position
from loanlens.operators.sketches import heavy_hitters
from loanlens.operators.temporal import DAY_US, trailing_sums
from loanlens.plans.applications import application_latest_version
from loanlens.plans.feeds import raw_feed, silver_feed
from loanlens.plans.marts import inst_late_avg

LOAN = "SK_ID_PREV"


def _days_late():
    return F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")


def installment_shortfall(installments: DataFrame) -> DataFrame:
    """Per loan: instalments, those paid short of the amount due, and the total shortfall.

    Re-delivered rows are removed first, with copies combined map-side, so
    even a huge group of copies never reaches one task; both aggregation
    levels combine map-side too, so no loan or instalment is hot either.
    """
    rows = installments.dropDuplicates()
    per_instalment = rows.groupBy(LOAN, "NUM_INSTALMENT_NUMBER").agg(
        F.max("AMT_INSTALMENT").alias("_due"),
        F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("_paid"),
    )
    return per_instalment.groupBy(F.col(LOAN).cast("bigint").alias(LOAN)).agg(
        F.count(F.lit(1)).alias("instalments"),
        F.count(F.when(F.col("_paid") < F.col("_due"), 1)).alias("short_instalments"),
        F.sum(F.greatest(F.col("_due") - F.col("_paid"), F.lit(0.0))).alias("total_shortfall"),
    )


def late_payment_share(installments: DataFrame) -> DataFrame:
    """Per customer: payments, share paid late, share paid 30+ days late."""
    paid = installments.where(
        F.col("SK_ID_CURR").isNotNull() & F.col("DAYS_ENTRY_PAYMENT").isNotNull() & F.col("DAYS_INSTALMENT").isNotNull()
    )
    late = _days_late()
    return paid.groupBy(F.col("SK_ID_CURR").cast("bigint").alias("SK_ID_CURR")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.avg(F.when(late > 0, 1.0).otherwise(0.0)).alias("late_share"),
        F.avg(F.when(late >= 30, 1.0).otherwise(0.0)).alias("late30_share"),
    )


def late_payment_streak(installments: DataFrame) -> DataFrame:
    """Per loan: distinct instalments and the longest run of consecutive late instalments.

    Gaps and islands: a late instalment's number minus the late instalments so
    far is constant along a run of consecutive numbers. The window's
    partitioning by loan serves both counts. Rows without a loan id are no
    loan of their own, so they have no streak.
    """
    # combined map-side per instalment first, so repeated rows never pile up in one task
    late = F.coalesce(F.max(F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT")), F.lit(False))
    per_instalment = installments.groupBy(LOAN, "NUM_INSTALMENT_NUMBER").agg(late.alias("_late"))
    so_far = Window.partitionBy(LOAN).orderBy("NUM_INSTALMENT_NUMBER").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    island = F.when(F.col("_late"), F.col("NUM_INSTALMENT_NUMBER") - F.sum(F.col("_late").cast("int")).over(so_far))
    runs = per_instalment.withColumn("_island", island).groupBy(LOAN, "_late", "_island").agg(F.count(F.lit(1)).alias("_run"))
    counts = runs.groupBy(LOAN).agg(
        F.sum("_run").alias("instalments"),
        F.max(F.when(F.col("_late") & F.col(LOAN).isNotNull(), F.col("_run"))).alias("_longest"),
    )
    return counts.select(
        F.col(LOAN).cast("bigint").alias(LOAN),
        "instalments",
        F.coalesce(F.col("_longest"), F.lit(0)).cast("int").alias("longest_late_streak"),
    )


def vintage_late_rate(latest_applications: DataFrame, installments: DataFrame, late_days: int = 30) -> DataFrame:
    """Per monthly cohort of approved loans with payments: loans, bad loans (30+ days late once), rate."""
    loans = latest_applications.where(F.col("NAME_CONTRACT_STATUS") == "Approved").select(
        LOAN, month_start(F.col("APPLICATION_TS")).alias("cohort")
    )
    flags = installments.groupBy(LOAN).agg(F.max(_days_late() >= late_days).alias("_bad"))
    joined = loans.join(flags, LOAN, "inner")
    return joined.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count(F.when(F.col("_bad"), 1)).alias("bad_loans"),
    ).withColumn("bad_rate", safe_ratio(F.col("bad_loans"), F.col("loans")))


def rolling_late_payments(installments: DataFrame, window_days: int = 90) -> DataFrame:
    """Per customer and payment time: distinct payments and late payments in the trailing 90 days."""
    # repeated rows are removed with map-side combining, so a large group of
    # copies costs one row per task before the shuffle
    rows = (
        installments.where(F.col("SK_ID_CURR").isNotNull() & F.col("PAYMENT_TS").isNotNull())
        .dropDuplicates()
        .withColumn("_c", F.col("SK_ID_CURR").cast("bigint"))
        .withColumn("_t", epoch_micros(F.col("PAYMENT_TS")))
    )
    points = rows.groupBy(F.col("_c").alias("SK_ID_CURR"), "_t").agg(
        F.count(F.lit(1)).alias("payments_90d"),
        F.count(F.when(F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT"), 1)).alias("late_90d"),
    )
    sums = trailing_sums(points, "SK_ID_CURR", "_t", ["payments_90d", "late_90d"], window_days * DAY_US)
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return sums.select(
        "SK_ID_CURR",
        F.timestamp_add("MICROSECOND", F.col("_t"), epoch).alias("PAYMENT_TS"),
        F.col("payments_90d").cast("bigint"),
        F.col("late_90d").cast("bigint"),
    )


def monthly_payment_trend(installments: DataFrame) -> DataFrame:
    """Per payment month: payments, amount paid and change from the previous month with data."""
    paid = installments.where(F.col("SK_ID_CURR").isNotNull() & F.col("PAYMENT_TS").isNotNull())
    monthly = paid.groupBy(month_start(F.col("PAYMENT_TS")).alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("AMT_PAYMENT").alias("total")
    )
    # one row per calendar month: a bounded series
    return monthly.withColumn("change", F.col("total") - F.lag("total").over(Window.orderBy("month")))


def late_arrival_report(installments: DataFrame) -> DataFrame:
    """Per arrival month: records, arrivals over 1 and 7 days after payment, worst delay in hours."""
    delay = epoch_micros(F.col("RECEIVED_TS")) - epoch_micros(F.col("PAYMENT_TS"))
    rows = installments.where(F.col("PAYMENT_TS").isNotNull()).select(
        month_start(F.col("RECEIVED_TS")).alias("month"), delay.alias("_delay")
    )
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_delay") > DAY_US, 1)).alias("late_1d"),
        F.count(F.when(F.col("_delay") > 7 * DAY_US, 1)).alias("late_7d"),
        (F.max("_delay") / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )


def heavy_hitter_customers(installments: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with most instalment rows, with their share of all rows."""
    counts = (
        installments.where(F.col("SK_ID_CURR").isNotNull())
        .groupBy(F.col("SK_ID_CURR").cast("bigint").alias("SK_ID_CURR"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    total = counts.agg(F.sum("rows")).scalar()
    top = counts.orderBy(F.desc("rows"), F.asc("SK_ID_CURR")).limit(k)
    # rank is numbered over the k kept rows only
    rank = F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("SK_ID_CURR")))
    return top.select(rank.cast("int").alias("rank"), "SK_ID_CURR", "rows", (F.col("rows") / total).alias("share"))


def approx_heavy_hitters(installments: DataFrame, support: float = 0.01) -> DataFrame:
    """Customers holding at least 1% of rows, from one bounded-memory pass."""
    found = heavy_hitters(installments.where(F.col("SK_ID_CURR").isNotNull()), "SK_ID_CURR", support)
    return found.select(F.col("item").alias("SK_ID_CURR"), F.col("est_rows").cast("bigint"))


QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_days_late_quantiles(installments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of days late over all paid rows (rank error 1/accuracy)."""
    values = installments.select(_days_late().alias("x")).where(F.col("x").isNotNull())
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = values.agg(F.percentile_approx("x", qs, accuracy).alias("_v"))
    return est.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("days_late"))).alias("_p")).select(
        F.col("_p.q").cast("double").alias("q"), F.col("_p.days_late").cast("double").alias("days_late")
    )


def days_late_percentile(lateness: DataFrame) -> DataFrame:
    """Each customer's percentile rank of mean lateness (ties share the lowest rank)."""
    known = lateness.where(F.col("avg_days_late").isNotNull())
    ordered = with_position(known, [F.asc("avg_days_late"), F.asc("SK_ID_CURR")], "_pos")
    ranked = with_min_rank(ordered, "avg_days_late", "_pos", "_rank")
    # positions have no gaps, so the last one is the number of customers
    n = ordered.agg(F.max("_pos")).scalar()
    pct = F.when(n > 1, (F.col("_rank") - 1) / (n - 1)).otherwise(F.lit(0.0))
    return ranked.select("SK_ID_CURR", "avg_days_late", pct.cast("double").alias("pct_rank"))


# --- runners over a folder of feed tables -------------------------------------


def _inst(spark: SparkSession, root: str) -> DataFrame:
    return raw_feed(spark, root, "installments_payments")


def run_installment_shortfall(spark: SparkSession, root: str) -> DataFrame:
    return installment_shortfall(_inst(spark, root))


def run_late_payment_share(spark: SparkSession, root: str) -> DataFrame:
    return late_payment_share(_inst(spark, root))


def run_late_payment_streak(spark: SparkSession, root: str) -> DataFrame:
    return late_payment_streak(_inst(spark, root))


def run_vintage_late_rate(spark: SparkSession, root: str) -> DataFrame:
    latest = application_latest_version(raw_feed(spark, root, "previous_application"))
    return vintage_late_rate(latest, _inst(spark, root))


def run_rolling_late_payments(spark: SparkSession, root: str) -> DataFrame:
    return rolling_late_payments(_inst(spark, root))


def run_monthly_payment_trend(spark: SparkSession, root: str) -> DataFrame:
    return monthly_payment_trend(_inst(spark, root))


def run_late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return late_arrival_report(_inst(spark, root))


def run_heavy_hitter_customers(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitter_customers(_inst(spark, root))


def run_approx_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    return approx_heavy_hitters(_inst(spark, root))


def run_approx_days_late_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_days_late_quantiles(_inst(spark, root))


def run_days_late_percentile(spark: SparkSession, root: str) -> DataFrame:
    return days_late_percentile(inst_late_avg(silver_feed(spark, root, "installments_payments")))
