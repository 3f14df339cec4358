"""Bureau credits and their monthly arrears history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import safe_ratio
from loanlens.operators.ranking import with_position
from loanlens.plans.feeds import raw_feed, silver_feed
from loanlens.plans.marts import bureau_agg
from loanlens.session import fresh_work_dir

ARREARS_STATUSES = ("0", "1", "2", "3", "4", "5")


def bureau_worst_status(balance: DataFrame) -> DataFrame:
    """Per bureau credit: worst arrears status '0'..'5' ever seen and months reported."""
    status = F.col("STATUS")
    return (
        balance.where(F.col("SK_ID_BUREAU").isNotNull())
        .groupBy(F.col("SK_ID_BUREAU").cast("bigint").alias("SK_ID_BUREAU"))
        .agg(
            F.max(F.when(status.isin(*ARREARS_STATUSES), status)).alias("worst_status"),
            F.count_distinct("MONTHS_BALANCE").alias("months_reported"),
        )
    )


def first_severe_month(balance: DataFrame, status: str = "5") -> DataFrame:
    """Per credit that reached the severe status: its earliest such month and count of months."""
    return (
        balance.where(F.col("SK_ID_BUREAU").isNotNull() & (F.col("STATUS") == status))
        .groupBy(F.col("SK_ID_BUREAU").cast("bigint").alias("SK_ID_BUREAU"))
        .agg(
            F.min("MONTHS_BALANCE").cast("int").alias("first_severe_month"),
            F.count_distinct("MONTHS_BALANCE").alias("severe_months"),
        )
    )


def roll_rate_matrix(balance: DataFrame) -> DataFrame:
    """Transition counts between statuses of consecutive months of a credit.

    The distinct statuses of each credit-month (a handful at most) are kept
    together, and a window looks one reported month ahead.
    """
    months = (
        balance.where(
            F.col("SK_ID_BUREAU").isNotNull() & F.col("MONTHS_BALANCE").isNotNull() & F.col("STATUS").isNotNull()
        )
        .groupBy("SK_ID_BUREAU", "MONTHS_BALANCE")
        .agg(F.collect_set("STATUS").alias("_from"))
    )
    order = Window.partitionBy("SK_ID_BUREAU").orderBy("MONTHS_BALANCE")
    steps = months.select(
        "_from",
        F.lead("_from").over(order).alias("_to"),
        (F.lead("MONTHS_BALANCE").over(order) - F.col("MONTHS_BALANCE")).alias("_gap"),
    ).where(F.col("_gap") == 1)
    pairs = steps.select(F.explode("_from").alias("from_status"), "_to").select("from_status", F.explode("_to").alias("to_status"))
    counts = pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))
    # the matrix has one row per status pair: a bounded table
    per_from = Window.partitionBy("from_status")
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(per_from))


PIVOT_STATUSES = (("0", "months_s0"), ("1", "months_s1"), ("2", "months_s2"), ("3", "months_s3"),
                  ("4", "months_s4"), ("5", "months_s5"), ("C", "months_c"), ("X", "months_x"))


def bureau_status_pivot(balance: DataFrame, bureau: DataFrame) -> DataFrame:
    """Per customer: bureau months in each status, one column per status.

    Months are counted per credit first (map-side combined), then summed
    per owner after joining each credit to its bureau rows; this equals
    counting the month-level join, repeats included.
    """
    status = F.col("STATUS")
    per_credit = (
        balance.where(F.col("SK_ID_BUREAU").isNotNull())
        .groupBy("SK_ID_BUREAU")
        .agg(*[F.count(F.when(status == code, 1)).alias(name) for code, name in PIVOT_STATUSES],
             F.count(F.lit(1)).alias("months_total"))
    )
    owners = bureau.where(F.col("SK_ID_CURR").isNotNull() & F.col("SK_ID_BUREAU").isNotNull()).select(
        "SK_ID_BUREAU", F.col("SK_ID_CURR").cast("bigint").alias("SK_ID_CURR")
    )
    columns = [name for _, name in PIVOT_STATUSES] + ["months_total"]
    return (
        per_credit.join(owners, "SK_ID_BUREAU", "inner")
        .groupBy("SK_ID_CURR")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in columns])
    )


EXPOSURE_TYPES = (("Consumer credit", "debt_consumer"), ("Credit card", "debt_card"),
                  ("Car loan", "debt_car"), ("Mortgage", "debt_mortgage"))


def bureau_exposure_by_type(bureau: DataFrame) -> DataFrame:
    """Per customer: debt on active credits by credit type, plus an 'other' column."""
    active = bureau.where(F.col("SK_ID_CURR").isNotNull() & (F.col("CREDIT_ACTIVE") == "Active"))
    ctype = F.col("CREDIT_TYPE")
    debt = F.col("AMT_CREDIT_SUM_DEBT").cast("double")
    named = [code for code, _ in EXPOSURE_TYPES]
    other = ctype.isNull() | ~ctype.isin(*named)
    return active.groupBy(F.col("SK_ID_CURR").cast("bigint").alias("SK_ID_CURR")).agg(
        F.count(F.lit(1)).alias("active_credits"),
        *[F.sum(F.when(ctype == code, debt)).alias(name) for code, name in EXPOSURE_TYPES],
        F.sum(F.when(other, debt)).alias("debt_other"),
    )


def external_debt_trend(bureau: DataFrame, history: DataFrame, months: int = 6) -> DataFrame:
    """Per customer and month with a report: total debt at other lenders, and its growth in half a year.

    A credit's debt stands until its next report, so each report changes the
    customer's total by the difference from the one before. Totals are running
    sums of these changes, which hold one row per customer and month.
    """
    cents = F.round(F.col("AMT_DEBT") * 100).cast("long")
    reports = history.where("AMT_DEBT is not null").groupBy("SK_ID_BUREAU", "MONTHS_BALANCE").agg(F.max(cents).alias("cents"))
    before = F.lag("cents").over(Window.partitionBy("SK_ID_BUREAU").orderBy("MONTHS_BALANCE"))
    changes = reports.select("SK_ID_BUREAU", "MONTHS_BALANCE", (F.col("cents") - F.coalesce(before, F.lit(0))).alias("cents"), before.isNull().cast("int").alias("new"))
    owners = bureau.where("SK_ID_CURR is not null").select("SK_ID_BUREAU", F.col("SK_ID_CURR").cast("bigint").alias("SK_ID_CURR"))
    monthly = changes.join(owners, "SK_ID_BUREAU").groupBy("SK_ID_CURR", "MONTHS_BALANCE").agg(F.sum("cents").alias("cents"), F.sum("new").alias("new"))
    in_time = Window.partitionBy("SK_ID_CURR").orderBy("MONTHS_BALANCE")
    earlier = in_time.rangeBetween(Window.unboundedPreceding, -months)
    return monthly.select(
        "SK_ID_CURR",
        "MONTHS_BALANCE",
        F.sum("new").over(in_time).alias("credits"),
        (F.sum("cents").over(in_time) / 100).alias("total_debt"),
        (F.sum("cents").over(earlier) / 100).alias("debt_6m_before"),
    ).withColumn("debt_growth", F.when(F.col("debt_6m_before") > 0, safe_ratio(F.col("total_debt"), F.col("debt_6m_before"))))


def _differs(a, b):
    """Null-safe inequality of two amounts, to a hundredth of a cent.

    That is far above the noise of summing doubles in another order and far
    below any real change, however large the sums.
    """
    return ~F.round(a, 4).eqNullSafe(F.round(b, 4))


def mart_run_diff(run_a: DataFrame, run_b: DataFrame) -> DataFrame:
    """Customers added, removed or changed between two runs of the bureau debt mart."""
    a = run_a.select("SK_ID_CURR", *[F.col(c).alias(f"a_{c}") for c in ("total_credit", "total_debt", "bureau_debt_ratio")])
    b = run_b.select("SK_ID_CURR", *[F.col(c).alias(f"b_{c}") for c in ("total_credit", "total_debt", "bureau_debt_ratio")])
    joined = a.withColumn("_a", F.lit(True)).join(b.withColumn("_b", F.lit(True)), "SK_ID_CURR", "full_outer")
    changed = (
        _differs(F.col("a_total_credit"), F.col("b_total_credit"))
        | _differs(F.col("a_total_debt"), F.col("b_total_debt"))
        | _differs(F.col("a_bureau_debt_ratio"), F.col("b_bureau_debt_ratio"))
    )
    change = (
        F.when(F.col("_a").isNull(), F.lit("added"))
        .when(F.col("_b").isNull(), F.lit("removed"))
        .when(changed, F.lit("changed"))
    )
    return (
        joined.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            "SK_ID_CURR",
            "change",
            F.col("a_bureau_debt_ratio").alias("old_ratio"),
            F.col("b_bureau_debt_ratio").alias("new_ratio"),
        )
    )


def bureau_ratio_ranking(mart: DataFrame) -> DataFrame:
    """Every customer's position by debt ratio, highest first, NULL last, ties by id."""
    ranked = with_position(mart, [F.desc_nulls_last("bureau_debt_ratio"), F.asc("SK_ID_CURR")])
    return ranked.select("position", "SK_ID_CURR", "bureau_debt_ratio")


def write_in_order(df: DataFrame, path: str, order: str) -> None:
    """Write sorted so that the part files, read in name order, follow ``order``."""
    df.orderBy(order).write.mode("overwrite").parquet(path)


# --- runners over a folder of feed tables -------------------------------------


def run_bureau_worst_status(spark: SparkSession, root: str) -> DataFrame:
    return bureau_worst_status(raw_feed(spark, root, "bureau_balance"))


def run_first_severe_month(spark: SparkSession, root: str) -> DataFrame:
    return first_severe_month(raw_feed(spark, root, "bureau_balance"))


def run_roll_rate_matrix(spark: SparkSession, root: str) -> DataFrame:
    return roll_rate_matrix(raw_feed(spark, root, "bureau_balance"))


def run_bureau_status_pivot(spark: SparkSession, root: str) -> DataFrame:
    return bureau_status_pivot(raw_feed(spark, root, "bureau_balance"), raw_feed(spark, root, "bureau"))


def run_bureau_exposure_by_type(spark: SparkSession, root: str) -> DataFrame:
    return bureau_exposure_by_type(raw_feed(spark, root, "bureau"))


def run_mart_run_diff(spark: SparkSession, root: str) -> DataFrame:
    bureau = silver_feed(spark, root, "bureau")
    return mart_run_diff(bureau_agg(bureau.where(F.col("DAYS_CREDIT") < -365)), bureau_agg(bureau))


def run_bureau_ratio_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Rank the bureau debt mart and write it in position order; returns the written table."""
    ranked = bureau_ratio_ranking(bureau_agg(silver_feed(spark, root, "bureau")))
    out = fresh_work_dir(spark, "bureau-ratio-ranking")
    write_in_order(ranked, out, "position")
    return spark.read.parquet(out).orderBy("position")


def run_external_debt_trend(spark: SparkSession, root: str) -> DataFrame:
    return external_debt_trend(raw_feed(spark, root, "bureau"), raw_feed(spark, root, "bureau_debt_history"))
