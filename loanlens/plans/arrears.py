"""Loans against their schedule: allocated payments, month-end arrears, cohorts that fall behind.

Days count from the data cut (day 0). Amounts are compared in whole cents.
Rows of one instalment or one loan are few, so windows run per loan only after
repeated rows are gone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import month_start, safe_ratio
from loanlens.plans.applications import application_latest_version
from loanlens.plans.feeds import raw_feed
from loanlens.plans.point_in_time import DATA_CUT

LOAN, NUMBER = "SK_ID_PREV", "NUM_INSTALMENT_NUMBER"
BUCKETS = {"1-29": 1, "30-59": 30, "60-89": 60, "90+": 90}


def _cents(column: str | Column) -> Column:
    return F.round((F.col(column) if isinstance(column, str) else column) * 100).cast("long")


def _day(column: Column) -> Column:
    """The date of a day number."""
    return F.date_add(F.lit(DATA_CUT).cast("date"), column.cast("int"))


def payment_waterfall(installments: DataFrame) -> DataFrame:
    """Per instalment: amount due, the part covered when payments fill the oldest first, and the day it was settled.

    A loan's instalments are placed on a line by the total due up to and with
    each, its payment days by the total paid. An instalment is settled on the
    first day that stands at or beyond its own place.
    """
    rows = installments.dropDuplicates()
    due = rows.groupBy(LOAN, NUMBER).agg(F.max("AMT_INSTALMENT").alias("amount_due"))
    paid = rows.where("AMT_PAYMENT is not null and DAYS_ENTRY_PAYMENT is not null").groupBy(LOAN, F.col("DAYS_ENTRY_PAYMENT").alias("day"))
    line = due.withColumns({"pays": F.lit(False), "step": F.col(NUMBER).cast("double"), "cents": _cents("amount_due")}).unionByName(
        paid.agg(F.sum(_cents("AMT_PAYMENT")).alias("cents")).withColumns({"pays": F.lit(True), "step": F.col("day")}), allowMissingColumns=True
    )
    so_far = Window.partitionBy(LOAN, "pays").orderBy("step")
    loan = Window.partitionBy(LOAN)
    # equal places count as reached: payments stand after instalments
    onwards = loan.orderBy("place", "pays").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    line = line.repartition(LOAN).withColumn("place", F.sum("cents").over(so_far)).withColumns(
        {"total_paid": F.coalesce(F.sum(F.when(F.col("pays"), F.col("cents"))).over(loan), F.lit(0)), "settled_day": F.min("day").over(onwards)}
    )
    covered = F.least(F.greatest(F.col("total_paid") - (F.col("place") - F.col("cents")), F.lit(0)), F.col("cents"))
    return line.where("not pays").select(
        F.col(LOAN).cast("long").alias(LOAN), F.col(NUMBER).cast("int").alias(NUMBER), "amount_due", (covered / 100).alias("amount_covered"), F.col("settled_day").cast("double")
    )


def portfolio_arrears_history(installments: DataFrame) -> DataFrame:
    """Per month-end and days-past-due bucket: loans, instalments and open amount in arrears.

    An instalment only matters at month-ends where its bucket or open amount
    changes. There it leaves its old bucket and enters the new one. A month's
    figures are running sums of these changes, so nobody lists every open
    instalment for every month.
    """
    last = F.date_sub(F.lit(DATA_CUT).cast("date"), 1)
    paid_on = F.when(F.col("AMT_PAYMENT").isNotNull() & F.col("DAYS_ENTRY_PAYMENT").isNotNull(), F.last_day(_day(F.col("DAYS_ENTRY_PAYMENT"))))
    monthly = installments.dropDuplicates().groupBy(LOAN, NUMBER, paid_on.alias("month")).agg(
        F.max("AMT_INSTALMENT").alias("due"), F.min("DAYS_INSTALMENT").alias("day"), F.sum(_cents("AMT_PAYMENT")).alias("cents")
    )
    owed = monthly.groupBy(LOAN, NUMBER).agg(
        _cents(F.max("due")).alias("due"), F.min("day").alias("day"), F.collect_list(F.when(F.col("month").isNotNull(), F.struct("month", "cents"))).alias("paid")
    )
    reached = F.array(*[F.last_day(_day(F.col("day") + days)) for days in BUCKETS.values()])
    changes = F.array_sort(F.array_distinct(F.concat(reached, F.transform("paid", lambda p: p.month))))
    changes = F.filter(changes, lambda m: (m >= reached[0]) & (m <= last))

    def state(month: Column) -> Column:
        open_cents = F.col("due") - F.aggregate(F.filter("paid", lambda p: p.month <= month), F.lit(0).cast("long"), lambda total, p: total + p.cents)
        bucket = F.lit(None).cast("string")
        for at, name in enumerate(BUCKETS):
            bucket = F.when(month >= reached[at], F.lit(name)).otherwise(bucket)
        return F.struct(month.alias("month_end"), F.when(open_cents > 0, bucket).alias("bucket"), open_cents.alias("cents"))

    owed = owed.withColumn("states", F.transform(changes, state)).where(F.exists("states", lambda s: s.bucket.isNotNull()))
    moves = owed.select(LOAN, F.posexplode("states").alias("at", "now"), "states").withColumn("before", F.expr("get(states, at - 1)"))
    move = F.explode(
        F.array(
            F.struct("now.month_end", "now.bucket", F.lit(1).alias("n"), F.col("now.cents").alias("cents")),
            F.struct("now.month_end", "before.bucket", F.lit(-1).alias("n"), (-F.col("before.cents")).alias("cents")),
        )
    )
    moves = moves.select(LOAN, move.alias("m")).select(LOAN, "m.*").where("bucket is not null")
    per_loan = moves.groupBy(LOAN, "bucket", "month_end").agg(F.sum("n").alias("instalments"), F.sum("cents").alias("cents"))
    held = F.sum("instalments").over(Window.partitionBy(LOAN, "bucket").orderBy("month_end"))
    per_loan = per_loan.withColumn("held", held).withColumn(
        "loans", (F.col("held") > 0).cast("int") - (F.col("held") - F.col("instalments") > 0).cast("int")
    )
    changed = per_loan.groupBy("bucket", "month_end").agg(*[F.sum(c).alias(c) for c in ("loans", "instalments", "cents")])
    # months without any change repeat the figures of the month before: a small calendar for each bucket
    span = changed.groupBy("bucket").agg(F.min("month_end").alias("first"))
    months = span.select("bucket", F.explode(F.transform(F.sequence("first", last, F.expr("INTERVAL 1 MONTH")), lambda m: F.last_day(m))).alias("month_end"))
    running = Window.partitionBy("bucket").orderBy("month_end")
    figures = months.distinct().join(changed, ["bucket", "month_end"], "left").select(
        "month_end", "bucket", *[F.sum(F.coalesce(c, F.lit(0))).over(running).alias(c) for c in ("loans", "instalments", "cents")]
    )
    return figures.where("instalments > 0").select("month_end", "bucket", "loans", "instalments", (F.col("cents") / 100).alias("open_amount"))


def cohort_roll_forward(latest_applications: DataFrame, installments: DataFrame, late_days: int = 30) -> DataFrame:
    """Per month of application and month on book: approved loans, those ever 30 days late by then, and their share.

    Each loan counts once, in the first month in which a payment was 30 days
    late; later months carry it on, also where nothing changes.
    """
    end = F.trunc(F.date_sub(F.lit(DATA_CUT).cast("date"), 1), "month")
    reached = F.col("DAYS_INSTALMENT") + late_days
    late = F.when(F.col("DAYS_ENTRY_PAYMENT").isNull() | (F.col("DAYS_ENTRY_PAYMENT") >= reached), reached)
    paying = installments.groupBy(LOAN).agg(F.trunc(_day(F.min(late)), "month").alias("late_month"))
    loans = latest_applications.where("NAME_CONTRACT_STATUS = 'Approved' and APPLICATION_TS is not null").select(LOAN, month_start(F.col("APPLICATION_TS")).alias("cohort"))
    counts = loans.join(paying, LOAN).groupBy("cohort", F.greatest("cohort", "late_month").alias("month"), F.col("late_month").isNotNull().alias("late")).agg(F.count("*").alias("n"))
    cohorts = counts.groupBy("cohort").agg(F.sum("n").alias("loans")).where(F.col("cohort") <= end)
    grid = cohorts.withColumn("month", F.explode(F.sequence("cohort", end, F.expr("INTERVAL 1 MONTH"))))
    so_far = Window.partitionBy("cohort").orderBy("month")
    new = counts.where("late").select("cohort", "month", "n")
    late_loans = F.sum(F.coalesce("n", F.lit(0))).over(so_far)
    return grid.join(new, ["cohort", "month"], "left").select(
        "cohort", F.round(F.months_between("month", "cohort")).cast("int").alias("months_on_book"), "loans", late_loans.alias("late_loans")
    ).withColumn("late_share", safe_ratio(F.col("late_loans"), F.col("loans")))


def cash_flow_forecast(latest_applications: DataFrame, installments: DataFrame) -> DataFrame:
    """Per coming month: loans with an instalment due, its contracted amount, and what payment records suggest.

    A loan pays on as it has so far: by the covered share of all it owed. Loans
    with equally many instalments to come are added up before they are spread
    over the months.
    """
    rows = installments.dropDuplicates()
    due = rows.groupBy(LOAN, NUMBER).agg(F.max("AMT_INSTALMENT").alias("amount"), F.sum(F.when(F.col("DAYS_ENTRY_PAYMENT").isNotNull(), _cents("AMT_PAYMENT"))).alias("paid"))
    loans = due.groupBy(LOAN).agg(
        F.max(NUMBER).alias("last"), F.max_by("amount", NUMBER).alias("amount"), F.sum(_cents("amount")).alias("due"), F.coalesce(F.sum("paid"), F.lit(0)).alias("paid")
    )
    share = F.when(F.col("due") == 0, 1.0).otherwise(F.least(F.greatest("paid", F.lit(0)), F.col("due")) / F.col("due"))
    terms = latest_applications.where("NAME_CONTRACT_STATUS = 'Approved' and CNT_PAYMENT is not null").select(LOAN, F.floor("CNT_PAYMENT").cast("int").alias("term"))
    left = loans.join(terms, LOAN).withColumn("left", F.col("term") - F.col("last")).where("left > 0")
    sums = left.groupBy("left").agg(F.count("*").alias("loans"), F.sum("amount").alias("contracted_amount"), F.sum(F.col("amount") * share).alias("expected_amount"))
    spread = sums.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.col("left") - 1)))
    return spread.groupBy(F.add_months(F.lit(DATA_CUT).cast("date"), "ahead").alias("month")).agg(
        *[F.sum(c).alias(c) for c in ("loans", "contracted_amount", "expected_amount")]
    )


# --- runners over a folder of feed tables -------------------------------------


def run_payment_waterfall(spark: SparkSession, root: str) -> DataFrame:
    return payment_waterfall(raw_feed(spark, root, "installments_payments"))


def run_portfolio_arrears_history(spark: SparkSession, root: str) -> DataFrame:
    return portfolio_arrears_history(raw_feed(spark, root, "installments_payments"))


def run_cohort_roll_forward(spark: SparkSession, root: str) -> DataFrame:
    latest = application_latest_version(raw_feed(spark, root, "previous_application"))
    return cohort_roll_forward(latest, raw_feed(spark, root, "installments_payments"))


def run_cash_flow_forecast(spark: SparkSession, root: str) -> DataFrame:
    latest = application_latest_version(raw_feed(spark, root, "previous_application"))
    return cash_flow_forecast(latest, raw_feed(spark, root, "installments_payments"))
