"""Training features as they stood when each applicant applied.

A model trained on today's tables learns from facts that came after the
decision. Here every record becomes an event at the time it was known, and an
applicant's features are sums over the events before the application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import epoch_micros, safe_ratio
from loanlens.operators.temporal import DAY_US, sums_before
from loanlens.plans.applications import application_history
from loanlens.plans.feeds import raw_feed

DATA_CUT = "2026-01-01"
KNOWN = {
    "applications_known": "long",
    "approved_known": "long",
    "payments_known": "long",
    "days_late": "double",
    "bureau_credits": "long",
    "credit_sums": "long",
    "bureau_credit_sum": "double",
}


def _application_events(applications: DataFrame) -> DataFrame:
    """One more application known from each version on, and one less when the next version replaces it."""
    change = F.explode(F.array(F.struct(F.col("valid_from").alias("ts"), F.lit(1).alias("n")), F.struct(F.col("valid_to").alias("ts"), F.lit(-1).alias("n"))))
    changes = application_history(applications).withColumn("change", change).where("SK_ID_CURR is not null and change.ts is not null")
    return changes.select(
        "SK_ID_CURR",
        epoch_micros(F.col("change.ts")).alias("at"),
        F.col("change.n").alias("applications_known"),
        F.when(F.col("NAME_CONTRACT_STATUS") == "Approved", F.col("change.n")).alias("approved_known"),
    )


def _payment_events(installments: DataFrame) -> DataFrame:
    return installments.where("SK_ID_CURR is not null and DAYS_ENTRY_PAYMENT is not null").select(
        "SK_ID_CURR", epoch_micros(F.col("RECEIVED_TS")).alias("at"), F.lit(1).alias("payments_known"), (F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")).alias("days_late")
    )


def _credit_events(bureau: DataFrame) -> DataFrame:
    """A credit counts from the day after it was opened."""
    next_day = F.unix_date(F.lit(DATA_CUT).cast("date")) + F.col("DAYS_CREDIT") + 1
    return bureau.where("SK_ID_CURR is not null and DAYS_CREDIT is not null").select(
        "SK_ID_CURR",
        (next_day.cast("long") * DAY_US - 1).alias("at"),
        F.lit(1).alias("bureau_credits"),
        F.when(F.col("AMT_CREDIT_SUM").isNotNull(), 1).alias("credit_sums"),
        F.col("AMT_CREDIT_SUM").alias("bureau_credit_sum"),
    )


def point_in_time_features(applicants: DataFrame, applications: DataFrame, installments: DataFrame, bureau: DataFrame) -> DataFrame:
    """Per applicant: what was known of their applications, payments and other credits when they applied.

    An earlier application counts by its latest version before that moment: for
    the customer and with the status which that version carries. Counts are 0,
    the mean and the sum NULL, where nothing was known.
    """
    events = _application_events(applications)
    for more in (_payment_events(installments), _credit_events(bureau)):
        events = events.unionByName(more, allowMissingColumns=True)
    events = events.select(F.col("SK_ID_CURR").cast("long").alias("SK_ID_CURR"), "at", *[F.col(c).cast(t).alias(c) for c, t in KNOWN.items()])
    points = applicants.select(F.col("SK_ID_CURR").cast("long").alias("SK_ID_CURR"), F.col("TARGET").cast("int").alias("TARGET"), epoch_micros(F.col("APPLICATION_TS")).alias("at"))
    known = sums_before(points, events, "SK_ID_CURR", "at", list(KNOWN))
    return known.select(
        "SK_ID_CURR",
        "TARGET",
        "applications_known",
        "approved_known",
        "payments_known",
        safe_ratio(F.col("days_late"), F.col("payments_known")).alias("avg_days_late"),
        "bureau_credits",
        F.when(F.col("credit_sums") > 0, F.col("bureau_credit_sum")).alias("bureau_credit_sum"),
    )


def run_point_in_time_features(spark: SparkSession, root: str) -> DataFrame:
    return point_in_time_features(*(raw_feed(spark, root, t) for t in ("loan_applications", "previous_application", "installments_payments", "bureau")))
