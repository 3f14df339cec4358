"""Features as of the application: sums before a moment, and no leak from later records."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanlens.operators.temporal import sums_before
from loanlens.plans.feeds import raw_feed
from loanlens.plans.point_in_time import point_in_time_features


@pytest.mark.parametrize("bucket", [1, 10, 1000])
def test_sums_before_match_direct_sums(spark, bucket):
    rng = random.Random(bucket)
    events = [(rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None, *range(-50, 50)]), rng.choice([None, 1, -2, 5])) for _ in range(600)]
    points = [(rng.choice([1, 2, 4]), rng.randint(-60, 60), f"p{i}") for i in range(80)] + [(None, 3, "no key"), (1, None, "no time")]
    got = sums_before(
        spark.createDataFrame(points, "k long, t long, name string"), spark.createDataFrame(events, "k long, t long, w long"), "k", "t", ["w"], bucket
    ).collect()
    expected = [(k, t, name, sum(w or 0 for ek, et, w in events if k is not None and t is not None and ek == k and et is not None and et < t)) for k, t, name in points]
    assert Counter(tuple(r) for r in got) == Counter(expected)


def test_later_records_change_nothing(spark, sf001):
    """Only rows known before the first application of 2024 may count for earlier applicants."""
    cut = dt.datetime(2024, 1, 1)
    feeds = {t: raw_feed(spark, sf001, t) for t in ("loan_applications", "previous_application", "installments_payments", "bureau")}
    applicants = feeds["loan_applications"].where(F.col("APPLICATION_TS") < F.lit(cut).cast("timestamp_ntz"))
    known = point_in_time_features(applicants, *list(feeds.values())[1:])
    days = (cut - dt.datetime(2026, 1, 1)).days
    before = point_in_time_features(
        applicants,
        feeds["previous_application"].where(F.col("LAST_UPDATE_TS") < F.lit(cut).cast("timestamp_ntz")),
        feeds["installments_payments"].where(F.col("RECEIVED_TS") < F.lit(cut).cast("timestamp_ntz")),
        feeds["bureau"].where(F.col("DAYS_CREDIT") < days),
    )
    assert known.count() == applicants.count() > 0
    rounded = lambda df: df.withColumn("bureau_credit_sum", F.round("bureau_credit_sum", 2))
    assert rounded(known).exceptAll(rounded(before)).count() == 0


def test_versions_count_for_the_customer_they_carry(spark):
    at = lambda day: dt.datetime(2024, 5, day)
    applicants = spark.createDataFrame([(1, 0, at(10)), (2, None, at(10))], "SK_ID_CURR long, TARGET int, APPLICATION_TS timestamp_ntz")
    versions = [
        (70, 1, at(1), "Approved"), (70, 2, at(5), "Approved"),  # moved to customer 2 before both applied
        (71, 1, at(2), "Refused"), (71, 1, at(10), "Approved"),  # the change at the moment of application is too late
        (72, None, at(1), "Approved"), (73, 1, at(3), "Approved"), (73, None, at(4), "Approved"),
    ]
    applications = spark.createDataFrame(versions, "SK_ID_PREV long, SK_ID_CURR long, LAST_UPDATE_TS timestamp_ntz, NAME_CONTRACT_STATUS string")
    payments = spark.createDataFrame([(1, at(9), 5.0, 3.0), (1, at(9), 5.0, 3.0), (1, at(10), 50.0, 3.0), (1, at(1), None, 3.0)],
                                     "SK_ID_CURR long, RECEIVED_TS timestamp_ntz, DAYS_ENTRY_PAYMENT double, DAYS_INSTALMENT double")
    opened = (dt.date(2024, 5, 9) - dt.date(2026, 1, 1)).days
    bureau = spark.createDataFrame([(1, opened, 10.0), (1, opened + 1, 99.0), (2, opened, None), (1, None, 5.0)], "SK_ID_CURR long, DAYS_CREDIT int, AMT_CREDIT_SUM double")
    got = sorted(tuple(r) for r in point_in_time_features(applicants, applications, payments, bureau).collect())
    assert got == [(1, 0, 1, 0, 2, 2.0, 1, 10.0), (2, None, 1, 1, 0, None, 1, None)]
