"""Allocated payments, month-end arrears and cohorts on small made-up loans."""

import datetime as dt

from loanlens.plans.arrears import cohort_roll_forward, payment_waterfall, portfolio_arrears_history

SCHEMA = "SK_ID_PREV long, NUM_INSTALMENT_NUMBER int, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double"


def day(year, month, date):
    return float((dt.date(year, month, date) - dt.date(2026, 1, 1)).days)


def test_payments_fill_the_oldest_instalments(spark):
    rows = [
        (1, 1, -90.0, -95.0, 100.0, 150.0), (1, 2, -60.0, -60.0, 100.0, 30.0), (1, 2, -60.0, -60.0, 100.0, 30.0), (1, 2, -60.0, -50.0, 100.0, 20.0),
        (1, 3, -30.0, None, 100.0, None), (2, 1, -90.0, None, 10.1, None), (3, 1, -90.0, -80.0, 0.1, 0.2), (3, 2, -60.0, -70.0, 0.2, 0.3),
    ]
    got = payment_waterfall(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((tuple(r) for r in got), key=str) == [
        (1, 1, 100.0, 100.0, -95.0), (1, 2, 100.0, 100.0, -50.0), (1, 3, 100.0, 0.0, None), (2, 1, 10.1, 0.0, None), (3, 1, 0.1, 0.1, -80.0), (3, 2, 0.2, 0.2, -70.0),
    ]


def test_month_end_arrears(spark):
    rows = [
        # due 10 September, half paid in October, the rest on the last day of November
        (1, 1, day(2025, 9, 10), day(2025, 10, 5), 100.0, 50.0), (1, 1, day(2025, 9, 10), day(2025, 11, 30), 100.0, 50.0),
        # a second instalment of that loan joins the same bucket at the end of October, then is overpaid
        (1, 2, day(2025, 10, 1), day(2025, 11, 2), 40.0, 45.0),
        # never paid; due on a month's last day, so not yet late there
        (2, 1, day(2025, 10, 31), None, 10.0, None),
        (3, 1, day(2025, 12, 31), None, 10.0, None),
    ]
    got = portfolio_arrears_history(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in got) == [
        (dt.date(2025, 9, 30), "1-29", 1, 1, 100.0),
        (dt.date(2025, 10, 31), "30-59", 1, 2, 90.0),
        (dt.date(2025, 11, 30), "30-59", 1, 1, 10.0),
        (dt.date(2025, 12, 31), "60-89", 1, 1, 10.0),
    ]


def test_late_loans_carry_on(spark):
    at = lambda *d: dt.datetime(*d)
    loans = [(1, "Approved", at(2025, 9, 30)), (2, "Approved", at(2025, 9, 1)), (3, "Refused", at(2025, 9, 1)), (4, "Approved", at(2025, 9, 1)), (5, "Approved", None)]
    latest = spark.createDataFrame(loans, "SK_ID_PREV long, NAME_CONTRACT_STATUS string, APPLICATION_TS timestamp_ntz")
    payments = [(1, 1, day(2025, 10, 10), None, 1.0, None), (2, 1, day(2025, 10, 10), day(2025, 11, 8), 1.0, 1.0), (3, 1, day(2025, 10, 1), None, 1.0, None), (5, 1, 0.0, None, 1.0, None)]
    got = cohort_roll_forward(latest, spark.createDataFrame(payments, SCHEMA)).collect()
    assert sorted(tuple(r) for r in got) == [(dt.date(2025, 9, 1), m, 2, late, late / 2) for m, late in enumerate([0, 0, 1, 1])]
