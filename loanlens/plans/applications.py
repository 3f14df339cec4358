"""Earlier applications: current state, approvals, cubes, re-applications, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import epoch_micros, month_start, safe_ratio
from loanlens.operators.sketches import approx_distinct
from loanlens.operators.temporal import DAY_US, followed_within
from loanlens.operators.versions import latest_per_key
from loanlens.plans.feeds import raw_feed
from loanlens.sources.stored import StoredTable

APPLICATION_COLUMNS = (
    "SK_ID_PREV",
    "SK_ID_CURR",
    "NAME_CONTRACT_TYPE",
    "AMT_APPLICATION",
    "AMT_CREDIT",
    "AMT_ANNUITY",
    "NAME_CASH_LOAN_PURPOSE",
    "WEEKDAY_APPR_PROCESS_START",
    "NAME_CONTRACT_STATUS",
    "DAYS_DECISION",
    "CNT_PAYMENT",
    "APPLICATION_TS",
    "LAST_UPDATE_TS",
)


def application_latest_version(applications: DataFrame) -> DataFrame:
    """The latest version (greatest LAST_UPDATE_TS) of every application id."""
    return latest_per_key(applications, "SK_ID_PREV", "LAST_UPDATE_TS").select(*APPLICATION_COLUMNS)


def prev_approval_rate(latest: DataFrame) -> DataFrame:
    """Per customer: applications, approvals, refusals and approval rate on current state."""
    status = F.col("NAME_CONTRACT_STATUS")
    return (
        latest.where(F.col("SK_ID_CURR").isNotNull())
        .groupBy(F.col("SK_ID_CURR").cast("bigint").alias("SK_ID_CURR"))
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.count(F.when(status == "Approved", 1)).alias("approved"),
            F.count(F.when(status == "Refused", 1)).alias("refused"),
        )
        .withColumn("approval_rate", safe_ratio(F.col("approved"), F.col("applications")))
    )


CUBE_DIMENSIONS = ("NAME_CONTRACT_TYPE", "NAME_CONTRACT_STATUS", "WEEKDAY_APPR_PROCESS_START")


def application_cube(latest: DataFrame) -> DataFrame:
    """Counts and requested totals for every subset of type, status and weekday.

    ``level`` is Spark's grouping id: bit 4 type, 2 status, 1 weekday set
    when that dimension is rolled up (7 is the grand total). The cube
    expands each row eight ways before a map-side partial aggregate, so
    the shuffle carries one row per combination per task.
    """
    return latest.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("level"),
        F.count(F.lit(1)).alias("applications"),
        F.sum(F.col("AMT_APPLICATION").cast("double")).alias("total_requested"),
    )


def refused_reapplication(latest: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Per customer with refusals: refusals, and those followed by another application in 30 days."""
    rows = latest.where(F.col("SK_ID_CURR").isNotNull()).select(
        F.col("SK_ID_CURR").cast("bigint").alias("SK_ID_CURR"),
        "NAME_CONTRACT_STATUS",
        epoch_micros(F.col("APPLICATION_TS")).alias("_t"),
    )
    marked = followed_within(
        rows, "SK_ID_CURR", "_t", F.col("NAME_CONTRACT_STATUS") == "Refused", horizon_days * DAY_US
    )
    return marked.groupBy("SK_ID_CURR").agg(
        F.count(F.lit(1)).alias("refusals"),
        F.count(F.when(F.col("followed"), 1)).alias("followed_within_30d"),
    )


def near_duplicate_applications(latest: DataFrame, within_hours: int = 24) -> DataFrame:
    """Pairs of one customer's applications with equal type and amount within 24 hours.

    Rows are keyed by (customer, type, amount, time bucket of the window's
    width); each row probes its own and both neighbouring buckets, so every
    qualifying pair meets exactly once and no pair outside adjacent buckets
    is ever formed.
    """
    width = within_hours * 3_600 * 1_000_000
    base = latest.where(
        F.col("SK_ID_CURR").isNotNull()
        & F.col("NAME_CONTRACT_TYPE").isNotNull()
        & F.col("AMT_APPLICATION").isNotNull()
        & F.col("APPLICATION_TS").isNotNull()
    ).select(
        F.col("SK_ID_PREV").cast("bigint").alias("_prev"),
        F.col("SK_ID_CURR").cast("bigint").alias("_cust"),
        F.col("NAME_CONTRACT_TYPE").alias("_type"),
        F.col("AMT_APPLICATION").alias("_amt"),
        epoch_micros(F.col("APPLICATION_TS")).alias("_t"),
    )
    bucket = F.floor(F.col("_t") / F.lit(width)).cast("long")
    left = base.withColumn("_bucket", F.explode(F.array(bucket - 1, bucket, bucket + 1)))
    right = base.withColumn("_bucket", bucket)
    a, b = left.alias("a"), right.alias("b")
    keys = ["_cust", "_type", "_amt", "_bucket"]
    pairs = a.join(b, [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys], "inner").where(
        (F.col("a._prev") < F.col("b._prev")) & (F.abs(F.col("a._t") - F.col("b._t")) <= F.lit(width))
    )
    return pairs.select(
        F.col("a._prev").alias("prev_a"),
        F.col("b._prev").alias("prev_b"),
        F.col("a._cust").alias("SK_ID_CURR"),
        F.floor(F.abs(F.col("a._t") - F.col("b._t")) / F.lit(1_000_000)).cast("bigint").alias("gap_seconds"),
    )


def monthly_trend(df: DataFrame, ts_col: str, value_col: str) -> DataFrame:
    """Per calendar month: rows, total of a value, and change from the previous month with data.

    The month series is one row per calendar month, so the ordered ``lag``
    runs on a bounded, already aggregated table.
    """
    monthly = (
        df.where(F.col(ts_col).isNotNull())
        .groupBy(month_start(F.col(ts_col)).alias("month"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum(F.col(value_col).cast("double")).alias("total"))
    )
    prev = F.lag("total").over(Window.orderBy("month"))
    return monthly.withColumn("change", F.col("total") - prev)


def approval_breakdown(applications: DataFrame, by: str = "NAME_CONTRACT_TYPE", status_col: str = "NAME_CONTRACT_STATUS",
                       approved_value: str = "Approved") -> DataFrame:
    """Per group: applications, approvals and approval rate over known decisions."""
    status = F.col(status_col)
    return applications.groupBy(by).agg(
        F.count(F.lit(1)).alias("applications"),
        F.count(F.when(status == approved_value, 1)).alias("approvals"),
        F.try_divide(F.count(F.when(status == approved_value, 1)).cast("double"), F.count(status).cast("double")).alias(
            "approval_rate"
        ),
    )


def approx_distinct_customers(applications: DataFrame) -> DataFrame:
    """Approximate distinct customers per cash-loan purpose (mergeable HLL sketches)."""
    return applications.groupBy("NAME_CASH_LOAN_PURPOSE").agg(approx_distinct("SK_ID_CURR").cast("bigint").alias("customers"))


def application_history(applications: DataFrame) -> DataFrame:
    """Every version of each application with its period of validity.

    A version is valid from its update until the next one; the latest has no
    end. Repeated rows are one version.
    """
    versions = applications.groupBy("SK_ID_PREV", F.col("LAST_UPDATE_TS").alias("valid_from")).agg(
        F.max("SK_ID_CURR").alias("SK_ID_CURR"), F.max("NAME_CONTRACT_STATUS").alias("NAME_CONTRACT_STATUS")
    )
    in_time = Window.partitionBy("SK_ID_PREV").orderBy("valid_from")
    return versions.select(
        "SK_ID_PREV",
        F.row_number().over(in_time).alias("version"),
        "SK_ID_CURR",
        "NAME_CONTRACT_STATUS",
        F.lag("NAME_CONTRACT_STATUS").over(in_time).alias("previous_status"),
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
    )


# --- current-state table kept by merging deliveries --------------------------------


def merge_delivery(spark: SparkSession, target_path: str, delivery: DataFrame, most_folders: int = 20) -> DataFrame:
    """Upsert a delivery of application records into a current-state table.

    The table is a :class:`StoredTable` to which the delivery's records are
    added; readers take the latest version of each, so an older or equal one
    changes nothing and a delivery that comes again has no effect. Once the
    table has more than ``most_folders`` data folders, it is written anew with
    the current records only. Each change shows in one step, so a stop loses
    nothing. Returns the current records.
    """
    table = StoredTable(spark, target_path)
    table.append(application_latest_version(delivery))
    if len(table.current().folders) > most_folders:
        table.replace(application_latest_version(table.read()).hint("rebalance"))
    return application_latest_version(table.read())


# --- runners over a folder of feed tables -------------------------------------


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return application_latest_version(raw_feed(spark, root, "previous_application"))


def run_application_latest_version(spark: SparkSession, root: str) -> DataFrame:
    return _latest(spark, root)


def run_prev_approval_rate(spark: SparkSession, root: str) -> DataFrame:
    return prev_approval_rate(_latest(spark, root))


def run_application_cube(spark: SparkSession, root: str) -> DataFrame:
    return application_cube(_latest(spark, root))


def run_refused_reapplication(spark: SparkSession, root: str) -> DataFrame:
    return refused_reapplication(_latest(spark, root))


def run_near_duplicate_applications(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicate_applications(_latest(spark, root))


def run_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    apps = raw_feed(spark, root, "previous_application").where(F.col("SK_ID_CURR").isNotNull())
    return monthly_trend(apps, "APPLICATION_TS", "AMT_APPLICATION")


def run_approval_breakdown(spark: SparkSession, root: str) -> DataFrame:
    apps = raw_feed(spark, root, "previous_application").where(F.col("SK_ID_CURR").isNotNull())
    return approval_breakdown(apps)


def run_approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_customers(raw_feed(spark, root, "previous_application"))


def run_application_history(spark: SparkSession, root: str) -> DataFrame:
    return application_history(raw_feed(spark, root, "previous_application"))
