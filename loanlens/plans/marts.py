"""The nine credit-risk marts (gold tables).

Each mart is a function of silver DataFrames, one row per group, unordered.
Customer keys are widened to bigint *before* grouping so the aggregate's hash
partitioning is on the published key and joins between marts need no further
shuffle. All aggregates are algebraic (sum, count, avg), so Spark combines
them map-side before the shuffle and a hot customer costs one partial row
per task, not one task for all its rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import safe_ratio
from loanlens.plans.feeds import silver_feed

CUSTOMER = "SK_ID_CURR"


def _customer_key() -> Column:
    return F.col(CUSTOMER).cast("bigint").alias(CUSTOMER)


def bureau_agg(bureau: DataFrame) -> DataFrame:
    """Per customer: total credit and debt at other lenders and their ratio.

    A ratio of sums: a credit with unknown debt still adds to the
    denominator; the ratio is not capped and is NULL for a zero or NULL total.
    """
    sums = (
        bureau.where(F.col(CUSTOMER).isNotNull())
        .groupBy(_customer_key())
        .agg(
            F.sum(F.col("AMT_CREDIT_SUM").cast("double")).alias("total_credit"),
            F.sum(F.col("AMT_CREDIT_SUM_DEBT").cast("double")).alias("total_debt"),
        )
    )
    return sums.withColumn("bureau_debt_ratio", safe_ratio(F.col("total_debt"), F.col("total_credit")))


def days_late(installments: DataFrame) -> Column:
    """Signed days between due day and payment day (negative when early)."""
    return F.col("DAYS_ENTRY_PAYMENT").cast("double") - F.col("DAYS_INSTALMENT").cast("double")


def inst_late_avg(installments: DataFrame) -> DataFrame:
    """Per customer: mean days paid after the due day; unpaid rows are ignored."""
    return (
        installments.where(F.col(CUSTOMER).isNotNull())
        .groupBy(_customer_key())
        .agg(F.avg(days_late(installments)).alias("avg_days_late"))
    )


def prev_app_stats(applications: DataFrame) -> DataFrame:
    """Per customer: mean of requested minus granted amount (signed)."""
    gap = F.col("AMT_APPLICATION").cast("double") - F.col("AMT_CREDIT").cast("double")
    return (
        applications.where(F.col(CUSTOMER).isNotNull())
        .groupBy(_customer_key())
        .agg(F.avg(gap).alias("avg_diff_requested_approved"))
    )


def severe_bureau_counts(balance: DataFrame, bureau: DataFrame, status: str = "5") -> DataFrame:
    """Per customer: bureau months in the most severe arrears status.

    Counts months, not credits. Months are first counted per bureau credit
    (map-side combined), so the join carries one row per credit instead of
    one per month; the sum over the join equals the row count of the
    month-level join, duplicates included.
    """
    per_credit = (
        balance.where((F.col("STATUS") == F.lit(status)) & F.col("SK_ID_BUREAU").isNotNull())
        .groupBy("SK_ID_BUREAU")
        .agg(F.count(F.lit(1)).alias("months"))
    )
    owners = bureau.where(F.col(CUSTOMER).isNotNull() & F.col("SK_ID_BUREAU").isNotNull()).select(
        "SK_ID_BUREAU", _customer_key()
    )
    return (
        per_credit.join(owners, "SK_ID_BUREAU", "inner")
        .groupBy(CUSTOMER)
        .agg(F.sum("months").cast("bigint").alias("severe_dpd_count"))
    )


def pos_health(pos: DataFrame) -> DataFrame:
    """Per customer: remaining POS instalments summed over every monthly snapshot."""
    return (
        pos.where(F.col(CUSTOMER).isNotNull())
        .groupBy(_customer_key())
        .agg(F.sum(F.col("CNT_INSTALMENT_FUTURE").cast("double")).alias("future_pos_installments"))
    )


def cc_utilization_avg(cards: DataFrame) -> DataFrame:
    """Per customer: mean monthly drawings-to-limit ratio; zero limits are left out."""
    ratio = safe_ratio(F.col("AMT_DRAWINGS_CURRENT"), F.col("AMT_CREDIT_LIMIT_ACTUAL"))
    return (
        cards.where(F.col(CUSTOMER).isNotNull())
        .groupBy(_customer_key())
        .agg(F.avg(ratio).alias("avg_cc_utilization"))
    )


def lateness_by(applications: DataFrame, lateness: DataFrame, dimension: str) -> DataFrame:
    """Mean customer lateness per value of an application attribute.

    Each application of a customer present in ``lateness`` counts once, so a
    customer weighs by their number of applications in the group. The
    applications are first counted per (customer, value) so the join moves
    one row per pair instead of one per application (a hot customer with
    many applications stays one row per value); the weighted mean equals the
    per-application mean.
    """
    counted = (
        applications.where(F.col(CUSTOMER).isNotNull())
        .groupBy(_customer_key(), F.col(dimension))
        .agg(F.count(F.lit(1)).alias("_apps"))
    )
    joined = counted.join(lateness.select(CUSTOMER, "avg_days_late"), CUSTOMER, "inner")
    known = F.col("avg_days_late").isNotNull()
    weighted = F.sum(F.when(known, F.col("avg_days_late") * F.col("_apps")))
    weight = F.sum(F.when(known, F.col("_apps")))
    return joined.groupBy(dimension).agg(F.try_divide(weighted, weight).alias("avg_avg_days_late"))


def purpose_risk(applications: DataFrame, lateness: DataFrame) -> DataFrame:
    """Per cash-loan purpose: mean customer lateness, weighted by applications."""
    return lateness_by(applications, lateness, "NAME_CASH_LOAN_PURPOSE")


def temporal_pattern(applications: DataFrame, lateness: DataFrame) -> DataFrame:
    """Per stored application weekday: mean customer lateness, weighted by applications."""
    return lateness_by(applications, lateness, "WEEKDAY_APPR_PROCESS_START")


def contract_mix(applications: DataFrame) -> DataFrame:
    """Per customer: earlier contracts (repeats counted) and distinct contract types."""
    return (
        applications.where(F.col(CUSTOMER).isNotNull())
        .groupBy(_customer_key())
        .agg(
            F.count("SK_ID_PREV").alias("prev_contract_count"),
            F.count_distinct("NAME_CONTRACT_TYPE").alias("contract_type_diversity"),
        )
    )


@dataclass(frozen=True)
class MartSpec:
    """How a mart is built, stored, published and ranked."""

    name: str
    table: str
    columns: tuple[tuple[str, str], ...]
    metric: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)


# Published table name and declared columns of each mart, in output order.
MARTS: dict[str, MartSpec] = {
    spec.name: spec
    for spec in (
        MartSpec(
            "bureau_agg",
            "bureau_agg_ext",
            (("SK_ID_CURR", "bigint"), ("total_credit", "double"), ("total_debt", "double"), ("bureau_debt_ratio", "double")),
            "bureau_debt_ratio",
        ),
        MartSpec("inst_late_avg", "inst_late_avg", (("SK_ID_CURR", "bigint"), ("avg_days_late", "double")), "avg_days_late"),
        MartSpec(
            "prev_app_stats",
            "prev_stats_ext",
            (("SK_ID_CURR", "bigint"), ("avg_diff_requested_approved", "double")),
            "avg_diff_requested_approved",
        ),
        MartSpec("severe_bureau_counts", "severe_bureau_counts_ext", (("SK_ID_CURR", "bigint"), ("severe_dpd_count", "bigint"))),
        MartSpec("pos_health", "pos_health_ext", (("SK_ID_CURR", "bigint"), ("future_pos_installments", "double"))),
        MartSpec(
            "cc_utilization_avg",
            "cc_util_avg_ext",
            (("SK_ID_CURR", "bigint"), ("avg_cc_utilization", "double")),
            "avg_cc_utilization",
        ),
        MartSpec("purpose_risk", "purpose_risk_ext", (("NAME_CASH_LOAN_PURPOSE", "string"), ("avg_avg_days_late", "double"))),
        MartSpec(
            "temporal_pattern",
            "temporal_pattern_ext",
            (("WEEKDAY_APPR_PROCESS_START", "string"), ("avg_avg_days_late", "double")),
        ),
        MartSpec(
            "contract_mix",
            "contract_mix_ext",
            (("SK_ID_CURR", "bigint"), ("prev_contract_count", "bigint"), ("contract_type_diversity", "bigint")),
        ),
    )
}


def build_marts(silver: Callable[[str], DataFrame], lateness: DataFrame | None = None) -> dict[str, DataFrame]:
    """All nine marts from a silver-table lookup; lateness may be precomputed and shared."""
    applications = silver("previous_application")
    if lateness is None:
        lateness = inst_late_avg(silver("installments_payments"))
    return {
        "bureau_agg": bureau_agg(silver("bureau")),
        "inst_late_avg": lateness,
        "prev_app_stats": prev_app_stats(applications),
        "severe_bureau_counts": severe_bureau_counts(silver("bureau_balance"), silver("bureau")),
        "pos_health": pos_health(silver("pos_cash_balance")),
        "cc_utilization_avg": cc_utilization_avg(silver("credit_card_balance")),
        "purpose_risk": purpose_risk(applications, lateness),
        "temporal_pattern": temporal_pattern(applications, lateness),
        "contract_mix": contract_mix(applications),
    }


def top_k(mart: DataFrame, metric: str, k: int = 5, key: str = CUSTOMER) -> DataFrame:
    """First ``k`` rows by metric descending, NULL last, ties by smaller key.

    Planned as a bounded top-k (``TakeOrderedAndProject``): each task keeps k
    rows, so the preview never sorts the whole mart.
    """
    return mart.orderBy(F.desc_nulls_last(metric), F.asc(key)).limit(k)


def sort_desc(mart: DataFrame, metric: str, key: str = CUSTOMER) -> DataFrame:
    """The whole mart ordered by metric descending, NULL last, ties by key."""
    return mart.orderBy(F.desc_nulls_last(metric), F.asc(key))


RANKED_MARTS = ("bureau_agg", "inst_late_avg", "prev_app_stats", "cc_utilization_avg")


def mart_top_k(marts: dict[str, DataFrame], k: int = 5) -> DataFrame:
    """The k highest customers of each ranked mart, one row per mart and rank."""
    parts = []
    for name in RANKED_MARTS:
        metric = MARTS[name].metric
        head = top_k(marts[name], metric, k)
        # rank is numbered over the k kept rows only, a bounded window
        order = Window.orderBy(F.desc_nulls_last("metric"), F.asc(CUSTOMER))
        parts.append(
            head.select(
                F.lit(name).alias("mart"),
                F.col(CUSTOMER),
                F.col(metric).cast("double").alias("metric"),
            ).withColumn("rank", F.row_number().over(order))
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("mart", F.col("rank").cast("int"), CUSTOMER, "metric")


# --- runners over a folder of feed tables -------------------------------------


def _silver(spark: SparkSession, root: str) -> Callable[[str], DataFrame]:
    return lambda name: silver_feed(spark, root, name)


def run_bureau_agg(spark: SparkSession, root: str) -> DataFrame:
    return bureau_agg(silver_feed(spark, root, "bureau"))


def run_inst_late_avg(spark: SparkSession, root: str) -> DataFrame:
    return inst_late_avg(silver_feed(spark, root, "installments_payments"))


def run_prev_app_stats(spark: SparkSession, root: str) -> DataFrame:
    return prev_app_stats(silver_feed(spark, root, "previous_application"))


def run_severe_bureau_counts(spark: SparkSession, root: str) -> DataFrame:
    return severe_bureau_counts(silver_feed(spark, root, "bureau_balance"), silver_feed(spark, root, "bureau"))


def run_pos_health(spark: SparkSession, root: str) -> DataFrame:
    return pos_health(silver_feed(spark, root, "pos_cash_balance"))


def run_cc_utilization_avg(spark: SparkSession, root: str) -> DataFrame:
    return cc_utilization_avg(silver_feed(spark, root, "credit_card_balance"))


def run_purpose_risk(spark: SparkSession, root: str) -> DataFrame:
    return purpose_risk(silver_feed(spark, root, "previous_application"), run_inst_late_avg(spark, root))


def run_temporal_pattern(spark: SparkSession, root: str) -> DataFrame:
    return temporal_pattern(silver_feed(spark, root, "previous_application"), run_inst_late_avg(spark, root))


def run_contract_mix(spark: SparkSession, root: str) -> DataFrame:
    return contract_mix(silver_feed(spark, root, "previous_application"))


def run_mart_top_k(spark: SparkSession, root: str) -> DataFrame:
    silver = _silver(spark, root)
    marts = {
        "bureau_agg": bureau_agg(silver("bureau")),
        "inst_late_avg": inst_late_avg(silver("installments_payments")),
        "prev_app_stats": prev_app_stats(silver("previous_application")),
        "cc_utilization_avg": cc_utilization_avg(silver("credit_card_balance")),
    }
    return mart_top_k(marts)
