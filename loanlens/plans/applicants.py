"""Current applicants: ratios, regional and income reports, scorecard statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import safe_ratio
from loanlens.operators.ranking import ranking_auc, with_position
from loanlens.plans.feeds import raw_feed, silver_feed
from loanlens.plans import marts

NOT_EMPLOYED_CODE = 365243  # DAYS_EMPLOYED value the feed uses for "not employed"
DAYS_PER_YEAR = 365.25


def applicant_ratios(applicants: DataFrame) -> DataFrame:
    """Per applicant: credit and annuity to income, age and years employed."""
    employed = F.col("DAYS_EMPLOYED")
    return applicants.select(
        F.col("SK_ID_CURR").cast("bigint").alias("SK_ID_CURR"),
        safe_ratio(F.col("AMT_CREDIT"), F.col("AMT_INCOME_TOTAL")).alias("credit_to_income"),
        safe_ratio(F.col("AMT_ANNUITY"), F.col("AMT_INCOME_TOTAL")).alias("annuity_to_income"),
        (-F.col("DAYS_BIRTH").cast("double") / DAYS_PER_YEAR).alias("age_years"),
        F.when(employed != NOT_EMPLOYED_CODE, -employed.cast("double") / DAYS_PER_YEAR).alias("employed_years"),
    )


def score_by_region(applicants: DataFrame) -> DataFrame:
    """Per region: applicants and mean credit score."""
    return applicants.groupBy("REGION_NAME").agg(
        F.count(F.lit(1)).alias("applicants"), F.avg("CREDIT_SCORE").alias("avg_credit_score")
    )


def default_rate_by_income(applicants: DataFrame) -> DataFrame:
    """Per income category: applicants, labeled, defaults and default rate over known outcomes."""
    return applicants.groupBy("NAME_INCOME_TYPE").agg(
        F.count(F.lit(1)).alias("applicants"),
        F.count("TARGET").alias("labeled"),
        F.count(F.when(F.col("TARGET") == 1, 1)).alias("defaults"),
    ).withColumn("default_rate", safe_ratio(F.col("defaults"), F.col("labeled")))


WOE_FEATURES = ("NAME_INCOME_TYPE", "REGION_NAME", "CODE_GENDER", "ORGANIZATION_TYPE")
MISSING = "(missing)"


def woe_iv_by_category(applicants: DataFrame, features=WOE_FEATURES) -> DataFrame:
    """Weight of evidence and information-value part per feature category vs. default.

    Features are unpivoted into (feature, category) pairs and counted with a
    map-side combined aggregate; totals come from a window per feature over
    the small category table.
    """
    labeled = applicants.where(F.col("TARGET").isNotNull())
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f).alias("feature"), F.coalesce(F.col(f).cast("string"), F.lit(MISSING)).alias("category"))
                  for f in features])
    )
    counts = (
        labeled.select(pairs.alias("_p"), "TARGET")
        .groupBy(F.col("_p.feature").alias("feature"), F.col("_p.category").alias("category"))
        .agg(F.count(F.when(F.col("TARGET") == 0, 1)).alias("goods"), F.count(F.when(F.col("TARGET") == 1, 1)).alias("bads"))
    )
    per_feature = Window.partitionBy("feature")
    good_share = F.col("goods") / F.sum("goods").over(per_feature)
    bad_share = F.col("bads") / F.sum("bads").over(per_feature)
    shares = counts.withColumn("_g", good_share).withColumn("_b", bad_share)
    defined = (F.col("goods") > 0) & (F.col("bads") > 0)
    woe = F.when(defined, F.log(F.col("_g") / F.col("_b")))
    return shares.withColumn("woe", woe).withColumn(
        "iv_part", F.when(defined, (F.col("_g") - F.col("_b")) * F.col("woe"))
    ).select("feature", "category", "goods", "bads", "woe", "iv_part")


def score_gini_by_region(applicants: DataFrame) -> DataFrame:
    """Per region: AUC of the credit score at ranking defaulters low, and Gini = 2 AUC - 1.

    AUC is the probability that a random defaulter scores below a random
    repaid applicant of the region, equal scores counting one half.
    """
    auc = ranking_auc(applicants, F.col("CREDIT_SCORE"), F.col("TARGET"), ["REGION_NAME"], bucket_width=1.0)
    return auc.select(
        "REGION_NAME", "labeled", F.col("positives").alias("defaults"), "auc", (2 * F.col("auc") - 1).alias("gini")
    )


SCORE_BANDS = tuple(str(300 + 50 * i) for i in range(11)) + ("missing",)


def score_band(score) -> F.Column:
    """Band of a 300-850 credit score by 50-point steps; 850 falls in '800'."""
    step = F.least(F.floor((score - 300) / 50), F.lit(10))
    return F.when(score.isNull(), F.lit("missing")).otherwise((step * 50 + 300).cast("int").cast("string"))


def population_stability(applicants: DataFrame, base_year: int = 2023, compare_year: int = 2024) -> DataFrame:
    """Per score band: share of base-year and compare-year applicants, and the PSI term."""
    year = F.year(F.col("APPLICATION_TS"))
    tagged = applicants.where(year.isin(base_year, compare_year)).select(
        score_band(F.col("CREDIT_SCORE")).alias("band"), (year == compare_year).alias("_compare")
    )
    counts = tagged.groupBy("band").agg(
        F.count(F.when(~F.col("_compare"), 1)).alias("_base"), F.count(F.when(F.col("_compare"), 1)).alias("_cmp")
    )
    spark = applicants.sparkSession
    bands = spark.createDataFrame([(b,) for b in SCORE_BANDS], "band string")
    full = bands.join(counts, "band", "left").fillna(0, ["_base", "_cmp"])
    # twelve rows: totals over the band table are a bounded window
    everything = Window.partitionBy(F.lit(1))
    base_share = F.try_divide(F.col("_base").cast("double"), F.sum("_base").over(everything).cast("double"))
    cmp_share = F.try_divide(F.col("_cmp").cast("double"), F.sum("_cmp").over(everything).cast("double"))
    shares = full.select("band", F.coalesce(base_share, F.lit(0.0)).alias("base_share"),
                         F.coalesce(cmp_share, F.lit(0.0)).alias("compare_share"))
    defined = (F.col("base_share") > 0) & (F.col("compare_share") > 0)
    psi = F.when(defined, (F.col("compare_share") - F.col("base_share")) * F.log(F.col("compare_share") / F.col("base_share")))
    return shares.withColumn("psi_part", psi)


def income_decile_default_rate(applicants: DataFrame) -> DataFrame:
    """Default rate per income decile of labeled applicants (ties by id)."""
    labeled = applicants.where(F.col("TARGET").isNotNull())
    n = labeled.agg(F.count(F.lit(1))).scalar()
    ranked = with_position(labeled, [F.asc_nulls_last("AMT_INCOME_TOTAL"), F.asc("SK_ID_CURR")], "_r")
    decile = (F.floor(10 * (F.col("_r") - 1) / n) + 1).cast("int")
    return ranked.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("applicants"),
        F.min("AMT_INCOME_TOTAL").alias("min_income"),
        F.max("AMT_INCOME_TOTAL").alias("max_income"),
        F.count(F.when(F.col("TARGET") == 1, 1)).alias("defaults"),
    ).withColumn("default_rate", safe_ratio(F.col("defaults"), F.col("applicants")))


def score_cutoff_table(applicants: DataFrame, bucket_width: float = 1.0) -> DataFrame:
    """Per possible credit-score cut-off: applicants accepted, their share, and their default rate.

    Running totals come from one row per score: within buckets of
    ``bucket_width`` points, plus one row per higher bucket.
    """
    counts = ("accepted", "labeled", "defaults")
    per_score = applicants.where("CREDIT_SCORE is not null").groupBy(F.col("CREDIT_SCORE").cast("double").alias("cutoff")).agg(
        F.count("*").alias("accepted"), F.count("TARGET").alias("labeled"), F.count(F.when(F.col("TARGET") == 1, 1)).alias("defaults")
    ).withColumn("bucket", F.floor(F.col("cutoff") / bucket_width))
    down = Window.orderBy(F.desc("bucket"))
    totals = per_score.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in counts])
    higher = totals.select("bucket", *[(F.sum(c).over(down) - F.col(c)).alias(f"above_{c}") for c in counts])
    inside = Window.partitionBy("bucket").orderBy(F.desc("cutoff"))
    summed = per_score.join(higher, "bucket").select("cutoff", *[(F.sum(c).over(inside) + F.col(f"above_{c}")).alias(c) for c in counts])
    everyone = per_score.agg(F.sum("accepted")).scalar()
    return summed.select(
        "cutoff", "accepted", safe_ratio(F.col("accepted"), everyone).alias("acceptance_rate"), "labeled", "defaults", safe_ratio(F.col("defaults"), F.col("labeled")).alias("default_rate")
    )


def stratified_sample(applicants: DataFrame, repaid_fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Every labeled defaulter and each repaid applicant with probability ``repaid_fraction``."""
    labeled = applicants.where(F.col("TARGET").isNotNull()).select(
        F.col("SK_ID_CURR").cast("bigint").alias("SK_ID_CURR"), "TARGET", "CREDIT_SCORE", "AMT_INCOME_TOTAL"
    )
    return labeled.sampleBy("TARGET", {0: repaid_fraction, 1: 1.0}, seed)


def customer_features(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The per-customer marts that make up the feature table."""
    def silver(name: str) -> DataFrame:
        return silver_feed(spark, root, name)

    applications = silver("previous_application")
    return {
        "bureau_agg": marts.bureau_agg(silver("bureau")),
        "inst_late_avg": marts.inst_late_avg(silver("installments_payments")),
        "prev_app_stats": marts.prev_app_stats(applications),
        "severe_bureau_counts": marts.severe_bureau_counts(silver("bureau_balance"), silver("bureau")),
        "pos_health": marts.pos_health(silver("pos_cash_balance")),
        "cc_utilization_avg": marts.cc_utilization_avg(silver("credit_card_balance")),
        "contract_mix": marts.contract_mix(applications),
    }


FEATURE_COLUMNS = (
    "total_credit",
    "total_debt",
    "bureau_debt_ratio",
    "avg_days_late",
    "avg_diff_requested_approved",
    "severe_dpd_count",
    "future_pos_installments",
    "avg_cc_utilization",
    "prev_contract_count",
    "contract_type_diversity",
)


def customer_feature_table(applicants: DataFrame, features: dict[str, DataFrame]) -> DataFrame:
    """One row per applicant with every per-customer mart metric (NULL when absent).

    All marts are aggregated on the bigint customer key, so they arrive
    hash-partitioned on it and the chain of left joins shuffles only the
    applicant table.
    """
    out = applicants.select(F.col("SK_ID_CURR").cast("bigint").alias("SK_ID_CURR"), F.col("TARGET").cast("int"))
    for name in ("bureau_agg", "inst_late_avg", "prev_app_stats", "severe_bureau_counts", "pos_health",
                 "cc_utilization_avg", "contract_mix"):
        out = out.join(features[name], "SK_ID_CURR", "left")
    return out.withColumn("severe_dpd_count", F.coalesce(F.col("severe_dpd_count"), F.lit(0)).cast("bigint")).select(
        "SK_ID_CURR", "TARGET", *FEATURE_COLUMNS
    )


# --- runners over a folder of feed tables -------------------------------------


def _apps(spark: SparkSession, root: str) -> DataFrame:
    return raw_feed(spark, root, "loan_applications")


def run_applicant_ratios(spark: SparkSession, root: str) -> DataFrame:
    return applicant_ratios(_apps(spark, root))


def run_score_by_region(spark: SparkSession, root: str) -> DataFrame:
    return score_by_region(_apps(spark, root))


def run_default_rate_by_income(spark: SparkSession, root: str) -> DataFrame:
    return default_rate_by_income(_apps(spark, root))


def run_woe_iv_by_category(spark: SparkSession, root: str) -> DataFrame:
    return woe_iv_by_category(_apps(spark, root))


def run_score_gini_by_region(spark: SparkSession, root: str) -> DataFrame:
    return score_gini_by_region(_apps(spark, root))


def run_population_stability(spark: SparkSession, root: str) -> DataFrame:
    return population_stability(_apps(spark, root))


def run_income_decile_default_rate(spark: SparkSession, root: str) -> DataFrame:
    return income_decile_default_rate(_apps(spark, root))


def run_stratified_sample(spark: SparkSession, root: str) -> DataFrame:
    return stratified_sample(_apps(spark, root))


def run_customer_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return customer_feature_table(_apps(spark, root), customer_features(spark, root))


def run_score_cutoff_table(spark: SparkSession, root: str) -> DataFrame:
    return score_cutoff_table(_apps(spark, root))
