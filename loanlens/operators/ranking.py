"""Global ordering operators that stay distributed.

Spark's ranking window functions without a partition key run in a single
task. ``with_position`` instead sorts with a range-partitioned shuffle,
numbers rows inside each sorted partition, and adds each partition's
offset, taken from a per-partition count that has one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.session import checkpointed

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based, gap-free position in the given total order.

    ``order`` must be a total order (end it with a unique key). The sorted
    data is checkpointed to the shared checkpoint folder so the count pass
    and the numbering pass see the same partitions, and so lost executors
    do not force a re-sort.
    """
    sorted_df = df.orderBy(*order).withColumn("_mono", F.monotonically_increasing_id())
    sorted_df = checkpointed(sorted_df)
    part = F.shiftright(F.col("_mono"), _PARTITION_BITS)
    local = F.col("_mono").bitwiseAND(F.lit((1 << _PARTITION_BITS) - 1))
    counts = sorted_df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: a small, bounded table, safe to broadcast
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = sorted_df.withColumn("_part", part).withColumn("_local", local)
    numbered = numbered.join(F.broadcast(offsets), "_part", "inner")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint")).drop(
        "_mono", "_part", "_local", "_offset"
    )


def with_min_rank(df: DataFrame, value: str, position: str, name: str = "rank") -> DataFrame:
    """Rank where ties share the lowest position (1 + number of smaller values).

    ``df`` must carry a position in ascending ``value`` order. Ties are
    resolved with an aggregate per distinct value and a join, so a value
    shared by many rows never lands in a single window task.
    """
    firsts = df.groupBy(value).agg(F.min(position).alias(name))
    return df.join(firsts, value, "inner")


def ranking_auc(
    df: DataFrame,
    score: Column,
    label: Column,
    groups: list[str] | None = None,
    bucket_width: float = 1.0,
) -> DataFrame:
    """Per group: labeled rows, positives, and P(positive scores below negative), ties one half.

    Rows with a NULL score or label are left out; ``label`` is 1 for a
    positive. The count of negatives above each score is a running count
    over distinct scores, taken in two levels so no task holds a whole
    group: whole buckets of ``bucket_width`` above (one row per bucket) plus
    higher scores inside the own bucket. Returns ``labeled``, ``positives``,
    ``auc`` (NULL when a class is missing).
    """
    groups = list(groups or [])
    rows = df.select(*groups, score.alias("_s"), label.alias("_y")).where(F.col("_s").isNotNull() & F.col("_y").isNotNull())
    per_score = rows.groupBy(*groups, "_s").agg(
        F.count(F.when(F.col("_y") == 1, 1)).alias("_p"), F.count(F.when(F.col("_y") != 1, 1)).alias("_n")
    ).withColumn("_bucket", F.floor(F.col("_s") / F.lit(bucket_width)))
    per_bucket = per_score.groupBy(*groups, "_bucket").agg(F.sum("_n").alias("_bn"))
    higher = Window.partitionBy(*groups).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    bucket_above = per_bucket.select(
        *[F.col(g).alias(f"_g_{g}") for g in groups],
        F.col("_bucket").alias("_b"),
        F.coalesce(F.sum("_bn").over(higher), F.lit(0)).alias("_n_higher"),
    )
    within = Window.partitionBy(*groups, "_bucket").orderBy(F.desc("_s")).rowsBetween(Window.unboundedPreceding, -1)
    # NULL is a group of its own, so groups match null-safely
    same = F.col("_bucket") == F.col("_b")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    pairs = per_score.withColumn("_n_within", F.coalesce(F.sum("_n").over(within), F.lit(0))).join(bucket_above, same, "inner")
    above = F.col("_n_higher") + F.col("_n_within")
    totals = pairs.groupBy(*groups).agg(
        F.sum(F.col("_p") + F.col("_n")).cast("bigint").alias("labeled"),
        F.sum("_p").cast("bigint").alias("positives"),
        F.sum("_n").alias("_negatives"),
        F.sum(F.col("_p") * (above + 0.5 * F.col("_n"))).alias("_wins"),
    )
    defined = (F.col("positives") > 0) & (F.col("_negatives") > 0)
    auc = F.when(defined, F.col("_wins") / (F.col("positives") * F.col("_negatives")))
    return totals.select(*groups, "labeled", "positives", auc.alias("auc"))
