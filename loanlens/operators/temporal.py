"""Skew-safe event-time operators for per-key sliding windows.

A per-customer window ordered by time puts all of one customer in one task;
an aggregator account holding a large share of all rows would then stall the
job. These operators split each key's timeline into fixed time buckets, do
the row-level work inside (key, bucket) partitions, and carry only one
small row per bucket across buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.session import checkpointed

DAY_US = 86_400 * 1_000_000


def trailing_sums(
    points: DataFrame,
    key: str,
    ts: str,
    weights: list[str],
    window_us: int,
    bucket_us: int = DAY_US,
) -> DataFrame:
    """Per distinct (key, ts): each weight summed over the key's points in (ts - window, ts].

    ``points`` holds one row per (key, ts) with numeric weight columns and
    ``ts`` in microseconds. Uses the identity sum(t-w, t] = C(t) - C(t-w),
    where C is the key's cumulative sum: C at any instant equals the sum of
    whole buckets before it (a running sum over one row per bucket) plus the
    running sum inside its own bucket. Probe rows at t - w read C there.
    Bounds are exact to the microsecond.
    """
    # the points feed four branches whose pruned plans differ, so Spark
    # cannot reuse one shuffle for them; materialize them once instead
    points = checkpointed(points.select(key, ts, *weights))
    zero = [F.lit(0).cast("long").alias(w) for w in weights]
    real = points.select(F.col(key), F.col(ts).alias("_t"), *[F.col(w).cast("long").alias(w) for w in weights],
                         F.lit(False).alias("_probe"), F.col(ts).alias("_anchor"))
    probe = points.select(F.col(key), (F.col(ts) - F.lit(window_us)).alias("_t"), *zero,
                          F.lit(True).alias("_probe"), F.col(ts).alias("_anchor"))
    events = real.unionByName(probe).withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_us)).cast("long"))

    per_bucket = events.groupBy(key, "_bucket").agg(*[F.sum(w).alias(f"_b_{w}") for w in weights])
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(
        key, "_bucket", *[F.coalesce(F.sum(f"_b_{w}").over(before), F.lit(0)).alias(f"_pre_{w}") for w in weights]
    )
    upto = Window.partitionBy(key, "_bucket").orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = events.select(
        key, "_bucket", "_t", "_probe", "_anchor", *[F.sum(w).over(upto).alias(f"_run_{w}") for w in weights]
    )
    cumulative = running.join(prefix, [key, "_bucket"], "inner").select(
        key, "_probe", "_anchor", *[(F.col(f"_pre_{w}") + F.col(f"_run_{w}")).alias(f"_c_{w}") for w in weights]
    )
    aggs = []
    for w in weights:
        at_t = F.max(F.when(~F.col("_probe"), F.col(f"_c_{w}")))
        at_start = F.max(F.when(F.col("_probe"), F.col(f"_c_{w}")))
        aggs.append((at_t - at_start).alias(w))
    return cumulative.groupBy(key, F.col("_anchor").alias(ts)).agg(*aggs)


def followed_within(
    rows: DataFrame,
    key: str,
    ts: str,
    is_subject: Column,
    horizon_us: int,
) -> DataFrame:
    """Mark each subject row that has another row of its key in (ts, ts + horizon].

    Buckets of width ``horizon`` bound the search: a follower lies either
    later in the subject's own bucket or in the next bucket, and the latest
    time of the own bucket and the earliest time of the next bucket decide
    it exactly. Only one row per (key, bucket) is joined back, so no pairs
    are formed and a hot key is spread over its buckets.
    Returns the subject rows with a boolean ``followed`` column.
    """
    bucket = F.floor(F.col(ts) / F.lit(horizon_us)).cast("long")
    timed = rows.where(F.col(ts).isNotNull()).withColumn("_bucket", bucket)
    bounds = timed.groupBy(key, "_bucket").agg(F.max(ts).alias("_last"), F.min(ts).alias("_first"))
    subjects = rows.where(is_subject).withColumn("_bucket", bucket)
    same = bounds.select(key, "_bucket", "_last")
    nxt = bounds.select(key, (F.col("_bucket") - 1).alias("_bucket"), "_first")
    marked = subjects.join(same, [key, "_bucket"], "left").join(nxt, [key, "_bucket"], "left")
    followed = (F.col("_last") > F.col(ts)) | (F.col("_first") <= F.col(ts) + F.lit(horizon_us))
    return marked.withColumn("followed", F.coalesce(followed, F.lit(False))).drop("_bucket", "_last", "_first")


def sums_before(points: DataFrame, events: DataFrame, key: str, ts: str, weights: list[str], bucket_us: int = 30 * DAY_US) -> DataFrame:
    """The rows of ``points``, each with every weight summed over the strictly earlier events of its key.

    Points and events go into one timeline per key, cut into buckets of time.
    A window inside each bucket covers the events just before a point. All
    earlier buckets come in as one row each, so a key with a large share of
    the events is spread over as many tasks as it has buckets. ``ts`` is in
    microseconds. A sum over nothing is 0, and NULL weights count as nothing.
    """
    asked = points.withColumn("_asks", F.lit(True))
    timeline = events.select(key, ts, *weights).unionByName(asked, allowMissingColumns=True)
    timeline = timeline.where(F.col(key).isNotNull() & F.col(ts).isNotNull() | F.col("_asks"))
    timeline = timeline.withColumn("_bucket", F.floor(F.col(ts) / F.lit(bucket_us)).cast("long"))
    bucket = Window.partitionBy(key, "_bucket")
    inside = bucket.orderBy(ts)
    earlier = inside.rangeBetween(Window.unboundedPreceding, -1)
    ranked = timeline.withColumns(
        {"_one": F.row_number().over(inside) == 1}
        | {f"_in_{w}": F.sum(w).over(earlier) for w in weights}
        | {f"_all_{w}": F.sum(w).over(bucket) for w in weights}
    )
    before = Window.partitionBy(key).orderBy("_bucket").rangeBetween(Window.unboundedPreceding, -1)
    passed = {w: F.sum(F.when(F.col("_one"), F.col(f"_all_{w}"))).over(before) for w in weights}
    zero = F.lit(0)
    summed = ranked.where("_asks or _one").withColumns({w: F.coalesce(passed[w], zero) + F.coalesce(f"_in_{w}", zero) for w in weights})
    return summed.where("_asks").select(*points.columns, *weights)
