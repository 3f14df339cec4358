"""Mergeable summaries for approximate answers in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, support: float, capacity: int = 1000) -> DataFrame:
    """Items holding at least ``support`` of the non-NULL rows, in one pass.

    Estimates from Spark's ``approx_top_k`` are never too low and at most a
    share of ``1 / (capacity + 1)`` of all rows too high, so every heavy item is
    found. ``capacity`` must keep that error below half the support, so that no
    item holding less than half the support is ever reported. Returns ``item``,
    ``est_rows`` and ``total_rows``.
    """
    if 1.0 / (capacity + 1) >= support / 2:
        raise ValueError(f"capacity {capacity} is too small for support {support}")
    # no more than 1 / (support - error) items can reach the support by estimate
    most, tracked = int(2 / support) + 1, max(4 * capacity, int(2 / support) + 1)
    counted = df.where(F.col(column).isNotNull()).agg(F.count("*").alias("total_rows"), F.expr(f"approx_top_k(`{column}`, {most}, {tracked})").alias("top"))
    found = counted.select(F.inline("top").alias("item", "est_rows"), "total_rows")
    return found.where(F.col("est_rows") >= F.lit(float(support)) * F.col("total_rows"))


def approx_distinct(column: str, lg_k: int = 14):
    """Approximate distinct count (HLL sketch; exact for small counts)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k))
