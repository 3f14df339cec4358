"""Record versions: the latest row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], version: str | Column) -> DataFrame:
    """Keep, for each key, the row with the greatest ``version``.

    Planned as ``row_number() = 1`` over the key, which Spark turns into a
    map-side group limit before the shuffle, so each task forwards at most
    one row per key. Callers rely on rows equal in key and version being
    identical, so which of them survives does not matter.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = F.col(version).desc() if isinstance(version, str) else version.desc()
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("_version_rank", F.row_number().over(w)).where(F.col("_version_rank") == 1).drop("_version_rank")
