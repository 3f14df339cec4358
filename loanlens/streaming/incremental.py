"""Incremental refresh of the customer lateness mart from monthly payment batches.

The mart is a stored table of sums and counts per customer. A batch adds its
own customers' rows, which are added up when the mart is read; now and then
they are merged into one row per customer. Batches may come late or out of
order. The table's version names the batches it holds, so a batch that was
stopped halfway or comes again changes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.sources.stored import StoredTable

MOST_FOLDERS = 12


def _totals(sums: DataFrame) -> DataFrame:
    return sums.groupBy("SK_ID_CURR").agg(F.sum("late_sum").alias("late_sum"), F.sum("late_count").alias("late_count"))


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str) -> bool:
    """Add one batch to the mart; False if it was applied before."""
    table, name = StoredTable(spark, state_dir), f"batch {batch_id}"
    version = table.current()
    if version is not None and name in version.notes:
        return False
    late = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    rows = batch.where(F.col("SK_ID_CURR").isNotNull()).select(
        F.col("SK_ID_CURR").cast("bigint").alias("SK_ID_CURR"), late.cast("double").alias("late_sum"), late.isNotNull().cast("bigint").alias("late_count")
    )
    table.append(_totals(rows), name)
    if len(table.current().folders) > MOST_FOLDERS:
        table.replace(_totals(table.read()))
    return True


def lateness_mart(spark: SparkSession, state_dir: str) -> DataFrame:
    """The customer lateness mart over all batches applied so far."""
    average = F.when(F.col("late_count") > 0, F.col("late_sum") / F.col("late_count"))
    return _totals(StoredTable(spark, state_dir).read()).select("SK_ID_CURR", average.alias("avg_days_late"))
