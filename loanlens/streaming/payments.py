"""Streaming jobs over the payment feed: daily lateness, de-duplication, late alerts.

Each job reads files as they arrive (in arrival order), keeps its progress
and state in a checkpoint folder, and appends to a Parquet folder; a stop
and restart resumes from the checkpoint without double counting.
"""

from __future__ import annotations

from typing import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from loanlens.functions.columns import as_event_time
from loanlens.streaming.runner import run_to_end, state_partitions

NEIGHBOURS = 1024  # a power of two


def _stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def run_daily_lateness(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    output_dir: str,
    checkpoint_dir: str,
    watermark: str = "31 days",
    files_per_batch: int = 1,
    shuffle_partitions: int | None = None,
):
    """Daily payment lateness by event time (PAYMENT_TS), however late a record comes.

    Every micro-batch appends its own sums and counts per day, marked with
    its number, so a row counts also for a day that was already written.
    No state outlives a micro-batch; the watermark only tracks how far
    event time has moved.
    """
    rows = (
        _stream(spark, source_dir, schema, files_per_batch)
        .where(F.col("PAYMENT_TS").isNotNull())
        .withColumn("_event", as_event_time(F.col("PAYMENT_TS")))
        .withWatermark("_event", watermark)
    )
    diff = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")

    def store(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy(F.to_date("PAYMENT_TS").cast("timestamp_ntz").alias("day")).agg(
            F.count(F.lit(1)).alias("payments"),
            F.count(F.when(F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT"), 1)).alias("late_payments"),
            F.sum(diff).alias("days_late"),
            F.count(diff).alias("paid"),
        )
        sums.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(output_dir)

    with state_partitions(spark, shuffle_partitions):
        query = rows.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
        query.awaitTermination()
    return query


def daily_lateness_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """Lateness per day over all micro-batches.

    A micro-batch that was repeated after a stop has written the same days
    again; one row of each counts.
    """
    return (
        spark.read.parquet(output_dir)
        .dropDuplicates(["batch_id", "day"])
        .groupBy("day")
        .agg(
            F.sum("payments").alias("payments"),
            F.sum("late_payments").alias("late_payments"),
            F.try_divide(F.sum("days_late"), F.sum("paid")).alias("avg_days_late"),
        )
    )


def run_payment_dedup(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    output_dir: str,
    checkpoint_dir: str,
    watermark: str = "1 day",
    files_per_batch: int = 1,
    shuffle_partitions: int | None = None,
):
    """Drop re-delivered payment records (rows equal in every column) before bronze.

    Repeats carry the same RECEIVED_TS, which is part of the key, so the
    de-duplication state is bounded by a one-day watermark on it.
    """
    rows = _stream(spark, source_dir, schema, files_per_batch)
    columns = rows.columns
    unique = (
        rows.withColumn("_event", as_event_time(F.col("RECEIVED_TS")))
        .withWatermark("_event", watermark)
        .dropDuplicates(columns + ["_event"])
        .select(*columns)
    )
    return run_to_end(unique, output_dir, checkpoint_dir, shuffle_partitions=shuffle_partitions)


def earliest(batches: Iterable[pd.Series], n: int, each: bool = False) -> tuple[pd.Series, int | pd.Series]:
    """The ``n`` earliest times in order and the count of all, holding one batch at a time.

    With ``each``, these are the earliest times and the counts of each index label.
    """
    kept, count = pd.Series(dtype="datetime64[ns]"), 0
    for times in batches:
        count = times.groupby(level=0).size().add(count, fill_value=0) if each else count + len(times)
        ordered = (pd.concat([kept, times]) if len(kept) else times).sort_values()
        kept = (ordered.groupby(level=0) if each else ordered).head(n).copy()
    return (kept, count) if each else (kept.reset_index(drop=True), count)


def run_late_alerts(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    output_dir: str,
    checkpoint_dir: str,
    late_days: int = 30,
    nth: int = 3,
    files_per_batch: int = 1,
    shuffle_partitions: int | None = None,
):
    """One alert per customer when their third payment 30+ days late arrives.

    Only qualifying rows reach Python. Customers with neighbouring ids are
    handled together, up to ``NEIGHBOURS`` at a time. The state holds how many
    late payments of each one were seen; from the third on, the alert was
    raised, so it is raised once, across restarts too.
    """

    def count_and_alert(key, batches: Iterator, state):
        seen = np.frombuffer(state.get[0], np.int32).copy() if state.exists else np.zeros(NEIGHBOURS, np.int32)
        times, counts = earliest((b.set_index("SK_ID_CURR")["RECEIVED_TS"] for b in batches), nth, each=True)
        before = seen[times.index.to_numpy() % NEIGHBOURS]
        due = times[times.groupby(level=0).cumcount().to_numpy() == nth - 1 - before]
        slots = counts.index.to_numpy() % NEIGHBOURS
        seen[slots] = np.minimum(seen[slots] + counts.to_numpy(), nth)
        state.update((seen.tobytes(),))
        if len(due):
            yield pd.DataFrame({"SK_ID_CURR": due.index, "alert_ts": due.to_numpy()})

    rows = _stream(spark, source_dir, schema, files_per_batch)
    late = rows.where(
        F.col("SK_ID_CURR").isNotNull() & ((F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")) >= late_days)
    ).select(F.shiftright("SK_ID_CURR", NEIGHBOURS.bit_length() - 1).alias("neighbours"), "SK_ID_CURR", "RECEIVED_TS")
    alerts = late.groupBy("neighbours").applyInPandasWithState(
        count_and_alert,
        outputStructType="SK_ID_CURR long, alert_ts timestamp_ntz",
        stateStructType="seen binary",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return run_to_end(alerts, output_dir, checkpoint_dir, shuffle_partitions=shuffle_partitions)
