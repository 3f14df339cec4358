"""Streaming daily application counts by application time, however late a record comes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.functions.columns import as_event_time


def run_application_counts(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    output_dir: str,
    checkpoint_dir: str,
    watermark: str = "200 days",
    files_per_batch: int = 1,
):
    """Count arriving applications per day and contract type.

    Every micro-batch writes its own partial counts, under its number, so a
    repeated one replaces them and a row counts however late it comes. No
    state outlives a micro-batch; the watermark only tracks how far event
    time has moved.
    """
    rows = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .where(F.col("SK_ID_CURR").isNotNull() & F.col("APPLICATION_TS").isNotNull())
        .withColumn("_event", as_event_time(F.col("APPLICATION_TS")))
        .withWatermark("_event", watermark)
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        day = F.to_date("APPLICATION_TS").cast("timestamp_ntz").alias("day")
        counts = batch.groupBy(day, "NAME_CONTRACT_TYPE").agg(F.count(F.lit(1)).alias("applications"))
        counts.write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    query = rows.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def application_counts_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """Applications per day and contract type over all micro-batches."""
    return spark.read.parquet(output_dir).groupBy("day", "NAME_CONTRACT_TYPE").agg(F.sum("applications").alias("applications"))
