"""Running a streaming query to the end of the input that has arrived."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def run_to_end(df: DataFrame, output_dir: str, checkpoint_dir: str, mode: str = "append", shuffle_partitions: int | None = None):
    """Run to the end of available input (``availableNow``) and wait."""
    with state_partitions(df.sparkSession, shuffle_partitions):
        query = (
            df.writeStream.format("parquet")
            .outputMode(mode)
            .option("checkpointLocation", checkpoint_dir)
            .option("path", output_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return query


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Use ``partitions`` shuffle (and state store) partitions while a stream starts and runs.

    A stateful query fixes its state partitioning on its first start and
    keeps it in the checkpoint; small streams want far fewer partitions
    than a batch job. The session's own setting is restored afterwards.
    """
    if partitions is None:
        yield
        return
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
