"""Repeat-safe landing of arriving CSV files into bronze."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.session import is_folder


def ingest_new_files(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    source_name: str,
    bronze_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
):
    """Load every CSV file in ``landing_dir`` not loaded before, then stop.

    ``landing_dir`` may also be the path of one file.

    A file stream remembers which files it has committed in its checkpoint
    (durable across restarts and retries), so each file lands exactly once;
    ``availableNow`` processes what is there and ends, which suits periodic
    runs. Rows get the bronze lineage columns and go to a Parquet folder
    owned by this job, all of a run with one timestamp (batch writers must not append to it: its readers see
    only files the stream committed). Returns the finished query.
    """
    reader = spark.readStream.option("header", "true").option("enforceSchema", "false").schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not is_folder(spark, landing_dir):
        landing_dir, name = landing_dir.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", re.sub(r"([\\*?{}\[\]])", r"\\\1", name))
    rows = reader.csv(landing_dir).withColumns(
        {
            "source_file": F.col("_metadata.file_path"),
            "ingestion_timestamp": F.lit(datetime.now(timezone.utc)),
            "source": F.lit(source_name),
        }
    )
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", bronze_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def rows_per_file(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Rows in bronze per landing file, by the file's base name."""
    landed = spark.read.parquet(bronze_dir)
    base = F.element_at(F.split(F.col("source_file"), "/"), -1)
    return landed.groupBy(base.alias("file_name")).agg(F.count(F.lit(1)).alias("rows"))
