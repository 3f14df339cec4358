"""Lineage columns that bronze adds to every landed row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINEAGE_COLUMNS = ("source_file", "ingestion_timestamp", "source")


def run_timestamp() -> dt.datetime:
    """One ingestion time for a whole run (UTC, microsecond precision)."""
    return dt.datetime.now(dt.timezone.utc)


def add_lineage(df: DataFrame, source_name: str, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Add ``source_file`` (full file URI), ``ingestion_timestamp`` and ``source``.

    Must be applied directly on a file scan, where the file name is known.
    A feed column already named like a lineage column is an error rather
    than being silently replaced.
    """
    clash = [c for c in df.columns if c.lower() in LINEAGE_COLUMNS]
    if clash:
        raise ValueError(f"feed already has lineage column(s) {clash}")
    stamp = F.lit(ingested_at).cast("timestamp") if ingested_at is not None else F.current_timestamp()
    return df.withColumns(
        {"source_file": F.input_file_name(), "ingestion_timestamp": stamp, "source": F.lit(source_name)}
    )
