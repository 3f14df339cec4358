"""Access to the credit feeds, raw or cleaned by the shipped silver rules."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from loanlens.config import silver_rules
from loanlens.operators.cleaning import clean
from loanlens.session import read_table


def raw_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A feed exactly as delivered (``<root>/<name>.parquet``)."""
    return read_table(spark, root, name)


def silver_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A feed cleaned in memory by the shipped silver rules.

    Cleaning is one projection plus one filter, fused into the scan stage, so
    a mart over ``silver_feed`` costs the same as over a stored silver table.
    Ids keep 64 bits here, so customers with wide ids aren't lost.
    """
    rules = silver_rules()[name]
    casts = {c: "bigint" if c.startswith("SK_ID_") else t for c, t in rules.cast_columns.items()}
    return clean(raw_feed(spark, root, name), replace(rules, cast_columns=casts))
