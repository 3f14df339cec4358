"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.session import checkpointed


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Tie all larger neighbours of every node to the node's smallest neighbour (or itself)."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _own_smallest(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` has two columns of ids, in any order and with repeats. Nodes that
    are the smallest of their component have no row, nor do unlinked ones. The
    number of passes grows with the logarithm of a component's longest path.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    before = None
    while True:
        links = checkpointed(_own_smallest(_towards_smallest(links)))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
