"""Largest inner products against a search over all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from loanlens.llm import product_search
from loanlens.llm.product_search import largest_products


def brute(rows, k, scale=1024):
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for query, a in whole:
        if query % 5 == 0:
            scores = sorted((-min(sum(x * y for x, y in zip(a, b)), 2**63 - 1), i) for i, b in whole if i != query and len(a) == len(b))
            out += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def vectors():
    """Made-up vectors: clusters of very different lengths, copies and broken rows."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = []
    for i in range(400):
        length = rng.choice([0.01, 0.5, 1.0, 3.0])
        rows.append((i, [length * (x + rng.gauss(0, 0.1)) for x in centres[i % 8]]))
    same = [0.25] * 6
    rows += [(i, same) for i in range(400, 440)]
    return rows + [(450, None), (455, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (460, [math.nan] * 6), (465, [math.inf] + [1.0] * 5), (470, [0.0] * 6),
                   (475, [1.0, 2.0]), (476, [2.0, 2.0]), (480, []), (None, same), (485, [-1.0] * 6)]


@pytest.mark.parametrize(("bucket", "block", "cosine"), [(4096, 16 << 20, 0.8), (50, 2000, 0.1), (64, 16 << 20, 2.0)])
def test_results_match_all_pairs(spark, monkeypatch, bucket, block, cosine):
    monkeypatch.setattr(product_search, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(product_search, "COORDINATE_COSINE", cosine)
    rows = vectors()
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, score int").repartition(3)
    got = largest_products(table, F.col("vec_id") % 5 == 0, 7, block_bytes=block)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == brute(rows, 7)


def test_scores_beyond_exact_floats(spark):
    rows = [(i, [1e6 + i, 1e6 - i / 7]) for i in range(30)] + [(30, [1e9, 1e9])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = largest_products(table, F.col("vec_id") % 5 == 0, 4)
    assert sorted(tuple(r) for r in got.collect()) == brute(rows, 4)


def test_repeated_and_missing_rows(spark):
    rows = [(1, [1.0]), (1, [1.0]), (2, [0.5]), (2, [0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = largest_products(table, F.col("vec_id") == 1, 3).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, 2, 524288), (1, 1, 2, 524288), (1, 2, 2, 524288), (1, 2, 2, 524288)]
    assert largest_products(table.limit(0), F.col("vec_id") == 1).count() == 0
    assert largest_products(table, F.lit(False)).count() == 0
