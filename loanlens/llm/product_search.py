"""Exact search for the vectors with the largest inner products.

Vectors are ordered by length and read in buckets of similar length. A query
keeps the score of its k-th best candidate so far. Divided by the query's
length and the bucket's greatest length, it is the cosine that a vector of the
bucket must reach at least. A cosine above 1 rules out the bucket. A high one
is used on single coordinates: a vector that close to the query has nearly the
query's value in each. With a low one, only vectors that are too short are
passed over. Products are computed for whatever remains, so no result is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.session import checkpointed

BUCKET_ROWS = 4096
SIDE_BY_SIDE = 256
COORDINATES = 4
COORDINATE_COSINE = 0.8
SLACK = 1e-9
EXACT = 2.0**52
HITS = "query long, vec_id long, score long"


def whole_components(column: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """floor(scale * x) of all components in a row, each row's size, and which rows are complete."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    with np.errstate(over="ignore", invalid="ignore"):
        values = np.floor(values * scale)
    broken = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[~np.isfinite(values)], minlength=len(sizes))
    return values, sizes, pc.is_valid(column).to_numpy(zero_copy_only=False) & (broken == 0)


def just_below(scores: np.ndarray) -> np.ndarray:
    """Floats that any score of at least the given one exceeds, also where floats skip whole numbers."""
    return np.nextafter(scores.astype(np.float64), -np.inf)


def _measured(scale: float):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, sizes, complete = whole_components(batch.column("vector"), scale)
            rows = np.repeat(np.arange(len(sizes)), sizes)
            squares = np.bincount(rows, np.where(np.isfinite(values), values, 0.0) ** 2, minlength=len(sizes))
            out = pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sizes, pa.int32()), pa.array(np.sqrt(squares))],
                ["vec_id", "vector", "is_query", "size", "length"],
            )
            yield out.filter(pa.array(complete))

    return measure


@dataclass
class Bucket:
    """Vectors of similar length, longest first."""

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    _sorted: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def directions(self, coordinate: int) -> np.ndarray:
        return self.vectors[:, coordinate] / np.where(self.lengths > 0, self.lengths, 1.0)

    def within(self, coordinate: int, low: float, high: float) -> np.ndarray:
        """Rows whose direction has a value from low to high in one coordinate."""
        if coordinate not in self._sorted:
            values = self.directions(coordinate)
            order = np.argsort(values)
            self._sorted[coordinate] = order, values[order]
        order, values = self._sorted[coordinate]
        return order[np.searchsorted(values, low, "left") : np.searchsorted(values, high, "right")]

    def close_rows(self, query: np.ndarray, cosine: float) -> np.ndarray:
        """Rows that the query's strongest coordinates allow to reach the cosine."""
        length = np.linalg.norm(query)
        strongest = np.argsort(-np.abs(query))[:COORDINATES]
        turn = np.arccos(min(cosine, 1.0))
        rows = None
        for coordinate in strongest.tolist():
            angle = np.arccos(np.clip(query[coordinate] / length, -1.0, 1.0))
            low = np.cos(min(angle + turn, np.pi)) - SLACK
            high = np.cos(max(angle - turn, 0.0)) + SLACK
            if rows is None:
                rows = self.within(coordinate, low, high)
            else:
                values = self.vectors[rows, coordinate] / self.lengths[rows]
                rows = rows[(values >= low) & (values <= high)]
        return rows

    def products(self, rows: np.ndarray | slice, queries: np.ndarray, longest_query: float) -> np.ndarray:
        """Inner products of some rows with queries. Beyond 2**52, whole numbers replace floats."""
        if self.lengths[0] * longest_query < EXACT:
            return self.vectors[rows] @ queries.T
        whole = np.vectorize(int, otypes=[object])
        return whole(self.vectors[rows]) @ whole(queries.T)


@dataclass
class Best:
    """The k best candidates of each query so far, and the score that a new one must reach."""

    ids: np.ndarray
    vectors: np.ndarray
    needed: np.ndarray
    k: int

    def __post_init__(self):
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.hits = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def search(self, bucket: Bucket) -> None:
        """Look through one bucket and keep what is among the best."""
        found = [self.hits]
        reach = self.lengths * bucket.lengths[0]
        cosine = np.where(self.needed > 0, self.needed / np.where(reach > 0, reach, 1e-300), -1.0)
        direct = np.flatnonzero((cosine >= COORDINATE_COSINE) & (cosine <= 1 + SLACK))
        for query in direct.tolist():
            rows = bucket.close_rows(self.vectors[query], cosine[query] - SLACK)
            if len(rows):
                scores = bucket.products(rows, self.vectors[query : query + 1], self.lengths[query])
                found.append(self._reaching(bucket.ids[rows], scores, np.array([query])))
        others = np.flatnonzero(cosine < COORDINATE_COSINE)
        others = others[np.argsort(cosine[others], kind="stable")]
        for at in range(0, len(others), SIDE_BY_SIDE):
            some = others[at : at + SIDE_BY_SIDE]
            shortest = np.min(np.where(self.needed[some] > 0, self.needed[some] / np.maximum(self.lengths[some], 1e-300), 0.0))
            count = int(np.searchsorted(-bucket.lengths, -shortest * (1 - SLACK), "right"))
            if count:
                scores = bucket.products(slice(count), self.vectors[some], self.lengths[some].max())
                found.append(self._reaching(bucket.ids[:count], scores, some))
        self._keep(found)

    def _reaching(self, ids: np.ndarray, scores: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        other = ids[:, None] != self.ids[queries]
        needed = self.needed[queries]
        new = np.flatnonzero(np.isneginf(needed))
        if len(new) and len(ids) >= self.k and scores.dtype != object:
            ranked = np.where(other[:, new], scores[:, new], -np.inf)
            needed[new] = np.partition(ranked, len(ids) - self.k, axis=0)[len(ids) - self.k]
        rows, columns = np.nonzero(other & (scores >= needed))
        limits = np.iinfo(np.int64)
        picked = scores[rows, columns]
        if picked.dtype == object:
            picked = np.array([min(max(x, limits.min), limits.max) for x in picked], np.int64)
        return queries[columns], ids[rows], picked.astype(np.int64)

    def _keep(self, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        query, ids, scores = (np.concatenate(part) for part in zip(*found))
        order = np.lexsort((ids, ~scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.k
        self.hits = query[kept], ids[kept], scores[kept]
        last = rank == self.k - 1
        self.needed[query[last]] = np.maximum(self.needed[query[last]], just_below(scores[last]))


def _buckets(batches: Iterator[pa.RecordBatch], scale: float) -> Iterator[Bucket]:
    for batch in batches:
        values, sizes, _ = whole_components(batch.column("vector"), scale)
        ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
        lengths = batch.column("length").to_numpy(zero_copy_only=False)
        starts = np.cumsum(sizes) - sizes
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            rows = rows[np.argsort(-lengths[rows], kind="stable")]
            for at in range(0, len(rows), BUCKET_ROWS):
                part = rows[at : at + BUCKET_ROWS]
                yield Bucket(ids[part], values[starts[part][:, None] + np.arange(size)], lengths[part])


def _searched(shared, k: int, scale: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = {size: (rows, Best(ids, vectors, needed.copy(), k)) for size, (rows, ids, vectors, needed) in shared.value.items()}
        for bucket in _buckets(batches, scale):
            if bucket.vectors.shape[1] in groups:
                groups[bucket.vectors.shape[1]][1].search(bucket)
        for rows, best in groups.values():
            query, ids, scores = best.hits
            yield pa.RecordBatch.from_arrays([pa.array(rows[query]), pa.array(ids), pa.array(scores)], ["query", "vec_id", "score"])

    return search


def _by_size(block: pa.Table, scale: float, needed: dict[int, int]) -> dict[int, tuple[np.ndarray, ...]]:
    """Queries grouped by number of components, each with the score it needs."""
    out = {}
    values, sizes, _ = whole_components(block.column("vector").combine_chunks(), scale)
    ids, rows = block.column("vec_id").to_numpy(), block.column("row").to_numpy()
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes).tolist():
        own = np.flatnonzero(sizes == size)
        floor = just_below(np.array([needed.get(r, -np.inf) for r in rows[own].tolist()], np.float64))
        out[size] = rows[own], ids[own], values[starts[own][:, None] + np.arange(size)], floor
    return out


def _top(hits: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def largest_products(
    vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0, id_col: str = "vec_id", vector_col: str = "embedding", block_bytes: int = 16 << 20
) -> DataFrame:
    """For each row that ``is_query`` marks, the k other rows with the largest inner products.

    Components count as floor(scale * x), so scores are whole numbers and exact;
    scores beyond 64 bits are held at the limit. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; equal scores go by the smaller id, and a
    query with fewer than k candidates gets all of them.

    Vectors that are null or hold null or non-finite components take no part,
    nor do rows without an id. Only vectors with equally many components are
    compared. All rows with the query's own id are left out. A repeated row can
    fill several ranks, and a repeated query is answered for each of its rows.

    Queries are sent to the tasks in blocks of up to about ``block_bytes``; each
    block reads the stored vectors once. The longest vectors are searched first
    and give every query a score to start from.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[vector_col].dataType.simpleString()
    given = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    measured = given.where("vec_id is not null").mapInArrow(_measured(scale), f"vec_id long, vector {kind}, is_query boolean, size int, length double")
    stored = checkpointed(measured.repartitionByRange("size", F.desc("length"), "vec_id").sortWithinPartitions("size", F.desc("length"), "vec_id"))
    asked = stored.where("is_query").withColumn("row", F.monotonically_increasing_id())
    count, widest = asked.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(1))).first()
    blocks = max(1, -(-count * 8 * max(widest, 1) // block_bytes))
    longest = checkpointed(stored.orderBy(F.desc("length"), "vec_id").select("vec_id", "vector", "length").limit(BUCKET_ROWS))
    out = []
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == number).select("row", "vec_id", "vector").toArrow()
        first = _products(longest, _by_size(block, scale, {}), k, scale)
        needed = {r["query"]: r["score"] for r in _top(first, k).where(F.col("rank") == k).select("query", "score").toLocalIterator()}
        hits = _products(stored.select("vec_id", "vector", "length"), _by_size(block, scale, needed), k, scale)
        names = spark.createDataFrame(block.select(["row", "vec_id"])).toDF("query", "query_id")
        out.append(checkpointed(_top(hits, k).join(F.broadcast(names), "query")))
    result = out[0]
    for part in out[1:]:
        result = result.union(part)
    return result.select("query_id", "rank", "vec_id", "score")


def _products(candidates: DataFrame, queries: dict[int, tuple[np.ndarray, ...]], k: int, scale: float) -> DataFrame:
    shared = candidates.sparkSession.sparkContext.broadcast(queries)
    return candidates.mapInArrow(_searched(shared, k, scale), HITS)
