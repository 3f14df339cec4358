"""Sparse text features and labelled samples shared by the document classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.text import Words, slices

FOLDS = 5


@dataclass
class Sparse:
    """Feature values of some texts; text i has entries ``rows[i]`` to ``rows[i + 1]``."""

    rows: np.ndarray
    index: np.ndarray
    value: np.ndarray

    @classmethod
    def gathered(cls, parts: list[tuple[bytes, bytes]]) -> Sparse:
        sizes = [len(index) // 4 for index, _ in parts]
        return cls(
            np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int64),
            np.frombuffer(b"".join(index for index, _ in parts), np.int32),
            np.frombuffer(b"".join(value for _, value in parts), np.float32),
        )

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def bucket_counts(found: Words, buckets: int, offset: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each row's hashed words: owner row, bucket and count of every distinct pair."""
    owner = np.repeat(np.arange(len(found.rows) - 1), np.diff(found.rows))
    keys, counts = np.unique(owner * buckets + (found.hashes % np.uint64(buckets)).astype(np.int64), return_counts=True)
    return keys // buckets, keys % buckets + offset, counts


def assembled(count: int, parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Sparse:
    """Merge (owner, index, value) triples into one sparse block, ordered by owner."""
    owner, index, value = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(owner, kind="stable")
    rows = np.searchsorted(owner[order], np.arange(count + 1))
    return Sparse(rows, index[order].astype(np.int32), value[order].astype(np.float32))


Extract = Callable[[np.ndarray, np.ndarray], Sparse]


def held_out(doc_id: str = "doc_id"):
    """Rows that never teach a model: a fifth of all ids, chosen by checksum."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` labelled rows outside the held-out part: ``label`` and ``text``.

    The choice depends on the ids alone. An id labelled more than once counts
    with its highest label; null ids and null labels are left out.
    """
    chosen = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
        .where("doc_id is not null and label is not null")
        .where(~F.coalesce(held_out(), F.lit(False)))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")


def collected(sample: DataFrame, extract: Extract) -> tuple[Sparse, np.ndarray]:
    """Features and labels of a bounded sample, in a fixed order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, body, rows in slices(batch.column("text")):
                found = extract(body, rows)
                bounds = list(zip(found.rows[:-1].tolist(), found.rows[1:].tolist()))
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("label"),
                        pa.array([found.index[a:b].tobytes() for a, b in bounds], pa.binary()),
                        pa.array([found.value[a:b].tobytes() for a, b in bounds], pa.binary()),
                    ],
                    ["doc_id", "label", "index", "value"],
                )

    rows = sample.mapInArrow(run, "doc_id long, label int, index binary, value binary").toArrow().to_pylist()
    rows.sort(key=lambda r: (r["doc_id"], r["index"], r["value"]))
    return Sparse.gathered([(r["index"], r["value"]) for r in rows]), np.array([r["label"] for r in rows], np.float64)


def scored(docs: DataFrame, score: Callable[[np.ndarray, np.ndarray], np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.zeros(batch.num_rows)
            for start, end, body, rows in slices(batch.column("text")):
                values[start:end] = score(body, rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values)], ["doc_id", "score"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double")


def kept_rows(docs: DataFrame, score: Callable[[np.ndarray, np.ndarray], np.ndarray], threshold: float) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, unchanged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(at).cast(pa.string())
            for start, end, body, rows in slices(column):
                yield batch.slice(start, end - start).filter(pa.array(score(body, rows) >= threshold))

    at = [c.lower() for c in docs.columns].index("text")
    return docs.mapInArrow(run, docs.schema)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))
