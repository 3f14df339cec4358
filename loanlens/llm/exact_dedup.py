"""Exact duplicate removal by composable polynomial fingerprints.

A text's fingerprint is built from fingerprints of its chunks, shifted by the
length of what precedes them, so a huge text never needs one large buffer.
Texts with equal fingerprints are then compared chunk by chunk with one text
of their group; a text that differs forms a group of its own. Only the texts
of groups with two or more rows are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.text import BASE, BYTE_VALUES, INVERSE, SLICE_BYTES, powers, slices, text_bytes
from loanlens.session import checkpointed

CHUNK_BYTES = 64 << 10
WORD = 2**64


def chunk_fingerprint(chunk: np.ndarray) -> int:
    """Polynomial fingerprint of some bytes, modulo 2**64."""
    return int(np.sum(BYTE_VALUES[chunk] * powers(BASE, len(chunk)), dtype=np.uint64))


def joined(left: int, left_bytes: int, right: int) -> int:
    """Fingerprint of two neighbouring pieces, from their fingerprints."""
    return (left + pow(BASE, left_bytes, WORD) * right) % WORD


def fingerprints(column: pa.Array) -> np.ndarray:
    """Fingerprint of every text of a column."""
    out = np.zeros(len(column), np.uint64)
    for start, end, body, rows in slices(column, SLICE_BYTES):
        if len(body) > SLICE_BYTES:
            total = 0
            for at in range(0, len(body), SLICE_BYTES):
                total = joined(total, at, chunk_fingerprint(body[at : at + SLICE_BYTES]))
            out[start] = total
            continue
        sums = np.zeros(len(body) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[body] * powers(BASE, len(body)), out=sums[1:])
        out[start:end] = (sums[rows[1:]] - sums[rows[:-1]]) * powers(INVERSE, len(body) + 1)[rows[:-1]]
    return out


def _described(bits: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            body, rows = text_bytes(column)
            view = memoryview(body)
            digests = [hashlib.sha256(view[a:b]).hexdigest() for a, b in zip(rows[:-1].tolist(), rows[1:].tolist())]
            prints = fingerprints(column) >> np.uint64(64 - bits)
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["row", "doc_id", "owner", "mark"]).columns, pa.array(prints.view(np.int64)), pa.array(np.diff(rows)), pa.array(digests, pa.string())],
                ["row", "doc_id", "owner", "mark", "print", "n_bytes", "text_sha256"],
            )

    return describe


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per chunk of each text, the last one shorter."""
    for batch in batches:
        fixed = batch.drop_columns(["text"])
        body, rows = text_bytes(batch.column("text"))
        for at, (start, end) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist())):
            pieces = [body[i : min(i + CHUNK_BYTES, end)].tobytes() for i in range(start, max(end, start + 1), CHUNK_BYTES)]
            for first in range(0, len(pieces), 64):
                part = pieces[first : first + 64]
                same = fixed.take(pa.array([at] * len(part)))
                yield pa.RecordBatch.from_arrays(
                    [*same.columns, pa.array(range(first, first + len(part)), pa.int32()), pa.array(part, pa.binary())],
                    [*fixed.schema.names, "chunk", "body"],
                )


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bits: int = 64) -> DataFrame:
    """Group equal texts and choose the row with the largest id of each group.

    Returns one row per input row: ``doc_id``, ``keep_id`` (id of the row that
    stays), ``group_size``, ``kept``, ``text_sha256`` and ``n_bytes``. A null
    text counts as empty. If the same id and text come in several rows, one of
    them is kept. A row with a null id stays only where all ids of its group
    are null. ``bits`` shortens the fingerprint; results don't depend on it.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    ).withColumns({"owner": F.coalesce("doc_id", F.lit(0)), "mark": F.xxhash64("text", F.col("doc_id").isNull())})
    rows = checkpointed(
        texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
            _described(bits), "row long, doc_id long, owner long, mark long, print long, n_bytes long, text_sha256 string"
        )
    )
    key = ["print", "n_bytes"]
    shared = (
        rows.groupBy(*key)
        .agg(F.count("*").alias("size"), F.max(F.struct("owner", "mark")).alias("lead"))
        .where("size > 1")
        .select(*key, "lead")
    )
    rows = rows.join(_differing(texts, rows, shared), [*key, "owner", "mark"], "left")
    key.append("variant")
    rows = rows.withColumn("variant", F.when(F.col("differs"), F.col("text_sha256")).otherwise(""))
    groups = rows.groupBy(*key).agg(F.count("*").alias("size"), F.max(F.struct("doc_id", "row")).alias("keep")).where("size > 1")
    alone = F.col("size").isNull()
    return rows.join(groups, key, "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("row") == F.col("keep.row"))).alias("kept"),
        "text_sha256",
        "n_bytes",
    )


def _differing(texts: DataFrame, rows: DataFrame, shared: DataFrame) -> DataFrame:
    """Rows whose text differs in any chunk from the lead text of their fingerprint."""
    key = ["print", "n_bytes"]
    members = rows.join(shared, key).select(*key, "owner", "mark", "lead").distinct()
    chunks = checkpointed(
        texts.join(members, ["owner", "mark"]).select(*key, "owner", "mark", (F.struct("owner", "mark") == F.col("lead")).alias("leads"), "text")
        .mapInArrow(_chunks, "print long, n_bytes long, owner long, mark long, leads boolean, chunk int, body binary")
    )
    lead = chunks.where("leads").select(*key, "chunk", F.col("body").alias("lead_body")).dropDuplicates([*key, "chunk"])
    return (
        chunks.where("not leads")
        .join(lead, [*key, "chunk"])
        .where("body <> lead_body")
        .select(*key, "owner", "mark", F.lit(True).alias("differs"))
        .distinct()
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    kept = exact_groups(docs, id_col, text_col).where("kept").select(
        F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_text")
    )
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # the row travels as one column, so its own names can't clash with these
    marked = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"), F.sha2(text.cast("binary"), 256).alias("own_text"))
    same = F.col("own_id").cast("long").eqNullSafe(F.col("_kept_id")) & (F.col("own_text") == F.col("_kept_text"))
    one = Window.partitionBy("own_id", "own_text").orderBy(F.lit(0))
    return marked.join(kept, same, "left_semi").withColumn("repeat", F.row_number().over(one)).where("repeat = 1").select("row.*")
