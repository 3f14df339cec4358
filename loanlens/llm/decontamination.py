"""Benchmark decontamination by a prefix-filtered containment join.

Every benchmark item is cut into windows of consecutive words. A document
contains a window only if it contains each of its shingles, so it is enough to
look for the window's rarest one, by its count in the documents themselves. A
hit gives the place where the window must start; length and position bounds
are checked, then all words of the window. Benchmark windows are shared with
the tasks in blocks of limited size; a larger benchmark takes more passes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.text import ALPHANUMERIC, Words, shingles, slices, text_bytes, words

WINDOW = 10
SHINGLE = 3
BLOCK_ITEMS = 50_000
BLOCK_BYTES = 32 << 20


@dataclass
class Windows:
    """Benchmark windows: word fingerprints padded to ``WINDOW``, lengths and item ids."""

    cells: np.ndarray
    sizes: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> Windows:
        found = words(*text_bytes(items.column("text")), ALPHANUMERIC)
        cells, sizes, owners = [], [], []
        for i, name in enumerate(items.column("item_id").to_pylist()):
            own = found.hashes[found.rows[i] : found.rows[i + 1]]
            if not len(own) or name is None:
                continue
            size = min(WINDOW, len(own))
            part = np.zeros((len(own) - size + 1, WINDOW), np.uint64)
            part[:, :size] = np.lib.stride_tricks.sliding_window_view(own, size)
            cells.append(part)
            sizes.append(np.full(len(part), size))
            owners += [name] * len(part)
        if not cells:
            return cls(np.zeros((0, WINDOW), np.uint64), np.zeros(0, np.int64), np.zeros(0, object))
        return cls(np.concatenate(cells), np.concatenate(sizes), np.array(owners, object))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows whose shingles have this width, and those shingles by position."""
        chosen = np.flatnonzero(np.minimum(self.sizes, SHINGLE) == width)
        places = max(int(self.sizes[chosen].max()) - width + 1, 1) if len(chosen) else 1
        out = np.zeros((len(chosen), places), np.uint64)
        for k in range(places):
            part = np.ascontiguousarray(self.cells[chosen, k : k + width]).ravel()
            out[:, k] = shingles(Words(part, np.arange(0, len(part) + 1, width)), width).hashes
        return chosen, out


def _looked_up(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``values`` that are in the sorted ``keys``, and where."""
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    here = np.flatnonzero(keys[at] == values)
    return here, at[here]


def shingle_counts(texts: DataFrame, wanted: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each wanted shingle (sorted, by width) occurs in the documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {width: np.zeros(len(keys), np.int64) for width, keys in wanted.items()}
        for batch in batches:
            for _, _, body, rows in slices(batch.column("text")):
                found = words(body, rows, ALPHANUMERIC)
                for width, keys in wanted.items():
                    _, at = _looked_up(keys, shingles(found, width).hashes)
                    counts[width] += np.bincount(at, minlength=len(keys))
        for width, count in counts.items():
            at = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), width)), pa.array(at), pa.array(count[at])], ["width", "place", "count"])

    totals = texts.select("text").mapInArrow(run, "width long, place long, count long").groupBy("width", "place").agg(F.sum("count").alias("count")).toArrow()
    out = {width: np.zeros(len(keys), np.int64) for width, keys in wanted.items()}
    columns = (totals.column(c).to_numpy() for c in ("width", "place", "count"))
    for width, place, count in zip(*columns):
        out[int(width)][place] = count
    return out


@dataclass
class Index:
    """Per shingle width: rarest shingles (sorted), their windows and positions in them."""

    windows: Windows
    entries: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, windows: Windows, texts: DataFrame) -> Index:
        parts = {width: windows.shingles(width) for width in range(1, SHINGLE + 1)}
        parts = {width: part for width, part in parts.items() if len(part[0])}
        wanted = {width: np.unique(part[1]) for width, part in parts.items()}
        counts = shingle_counts(texts, wanted) if wanted else {}
        entries = {}
        for width, (chosen, keys) in parts.items():
            count = counts[width][np.searchsorted(wanted[width], keys)]
            count[np.arange(keys.shape[1]) > (windows.sizes[chosen] - width)[:, None]] = np.iinfo(np.int64).max
            place = count.argmin(axis=1)
            rarest = keys[np.arange(len(chosen)), place]
            order = np.argsort(rarest, kind="stable")
            known, first = np.unique(rarest[order], return_index=True)
            entries[width] = (known, np.append(first, len(order)), chosen[order], place[order])
        return cls(windows, entries)

    def matches(self, found: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and window of every occurrence of a window."""
        starts, hits = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        counts = np.diff(found.rows)
        for width, (keys, first, window, place) in self.entries.items():
            sought = shingles(found, width)
            here, at = _looked_up(keys, sought.hashes)
            row = np.searchsorted(sought.rows, here, side="right") - 1
            here, at, row = (x[counts[row] >= width] for x in (here, at, row))
            fan = first[at + 1] - first[at]
            entry = np.repeat(first[at] - np.cumsum(fan) + fan, fan) + np.arange(fan.sum())
            row = np.repeat(row, fan)
            start = np.repeat(here, fan) - sought.rows[row] + found.rows[row] - place[entry]
            size = self.windows.sizes[window[entry]]
            fits = (start >= found.rows[row]) & (start + size <= found.rows[row + 1])
            start, entry, size = start[fits], entry[fits], size[fits]
            same = np.ones(len(start), bool)
            for k in range(WINDOW):
                inside = k < size
                same &= ~inside | (found.hashes[np.where(inside, start + k, 0)] == self.windows.cells[window[entry], k])
            starts.append(start[same])
            hits.append(window[entry][same])
        return np.concatenate(starts), np.concatenate(hits)


def indexes(texts: DataFrame, benchmark: DataFrame) -> list[Index]:
    """One index per block of benchmark items."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = items.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("b")).first()
    blocks = max(1, -(-size.n // BLOCK_ITEMS), -(-size.b // BLOCK_BYTES))
    spread = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    return [Index.of(Windows.of(spread.where(F.col("block") == k).toArrow()), texts) for k in range(blocks)]


def _hits(index: Index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, body, rows in slices(batch.column("text")):
                found = words(body, rows, ALPHANUMERIC)
                start, window = index.matches(found)
                row = np.searchsorted(found.rows, start, side="right") - 1
                hit: list[list[int]] = [[] for _ in range(end - first)]
                items: list[set[str]] = [set() for _ in range(end - first)]
                for r, s, w in sorted(zip(row.tolist(), start.tolist(), window.tolist())):
                    s -= int(found.rows[r])
                    e = s + int(index.windows.sizes[w])
                    if hit[r] and s <= hit[r][-1]:
                        hit[r][-1] = max(e, hit[r][-1])
                    else:
                        hit[r] += [s, e]
                    items[r].add(index.windows.items[w])
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays(
                    [*part.drop_columns(["text"]).columns, pa.array(np.diff(found.rows)), pa.array(hit, pa.list_(pa.int64())), pa.array(map(sorted, items), pa.list_(pa.string()))],
                    ["doc_id", "mark", "n_words", "hit", "items"],
                )

    return run


def _summary(hits: DataFrame) -> DataFrame:
    items = F.array_sort(F.array_distinct(F.flatten("items")))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def _covered(runs: Column) -> Column:
    """Number of words in a list of runs [start, end, start, end, ...] that don't overlap."""
    return F.aggregate(F.transform(runs, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda a, x: a + x)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document that lie in a window of a benchmark item.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items`` (items with a window
    in the document), ``items_sha256`` (of their sorted, comma-joined ids) and
    ``contaminated``. A null text has no words. Items without an id or without
    words match nothing.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("mark"), text.alias("text"))
    parts = [
        texts.mapInArrow(_hits(index), "doc_id long, mark long, n_words long, hit array<long>, items array<string>").withColumn("block", F.lit(k))
        for k, index in enumerate(indexes(texts, benchmark))
    ]
    if len(parts) == 1:
        return _summary(parts[0].withColumns({"n_hit": _covered(F.col("hit")), "items": F.array("items")}))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    key = ["doc_id", "mark", "n_words"]
    by_block = every.groupBy(*key, "block").agg(F.first("hit").alias("hit"), F.first("items").alias("items"), F.count("*").alias("copies"))
    merged = by_block.groupBy(*key).agg(F.collect_list("hit").alias("hits"), F.collect_list("items").alias("items"), F.max("copies").alias("copies"))
    places = F.flatten(F.transform("hits", lambda runs: F.flatten(F.transform(F.filter(F.sequence(F.lit(0), F.size(runs)), lambda i: (i % 2 == 0) & (i < F.size(runs))), lambda i: F.sequence(runs[i], runs[i + 1] - 1)))))
    merged = merged.withColumns({"n_hit": F.size(F.array_distinct(places)).cast("long"), "copy": F.explode(F.sequence(F.lit(1).cast("long"), "copies"))})
    return _summary(merged)


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any window of a benchmark item, with all their columns."""
    at = [c.lower() for c in docs.columns].index("text")

    def clean(index: Index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, end, body, rows in slices(batch.column(at).cast(pa.string())):
                    found = words(body, rows, ALPHANUMERIC)
                    hit = np.zeros(end - first, bool)
                    hit[np.searchsorted(found.rows, index.matches(found)[0], side="right") - 1] = True
                    yield batch.slice(first, end - first).filter(pa.array(~hit))

        return run

    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    for index in indexes(texts, benchmark):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs
