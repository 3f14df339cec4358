"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents that share at least three quarters of their shingles must share
some of the rarest ones: those in a prefix of each set, ordered by frequency.
The prefix is adaptive. A document whose prefix holds frequent shingles, and
so would meet many candidates, gets a longer prefix and has to share as many
more of its shingles before the texts are compared.

Groups of near copies would give all pairs of their members. Instead, every
document is first compared with the most central one it shares shingles with,
which ties most of a group together. After that only pairs from different
groups are compared, and all of them are, so no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.components import components
from loanlens.llm.text import SPACED, Words, scramble, shingles, slices, words
from loanlens.session import checkpointed

WIDTH = 5
PERCENT = 75
LONGEST_EXTENSION = 6
COMMON_SHINGLES = 100_000
COMMON_SHARE = 1 / 300
COUNTED_BYTES = 4 << 20
FAN = 1_000
BROADCAST_ROWS = 500_000
LEAST_BITS, MOST_BITS = 1 << 10, 1 << 20


def _sets(body: np.ndarray, rows: np.ndarray) -> Words:
    """Distinct shingles of each text, sorted by fingerprint."""
    found = shingles(words(body, rows, SPACED), WIDTH)
    parts = [np.unique(found.hashes[a:b]) for a, b in zip(found.rows[:-1].tolist(), found.rows[1:].tolist())]
    sizes = np.array([len(p) for p in parts], np.int64)
    return Words(np.concatenate(parts) if parts else found.hashes, np.concatenate([[0], np.cumsum(sizes)]))


def _set_keys(sets: Words) -> np.ndarray:
    """One fingerprint per set, the same for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scramble(sets.hashes + np.uint64(1)), dtype=np.uint64)])
    return scramble(sums[sets.rows[1:]] - sums[sets.rows[:-1]]).view(np.int64)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, body, rows in slices(batch.column("text")):
            sets = _sets(body, rows)
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["doc_id", "owner", "mark"]).slice(start, end - start).columns, pa.array(_set_keys(sets)), pa.array(np.diff(sets.rows))],
                ["doc_id", "owner", "mark", "node", "n_shingles"],
            )


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that many of some neighbouring texts have, a few megabytes of text at a time."""
    for batch in batches:
        held, size, texts = [], 0, 0
        for _, end, body, rows in slices(batch.column("text")):
            held.append(_sets(body, rows).hashes)
            size, texts = size + len(body), texts + len(rows) - 1
            if size < COUNTED_BYTES and end < batch.num_rows:
                continue
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= max(3, COMMON_SHARE * texts)
            yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(counts[often])], ["shingle", "count"])
            held, size, texts = [], 0, 0


def common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Frequent shingles (sorted) with rough counts, at most ``COMMON_SHINGLES`` of them.

    They only order the prefixes and estimate costs; any choice gives the same links.
    """
    found = (
        texts.select("text").mapInArrow(_frequent, "shingle long, count long").groupBy("shingle").agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES).toArrow()
    )
    keys = found.column("shingle").to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], found.column("count").to_numpy()[order]


def required(size: int) -> int:
    """Shingles that a set of this size shares with any set it links to, at least."""
    return -(-PERCENT * size // 100)


def extension(counts: np.ndarray, size: int) -> int:
    """How many prefix shingles to require, by the estimated cost of candidates.

    ``counts`` are frequencies in prefix order. Each prefix shingle costs one
    entry; each document that has it may become a candidate, the less likely
    the more common shingles are required.
    """
    base = size - required(size)
    steps = np.arange(1, min(LONGEST_EXTENSION, required(size)) + 1)
    met = np.cumsum(counts[: base + steps[-1]])[base + steps - 1]
    return int(steps[np.argmin(base + steps + 10 * met / steps**2)])


def _prefixes(common: tuple[np.ndarray, np.ndarray]):
    keys, totals = common

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, _, body, rows in slices(batch.column("text")):
                sets = _sets(body, rows)
                nodes = _set_keys(sets)
                counts = np.zeros(len(sets.hashes), np.int64)
                if len(keys) and len(counts):
                    at = np.minimum(np.searchsorted(keys, sets.hashes), len(keys) - 1)
                    counts = np.where(keys[at] == sets.hashes, totals[at], 0)
                out: list[list[np.ndarray]] = [[], [], [], [], []]
                for node, a, b in zip(nodes.tolist(), sets.rows[:-1].tolist(), sets.rows[1:].tolist()):
                    if a == b or node in seen:
                        continue
                    seen.add(node)
                    size = b - a
                    own = counts[a:b]
                    order = np.argsort(own, kind="stable") if own.any() else np.arange(size)
                    need = extension(own[order], size)
                    base = size - required(size)
                    chosen = order[: base + need]
                    for column, values in zip(out, (sets.hashes[a:b][chosen], np.full(len(chosen), node), np.full(len(chosen), size), np.arange(len(chosen)) * 16 + need, np.full(len(chosen), own.sum() // size))):
                        column.append(values)
                if out[0]:
                    shingle, node, *rest = (np.concatenate(c) for c in out)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shingle.view(np.int64)), pa.array(node), *(pa.array(c.astype(np.int32)) for c in rest)], ["shingle", "node", "size", "steps", "weight"]
                    )

    return run


POSTING = "shingle long, node long, size int, steps int, weight int"


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by shingle, those whose shingle has several nodes, each with the first of them as hub."""
    held = before = hub = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        if not rows.num_rows:
            continue
        shingle, node = rows.column("shingle").to_numpy(), rows.column("node").to_numpy()
        new = np.ones(len(shingle), bool)
        new[1:] = (shingle[1:] != shingle[:-1]) | (node[1:] != node[:-1])
        rows, shingle, node = rows.filter(pa.array(new)), shingle[new], node[new]
        same = shingle[1:] == shingle[:-1]
        several = np.append(same, False)
        several[1:] |= same
        hubs = node[np.searchsorted(shingle, shingle)]
        if before is not None:
            several[0] |= shingle[0] == before
            hubs[shingle == before] = hub
        full = rows.append_column("hub", pa.array(hubs))
        yield from full.slice(0, len(shingle) - 1).filter(pa.array(several[:-1])).to_batches()
        if len(shingle) > 1:
            before, hub = shingle[-2], hubs[-2]
        held = rows.slice(len(shingle) - 1).to_batches()[0]
    if held is not None and held.column("shingle")[0].as_py() == before:
        yield pa.RecordBatch.from_arrays([*held.columns, pa.array([hub])], [*held.schema.names, "hub"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose texts share enough shingles. A centre's text comes right before those it is compared with."""
    centre = np.zeros(0, np.uint64)
    for batch in batches:
        leads, keep = batch.column("leads").to_pylist(), []
        for start, end, body, rows in slices(batch.column("text")):
            sets = _sets(body, rows)
            for lead, a, b in zip(leads[start:end], sets.rows[:-1].tolist(), sets.rows[1:].tolist()):
                own = sets.hashes[a:b]
                if lead:
                    centre = own
                shared = 0 if lead else len(np.intersect1d(own, centre, assume_unique=True))
                keep.append(not lead and 100 * shared >= PERCENT * (len(own) + len(centre) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def bitmap_bits(size: int) -> int:
    """Length of a set's bitmap: a power of two, at least two bits for each shingle, within limits."""
    return min(max(LEAST_BITS, 1 << (2 * size - 1).bit_length()), MOST_BITS) if size else LEAST_BITS


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set as a short bitmap in which every shingle flips one bit."""
    for batch in batches:
        for start, end, body, rows in slices(batch.column("text")):
            sets = _sets(body, rows)
            place = (sets.hashes >> np.uint64(20)).astype(np.int64)
            bits = []
            for a, b in zip(sets.rows[:-1].tolist(), sets.rows[1:].tolist()):
                length = bitmap_bits(b - a)
                bits.append(np.packbits(np.bincount(place[a:b] % length, minlength=length) & 1).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("node").slice(start, end - start), pa.array(np.diff(sets.rows)), pa.array(bits, pa.binary())], ["node", "size", "bits"])


def _folded(bitmaps: list[bytes], length: int) -> np.ndarray:
    """Bitmaps of one length as rows of ``length`` bytes. In a shorter bitmap, places that fall together flip the same bit."""
    rows = np.frombuffer(b"".join(bitmaps), np.uint8).reshape(len(bitmaps), -1)
    while rows.shape[1] > length:
        half = rows.shape[1] // 2
        rows = rows[:, :half] ^ rows[:, half:]
    return rows


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that may link: bitmaps differ in no more bits than the sets in shingles."""
    for batch in batches:
        a, b = batch.column("bits_a").to_pylist(), batch.column("bits_b").to_pylist()
        lengths = np.array([(len(x), len(y)) for x, y in zip(a, b)], np.int64).reshape(-1, 2)
        apart = np.zeros(len(a), np.int64)
        for pair in np.unique(lengths, axis=0):
            at = np.flatnonzero((lengths == pair).all(axis=1))
            left, right = (_folded([side[i] for i in at.tolist()], int(pair.min())) for side in (a, b))
            apart[at] = np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64)
        sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
        yield batch.select(["a", "b"]).filter(pa.array((100 + PERCENT) * apart <= (100 - PERCENT) * sizes))


def linked(pairs: DataFrame, texts: DataFrame, profiles: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts link.

    Bitmaps of the sets rule out most pairs, so few texts travel.
    """
    pairs = checkpointed(pairs.select("a", "b"))
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node"))).distinct()
    bits = _texts_of(nodes, texts, profiles).mapInArrow(_bitmaps, "node long, size long, bits binary")
    left, right = (bits.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"), F.col("bits").alias(f"bits_{side}")) for side in "ab")
    pairs = checkpointed(pairs.join(left, "a").join(right, "b").mapInArrow(_close, "a long, b long"))
    met = _texts_of(_meetings(pairs), texts, profiles).repartition("b", "part").sortWithinPartitions("b", "part", F.desc("leads"))
    return checkpointed(met.select("a", "b", "leads", "text").mapInArrow(_alike, "a long, b long"))


def _meetings(pairs: DataFrame) -> DataFrame:
    """Which text has to go where: each ``a`` to its ``b``, and ``b`` once for every ``FAN`` texts that come to it."""
    fans = pairs.groupBy("b").agg(F.floor(F.count("*") / FAN + 1).alias("parts"))
    guests = pairs.join(fans, "b").select(F.col("a").alias("node"), "a", "b", F.pmod(F.xxhash64("a"), "parts").alias("part"), F.lit(False).alias("leads"))
    hosts = fans.select(F.col("b").alias("node"), F.col("b").alias("a"), "b", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(True).alias("leads"))
    return guests.union(hosts)


def _texts_of(wanted: DataFrame, texts: DataFrame, profiles: DataFrame) -> DataFrame:
    """The rows of ``wanted`` with a text of their ``node``."""
    source = F.min(F.struct("owner", "mark")).alias("source")
    sources = profiles.join(wanted.select("node").distinct(), "node").groupBy("node").agg(source)
    wanted = checkpointed(wanted.join(sources, "node").select(*wanted.columns, "source.*"))
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    return texts.select("owner", "mark", "text").join(wanted, ["owner", "mark"]).drop("owner", "mark")


def _may_link(size_a: Column, size_b: Column, shared: Column, last_a: Column, last_b: Column) -> Column:
    """Whether two sets can still share enough, given the prefix shingles they share and the last places of these."""
    most = shared + F.least(size_a - last_a, size_b - last_b) - 1
    return (100 + PERCENT) * most >= PERCENT * (size_a + size_b)


def _labelled(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return rows.join(groups.withColumnRenamed("component", "team"), "node", "left").withColumn("team", F.coalesce("team", "node"))


def _central_pairs(shared: DataFrame) -> DataFrame:
    """Each document with the hub that it shares most prefix shingles with, if they can link.

    The hub of a shingle is the document whose shingles are most frequent
    overall, like the text that a family of near copies was made from.
    """
    met = shared.where("node <> hub").groupBy("node", "size", "hub").agg(F.count("*").alias("shared"))
    return (
        met.where(F.col("shared") >= F.col("size") / 16)
        .groupBy("node")
        .agg(F.max_by("hub", F.struct("shared", "hub")).alias("b"))
        .select(F.col("node").alias("a"), "b")
    )


def _cross_pairs(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """All candidates between documents that are not in one group yet.

    Two sets that link have enough shingles left from each of their first
    common ones on. Matches too far back in either prefix can't be among these,
    so the join doesn't make them.
    """
    same = Window.partitionBy("shingle")
    rows = _labelled(shared, groups).withColumns({"low": F.min("team").over(same), "high": F.max("team").over(same)}).where("low <> high")
    rows = rows.select("shingle", "node", "size", "team", F.floor(F.col("steps") / 16).alias("place"), (F.col("steps") % 16).alias("need"))
    a, b = (rows.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "size", "team", "place", "need"))) for side in "ab")
    sizes = 100 * F.least("size_a", "size_b") >= PERCENT * F.greatest("size_a", "size_b")
    need = F.least("need_a", "need_b")
    early = _may_link(F.col("size_a"), F.col("size_b"), need, F.col("place_a"), F.col("place_b"))
    return (
        a.join(b, "shingle")
        .where((F.col("team_a") < F.col("team_b")) & sizes & early)
        .groupBy("node_a", "node_b", "size_a", "size_b", need.alias("need"))
        .agg(F.count("*").alias("shared"), F.max("place_a").alias("last_a"), F.max("place_b").alias("last_b"))
        .where((F.col("shared") >= F.col("need")) & _may_link(*map(F.col, ("size_a", "size_b", "shared", "last_a", "last_b"))))
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are linked by similarity, directly or through others.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct shingles
    of five words; a shorter text counts as one) and ``component_id``, the
    smallest id that links reach, the document's own included. Texts without
    words have no shingles and no links. Rows with a null id take part; their
    component is null if it has no other id.
    """
    return _grouped(docs, id_col, text_col)[0].select("doc_id", "n_shingles", "component_id")


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near copies, with all its columns.

    It is the one with the smallest id; rows without an id come last, and a
    hash of the text decides between equal ids. Texts without words stay. Rows
    equal in id and text are one document and stay or go together.
    """
    rows, (owner, mark) = _grouped(docs, id_col, text_col)
    gone = rows.where(~F.col("alone") & ~_rank().eqNullSafe(F.col("kept"))).select(
        F.col("owner").alias("_gone_owner"), F.col("mark").alias("_gone_mark")
    )
    return docs.join(gone.distinct(), (owner == F.col("_gone_owner")) & (mark == F.col("_gone_mark")), "left_anti")


def _rank() -> Column:
    """What a document's place in its group goes by."""
    return F.struct(F.col("doc_id").isNull(), "doc_id", "mark")


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, tuple[Column, Column]]:
    """Rows with their component, and the columns that find them again in ``docs``."""
    doc_id, text = F.col(id_col).cast("long"), F.col(text_col).cast("string")
    source = F.coalesce(doc_id, F.lit(0)), F.xxhash64(text, doc_id.isNull())
    texts = docs.select(doc_id.alias("doc_id"), text.alias("text"), source[0].alias("owner"), source[1].alias("mark"))
    profiles = checkpointed(texts.mapInArrow(_profiles, "doc_id long, owner long, mark long, node long, n_shingles long"))
    prefixes = texts.select("text").mapInArrow(_prefixes(common_shingles(texts)), POSTING)
    ordered = prefixes.repartition("shingle").sortWithinPartitions("shingle", F.desc("weight"), "node")
    shared = checkpointed(ordered.mapInArrow(_shared, f"{POSTING}, hub long").drop("weight"))
    links = linked(_central_pairs(shared), texts, profiles)
    links = links.union(linked(_cross_pairs(shared, components(links)), texts, profiles))
    groups = components(links)
    labelled = _labelled(profiles, groups).withColumn("alone", F.col("n_shingles") == 0)
    lowest = labelled.where("not alone").groupBy("team").agg(F.min("doc_id").alias("component_id"), F.min(_rank()).alias("kept"))
    component = F.when(F.col("alone"), F.col("doc_id")).otherwise(F.col("component_id"))
    return labelled.join(lowest, "team", "left").withColumn("component_id", component), source
