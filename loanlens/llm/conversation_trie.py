"""The tree of all beginnings that conversations share.

A conversation's first d turns are known by a digest chained from turn to turn.
Tasks take whole conversations, some hundred thousand turns at a time. A
minimal perfect hash gives each distinct digest among them a slot, and counts,
depths and parents are flat arrays over the slots. Sums over subtrees come from
adding each slot to its parent's, deepest first. All these sums are sums over
conversations, so the parts of different tasks just add up, and a beginning
that very many conversations share costs one row for each task.

What counts once per node (its text, its being a leaf or a child) is counted
by the smallest conversation that reaches it. Such a conversation reaches all
its later nodes first, too, so the depth where that starts describes them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.text import scramble
from loanlens.session import checkpointed

SHARD_TURNS = 300_000
IDS_A_PIECE = 50_000
ROOT = bytes(16)
NO_ENDS = hashlib.sha256().hexdigest()


def slots(digests: np.ndarray) -> tuple[np.ndarray, int]:
    """Number the distinct digests (rows of two 64-bit words) from 0 on, without gaps.

    Each pass hashes the digests left to a fresh table. Places that two
    different digests want are given up, and those digests go on to the next pass.
    """
    out = np.zeros(len(digests), np.int64)
    rest, used, number = np.arange(len(digests)), 0, 0
    while len(rest):
        keys, size = digests[rest], 2 * len(rest)
        number += 1
        place = (scramble(keys[:, 0] ^ scramble(keys[:, 1] + np.uint64(number))) % np.uint64(size)).astype(np.int64)
        holder = np.zeros((size, 2), np.uint64)
        holder[place] = keys
        contested = np.zeros(size, bool)
        contested[place[(holder[place] != keys).any(axis=1)]] = True
        settled = ~contested[place]
        taken = np.zeros(size, bool)
        taken[place[settled]] = True
        out[rest[settled]] = (used + np.cumsum(taken) - 1)[place[settled]]
        used += int(taken.sum())
        rest = rest[~settled]
    return out, used


def _words(column: pa.ChunkedArray) -> np.ndarray:
    """Digests of 16 bytes each as two 64-bit words."""
    joined = column.combine_chunks()
    offsets = np.frombuffer(joined.buffers()[1], np.int32)[joined.offset : joined.offset + len(joined) + 1]
    return np.frombuffer(joined.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].view(np.uint64).reshape(-1, 2)


def _digests(words: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(16), len(words), [None, pa.py_buffer(np.ascontiguousarray(words))]).cast(pa.binary())


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each beginning of each conversation: its depth and digest."""
    last, depth, digest = None, 0, ROOT
    for batch in batches:
        depths, digests = [], []
        for conv_id, mark in zip(batch.column("conv_id").to_pylist(), batch.column("mark").to_pylist()):
            if mark is None or conv_id != last:
                last, depth, digest = conv_id, 0, ROOT
            if mark is not None:
                depth, digest = depth + 1, hashlib.blake2b(digest + mark, digest_size=16).digest()
            depths.append(depth)
            digests.append(digest)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(depths, pa.int64()), pa.array(digests, pa.binary()), batch.column("n_bytes")], ["conv_id", "depth", "node", "n_bytes"]
        )


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of whole conversations, about SHARD_TURNS at a time."""
    held, count, limit = [], 0, SHARD_TURNS
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count >= limit:
            table = pa.Table.from_batches(held)
            ids = table["conv_id"].to_numpy()
            cut = int(np.searchsorted(ids, ids[-1]))
            if cut:
                yield table.slice(0, cut)
            held, count = table.slice(cut).to_batches(), len(table) - cut
            limit = max(SHARD_TURNS, 2 * count)
    if count:
        yield pa.Table.from_batches(held)


class Shard:
    """Slots of the nodes that some whole conversations reach, and the slot of each one's parent."""

    def __init__(self, depths: np.ndarray, nodes: np.ndarray, n_bytes: np.ndarray):
        self.row_slots, self.count = slots(nodes)
        self.nodes = np.zeros((self.count, 2), np.uint64)
        self.nodes[self.row_slots] = nodes
        self.depths, self.n_bytes, self.parents = (np.zeros(self.count, np.int64) for _ in range(3))
        self.depths[self.row_slots] = depths
        self.n_bytes[self.row_slots] = n_bytes
        # the row before is the same conversation with a turn less
        self.parents[self.row_slots] = np.where(depths > 0, np.roll(self.row_slots, 1), -1)

    def of_rows(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Sum of a value over the rows of each node."""
        if weights is None:
            return np.bincount(self.row_slots, minlength=self.count)
        out = np.zeros(self.count, np.int64)
        np.add.at(out, self.row_slots, weights)
        return out

    def of_subtrees(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value over all nodes at and below each one."""
        out = values.astype(np.int64)
        order = np.argsort(self.depths, kind="stable")
        levels = np.searchsorted(self.depths[order], np.arange(1, self.depths[order[-1]] + 2))
        for start, end in zip(levels[-2::-1].tolist(), levels[:0:-1].tolist()):
            np.add.at(out, self.parents[order[start:end]], out[order[start:end]])
        return out


def _reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node of a shard: its place in the tree, its conversations, and the bytes they hold from there on."""
    for table in _shards(batches):
        ids, depths = table["conv_id"].to_numpy(), table["depth"].to_numpy()
        shard = Shard(depths, _words(table["node"]), table["n_bytes"].to_numpy())
        least = np.full(shard.count, np.iinfo(np.int64).max)
        np.minimum.at(least, shard.row_slots, ids)
        counts = shard.of_rows()
        ends = shard.of_rows(np.append(ids[1:] != ids[:-1], True))
        parents = _digests(shard.nodes[np.maximum(shard.parents, 0)])
        yield pa.RecordBatch.from_arrays(
            [_digests(shard.nodes), parents, *map(pa.array, (shard.depths, least, counts, ends, shard.of_subtrees(counts * shard.n_bytes)))],
            ["node", "parent", "depth", "conv_id", "n_convs", "n_ends", "all_bytes"],
        )


def _counted_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node of a shard: leaves, children and bytes below it that the shard's conversations are first to reach."""
    for table in _shards(batches):
        ids, depths = table["conv_id"].to_numpy(), table["depth"].to_numpy()
        head = depths < 0
        first = np.full(len(ids), np.iinfo(np.int64).max)
        leaf = np.zeros(len(ids), bool)
        heads = np.flatnonzero(head)
        sizes = np.searchsorted(ids, ids[heads], "right") - heads
        first[np.repeat(heads - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())] = np.repeat(table["first"].to_numpy()[heads], sizes)
        leaf[heads + sizes - 1] = table["leaf"].to_numpy(zero_copy_only=False)[heads].astype(bool)
        body = np.flatnonzero(~head)
        own = depths[body] >= first[body]
        shard = Shard(depths[body], _words(table["node"].take(pa.array(body))), table["n_bytes"].to_numpy()[body])
        once = shard.of_rows(own)
        children = np.zeros(shard.count, np.int64)
        below = shard.depths > 0
        np.add.at(children, shard.parents[below], once[below])
        leaves = shard.of_subtrees(shard.of_rows(own & leaf[body]))
        own_bytes = shard.of_subtrees(once * shard.n_bytes)
        told = np.flatnonzero((leaves > 0) | (children > 0) | (own_bytes > 0))
        yield pa.RecordBatch.from_arrays(
            [_digests(shard.nodes[told]), *(pa.array(x[told]) for x in (children, leaves, own_bytes))], ["node", "n_children", "n_leaves", "own_bytes"]
        )


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of each node joined by commas, many to a row."""
    for batch in batches:
        nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
        cuts = [0, *(i for i in range(1, len(nodes)) if nodes[i] != nodes[i - 1]), len(nodes)]
        parts = [(a, min(a + IDS_A_PIECE, end)) for start, end in zip(cuts, cuts[1:]) for a in range(start, end, IDS_A_PIECE)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([nodes[a] for a, _ in parts], pa.binary()), pa.array([ids[a] for a, _ in parts], pa.int64()), pa.array([",".join(map(str, ids[a:b])) for a, b in parts], pa.string())],
            ["node", "first_id", "piece"],
        )


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of all pieces of each node, joined by commas."""
    node, state, out = None, None, []
    for batch in batches:
        for own, piece in zip(batch.column("node").to_pylist(), batch.column("piece").to_pylist()):
            if own == node:
                state.update(b"," + piece.encode())
                continue
            if node is not None:
                out.append((node, state.hexdigest()))
            node, state = own, hashlib.sha256(piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in out], pa.binary()), pa.array([h for _, h in out], pa.string())], ["node", "ends_sha256"])
        out = []
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()], pa.string())], ["node", "ends_sha256"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns go by
    ``turn`` (null first), then role and text. A null role or text counts as
    empty. ``conversations`` may name further ``conv_id`` values that have no
    turns. Rows without an id take no part. Without conversations there is no row.

    Returns ``conv_id`` (smallest id of the conversations that start so), ``depth``
    (turns), ``parent_conv_id`` (null for the empty beginning), ``n_convs``,
    ``n_children``, ``n_leaves`` (beginnings at or below this one that nothing
    continues), ``saved_tokens`` (bytes of text that repeat earlier
    conversations, at or below it) and ``ends_sha256`` (of the ascending,
    comma-joined ids of the conversations that end here).

    A conversation's digests are held by one task, in about 200 bytes a turn.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    marked = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        role.alias("role"),
        text.alias("text"),
    )
    marked = marked.select(
        "conv_id",
        F.lit(1).alias("kind"),
        "turn",
        F.substring(F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"), 256)), 1, 16).alias("mark"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.xxhash64("role").alias("tie"),
    )
    ids = marked.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    roots = ids.distinct().select("conv_id", F.lit(0).alias("kind"), F.lit(0).alias("n_bytes"))
    rows = marked.unionByName(roots, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions("conv_id", "kind", F.asc_nulls_first("turn"), "tie", "mark")
    paths = checkpointed(rows.select("conv_id", "mark", "n_bytes").mapInArrow(_chained, "conv_id long, depth long, node binary, n_bytes long"))

    parts = paths.mapInArrow(_reached, "node binary, parent binary, depth long, conv_id long, n_convs long, n_ends long, all_bytes long")
    nodes = checkpointed(
        parts.groupBy("node").agg(
            F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_ends", "all_bytes")]
        )
    )
    first = nodes.groupBy("conv_id").agg(F.min("depth").alias("first"), F.max(F.col("n_convs") == F.col("n_ends")).alias("leaf"))
    heads = first.withColumns({"depth": F.lit(-1).cast("long"), "node": F.lit(ROOT), "n_bytes": F.lit(0).cast("long")})
    told = paths.withColumns({"first": F.lit(0).cast("long"), "leaf": F.lit(False)}).unionByName(heads)
    told = told.repartition("conv_id").sortWithinPartitions("conv_id", "depth")
    once = told.mapInArrow(_counted_once, "node binary, n_children long, n_leaves long, own_bytes long")
    once = once.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "own_bytes")])

    owners = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    placed = nodes.join(once, "node").join(_ends(paths), "node", "left")
    return placed.join(owners, "parent").select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("all_bytes") - F.col("own_bytes")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )


def _ends(paths: DataFrame) -> DataFrame:
    """Hash of the ids that end at each node. Ids are sorted and joined across tasks first, so a common end is few rows."""
    last = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    pieces = last.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_pieces, "node binary, first_id long, piece string")
    return pieces.repartition("node").sortWithinPartitions("node", "first_id").mapInArrow(_hashed, "node binary, ends_sha256 string")
