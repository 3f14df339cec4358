"""Removal of passages that already stand in an earlier document.

A byte goes if it lies in a string of 50 bytes that also starts in a document
with a smaller id. Every such string is filed under the smallest fingerprint
of the 20-byte strings in it, so equal strings always meet, wherever they
stand, and neighbouring strings mostly share their file. Files seen in one
text only are dropped early.

Equal texts are settled first, by their smallest id. A run of neighbouring
strings is then known by one fingerprint of all its bytes: where an earlier
document has the same run, that settles it. Only runs that differ from others
of their file are compared string by string. Copies within one task are settled
there, so frequent passages don't gather. Equal means equal 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.text import BASE, BYTE_VALUES, INVERSE, powers, scramble, slices, text_bytes
from loanlens.session import checkpointed

LENGTH = 50
GRAM = 20
FILES = np.uint64(2**48)
NO_ID = 2**63 - 1
PIECE_BYTES = 16 << 20


def _packed(text: pa.Array) -> pa.Array:
    """Each text compressed by itself, for its way between machines."""
    codec = pa.Codec("zstd")
    return pa.array([codec.compress(t.as_buffer(), asbytes=True) for t in text.cast(pa.large_binary())], pa.binary())


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with their texts as they were, cut so that each holds about ``PIECE_BYTES`` of them."""
    codec = pa.Codec("zstd")
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        piece = np.cumsum(sizes) // PIECE_BYTES
        cuts = [0, *(np.flatnonzero(piece[1:] != piece[:-1]) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            part = batch.slice(start, end - start)
            texts = [codec.decompress(t.as_buffer(), size, asbytes=True) for t, size in zip(part.column("text"), sizes[start:end].tolist())]
            yield part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, pa.large_binary()))


def _grams(body: np.ndarray, width: int) -> np.ndarray:
    """Fingerprints of all strings of ``width`` bytes."""
    count = len(body) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(body) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[body] * powers(BASE, len(body)), out=sums[1:])
    return scramble((sums[width:] - sums[:-width]) * powers(INVERSE, count))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def files(body: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings that share a file: owner row, file, first start and number of starts."""
    count = len(body) - LENGTH + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    key = (_sliding_least(_grams(body, GRAM), LENGTH - GRAM + 1) % FILES).astype(np.int64)
    owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    first, last = owner[:count], owner[LENGTH - 1 :]
    whole = first == last
    new = whole.copy()
    new[1:] &= (key[1:] != key[:-1]) | ~whole[:-1] | (first[1:] != first[:-1])
    end = whole.copy()
    end[:-1] &= new[1:] | ~whole[1:]
    start = np.flatnonzero(new)
    return first[start], key[start], start, np.flatnonzero(end) + 1 - start


def _filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in batches:
        for start, end, body, rows in slices(batch.column("text")):
            marks = batch.column("mark").slice(start, end - start).to_numpy()
            fresh = np.array([m not in seen and not seen.add(m) for m in marks.tolist()])
            owner, key, _, _ = files(body, rows)
            here = fresh[owner]
            yield pa.RecordBatch.from_arrays([pa.array(key[here]), pa.array(marks[owner[here]])], ["file", "mark"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by file and text, those whose file has several texts."""
    last_file = last_mark = None
    emitted = True
    for batch in batches:
        file, mark = batch.column("file").to_numpy(), batch.column("mark").to_numpy()
        if last_file is not None:
            file, mark = np.append(last_file, file), np.append(last_mark, mark)
        if not len(file):
            continue
        new = np.ones(len(file), bool)
        new[1:] = (file[1:] != file[:-1]) | (mark[1:] != mark[:-1])
        file, mark = file[new], mark[new]
        same = file[1:] == file[:-1]
        keep = np.append(same, False)
        keep[1:] |= same
        if last_file is not None and emitted:
            keep[0] = False
        settled = bool(keep[-1]) or (len(file) == 1 and last_file is not None and emitted)
        yield pa.RecordBatch.from_arrays([pa.array(file[keep]), pa.array(mark[keep])], ["file", "mark"])
        last_file, last_mark, emitted = file[-1], mark[-1], settled


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs whose file is shared, by the fingerprint of their bytes.

    ``gone`` marks runs that a smaller id of this task has too. They are dealt
    out at random, as nothing needs to be compared with them.
    """
    known: dict[int, int] = {}
    for batch in _unpacked(batches):
        for first, end, body, rows in slices(batch.column("text")):
            owner, key, start, count = files(body, rows)
            part = batch.slice(first, end - first)
            owners, versions = part.column("owner").to_numpy(), part.column("version").to_numpy()
            wanted = [np.asarray(x.values.to_numpy()) for x in part.column("files")]
            bounds = np.searchsorted(owner, np.arange(end - first + 1))
            keep = np.zeros(len(key), bool)
            for i, files_here in enumerate(wanted):
                keep[bounds[i] : bounds[i + 1]] = np.isin(key[bounds[i] : bounds[i + 1]], files_here)
            at = np.flatnonzero(keep)
            low, size, who = start[at], count[at], owner[at]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[body] * powers(BASE, len(body)), dtype=np.uint64)])
            print_ = scramble((sums[low + size + LENGTH - 1] - sums[low]) * powers(INVERSE, len(body) + 1)[low] + size.astype(np.uint64)).view(np.int64)
            gone = np.zeros(len(at), bool)
            for i, (one, own) in enumerate(zip(print_.tolist(), owners[who].tolist())):
                least = known.setdefault(one, own)
                gone[i] = least < own
                if own < least:
                    known[one] = own
            # neighbouring runs that are gone travel as one
            joined = np.zeros(len(at), bool)
            joined[1:] = gone[1:] & gone[:-1] & (who[1:] == who[:-1]) & (low[1:] == low[:-1] + size[:-1])
            first_of = np.flatnonzero(~joined)
            size = np.add.reduceat(size, first_of) if len(at) else size
            at, low, who, print_, gone = at[first_of], low[first_of], who[first_of], print_[first_of], gone[first_of]
            file = np.where(gone, (low * 7919 + versions[who]) % int(FILES), key[at])
            columns = [file, np.where(gone, 0, print_), owners[who], versions[who], low - rows[who], size, gone]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["file", "print", "owner", "version", "start", "count", "gone"])


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of runs sorted by file, fingerprint and id: those that an earlier document has too, and those still to be compared.

    The latter keep their file. They are the first of their fingerprint, in
    files that have several; as long as a file has only one, they are held back.
    """
    last, least_owner, texts, held = None, 0, 0, None
    for batch in batches:
        gone = batch.column("gone")
        rows = batch.filter(pc.invert(gone)).drop_columns(["gone"])
        found = [batch.filter(gone).drop_columns(["gone"])]
        compare = []
        if rows.num_rows:
            file, print_, owner = (rows.column(c).to_numpy() for c in ("file", "print", "owner"))
            new = np.ones(len(file), bool)
            new[1:] = (file[1:] != file[:-1]) | (print_[1:] != print_[:-1])
            new[0] = last != (file[0], print_[0])
            least = owner[np.maximum.accumulate(np.where(new, np.arange(len(file)), 0))]
            if not new[0]:
                least[: int(np.argmax(new)) if new.any() else len(new)] = least_owner
            later = owner > least
            number = np.concatenate([[0], np.cumsum(file[1:] != file[:-1])])
            counts = np.bincount(number, new).astype(np.int64)
            if last is not None and last[0] == file[0]:
                counts[0] += texts
            else:
                held = None
            if held is not None and counts[0] > 1:
                compare.append(held)
                held = None
            found.append(rows.filter(pa.array(later)))
            compare.append(rows.filter(pa.array(~later & (counts[number] > 1))))
            if counts[-1] == 1:
                waiting = rows.filter(pa.array(~later & (number == number[-1])))
                held = waiting if held is None else pa.concat_batches([held, waiting])
            elif number[-1]:
                held = None
            last, least_owner, texts = (file[-1], print_[-1]), least[-1], counts[-1]
        for part, compared in [*((f, False) for f in found), *((c, True) for c in compare)]:
            kept = part.select(["owner", "version", "start", "count", "file"])
            yield kept if compared else kept.set_column(4, "file", pa.nulls(part.num_rows, pa.int64()))


def _bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each listed run."""
    for batch in _unpacked(batches):
        body, rows = text_bytes(batch.column("text"))
        runs = batch.column("runs")
        which = np.repeat(np.arange(batch.num_rows), pc.list_value_length(runs).to_numpy())
        file, start, count = (runs.flatten().field(i).to_numpy() for i in range(3))
        at = rows[which] + start
        for first in range(0, len(at), 100_000):
            some = slice(first, first + 100_000)
            texts = [body[a : a + n + LENGTH - 1].tobytes() for a, n in zip(at[some].tolist(), count[some].tolist())]
            own = batch.select(["owner", "version"]).take(pa.array(which[some]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(file[some]), *own.columns, pa.array(start[some]), pa.array(count[some]), pa.array(texts, pa.binary())], ["file", "owner", "version", "start", "count", "body"]
            )


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of runs sorted by file and id, the byte spans that a smaller id has too."""
    open_file, held, held_owner = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        file, owner, start, count = (batch.column(c).to_numpy() for c in ("file", "owner", "start", "count"))
        body, rows = text_bytes(batch.column("body"))
        entry = np.repeat(np.arange(len(count)), count)
        place = np.arange(len(entry)) - np.repeat(np.cumsum(count) - count, count)
        prints = _grams(body, LENGTH)[rows[:-1][entry] + place] ^ scramble(file.view(np.uint64))[entry]
        if file[0] != open_file:
            held, held_owner = held[:0], held_owner[:0]
        every, owners = np.concatenate([held, prints]), np.concatenate([held_owner, owner[entry]])
        order = np.lexsort((owners, every))
        new = np.ones(len(order), bool)
        new[1:] = every[order][1:] != every[order][:-1]
        least = np.zeros(len(order), np.int64)
        least[order] = owners[order][new][np.cumsum(new) - 1]
        repeated = least[len(held) :] < owner[entry]
        open_file = file[-1]
        tail = np.concatenate([np.full(len(held), file[0] == open_file), file[entry] == open_file])[order] & new
        held, held_owner = every[order][tail], owners[order][tail]
        edge = np.ones(len(entry), bool)
        edge[1:] = (entry[1:] != entry[:-1]) | (repeated[1:] != repeated[:-1])
        run = np.flatnonzero(edge)
        stop = np.append(run[1:], len(entry))[: len(run)] - 1
        run, stop = run[repeated[run]], stop[repeated[run]]
        which = entry[run]
        low, high = place[run] + start[which], place[stop] + start[which] + LENGTH
        yield pa.RecordBatch.from_arrays([*batch.select(["owner", "version"]).take(pa.array(which)).columns, pa.array(low), pa.array(high)], ["owner", "version", "low", "high"])


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _unpacked(batches):
        body, rows = text_bytes(batch.column("text"))
        out: dict[str, list] = {"n_bytes": [], "removed": [], "kept": []}
        for i, (spans, copy) in enumerate(zip(batch.column("spans").to_pylist(), batch.column("copy").to_pylist())):
            text = body[rows[i] : rows[i + 1]]
            if copy:
                spans = [{"low": 0, "high": len(text)}] if len(text) >= LENGTH else []
            runs: list[list[int]] = []
            for span in sorted(spans or [], key=lambda s: s["low"]):
                if runs and span["low"] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], span["high"])
                else:
                    runs.append([span["low"], span["high"]])
            keep = np.ones(len(text), bool)
            for low, high in runs:
                keep[low:high] = False
            out["n_bytes"].append(len(text))
            out["removed"].append(runs)
            out["kept"].append(text[keep].tobytes())
        types = {"n_bytes": pa.int64(), "removed": pa.list_(pa.list_(pa.int64())), "kept": pa.binary()}
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(out[c], types[c]) for c in out)], ["doc_id", *out])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's bytes without passages of documents with smaller ids.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (the
    removed runs as [start, end]) and ``kept`` (the remaining bytes). Passages
    are judged on the input texts and never cross documents. A null text
    counts as empty, a null id as larger than all others.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # few bits tell rows of one id apart, but all rows without an id share theirs
    version = F.when(F.col(id_col).isNull(), F.xxhash64(text)).otherwise(F.hash(text).cast("long"))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("owner"), version.alias("version"), text.alias("text"))
    marks = texts.select("owner", "version", F.xxhash64("text").alias("mark"))
    leads = checkpointed(marks.groupBy("mark").agg(F.min(F.struct("owner", "version")).alias("lead")))
    filed = texts.select(F.xxhash64("text").alias("mark"), "text").mapInArrow(_filed, "file long, mark long")
    shared = filed.repartition("file").sortWithinPartitions("file", "mark").mapInArrow(_shared, "file long, mark long")
    wanted = shared.groupBy("mark").agg(F.collect_list("file").alias("files")).join(leads, "mark").select("lead.*", "files")
    key = ["owner", "version"]
    dealt = texts.select(*key, F.octet_length("text").alias("size"), F.arrow_udf(_packed, "binary")("text").alias("text")).repartition(*key)
    runs = dealt.join(wanted, key).select(*key, "size", "text", "files").mapInArrow(
        _runs, "file long, print long, owner long, version long, start long, count long, gone boolean"
    )
    runs = runs.repartition("file").sortWithinPartitions("file", "print", "owner").mapInArrow(_settled, "owner long, version long, start long, count long, file long")
    # all in one job, so that the texts travel once and serve all three steps that read them
    listed = dealt.join(runs.groupBy(*key).agg(F.collect_list(F.struct("file", "start", "count")).alias("runs")), key, "left")
    bodies = listed.select(*key, "size", "text", F.filter("runs", lambda run: run.file.isNotNull()).alias("runs")).where("size(runs) > 0").mapInArrow(
        _bodies, "file long, owner long, version long, start long, count long, body binary"
    )
    spans = bodies.repartition("file").sortWithinPartitions("file", "owner").mapInArrow(_repeats, "owner long, version long, low long, high long")
    spans = spans.groupBy(*key).agg(F.collect_list(F.struct("low", "high")).alias("compared"))
    whole = F.transform(
        F.filter("runs", lambda run: run.file.isNull()), lambda run: F.struct(run.start.alias("low"), (run.start + run["count"] + (LENGTH - 1)).alias("high"))
    )
    copies = marks.join(leads, "mark").where("owner > lead.owner").select(*key, F.lit(True).alias("copy")).distinct()
    return (
        listed.join(spans, key, "left")
        .join(copies, key, "left")
        .withColumn("spans", F.concat(F.coalesce(whole, F.array()), F.coalesce("compared", F.array())))
        .select(F.when(F.col("owner") != NO_ID, F.col("owner")).alias("doc_id"), "size", "text", "spans", F.coalesce("copy", F.lit(False)).alias("copy"))
        .mapInArrow(_cleaned, "doc_id long, n_bytes long, removed array<array<long>>, kept binary")
    )


def repeat_digest(docs: DataFrame) -> DataFrame:
    """Per document: sizes before and after removal, number of removed runs and digest of the rest."""
    return without_repeats(docs).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
