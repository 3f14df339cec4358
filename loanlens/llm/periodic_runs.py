"""Stretches of a text in which the same words repeat over and over.

All words of some texts form one sequence with an end mark after each text.
Its suffixes are sorted, and the lengths of common prefixes of neighbours
delimit the groups of suffixes that start with the same words. If two suffixes
of a group with prefix length d lie d words apart, those words stand twice in a
row. Every suffix of a group but those of its largest part is tested by looking
up the rank of the suffix d words before and after it, which finds the last
such square of each run. The run is that square, moved left as far as the words
allow. Words of different texts never count as equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_WORDS = 150_000
TESTS = 1 << 20
RUNS = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def sorted_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of all suffixes, the rank of each, and the common prefix length of each with the one before.

    The last symbol must occur only once. Prefixes double in length from pass
    to pass, and a pass sorts only suffixes that are still tied.
    """
    count = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ranks = np.empty(count, np.int64)
    known = []
    places, keys, length = np.arange(count), symbols[order], 0
    while True:
        first = np.ones(len(places), bool)
        first[1:] = keys[1:] != keys[:-1]
        ranks[order[places]] = places[np.maximum.accumulate(np.where(first, np.arange(len(places)), 0))]
        known.append(ranks.astype(np.int32))
        length = 2 * length or 1
        tied = ~first
        tied[:-1] |= ~first[1:]
        places = places[tied]
        if not len(places):
            break
        suffixes = order[places]
        keys = ranks[suffixes] * count + ranks[suffixes + length]
        by = np.argsort(keys, kind="stable")
        order[places], keys = suffixes[by], keys[by]
    common = np.zeros(count, np.int64)
    left, right = order[:-1].copy(), order[1:].copy()
    for level in range(len(known) - 1, -1, -1):
        equal = np.flatnonzero(known[level][left] == known[level][right])
        common[equal + 1] += 1 << level
        left[equal] += 1 << level
        right[equal] += 1 << level
    return order, ranks, common


def _reach(common: np.ndarray, longest: int, strict: bool) -> np.ndarray:
    """For each place, the next one whose common prefix is shorter (or, unless strict, equally long)."""
    lows = [common]
    while 1 << len(lows) <= longest:
        last, step = lows[-1], 1 << (len(lows) - 1)
        lows.append(np.minimum(last, np.concatenate([last[step:], np.full(min(step, len(last)), -1)])))
    at = np.arange(1, len(common) + 1)
    padded = [np.append(low, -1) for low in lows]
    needed = common if strict else common + 1
    for level in range(len(lows) - 1, -1, -1):
        at = np.where(padded[level][at] >= needed, at + (1 << level), at)
    return at


def squares(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """End and period of the last square of each run that repeats its period ``least`` times or more."""
    order, ranks, common = sorted_suffixes(symbols)
    count = len(order)
    shared = np.flatnonzero(common == 0)
    longest = int(np.diff(np.append(shared, count)).max())
    if longest < least:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    end = _reach(common, longest, strict=True)
    part_end = _reach(common, longest, strict=False)
    begin = count - 1 - _reach(common[::-1], longest, strict=True)[::-1]
    # one entry for each part of a group: the one right of every place, and the leftmost
    places = np.flatnonzero((common > 0) & (end - begin >= least))
    group = begin[places] * (count + 1) + end[places]
    by = np.argsort(group, kind="stable")
    places, group = places[by], group[by]
    leading = np.ones(len(places), bool)
    leading[1:] = group[1:] != group[:-1]
    starts = np.concatenate([places, begin[places[leading]]])
    ends = np.concatenate([part_end[places], places[leading]])
    group = np.concatenate([group, group[leading]])
    owner = np.concatenate([places, places[leading]])
    by = np.lexsort((ends - starts, group))
    starts, ends, group, owner = starts[by], ends[by], group[by], owner[by]
    smaller = np.zeros(len(group), bool)
    smaller[:-1] = group[1:] == group[:-1]
    starts, ends, owner = starts[smaller], ends[smaller], owner[smaller]
    found = [np.zeros(0, np.int64)]
    done = np.concatenate([[0], np.cumsum(ends - starts)])
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(done, done[at] + TESTS, "right")) - 1)
        sizes = ends[at:to] - starts[at:to]
        rows = np.repeat(starts[at:to] - (done[at:to] - done[at]), sizes) + np.arange(done[to] - done[at])
        one = np.repeat(owner[at:to], sizes)
        period, low, high = common[one], begin[one], end[one]
        for second in (order[rows], order[rows] + period):
            # words between two suffixes of the group, and again up to the end of the square
            close = second + period
            good = (second >= (least - 1) * period) & (close < count)
            good &= symbols[np.minimum(second, count - 1)] != symbols[np.minimum(close, count - 1)]
            for back in range(least):
                rank = ranks[np.clip(second - back * period, 0, count - 1)]
                good &= (rank >= low) & (rank < high) & (second >= back * period)
            found.append(close[good] * count + period[good])
        at = to
    both = np.unique(np.concatenate(found))
    return both // count, both % count


def frequent_stretches(symbols: np.ndarray, least: int, shortest: int) -> np.ndarray:
    """Places of all words that can be part of a run, and one place after each stretch of them.

    Each word of a run occurs ``least`` times or more, as do its neighbours in the run.
    """
    _, which, counts = np.unique(symbols, return_inverse=True, return_counts=True)
    often = np.concatenate([[False], counts[which] >= least, [False]])
    edges = np.flatnonzero(often[1:] != often[:-1])
    begins, ends = edges[::2], edges[1::2]
    whole = ends - begins >= max(shortest, least)
    sizes = (ends - begins + 1)[whole]
    done = np.cumsum(sizes)
    return np.repeat(begins[whole] - done + sizes, sizes) + np.arange(done[-1] if len(done) else 0)


def runs_of(symbols: np.ndarray, least: int, shortest: int) -> np.ndarray:
    """Start, length and smallest period of every run, in order of start."""
    places = frequent_stretches(symbols, least, shortest)
    if not len(places):
        return np.zeros((0, 3), np.int64)
    symbols = symbols[places]
    starts = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    lasts = np.append(starts[1:], len(places)) - 1
    symbols[lasts] = symbols.max() + 1 + np.arange(len(lasts))
    found, ended = [], {}
    for end, period in zip(*(part.tolist() for part in squares(symbols, least))):
        longer = ended.setdefault(end, [])
        if any(period % other == 0 and end - first >= 2 * period for first, other in longer):
            continue
        begin, floor = end - least * period, int(starts[np.searchsorted(starts, end - 1, "right") - 1])
        step = 64
        while begin > floor:
            low = max(floor, begin - step)
            differing = np.flatnonzero(symbols[low:begin] != symbols[low + period : begin + period])
            if len(differing):
                begin = low + int(differing[-1]) + 1
                break
            begin, step = low, 2 * step
        longer.append((begin, period))
        if end - begin >= shortest:
            found.append((int(places[begin]), end - begin, period))
    return np.array(sorted(found), np.int64).reshape(-1, 3)


def _texts(column: pa.Array) -> Iterator[tuple[int, int, list[list[bytes]]]]:
    """The words of each text, in groups of texts of about SLICE_WORDS words. ASCII white space divides words."""
    start, size, group = 0, 0, []
    for at, text in enumerate(column.cast(pa.binary()).to_pylist()):
        group.append((text or b"").split())
        size += len(group[-1])
        if size >= SLICE_WORDS:
            yield start, at + 1, group
            start, size, group = at + 1, 0, []
    if group:
        yield start, len(column), group


def _found(least: int, shortest: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in _texts(batch.column("text")):
                sizes = np.array([len(words) for words in texts])
                codes = pa.array([word for words in texts for word in words], pa.binary()).dictionary_encode()
                count = len(codes.dictionary)
                text = np.repeat(np.arange(len(texts)), sizes)
                symbols = np.full(len(codes) + len(texts), -1, np.int64)
                symbols[np.arange(len(codes)) + text] = codes.indices.to_numpy() + text * (count + 1)
                starts = np.cumsum(sizes + 1) - sizes - 1
                symbols[starts + sizes] = np.arange(len(texts)) * (count + 1) + count
                runs = runs_of(symbols, least, shortest)
                owner = np.searchsorted(starts, runs[:, 0], "right") - 1
                runs[:, 0] -= starts[owner]
                kept = []
                for at, words in enumerate(texts):
                    own = runs[np.searchsorted(owner, at) : np.searchsorted(owner, at, "right")]
                    if len(own):
                        keep = np.ones(len(words), bool)
                        for start, length, period in own.tolist():
                            keep[start + period : start + length] = False
                        words = [words[i] for i in np.flatnonzero(keep).tolist()]
                    kept.append(b" ".join(words))
                fields = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], ["start", "length", "period"])
                offsets = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
                fixed = batch.drop_columns(["text"]).slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [*fixed.columns, pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, fields), pa.array(kept, pa.string())],
                    [*fixed.schema.names, "n_words", "runs", "collapsed"],
                )

    return find


def periodic_runs(docs: DataFrame, least: int = 4, shortest: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of each text, and the text with one period of each run left.

    A run is a stretch of words with smallest period q that is at least
    ``least`` (2 or more) times q and ``shortest`` words long, and that no
    neighbouring word extends. Returns one row per input row: ``doc_id``,
    ``n_words``, ``runs`` (start, length and period in words, by start and
    period) and ``collapsed``, the words that no run repeats, joined by single
    spaces. A null or empty text has no words and no runs. A text is held whole
    by one task, in about 200 bytes a word.
    """
    if least < 2:
        raise ValueError("a run must hold its period at least twice")
    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return given.mapInArrow(_found(least, shortest), f"doc_id long, {RUNS}")


def run_digest(docs: DataFrame) -> DataFrame:
    """Number of runs of each text, its longest run (the first of equally long ones), and hashes.

    ``runs_sha256`` covers ``start,length,period`` of every run, a line each,
    and ``collapsed_sha256`` the text that is left. Without runs, the columns
    of the longest one are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("before"), (-r.period).alias("short"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        "longest.length",
        (-F.col("longest.short")).alias("period"),
        F.expr("1000 * longest.length div -longest.short").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
