"""Vectorized text helpers for Arrow batches: bytes, words and shingles.

Words are delimited by single bytes (ASCII separators), so UTF-8 text can be
scanned as a byte array. A word's fingerprint is a polynomial over random
64-bit byte values, taken from running sums, so all words of a batch cost a
few array passes. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SEED = np.random.default_rng(20240229)
BYTE_VALUES = _SEED.integers(1, 2**63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
SLOTS = _SEED.integers(1, 2**63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SLICE_BYTES = 512 << 10


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows (nulls are empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    rows = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    body = np.frombuffer(data, np.uint8)[rows[0] : rows[-1]] if data is not None else np.zeros(0, np.uint8)
    return body, rows - rows[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into row ranges of about ``limit`` bytes (one row at least)."""
    body, rows = text_bytes(column)
    start, count = 0, len(rows) - 1
    while start < count:
        end = max(start + 1, int(np.searchsorted(rows, rows[start] + limit, side="right")) - 1)
        yield start, end, body[rows[start] : rows[end]], rows[start : end + 1] - rows[start]
        start = end


_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    known = _powers[base]
    if len(known) < count:
        steps = np.full(max(count, 2 * SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if count <= 2 * SLICE_BYTES:
            _powers[base] = known
    return known[:count]


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and the value of each (A-Z count as a-z)."""

    inside: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, separators: set[int]) -> Alphabet:
        folded = np.arange(256)
        folded[65:91] += 32
        inside = np.array([b not in separators for b in folded.tolist()])
        return cls(inside, BYTE_VALUES[folded])


SPACED = Alphabet.of({0x20, *range(0x09, 0x0E)})
ALPHANUMERIC = Alphabet.of({*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)})


@dataclass(frozen=True)
class Words:
    """Fingerprints of the words of some rows; row i has ``hashes[rows[i]:rows[i + 1]]``."""

    hashes: np.ndarray
    rows: np.ndarray


def words(body: np.ndarray, rows: np.ndarray, alphabet: Alphabet, stem: int = 0) -> Words:
    """Split rows into words and fingerprint each; words never cross rows.

    With ``stem``, only the first ``stem`` bytes of each word count.
    """
    size = len(body)
    if size == 0:
        return Words(np.zeros(0, np.uint64), np.zeros(len(rows), np.int64))
    inside = alphabet.inside[body]
    cut = np.zeros(size + 1, bool)
    cut[rows] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:size]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:size]
    first = np.flatnonzero(starts)
    end = np.flatnonzero(ends) + 1
    if stem:
        end = np.minimum(end, first + stem)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(alphabet.value[body] * powers(BASE, size), out=sums[1:])
    hashes = scramble((sums[end] - sums[first]) * powers(INVERSE, size)[first])
    return Words(hashes, np.searchsorted(first, rows))


def shingles(found: Words, width: int) -> Words:
    """Fingerprints of ``width`` consecutive words; a shorter row counts as one shingle."""
    hashes, rows = found.hashes, found.rows
    counts = np.diff(rows)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=out[1:])
    if out[-1] == 0:
        return Words(np.zeros(0, np.uint64), out)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    sums = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        sums += padded[k : k + len(hashes)] * SLOTS[k]
    short = np.flatnonzero((counts > 0) & (counts < width))
    for i in short:
        part = hashes[rows[i] : rows[i + 1]]
        sums[rows[i]] = np.append(part, np.uint64(len(part))) @ np.append(SLOTS[: len(part)], SLOTS[63])
    starts = np.repeat(rows[:-1] - out[:-1], sizes) + np.arange(out[-1])
    return Words(scramble(sums[starts]), out)
