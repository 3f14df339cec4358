"""Document quality classifier: a factorisation machine.

Features are hashed words, statistics of a text's structure and its length.
Besides a weight, each feature has a short vector; the score adds the dot
products of all pairs of vectors, computed in linear time as half the
difference between the squared sum and the sum of squares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.features import Sparse, assembled, bucket_counts, collected, held_out, kept_rows, labelled_sample, scored, sigmoid
from loanlens.llm.text import SPACED, words

BUCKETS = 1 << 15
BINS = 12
FACTORS = 6
SAMPLE_ROWS = 6_000
THRESHOLD = 0.3


def _byte_class(members: bytes) -> np.ndarray:
    out = np.zeros(256, np.int64)
    out[list(members)] = 1
    return out


CAPITALS = _byte_class(bytes(range(65, 91)))
LETTERS = _byte_class(bytes([*range(65, 91), *range(97, 123)]))
DIGITS = _byte_class(b"0123456789")
STOPS = _byte_class(b".,;:?")
MARKS = _byte_class(b"!\"#$%&'()*+-/<=>@[\\]^_`{|}~")
LINES = _byte_class(b"\n")


def structure(body: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Statistics of each text between 0 and 1, one column each."""
    found = words(body, rows, SPACED)
    n_bytes = np.maximum(np.diff(rows), 1)
    n_words = np.maximum(np.diff(found.rows), 1)

    def total(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    def repeated(gap: int) -> np.ndarray:
        same = np.zeros(len(found.hashes), np.int64)
        same[gap:] = found.hashes[gap:] == found.hashes[:-gap]
        for k in range(gap):
            at = found.rows[:-1] + k
            same[at[at < found.rows[1:]]] = 0
        return total(same, found.rows) / n_words

    letters = np.maximum(total(LETTERS[body], rows), 1)
    owner = np.repeat(np.arange(len(rows) - 1), np.diff(found.rows))
    return np.stack(
        [
            total(CAPITALS[body], rows) / letters,
            total(DIGITS[body], rows) / n_bytes,
            total(STOPS[body], rows) / n_words,
            total(MARKS[body], rows) / n_words,
            total(LINES[body], rows) / n_words,
            repeated(1),
            repeated(2),
            np.bincount(_distinct(owner, found.hashes), minlength=len(rows) - 1) / n_words,
            np.minimum(n_bytes / n_words / 20, 1),
            np.minimum(np.log2(n_words) / 16, 1),
        ],
        axis=1,
    ).clip(0, 1)


def _distinct(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Owner of every distinct (owner, hash) pair."""
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[new]


def features(body: np.ndarray, rows: np.ndarray) -> Sparse:
    """Unit-length word counts, and each statistic as one of ``BINS`` steps."""
    count = len(rows) - 1
    owner, index, counts = bucket_counts(words(body, rows, SPACED), BUCKETS)
    weight = np.sqrt(counts)
    length = np.sqrt(np.bincount(owner, counts, minlength=count))
    stats = np.sqrt(structure(body, rows))
    steps = np.minimum((stats * BINS).astype(np.int64), BINS - 1) + BINS * np.arange(stats.shape[1]) + BUCKETS
    return assembled(
        count,
        [
            (owner, index, weight / length[owner]),
            (np.repeat(np.arange(count), stats.shape[1]), steps.ravel(), np.full(steps.size, 0.5)),
        ],
    )


SIZE = BUCKETS + 10 * BINS


@dataclass
class FactorisationMachine:
    """score = bias + w x + (|sum of v x|^2 - sum of |v x|^2) / 2"""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margin(self, data: Sparse) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the logistic function, and the summed vectors of each text."""
        count, owner = len(data.rows) - 1, data.owner
        linear = np.bincount(owner, self.weights[data.index] * data.value, minlength=count)
        sums, squares = np.zeros((len(self.vectors), count)), np.zeros(count)
        for k, vector in enumerate(self.vectors):
            part = vector[data.index] * data.value
            sums[k] = np.bincount(owner, part, minlength=count)
            squares += np.bincount(owner, part**2, minlength=count)
        return self.bias + linear + ((sums**2).sum(axis=0) - squares) / 2, sums

    def score(self, body: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return sigmoid(self.margin(features(body, rows))[0])


def fit(data: Sparse, labels: np.ndarray, size: int = SIZE, factors: int = FACTORS, steps: int = 60, decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Full-batch gradient descent with a step size per parameter."""
    count, owner = max(len(labels), 1), data.owner
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    model = FactorisationMachine(
        float(np.log(share / (1 - share))), np.zeros(size), np.random.default_rng(seed).normal(0, 0.05, (factors, size))
    )
    seen = [np.full(size, 1e-10) for _ in range(factors + 1)]
    for _ in range(steps if len(labels) else 0):
        margin, sums = model.margin(data)
        error = (sigmoid(margin) - labels) / count
        pull = error[owner] * data.value
        slope = np.bincount(data.index, pull, minlength=size) + decay * model.weights / count
        seen[0] += slope**2
        model.weights -= 0.3 * slope / np.sqrt(seen[0])
        own = np.bincount(data.index, pull * data.value, minlength=size)
        for k, vector in enumerate(model.vectors):
            slope = np.bincount(data.index, pull * sums[k][owner], minlength=size) - own * vector + decay * vector / count
            seen[k + 1] += slope**2
            vector -= 0.05 * slope / np.sqrt(seen[k + 1])
        model.bias -= error.sum()
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, threshold: float = THRESHOLD) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    The machine learns from at most ``rows`` labelled documents outside the
    held-out part. Scores depend on the text alone; a null text is scored like
    an empty one. Without labelled rows every document scores about 0.5.
    """
    model = fit(*collected(labelled_sample(docs, labels, "quality", rows), features))
    return scored(docs, model.score).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def without_poor(docs: DataFrame, known: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns.

    The machine learns from the labelled rows of ``known``.
    """
    model = fit(*collected(labelled_sample(known, labels, "quality", SAMPLE_ROWS), features))
    return kept_rows(docs, model.score, threshold)
