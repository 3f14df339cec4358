"""Toxicity classifier that doesn't react to which group a sentence names.

A sparse logistic model over words and word stems. Besides the usual loss, it
pays for every labelled sentence whose score changes when an identity term is
swapped for another of its kind, so a group that happens to be named in many
abusive sentences doesn't make neutral mentions look toxic.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.features import Sparse, assembled, bucket_counts, collected, held_out, labelled_sample, scored, sigmoid
from loanlens.llm.text import ALPHANUMERIC, text_bytes, words

BUCKETS = 1 << 18
STEM_BYTES = 4
SAMPLE_ROWS = 10_000

# Identity terms by kind; a term is swapped for the others of its kind.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("frauen", "männer"),
    ("femmes", "hommes"),
    ("mujeres", "hombres"),
)


def features(body: np.ndarray, rows: np.ndarray) -> Sparse:
    """Presence of hashed words and stems."""
    parts = []
    for k, stem in enumerate((0, STEM_BYTES)):
        owner, index, _ = bucket_counts(words(body, rows, ALPHANUMERIC, stem), BUCKETS, k * BUCKETS)
        parts.append((owner, index, np.ones(len(index))))
    return assembled(len(rows) - 1, parts)


def swapped(sentences: list[str], kinds: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> list[tuple[str, str]]:
    """Each sentence with a copy that names the next group of the same kind.

    Words that match a term only by a letter like the long s stay as they are.
    """
    following = {term: kind[(i + 1) % len(kind)] for kind in kinds for i, term in enumerate(kind)}
    named = re.compile(_naming(kinds), re.IGNORECASE)
    return [(s, named.sub(lambda m: following.get(m[0].lower(), m[0]), s)) for s in sentences]


def _naming(kinds: tuple[tuple[str, ...], ...]) -> str:
    return r"\b(" + "|".join(term for kind in kinds for term in kind) + r")\b"


@dataclass
class ToxicityModel:
    """Weights of hashed words and stems, and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, body: np.ndarray, rows: np.ndarray) -> np.ndarray:
        found = features(body, rows)
        return sigmoid(self.intercept + np.bincount(found.owner, self.weights[found.index], minlength=len(rows) - 1))


def fit(data: Sparse, labels: np.ndarray, swaps: tuple[Sparse, Sparse] | None = None, penalty: float = 1.0, sparsity: float = 2e-4, steps: int = 120) -> ToxicityModel:
    """Proximal gradient descent with momentum and a step size per weight.

    ``swaps`` holds features of sentences before and after a swap; ``penalty``
    weighs their mean squared score difference.
    """
    used, index = np.unique(data.index, return_inverse=True)
    owner, count = data.owner, max(len(labels), 1)
    if swaps is not None:
        before, after = swaps
        moved = np.concatenate([before.index, after.index])
        known = np.minimum(np.searchsorted(used, moved), max(len(used) - 1, 0))
        here = used[known] == moved if len(used) else np.zeros(len(moved), bool)
        moved_owner = np.concatenate([before.owner, after.owner])[here]
        sign = np.concatenate([np.ones(len(before.index)), -np.ones(len(after.index))])[here]
        moved, pairs = known[here], len(before.rows) - 1
    weights, ahead = np.zeros(len(used)), np.zeros(len(used))
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    intercept = float(np.log(share / (1 - share)))
    spread = np.bincount(index, minlength=len(used)) / count
    if swaps is not None and pairs:
        spread = spread + np.bincount(moved, minlength=len(used)) * (3 * penalty / pairs)
    pace = 4 / np.maximum(spread * 24, 0.05)
    for _ in range(steps):
        error = (sigmoid(intercept + np.bincount(owner, ahead[index], minlength=len(labels))) - labels) / count
        slope = np.bincount(index, error[owner], minlength=len(used))
        if swaps is not None and pairs:
            change = np.bincount(moved_owner, sign * ahead[moved], minlength=pairs) * (2 * penalty / pairs)
            slope += np.bincount(moved, sign * change[moved_owner], minlength=len(used))
        stepped = ahead - pace * slope
        last, weights = weights, np.sign(stepped) * np.maximum(np.abs(stepped) - pace * sparsity, 0)
        ahead = weights + 0.8 * (weights - last)
        intercept -= error.sum()
    full = np.zeros(2 * BUCKETS, np.float32)
    full[used] = weights
    return ToxicityModel(full, intercept)


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, kinds: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, penalty: float = 1.0) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents outside the held-out part."""
    sample = labelled_sample(docs, labels, "toxic", rows).cache()
    data, truth = collected(sample, features)
    sentences = sample.select(F.explode(F.split("text", r"(?<=[.!?])\s+|\n+")).alias("sentence"))
    naming = sentences.where(F.lower("sentence").rlike(_naming(kinds))).toArrow().column(0).to_pylist()
    sample.unpersist()
    pairs = swapped(sorted(naming), kinds)
    swaps = tuple(features(*text_bytes(pa.array(side, pa.string()))) for side in zip(*pairs)) if pairs else None
    return fit(data, truth, swaps, penalty)


def toxicity_scores(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    Scores depend on the text alone; a null text is scored like an empty one.
    Without labelled rows every score is 0.5.
    """
    model = train(docs, labels, rows)
    return scored(docs, model.score).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
