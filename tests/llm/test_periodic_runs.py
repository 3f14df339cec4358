"""Runs of repeated words against a direct search for every period."""

import random
import re

import numpy as np
import pytest

from loanlens.llm import periodic_runs
from loanlens.llm.periodic_runs import sorted_suffixes


def brute(text, least=4, shortest=6):
    words = [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]
    n, runs = len(words), {}
    for period in range(1, n // 2 + 1):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= 2 * period:
                runs.setdefault((at, length), period)
            at = end + 1
    found = sorted((start, length, period) for (start, length), period in runs.items() if length >= max(shortest, least * period))
    drop = {i for start, length, period in found for i in range(start + period, start + length)}
    return n, found, " ".join(w for i, w in enumerate(words) if i not in drop)


def texts():
    """Made-up word sequences with nested, touching and interrupted repetitions."""
    rng = random.Random(11)
    out = []
    for i in range(300):
        parts = []
        for _ in range(rng.randint(0, 5)):
            unit = [rng.choice("ab") if i % 3 else rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))]
            if rng.random() < 0.3:
                unit = (unit * 4)[: rng.randint(1, 12)]
            parts += (unit * rng.randint(1, 7))[: rng.randint(1, 60)]
        out.append(rng.choice([" ", "\n", "\t \x0b"]).join(parts))
    return [*out, None, "", " \n ", "x", "a " * 3000, "é a  " * 9, "a b " * 500 + "c", "A a A a A a A a", " ".join(map(str, range(2000)))]


@pytest.mark.parametrize(("size", "tests", "least"), [(150_000, 1 << 20, 4), (40, 16, 4), (150_000, 1000, 2)])
def test_runs_match_direct_search(spark, monkeypatch, size, tests, least):
    monkeypatch.setattr(periodic_runs, "SLICE_WORDS", size)
    monkeypatch.setattr(periodic_runs, "TESTS", tests)
    rows = [(i, t, 1) for i, t in enumerate(texts())]
    docs = spark.createDataFrame([*rows, (None, "b b b b b b", 1), (3, rows[3][1], 1)], "doc_id long, text string, runs int").repartition(3)
    got = periodic_runs.periodic_runs(docs, least).collect()
    assert len(got) == len(rows) + 2
    known = dict((i, t) for i, t, _ in rows) | {None: "b b b b b b"}
    for row in got:
        n, runs, left = brute(known[row.doc_id], least)
        assert (row.n_words, [tuple(r) for r in row.runs], row.collapsed) == (n, runs, left), row.doc_id
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_sorted_suffixes():
    rng = np.random.default_rng(2)
    for count in (1, 2, 50, 300):
        symbols = np.append(rng.integers(0, 3, count), 9)
        order, ranks, common = sorted_suffixes(symbols)
        whole = symbols.tolist()
        assert order.tolist() == sorted(range(count + 1), key=lambda i: whole[i:])
        assert ranks[order].tolist() == list(range(count + 1))
        for i in range(1, count + 1):
            a, b = whole[order[i - 1] :], whole[order[i] :]
            assert common[i] == next(k for k in range(count + 1) if a[k] != b[k])
