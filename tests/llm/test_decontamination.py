"""Benchmark windows in documents, against a direct search word by word."""

import hashlib
import random
import re

import pytest

from loanlens.llm import decontamination
from loanlens.llm.decontamination import benchmark_hits, without_benchmark

ITEMS = [(1, "one two three four five six seven eight nine ten eleven twelve"), (2, "Short item"), (3, "word"), (4, None), (5, "..."), (10, "a b a b a b a b a b a b a b"),
         (None, "no id here"), (7, "Größe und Maß, 3 mal!"), (2, "short ITEM"), (8, "x y z")]


def brute(doc, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(doc), set(), set()
    for item_id, text in items:
        own = split(text)
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own and item_id is not None else set()
        for i in range(len(words)):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def documents():
    rng = random.Random(5)
    pieces = ["one two three four five six seven eight nine ten", "three four five six seven eight nine ten eleven twelve", "short item", "WORD", "a b a b a b a b a b a", "größe und maß 3 mal", "x-y-z", "x", "filler text", "one two three", "\n", ""]
    docs = [(i, " ".join(rng.choices(pieces, k=rng.randint(0, 9)))) for i in range(150)]
    return [*docs, (200, None), (201, "word " * 3000), (5, docs[5][1]), (None, "short item")]


@pytest.mark.parametrize("block", [50_000, 4])
def test_hits_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", block)
    rows = documents()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, hit int").repartition(3)
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = sorted((tuple(r) for r in benchmark_hits(docs, bench).collect()), key=str)
    assert got == sorted(((i, *brute(t, ITEMS)) for i, t in rows), key=str)
    clean = without_benchmark(docs, bench)
    assert clean.columns == docs.columns
    assert sorted((r.doc_id for r in clean.collect()), key=str) == sorted((i for i, t in rows if not brute(t, ITEMS)[-1]), key=str)
    assert benchmark_hits(docs, bench.limit(0)).where("contaminated").count() == 0
    assert benchmark_hits(docs.limit(0), bench).count() == 0
