"""Repeated passages against a direct search of all 50-byte strings."""

import hashlib
import random

from loanlens.llm.repeated_passages import repeat_digest, without_repeats


def brute(rows):
    first = {}
    key = lambda i: 2**63 if i is None else i
    for doc_id, text in rows:
        body = (text or "").encode()
        for i in range(len(body) - 49):
            first[body[i : i + 50]] = min(first.get(body[i : i + 50], 2**64), key(doc_id))
    out = []
    for doc_id, text in rows:
        body = (text or "").encode()
        keep = [True] * len(body)
        for i in range(len(body) - 49):
            if first[body[i : i + 50]] < key(doc_id):
                keep[i : i + 50] = [False] * 50
        spans = sum(not k and (i == 0 or keep[i - 1]) for i, k in enumerate(keep))
        out.append((doc_id, len(body), keep.count(False), spans, hashlib.sha256(bytes(b for b, k in zip(body, keep) if k)).hexdigest()))
    return sorted(out, key=str)


def documents(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("aeinorst", k=rng.randint(1, 5)))
    passages = [" ".join(word() for _ in range(rng.randint(8, 60))) for _ in range(8)] + ["ab" * 60, "x" * 130, "é" * 40]
    rows = []
    for i in range(90):
        parts = []
        for _ in range(rng.randint(0, 4)):
            text = rng.choice(passages)
            low = rng.randrange(len(text))
            parts += [text[low : low + rng.choice([45, 49, 50, 51, 90, 400])], " ".join(word() for _ in range(rng.randint(0, 9)))]
        rows.append((i, "".join(parts)))
    rows += [(200 + i, rows[rng.randrange(90)][1]) for i in range(15)]
    return [*rows, (300, None), (301, ""), (5, rows[7][1]), (5, rows[5][1]), (None, rows[9][1]), (None, passages[0] * 2), (302, passages[1] * 40)]


def test_removed_bytes_match_direct_search(spark):
    for seed, batch in ((1, "10000"), (2, "7"), (3, "1")):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        rows = documents(seed)
        docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, owner int").repartition(5)
        assert sorted((tuple(r) for r in repeat_digest(docs).collect()), key=str) == brute(rows)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert repeat_digest(docs.limit(0)).count() == 0


def test_texts_are_dealt_out_once(spark):
    docs = spark.createDataFrame(documents(1), "doc_id long, text string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = without_repeats(docs)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    dealt = [line for line in plan if "Exchange hashpartitioning(owner" in line and "REPARTITION_BY_COL" in line]
    readers = [step for step in ("_runs(", "_bodies(", "_cleaned(") if any(step in line for line in plan)]
    assert len(readers) == 3
    assert sum("ReusedExchange" not in line for line in dealt) == 1
