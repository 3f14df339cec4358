"""Exact duplicates: grouping, choice of the kept row, and forced fingerprint clashes."""

import hashlib
from collections import defaultdict

import pyarrow as pa
import pytest

from loanlens.llm import exact_dedup
from loanlens.llm.exact_dedup import exact_groups, without_copies

ROWS = [(1, "same text"), (2, "same text"), (3, "other"), (4, None), (5, ""), (6, "Same text"), (7, "other"), (7, "other"), (8, "é" * 70_000),
        (9, "é" * 70_000), (10, "é" * 69_999 + "è"), (None, "same text"), (None, "lone"), (11, "x" * 9), (12, "y" * 9)]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    out = []
    for doc_id, text in rows:
        ids = groups[text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        out.append((doc_id, keep, len(ids), hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("bits", [64, 1])
def test_groups_match_brute_force(spark, bits):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    got = exact_groups(docs, bits=bits).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == expected(ROWS)
    kept = [r.text_sha256 for r in got if r.kept]
    assert len(kept) == len(set(kept)) == len({t or "" for _, t in ROWS})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_fingerprint_of_pieces_combines(monkeypatch):
    text = "wörter und zeichen " * 50
    whole = exact_dedup.fingerprints(pa.array(["a", text, None]))
    monkeypatch.setattr(exact_dedup, "SLICE_BYTES", 64)
    assert exact_dedup.fingerprints(pa.array(["a", text, None])).tolist() == whole.tolist()


def test_kept_rows_have_their_columns(spark):
    docs = spark.createDataFrame([(i, t, f"p{i}", 1.5, 7) for i, t in ROWS], "doc_id long, text string, print string, size double, own_text int")
    out = without_copies(docs)
    assert out.columns == docs.columns and out.exceptAll(docs).count() == 0
    rows = out.collect()
    assert sorted(r.text or "" for r in rows) == sorted({t or "" for _, t in ROWS})
    assert exact_groups(docs.limit(0)).count() == 0
