"""The corpus pipeline from raw documents to ids, on small made-up documents."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture()
def folder(spark, sf001, scratch_dir):
    """The given tables with planted copies, near copies and benchmark passages, and columns with unhelpful names."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    bench = spark.read.parquet(f"{sf001}/benchmark.parquet")
    long = docs.where(F.length("text") > 2000).orderBy("doc_id").select("text").first().text
    passage = bench.where(F.size(F.split("text", " ")) > 15).orderBy("item_id").first().text
    planted = [(900_001, long), (900_002, long), (900_003, f"{long} one more"), (900_004, f"{long} {passage}"), (900_005, None), (None, long)]
    rows = spark.createDataFrame(planted, "doc_id long, text string")
    docs.unionByName(rows, allowMissingColumns=True).withColumns({"_own_text": F.lit(1), "team": F.lit("x")}).write.parquet(f"{scratch_dir}/documents.parquet")
    for name in ("benchmark", "labels"):
        os.symlink(f"{sf001}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def test_stages_keep_clean_documents_once(spark, folder, monkeypatch):
    seen, stages = {}, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        def counted(spark, docs, sf_dir, name=name, stage=stage):
            out = stage(spark, docs, sf_dir).cache()
            assert out.columns == docs.columns
            seen[name] = docs.count(), out.count()
            return out

        stages.append((name, counted))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages, corpus_pipeline.STAGES[-1]])
    out = corpus_pipeline.run(spark, folder)
    assert out.columns[-1] == "ids" and out.where("ids is null").count() == 0
    kept = {r.doc_id for r in out.select("doc_id").collect()}
    assert len(kept & {900_001, 900_002, 900_003, 900_004, None}) <= 1
    assert out.groupBy("text").count().where("count > 1").count() == 0
    assert all(after <= before for before, after in seen.values()) and all(after > before / 2 for before, after in seen.values())
