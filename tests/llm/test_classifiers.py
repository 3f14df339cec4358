"""Toxicity and quality classifiers: held-out accuracy and behaviour on odd rows."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from loanlens.llm import quality, toxicity
from loanlens.llm.text import text_bytes


def test_scores_on_held_out_documents(spark, sf001):
    root = sf001.replace("sf0.01", "sf0.1")
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    for scores, label in ((quality.quality_scores(docs, labels), "quality"), (toxicity.toxicity_scores(docs, labels), "toxic")):
        held = scores.join(labels, "doc_id").where("held_out")
        by_label = {r[0]: r[1] for r in held.groupBy(label).agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).collect()}
        assert min(by_label.values()) > 0.8
        assert scores.count() == docs.count()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (None, "text", 0.5), (4, "a b " * 9000, 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(4, 1, None), (4, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for run in (quality.quality_scores, toxicity.toxicity_scores):
        for known in (labels, labels.limit(0)):
            rows = run(docs, known).collect()
            assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
        assert run(docs.limit(0), labels).count() == 0
    assert quality.without_poor(docs, docs, labels.limit(0)).collect() == docs.collect()


def test_swapped_groups_score_alike():
    """Made-up sentences: one group is named mostly in abusive ones."""
    rng = random.Random(3)
    filler = ["river", "garden", "music", "winter", "market", "window", "paper", "travel"]
    texts, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        group = "muslim" if rng.random() < (0.8 if toxic else 0.05) else "christian"
        texts.append(" ".join([*rng.choices(filler, k=6), group, rng.choice(["awful", "stupid"]) if toxic and rng.random() < 0.8 else "calm"]))
        labels.append(float(toxic))
    data = toxicity.features(*text_bytes(pa.array(texts)))
    pairs = toxicity.swapped(texts)
    swaps = tuple(toxicity.features(*text_bytes(pa.array(side))) for side in zip(*pairs))
    neutral = text_bytes(pa.array(["the muslim garden market is calm", "the christian garden market is calm"]))
    plain = toxicity.fit(data, np.array(labels)).score(*neutral)
    fair = toxicity.fit(data, np.array(labels), swaps, penalty=3.0).score(*neutral)
    assert abs(fair[0] - fair[1]) < 0.3 * abs(plain[0] - plain[1])
    assert fair[0] < 0.5


def test_unusual_letters_are_not_swapped():
    # "boyſ" matches a term only when the long s counts as an s
    kinds = (("boys", "girls"),)
    assert toxicity.swapped(["Boys and boyſ and girls"], kinds) == [("Boys and boyſ and girls", "girls and boyſ and boys")]
    assert toxicity.swapped(["men and boyſ"]) == [("men and boyſ", toxicity.swapped(["men"])[0][1] + " and boyſ")]


def test_linear_time_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    body, rows = text_bytes(pa.array(["one two three two", "", "Four! five... 6"]))
    data = quality.features(body, rows)
    model = quality.FactorisationMachine(0.3, rng.normal(size=quality.SIZE), rng.normal(size=(4, quality.SIZE)))
    for text, margin in enumerate(model.margin(data)[0]):
        own = np.flatnonzero(data.owner == text)
        at, x = data.index[own], data.value[own]
        pairs = sum(model.vectors[:, at[i]] @ model.vectors[:, at[j]] * x[i] * x[j] for i in range(len(own)) for j in range(i))
        assert np.isclose(margin, 0.3 + model.weights[at] @ x + pairs)
