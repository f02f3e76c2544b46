"""Held-out accuracy of the quality votes, and odd texts."""

from __future__ import annotations

import os

from dockside.llm import queries
from dockside.llm.quality_votes import fitted, quality_score
from tests.conftest import data_root


def test_held_out_accuracy(spark):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = queries.document_quality(spark, folder).filter("held_out").join(labels, "doc_id").select("predicted", "quality", "score").collect()
    right = {q: [r.predicted == q for r in got if r.quality == q] for q in (0, 1)}
    shares = {q: sum(own) / len(own) for q, own in right.items()}
    assert len(got) > 500 and shares[0] > 0.9 and shares[1] > 0.97, shares


def test_odd_texts(spark):
    texts = [None, "", "a", "fine words stand here. " * 9, "BAD!! BAD!! " * 9, "x" * 2_000_000] * 3
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)] + [(None, "a", 5), (3, "b", 5)],
                                 "doc_id int, text string, label int").repartition(3)
    labels = spark.createDataFrame([(3, 1), (4, 0), (4, 0), (9, 1), (10, 0), (None, 1), (0, None)], "doc_id int, quality int")
    votes = fitted(docs, labels)
    scores = docs.select("doc_id", quality_score(docs, votes).alias("s")).collect()
    assert len(scores) == len(texts) + 2 and all(0 <= r.s <= 1 for r in scores)
    none = fitted(docs, labels.limit(0))
    assert {r.s for r in docs.select(quality_score(docs, none).alias("s")).collect()} == {0.5}
    assert docs.limit(0).select(quality_score(docs, votes)).count() == 0
    assert fitted(docs.limit(0), labels).labels.size == 0
