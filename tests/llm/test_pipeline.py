"""The corpus pipeline over sample tables with rows added for the test."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_root


def test_stages_take_effect(spark):
    folder = os.path.join(data_root(), "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    fine = docs.join(spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 1"), "doc_id").filter("n_chars > 900").orderBy("doc_id").first().text
    # Made up: near copies of one document, with an address that belongs to nobody.
    more = [(10_000 + i, f"{fine} write to someone{i}@mail.example.com", "en", "test", None) for i in range(3)] + [(None, None, None, None, None)]
    docs = docs.union(spark.createDataFrame(more, docs.schema))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = stage(spark, docs, folder).select("*").checkpoint()
        assert docs.columns == columns
        assert 0.5 * before < docs.count() <= before, name
    assert docs.filter(F.col("doc_id") >= 10_000).count() <= 1
    assert docs.filter(F.contains("text", F.lit("@mail"))).count() == 0
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert all(stage(spark, docs.limit(0), folder).count() == 0 for _, stage in corpus_pipeline.STAGES)
