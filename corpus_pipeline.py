"""Prepare a corpus for training: from raw documents to packed token sequences.

``STAGES`` lists the steps in order. Each takes a session, the documents that
the step before left, and the folder of the other tables. All but the last
return documents with their columns. ``run`` writes each step's result to the
shared checkpoint folder and reads it for the next, so a failure costs one
step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockside.llm import queries
from dockside.llm.jaccard_join import one_of_each_group
from dockside.llm.packing import packed
from dockside.llm.personal_data import with_personal_data
from dockside.llm.quality_votes import fitted, quality_score
from dockside.session import run_folder


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the votes of labelled ones call good."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return docs.filter(quality_score(docs, fitted(docs, labels)) >= queries.GOOD)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_group(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return (with_personal_data(docs, clean="text").withColumn("n_chars", F.length("text").cast("long"))
            .select(docs.columns))


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents, packed into sequences beside texts that resemble them."""
    return packed(docs, queries.word_vocabulary())


STAGES = [
    ("quality", good_quality),
    ("near copies", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed corpus of the ``documents`` in a folder."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
