"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockside.session import checkpoint_root


def drop_finished_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files that no plan needs any more.

    It does so once the driver has collected the plans that made them, which
    can take longer than a job. Call this after a checkpoint of large data.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, label) for each node of ``edges`` (a, b): the least node it reaches.

    Alternates two steps until the edges stay the same. Each node points its
    larger neighbours to the least node near it, then its smaller ones.
    Stars form after a number of rounds that grows with the logarithm of the
    longest path. Edges never leave the cluster; every round is checkpointed,
    so that a lost executor costs one round.
    """
    checkpoint_root(edges.sparkSession)
    stars = edges.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        up = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = up.filter("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        down = large.join(least, "a")
        stars = (down.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b")))
                 .filter("a <> b").distinct().checkpoint())
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return stars.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
