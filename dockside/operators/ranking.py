"""Ranks and running totals without funnelling rows into one task.

A window with an ORDER BY and no PARTITION BY sends every row to a single
task. Here rows are range partitioned on the sort order instead; each range
partition is ranked locally, and the totals of all earlier partitions - one
small row per partition - are added as offsets. The partitioned rows are
checkpointed once, so the offsets and the local ranks see the same
partition of every row (range bounds are sampled, and two reads of an
unmaterialized range shuffle may sample differently).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockside.session import checkpoint_root


def ranked_running_total(df: DataFrame, order: Sequence[Column], value: str,
                         rank_col: str = "rank", total_col: str = "running_total",
                         num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank and a running sum of ``value`` in ``order``.

    ``order`` must be a total order over the rows (break ties explicitly),
    so the ranks are unique and the running totals repeatable.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    tagged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    per_part = tagged.groupBy("_part").agg(
        F.sum(value).alias("_psum"), F.count(F.lit(1)).alias("_pcnt"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a broadcast of at most n rows.
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_psum").over(before), F.lit(0)).alias("_off_sum"),
        F.coalesce(F.sum("_pcnt").over(before), F.lit(0)).alias("_off_cnt"),
    )
    joined = tagged.join(F.broadcast(offsets), "_part")
    local = Window.partitionBy("_part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return joined.withColumns({
        rank_col: (F.row_number().over(local) + F.col("_off_cnt")).cast("bigint"),
        total_col: F.sum(value).over(local) + F.col("_off_sum"),
    }).drop("_part", "_off_sum", "_off_cnt")


def running_total_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                         total_col: str = "running_total", num_partitions: int | None = None) -> DataFrame:
    """Add the running sum of ``value`` within each key, in ``order``.

    A key with many rows spans several range partitions, each of which sums up
    its own rows. Only the first key of a partition can have begun in an
    earlier one, so at most one total for each partition is carried over.
    ``order`` must be a total order within a key; values are not null.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    tagged = df.repartitionByRange(n, *keys, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (tagged.groupBy("_part", *keys).agg(F.sum(value).alias("_sum"))
               .select("_part", *keys, F.sum("_sum").over(earlier).alias("_carried"))
               .filter(F.col("_carried").isNotNull())
               .select(F.col("_part").alias("_to"), F.struct(*keys).alias("_key"), "_carried"))
    local = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per partition: a broadcast of at most n rows.
    joined = tagged.join(F.broadcast(carried), (F.col("_part") == F.col("_to")) & F.struct(*keys).eqNullSafe(F.col("_key")), "left")
    return joined.withColumn(total_col, F.sum(value).over(local) + F.coalesce("_carried", F.lit(0))).drop(
        "_part", "_to", "_key", "_carried")
