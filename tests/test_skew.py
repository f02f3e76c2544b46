"""Hot keys: one order arriving thousands of times, one site shipping a third
of all orders. Results must equal the reference queries exactly."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from dockside.operators.products import every_pair
from tests.conftest import TABLES


@pytest.fixture(scope="module")
def skewed(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    orders = spark.read.parquet(os.path.join(small_dir, "customer_orders.parquet"))
    hot_order = orders.orderBy("order_id", "loaded_at").limit(1)
    copies = hot_order.withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(5000)))).drop("_n")
    busy = orders.select("warehouse_id").where(F.col("warehouse_id").isNotNull()).orderBy("warehouse_id").first()[0]
    moved = orders.withColumn(
        "warehouse_id",
        F.when(F.abs(F.xxhash64("order_id")) % 3 == 0, F.lit(busy)).otherwise(F.col("warehouse_id")))
    moved.unionByName(copies).repartition(6).write.parquet(os.path.join(folder, "customer_orders.parquet"))
    for t in TABLES:
        if t != "customer_orders":
            spark.read.parquet(os.path.join(small_dir, f"{t}.parquet")).write.parquet(
                os.path.join(folder, f"{t}.parquet"))
    return folder


@pytest.mark.parametrize("n_rows, n_parameters", [(7, 3), (400, 2500), (5, 0), (0, 5)])
def test_every_pair_meets_once(spark, n_rows, n_parameters):
    rows = spark.range(n_rows).withColumnRenamed("id", "r")
    parameters = spark.range(n_parameters).withColumnRenamed("id", "p")
    got = every_pair(rows, parameters).agg(F.count("*"), F.count_distinct("r", "p")).first()
    assert tuple(got) == (n_rows * n_parameters,) * 2
