"""Approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from dockside.operators.current import current_orders
from dockside.plans import batch
from dockside.sources.tables import load_tables


def test_delay_percentiles_rank_error(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
    got = {r["carrier_id"]: r for r in batch.approx_delay_percentiles(spark, folder).collect()}
    orders = current_orders(load_tables(spark, folder, ["customer_orders"])["customer_orders"])
    delays = (orders.filter(F.col("carrier_id").isNotNull() & F.col("actual_delivery_date").isNotNull()
                            & F.col("promised_delivery_date").isNotNull())
              .select("carrier_id", F.datediff("actual_delivery_date", "promised_delivery_date").alias("d"))
              .collect())
    by_carrier = {}
    for r in delays:
        by_carrier.setdefault(r["carrier_id"], []).append(r["d"])
    assert set(got) == set(by_carrier)
    for cid, values in by_carrier.items():
        values.sort()
        n = len(values)
        assert got[cid]["delivered_orders"] == n
        for q, col in [(0.5, "p50_delay_days"), (0.9, "p90_delay_days"), (0.99, "p99_delay_days")]:
            target = max(1, math.ceil(q * n))
            v = got[cid][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not a delay of {cid}"
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_distinct_skus_within_five_percent(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
    got = {r[0]: r[1] for r in batch.approx_distinct_skus_by_warehouse(spark, folder).collect()}
    feed = load_tables(spark, folder, ["customer_orders"])["customer_orders"]
    exact = {r[0]: r[1] for r in feed.filter(F.col("warehouse_id").isNotNull())
             .groupBy("warehouse_id").agg(F.countDistinct("sku")).collect()}
    assert set(got) == set(exact)
    for wh, n in exact.items():
        assert abs(got[wh] - n) <= max(0.05 * n, 5 if n < 100 else 0)


def test_top_skus_bounds(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
    got = {r[0]: r[1] for r in batch.approx_top_skus(spark, folder).collect()}
    orders = current_orders(load_tables(spark, folder, ["customer_orders"])["customer_orders"])
    per = {r[0]: (r[1] or 0) for r in orders.groupBy("sku").agg(F.sum("ordered_units")).collect()}
    total = sum(per.values())
    for sku, units in per.items():
        if units >= 0.0005 * total:
            assert sku in got
        if units < 0.0004 * total:
            assert sku not in got
    for sku, est in got.items():
        assert abs(est - per[sku]) <= 0.0001 * total
