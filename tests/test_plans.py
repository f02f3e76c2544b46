"""Physical plans: no Python in the hot path, pruned scans, no cartesian joins."""

from __future__ import annotations

import pytest

from dockside.plans import batch

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIRWISE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

BATCH_JOBS = [name for name in dir(batch) if not name.startswith("_") and callable(getattr(batch, name))
              and getattr(getattr(batch, name), "__module__", "") == batch.__name__]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_or_pairwise_nodes(spark, small_dir, name):
    text = plan_text(getattr(batch, name)(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)
    assert not any(node in text for node in PAIRWISE_NODES)


def test_lane_report_prunes_columns_and_broadcasts_carriers(spark, small_dir):
    df = batch.carrier_performance(spark, small_dir)
    df.collect()
    text = plan_text(df)
    assert "customer_region" not in text
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_scenarios_scan_orders_once(spark, small_dir):
    text = plan_text(batch.scenario_analysis(spark, small_dir))
    assert text.count("customer_orders.parquet") == 1
    assert "Generate explode" in text


def test_current_versions_limit_before_the_shuffle(spark, small_dir):
    text = plan_text(batch.daily_demand(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_stock_lookup_scans_orders_once(spark, small_dir):
    df = batch.order_stock_asof(spark, small_dir)
    df.collect()
    final = plan_text(df).split("== Initial Plan ==")[0]
    assert final.count("customer_orders.parquet") == 1
