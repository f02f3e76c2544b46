"""Hand-worked cases that the sample tables don't hold; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from dockside import session
from dockside.operators import capacity, planning
from dockside.plans import history_jobs, io_jobs
from dockside.schemas import SCHEMAS


def test_backlog_covers_warehouses_that_ordered_outside_the_period(spark):
    daily = spark.createDataFrame([("W1", dt.date(2026, 4, 5), 9), ("W2", dt.date(2026, 1, 1), 25)],
                                  "warehouse_id string, order_date date, ordered_units long")
    sites = spark.createDataFrame([("W1", 10), ("W2", 10), ("W3", 10), ("W4", None)], "warehouse_id string, daily_capacity_units long")
    rows = {(r.warehouse_id, r.day): r for r in capacity.capacity_backlog(daily, sites).collect()}
    assert {w for w, _ in rows} == {"W1", "W2"} and len(rows) == 180
    assert {r.backlog_units for (w, _), r in rows.items() if w == "W1"} == {0}
    assert [rows["W2", dt.date(2026, 1, d)].backlog_units for d in (1, 2, 3)] == [15, 5, 0]


def test_any_number_of_scenarios(spark):
    daily = spark.createDataFrame([("W1", dt.date(2026, 1, 1), 10)], "warehouse_id string, order_date date, ordered_units long")
    sites = spark.createDataFrame([("W1", 100)], "warehouse_id string, daily_capacity_units long")
    rules = spark.createDataFrame([(f"s{i}", 1.0, 1.0) for i in range(10_001)] + [("s0", 1.0, 1.0)],
                                  "scenario string, demand_multiplier double, capacity_multiplier double")
    assert capacity.scenario_days(daily, sites, rules).count() == 10_002


def test_snapshot_grid_has_every_key_once(spark):
    sites = spark.createDataFrame([("A",), ("B",), ("B",), (None,)], "warehouse_id string")
    stock = spark.createDataFrame([("x",), ("y",), ("x",), (None,)], "sku string")
    got = planning.snapshot_grid(sites, stock, dt.date(2026, 1, 1), dt.date(2026, 1, 3)).collect()
    assert len(got) == len(set(got)) == 2 * 2 * 3


@pytest.mark.parametrize("job, table", [("orders_quarantine", "customer_orders"), ("inventory_quarantine", "inventory"),
                                        ("forecast_quarantine", "demand_forecast")])
def test_an_empty_feed_quarantines_nothing(spark, small_dir, scratch, job, table):
    for name in ("warehouses", "carriers"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), scratch)
    spark.createDataFrame([], SCHEMAS[table]).write.parquet(f"{scratch}/{table}.parquet")
    assert getattr(history_jobs, job)(spark, scratch).count() == 0


def test_charts_need_no_stock_feed(spark, small_dir, scratch):
    for name in ("customer_orders", "demand_forecast", "warehouses", "carriers"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), scratch)
    assert io_jobs.chart_export(spark, scratch).count() == 3


def test_reports_run_on_exported_csv_tables(spark, small_dir, scratch):
    io_jobs.raw_table_export(spark, small_dir, scratch).collect()
    summary = lambda folder: sorted(map(tuple, io_jobs.report_run(spark, folder).collect()))
    assert summary(scratch) == summary(small_dir)


def test_a_cluster_needs_a_shared_checkpoint_folder():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)
        getConf = staticmethod(dict)

    class Session:
        sparkContext, conf = Context(), {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_root(Session())
