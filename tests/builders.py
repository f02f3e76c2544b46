"""Small input tables built in tests, typed with the declared schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dockside.schemas import SCHEMAS
from dockside.sources.tables import conform
from dockside.sources.versioned import VersionedTable

LOADED = dt.datetime(2026, 4, 1, 6, 0, 0)


def d(text: str | None):
    return None if text in (None, "") else dt.date.fromisoformat(text)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return conform(spark.createDataFrame(rows, SCHEMAS[name]), SCHEMAS[name])


def orders(spark, rows):
    """Rows of (order_id, order_date, region, sku, units, promised, actual, warehouse, carrier[, loaded_at, batch])."""
    full = []
    for r in rows:
        base = (r[0], d(r[1]), r[2], r[3], r[4], d(r[5]), d(r[6]), r[7], r[8])
        extra = tuple(r[9:]) if len(r) > 9 else (LOADED, 1)
        full.append(base + extra)
    return table(spark, "customer_orders", full)


def snapshots(spark, rows):
    """Rows of (date, warehouse, sku, on_hand, reorder_point, unit_cost[, loaded_at, batch])."""
    full = []
    for r in rows:
        extra = tuple(r[6:]) if len(r) > 6 else (LOADED, 1)
        full.append((d(r[0]), r[1], r[2], r[3], r[4], r[5]) + extra)
    return table(spark, "inventory", full)


def forecasts(spark, rows):
    """Rows of (date, sku, warehouse, forecast_units, actual_units[, loaded_at, batch])."""
    full = []
    for r in rows:
        extra = tuple(r[5:]) if len(r) > 5 else (LOADED, 1)
        full.append((d(r[0]), r[1], r[2], r[3], r[4]) + extra)
    return table(spark, "demand_forecast", full)


def stop_after(monkeypatch, method: str, calls: int) -> None:
    """Let a versioned table's method fail after some calls, as when the job is stopped."""
    real, left = getattr(VersionedTable, method), [calls]

    def limited(*args, **kwargs):
        if not left[0]:
            raise RuntimeError("stopped by the test")
        left[0] -= 1
        return real(*args, **kwargs)

    monkeypatch.setattr(VersionedTable, method, limited)
