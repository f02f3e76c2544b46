"""Streaming jobs over the input tables' folder.

Each reads its feed as a stream, runs it to the end of the available files,
and returns the resulting table. State and checkpoints live under a fresh
folder in the session's shared checkpoint folder unless given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockside.operators import capacity, delivery, forecast
from dockside.schemas import FEED_KEYS, SCHEMAS
from dockside.session import run_folder
from dockside.sources.tables import load_tables
from dockside.sources.versioned import VersionedTable
from dockside.streaming.feeds import read_feed_stream
from dockside.streaming.reorder_alerts import alerts_in_force, run_reorder_alerts
from dockside.streaming.retractions import Publish, read_partials, run_retraction_stream, signed_contributions
from dockside.streaming.upserts import read_current, read_report, run_stream_merge


def _store(spark: SparkSession, name: str, store_root: str | None) -> str:
    return store_root or run_folder(spark, name)


def _merge_feed(spark, tables_dir, feed, store, derived=None, max_files_per_trigger=None):
    stream = read_feed_stream(spark, tables_dir, feed, max_files_per_trigger)
    run_stream_merge(spark, stream, FEED_KEYS[feed], store, f"{store}/_checkpoint", derived)


def _current(spark: SparkSession, store: str, feed: str) -> DataFrame:
    rows = read_current(spark, store)
    return spark.createDataFrame([], SCHEMAS[feed]) if rows is None else rows


def stream_order_upsert(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge the order feed stream into the current orders table."""
    store = _store(spark, "stream-orders", store_root)
    _merge_feed(spark, tables_dir, "customer_orders", store)
    return _current(spark, store, "customer_orders")


def stream_inventory_upsert(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge the stock snapshot stream into the current snapshot table."""
    store = _store(spark, "stream-inventory", store_root)
    _merge_feed(spark, tables_dir, "inventory", store)
    return _current(spark, store, "inventory")


def stream_forecast_accuracy(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Forecast accuracy per pair, kept by retraction as forecast rows stream in.

    A forecast key counts once, in its latest arrival; a late restatement
    takes back the earlier values of that key.
    """
    store = _store(spark, "stream-forecast-accuracy", store_root)
    stream = read_feed_stream(spark, tables_dir, "demand_forecast").select(
        "forecast_date", "sku", "warehouse_id", "loaded_at",
        F.coalesce("actual_units", F.lit(0).cast("bigint")).alias("actual_units"),
        F.coalesce("forecast_units", F.lit(0).cast("bigint")).alias("forecast_units"))
    signed = signed_contributions(stream, FEED_KEYS["demand_forecast"], "loaded_at",
                                  ["actual_units", "forecast_units"])
    run_retraction_stream(spark, signed, ["warehouse_id", "sku"], ["actual_units", "forecast_units"],
                          store, f"{store}/_checkpoint")
    totals = read_partials(spark, store, "warehouse_id string, sku string, _n bigint, "
                                         "actual_units bigint, forecast_units bigint")
    return forecast.accuracy_from_totals(totals)


def _order_stream(spark, tables_dir, contributions):
    return contributions(read_feed_stream(spark, tables_dir, "customer_orders"))


def stream_carrier_performance(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Lane performance kept by retraction: a newer version of an order takes
    back its old contribution and adds the new one."""
    store = _store(spark, "stream-carrier-performance", store_root)
    carriers = load_tables(spark, tables_dir, ["carriers"])["carriers"]
    stream = _order_stream(spark, tables_dir, delivery.lane_contributions)
    signed = signed_contributions(stream, ["order_id"], "loaded_at",
                                  ["warehouse_id", "carrier_id", *delivery.LANE_MEASURES])
    run_retraction_stream(spark, signed, ["warehouse_id", "carrier_id"], delivery.LANE_MEASURES,
                          store, f"{store}/_checkpoint")
    partials = read_partials(spark, store, "warehouse_id string, carrier_id string, _n bigint, "
                                           "_units bigint, _on_time bigint, _delay_sum bigint, _delay_n bigint")
    return delivery.lanes_from_partials(partials.withColumnRenamed("_n", "_orders"), carriers)


def _daily_contributions(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "loaded_at", "warehouse_id", "order_date",
                         F.coalesce("ordered_units", F.lit(0).cast("bigint")).alias("ordered_units"))


def _daily_from_partials(partials: DataFrame) -> DataFrame:
    return partials.filter(F.col("warehouse_id").isNotNull()).select(
        "warehouse_id", "order_date", "ordered_units", F.col("_n").alias("orders"))


def _stored_daily(spark: SparkSession, store: str) -> DataFrame:
    return _daily_from_partials(read_partials(
        spark, store, "warehouse_id string, order_date date, _n bigint, ordered_units bigint"))


def _run_daily(spark: SparkSession, tables_dir: str, store: str, publish: Publish | None = None) -> None:
    stream = _order_stream(spark, tables_dir, _daily_contributions)
    signed = signed_contributions(stream, ["order_id"], "loaded_at", ["warehouse_id", "order_date", "ordered_units"])
    run_retraction_stream(spark, signed, ["warehouse_id", "order_date"], ["ordered_units"],
                          store, f"{store}/_checkpoint", publish)


def stream_daily_demand(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Daily units per warehouse kept by retraction, late rows updating past days."""
    store = _store(spark, "stream-daily-demand", store_root)
    _run_daily(spark, tables_dir, store)
    return _stored_daily(spark, store)


def alerts_from_daily(daily: DataFrame, warehouses: DataFrame) -> DataFrame:
    baseline = F.col("scenario") == capacity.STANDARD_SCENARIOS[0][0]
    days = capacity.scenario_days(daily, warehouses).filter(baseline)
    return days.filter(F.col("capacity_risk_flag") == capacity.HIGH_RISK).select(
        "warehouse_id", "order_date", "ordered_units", "daily_capacity_units", "utilization_percent")


def alert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns the alerts ``before`` into those ``after``: raised, withdrawn or updated.

    A withdrawn alert keeps the figures it last had.
    """
    key = ["warehouse_id", "order_date"]
    both = before.select(*key, F.struct("*").alias("old")).join(after.select(*key, F.struct("*").alias("new")), key, "full")
    change = (F.when(F.col("old").isNull(), "raised").when(F.col("new").isNull(), "withdrawn")
              .when(F.col("old") != F.col("new"), "updated"))
    return both.select(change.alias("change"), F.coalesce("new", "old").alias("alert")).filter(
        "change is not null").select("change", "alert.*")


def stream_capacity_alerts(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """High-risk warehouse-day alerts from streamed daily totals.

    Each micro-batch writes the alerts that it raises, withdraws or updates
    to the versioned table ``alert_changes`` in the store. The result is the
    alerts that stand at the end.
    """
    store = _store(spark, "stream-capacity-alerts", store_root)
    warehouses = load_tables(spark, tables_dir, ["warehouses"])["warehouses"]
    changes = VersionedTable(spark, f"{store}/alert_changes")

    def publish(before: DataFrame | None, after: DataFrame, batch: str) -> None:
        if any(note == batch for _, _, note in changes.log_entries()):
            return
        old, new = (alerts_from_daily(_daily_from_partials(p), warehouses)
                    for p in (after.limit(0) if before is None else before, after))
        changes.commit(alert_changes(old, new), note=batch)

    _run_daily(spark, tables_dir, store, publish)
    return alerts_from_daily(_stored_daily(spark, store), warehouses)


def stream_late_deliveries(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Orders whose latest version was delivered after its promised date."""
    store = _store(spark, "stream-late-deliveries", store_root)
    _merge_feed(spark, tables_dir, "customer_orders", store, {"late_deliveries": delivery.late_deliveries})
    return read_report(spark, store, "late_deliveries")


def stream_reorder_alerts(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Pairs below their reorder point, and since when, kept as snapshots stream in.

    Raised, updated and withdrawn alerts are appended to ``changes`` in the
    store as each batch ends. The result is the alerts in force at the end.
    """
    store = _store(spark, "stream-reorder-alerts", store_root)
    run_reorder_alerts(spark, read_feed_stream(spark, tables_dir, "inventory"), store)
    return alerts_in_force(spark, store)
