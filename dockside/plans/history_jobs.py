"""Batch jobs that maintain current-state and history tables from the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockside.operators import history
from dockside.operators.quality import QUARANTINE_COLUMNS, tag_forecasts, tag_orders, tag_snapshots
from dockside.session import run_folder
from dockside.sources.tables import load_tables


def _root(spark, name, root):
    return root or run_folder(spark, name)


def orders_upsert(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge the order feed into the current orders table and return it."""
    feed = load_tables(spark, tables_dir, ["customer_orders"])["customer_orders"]
    return history.upsert_feed(spark, "customer_orders", feed, _root(spark, "orders-current", table_root))


def inventory_upsert(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge the stock snapshot feed into the current snapshot table."""
    feed = load_tables(spark, tables_dir, ["inventory"])["inventory"]
    return history.upsert_feed(spark, "inventory", feed, _root(spark, "inventory-current", table_root))


def forecast_upsert(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge the forecast feed into the current forecast table."""
    feed = load_tables(spark, tables_dir, ["demand_forecast"])["demand_forecast"]
    return history.upsert_feed(spark, "demand_forecast", feed, _root(spark, "forecast-current", table_root))


def order_version_history(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Write the order history table, one row per arrived version."""
    feed = load_tables(spark, tables_dir, ["customer_orders"])["customer_orders"]
    return history.merge_history(spark, feed, _root(spark, "orders-history", table_root))


def orders_incremental_load(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Append the order feed batch by batch into the raw history table."""
    feed = load_tables(spark, tables_dir, ["customer_orders"])["customer_orders"]
    return history.incremental_load(spark, feed, _root(spark, "orders-raw", table_root))


def _quarantine(spark, tagged: DataFrame, columns: list[str], out: str) -> DataFrame:
    # One pass writes both outputs: rows land under outcome=clean or
    # outcome=quarantined; clean plus quarantined is the input exactly.
    from pyspark.sql import functions as F

    labelled = tagged.withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantined")))
    labelled.write.partitionBy("outcome").parquet(out)
    return spark.read.schema(labelled.schema).parquet(out).filter(F.col("outcome") == "quarantined").select(*columns)


def orders_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = load_tables(spark, tables_dir, ["customer_orders", "carriers", "warehouses"])
    tagged = tag_orders(t["customer_orders"], t["carriers"], t["warehouses"])
    return _quarantine(spark, tagged, QUARANTINE_COLUMNS["customer_orders"],
                       out_dir or run_folder(spark, "orders-validated"))


def inventory_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = load_tables(spark, tables_dir, ["inventory", "warehouses"], nan_as_null=False)
    tagged = tag_snapshots(t["inventory"], t["warehouses"])
    return _quarantine(spark, tagged, QUARANTINE_COLUMNS["inventory"],
                       out_dir or run_folder(spark, "inventory-validated"))


def forecast_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = load_tables(spark, tables_dir, ["demand_forecast", "warehouses"])
    tagged = tag_forecasts(t["demand_forecast"], t["warehouses"])
    return _quarantine(spark, tagged, QUARANTINE_COLUMNS["demand_forecast"],
                       out_dir or run_folder(spark, "forecast-validated"))
