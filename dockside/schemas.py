"""Declared schemas of the input tables, in file column order."""

from __future__ import annotations

from pyspark.sql import types as T

WAREHOUSES = T.StructType([
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("warehouse_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("daily_capacity_units", T.LongType()),
    T.StructField("labor_hours_available", T.LongType()),
])

CARRIERS = T.StructType([
    T.StructField("carrier_id", T.StringType()),
    T.StructField("carrier_name", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("contracted_sla_days", T.IntegerType()),
])

CUSTOMER_ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("customer_region", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("ordered_units", T.LongType()),
    T.StructField("promised_delivery_date", T.DateType()),
    T.StructField("actual_delivery_date", T.DateType()),
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("carrier_id", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("load_batch", T.LongType()),
])

INVENTORY = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("on_hand_units", T.LongType()),
    T.StructField("reorder_point", T.LongType()),
    T.StructField("unit_cost", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("load_batch", T.LongType()),
])

DEMAND_FORECAST = T.StructType([
    T.StructField("forecast_date", T.DateType()),
    T.StructField("sku", T.StringType()),
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("forecast_units", T.LongType()),
    T.StructField("actual_units", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("load_batch", T.LongType()),
])

SCENARIOS = T.StructType([
    T.StructField("scenario", T.StringType()),
    T.StructField("demand_multiplier", T.DoubleType()),
    T.StructField("capacity_multiplier", T.DoubleType()),
])

CARRIER_RISK = T.StructType([
    T.StructField("carrier_id", T.StringType()),
    T.StructField("delay_risk", T.DoubleType()),
])

WAREHOUSE_SURCHARGE = T.StructType([
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("surcharge", T.DoubleType()),
])

STOCK_FACTORS = T.StructType([
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("factor", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "customer_orders": CUSTOMER_ORDERS,
    "inventory": INVENTORY,
    "demand_forecast": DEMAND_FORECAST,
    "warehouses": WAREHOUSES,
    "carriers": CARRIERS,
    "scenarios": SCENARIOS,
    "carrier_risk": CARRIER_RISK,
    "warehouse_surcharge": WAREHOUSE_SURCHARGE,
    "stock_factors": STOCK_FACTORS,
}

# The five tables the report job cannot run without, in load order.
REPORT_INPUTS = ("customer_orders", "inventory", "demand_forecast", "warehouses", "carriers")

# Business keys of the three feeds; loaded_at orders the versions of a key.
FEED_KEYS: dict[str, tuple[str, ...]] = {
    "customer_orders": ("order_id",),
    "inventory": ("snapshot_date", "warehouse_id", "sku"),
    "demand_forecast": ("forecast_date", "sku", "warehouse_id"),
}
