"""Batch report jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the tables (one
``<name>.parquet`` dataset per table), reads only the tables it needs, and
returns a lazy DataFrame. Apart from jobs that checkpoint an intermediate
result, nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockside.functions import sum0
from dockside.operators import capacity, delivery, demand, forecast, inventory, planning, quality, restatement, supply
from dockside.operators.current import current_forecasts, current_orders, current_snapshots
from dockside.plans.scorecard import scorecard
from dockside.session import checkpoint_root
from dockside.sources.tables import load_tables


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return current_orders(load_tables(spark, folder, ["customer_orders"])["customer_orders"])


def _snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return current_snapshots(load_tables(spark, folder, ["inventory"])["inventory"])


def _forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return current_forecasts(load_tables(spark, folder, ["demand_forecast"])["demand_forecast"])


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load_tables(spark, folder, [name])[name]


# Delivery performance

def carrier_performance(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.carrier_performance(_orders(spark, folder), _table(spark, folder, "carriers"))


def carrier_performance_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.carrier_performance_monthly(_orders(spark, folder), _table(spark, folder, "carriers"))


def order_delivery_status(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.order_delivery_status(_orders(spark, folder))


def otif_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.otif_by_carrier(carrier_performance(spark, folder))


def otif_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.otif_by_warehouse(_orders(spark, folder))


def otif_by_customer_region(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.otif_by_customer_region(_orders(spark, folder))


def lane_delay_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.lane_delay_distribution(_orders(spark, folder))


def order_cycle_time(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.order_cycle_time(_orders(spark, folder))


def open_late_orders(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.open_late_orders(_orders(spark, folder))


def carrier_rank_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.carrier_rank_by_warehouse(carrier_performance(spark, folder))


def approx_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.approx_delay_percentiles(_orders(spark, folder))


def lane_delay_rate_vs_rule(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ["carrier_risk", "warehouse_surcharge"])
    return delivery.lane_delay_rate_vs_rule(_orders(spark, folder), t["carrier_risk"], t["warehouse_surcharge"])


# Stock

def sku_demand(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.sku_demand(_orders(spark, folder))


def stock_profile(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.stock_profile(_snapshots(spark, folder))


def inventory_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.inventory_kpis(_snapshots(spark, folder), _orders(spark, folder))


def stock_below_reorder_days(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.stock_below_reorder_days(_snapshots(spark, folder))


def stockout_days(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.stockout_days(_snapshots(spark, folder))


def snapshot_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.snapshot_gaps(_table(spark, folder, "inventory"))


def demand_without_stock(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.demand_without_stock(_orders(spark, folder), _table(spark, folder, "inventory"))


def days_of_cover(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.days_of_cover(_snapshots(spark, folder), _orders(spark, folder))


def inventory_value_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.inventory_value_by_warehouse(inventory_kpis(spark, folder))


def top_turnover_skus(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.top_turnover_skus(inventory_kpis(spark, folder))


def order_stock_asof(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.order_stock_asof(_orders(spark, folder), _snapshots(spark, folder))


# Forecasts

def forecast_totals(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_totals(_forecasts(spark, folder))


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_accuracy(_forecasts(spark, folder))


def forecast_accuracy_risks(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_accuracy_risks(forecast_accuracy(spark, folder))


def weekly_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.weekly_forecast_accuracy(_forecasts(spark, folder))


def forecast_bias(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_bias(_forecasts(spark, folder))


def forecast_actuals_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_actuals_reconciliation(
        _forecasts(spark, folder), planning.daily_actuals(_orders(spark, folder)))


# Capacity

def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.daily_demand(_orders(spark, folder))


def daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    return _daily(spark, folder)


def scenario_days(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.scenario_days(_daily(spark, folder), _table(spark, folder, "warehouses"))


def scenario_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.scenario_analysis(scenario_days(spark, folder))


def custom_scenario_analysis(spark: SparkSession, folder: str) -> DataFrame:
    days = capacity.scenario_days(_daily(spark, folder), _table(spark, folder, "warehouses"), _table(spark, folder, "scenarios"))
    return capacity.scenario_analysis(days)


def scenario_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.scenario_utilization(scenario_analysis(spark, folder))


def capacity_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.capacity_backlog(_daily(spark, folder), _table(spark, folder, "warehouses"))


def high_risk_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.high_risk_streaks(scenario_days(spark, folder))


def peak_utilization_days(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.peak_utilization_days(scenario_days(spark, folder))


def rolling_demand_7d(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.rolling_demand_7d(_daily(spark, folder))


# Demand analytics

def monthly_units_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return demand.monthly_units_rollup(_orders(spark, folder))


def monthly_demand_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return demand.monthly_demand_pivot(_orders(spark, folder))


def sku_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    return demand.sku_abc_classes(_orders(spark, folder))


def approx_top_skus(spark: SparkSession, folder: str) -> DataFrame:
    return demand.approx_top_skus(_orders(spark, folder))


def region_flows(spark: SparkSession, folder: str) -> DataFrame:
    return demand.region_flows(_orders(spark, folder), _table(spark, folder, "warehouses"))


def approx_distinct_skus_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return demand.approx_distinct_skus_by_warehouse(_table(spark, folder, "customer_orders"))


# Planning rules

def promise_dates(spark: SparkSession, folder: str) -> DataFrame:
    return planning.promise_dates(_orders(spark, folder), _table(spark, folder, "carriers"))


def lane_delay_risk(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ["carrier_risk", "warehouse_surcharge"])
    return planning.lane_delay_risk(_orders(spark, folder), t["carrier_risk"], t["warehouse_surcharge"])


def delivery_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ["carrier_risk", "warehouse_surcharge"])
    return planning.delivery_outcomes(_orders(spark, folder), t["carrier_risk"], t["warehouse_surcharge"])


def calendar_spine(spark: SparkSession, folder: str) -> DataFrame:
    return planning.calendar_spine(_orders(spark, folder))


def snapshot_grid(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ["warehouses", "inventory"])
    return planning.snapshot_grid(t["warehouses"], t["inventory"])


def seasonal_stock(spark: SparkSession, folder: str) -> DataFrame:
    return planning.seasonal_stock(_snapshots(spark, folder), _table(spark, folder, "stock_factors"))


def daily_actuals(spark: SparkSession, folder: str) -> DataFrame:
    return planning.daily_actuals(_orders(spark, folder))


def factor_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return planning.factor_forecast(planning.daily_actuals(_orders(spark, folder)))


# Scorecard

def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The scorecard from one pass over the orders, whose daily lane figures are checkpointed."""
    t = load_tables(spark, folder)
    checkpoint_root(spark)
    lanes = delivery.lane_days(current_orders(t["customer_orders"])).checkpoint()
    totals = lanes.agg(sum0("_rows").alias("orders"), sum0("_units").alias("units"))
    daily = capacity.daily_demand(lanes.withColumnRenamed("_units", "ordered_units"))
    return scorecard(
        totals, delivery.lanes_from_partials(lanes, t["carriers"]),
        forecast.forecast_accuracy(current_forecasts(t["demand_forecast"])),
        inventory.stock_status(current_snapshots(t["inventory"])),
        capacity.scenario_analysis(capacity.scenario_days(daily, t["warehouses"])))


# Feed quality

FEEDS = ("customer_orders", "inventory", "demand_forecast")
ALL_TABLES = ("customer_orders", "inventory", "demand_forecast", "warehouses", "carriers",
              "scenarios", "carrier_risk", "warehouse_surcharge", "stock_factors")


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_rows_report(load_tables(spark, folder, FEEDS, nan_as_null=False))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_profile(load_tables(spark, folder, ALL_TABLES, nan_as_null=False))


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals_report(load_tables(spark, folder, FEEDS))


# Models

def demand_forecast_model(spark: SparkSession, folder: str) -> DataFrame:
    from dockside.operators import models
    return models.demand_forecast_model(_orders(spark, folder), _forecasts(spark, folder))


def delivery_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    from dockside.operators import models
    t = load_tables(spark, folder, ["carriers", "warehouses"])
    return models.delivery_delay_model(_orders(spark, folder), t["carriers"], t["warehouses"])


# Further reports

def warehouse_utilization_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.warehouse_utilization_monthly(scenario_days(spark, folder))


def carrier_mode_performance(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.carrier_mode_performance(_orders(spark, folder), _table(spark, folder, "carriers"))


def capacity_headroom_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.capacity_headroom_by_week(scenario_days(spark, folder))


def inventory_turnover_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.inventory_turnover_monthly(_snapshots(spark, folder), _orders(spark, folder))


def reorder_point_breaches_asof_order(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.reorder_breaches_by_lane(_orders(spark, folder), _snapshots(spark, folder))


# Stock against orders

def stock_transfer_plan(spark: SparkSession, folder: str) -> DataFrame:
    return supply.stock_transfer_plan(_table(spark, folder, "inventory"))


def on_time_in_full(spark: SparkSession, folder: str) -> DataFrame:
    return supply.on_time_in_full(_orders(spark, folder), _snapshots(spark, folder))


def stock_flow_audit(spark: SparkSession, folder: str) -> DataFrame:
    return supply.stock_flow_audit(_snapshots(spark, folder), _orders(spark, folder))


def demand_spikes(spark: SparkSession, folder: str) -> DataFrame:
    return demand.demand_spikes(_orders(spark, folder))


def month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return restatement.month_close_restatement(_table(spark, folder, "customer_orders"))


def reorder_point_review(spark: SparkSession, folder: str) -> DataFrame:
    return supply.reorder_point_review(_snapshots(spark, folder), _orders(spark, folder))


def master_data_impact(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ["warehouses", "carriers"])
    return quality.master_data_impact(_orders(spark, folder), t["warehouses"], t["carriers"])


def regional_overflow(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.regional_overflow(_daily(spark, folder), _table(spark, folder, "warehouses"))
