"""Current versions of the three feeds.

Every feed can deliver a key more than once: re-sent copies, pending order
versions completed later, restated stock counts. The reports read, per
business key, the row with the greatest ``loaded_at``; rows tied on it are
copies, so any one of them is the row.

The ranking is a row_number window filtered to 1. Spark plans it with a
partial group limit before the shuffle, so each map task forwards at most one
row per key and a key that arrives millions of times costs one row of
shuffle per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockside.schemas import FEED_KEYS

_RANK = "_version_rank"


def latest_by_key(df: DataFrame, keys: Sequence[str], order_col: str = "loaded_at") -> DataFrame:
    """Per key, the row with the greatest ``order_col``."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def current_orders(customer_orders: DataFrame) -> DataFrame:
    """One row per order_id: its latest arrived version."""
    return latest_by_key(customer_orders, FEED_KEYS["customer_orders"])


def current_snapshots(inventory: DataFrame) -> DataFrame:
    """One row per (snapshot_date, warehouse_id, sku): its latest arrival."""
    return latest_by_key(inventory, FEED_KEYS["inventory"])


def current_forecasts(demand_forecast: DataFrame) -> DataFrame:
    """One row per (forecast_date, sku, warehouse_id): its latest arrival."""
    return latest_by_key(demand_forecast, FEED_KEYS["demand_forecast"])


# The same selections in SQL, as common table expressions for the reference
# queries that check the operators.
CURRENT_ORDERS_CTE = """current_orders AS (
  SELECT * FROM customer_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
)"""

CURRENT_SNAPSHOTS_CTE = """current_snapshots AS (
  SELECT snapshot_date, warehouse_id, sku, on_hand_units, reorder_point,
         CASE WHEN isnan(unit_cost) THEN NULL ELSE unit_cost END AS unit_cost,
         loaded_at, load_batch
  FROM inventory
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, warehouse_id, sku ORDER BY loaded_at DESC) = 1
)"""

CURRENT_FORECASTS_CTE = """current_forecasts AS (
  SELECT * FROM demand_forecast
  QUALIFY row_number() OVER (PARTITION BY forecast_date, sku, warehouse_id ORDER BY loaded_at DESC) = 1
)"""
