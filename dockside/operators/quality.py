"""Input validation and feed quality reports.

Quarantine operators tag each row with the first rule it breaks (null when
it passes), so one pass over a feed yields both the clean rows and the
set-aside rows. Reports count repeats, versions, nulls and arrival lag.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockside.functions import strip_unicode_space
from dockside.operators.current import CURRENT_ORDERS_CTE
from dockside.schemas import FEED_KEYS


def _first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    expr = None
    for reason, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def _known(ids: DataFrame, column: str, flag: str) -> DataFrame:
    # Distinct ids first, so a dimension listing an id twice multiplies nothing.
    return ids.select(column).filter(F.col(column).isNotNull()).distinct().withColumn(flag, F.lit(True))


def tag_orders(orders: DataFrame, carriers: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Every order row with ``reason``: the first rule it breaks, or null."""
    tagged = (orders.join(_known(warehouses, "warehouse_id", "_wh_ok"), "warehouse_id", "left")
              .join(_known(carriers, "carrier_id", "_cr_ok"), "carrier_id", "left"))
    reason = _first_failure([
        ("null_warehouse", F.col("warehouse_id").isNull()),
        ("unknown_warehouse", F.col("_wh_ok").isNull()),
        ("null_carrier", F.col("carrier_id").isNull()),
        ("unknown_carrier", F.col("_cr_ok").isNull()),
        ("null_units", F.col("ordered_units").isNull()),
        ("bad_units", F.col("ordered_units") <= 0),
        ("no_promise", F.col("promised_delivery_date").isNull()),
    ])
    return tagged.withColumn("reason", reason).select(*orders.columns, "reason")


def tag_snapshots(inventory: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Every stock snapshot row with the first rule it breaks, or null."""
    tagged = inventory.join(_known(warehouses, "warehouse_id", "_wh_ok"), "warehouse_id", "left")
    cost = F.col("unit_cost")
    reason = _first_failure([
        ("unknown_warehouse", F.col("_wh_ok").isNull()),
        ("null_on_hand", F.col("on_hand_units").isNull()),
        ("negative_on_hand", F.col("on_hand_units") < 0),
        ("null_reorder_point", F.col("reorder_point").isNull()),
        ("bad_cost", cost.isNull() | F.isnan(cost) | (cost <= 0)),
    ])
    return tagged.withColumn("reason", reason).select(*inventory.columns, "reason")


def tag_forecasts(forecasts: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Every forecast row with the first rule it breaks, or null."""
    tagged = forecasts.join(_known(warehouses, "warehouse_id", "_wh_ok"), "warehouse_id", "left")
    reason = _first_failure([
        ("unknown_warehouse", F.col("_wh_ok").isNull()),
        ("null_actual", F.col("actual_units").isNull()),
        ("null_forecast", F.col("forecast_units").isNull()),
        ("negative_units", (F.col("actual_units") < 0) | (F.col("forecast_units") < 0)),
    ])
    return tagged.withColumn("reason", reason).select(*forecasts.columns, "reason")


QUARANTINE_COLUMNS = {
    "customer_orders": ["order_id", "loaded_at", "reason"],
    "inventory": ["snapshot_date", "warehouse_id", "sku", "loaded_at", "reason"],
    "demand_forecast": ["forecast_date", "sku", "warehouse_id", "loaded_at", "reason"],
}


def duplicate_rows_report(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Total, distinct and repeated rows, distinct keys and multi-version keys.

    Per feed: rows are first grouped on every column (null equals null, NaN
    equals NaN), then on the business key, then once overall. Each step has
    a partial aggregate before its shuffle, so heavily repeated rows or keys
    shrink on the map side.
    """
    parts = []
    for name, df in feeds.items():
        keys = list(FEED_KEYS[name])
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = rows.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_variants"), F.sum("_copies").alias("_rows"))
        summary = per_key.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
            F.coalesce(F.sum("_variants"), F.lit(0)).cast("bigint").alias("distinct_rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count_if(F.col("_variants") >= 2).alias("keys_with_versions"),
        )
        parts.append(summary.select(
            F.lit(name).alias("table_name"), "total_rows", "distinct_rows",
            (F.col("total_rows") - F.col("distinct_rows")).alias("exact_repeats"),
            "distinct_keys", "keys_with_versions"))
    return _union_all(parts)


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null, NaN and blank counts for every column of every table.

    One aggregate pass per table computes all of its columns' counts; the
    single result row is then turned into one row per column.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_total")]
        for field in df.schema.fields:
            c = F.col(field.name)
            aggs.append(F.count_if(c.isNull()).alias(f"n_{field.name}"))
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                aggs.append(F.count_if(F.isnan(c)).alias(f"x_{field.name}"))
            else:
                aggs.append(F.lit(0).cast("bigint").alias(f"x_{field.name}"))
            if isinstance(field.dataType, T.StringType):
                aggs.append(F.count_if(c.isNotNull() & (strip_unicode_space(c) == "")).alias(f"b_{field.name}"))
            else:
                aggs.append(F.lit(0).cast("bigint").alias(f"b_{field.name}"))
        row = df.agg(*aggs)
        cols = F.array(*[
            F.struct(F.lit(f.name).alias("column_name"),
                     F.col(f"n_{f.name}").alias("null_count"),
                     F.col(f"x_{f.name}").alias("nan_count"),
                     F.col(f"b_{f.name}").alias("blank_count"))
            for f in df.schema.fields
        ])
        parts.append(row.select(F.lit(name).alias("table_name"), F.col("_total").alias("total_rows"),
                                F.explode(cols).alias("_c"))
                     .select("table_name", "_c.column_name", "total_rows",
                             "_c.null_count", "_c.nan_count", "_c.blank_count"))
    return _union_all(parts)


BUSINESS_DATES = {
    "customer_orders": "order_date",
    "inventory": "snapshot_date",
    "demand_forecast": "forecast_date",
}


def late_arrivals_report(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per feed and arrival lag in days (arrival date minus business date)."""
    parts = []
    for name, df in feeds.items():
        lag = F.datediff(F.to_date("loaded_at"), F.col(BUSINESS_DATES[name])).cast("int")
        parts.append(df.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "lag_days", "rows"))
    return _union_all(parts)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ORDERS_QUARANTINE_SQL = """
WITH w AS (SELECT DISTINCT warehouse_id FROM warehouses), c AS (SELECT DISTINCT carrier_id FROM carriers),
t AS (
  SELECT o.order_id, o.loaded_at,
    CASE WHEN o.warehouse_id IS NULL THEN 'null_warehouse'
         WHEN w.warehouse_id IS NULL THEN 'unknown_warehouse'
         WHEN o.carrier_id IS NULL THEN 'null_carrier'
         WHEN c.carrier_id IS NULL THEN 'unknown_carrier'
         WHEN o.ordered_units IS NULL THEN 'null_units'
         WHEN o.ordered_units <= 0 THEN 'bad_units'
         WHEN o.promised_delivery_date IS NULL THEN 'no_promise' END AS reason
  FROM customer_orders o
  LEFT JOIN w ON o.warehouse_id = w.warehouse_id
  LEFT JOIN c ON o.carrier_id = c.carrier_id
)
SELECT * FROM t WHERE reason IS NOT NULL
"""

INVENTORY_QUARANTINE_SQL = """
WITH w AS (SELECT DISTINCT warehouse_id FROM warehouses),
t AS (
  SELECT i.snapshot_date, i.warehouse_id, i.sku, i.loaded_at,
    CASE WHEN w.warehouse_id IS NULL THEN 'unknown_warehouse'
         WHEN i.on_hand_units IS NULL THEN 'null_on_hand'
         WHEN i.on_hand_units < 0 THEN 'negative_on_hand'
         WHEN i.reorder_point IS NULL THEN 'null_reorder_point'
         WHEN i.unit_cost IS NULL OR isnan(i.unit_cost) OR i.unit_cost <= 0 THEN 'bad_cost' END AS reason
  FROM inventory i LEFT JOIN w ON i.warehouse_id = w.warehouse_id
)
SELECT * FROM t WHERE reason IS NOT NULL
"""

FORECAST_QUARANTINE_SQL = """
WITH w AS (SELECT DISTINCT warehouse_id FROM warehouses),
t AS (
  SELECT f.forecast_date, f.sku, f.warehouse_id, f.loaded_at,
    CASE WHEN w.warehouse_id IS NULL THEN 'unknown_warehouse'
         WHEN f.actual_units IS NULL THEN 'null_actual'
         WHEN f.forecast_units IS NULL THEN 'null_forecast'
         WHEN f.actual_units < 0 OR f.forecast_units < 0 THEN 'negative_units' END AS reason
  FROM demand_forecast f LEFT JOIN w ON f.warehouse_id = w.warehouse_id
)
SELECT * FROM t WHERE reason IS NOT NULL
"""


def _dup_sql(name: str, keys: str) -> str:
    return f"""
SELECT '{name}' AS table_name,
       CAST((SELECT count(*) FROM {name}) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS BIGINT) AS exact_repeats,
       CAST((SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {name})) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT {keys} FROM (SELECT DISTINCT * FROM {name}) GROUP BY {keys} HAVING count(*) >= 2)) AS BIGINT) AS keys_with_versions
"""


DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join([
    _dup_sql("customer_orders", "order_id"),
    _dup_sql("inventory", "snapshot_date, warehouse_id, sku"),
    _dup_sql("demand_forecast", "forecast_date, sku, warehouse_id"),
])

LATE_ARRIVALS_REPORT_SQL = """
SELECT 'customer_orders' AS table_name, CAST(date_diff('day', order_date, CAST(loaded_at AS DATE)) AS INTEGER) AS lag_days,
       CAST(count(*) AS BIGINT) AS rows FROM customer_orders GROUP BY 2
UNION ALL
SELECT 'inventory', CAST(date_diff('day', snapshot_date, CAST(loaded_at AS DATE)) AS INTEGER), CAST(count(*) AS BIGINT)
FROM inventory GROUP BY 2
UNION ALL
SELECT 'demand_forecast', CAST(date_diff('day', forecast_date, CAST(loaded_at AS DATE)) AS INTEGER), CAST(count(*) AS BIGINT)
FROM demand_forecast GROUP BY 2
"""


def _null_profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    ws = ("[\\x{0009}-\\x{000D}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
          "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")
    parts = []
    for name, kind in columns:
        nan = f"count(CASE WHEN isnan({name}) THEN 1 END)" if kind == "double" else "0"
        blank = (f"count(CASE WHEN {name} IS NOT NULL AND regexp_replace({name}, '^{ws}+|{ws}+$', '', 'g') = '' THEN 1 END)"
                 if kind == "string" else "0")
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, "
            f"CAST(count(*) - count({name}) AS BIGINT) AS null_count, CAST({nan} AS BIGINT) AS nan_count, "
            f"CAST({blank} AS BIGINT) AS blank_count FROM {table}")
    return " UNION ALL ".join(parts)


def _schema_kinds(schema: T.StructType) -> list[tuple[str, str]]:
    kinds = []
    for f in schema.fields:
        if isinstance(f.dataType, T.DoubleType):
            kinds.append((f.name, "double"))
        elif isinstance(f.dataType, T.StringType):
            kinds.append((f.name, "string"))
        else:
            kinds.append((f.name, "other"))
    return kinds


def _all_null_profile_sql() -> str:
    from dockside.schemas import SCHEMAS
    return " UNION ALL ".join(_null_profile_sql(name, _schema_kinds(schema)) for name, schema in SCHEMAS.items())


NULL_PROFILE_SQL = _all_null_profile_sql()


def master_data_impact(orders: DataFrame, warehouses: DataFrame, carriers: DataFrame) -> DataFrame:
    """Warehouses and carriers whose master data would stop or distort the reports, with their orders.

    Orders are summed per id before anything is joined. Ids and names are
    compared exactly as stored.
    """
    def affected(id_col: str) -> DataFrame:
        return orders.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
            F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("ordered_units"), F.lit(0)).alias("ordered_units"))

    capacity = F.col("daily_capacity_units")
    sites = warehouses.groupBy(F.col("warehouse_id").alias("id")).agg(
        F.array_compact(F.array(F.when(F.count_if(capacity.isNull()) > 0, "capacity_missing"),
                                F.when(F.count_if(capacity <= 0) > 0, "capacity_zero"))).alias("issues"))
    shared = (carriers.filter(F.col("carrier_name").isNotNull()).groupBy("carrier_name")
              .agg(F.collect_set("carrier_id").alias("ids")).filter(F.size("ids") > 1)
              .select(F.explode("ids").alias("id")).distinct().withColumn("shared", F.lit(True)))
    listed = (carriers.groupBy(F.col("carrier_id").alias("id")).agg(F.count(F.lit(1)).alias("rows")).join(shared, "id", "left")
              .select("id", F.array_compact(F.array(F.when(F.col("rows") > 1, "carrier_repeated"),
                                                    F.when(F.col("shared"), "carrier_name_shared"))).alias("issues")))
    found = None
    for id_col, known, unlisted in (("warehouse_id", sites, "warehouse_unlisted"), ("carrier_id", listed, "carrier_unlisted")):
        rows = affected(id_col).join(known, "id", "left").select(
            F.explode(F.coalesce("issues", F.array(F.lit(unlisted)))).alias("issue"), "id", "orders", "ordered_units")
        found = rows if found is None else found.unionByName(rows)
    return found


MASTER_DATA_IMPACT_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, issues AS (
  SELECT 'warehouse_unlisted' AS issue, warehouse_id AS id, ordered_units FROM current_orders
  WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouses WHERE warehouse_id IS NOT NULL)
  UNION ALL
  SELECT 'capacity_missing', warehouse_id, ordered_units FROM current_orders
  WHERE warehouse_id IN (SELECT warehouse_id FROM warehouses WHERE daily_capacity_units IS NULL)
  UNION ALL
  SELECT 'capacity_zero', warehouse_id, ordered_units FROM current_orders
  WHERE warehouse_id IN (SELECT warehouse_id FROM warehouses WHERE daily_capacity_units <= 0)
  UNION ALL
  SELECT 'carrier_unlisted', carrier_id, ordered_units FROM current_orders
  WHERE carrier_id IS NOT NULL AND carrier_id NOT IN (SELECT carrier_id FROM carriers WHERE carrier_id IS NOT NULL)
  UNION ALL
  SELECT 'carrier_repeated', carrier_id, ordered_units FROM current_orders
  WHERE carrier_id IN (SELECT carrier_id FROM carriers GROUP BY carrier_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'carrier_name_shared', carrier_id, ordered_units FROM current_orders
  WHERE carrier_id IN (SELECT a.carrier_id FROM carriers a JOIN carriers b USING (carrier_name) WHERE a.carrier_id <> b.carrier_id)
)
SELECT issue, id, count(*) AS orders, CAST(coalesce(sum(ordered_units), 0) AS BIGINT) AS ordered_units FROM issues GROUP BY ALL
"""
