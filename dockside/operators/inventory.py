"""Stock reports over daily snapshots: levels, turnover, value, risk, gaps.

Snapshots are the current versions of the inventory feed (one row per day,
site and SKU). Demand is ordered units of the current orders for the exact
(warehouse_id, sku) text; case or white-space variants match nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockside.functions import exact_mean, exact_sum, month_text, r2, safe_ratio, sum0
from dockside.operators.current import CURRENT_ORDERS_CTE, CURRENT_SNAPSHOTS_CTE

PAIR = ["warehouse_id", "sku"]

REORDER_RISK = "REORDER RISK"
HEALTHY = "HEALTHY"


def sku_demand(orders: DataFrame) -> DataFrame:
    """Ordered units and order count per (warehouse_id, sku)."""
    return (orders.filter(F.col("warehouse_id").isNotNull())
            .groupBy(*PAIR)
            .agg(sum0("ordered_units").alias("ordered_units"), F.count(F.lit(1)).alias("orders")))


def stock_profile(snapshots: DataFrame) -> DataFrame:
    """Snapshot count and stock statistics per (warehouse_id, sku), unrounded."""
    return snapshots.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("snapshot_days"),
        F.avg("on_hand_units").alias("avg_on_hand_units"),
        F.min("on_hand_units").alias("min_on_hand_units"),
        F.max("on_hand_units").alias("max_on_hand_units"),
        F.avg("reorder_point").alias("avg_reorder_point"),
        exact_mean("unit_cost").alias("avg_unit_cost"),
    )


def stock_status(snapshots: DataFrame) -> DataFrame:
    """Stock level, cost and reorder status per (warehouse_id, sku).

    A pair is at risk if its lowest stock was below its mean reorder point.
    """
    return snapshots.groupBy(*PAIR).agg(
        F.avg("on_hand_units").alias("avg_on_hand_units"),
        F.min("on_hand_units").alias("min_on_hand_units"),
        F.avg("reorder_point").alias("avg_reorder_point"),
        exact_mean("unit_cost").alias("avg_unit_cost"),
    ).withColumn("inventory_status", F.when(
        F.col("min_on_hand_units") < F.col("avg_reorder_point"), F.lit(REORDER_RISK)).otherwise(F.lit(HEALTHY)))


def inventory_kpis(snapshots: DataFrame, orders: DataFrame) -> DataFrame:
    """Stock level, turnover, value and reorder status per stocked pair.

    Both sides are aggregated to one row per pair before the join, and both
    aggregates are hash partitioned on the pair, so the join needs no
    further shuffle. Pairs with demand but no snapshot are dropped.
    """
    stock = stock_status(snapshots)
    demand = sku_demand(orders).select(*PAIR, F.col("ordered_units").alias("_demand"))
    joined = stock.join(demand, PAIR, "left")
    out = joined.withColumn("ordered_units", F.coalesce("_demand", F.lit(0).cast("bigint"))).select(
        *PAIR, "avg_on_hand_units", "min_on_hand_units", "avg_reorder_point", "avg_unit_cost", "ordered_units",
        r2(safe_ratio("ordered_units", "avg_on_hand_units")).alias("inventory_turnover"),
        r2(F.col("avg_on_hand_units") * F.col("avg_unit_cost")).alias("inventory_value"),
        "inventory_status")
    return out.orderBy(F.desc("inventory_status"), F.desc_nulls_last("inventory_turnover"), *PAIR)


def stock_below_reorder_days(snapshots: DataFrame) -> DataFrame:
    """Days each pair spent below that day's own reorder point."""
    below = F.col("on_hand_units") < F.col("reorder_point")
    agg = snapshots.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("snapshot_days"),
        F.count_if(below).alias("days_below_reorder"),
        F.min(F.when(below, F.col("snapshot_date"))).alias("first_below_date"),
    )
    return agg.withColumn("share_below", safe_ratio("days_below_reorder", "snapshot_days"))


def stockout_days(snapshots: DataFrame) -> DataFrame:
    """Pairs with snapshots holding nothing on hand (0 or below)."""
    out = snapshots.filter(F.col("on_hand_units") <= 0)
    return out.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("stockout_days"),
        F.min("snapshot_date").alias("first_stockout_date"),
        F.max("snapshot_date").alias("last_stockout_date"),
    )


def snapshot_gaps(inventory: DataFrame) -> DataFrame:
    """Days without a snapshot inside each pair's first-to-last date range.

    Distinct snapshot days are ranked per pair and each day is paired with
    the next one; only the days strictly between two neighbours are
    generated, so no full calendar is built and joined away again.
    """
    days = inventory.select(*PAIR, "snapshot_date").distinct()
    w = Window.partitionBy(*PAIR).orderBy("snapshot_date")
    nxt = days.withColumn("_next", F.lead("snapshot_date").over(w))
    gaps = nxt.filter(F.datediff("_next", "snapshot_date") > 1)
    return gaps.select(
        *PAIR,
        F.explode(F.sequence(F.date_add("snapshot_date", 1), F.date_sub("_next", 1))).alias("missing_date"),
    )


def demand_without_stock(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Pairs with orders but no stock snapshot at all."""
    stocked = inventory.select(*PAIR).distinct()
    return sku_demand(orders).join(stocked, PAIR, "left_anti").select(*PAIR, "orders", "ordered_units")


def days_of_cover(snapshots: DataFrame, orders: DataFrame, period_days: int = 90) -> DataFrame:
    """Days the latest stock lasts at the period's average daily demand."""
    latest = snapshots.groupBy(*PAIR).agg(
        F.max_by(F.struct("snapshot_date", "on_hand_units"), "snapshot_date").alias("_last"))
    demand = sku_demand(orders).select(*PAIR, F.col("ordered_units").alias("_demand"))
    joined = latest.join(demand, PAIR, "left")
    avg_daily = F.coalesce(F.col("_demand"), F.lit(0)).cast("double") / F.lit(float(period_days))
    return joined.select(
        *PAIR,
        F.col("_last.snapshot_date").alias("last_snapshot_date"),
        F.col("_last.on_hand_units").alias("latest_on_hand_units"),
        avg_daily.alias("avg_daily_units"),
    ).withColumn("days_of_cover", r2(safe_ratio("latest_on_hand_units", "avg_daily_units")))


def inventory_value_by_warehouse(kpis: DataFrame) -> DataFrame:
    """Stock value, pair count and reorder-risk pairs per warehouse."""
    return kpis.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("sku_pairs"),
        F.coalesce(exact_sum("inventory_value"), F.lit(0.0)).alias("inventory_value"),
        F.count_if(F.col("inventory_status") == REORDER_RISK).alias("reorder_risk_pairs"),
        sum0("ordered_units").alias("ordered_units"),
    )


def top_turnover_skus(kpis: DataFrame, k: int = 5) -> DataFrame:
    """The k fastest-turning SKUs in each warehouse.

    The row_number filter is planned with a partial group limit before the
    shuffle, so each task forwards at most k rows per warehouse.
    """
    w = Window.partitionBy("warehouse_id").orderBy(F.desc("inventory_turnover"), F.asc("sku"))
    ranked = kpis.filter(F.col("inventory_turnover").isNotNull()).withColumn(
        "turnover_rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("turnover_rank") <= k).select(
        "warehouse_id", "turnover_rank", "sku", "inventory_turnover", "ordered_units", "avg_on_hand_units")


_SNAP_TYPE = "struct<snapshot_date:date,on_hand_units:bigint,reorder_point:bigint>"


def _with_asof_snapshot(probes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Probe rows (PAIR, ``_day``, payload) with ``_asof``: the pair's latest snapshot on or before ``_day``.

    Probe and snapshot rows of a pair are merged in date order, a snapshot
    sorting before a probe on the same day, and each probe takes the last
    snapshot seen. Callers reduce their probes to a bounded number of rows
    per pair and day first, so a pair's window stays small however many
    orders it has.
    """
    probes = probes.withColumns({"_kind": F.lit(1), "_snap": F.lit(None).cast(_SNAP_TYPE)})
    snaps = snapshots.select(
        *PAIR, F.col("snapshot_date").alias("_day"), F.lit(0).alias("_kind"),
        F.struct("snapshot_date", "on_hand_units", "reorder_point").alias("_snap"))
    w = (Window.partitionBy(*PAIR).orderBy("_day", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = probes.unionByName(snaps, allowMissingColumns=True).withColumn(
        "_asof", F.last("_snap", ignorenulls=True).over(w))
    return merged.filter(F.col("_kind") == 1).drop("_kind", "_snap")


def _below_reorder(asof: str = "_asof"):
    on_hand, reorder = F.col(f"{asof}.on_hand_units"), F.col(f"{asof}.reorder_point")
    return (F.when(F.col(asof).isNull(), F.lit(None).cast("boolean"))
            .otherwise(F.coalesce(on_hand < reorder, F.lit(False))))


def order_stock_asof(orders: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each order with the latest snapshot of its pair on or before its date.

    The lookup depends only on (warehouse_id, sku, order_date), so it runs
    on the distinct probe days rather than on every order, and a pair's
    window holds at most one row per calendar day on each side. The result
    joins back to the orders on the full key; a key holding a large share of
    the orders is split by adaptive skew-join handling.
    """
    placed = orders.filter(F.col("warehouse_id").isNotNull()).select("order_id", *PAIR, "order_date")
    # Counting the orders of each probe day makes this branch read the same
    # columns as the join back below, so both share one shuffle of orders.
    probes = placed.groupBy(*PAIR, F.col("order_date").alias("_day")).agg(F.count("order_id").alias("_orders"))
    lookup = _with_asof_snapshot(probes, snapshots).select(*PAIR, F.col("_day").alias("order_date"), "_asof")
    joined = placed.join(lookup, [*PAIR, "order_date"], "left")
    return joined.select(
        "order_id", *PAIR, "order_date",
        F.col("_asof.snapshot_date").alias("snapshot_date"),
        F.col("_asof.on_hand_units").alias("on_hand_units"),
        F.col("_asof.reorder_point").alias("reorder_point"),
        _below_reorder().alias("below_reorder"),
    )


def reorder_breaches_by_lane(orders: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Orders placed while their stock stood below the reorder point, per lane.

    A lane is (warehouse_id, carrier_id) as the orders carry it; no carrier
    table is joined, so repeated carrier rows cannot multiply orders. Each
    order takes the as-of snapshot of its pair and day, as in
    order_stock_asof. Orders are first reduced to one row per pair, day and
    carrier (partial aggregation before the shuffle); those rows are the
    probes themselves, so no order is joined back and a pair's window holds
    at most days times carriers probe rows. The share is over orders that
    have a snapshot.
    """
    placed = orders.filter(F.col("warehouse_id").isNotNull())
    probes = placed.groupBy(*PAIR, F.col("order_date").alias("_day"), "carrier_id").agg(
        F.count(F.lit(1)).alias("_orders"), sum0("ordered_units").alias("_units"))
    asof = _with_asof_snapshot(probes, snapshots).withColumn("_below", _below_reorder())
    below = F.col("_below")
    agg = asof.groupBy("warehouse_id", "carrier_id").agg(
        sum0("_orders").alias("orders"),
        sum0(F.when(F.col("_asof").isNotNull(), F.col("_orders"))).alias("orders_with_snapshot"),
        sum0(F.when(below, F.col("_orders"))).alias("orders_below_reorder"),
        sum0(F.when(below, F.col("_units"))).alias("units_below_reorder"),
    )
    return agg.withColumn("breach_share", safe_ratio("orders_below_reorder", "orders_with_snapshot"))


def inventory_turnover_monthly(snapshots: DataFrame, orders: DataFrame) -> DataFrame:
    """Stock level, turnover and reorder status per warehouse, SKU and month.

    The inventory report, cut by calendar month: snapshots of the month
    against units ordered in the same month (by order date). Both sides are
    reduced to one row per (pair, month) before the join, so only
    aggregates are shuffled. Months with demand but no snapshot are dropped,
    as pairs without snapshots are in the whole-period report.
    """
    stock = snapshots.withColumn("month", month_text("snapshot_date")).groupBy(*PAIR, "month").agg(
        F.count(F.lit(1)).alias("snapshot_days"),
        F.avg("on_hand_units").alias("avg_on_hand_units"),
        F.min("on_hand_units").alias("min_on_hand_units"),
        F.avg("reorder_point").alias("avg_reorder_point"),
    )
    demand = (orders.filter(F.col("warehouse_id").isNotNull())
              .withColumn("month", month_text("order_date"))
              .groupBy(*PAIR, "month").agg(sum0("ordered_units").alias("_demand")))
    joined = stock.join(demand, [*PAIR, "month"], "left")
    return joined.select(
        *PAIR, "month", "snapshot_days", "avg_on_hand_units", "min_on_hand_units", "avg_reorder_point",
        F.coalesce("_demand", F.lit(0).cast("bigint")).alias("ordered_units"),
    ).withColumns({
        "inventory_turnover": r2(safe_ratio("ordered_units", "avg_on_hand_units")),
        "inventory_status": F.when(
            F.col("min_on_hand_units") < F.col("avg_reorder_point"), F.lit(REORDER_RISK)
        ).otherwise(F.lit(HEALTHY)),
    })


def top_turnover_sql(k: int = 5) -> str:
    return f"""
WITH kpis AS ({INVENTORY_KPIS_SQL})
SELECT warehouse_id, turnover_rank, sku, inventory_turnover, ordered_units, avg_on_hand_units FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY warehouse_id ORDER BY inventory_turnover DESC, sku) AS INTEGER) AS turnover_rank
  FROM kpis WHERE inventory_turnover IS NOT NULL
) WHERE turnover_rank <= {k}
"""


SKU_DEMAND_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT warehouse_id, sku, CAST(coalesce(sum(ordered_units), 0) AS BIGINT) AS ordered_units,
       CAST(count(*) AS BIGINT) AS orders
FROM current_orders WHERE warehouse_id IS NOT NULL GROUP BY warehouse_id, sku
"""

STOCK_PROFILE_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE}
SELECT warehouse_id, sku, CAST(count(*) AS BIGINT) AS snapshot_days,
       avg(on_hand_units) AS avg_on_hand_units,
       min(on_hand_units) AS min_on_hand_units,
       max(on_hand_units) AS max_on_hand_units,
       avg(reorder_point) AS avg_reorder_point,
       CAST(avg(CAST(unit_cost AS DECIMAL(38,18))) AS DOUBLE) AS avg_unit_cost
FROM current_snapshots GROUP BY warehouse_id, sku
"""

INVENTORY_KPIS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {CURRENT_SNAPSHOTS_CTE},
demand AS (
  SELECT warehouse_id, sku, CAST(coalesce(sum(ordered_units), 0) AS BIGINT) AS ordered_units
  FROM current_orders WHERE warehouse_id IS NOT NULL GROUP BY warehouse_id, sku
), stock AS (
  SELECT warehouse_id, sku, avg(on_hand_units) AS avg_on_hand_units, min(on_hand_units) AS min_on_hand_units,
         avg(reorder_point) AS avg_reorder_point,
         CAST(avg(CAST(unit_cost AS DECIMAL(38,18))) AS DOUBLE) AS avg_unit_cost
  FROM current_snapshots GROUP BY warehouse_id, sku
)
SELECT s.warehouse_id, s.sku, avg_on_hand_units, min_on_hand_units, avg_reorder_point, avg_unit_cost,
       coalesce(d.ordered_units, 0) AS ordered_units,
       round_even(coalesce(d.ordered_units, 0) / nullif(avg_on_hand_units, 0) * 100, 0) / 100 AS inventory_turnover,
       round_even(avg_on_hand_units * avg_unit_cost * 100, 0) / 100 AS inventory_value,
       CASE WHEN min_on_hand_units < avg_reorder_point THEN 'REORDER RISK' ELSE 'HEALTHY' END AS inventory_status
FROM stock s LEFT JOIN demand d ON s.warehouse_id = d.warehouse_id AND s.sku = d.sku
"""

STOCK_BELOW_REORDER_DAYS_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE}
SELECT warehouse_id, sku, CAST(count(*) AS BIGINT) AS snapshot_days,
       CAST(count(CASE WHEN on_hand_units < reorder_point THEN 1 END) AS BIGINT) AS days_below_reorder,
       min(CASE WHEN on_hand_units < reorder_point THEN snapshot_date END) AS first_below_date,
       CAST(count(CASE WHEN on_hand_units < reorder_point THEN 1 END) AS DOUBLE) / count(*) AS share_below
FROM current_snapshots GROUP BY warehouse_id, sku
"""

STOCKOUT_DAYS_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE}
SELECT warehouse_id, sku, CAST(count(*) AS BIGINT) AS stockout_days,
       min(snapshot_date) AS first_stockout_date, max(snapshot_date) AS last_stockout_date
FROM current_snapshots WHERE on_hand_units <= 0 GROUP BY warehouse_id, sku
"""

SNAPSHOT_GAPS_SQL = """
WITH spans AS (
  SELECT warehouse_id, sku, min(snapshot_date) AS lo, max(snapshot_date) AS hi FROM inventory GROUP BY 1, 2
), days AS (
  SELECT warehouse_id, sku, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM spans
)
SELECT d.warehouse_id, d.sku, d.missing_date FROM days d
WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.warehouse_id = d.warehouse_id AND i.sku = d.sku
                  AND i.snapshot_date = d.missing_date)
"""

DEMAND_WITHOUT_STOCK_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT warehouse_id, sku, CAST(count(*) AS BIGINT) AS orders,
       CAST(coalesce(sum(ordered_units), 0) AS BIGINT) AS ordered_units
FROM current_orders o
WHERE warehouse_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM inventory i WHERE i.warehouse_id = o.warehouse_id AND i.sku = o.sku)
GROUP BY warehouse_id, sku
"""

DAYS_OF_COVER_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {CURRENT_SNAPSHOTS_CTE},
latest AS (
  SELECT warehouse_id, sku, snapshot_date AS last_snapshot_date, on_hand_units AS latest_on_hand_units
  FROM current_snapshots
  QUALIFY row_number() OVER (PARTITION BY warehouse_id, sku ORDER BY snapshot_date DESC) = 1
), demand AS (
  SELECT warehouse_id, sku, sum(ordered_units) AS units FROM current_orders
  WHERE warehouse_id IS NOT NULL GROUP BY 1, 2
)
SELECT l.warehouse_id, l.sku, last_snapshot_date, latest_on_hand_units,
       CAST(coalesce(d.units, 0) AS DOUBLE) / 90.0 AS avg_daily_units,
       round_even(latest_on_hand_units / nullif(CAST(coalesce(d.units, 0) AS DOUBLE) / 90.0, 0) * 100, 0) / 100 AS days_of_cover
FROM latest l LEFT JOIN demand d ON l.warehouse_id = d.warehouse_id AND l.sku = d.sku
"""

INVENTORY_VALUE_BY_WAREHOUSE_SQL = f"""
WITH kpis AS ({INVENTORY_KPIS_SQL})
SELECT warehouse_id, CAST(count(*) AS BIGINT) AS sku_pairs,
       coalesce(CAST(sum(CAST(inventory_value AS DECIMAL(38,18))) AS DOUBLE), 0.0) AS inventory_value,
       CAST(count(CASE WHEN inventory_status = 'REORDER RISK' THEN 1 END) AS BIGINT) AS reorder_risk_pairs,
       CAST(coalesce(sum(ordered_units), 0) AS BIGINT) AS ordered_units
FROM kpis GROUP BY warehouse_id
"""

TOP_TURNOVER_SKUS_SQL = top_turnover_sql(5)

ORDER_STOCK_ASOF_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {CURRENT_SNAPSHOTS_CTE},
o AS (SELECT order_id, warehouse_id, sku, order_date FROM current_orders WHERE warehouse_id IS NOT NULL),
m AS (
  SELECT o.order_id, s.snapshot_date, s.on_hand_units, s.reorder_point
  FROM o JOIN current_snapshots s
    ON s.warehouse_id = o.warehouse_id AND s.sku = o.sku AND s.snapshot_date <= o.order_date
  QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY s.snapshot_date DESC) = 1
)
SELECT o.order_id, o.warehouse_id, o.sku, o.order_date, m.snapshot_date, m.on_hand_units, m.reorder_point,
       CASE WHEN m.order_id IS NULL THEN NULL
            ELSE coalesce(m.on_hand_units < m.reorder_point, false) END AS below_reorder
FROM o LEFT JOIN m ON o.order_id = m.order_id
"""

REORDER_BREACHES_BY_LANE_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {CURRENT_SNAPSHOTS_CTE},
o AS (
  SELECT order_id, warehouse_id, carrier_id, sku, order_date, ordered_units
  FROM current_orders WHERE warehouse_id IS NOT NULL
), m AS (
  SELECT o.order_id, s.snapshot_date, s.on_hand_units < s.reorder_point AS below
  FROM o JOIN current_snapshots s
    ON s.warehouse_id = o.warehouse_id AND s.sku = o.sku AND s.snapshot_date <= o.order_date
  QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY s.snapshot_date DESC) = 1
), a AS (
  SELECT o.warehouse_id, o.carrier_id, o.ordered_units, m.snapshot_date,
         m.order_id IS NOT NULL AND coalesce(m.below, false) AS below_reorder
  FROM o LEFT JOIN m ON o.order_id = m.order_id
)
SELECT warehouse_id, carrier_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(snapshot_date) AS BIGINT) AS orders_with_snapshot,
       CAST(count(CASE WHEN below_reorder THEN 1 END) AS BIGINT) AS orders_below_reorder,
       CAST(coalesce(sum(CASE WHEN below_reorder THEN ordered_units END), 0) AS BIGINT) AS units_below_reorder,
       CAST(count(CASE WHEN below_reorder THEN 1 END) AS DOUBLE) / nullif(count(snapshot_date), 0) AS breach_share
FROM a GROUP BY warehouse_id, carrier_id
"""

INVENTORY_TURNOVER_MONTHLY_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {CURRENT_SNAPSHOTS_CTE},
demand AS (
  SELECT warehouse_id, sku, strftime(order_date, '%Y-%m') AS month,
         CAST(coalesce(sum(ordered_units), 0) AS BIGINT) AS ordered_units
  FROM current_orders WHERE warehouse_id IS NOT NULL GROUP BY 1, 2, 3
), stock AS (
  SELECT warehouse_id, sku, strftime(snapshot_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS snapshot_days,
         avg(on_hand_units) AS avg_on_hand_units, min(on_hand_units) AS min_on_hand_units,
         avg(reorder_point) AS avg_reorder_point
  FROM current_snapshots GROUP BY 1, 2, 3
)
SELECT s.warehouse_id, s.sku, s.month, snapshot_days, avg_on_hand_units, min_on_hand_units, avg_reorder_point,
       coalesce(d.ordered_units, 0) AS ordered_units,
       round_even(coalesce(d.ordered_units, 0) / nullif(avg_on_hand_units, 0) * 100, 0) / 100 AS inventory_turnover,
       CASE WHEN min_on_hand_units < avg_reorder_point THEN 'REORDER RISK' ELSE 'HEALTHY' END AS inventory_status
FROM stock s LEFT JOIN demand d ON s.warehouse_id = d.warehouse_id AND s.sku = d.sku AND s.month = d.month
"""

# Pairs whose latest snapshot is below its reorder point, with the first day
# of the unbroken run of such snapshots.
REORDER_ALERTS_SQL = f"""
WITH {CURRENT_SNAPSHOTS_CTE}, days AS (
  SELECT *, coalesce(on_hand_units < reorder_point, false) AS short FROM current_snapshots
), latest AS (
  SELECT * FROM days QUALIFY row_number() OVER (PARTITION BY warehouse_id, sku ORDER BY snapshot_date DESC) = 1
), covered AS (
  SELECT warehouse_id, sku, max(snapshot_date) AS day FROM days WHERE NOT short GROUP BY ALL
)
SELECT l.warehouse_id, l.sku, l.snapshot_date, l.on_hand_units, l.reorder_point,
       (SELECT min(d.snapshot_date) FROM days d LEFT JOIN covered c ON c.warehouse_id = d.warehouse_id AND c.sku = d.sku
        WHERE d.warehouse_id = l.warehouse_id AND d.sku = l.sku AND (c.day IS NULL OR d.snapshot_date > c.day)) AS short_since
FROM latest l WHERE l.short
"""
