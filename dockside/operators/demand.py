"""Order demand analytics: monthly rollups and pivots, SKU classes, flows."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockside.functions import canonical_region, month_text, sum0
from dockside.operators.current import CURRENT_ORDERS_CTE
from dockside.operators.ranking import ranked_running_total

# Days before a day that its demand is compared with, and the standard
# deviations above their mean from which on it is a spike.
SPIKE_DAYS, SPIKE_DEVIATIONS = 28, 3

# Months of the reporting quarter, as yyyy-MM text.
QUARTER_MONTHS = ("2026-01", "2026-02", "2026-03")


def monthly_units_rollup(orders: DataFrame) -> DataFrame:
    """Orders and units per month and warehouse, month subtotals and a total.

    One rollup aggregation: Spark expands each row into its three grouping
    levels before the partial aggregate, so the shuffle carries only partial
    sums. Detail rows for orders without a warehouse are dropped; those
    orders still count in their month and in the total.
    """
    agg = (orders.withColumn("order_month", month_text("order_date"))
           .rollup("order_month", "warehouse_id")
           .agg(F.count(F.lit(1)).alias("orders"), sum0("ordered_units").alias("ordered_units"),
                F.grouping_id().alias("_level")))
    level = (F.when(F.col("_level") == 0, F.lit("warehouse"))
             .when(F.col("_level") == 1, F.lit("month")).otherwise(F.lit("total")))
    out = agg.withColumn("level", level)
    out = out.filter(~((F.col("level") == "warehouse") & F.col("warehouse_id").isNull()))
    return out.select("level", "order_month", "warehouse_id", "orders", "ordered_units")


def monthly_demand_pivot(orders: DataFrame, months=QUARTER_MONTHS) -> DataFrame:
    """One row per warehouse with units per month of the quarter as columns."""
    placed = orders.filter(F.col("warehouse_id").isNotNull()).withColumn(
        "_month", month_text("order_date"))
    per_month = [
        sum0(F.when(F.col("_month") == m, F.col("ordered_units"))).alias("units_" + m.replace("-", "_"))
        for m in months
    ]
    return placed.groupBy("warehouse_id").agg(
        *per_month, sum0("ordered_units").alias("units_total"), F.count(F.lit(1)).alias("orders_total"))


def sku_abc_classes(orders: DataFrame, a: float = 0.80, b: float = 0.95) -> DataFrame:
    """Rank SKUs by ordered units and class them by cumulative share.

    Class A holds the SKUs up to share ``a`` (and always the top SKU), B up
    to ``b``, C the rest. Shares are compared as exact fractions.
    """
    per_sku = orders.groupBy("sku").agg(sum0("ordered_units").alias("ordered_units"))
    ranked = ranked_running_total(
        per_sku, [F.desc("ordered_units"), F.asc("sku")], "ordered_units",
        rank_col="units_rank", total_col="_cum")
    # From the ranked rows, which are checkpointed, so that the orders are read once.
    total = ranked.agg(F.sum("ordered_units").cast("decimal(38,0)")).scalar()
    cum = F.col("_cum").cast("decimal(38,0)")

    def within(limit: float):
        frac = Fraction(str(limit))
        return cum * F.lit(frac.denominator) <= total * F.lit(frac.numerator)

    share_known = total != F.lit(0)
    cls = (F.when(~share_known, F.lit("C"))
           .when(within(a) | (F.col("units_rank") == 1), F.lit("A"))
           .when(within(b), F.lit("B")).otherwise(F.lit("C")))
    share = F.when(share_known, F.col("_cum").cast("double") / total.cast("double"))
    return ranked.select("sku", "ordered_units", "units_rank",
                         share.alias("cumulative_share"), cls.alias("abc_class"))


def approx_top_skus(orders: DataFrame, min_share: float = 0.0005) -> DataFrame:
    """SKUs holding at least ``min_share`` of all ordered units.

    Per-SKU sums are exact: the partial aggregate before the shuffle already
    shrinks each task's rows to one per SKU, so an exact count costs no more
    than a sketch and every error bound holds trivially.
    """
    per_sku = orders.groupBy("sku").agg(sum0("ordered_units").alias("approx_units"))
    total = per_sku.agg(F.sum("approx_units").cast("decimal(38,0)")).scalar()
    frac = Fraction(str(min_share))
    heavy = (F.col("approx_units").cast("decimal(38,0)") * F.lit(frac.denominator)
             >= total * F.lit(frac.numerator))
    return per_sku.filter((total > F.lit(0)) & heavy).select("sku", "approx_units")


def region_flows(orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Orders and units from each customer region to each warehouse region.

    Orders are first reduced to one row per (cleaned customer region,
    warehouse), so the warehouse join sees a few rows per site however many
    orders a busy site ships; the second aggregate folds sites into their
    regions.
    """
    per_site = (orders.filter(F.col("warehouse_id").isNotNull())
                .groupBy(canonical_region("customer_region").alias("customer_region"), "warehouse_id")
                .agg(F.count(F.lit(1)).alias("_orders"), F.sum("ordered_units").alias("_units")))
    sites = warehouses.select("warehouse_id", F.col("region").alias("_site_region"))
    joined = per_site.join(sites, "warehouse_id", "inner")
    return (joined.groupBy("customer_region",
                           F.coalesce("_site_region", F.lit("Unknown")).alias("warehouse_region"))
            .agg(F.sum("_orders").alias("orders"),
                 F.coalesce(F.sum("_units"), F.lit(0).cast("bigint")).alias("ordered_units")))


def approx_distinct_skus_by_warehouse(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct SKUs per warehouse (raw feed rows)."""
    return (orders.filter(F.col("warehouse_id").isNotNull())
            .groupBy("warehouse_id")
            .agg(F.approx_count_distinct("sku", rsd).cast("bigint").alias("approx_skus")))


def demand_spikes(orders: DataFrame) -> DataFrame:
    """Days on which a SKU's demand was far above that of its previous four weeks.

    Days without orders count as 0 in the mean and the deviation, but no rows
    are made for them: both follow from the sums over the days that exist and
    the fixed number of days. Sums are exact, so even demand has no deviation.
    """
    daily = orders.groupBy("sku", "order_date").agg(
        sum0("ordered_units").alias("ordered_units"), F.max("ordered_units").alias("largest_order_units"))
    # Only days with four weeks of history behind them are judged.
    begin = F.date_add(daily.select(F.min("order_date")).scalar(), SPIKE_DAYS)
    frame = Window.partitionBy("sku").orderBy(F.unix_date("order_date")).rangeBetween(-SPIKE_DAYS, -1)
    units = F.col("ordered_units").cast("decimal(18,0)")
    total = F.coalesce(F.sum(units).over(frame), F.lit(0))
    squares = F.coalesce(F.sum(units * units).over(frame), F.lit(0))
    spread = (squares * SPIKE_DAYS - total * total).cast("double")
    return daily.select(
        "sku", "order_date", "ordered_units", (total.cast("double") / SPIKE_DAYS).alias("baseline_mean"),
        (F.sqrt(spread) / SPIKE_DAYS).alias("baseline_sd"), "largest_order_units",
    ).filter((F.col("order_date") >= begin)
             & (F.col("ordered_units") > F.col("baseline_mean") + SPIKE_DEVIATIONS * F.col("baseline_sd")))


DEMAND_SPIKES_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, daily AS (
  SELECT sku, order_date, coalesce(sum(ordered_units), 0) AS units, max(ordered_units) AS largest
  FROM current_orders GROUP BY ALL
), judged AS (
  SELECT * FROM daily WHERE order_date >= (SELECT min(order_date) FROM daily) + 28
), days AS (
  SELECT j.sku, j.order_date, j.units, j.largest, coalesce(d.units, 0) AS day_units
  FROM judged j CROSS JOIN range(1, 29) AS back(n)
  LEFT JOIN daily d ON d.sku = j.sku AND d.order_date = j.order_date - CAST(back.n AS INTEGER)
)
SELECT sku, order_date, CAST(any_value(units) AS BIGINT) AS ordered_units, avg(day_units) AS baseline_mean,
       stddev_pop(day_units) AS baseline_sd, any_value(largest) AS largest_order_units
FROM days GROUP BY sku, order_date
HAVING any_value(units) > avg(day_units) + 3 * stddev_pop(day_units)
"""

MONTHLY_UNITS_ROLLUP_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
o AS (SELECT strftime(order_date, '%Y-%m') AS order_month, warehouse_id, ordered_units FROM current_orders)
SELECT 'warehouse' AS level, order_month, warehouse_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(coalesce(sum(ordered_units), 0) AS BIGINT) AS ordered_units
FROM o WHERE warehouse_id IS NOT NULL GROUP BY order_month, warehouse_id
UNION ALL
SELECT 'month', order_month, NULL, CAST(count(*) AS BIGINT), CAST(coalesce(sum(ordered_units), 0) AS BIGINT)
FROM o GROUP BY order_month
UNION ALL
SELECT 'total', NULL, NULL, CAST(count(*) AS BIGINT), CAST(coalesce(sum(ordered_units), 0) AS BIGINT) FROM o
"""

MONTHLY_DEMAND_PIVOT_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT warehouse_id,
       CAST(coalesce(sum(CASE WHEN strftime(order_date, '%Y-%m') = '2026-01' THEN ordered_units END), 0) AS BIGINT) AS units_2026_01,
       CAST(coalesce(sum(CASE WHEN strftime(order_date, '%Y-%m') = '2026-02' THEN ordered_units END), 0) AS BIGINT) AS units_2026_02,
       CAST(coalesce(sum(CASE WHEN strftime(order_date, '%Y-%m') = '2026-03' THEN ordered_units END), 0) AS BIGINT) AS units_2026_03,
       CAST(coalesce(sum(ordered_units), 0) AS BIGINT) AS units_total,
       CAST(count(*) AS BIGINT) AS orders_total
FROM current_orders WHERE warehouse_id IS NOT NULL GROUP BY warehouse_id
"""

SKU_ABC_CLASSES_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
s AS (SELECT sku, CAST(coalesce(sum(ordered_units), 0) AS BIGINT) AS ordered_units FROM current_orders GROUP BY sku),
r AS (
  SELECT sku, ordered_units,
         CAST(row_number() OVER (ORDER BY ordered_units DESC, sku) AS BIGINT) AS units_rank,
         sum(ordered_units) OVER (ORDER BY ordered_units DESC, sku ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(ordered_units) OVER () AS total
  FROM s
)
SELECT sku, ordered_units, units_rank,
       CASE WHEN total <> 0 THEN CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN total = 0 THEN 'C'
            WHEN cum * 5 <= total * 4 OR units_rank = 1 THEN 'A'
            WHEN cum * 20 <= total * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""

REGION_FLOWS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
o AS (
  SELECT lower(regexp_replace(o.customer_region,
           '^[\\x{{0009}}-\\x{{000D}}\\x{{0020}}\\x{{0085}}\\x{{00A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+|[\\x{{0009}}-\\x{{000D}}\\x{{0020}}\\x{{0085}}\\x{{00A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+$',
           '', 'g')) AS r, w.region AS site_region, o.ordered_units
  FROM current_orders o JOIN warehouses w ON o.warehouse_id = w.warehouse_id
)
SELECT CASE r WHEN 'midwest' THEN 'Midwest' WHEN 'south' THEN 'South' WHEN 'southeast' THEN 'Southeast'
              WHEN 'west' THEN 'West' WHEN 'northeast' THEN 'Northeast' ELSE 'Unknown' END AS customer_region,
       coalesce(site_region, 'Unknown') AS warehouse_region,
       CAST(count(*) AS BIGINT) AS orders, CAST(coalesce(sum(ordered_units), 0) AS BIGINT) AS ordered_units
FROM o GROUP BY 1, 2
"""

APPROX_TOP_SKUS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
s AS (SELECT sku, CAST(coalesce(sum(ordered_units), 0) AS BIGINT) AS approx_units FROM current_orders GROUP BY sku),
t AS (SELECT sum(approx_units) AS total FROM s)
SELECT sku, approx_units FROM s, t WHERE total > 0 AND approx_units * 10000 >= total * 5
"""
