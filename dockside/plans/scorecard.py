"""The six-line executive scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockside.functions import rint_long, sum0
from dockside.operators.capacity import SCENARIO_ANALYSIS_SQL
from dockside.operators.current import CURRENT_ORDERS_CTE
from dockside.operators.delivery import CARRIER_PERFORMANCE_SQL
from dockside.operators.forecast import FORECAST_ACCURACY_SQL
from dockside.operators.inventory import INVENTORY_KPIS_SQL

# Metric names, in scorecard order.
METRICS = (
    "Total Orders",
    "Total Units",
    "Average OTIF %",
    "Average Forecast Accuracy %",
    "SKUs at Reorder Risk",
    "High-Risk Scenario Days",
)


def _rounded_mean_of_percents(c: str):
    # Two-decimal percentages summed as whole hundredths: exact, then rounded
    # half to even back to two decimals.
    return F.rint(F.try_divide(F.sum(rint_long(F.col(c) * 100)).cast("double"),
                               F.count(c).cast("double"))) / F.lit(100.0)


def kpi_summary(orders: DataFrame, performance: DataFrame, accuracy: DataFrame,
                kpis: DataFrame, analysis: DataFrame) -> DataFrame:
    """Scorecard rows (metric, value) from current orders and the four reports."""
    totals = orders.agg(F.count(F.lit(1)).alias("orders"), sum0("ordered_units").alias("units"))
    return scorecard(totals, performance, accuracy, kpis, analysis)


def scorecard(totals: DataFrame, performance: DataFrame, accuracy: DataFrame,
              kpis: DataFrame, analysis: DataFrame) -> DataFrame:
    """The same from one row with the number of orders and units.

    Each figure is a one-row aggregate of its input; the six rows are
    stacked and kept in scorecard order.
    """
    parts = [
        totals.select(F.explode(F.array(
            F.struct(F.lit(0).alias("pos"), F.col("orders").cast("double").alias("value")),
            F.struct(F.lit(1).alias("pos"), F.col("units").cast("double").alias("value")))).alias("m"))
        .select("m.pos", "m.value"),
        performance.agg(_rounded_mean_of_percents("otif_percent").alias("value"))
        .select(F.lit(2).alias("pos"), "value"),
        accuracy.agg(_rounded_mean_of_percents("forecast_accuracy_percent").alias("value"))
        .select(F.lit(3).alias("pos"), "value"),
        kpis.agg(F.count_if(F.col("inventory_status") == "REORDER RISK").cast("double").alias("value"))
        .select(F.lit(4).alias("pos"), "value"),
        analysis.agg(sum0("high_risk_days").cast("double").alias("value"))
        .select(F.lit(5).alias("pos"), "value"),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    names = F.array(*[F.lit(m) for m in METRICS])
    return stacked.orderBy("pos").select(
        F.element_at(names, F.col("pos") + 1).alias("metric"), F.col("value").cast("double").alias("value"))


KPI_SUMMARY_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT * FROM (
  SELECT 'Total Orders' AS metric, CAST(count(*) AS DOUBLE) AS value FROM current_orders
  UNION ALL SELECT 'Total Units', CAST(coalesce(sum(ordered_units), 0) AS DOUBLE) FROM current_orders
  UNION ALL SELECT 'Average OTIF %',
    round_even(CAST(sum(round_even(otif_percent * 100, 0)) AS DOUBLE) / nullif(count(otif_percent), 0), 0) / 100
    FROM ({CARRIER_PERFORMANCE_SQL}) p
  UNION ALL SELECT 'Average Forecast Accuracy %',
    round_even(CAST(sum(round_even(forecast_accuracy_percent * 100, 0)) AS DOUBLE) / nullif(count(forecast_accuracy_percent), 0), 0) / 100
    FROM ({FORECAST_ACCURACY_SQL}) a
  UNION ALL SELECT 'SKUs at Reorder Risk', CAST(count(CASE WHEN inventory_status = 'REORDER RISK' THEN 1 END) AS DOUBLE)
    FROM ({INVENTORY_KPIS_SQL}) k
  UNION ALL SELECT 'High-Risk Scenario Days', CAST(coalesce(sum(high_risk_days), 0) AS DOUBLE)
    FROM ({SCENARIO_ANALYSIS_SQL}) s
)
"""
