"""The whole reporting job: validate, load, compute everything, then write.

All five inputs are checked before anything is computed; a missing input
fails the job with one error naming every missing table and nothing is
written. The four reports and the scorecard are computed and kept
before the first write, so a failure while computing leaves earlier
outputs untouched and every output comes from the same computation over
one file listing of the inputs; reliable checkpoints to the session's
checkpoint folder are available for runs that must not go back to the raw
feeds after an executor loss. Outputs are replaced whole (overwrite mode), so
a rerun after a stop replaces all of them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from dockside.operators import capacity, delivery, forecast, inventory
from dockside.operators.current import current_forecasts, current_orders, current_snapshots
from dockside.plans.scorecard import kpi_summary
from dockside.session import checkpoint_root
from dockside.sources.exports import export_charts, export_reports
from dockside.sources.tables import load_tables


@dataclass
class ReportSet:
    carrier_performance: DataFrame
    inventory_kpis: DataFrame
    forecast_accuracy: DataFrame
    scenario_analysis: DataFrame
    kpi_summary: DataFrame
    otif_by_carrier: DataFrame
    scenario_utilization: DataFrame
    forecast_accuracy_risks: DataFrame

    def reports(self) -> dict[str, DataFrame]:
        return {
            "carrier_performance": self.carrier_performance,
            "inventory_kpis": self.inventory_kpis,
            "forecast_accuracy": self.forecast_accuracy,
            "scenario_analysis": self.scenario_analysis,
            "kpi_summary": self.kpi_summary,
        }

    def charts(self) -> dict[str, DataFrame]:
        return {
            "chart_source_otif_by_carrier": self.otif_by_carrier,
            "chart_source_scenario_utilization": self.scenario_utilization,
            "chart_source_forecast_accuracy_risks": self.forecast_accuracy_risks,
        }


def compute_reports(spark: SparkSession, tables_dir: str, materialize: bool = True,
                    reliable: bool = False) -> ReportSet:
    """Load the five inputs and compute every report and chart extract.

    With ``materialize`` the four reports and the scorecard are computed now
    and kept in executor memory and disk, so writing them later reads no
    input again and every output comes from the same computation. A lost
    executor recomputes its blocks from the inputs. With ``reliable`` the
    reports are also checkpointed to the session's checkpoint folder, which
    cuts their lineage at the cost of one more write each.
    """
    t = load_tables(spark, tables_dir)
    orders = current_orders(t["customer_orders"])
    snaps = current_snapshots(t["inventory"])
    fc = current_forecasts(t["demand_forecast"])
    if materialize:
        # Current orders feed four reports: deduplicate them once.
        orders = orders.persist(StorageLevel.MEMORY_AND_DISK)

    perf = delivery.carrier_performance(orders, t["carriers"])
    kpis = inventory.inventory_kpis(snaps, orders)
    acc = forecast.forecast_accuracy(fc)
    analysis = capacity.scenario_analysis(
        capacity.scenario_days(capacity.daily_demand(orders), t["warehouses"]))
    if materialize:
        # The four reports are independent Spark jobs; submit them together
        # so their stages share the executors.
        with ThreadPoolExecutor(max_workers=4) as pool:
            perf, kpis, acc, analysis = pool.map(
                lambda df: _keep(spark, df, reliable), (perf, kpis, acc, analysis))
    summary = kpi_summary(orders, perf, acc, kpis, analysis)
    if materialize:
        summary = _keep(spark, summary, reliable)
        orders.unpersist()
    return ReportSet(
        carrier_performance=perf,
        inventory_kpis=kpis,
        forecast_accuracy=acc,
        scenario_analysis=analysis,
        kpi_summary=summary,
        otif_by_carrier=delivery.otif_by_carrier(perf),
        scenario_utilization=capacity.scenario_utilization(analysis),
        forecast_accuracy_risks=forecast.forecast_accuracy_risks(acc),
    )


def chart_extracts(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three chart extracts by name, from the tables that they need."""
    t = load_tables(spark, tables_dir, ["customer_orders", "demand_forecast", "warehouses", "carriers"])
    orders = current_orders(t["customer_orders"])
    days = capacity.scenario_days(capacity.daily_demand(orders), t["warehouses"])
    accuracy = forecast.forecast_accuracy(current_forecasts(t["demand_forecast"]))
    return {
        "chart_source_otif_by_carrier": delivery.otif_by_carrier(delivery.carrier_performance(orders, t["carriers"])),
        "chart_source_scenario_utilization": capacity.scenario_utilization(capacity.scenario_analysis(days)),
        "chart_source_forecast_accuracy_risks": forecast.forecast_accuracy_risks(accuracy),
    }


def _keep(spark: SparkSession, df: DataFrame, reliable: bool) -> DataFrame:
    if reliable:
        checkpoint_root(spark)
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def release(reports: ReportSet) -> None:
    """Drop the kept copies of the reports, apart from the scorecard."""
    for df in (reports.carrier_performance, reports.inventory_kpis,
               reports.forecast_accuracy, reports.scenario_analysis):
        df.unpersist()


def report_run(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Run the whole job; reports go to ``out_dir/reports``, charts to
    ``out_dir/charts``. Returns the scorecard rows."""
    rs = compute_reports(spark, tables_dir)
    export_reports(spark, rs.reports(), f"{out_dir.rstrip('/')}/reports").collect()
    export_charts(spark, rs.charts(), f"{out_dir.rstrip('/')}/charts").collect()
    release(rs)
    return rs.kpi_summary
