"""Jobs that read or write storage: input loading, exports, the report run.

Each takes the folder of input tables and, where it writes, an output
folder; the registered versions write under a fresh folder inside the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockside.operators import models
from dockside.operators.current import current_orders
from dockside.plans import report_job
from dockside.schemas import REPORT_INPUTS
from dockside.session import run_folder
from dockside.sources.exports import export_charts, export_raw_tables, export_reports
from dockside.sources.tables import input_row_counts, load_tables


def load_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the five inputs exist, read them typed, and count raw rows."""
    return input_row_counts(load_tables(spark, tables_dir, REPORT_INPUTS))


def raw_table_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the five inputs as header CSV folders, in the layout the job reads."""
    out = out_dir or run_folder(spark, "raw-tables")
    return export_raw_tables(spark, load_tables(spark, tables_dir, REPORT_INPUTS, nan_as_null=False), out)


def report_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the five reports as header CSV and report the counts."""
    out = out_dir or run_folder(spark, "reports")
    rs = report_job.compute_reports(spark, tables_dir)
    counts = export_reports(spark, rs.reports(), out)
    report_job.release(rs)
    rs.kpi_summary.unpersist()
    return counts


def chart_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three chart extracts as single header CSV files."""
    out = out_dir or run_folder(spark, "charts")
    return export_charts(spark, report_job.chart_extracts(spark, tables_dir), out)


def report_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole reporting job; returns the scorecard."""
    return report_job.report_run(spark, tables_dir, out_dir or run_folder(spark, "report-run"))


def demand_forecast_backtest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test the demand forecast on the last two weeks of orders.

    Writes the forecasts beside the actual units to ``backtest``, and the
    errors of the learned and the flat forecast to ``score``.
    """
    out = out_dir or run_folder(spark, "forecast-backtest")
    orders = current_orders(load_tables(spark, tables_dir, ["customer_orders"])["customer_orders"])
    rows = models.demand_forecast_backtest(orders)
    rows.write.parquet(f"{out}/backtest")
    written = spark.read.schema(rows.schema).parquet(f"{out}/backtest")
    models.forecast_errors(written).write.parquet(f"{out}/score")
    return written


def _counts_sql(name_col: str, parts: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS {name_col}, CAST(count(*) AS BIGINT) AS rows_written, "
        f"CAST(count(*) AS BIGINT) AS rows_read_back FROM ({sql}) t"
        for name, sql in parts.items())


def _report_sql() -> dict[str, str]:
    from dockside.operators.capacity import SCENARIO_ANALYSIS_SQL
    from dockside.operators.delivery import CARRIER_PERFORMANCE_SQL
    from dockside.operators.forecast import FORECAST_ACCURACY_SQL
    from dockside.operators.inventory import INVENTORY_KPIS_SQL
    from dockside.plans.scorecard import KPI_SUMMARY_SQL
    return {
        "carrier_performance": CARRIER_PERFORMANCE_SQL,
        "inventory_kpis": INVENTORY_KPIS_SQL,
        "forecast_accuracy": FORECAST_ACCURACY_SQL,
        "scenario_analysis": SCENARIO_ANALYSIS_SQL,
        "kpi_summary": KPI_SUMMARY_SQL,
    }


def _chart_sql() -> dict[str, str]:
    from dockside.operators.capacity import SCENARIO_UTILIZATION_SQL
    from dockside.operators.delivery import OTIF_BY_CARRIER_SQL
    from dockside.operators.forecast import FORECAST_ACCURACY_RISKS_SQL
    return {
        "chart_source_otif_by_carrier": OTIF_BY_CARRIER_SQL,
        "chart_source_scenario_utilization": SCENARIO_UTILIZATION_SQL,
        "chart_source_forecast_accuracy_risks": FORECAST_ACCURACY_RISKS_SQL,
    }


# Reference SQL (DuckDB dialect): the row counts each export must report.
REPORT_EXPORT_SQL = _counts_sql("report_name", _report_sql())
CHART_EXPORT_SQL = _counts_sql("extract_name", _chart_sql())
RAW_TABLE_EXPORT_SQL = _counts_sql("table_name", {name: f"SELECT * FROM {name}" for name in REPORT_INPUTS})
