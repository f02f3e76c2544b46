"""The whole reporting job: validation first, every output written and replaced."""

from __future__ import annotations

import os
import shutil

import pytest

from dockside.plans import report_job
from dockside.sources.csv import read_csv
from dockside.sources.tables import MissingInputsError


def test_missing_inputs_fail_before_anything_is_written(spark, small_dir, scratch):
    partial = os.path.join(scratch, "tables")
    os.makedirs(partial)
    for name in ("customer_orders", "warehouses", "carriers"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), os.path.join(partial, f"{name}.parquet"))
    out = os.path.join(scratch, "out")
    with pytest.raises(MissingInputsError) as err:
        report_job.report_run(spark, partial, out)
    assert err.value.missing == ["inventory", "demand_forecast"]
    assert not os.path.exists(out)


def test_run_writes_all_outputs_and_a_rerun_replaces_them(spark, small_dir, scratch):
    out = os.path.join(scratch, "out")
    first = [tuple(r) for r in report_job.report_run(spark, small_dir, out).collect()]
    assert [m for m, _ in first] == ["Total Orders", "Total Units", "Average OTIF %",
                                     "Average Forecast Accuracy %", "SKUs at Reorder Risk",
                                     "High-Risk Scenario Days"]
    for name in ("carrier_performance", "inventory_kpis", "forecast_accuracy", "scenario_analysis", "kpi_summary"):
        assert os.path.isdir(os.path.join(out, "reports", name))
    for name in ("chart_source_otif_by_carrier", "chart_source_scenario_utilization",
                 "chart_source_forecast_accuracy_risks"):
        parts = [f for f in os.listdir(os.path.join(out, "charts", name)) if f.endswith(".csv")]
        assert len(parts) == 1
    second = [tuple(r) for r in report_job.report_run(spark, small_dir, out).collect()]
    assert first == second


def test_written_report_keeps_rows_and_order(spark, small_dir, scratch):
    from pyspark.sql import types as T

    out = os.path.join(scratch, "out")
    rs = report_job.compute_reports(spark, small_dir)
    report_job.export_reports(spark, rs.reports(), out)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in rs.carrier_performance.schema.fields])
    folder = os.path.join(out, "carrier_performance")
    back = []
    for part in sorted(f for f in os.listdir(folder) if f.endswith(".csv")):
        back.extend(tuple(r) for r in read_csv(spark, os.path.join(folder, part), schema).collect())
    assert back == [tuple(r) for r in rs.carrier_performance.collect()]
