"""Exports: raw input tables as CSV, the five reports and three chart extracts.

Each export writes, then reads the written files back and reports row
counts from both sides, so a caller sees at once whether what landed on
storage is what was meant to.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from dockside.schemas import SCHEMAS
from dockside.sources.csv import write_csv

# Independent small outputs are written by concurrent Spark jobs, submitted
# from this many driver threads.
WRITE_THREADS = 4


def _each(items: Mapping[str, DataFrame], write: Callable[[str, DataFrame], tuple[str, int, int]]):
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        return list(pool.map(lambda kv: write(*kv), items.items()))


def _counts(spark: SparkSession, rows: list[tuple[str, int, int]], name_col: str) -> DataFrame:
    return spark.createDataFrame(rows, f"{name_col} string, rows_written bigint, rows_read_back bigint")


def _count_back(spark: SparkSession, path: str) -> int:
    return spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(path).count()


def export_raw_tables(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as a header CSV folder ``<out_dir>/<name>``.

    Returns one row per table with the rows written and the rows read back.
    """
    def one(name: str, df: DataFrame):
        path = f"{out_dir.rstrip('/')}/{name}"
        ordered = df.select(*[f.name for f in SCHEMAS[name].fields]) if name in SCHEMAS else df
        write_csv(ordered, path)
        return name, df.count(), _count_back(spark, path)

    return _counts(spark, _each(tables, one), "table_name")


def export_reports(spark: SparkSession, reports: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each report as header CSV in its sort order, replacing old output.

    The reports arrive already sorted; Spark writes a sorted DataFrame as
    part files in that order, so reading the folder's files in name order
    gives the rows in report order.
    """
    def one(name: str, df: DataFrame):
        path = f"{out_dir.rstrip('/')}/{name}"
        n = df.count()
        write_csv(df, path)
        return name, n, _count_back(spark, path)

    return _counts(spark, _each(reports, one), "report_name")


def export_charts(spark: SparkSession, extracts: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each chart extract as one header CSV file, replacing old output."""
    def one(name: str, df: DataFrame):
        path = f"{out_dir.rstrip('/')}/{name}"
        n = df.count()
        write_csv(df, path, single_file=True)
        return name, n, _count_back(spark, path)

    return _counts(spark, _each(extracts, one), "extract_name")
