"""Input tables stored as one Parquet dataset per table under a folder.

Every table is read with its declared schema, bound by column name: columns
are selected and cast by name, extra columns are ignored. A NaN unit cost is
read as missing, since every report treats it so.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockside.schemas import REPORT_INPUTS, SCHEMAS
from dockside.sources.csv import read_table_csv


class MissingInputsError(FileNotFoundError):
    """Raised once, naming every input table that is absent."""

    def __init__(self, missing: list[str], locations: Mapping[str, str]):
        self.missing = list(missing)
        listed = ", ".join(f"{name} ({locations[name]})" for name in self.missing)
        super().__init__(f"missing input tables: {listed}")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, nan_as_null: bool = True) -> DataFrame:
    """Select the declared columns by name and cast them to their types.

    With ``nan_as_null`` a NaN unit cost becomes null, as the reports read it;
    feed quality reports keep NaN to count it apart from null.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if field.name == "unit_cost" and nan_as_null:
            c = c.cast("double")
            c = F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
        elif types.get(field.name) == field.dataType:
            # Taken as it is, so that plans which read a table twice can share one scan.
            cols.append(c)
            continue
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def is_missing_path(err: AnalysisException) -> bool:
    cls = getattr(err, "getCondition", None)
    condition = cls() if callable(cls) else None
    if condition is None:
        condition = getattr(err, "getErrorClass", lambda: None)()
    return condition == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return conform(spark.read.parquet(table_path(folder, name)), SCHEMAS[name])


def load_tables(spark: SparkSession, folder: str,
                names: Iterable[str] = REPORT_INPUTS, nan_as_null: bool = True) -> dict[str, DataFrame]:
    """Read the named tables after checking that each exists.

    A table is ``<name>.parquet``, or else a folder ``<name>`` of header CSV
    files, as the raw table export writes it.
    If any are absent, one MissingInputsError lists all of them. Reading is
    lazy apart from the file listing Spark does to resolve each path, and for
    CSV files a look for line breaks in quoted texts.
    """
    names = list(names)
    locations = {name: table_path(folder, name) for name in names}
    frames: dict[str, DataFrame] = {}
    missing: list[str] = []
    for name in names:
        for read in (lambda: spark.read.parquet(locations[name]),
                     lambda: read_table_csv(spark, f"{folder.rstrip('/')}/{name}", name)):
            try:
                frames[name] = conform(read(), SCHEMAS[name], nan_as_null)
                break
            except AnalysisException as err:
                if not is_missing_path(err):
                    raise
        else:
            missing.append(name)
    if missing:
        raise MissingInputsError(missing, locations)
    return frames


def input_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with the number of raw rows read, repeats included.

    The counts run as one job over the union of the tables' count aggregates.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), F.col("row_count"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


INPUT_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {name}"
    for name in REPORT_INPUTS)
