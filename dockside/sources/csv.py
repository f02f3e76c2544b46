"""Header CSV files: written so they read back exactly, read by column name.

Writing keeps white space at the edges of values (Spark trims it by
default), writes dates as yyyy-MM-dd and timestamps with microseconds, and
leaves missing values as empty fields. Reading takes every column as text,
binds columns by their header names, maps empty fields and the markers NA,
NaN and null to null, then casts each declared column to its type. Many tasks
share a large file, also where quoted texts hold line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockside.schemas import SCHEMAS
from dockside.sources.records import csv_records, quoted_breaks

# Field texts read as missing, besides an empty unquoted field.
MISSING_MARKERS = ("NA", "NaN", "null")

# Stand-in for a quoted empty field ("") while parsing: Spark would otherwise
# read it as the null value, and an empty string would not survive the trip.
_EMPTY_TEXT = "\u0001empty\u0001"

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as header CSV under ``path``, replacing earlier output.

    ``single_file`` gathers the rows into one part file; use it only for
    small extracts, since one task then writes everything.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").options(**_COMMON)
     .option("nullValue", "").option("emptyValue", '""').csv(path))


def _typed(text, dtype: T.DataType):
    if isinstance(dtype, T.DateType):
        # A time of day after the date, if any, is dropped.
        return F.to_date(F.substring(text, 1, 10), DATE_FORMAT)
    if isinstance(dtype, T.TimestampType):
        return text.cast("timestamp")
    return text.cast(dtype)


def _records_as_columns(spark: SparkSession, path: str, names: list[str], options: dict[str, str]) -> DataFrame:
    fields = ", ".join(f"`{n.replace('`', '``')}` string" for n in names)
    # The parser would give a row of nulls for an empty line.
    rows = csv_records(spark, path).filter("text <> ''").select(
        "header", F.from_csv("text", fields, options).alias("row"))
    header = F.array(*[F.col("row").getField(n) for n in names])
    same = F.when(header.eqNullSafe(F.array(*[F.lit(n) for n in names])), F.lit(False)).otherwise(
        F.raise_error(F.concat(F.lit(f"CSV files at {path} differ in their headers: "), F.array_join(header, ", ", ""))))
    return rows.filter(F.when(F.col("header"), same).otherwise(F.lit(True))).select("row.*")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV files, binding the declared columns by header name.

    Columns not in the schema are dropped; a declared column missing from
    the header is an error. One job looks for line breaks in quoted texts: only
    where there are some does the file need more than Spark's reader of lines.
    """
    options = _COMMON | {"nullValue": "", "emptyValue": _EMPTY_TEXT}
    reader = spark.read.options(**options).option("inferSchema", "false").option("enforceSchema", "false")
    if quoted_breaks(spark, path):
        names = reader.option("multiLine", "true").csv(path).columns
        raw = _records_as_columns(spark, path, names, options | {"multiLine": "true"})
    else:
        raw = reader.csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns: {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        text = F.col(f"`{field.name}`")
        text = (F.when(text.isin(*MISSING_MARKERS), F.lit(None).cast("string"))
                .when(text == _EMPTY_TEXT, F.lit("")).otherwise(text))
        cols.append(_typed(text, field.dataType).alias(field.name))
    return raw.select(*cols)


def read_table_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one input table from header CSV files with its declared schema."""
    return read_csv(spark, path, SCHEMAS[table])
