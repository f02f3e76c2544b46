"""Reading a feed table as a stream of files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from dockside.schemas import SCHEMAS
from dockside.sources.tables import conform, is_missing_path, table_path


def read_feed_stream(spark: SparkSession, source: str, table: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one feed, typed with the table's declared schema.

    ``source`` is either a folder the feed's files land in, or the folder of
    input tables, where ``<table>.parquet`` is a folder or a single file.
    Every file is read once; the query's checkpoint records which.
    """
    path, glob = source.rstrip("/"), None
    # Streams need the file schema up front; take it from the data at rest.
    # Spark looks the files up, so any file system it reads will do.
    try:
        probe = spark.read.parquet(table_path(path, table))
        if [f.rsplit("/", 1)[-1] for f in probe.inputFiles()[:2]] == [f"{table}.parquet"]:
            glob = f"{table}.parquet"
        else:
            path = table_path(path, table)
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        probe = spark.read.parquet(path)
    reader = spark.readStream.schema(probe.schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform(reader.parquet(path), SCHEMAS[table])
