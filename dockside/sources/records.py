"""Records of CSV files whose quoted texts hold line breaks, read by many tasks.

Spark cuts a large file into splits of whole lines. Whether a line begins
inside a quoted text depends on all lines before it, so each split first tells
how it would end if it began inside or outside of one. These answers, put
together in file order, say how each split begins. Lines are then joined to
records where they lie; only records that cross a split are brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockside.session import checkpoint_root

# The rest of a quoted text up to its closing quote; two quotes stand for one.
_TEXT = '[^"]*+(?:""[^"]*+)*+'
# Whole fields, each with the comma after it.
_FIELDS = f'(?:(?:[^",][^,]*+|"{_TEXT}"[^,]*+|),)*+'

_ENDS = "if_closed boolean, if_open boolean"


def ends_open(line: Column) -> Column:
    """Whether a line that begins a record ends inside a quoted text."""
    return line.rlike(rf'^{_FIELDS}"{_TEXT}\z')


def _stays_open(line: Column) -> Column:
    """Whether a line that begins inside a quoted text ends inside one."""
    return line.rlike(rf'^{_TEXT}(?:\z|"[^,]*+,{_FIELDS}"{_TEXT}\z)')


def open_after(if_closed: np.ndarray, if_open: np.ndarray, begins_open: bool) -> np.ndarray:
    """Whether a quoted text is open after each step, given what each step does to either state."""
    at = np.arange(len(if_closed))
    settled = np.maximum.accumulate(np.where(if_closed == if_open, at, -1))
    turns = np.cumsum(if_closed & ~if_open)
    since = turns - np.where(settled >= 0, turns[settled], 0)
    return np.where(settled >= 0, if_closed[settled], begins_open) ^ (since % 2 == 1)


def _by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    for batch in batches:
        if not batch.num_rows:
            continue
        start, file = batch["start"].to_numpy(), batch["file"].dictionary_encode().indices.to_numpy()
        cuts = np.flatnonzero((np.diff(start) != 0) | (np.diff(file) != 0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(start)]):
            yield (batch["file"][a].as_py(), int(start[a])), batch.slice(a, b - a)


def _steps(lines: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return (lines["if_closed"].to_numpy(zero_copy_only=False), lines["if_open"].to_numpy(zero_copy_only=False))


def _split_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ends: dict[tuple[str, int], tuple[bool, bool]] = {}
    for split, lines in _by_split(batches):
        ends[split] = tuple(bool(open_after(*_steps(lines), state)[-1]) for state in ends.get(split, (False, True)))
    yield pa.RecordBatch.from_pylist(
        [{"file": f, "start": s, "if_closed": c, "if_open": o} for (f, s), (c, o) in ends.items()],
        pa.schema([("file", pa.string()), ("start", pa.int64()), ("if_closed", pa.bool_()), ("if_open", pa.bool_())]))


def _open_splits(splits: pd.DataFrame) -> pd.DataFrame:
    """The splits of one file that begin inside a quoted text."""
    splits = splits.sort_values("start")
    after = open_after(splits["if_closed"].to_numpy(bool), splits["if_open"].to_numpy(bool), False)
    return splits[["file", "start"]][np.append(False, after[:-1])]


_RECORD = pa.schema([("file", pa.string()), ("start", pa.int64()), ("begins", pa.int32()),
                     ("header", pa.bool_()), ("text", pa.string())])


def _records(crossing: bool):
    """Records that lie within one split or, if ``crossing``, the parts of all others.

    ``begins`` is 1 for a part that begins its record, else 0.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, begins, header, state = None, [], True, False, False

        def part() -> dict:
            return {"file": current[0], "start": current[1], "begins": int(begins), "header": header,
                    "text": "\n".join(held)}

        for split, lines in _by_split(batches):
            out, first = [], split != current
            if first:
                if held and crossing:
                    out.append(part())
                current, held, state = split, [], lines["begins_open"][0].as_py()
                begins = not state
            after = open_after(*_steps(lines), state)
            before = np.append(state, after[:-1])
            state = bool(after[-1])
            for i in np.flatnonzero(before | after).tolist():
                if not held:
                    header = first and i == 0 and split[1] == 0
                held.append(lines["value"][i].as_py())
                if not after[i]:
                    if begins != crossing:
                        out.append(part())
                    held, begins = [], True
            if out:
                yield pa.RecordBatch.from_pylist(out, _RECORD)
            alone = np.flatnonzero(~before & ~after)
            if len(alone) and not crossing:
                n = len(alone)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([split[0]] * n), pa.array([split[1]] * n, pa.int64()), pa.array(np.ones(n, np.int32)),
                     pa.array((alone == 0) & first & (split[1] == 0)), lines["value"].take(pa.array(alone))],
                    schema=_RECORD)
        if held and crossing:
            yield pa.RecordBatch.from_pylist([part()], _RECORD)

    return read


def quoted_breaks(spark: SparkSession, path: str) -> bool:
    """Whether any quoted text under ``path`` holds a line break."""
    return not spark.read.text(path).filter(ends_open(F.col("value"))).isEmpty()


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(header, text) for each record of the CSV files under ``path``.

    ``header`` marks the first record of a file. The lines are checkpointed
    once, so that both steps see the same splits.
    """
    checkpoint_root(spark)
    line = F.col("value")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        line, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        ends_open(line).alias("if_closed"), _stays_open(line).alias("if_open")).checkpoint()
    opened = (lines.drop("value").mapInArrow(_split_ends, f"file string, start long, {_ENDS}")
              .groupBy("file").applyInPandas(_open_splits, "file string, start long"))
    # At most one row for each split of the input; the join keeps the lines in order.
    placed = lines.join(F.broadcast(opened.withColumn("begins_open", F.lit(True))), ["file", "start"], "left").withColumn(
        "begins_open", F.coalesce("begins_open", F.lit(False)))
    schema = "file string, start long, begins int, header boolean, text string"
    whole = placed.mapInArrow(_records(False), schema)
    parts = placed.mapInArrow(_records(True), schema).withColumn(
        "record", F.expr("sum(begins) OVER (PARTITION BY file ORDER BY start, begins)"))
    joined = parts.groupBy("file", "record").agg(
        F.bool_or("header").alias("header"),
        F.array_sort(F.collect_list(F.struct("start", "begins", "text"))).alias("parts")).select(
            "header", F.array_join(F.col("parts.text"), "\n").alias("text"))
    return whole.select("header", "text").union(joined).withColumn("text", F.regexp_replace("text", r"\r\z", ""))
