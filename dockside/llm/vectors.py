"""Embedding columns: which rows count, and how tasks see them as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable(vector: Column | str) -> Column:
    """Whether a vector is not null or zero and holds only finite numbers."""
    v = F.col(vector) if isinstance(vector, str) else vector
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & F.exists(v, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of one length as rows of doubles."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """One table for each run of rows that are equal in the integer columns ``keys``.

    For use in ``mapInArrow`` over partitions that hold each group whole and
    sorted. It spares the cost that Spark has for each small group.
    """
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        columns = [table[k].to_numpy() for k in keys]
        new = np.zeros(len(table), bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        if held:
            new[0] = any(held[-1][k][-1].as_py() != c[0] for k, c in zip(keys, columns))
        cuts = [0, *np.flatnonzero(new).tolist(), len(table)] if not new[0] else [*np.flatnonzero(new).tolist(), len(table)]
        if new[0] and held:
            yield pa.concat_tables(held)
            held = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b == a:
                continue
            held.append(table.slice(a, b - a))
            if b < len(table):
                yield pa.concat_tables(held)
                held = []
    if held:
        yield pa.concat_tables(held)


def in_groups(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Partitions that hold each group whole and sorted by its keys."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)
