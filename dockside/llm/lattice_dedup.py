"""Near-duplicate vectors by lattice hashing.

Each table projects the unit vectors at random to two times eight dimensions
and decodes both halves to their nearest points of the E8 lattice; the two
points name a cell. A vector lies in its own cell and in the neighbouring
cells it is closest to. Vectors that share a cell are compared by cosine.

Vectors that share several cells count once: a pair belongs to the first cell
that both lie in. Equal vectors are compared as one that counts for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockside.llm.components import component_labels
from dockside.llm.vectors import comparable, in_groups, matrix, whole_groups
from dockside.session import checkpoint_root

TABLES = 4
NEIGHBOURS = 2
HALVES = 2

# Length of a unit vector's projection if it kept its length, in lattice units.
SCALE = 3.5

# Vectors of one cell compared at a time.
BLOCK = 1024


def _even_point(x: np.ndarray) -> np.ndarray:
    """The nearest point with whole coordinates and an even sum."""
    near = np.rint(x)
    off = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def lattice_point(x: np.ndarray) -> np.ndarray:
    """The nearest point of the E8 lattice for each row of eight numbers."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def _steps() -> np.ndarray:
    """The 240 shortest steps from a lattice point to its neighbours."""
    two = [[a if k == i else b if k == j else 0 for k in range(8)]
           for i, j in combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    return np.array(two + [s for s in product((0.5, -0.5), repeat=8) if sum(s) % 2 == 0])


def lattice_cells(unit: np.ndarray) -> np.ndarray:
    """Cells of each unit vector: its own and the nearest ones, table by table."""
    rng, steps, out = np.random.default_rng(unit.shape[1]), _steps(), []
    for table in range(TABLES):
        own, moved, gain = np.zeros(len(unit), np.int64), [], []
        for _ in range(HALVES):
            axes = rng.standard_normal((unit.shape[1], 8)) / np.sqrt(unit.shape[1])
            names = rng.integers(1, 2**61, 8) | 1
            x = unit @ axes * SCALE + 2 * rng.random(8)
            point = lattice_point(x)
            near = (x - point) @ steps.T
            best = np.argpartition(-near, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
            own += ((2 * point).astype(np.int64) * names).sum(axis=1)
            moved.append(((2 * steps).astype(np.int64) * names).sum(axis=1)[best])
            gain.append(np.take_along_axis(near, best, axis=1))
        best = np.argsort(-np.concatenate(gain, axis=1), axis=1, kind="stable")[:, :NEIGHBOURS]
        other = own[:, None] + np.take_along_axis(np.concatenate(moved, axis=1), best, axis=1)
        out.append(np.concatenate([own[:, None], other], axis=1) * 64 + table)
    return np.concatenate(out, axis=1)


def _met_first(cells_a: np.ndarray, cells_b: np.ndarray, cell: int) -> np.ndarray:
    """Whether ``cell`` is the first that the vectors of a pair share.

    Cells are ordered by table, then by number.
    """
    first = np.ones(len(cells_a), bool)
    for start in range(0, cells_a.shape[1], NEIGHBOURS + 1):
        in_table = slice(start, start + NEIGHBOURS + 1)
        here = start // (NEIGHBOURS + 1) == cell % 64
        at = np.flatnonzero(first)
        a, b = cells_a[at, in_table], cells_b[at, in_table]
        for i in range(NEIGHBOURS + 1):
            for j in range(NEIGHBOURS + 1):
                same = a[:, i] == b[:, j]
                first[at[same & (a[:, i] < cell) if here else same]] = False
        if here:
            return first
    return first


def _linked(group: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of one cell's rows: ids, links that belong to the cell, and a linked id each."""
    ids, cell, copies = group["row"].to_numpy(), group["cell"][0].as_py(), group["copies"].to_numpy()
    unit, side = matrix(group["unit"]), group["own"].to_numpy()
    cells = group["cells"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    close = unit @ unit.T >= least
    low, high = group["low"][0].as_py(), group["high"][0].as_py()
    if low != high:
        close &= side[:, None] != side[None, :]
    np.fill_diagonal(close, False)
    a, b = np.nonzero(np.triu(close))
    first = _met_first(cells[a], cells[b], cell)
    a_first, b_first = a[first], b[first]
    links = np.bincount(np.concatenate([a_first, b_first]), np.concatenate([copies[b_first], copies[a_first]]), len(ids))
    root = np.arange(len(ids))
    np.fill_diagonal(close, True)
    while len(a):
        least_near = np.where(close, root[None, :], len(ids)).min(axis=1)
        if (least_near == root).all():
            break
        root = least_near
    return ids, links, ids[root]


def vector_components(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                      least: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors``.

    Two rows link when their cosine, in double precision, is ``least`` or more
    and they share a cell. ``component_id`` is the least key reachable by
    links; ``kept`` marks the rows whose key it is. Vectors that are null,
    zero or hold null or non-finite numbers link with nothing, as do vectors
    of different lengths. Equal rows count each; a row with a null key takes
    its component's id, or null where it is alone, and is not kept. Other
    columns are ignored; an empty table gives no rows.
    """
    checkpoint_root(vectors.sparkSession)
    v, sound = F.col(vector).cast("array<double>"), comparable(vector)
    # Equal vectors have equal digests of 128 bits, which stand for them in shuffles.
    digest = F.when(sound, F.struct(F.xxhash64(v).alias("a"), F.xxhash64(F.lit(1), v).alias("b")))
    named = vectors.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("vec_id"),
                           v.alias("v"), digest.alias("digest")).checkpoint()
    distinct = named.filter("digest IS NOT NULL").groupBy("digest").agg(
        F.min("row").alias("row"), F.count("*").alias("copies"), F.min("vec_id").alias("least_id")).checkpoint()

    @F.arrow_udf("array<double>")
    def to_unit(column: pa.Array) -> pa.Array:
        flat, size = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy()
        starts = np.cumsum(size) - size
        largest = np.maximum.reduceat(np.abs(flat), starts)
        flat = flat / np.repeat(largest, size)
        return pa.ListArray.from_arrays(pa.array(np.append(starts, len(flat)), pa.int32()),
                                        pa.array(flat / np.repeat(np.sqrt(np.add.reduceat(flat ** 2, starts)), size)))

    @F.arrow_udf("array<long>")
    def to_cells(column: pa.Array) -> pa.Array:
        size, out = column.value_lengths().to_numpy(), np.empty((len(column), TABLES * (NEIGHBOURS + 1)), np.int64)
        for width in np.unique(size):
            at = np.flatnonzero(size == width)
            out[at] = lattice_cells(matrix(column.take(pa.array(at)))) + (int(width) << 32)
        ends = np.arange(len(column) + 1) * out.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(out.ravel()))

    units = named.select("row", "v").join(distinct.select("row", "copies"), "row").select(
        "row", "copies", to_unit("v").alias("unit"))
    units = units.select("row", "copies", "unit", to_cells("unit").alias("cells"))
    members = units.select("row", F.explode(F.array_distinct("cells")).alias("cell"))
    crowded = members.groupBy("cell").agg(F.count("*").alias("n")).filter("n > 1")

    # Blocks of a crowded cell meet pairwise.
    n_blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("row"), n_blocks)
    met = (members.join(crowded, "cell")
           .select("row", "cell", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)).alias("other"))
           .select("row", "cell", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
           .join(units, "row"))
    keys = ["cell", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, keys):
            ids, links, near = _linked(group, least)
            some = (links > 0) | (near != ids)
            if some.any():
                yield pa.record_batch([ids[some], links[some].astype(np.int64), near[some]], ["row", "links", "near"])

    links = in_groups(met, keys).mapInArrow(compare, "row long, links long, near long").checkpoint()
    labels = component_labels(links.select(F.col("row").alias("a"), F.col("near").alias("b")))
    counts = links.groupBy("row").agg(F.sum("links").alias("n_links"))
    placed = (distinct.join(counts, "row", "left").join(labels.withColumnRenamed("node", "row"), "row", "left")
              .withColumn("label", F.coalesce("label", "row")))
    least_ids = placed.groupBy("label").agg(F.min("least_id").alias("component_id"))
    found = placed.join(least_ids, "label").select(
        "digest", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return named.select("vec_id", "digest").join(found, "digest", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
            "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
