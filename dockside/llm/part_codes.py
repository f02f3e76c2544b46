"""Compress vectors to short codes: one entry of a codebook for each part of a vector.

Components become whole numbers, so codebooks and errors do not depend on how
rows are dealt. The entries are fitted by Lloyd's rounds, each one pass over
the vectors. A pass builds a tree over the parts of a block of vectors and one
over the entries, and descends both at once. Bounds on the distances between
two nodes rule out most entries for all parts of a node; where one entry is
left, the node's sum is added to it as a whole. Only parts in nodes that stay
uncertain to the end are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One unit of a component is this many steps.
STEPS = 256

# Vectors in one tree at most, and in its smallest nodes.
BLOCK, LEAF = 16384, 8


def finite(vector: Column | str) -> Column:
    """Whether a vector is not null and holds only finite numbers."""
    v = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """Whole-number components by part, vector and place within the part."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(STEPS * values).astype(np.int64).reshape(len(column), parts, -1).transpose(1, 0, 2)


class Tree:
    """Rows of each part in an order that keeps near ones together, in nodes of 1, 2, 4, ... rows.

    ``levels`` go from the largest nodes to single rows (lowest and highest
    corner, by part and node); rows are repeated to fill the last node.
    """

    def __init__(self, rows: np.ndarray, top: int):
        parts, n, width = rows.shape
        # Places along a curve that visits near corners of a grid after each other.
        bits = max(1, min(8, 62 // width))
        low, high = rows.min(axis=1, keepdims=True), rows.max(axis=1, keepdims=True)
        cell = ((rows - low) * (2**bits - 1) // np.maximum(high - low, 1))[..., :62]
        curve = np.zeros((parts, n), np.int64)
        for bit in reversed(range(bits)):
            for place in range(cell.shape[2]):
                curve = 2 * curve + (cell[..., place] >> bit & 1)
        self.order = np.argsort(curve, axis=1, kind="stable")
        self.size = -(-n // top) * top
        self.n = n
        self.order = np.concatenate([self.order, np.repeat(self.order[:, -1:], self.size - n, axis=1)], axis=1)
        self.rows = np.take_along_axis(rows, self.order[..., None], axis=1)
        self.levels = [(self.rows, self.rows)]
        while self.size // self.levels[0][0].shape[1] < top:
            low, high = self.levels[0]
            self.levels.insert(0, (np.minimum(low[:, ::2], low[:, 1::2]), np.maximum(high[:, ::2], high[:, 1::2])))

    def sums(self) -> list[np.ndarray]:
        """Number and sum of the rows in each node, for each level."""
        real = np.broadcast_to((np.arange(self.size) < self.n)[:, None], (*self.rows.shape[:2], 1))
        sums = [np.concatenate([real, self.rows * real], axis=2)]
        while len(sums) < len(self.levels):
            sums.insert(0, sums[0][:, ::2] + sums[0][:, 1::2])
        return sums


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared lengths of a - b along the last axis, place by place to save memory."""
    return sum((a[..., i] - b[..., i]) ** 2 for i in range(a.shape[-1]))


def nearest_entries(tree: Tree, book: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Level, parts, nodes and entries: for all rows of a node, this entry of its part is the nearest.

    ``book`` holds the entries by part, entry and place. Of equally near
    entries the first one counts.
    """
    parts, count, width = book.shape
    entries = Tree(book, 1 << (count - 1).bit_length())
    part, node, entry = (x.ravel() for x in np.indices((parts, tree.levels[0][0].shape[1], 1)))
    level = depth = 0
    leaf = len(tree.levels) - LEAF.bit_length()
    while True:
        nodes, groups = tree.levels[level][0].shape[1], entries.levels[depth][0].shape[1]
        place, at = part * nodes + node, part * groups + entry
        nearest = farthest = 0
        for i in range(width):
            low, high = (x[..., i].ravel()[place] for x in tree.levels[level])
            below, above = (x[..., i].ravel()[at] for x in entries.levels[depth])
            nearest = nearest + np.maximum(np.maximum(low - above, below - high), 0) ** 2
            farthest = farthest + np.maximum(high - below, above - low) ** 2
        bound = np.full(parts * nodes, np.iinfo(np.int64).max)
        np.minimum.at(bound, place, farthest)
        near = nearest <= bound[place]
        part, node, entry, place = part[near], node[near], entry[near], place[near]
        if depth == len(entries.levels) - 1:
            sole = np.bincount(place, minlength=len(bound))[place] == 1
            yield level, part[sole], node[sole], entries.order[part[sole], entry[sole]]
            part, node, entry, place = part[~sole], node[~sole], entry[~sole], place[~sole]
            if level >= leaf or not len(part):
                break
        # Go on with the halves of both nodes, as far as they have some.
        if level < leaf:
            level += 1
            part, entry = np.repeat(part, 2), np.repeat(entry, 2)
            node = (2 * node[:, None] + [0, 1]).ravel()
        if depth < len(entries.levels) - 1:
            depth += 1
            part, node = np.repeat(part, 2), np.repeat(node, 2)
            entry = (2 * entry[:, None] + [0, 1]).ravel()
    if not len(part):
        return
    # All rows of the nodes that are left, against each entry that may be nearest.
    order = np.argsort(place, kind="stable")
    part, node, entry, place = part[order], node[order], entry[order], place[order]
    size = 1 << (len(tree.levels) - 1 - level)
    rows = node[:, None] * size + np.arange(size)
    own = entries.order[part, entry]
    far = _squares(tree.rows[part[:, None], rows], book[part, own][:, None])
    first = np.flatnonzero(np.diff(place, prepend=-1))
    best = np.minimum.reduceat(far * count + own[:, None], first) % count
    yield len(tree.levels) - 1, np.repeat(part[first], size), rows[first].ravel(), best.ravel()


def _trees(column: pa.Array, parts: int) -> Iterator[tuple[slice, np.ndarray, Tree]]:
    for start in range(0, len(column), BLOCK):
        rows = _parts(column.slice(start, BLOCK), parts)
        top = min(BLOCK, max(LEAF, 1 << (rows.shape[1] - 1).bit_length()))
        yield slice(start, start + rows.shape[1]), rows, Tree(rows, top)


def codebooks(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
              parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Whole-number entries by part, entry and place within the part.

    They start as the parts of the vectors with the smallest keys. Each round
    gives every part to its nearest entry and moves the entries to the means
    of their parts, rounded down; an entry without parts stays. Vectors that
    are null, hold null or non-finite components, or differ in length from the
    vector of the smallest key take no part. With fewer vectors than entries
    there are fewer entries. Components must stay below about a million.
    """
    if entries > 256:
        raise ValueError("a code has one byte for each part, so at most 256 entries")
    sound = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")).filter(
        finite("vector") & (F.size("vector") > 0) & (F.size("vector") % parts == 0))
    start = sound.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).collect()
    start = [r.vector for r in start if len(r.vector) == len(start[0].vector)]
    if not start:
        return np.zeros((parts, 0, 0), np.int64)
    book = np.ascontiguousarray(_parts(pa.array(start, pa.list_(pa.float64())), parts))
    rows = sound.filter(F.size("vector") == len(start[0])).select("vector")
    for _ in range(rounds):
        totals = np.zeros((*book.shape[:2], 1 + book.shape[2]), np.int64)
        found = rows.mapInArrow(_adder(book), "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).collect()
        np.put(totals, [r.slot for r in found], [r.total for r in found])
        count = totals[..., :1]
        book = np.where(count > 0, totals[..., 1:] // np.maximum(count, 1), book)
    return book


def _adder(book: np.ndarray):
    """Number and sum of the parts nearest to each entry, one row for each number of a partition that is not 0."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, count, width = book.shape
        totals = np.zeros((parts * count, 1 + width), np.int64)
        for batch in batches:
            for _, _, tree in _trees(batch.column(0), parts):
                sums = tree.sums()
                for level, part, node, entry in nearest_entries(tree, book):
                    np.add.at(totals, part * count + entry, sums[level][part, node])
        slots = np.flatnonzero(totals)
        yield pa.record_batch([slots, totals.ravel()[slots]], ["slot", "total"])

    return add


def with_codes(vectors: DataFrame, books: np.ndarray, vector: str = "embedding") -> DataFrame:
    """``vectors`` with ``code``, a byte for each part, and ``error``, the squared distance to what the code stands for.

    Rows whose vector does not fit the codebooks are left out: null ones,
    those with null or non-finite components and those of another length.
    Other columns are kept; columns named like a new one are replaced.
    """
    parts, count, width = books.shape
    kept = vectors.drop("code", "error")
    rows = kept.filter(finite(F.col(vector).cast("array<double>")) & (F.size(vector) == parts * width) & F.lit(count > 0))

    @F.arrow_udf("struct<code:binary,error:long>")
    def encode(column: pa.Array) -> pa.Array:
        codes, errors = np.zeros((len(column), parts), np.uint8), np.zeros(len(column), np.int64)
        for own, rows, tree in _trees(column, parts):
            sorted_codes = np.zeros(tree.order.shape, np.int64)
            for level, part, node, entry in nearest_entries(tree, books):
                size = 1 << (len(tree.levels) - 1 - level)
                sorted_codes.reshape(parts, -1, size)[part, node] = entry[:, None]
            code = np.empty(rows.shape[:2], np.int64)
            np.put_along_axis(code, tree.order, sorted_codes, axis=1)
            codes[own] = code.T
            errors[own] = _squares(rows, np.take_along_axis(books, code[..., None], axis=1)).sum(axis=0)
        flat = pa.py_buffer(codes.tobytes())
        ends = pa.py_buffer((np.arange(len(column) + 1, dtype=np.int32) * parts).tobytes())
        return pa.StructArray.from_arrays([pa.BinaryArray.from_buffers(pa.binary(), len(column), [None, ends, flat]), pa.array(errors)], ["code", "error"])

    done = rows.withColumn("_done", encode(F.col(vector).cast("array<double>")))
    return done.select(*kept.columns, "_done.code", "_done.error")
