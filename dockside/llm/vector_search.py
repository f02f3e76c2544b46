"""Nearest neighbours by an adaptive scan of rotated dimensions.

Vectors are dealt to lists by their nearest centre. A query scans the lists
whose centres are nearest to it. Within a list, vectors are rotated at random
and stored in blocks of columns. After each block of dimensions, the partial
distance stands for the whole one: a candidate whose partial distance is
larger than chance allows for a neighbour is abandoned. Those left are
compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from collections.abc import Iterator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockside.llm.vectors import comparable, matrix, whole_groups

# Vectors that the centres are fitted to, at most.
SAMPLE = 20_000
LISTS = 64

# Lists scanned for each query; more where they hold too few vectors.
PROBES = 48

# Vectors, or queries, of one list that a task compares at a time.
BLOCK = 8192

# Dimensions after which candidates are tested, and how many standard
# deviations a partial distance may lie above the limit.
COLUMNS = 16
DEVIATIONS = 2.5


def _centres(sample: np.ndarray, lists: int) -> np.ndarray:
    """Means of k groups of the sample."""
    rng = np.random.default_rng(0)
    centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(12):
        own = _by_distance(sample, centres)[:, 0]
        for i in range(len(centres)):
            if (own == i).any():
                centres[i] = sample[own == i].mean(axis=0)
    return centres


def _by_distance(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each vector, all centres from the nearest on."""
    return np.argsort((centres ** 2).sum(axis=1) - 2 * vectors @ centres.T, axis=1, kind="stable")


class ColumnBlocks:
    """The vectors of a list, rotated and cut into blocks of columns."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        width = vectors.shape[1]
        self.rotation = np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))[0]
        rotated = (self.vectors @ self.rotation).astype(np.float32)
        self.blocks = [np.ascontiguousarray(rotated[:, i:i + COLUMNS].T) for i in range(0, width, COLUMNS)]

    def nearest(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest, without the query's own id."""
        turned = (query @ self.rotation).astype(np.float32)
        best_ids, best = np.empty(0, np.int64), np.empty(0)
        start, size, width = 0, max(64, 2 * k), len(query)
        while start < len(self.ids):
            left = np.arange(start, min(start + size, len(self.ids)))
            left = left[self.ids[left] != own]
            start, size = start + size, size * 4
            if len(best) == k:
                limit, partial = best[-1] ** 2, np.zeros(len(left), np.float32)
                for i, block in enumerate(self.blocks):
                    seen = min(width, COLUMNS * (i + 1))
                    partial += ((block[:, left] - turned[COLUMNS * i:seen, None]) ** 2).sum(axis=0)
                    slack = 1 + DEVIATIONS / np.sqrt(seen) if seen < width else 1 + 1e-3
                    near = partial * (width / seen) <= limit * slack ** 2 + 1e-9
                    left, partial = left[near], partial[near]
            exact = np.sqrt(((self.vectors[left] - query) ** 2).sum(axis=1))
            best_ids, best = np.concatenate([best_ids, self.ids[left]]), np.concatenate([best, exact])
            order = np.lexsort((best_ids, best))[:k]
            best_ids, best = best_ids[order], best[order]
        return best_ids, best


def nearest_neighbours(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding",
                       k: int = 10, lists: int = LISTS, probes: int = PROBES) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found for each query row.

    ``score`` is the Euclidean distance of the original vectors in double
    precision; ties go to the smaller id. Queries are the rows for which
    ``is_query`` holds; they search every row but their own. A query gets k
    rows, or all others where there are fewer. Rows with a null key and
    vectors that are null, zero or hold null or non-finite numbers take no
    part. Of rows with one key, the one with the least vector counts. Vectors
    are compared with those of their own length. Other columns are ignored;
    an empty table gives no rows.

    The centres are fitted to ``SAMPLE`` vectors at most, every vector is
    then listed. Raise ``probes`` for recall, ``lists`` for larger tables.
    """
    spark = vectors.sparkSession
    rows = (vectors.filter(comparable(vector) & F.col(key).isNotNull())
            .select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"),
                    F.coalesce(is_query, F.lit(False)).alias("asks"))
            .groupBy("id").agg(F.min("v").alias("v"), F.max("asks").alias("asks")))
    # One set of centres for each length of vectors.
    drawn = (rows.withColumn("width", F.size("v")).withColumn("at", F.xxhash64("id"))
             .orderBy("at", "id").limit(SAMPLE).select("width", "v").toArrow())
    widths = drawn["width"].to_numpy()
    centres = {int(w): _centres(matrix(drawn["v"].filter(pa.array(widths == w))), lists) for w in np.unique(widths)}
    centres = spark.sparkContext.broadcast(centres)

    @F.arrow_udf("array<int>")
    def lists_of(column: pa.Array) -> pa.Array:
        size, out = column.value_lengths().to_numpy(), np.empty(len(column), object)
        for width in np.unique(size):
            at = np.flatnonzero(size == width)
            own = centres.value.get(int(width), np.zeros((1, int(width))))
            out[at] = list(_by_distance(matrix(column.take(pa.array(at))), own).astype(np.int32))
        return pa.array(list(out), pa.list_(pa.int32()))

    listed = rows.withColumn("lists", lists_of("v")).select(
        "id", "v", "asks", F.when(F.col("asks"), F.col("lists")).alias("order"),
        F.size("v").alias("width"), F.element_at("lists", 1).alias("list"))

    # How many vectors each list holds: one row for each centre.
    sizes = listed.groupBy("width", "list").agg(F.count("*").alias("n"), F.count_if("asks").alias("n_asks")).collect()
    size = {(r.width, r.list): r.n for r in sizes}
    asked = {w: sum(r.n_asks for r in sizes if r.width == w) for w, _ in size}
    blocks = F.create_map(*[F.lit(x) for (w, i), n in size.items() for x in (f"{w}:{i}", -(-n // BLOCK))]) if size else None
    if blocks is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    query_blocks = F.create_map(*[F.lit(x) for w, n in asked.items() for x in (w, max(1, -(-n // BLOCK)))])

    @F.arrow_udf("array<int>")
    def probed(order: pa.Array, width: pa.Array) -> pa.Array:
        out = []
        for own, w in zip(order.to_pylist(), width.to_pylist()):
            held = np.cumsum([size.get((w, i), 0) for i in own])
            out.append(own[:max(probes, int(np.searchsorted(held, k + 1)) + 1)])
        return pa.array(out, pa.list_(pa.int32()))

    n_blocks = F.element_at(blocks, F.concat_ws(":", "width", "list"))
    n_queries = F.element_at(query_blocks, F.col("width"))
    dealt = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    # Within a part, its vectors come first and all blocks of queries after them.
    candidates = listed.select("width", "list", dealt(n_blocks).alias("part"), F.lit(-1).alias("turn"), "id", "v")
    queries = (listed.filter("asks").withColumn("turn", dealt(n_queries))
               .withColumn("list", F.explode(probed("order", "width")))
               .filter(n_blocks.isNotNull())
               .select("width", "list", F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("part"), "turn", "id", "v"))
    part = ["width", "list", "part"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, place = None, None
        for group in whole_groups(batches, [*part, "turn"]):
            here = [group[name][0].as_py() for name in part]
            ids, own = group["id"].to_numpy(), matrix(group["v"])
            if group["turn"][0].as_py() < 0:
                held, place = ColumnBlocks(ids, own), here
            elif here == place:
                found = [(i, *held.nearest(q, i, k)) for i, q in zip(ids.tolist(), own)]
                yield pa.record_batch([np.repeat([i for i, _, _ in found], [len(n) for _, n, _ in found]),
                                       np.concatenate([n for _, n, _ in found]), np.concatenate([d for _, _, d in found])],
                                      ["query_id", "vec_id", "score"])

    placed = candidates.union(queries).repartition(*part).sortWithinPartitions(*part, "turn")
    found = placed.mapInArrow(scan, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)
