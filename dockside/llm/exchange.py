"""Ask the whole corpus about the keys of each block of documents.

Documents are hashed into blocks. Every block sends its distinct keys, with
a count for each, to the shards that own them; a shard adds up what all
blocks sent and answers each block in the order of its question. A key that
all documents hold costs one entry a block, so no key is hot, and answers
carry no keys. Keys and answers travel as packed arrays, one row for each
pair of block and shard that has any.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASK = "shard int, block int, keys binary, counts binary"
ANSWER = "block int, shard int, answer binary"


def partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_blocks(docs: DataFrame, key: str, text: str, *more: str, each: int = 1) -> DataFrame:
    """The named columns, dealt into ``each`` blocks of documents a partition.

    More blocks take less memory each and send more keys. The block depends on key and text alone, so reading the rows again after
    a lost executor gives the same blocks.
    """
    n = partitions(docs)
    block = F.pmod(F.xxhash64(F.col(key), F.col(text)), F.lit(n * each)).cast("int")
    return docs.select(key, F.col(text).cast("binary").alias(text), *more, block.alias("block")).repartition(n, "block")


def split_by_shard(block: int, hashes: np.ndarray, counts: np.ndarray, shards: int) -> pa.Table:
    """One row for each shard that owns some of the sorted distinct ``hashes``.

    Shards own equal ranges of the 64-bit hashes. Within its shard a key is
    told apart by 32 bits, so a key in some thousands shares its count with
    another one.
    """
    place = (hashes >> np.uint64(24)) * np.uint64(shards)
    edges = np.searchsorted(place >> np.uint64(40), np.arange(shards + 1, dtype=np.uint64))
    keys = (place >> np.uint64(8)).astype(np.uint32)
    rows = [(s, packed(keys[a:b]), counts[a:b].tobytes()) for s, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
    return pa.table({
        "shard": pa.array([r[0] for r in rows], pa.int32()),
        "block": pa.array([block] * len(rows), pa.int32()),
        "keys": pa.array([r[1] for r in rows], pa.binary()),
        "counts": pa.array([r[2] for r in rows], pa.binary()),
    })


def packed(keys: np.ndarray) -> bytes:
    """Sorted keys as steps, byte by byte, so that the shuffle's codec drops the upper bytes."""
    size = keys.dtype.itemsize
    return np.diff(keys, prepend=keys.dtype.type(0)).view(np.uint8).reshape(-1, size).T.tobytes()


def unpacked(data: bytes, key_type: type) -> np.ndarray:
    """The keys that ``packed`` was given."""
    steps = np.frombuffer(data, np.uint8).reshape(np.dtype(key_type).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(steps.T).view(key_type)[:, 0], dtype=key_type)


def answered(asks: DataFrame, answer: Callable[[np.ndarray], np.ndarray], count_type: type) -> DataFrame:
    """Answer every question of ``asks`` from the questions of all blocks.

    ``answer`` turns the totals of a shard's keys into fixed-width values.
    """
    def shard(table: pa.Table) -> pa.Table:
        parts = [unpacked(x.as_py(), np.uint32) for x in table["keys"]]
        counts = np.concatenate([np.frombuffer(x.as_py(), count_type) for x in table["counts"]])
        _, index = np.unique(np.concatenate(parts), return_inverse=True)
        totals = np.bincount(index, weights=counts)
        values = answer(totals)[index]
        cuts = np.cumsum([len(p) for p in parts])[:-1]
        return pa.table({
            "block": table["block"], "shard": table["shard"],
            "answer": pa.array([v.tobytes() for v in np.split(values, cuts)], pa.binary()),
        })

    return asks.groupBy("shard").applyInArrow(shard, ANSWER)


def joined_answers(table: pa.Table, value_type: type, column: str = "answer") -> np.ndarray:
    """The answers to one block, in the order of its sorted keys."""
    order = np.argsort(table["shard"].to_numpy())
    parts = table[column].to_pylist()
    return np.concatenate([np.frombuffer(parts[i], value_type) for i in order]) if parts else np.empty(0, value_type)
