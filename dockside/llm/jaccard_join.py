"""Similarity join of texts on word shingles, filtered by several token orders.

Two texts link when the Jaccard similarity of their sets of five-word
shingles is 0.8 or more. Under any global order of the shingles, two such
sets share one among the first few of each (the prefix). Orders here start
with shingles that few documents hold and break ties in different ways; a
candidate pair must share prefix shingles under every order before its sets
are compared.

Only shingles that at least two documents hold can lie in an intersection.
Texts are therefore compared by their shared shingles and the size of the
whole set, and texts equal in both form one class. A text with too few
shared shingles to reach the threshold leaves before any pair is made.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockside.llm import exchange
from dockside.llm.components import component_labels, drop_finished_shuffles
from dockside.llm.words import mix, shingles, word_hashes
from dockside.session import checkpoint_root

# Seeds of the tie-breaks, one for each global order.
ORDERS = (0x1D8E4E27C47D124F, 0x6A09E667F3BCC909, 0x3C6EF372FE94F82B)

# Up to this many classes behind one prefix shingle, their pairs are rows;
# beyond it they are compared as matrices, in blocks of BLOCK classes.
FEW = 32
BLOCK = 1024

# The first order's prefixes find pairs. Those of the others only filter them,
# for which half of each hash is enough.
_SETS = ("doc_id long, n_shingles long, class long, core array<long>, prefix0 array<long>"
         + "".join(f", prefix{i} array<int>" for i in range(1, len(ORDERS))))


def _block_shingles(texts, width: int):
    """Each text's shingles, and their distinct values with positions and counts."""
    sets = [shingles(words[a:b], width) for words, ends in word_hashes(texts) for a, b in zip(ends[:-1], ends[1:])]
    joined = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    distinct, index, counts = np.unique(joined, return_inverse=True, return_counts=True)
    return sets, distinct, index, counts


def _rarity(totals: np.ndarray) -> np.ndarray:
    """0 for a shingle of one document, then classes of growing frequency."""
    return np.where(totals < 2, 0, np.minimum(255, 4 * np.log2(np.maximum(totals, 1)))).astype(np.uint8)


def shared_sets(docs: DataFrame, key: str, text: str, percent: int, width: int) -> DataFrame:
    """A row for each document: set size, and what it may share with others.

    ``core`` holds the shared shingles and ``prefix0..`` the prefixes of the
    orders; they and ``class`` are null where no other text can be similar.
    """
    blocks = exchange.in_blocks(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")), "doc_id", "text", each=2)
    shards = exchange.partitions(docs)

    def ask(table: pa.Table) -> pa.Table:
        _, distinct, _, counts = _block_shingles(table["text"], width)
        return exchange.split_by_shard(table["block"][0].as_py(), distinct,
                                       np.minimum(counts, 255).astype(np.uint8), shards)

    def use(table: pa.Table, answers: pa.Table) -> pa.Table:
        sets, _, index, _ = _block_shingles(table["text"], width)
        rarity = exchange.joined_answers(answers, np.uint8)[index] if len(index) else np.empty(0, np.uint8)
        out, at = [], 0
        for doc_id, own in zip(table["doc_id"].to_pylist(), sets):
            rare = rarity[at:at + len(own)]
            at += len(own)
            least = -(-len(own) * percent // 100)
            core, rare = own[rare > 0], rare[rare > 0]
            row = {"doc_id": doc_id, "n_shingles": len(own)}
            if len(own) and len(core) >= least:
                row["class"] = xxhash.xxh64_intdigest(core.tobytes(), seed=len(own)) - 2**63
                row["core"] = core.view(np.int64)
                for i, seed in enumerate(ORDERS):
                    order = np.lexsort((mix(core ^ np.uint64(seed)), rare))
                    prefix = core[order[:len(core) - least + 1]].view(np.int64)
                    row[f"prefix{i}"] = prefix.astype(np.int32) if i else prefix
            out.append(row)
        return pa.Table.from_pylist(out, schema=schema)

    array = pa.list_(pa.int64())
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("class", pa.int64()), ("core", array),
                        ("prefix0", array), *((f"prefix{i}", pa.list_(pa.int32())) for i in range(1, len(ORDERS)))])
    answers = exchange.answered(blocks.groupBy("block").applyInArrow(ask, exchange.ASK), _rarity, np.uint8)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(use, _SETS)


def _incidence(lists: list[np.ndarray]) -> np.ndarray:
    """A 0/1 matrix: which list holds which of the values that two or more hold."""
    rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    _, index, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    column = np.cumsum(counts > 1) - 1
    kept = counts[index] > 1
    out = np.zeros((len(lists), int((counts > 1).sum())), np.float32)
    out[rows[kept], column[index[kept]]] = 1
    return out


def _links_in_block(percent: int):
    """Links among classes that share one frequent shingle, as a spanning forest."""
    def links(table: pa.Table) -> pa.Table:
        ids, sizes = table["class"].to_numpy(), table["n_shingles"].to_numpy().astype(np.float64)
        linked = np.ones((len(ids), len(ids)), bool)
        for i in range(len(ORDERS)):
            held = _incidence([np.asarray(x.values) for x in table[f"prefix{i}"]])
            linked &= held @ held.T > 0
        held = _incidence([np.asarray(x.values) for x in table["core"]])
        both = (held @ held.T).astype(np.float64)
        linked &= 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
        np.fill_diagonal(linked, True)
        root = np.arange(len(ids))
        while True:
            least = np.where(linked, root[None, :], len(ids)).min(axis=1)
            if (least == root).all():
                break
            root = least
        tied = root != np.arange(len(ids))
        return pa.table({"a": ids[tied], "b": ids[root[tied]]})

    return links


def class_links(classes: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect all classes joined by links between texts."""
    posts = classes.select("class", "n_shingles", F.explode("prefix0").alias("token"))
    counts = posts.groupBy("token").agg(F.count("*").alias("n")).filter("n > 1")
    posts = posts.join(counts, "token")

    few = posts.filter(F.col("n") <= FEW)
    pairs = (few.select("token", F.col("class").alias("a"), F.col("n_shingles").alias("size_a"))
             .join(few.select("token", F.col("class").alias("b"), F.col("n_shingles").alias("size_b")), "token")
             .filter((F.col("a") < F.col("b"))
                     & (100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")))
             .select("a", "b").distinct())
    side = lambda name: classes.select(F.col("class").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in (
        "n_shingles", "core", *(f"prefix{i}" for i in range(1, len(ORDERS))))))
    both = F.size(F.array_intersect("core_a", "core_b"))
    met = F.lit(True)
    for i in range(1, len(ORDERS)):
        met &= F.arrays_overlap(f"prefix{i}_a", f"prefix{i}_b")
    sparse = (pairs.join(side("a"), "a").join(side("b"), "b").filter(met)
              .filter(100 * both >= percent * (F.col("n_shingles_a") + F.col("n_shingles_b") - both)).select("a", "b"))

    # Blocks of a frequent shingle's classes meet pairwise.
    n_blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("class"), n_blocks)
    many = (posts.filter(F.col("n") > FEW)
            .select("token", "class", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)).alias("other"))
            .select("token", "class", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
            .join(classes, "class"))
    dense = many.groupBy("token", "low", "high").applyInArrow(_links_in_block(percent), "a long, b long")
    return sparse.union(dense)


def jaccard_components(docs: DataFrame, key: str = "doc_id", text: str = "text",
                       percent: int = 80, width: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs``.

    ``component_id`` is the least key reachable by links between texts of
    similarity ``percent``/100 or more. Texts that are null or hold no word
    have an empty set and link with nothing. Repeated rows are kept as rows;
    a row with a null key joins its texts' component under the other keys.
    Other columns of ``docs`` are ignored. An empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    sets = shared_sets(docs, key, text, percent, width).checkpoint()
    drop_finished_shuffles(spark)
    members = sets.filter("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_docs"))
    classes = sets.filter("class is not null").drop("doc_id").dropDuplicates(["class"]).repartition("class").checkpoint()
    drop_finished_shuffles(spark)
    labels = component_labels(class_links(classes, percent)).withColumnRenamed("node", "class")
    drop_finished_shuffles(spark)

    # Members of a class link with each other, or at least through a linked class.
    core = F.size("core")
    alike = 100 * core >= percent * (2 * F.col("n_shingles") - core)
    grouped = (classes.select("class", alike.alias("alike")).join(members, "class").join(labels, "class", "left")
               .filter(F.col("label").isNotNull() | (F.col("alike") & (F.col("n_docs") > 1)))
               .withColumn("label", F.coalesce("label", "class")))
    least = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    found = grouped.select("class", "label").join(least, "label").select("class", "component_id")
    return (sets.select("doc_id", "n_shingles", "class").join(found, "class", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      percent: int = 80, width: int = 5) -> DataFrame:
    """The rows of ``docs`` without those that resemble a row of a smaller key.

    Of rows equal in key and text one stays. Rows with a null key stay only
    where no row with a key resembles them, and then one for each text of a
    group. Texts without words are no duplicates of each other.
    """
    # Rows without a key are named by their text, above all real keys.
    own = F.coalesce(F.col(key).cast("long"), F.shiftrightunsigned(F.xxhash64(text), 2) + F.lit(1 << 62))
    rows = docs.select(F.struct("*").alias("doc"), own.alias("row"), F.col(text).alias("text"))
    groups = jaccard_components(rows.select("row", "text"), "row", "text", percent, width)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("row")).distinct()
    kept = rows.select("row", F.xxhash64("text").alias("content"), "doc").join(first, "row", "left_semi")
    return kept.dropDuplicates(["row", "content"]).select("doc.*")
