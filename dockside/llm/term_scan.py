"""Rank documents for short texts by one scan for all their terms.

The terms of all items go into one Aho-Corasick automaton, each with a space
on both sides, and are sent to every task. The automaton counts the terms
straight from the texts, so no index of the documents is built. A first scan
finds how many documents hold each term, a second one scores the documents
and keeps the best of each item.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockside.llm.words import text_slices

# Terms of items in one automaton; more items are searched in several scans.
BLOCK_TERMS = 500_000

# Scores computed at a time.
BLOCK_SCORES = 1 << 21

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Each byte of a text as a lower-case letter, a digit, part of another character, or a space.
_FOLDED = np.full(256, 32, np.uint8)
for _a, _b, _step in ((48, 58, 0), (97, 123, 0), (65, 91, 32), (128, 256, 0)):
    _FOLDED[_a:_b] = np.arange(_a, _b) + _step


def terms_of(text: Column | str) -> Column:
    """The distinct terms of a text: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.array_distinct(F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit(TERM), F.lit(0)))


class ItemTerms:
    """An automaton over the terms of items, and the items that hold each term."""

    def __init__(self, items: list[tuple[int | None, list[str]]]):
        self.items = [item for item, _ in items]
        self.terms = sorted({t for _, terms in items for t in terms})
        number = {t: i for i, t in enumerate(self.terms)}
        pairs = np.array([(number[t], i) for i, (_, terms) in enumerate(items) for t in terms], np.int64).reshape(-1, 2)
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        self.holders = pairs[:, 1]
        self.held = np.bincount(pairs[:, 0], minlength=len(self.terms))
        self.first = np.cumsum(self.held) - self.held

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for i, term in enumerate(self.terms):
            automaton.add_word(f" {term} ".encode().decode("latin-1"), i)
        automaton.make_automaton()
        return automaton

    def counts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For some texts at a time: their terms with repeats, then text, term and count of each item term in a text."""
        for data, offsets in text_slices(texts):
            # A space before each text and behind the last keeps matches within a text.
            guarded = _FOLDED[np.insert(data, offsets, 32)]
            starts = offsets + np.arange(len(offsets))
            inside = guarded != 32
            begins = np.flatnonzero(inside[1:] & ~inside[:-1])
            matches = self.automaton.iter(guarded.tobytes().decode("latin-1"))
            ends, term = np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
            text = np.searchsorted(starts, ends) - 1
            found, count = np.unique(text * len(self.terms) + term, return_counts=True)
            yield np.diff(np.searchsorted(begins, starts)), found // len(self.terms), found % len(self.terms), count


class Best:
    """The ``k`` best documents of each item seen so far; equal scores go by smaller id."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.floor = np.ones(items, np.int64)
        self.held = np.empty((3, 0), np.int64)
        self.new: list[np.ndarray] = []

    def add(self, item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        good = score >= self.floor[item]
        self.new.append(np.stack([item[good], doc[good], score[good]]))
        if sum(x.shape[1] for x in self.new) > BLOCK_SCORES:
            self.rows()

    def rows(self) -> np.ndarray:
        """Items, ids and scores."""
        rows = np.concatenate([self.held, *self.new], axis=1)
        item, doc, score = rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        last = place == self.k - 1
        self.floor[item[last]] = score[last]
        self.held, self.new = rows[:, place < self.k], []
        return self.held


def best_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text", k: int = 50) -> DataFrame:
    """(item, rank, key, score): the ``k`` documents that fit each item best, of those with a score.

    Both tables have a column ``text``; keys are integers. A term counts more,
    the fewer documents hold it, and the more often it occurs in a document,
    measured by the document's length; all in whole numbers, so that the
    result does not depend on how rows are dealt. Rows that share an item id
    are one item. Null and empty texts have no terms, and items without terms
    no documents. Documents without a key count in the statistics but are not
    returned. Repeated documents are ranked one by one. Other columns are
    ignored.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("binary").alias("text"))
    terms = (items.select(F.col(item).cast("long").alias("item"), F.explode(terms_of(text)).alias("term"))
             .groupBy("item").agg(F.collect_set("term").alias("terms")))
    size = terms.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = 1 + 2 * size // BLOCK_TERMS
    found = None
    for i in range(blocks):
        # A share of the items that one automaton can hold.
        own = terms.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == i).orderBy("item").collect()
        part = _scored(docs, ItemTerms([(r.item, r.terms) for r in own]), k)
        found = part if found is None else found.union(part)
    # The best of each share of the documents first, so that no item is one large group.
    for share in ([F.pmod(F.xxhash64("doc"), F.lit(64))], []):
        order = Window.partitionBy("item", *share).orderBy(F.desc("score"), "doc")
        found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return found.select(F.col("item").alias(item), "rank", F.col("doc").alias(key), "score")


def _scored(docs: DataFrame, items: ItemTerms, k: int) -> DataFrame:
    """(item, doc, score) with the best of each partition."""
    spark = docs.sparkSession
    if not items.terms:
        return spark.createDataFrame([], "item long, doc long, score long")
    sent = spark.sparkContext.broadcast(items)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents that hold each term; in the first row those with any term, and the terms of all."""
        own = sent.value
        holding, documents, words = np.zeros(len(own.terms), np.int64), 0, 0
        for batch in batches:
            for length, _, term, _ in own.counts(batch.column(0)):
                holding += np.bincount(term, minlength=len(holding))
                documents, words = documents + int((length > 0).sum()), words + int(length.sum())
        held = np.flatnonzero(holding)
        yield pa.record_batch([np.append(-1, held), np.append(documents, holding[held]), np.append(words, 0 * held)], ["term", "documents", "words"])

    rows = docs.select("text").mapInArrow(totals, "term long, documents long, words long").groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("words").alias("words")).collect()
    holding = {r.term: (r.documents, r.words) for r in rows}
    n, words = holding.get(-1, (0, 0))
    weight = np.array([int(np.floor(1000 * np.log((2 * n + 2) / (2 * holding.get(i, (0, 0))[0] + 1)))) for i in range(len(items.terms))])

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, kept = sent.value, Best(len(items.items), k)
        for batch in batches:
            doc, at = batch.column(0), 0
            known = doc.is_valid().to_numpy(zero_copy_only=False)
            ids = doc.fill_null(0).to_numpy()
            for length, row, term, count in own.counts(batch.column(1)):
                scale = 50 + 50 * length * n // max(words, 1)
                gain = weight[term] * (1_000_000_000 * count // (1000 * count + 20 * scale[row]))
                held = own.held[term]
                # Whole documents, as many as make a block of scores.
                made = np.cumsum(held)
                block = np.concatenate([[0], made])[np.searchsorted(row, row)] // BLOCK_SCORES
                for a, b in _runs(block):
                    size = held[a:b]
                    to = own.holders[np.arange(size.sum()) + np.repeat(own.first[term[a:b]] - np.cumsum(size) + size, size)]
                    place, index = np.unique(np.repeat(row[a:b], size) * len(own.items) + to, return_inverse=True)
                    score = np.zeros(len(place), np.int64)
                    np.add.at(score, index, np.repeat(gain[a:b], size))
                    of, item = at + place // len(own.items), place % len(own.items)
                    named = known[of]
                    kept.add(item[named], ids[of[named]], score[named])
                at += len(length)
        item, doc, score = kept.rows()
        yield pa.record_batch([pa.array(own.items, pa.int64()).take(pa.array(item)), doc, score], ["item", "doc", "score"])

    return docs.mapInArrow(best, "item long, doc long, score long")


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal values."""
    edges = np.flatnonzero(np.diff(values, prepend=-1))
    return list(zip(edges.tolist(), [*edges[1:].tolist(), len(values)]))
