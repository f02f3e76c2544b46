"""Score the quality of texts by the votes of similar labelled texts.

A text is described by how its characters follow one another: letters and
digits count as their kind, punctuation as itself. Words that repeat those
just before them count as terms, too. Latent semantic analysis of a sample of
labelled texts turns these terms into a short vector. The sample's vectors go
to every task, where each text is compared with all of them by blocked matrix
products, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockside.llm.words import text_slices, word_hashes

# Labelled texts that vote, at most. They are drawn by a hash of their keys.
VOTERS = 6000

TERMS = 2048
DIMENSIONS = 48
NEIGHBOURS = 25

# How much faster than similarity a neighbour's weight grows.
SHARPNESS = 8

# A word counts as repeated if it equals the one so many words before.
REPEATS = (1, 2, 3, 4, 6, 8, 12)

# Texts handled at a time.
ROWS = 256


def _character_kinds() -> np.ndarray:
    kinds = np.arange(256, dtype=np.int64)
    kinds[128:] = kinds[ord("a"):ord("z") + 1] = ord("a")
    kinds[ord("A"):ord("Z") + 1] = ord("A")
    kinds[ord("0"):ord("9") + 1] = ord("0")
    return kinds


_KINDS = _character_kinds()


def term_counts(texts: pa.ChunkedArray | pa.Array):
    """Root-scaled shares of terms, as rows for some texts at a time."""
    for (data, ends), (words, word_ends) in zip(text_slices(texts), word_hashes(texts)):
        for first in range(0, len(ends) - 1, ROWS):
            last = min(first + ROWS, len(ends) - 1)
            own = _KINDS[data[ends[first]:ends[last]]]
            size = np.diff(ends[first:last + 1])
            text = np.repeat(np.arange(last - first), size)
            term = ((own[:-2] << 16 | own[1:-1] << 8 | own[2:]) * 2654435761 >> 12) % (TERMS - len(REPEATS)) if len(own) > 2 else own[:0]
            inside = text[:len(term)] == text[2:2 + len(term)]
            counts = np.bincount(text[:len(term)][inside] * TERMS + term[inside], minlength=TERMS * (last - first))
            counts = counts.reshape(-1, TERMS) / np.maximum(size, 1)[:, None]
            spoken, starts = words[word_ends[first]:word_ends[last]], word_ends[first:last + 1] - word_ends[first]
            speaker = np.repeat(np.arange(last - first), np.diff(starts))
            for i, back in enumerate(REPEATS):
                same = (spoken[back:] == spoken[:-back]) & (speaker[back:] == speaker[:-back])
                counts[:, TERMS - 1 - i] = np.bincount(speaker[back:][same], minlength=last - first) / np.maximum(np.diff(starts), 1)
            yield np.sqrt(counts).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1), 1e-12)[:, None]


class Votes:
    """Vectors and labels of the voters, and how to describe a text like them."""

    def __init__(self, terms: np.ndarray, labels: np.ndarray):
        """``terms`` may be of half precision; it is widened some rows at a time."""
        blocks = [terms[i:i + ROWS] for i in range(0, len(terms), ROWS)]
        self.labels = labels.astype(np.float32)
        n = max(len(terms), 1)
        centre = sum((b.sum(axis=0, dtype=np.float64) for b in blocks), np.zeros(TERMS)) / n
        spread = np.sqrt(sum((((b - centre) ** 2).sum(axis=0) for b in blocks), np.zeros(TERMS)) / n)
        self.centre = centre.astype(np.float32)
        self.weight = np.where(spread > 0, 1 / np.sqrt(spread + 1e-3), 0).astype(np.float32)
        products = np.zeros((TERMS, TERMS), np.float32)
        for b in blocks:
            scaled = (b - self.centre) * self.weight
            products += scaled.T @ scaled
        values, axes = np.linalg.eigh(products)
        self.axes = axes[:, np.argsort(-values)[:DIMENSIONS]].copy()
        self.voters = np.concatenate([self.vectors(b) for b in blocks] or [np.empty((0, DIMENSIONS), np.float32)])

    def vectors(self, terms: np.ndarray) -> np.ndarray:
        return _unit((terms - self.centre) * self.weight @ self.axes)

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """The weighted share of good labels among each text's nearest voters."""
        k = min(NEIGHBOURS, len(self.labels))
        if not k:
            return np.full(len(terms), 0.5)
        near = self.vectors(terms) @ self.voters.T
        at = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, at, axis=1).astype(np.float64), 1e-3) ** SHARPNESS
        return np.clip((weight * self.labels[at]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def fitted(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> Votes:
    """The voters among the rows of ``labels`` (key, label 0 or 1) and their texts.

    At most ``VOTERS`` labelled keys are drawn, so that one task can fit the
    model and the driver gets no more than the voters' short vectors. A key
    with several texts or labels votes with one.
    """
    drawn = (labels.filter(F.col(key).isNotNull() & F.col(label).isin(0, 1))
             .groupBy(F.col(key).alias("key")).agg(F.max(label).cast("int").alias("label"))
             .orderBy(F.xxhash64("key"), "key").limit(VOTERS))

    @F.arrow_udf("binary")
    def described(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for rows in term_counts(texts) for row in rows.astype(np.float16)], pa.binary())

    def fit(voters: pa.Table) -> pa.Table:
        voters = voters.sort_by("key")
        terms = np.frombuffer(voters["terms"].combine_chunks().buffers()[2], np.float16, len(voters) * TERMS)
        return pa.table({"votes": [pickle.dumps(Votes(terms.reshape(-1, TERMS), voters["label"].to_numpy()))]})

    votes = (docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
             .join(F.broadcast(drawn), "key").select("key", "label", described("text").alias("terms"))
             .groupBy("key").agg(F.min("label").alias("label"), F.min("terms").alias("terms"))
             .groupBy().applyInArrow(fit, "votes binary").first())
    return pickle.loads(votes["votes"]) if votes else Votes(np.empty((0, TERMS), np.float16), np.empty(0))


def quality_score(docs: DataFrame, votes: Votes, text: str = "text") -> Column:
    """A score from 0 to 1 for each text of ``docs``: how likely its label is 1.

    Null and empty texts are scored as texts without terms. Without voters
    every score is 0.5.
    """
    sent = docs.sparkSession.sparkContext.broadcast(votes)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([sent.value.scores(t) for t in term_counts(texts)] or [np.empty(0)]))

    return score(F.col(text).cast("binary"))
