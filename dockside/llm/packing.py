"""Pack documents into fixed windows, each with texts that resemble its seed.

How rare a term is gets counted over all documents. They are then sorted by
their rarest shared terms, rarest first, so that documents which share them
meet, wherever they were read. Where many share one term, the next ones part
them, and equal documents may be parted anywhere. The sorted documents are
dealt into groups that a task can index. It builds a BM25 inverted index over
the token ids of a group and fills one window after another. A window begins
with a seed document, takes the best unused neighbours that fit, and ends with
a cut of the next one, whose rest seeds the following window. A seed is
compared with the documents of its group; a corpus of one group is searched
whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockside.llm.bpe import Vocabulary
from dockside.session import run_folder

# Token ids indexed at a time, on average; a document longer than that may be a group of its own.
GROUP_TOKENS = 2_000_000

# A seed is looked up by its rarest terms, and this many neighbours are tried.
QUERY_TERMS = 16
NEIGHBOURS = 48

# Documents are sorted by so many of their rarest shared terms.
MEETING_TERMS = 8

# Term counts travel in slices of so many ids.
SLICE = 4096

# Usual BM25 weights of term saturation and document length.
K1, B = 1.2, 0.75

ENCODED = "doc_id long, place long, doc_tokens long, ids binary"
SCHEMA = ("doc_id long, start long, length long, token_ids binary, doc_tokens long, "
          "sequence_id long, offset long")


@dataclass(frozen=True)
class Corpus:
    """What BM25 needs to know of all documents: their number, mean length, and how many hold each term."""

    docs: int
    mean: float
    frequency: np.ndarray


class Index:
    """BM25 postings of a group's documents by token id, weighted by the whole corpus."""

    def __init__(self, docs: list[np.ndarray], corpus: Corpus):
        terms, counts = [], []
        for ids in docs:
            ids = np.sort(ids.astype(np.uint16), kind="stable") if len(ids) and ids.max() < 65536 else np.sort(ids)
            first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
            terms.append(ids[first])
            counts.append(np.diff(np.append(first, len(ids))))
        self.terms = terms
        held = np.array([len(t) for t in terms])
        doc = np.repeat(np.arange(len(docs), dtype=np.int32), held)
        term, tf = np.concatenate(terms), np.concatenate(counts).astype(np.float32)
        held_by = np.bincount(term, minlength=len(corpus.frequency))
        idf = np.log1p((corpus.docs - corpus.frequency + 0.5) / (corpus.frequency + 0.5)).astype(np.float32)
        # A term of one document in the group finds nothing.
        self.weight = np.where(held_by > 1, idf, 0)
        size = np.array([len(d) for d in docs], np.float32)
        score = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * size[doc] / corpus.mean))
        order = np.argsort(term, kind="stable")
        self.doc, self.score = doc[order], score[order]
        self.ends = np.concatenate([[0], np.cumsum(held_by)])
        self.unused = np.ones(len(docs), bool)

    def neighbours(self, seed: int) -> np.ndarray:
        """Unused documents that share rare terms with ``seed``, best first."""
        terms = self.terms[seed]
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-self.weight[terms], QUERY_TERMS)[:QUERY_TERMS]]
        spans = [slice(self.ends[t], self.ends[t + 1]) for t in terms.tolist() if self.weight[t] > 0]
        if not spans:
            return np.empty(0, np.int64)
        scores = np.bincount(np.concatenate([self.doc[s] for s in spans]),
                             np.concatenate([self.score[s] for s in spans]), len(self.unused))
        scores *= self.unused
        best = np.argpartition(-scores, NEIGHBOURS)[:NEIGHBOURS] if len(scores) > NEIGHBOURS else np.arange(len(scores))
        best = best[scores[best] > 0]
        return best[np.lexsort((best, -scores[best]))]


class Packer:
    """Fills windows of ``width`` ids; one window may stay open between groups."""

    def __init__(self, width: int, first_sequence: int, corpus: Corpus):
        self.width, self.sequence, self.filled, self.corpus = width, first_sequence, 0, corpus
        self.pieces: list[tuple] = []
        self.open: list[tuple] = []

    def place(self, doc_id: int | None, ids: np.ndarray, start: int) -> int:
        """Put ids from ``start`` on into the open window; returns where it was cut."""
        length = min(self.width - self.filled, len(ids) - start)
        self.open.append((doc_id, start, length, ids[start:start + length].astype("<u4").tobytes(), len(ids),
                          self.sequence, self.filled))
        self.filled += length
        if self.filled == self.width:
            self.pieces += self.open
            self.open, self.filled, self.sequence = [], 0, self.sequence + 1
        return start + length

    def group(self, keys: list[int | None], docs: list[np.ndarray]) -> None:
        index = Index(docs, self.corpus)
        following = 0
        seed, start = None, 0
        while True:
            if seed is None:
                while following < len(docs) and not index.unused[following]:
                    following += 1
                if following == len(docs):
                    return
                seed, start = following, 0
                index.unused[seed] = False
            while start < len(docs[seed]):
                start = self.place(keys[seed], docs[seed], start)
            rest = None
            if self.filled:
                near = index.neighbours(seed)
                for other in near.tolist():
                    if len(docs[other]) <= self.width - self.filled:
                        index.unused[other] = False
                        self.place(keys[other], docs[other], 0)
                        if not self.filled:
                            break
                if self.filled and (left := near[index.unused[near]]).size:
                    rest = int(left[0])
                    index.unused[rest] = False
            seed, start = rest, 0

    def close(self) -> None:
        """Cut what the last window holds into sequences of powers of two."""
        left, size, offset = list(reversed(self.open)), self.filled, 0
        room = 0
        while left:
            if not room:
                room, offset = 1 << (size.bit_length() - 1), 0
                size -= room
            doc_id, start, length, ids, total, _, _ = left.pop()
            own = min(room, length)
            self.pieces.append((doc_id, start, own, ids[:4 * own], total, self.sequence, offset))
            if own < length:
                left.append((doc_id, start + own, length - own, ids[4 * own:], total, 0, 0))
            offset, room = offset + own, room - own
            self.sequence += not room
        self.open, self.filled = [], 0

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.pieces)) or [()] * 7
        self.pieces = []
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                               ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])


def _ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Token ids of each document, which take two bytes each where they can."""
    for data, n in zip(batch["ids"], batch["doc_tokens"].to_pylist()):
        yield np.frombuffer(data.as_buffer(), "<u2" if data.as_buffer().size == 2 * n else "<u4")


def _encoded(docs: DataFrame, vocabulary: Vocabulary, end_id: int) -> DataFrame:
    """Key, place in the table and token ids of each document, written for this run."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 40
        for batch in batches:
            done = 0
            for encoded, ends in vocabulary.bpe().encode(batch.column(1).to_pylist()):
                ids = [np.append(encoded[a:b], np.uint32(end_id)) for a, b in zip(ends[:-1], ends[1:])]
                yield pa.record_batch([
                    batch.column(0).slice(done, len(ids)), pa.array(range(place, place + len(ids)), pa.int64()),
                    pa.array(map(len, ids), pa.int64()),
                    pa.array([x.astype("<u2" if x.max() < 65536 else "<u4").tobytes() for x in ids], pa.binary()),
                ], ["doc_id", "place", "doc_tokens", "ids"])
                done, place = done + len(ids), place + len(ids)

    folder = run_folder(docs.sparkSession, "packing")
    docs.mapInArrow(encode, ENCODED).write.parquet(folder)
    return docs.sparkSession.read.schema(ENCODED).parquet(folder)


def _corpus(encoded: DataFrame) -> Corpus:
    """Counts over all documents; each task sends one row for each slice of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_by = np.zeros(0, np.int64)
        for batch in batches:
            terms = [np.unique(ids) for ids in _ids(batch)]
            more = np.bincount(np.concatenate(terms), minlength=len(held_by)) if terms else held_by[:0]
            more[:len(held_by)] += held_by[:len(more)]
            held_by = more if terms else held_by
        parts = [(i // SLICE, held_by[i:i + SLICE]) for i in range(0, len(held_by), SLICE)]
        yield pa.record_batch([pa.array([i for i, _ in parts], pa.int32()), pa.array([x.tobytes() for _, x in parts], pa.binary())],
                              ["slice", "docs"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(SLICE, np.int64)
        for part in table["docs"]:
            own = np.frombuffer(part.as_buffer(), np.int64)
            total[:len(own)] += own
        return pa.table({"slice": table["slice"][:1], "docs": pa.array([total.tobytes()], pa.binary())})

    n, tokens = encoded.agg(F.count("*"), F.sum("doc_tokens")).first()
    rows = encoded.select("doc_tokens", "ids").mapInArrow(count, "slice int, docs binary").groupBy("slice").applyInArrow(
        add, "slice int, docs binary").collect()
    frequency = np.zeros((1 + max((r.slice for r in rows), default=0), SLICE), np.int64)
    for r in rows:
        frequency[r.slice] = np.frombuffer(r.docs, np.int64)
    return Corpus(n, (tokens or 0) / max(n, 1), frequency.ravel())


def _sorted_by_rare_terms(encoded: DataFrame, corpus: Corpus, groups: int) -> DataFrame:
    """The documents in ``groups`` partitions, beside those that share their rarest terms."""
    # Terms that only one document holds bring nothing together.
    rank = np.empty(len(corpus.frequency), ">u4")
    rank[np.argsort(corpus.frequency, kind="stable")] = np.arange(len(rank))
    alone = int((corpus.frequency < 2).sum())

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for ids in _ids(batch):
                ranks = np.unique(rank[ids])
                first = np.searchsorted(ranks, alone)
                keys.append(ranks[first:first + MEETING_TERMS].astype(">u4").tobytes())
            yield pa.record_batch([*batch.columns, pa.array(keys, pa.binary())], [*batch.schema.names, "meeting"])

    return (encoded.mapInArrow(meet, f"{ENCODED}, meeting binary")
            .repartitionByRange(groups, "meeting", "place").sortWithinPartitions("meeting", "place"))


def packed(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
           width: int = 2048, end_id: int = 1, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Pieces of all documents, each with its place in a sequence.

    ``tokenizer`` is a vocabulary file; ``end_id`` follows each document.
    ``token_ids`` holds a piece's ids as little-endian unsigned 32-bit
    integers. Each id lies in one piece. A sequence holds ``width`` ids; what
    is left at the end of a partition fills shorter ones, whose lengths are
    powers of two. Null and empty texts are documents of the end id alone.
    Rows with equal or null keys are packed as separate documents. Other
    columns are ignored; an empty table gives no rows. Documents are encoded
    and counted when this is called. More ``group_tokens`` let a seed choose
    among more documents and take more memory.
    """
    encoded = _encoded(docs.select(F.col(key).cast("long"), F.col(text)), Vocabulary(docs.sparkSession, tokenizer), end_id)
    corpus = _corpus(encoded)
    groups = max(1, math.ceil(corpus.docs * corpus.mean / group_tokens))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(width, TaskContext.get().partitionId() << 40, corpus)
        keys: list[int | None] = []
        ids: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for doc_id, own in zip(batch["doc_id"].to_pylist(), _ids(batch)):
                # A group may be half as large again, as documents differ in length.
                if size and size + len(own) > 1.5 * group_tokens:
                    packer.group(keys, ids)
                    keys, ids, size = [], [], 0
                    yield packer.take()
                keys.append(doc_id)
                ids.append(own)
                size += len(own)
        if keys:
            packer.group(keys, ids)
        packer.close()
        yield packer.take()

    return _sorted_by_rare_terms(encoded, corpus, groups).select("doc_id", "doc_tokens", "ids").mapInArrow(pack, SCHEMA)
