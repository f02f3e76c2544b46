"""Score texts with an n-gram language model learned from the same table.

The model interpolates orders 1 to ``order``. At each order, the share that a
word has among what followed its context is mixed with the estimate of the
order below, which weighs as much as ``PRIOR`` tokens.

No task holds the whole model. Contexts are dealt to shards. Each shard sums
what all blocks of documents counted, builds an n-gram trie, and answers the
blocks' n-grams from it. A trie level is an Elias-Fano sequence in a memory
mapped file: context nodes, monotone pointers to their successors, and the
successors, numbered relative to their context. Probabilities and the weight
of the lower order are quantised to one byte each.
"""

from __future__ import annotations

import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockside.llm import exchange
from dockside.llm.words import mix, word_hashes

# Tokens' worth of weight that the next lower order has in each estimate.
PRIOR = 4.0

# Blocks of documents in a partition; each is counted by itself.
BLOCKS = 2

# Shards of the model in a partition.
SHARDS = 1

# The end of a text, as a word.
END = np.uint64(0xD6E8FEB86659FD93)

# Quantised values: 0 is none; 1 to 255 are equal steps of log10 from 0 down to DEEPEST.
DEEPEST = -8.0
_VALUES = np.concatenate([[0.0], 10 ** (DEEPEST * np.arange(255) / 254)])

_LOW = np.uint64(0xFFFFFFFF)


def quantised(shares: np.ndarray) -> np.ndarray:
    """One byte for each share in (0, 1], rounded down so that sums stay below 1."""
    logs = np.log10(np.maximum(shares, 10 ** DEEPEST))
    return np.where(shares > 0, 1 + np.minimum(254, np.ceil(logs / DEEPEST * 254 - 1e-9)), 0).astype(np.uint8)


class EliasFano:
    """A non-decreasing sequence of integers in a memory-mapped file.

    The low bits of each number are stored as they are, in whole bytes. The
    high bits are one bit string: a 1 for each number and a 0 at the end of
    each run of equal high bits.
    """

    def __init__(self, values: np.ndarray):
        top = int(values[-1]) if len(values) else 0
        self.length = len(values)
        self.low_bytes = max(0, int(np.log2(max(1, top / max(1, len(values))))) // 8)
        high = (values >> np.uint64(8 * self.low_bytes)).astype(np.int64)
        bits = np.zeros(len(values) + (int(high[-1]) if len(values) else 0) + 1, bool)
        bits[high + np.arange(len(values))] = True
        packed = np.packbits(bits)
        self.bits = len(bits)
        low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :self.low_bytes]
        # The file has no name any more once it is open, so nothing stays behind.
        with tempfile.TemporaryFile() as file:
            file.write(packed.tobytes() + low.tobytes() + b"\0")
            file.flush()
            data = np.memmap(file, np.uint8, "r")
        self.high, self.low = data[:len(packed)], data[len(packed):len(packed) + low.size].reshape(low.shape)

    def _low_of(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros((len(at), 8), np.uint8)
        out[:, :self.low_bytes] = self.low[at]
        return out.view("<u8")[:, 0]

    def at(self, index: np.ndarray) -> np.ndarray:
        """The numbers at ``index``."""
        ones = np.flatnonzero(np.unpackbits(self.high, count=self.bits))
        return (ones[index] - index).astype(np.uint64) << np.uint64(8 * self.low_bytes) | self._low_of(index)

    def successor(self, wanted: np.ndarray) -> np.ndarray:
        """The index of the first number that is not less than each wanted one.

        Answers many questions at once: the high bits are unpacked once, then
        the low bits are searched within each run of equal high bits.
        """
        zeros = np.flatnonzero(np.unpackbits(self.high, count=self.bits) == 0)
        starts = np.concatenate([[0], zeros - np.arange(len(zeros))])
        high = np.minimum(wanted >> np.uint64(8 * self.low_bytes), np.uint64(len(starts))).astype(np.int64)
        beyond = high >= len(starts) - 1
        first = starts[np.minimum(high, len(starts) - 1)]
        last = np.where(beyond, first, starts[np.minimum(high + 1, len(starts) - 1)])
        low = wanted & np.uint64((1 << 8 * self.low_bytes) - 1)
        open_ = np.flatnonzero(first < last)
        while len(open_):
            middle = (first[open_] + last[open_]) // 2
            less = self._low_of(middle) < low[open_]
            first[open_[less]] = middle[less] + 1
            last[open_[~less]] = middle[~less]
            open_ = open_[first[open_] < last[open_]]
        return first


class Trie:
    """Contexts and their successors, with a quantised share for each.

    Built from sorted distinct keys, context in the upper 32 bits and word in
    the lower ones, and how often each was seen.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        contexts, first = np.unique(keys >> np.uint64(32), return_index=True)
        self.contexts = EliasFano(contexts)
        self.pointers = EliasFano(np.append(first, len(keys)).astype(np.uint64))
        ordinal = np.repeat(np.arange(len(contexts), dtype=np.uint64), np.diff(np.append(first, len(keys))))
        self.successors = EliasFano((ordinal << np.uint64(32)) + (keys & _LOW))
        seen = np.add.reduceat(counts, first) if len(first) else np.empty(0)
        self.rest = quantised(PRIOR / (seen + PRIOR))
        self.share = quantised(counts / (seen[ordinal.astype(np.int64)] + PRIOR))

    def answers(self, keys: np.ndarray) -> np.ndarray:
        """Share, and in the upper byte weight of the lower order; 0 for an unseen context."""
        out = np.zeros(len(keys), np.uint16)
        if not len(self.share):
            return out
        context = keys >> np.uint64(32)
        node = np.minimum(self.contexts.successor(context), self.contexts.length - 1)
        met = np.flatnonzero(self.contexts.at(node) == context)
        node, keys = node[met], keys[met]
        wanted = (node.astype(np.uint64) << np.uint64(32)) + (keys & _LOW)
        place = self.successors.successor(wanted)
        inside = place < self.pointers.at(node + 1).astype(np.int64)
        place = np.minimum(place, self.successors.length - 1)
        inside &= self.successors.at(place) == wanted
        out[met] = self.rest[node].astype(np.uint16) << 8 | np.where(inside, self.share[place], 0)
        return out


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' words with an end after each text, and where texts start."""
    parts, sizes = [], [np.zeros(1, np.int64)]
    for words, ends in word_hashes(texts):
        parts.append(np.insert(words, ends[1:], END))
        sizes.append(np.diff(ends) + 1)
    return np.concatenate(parts) if parts else np.empty(0, np.uint64), np.cumsum(np.concatenate(sizes))


def _grams(tokens: np.ndarray, starts: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each order from 2 on: positions that have a whole context, its hash, and keys."""
    place = np.arange(len(tokens), dtype=np.int32) - np.repeat(starts[:-1].astype(np.int32), np.diff(starts))
    out, context = [], np.zeros(len(tokens), np.uint64)
    for n in range(2, order + 1):
        context[n - 1:] = mix(context[n - 1:] * np.uint64(31) + tokens[:len(tokens) - n + 1] + np.uint64(n))
        at = np.flatnonzero(place >= n - 1)
        own = context[at]
        out.append((at, own, (own & _LOW) << np.uint64(32) | tokens[at] & _LOW))
    return out


def _counted(keys: np.ndarray, shard: np.ndarray, learned: np.ndarray):
    """Distinct keys by shard, how often learned texts hold each, and each one's index."""
    order = np.lexsort((keys, shard))
    keys, shard = keys[order], shard[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (shard[1:] != shard[:-1])
    index = np.empty(len(keys), np.int32)
    index[order] = np.cumsum(new, dtype=np.int32) - 1
    first = np.flatnonzero(new)
    counts = np.add.reduceat(learned[order], first, dtype=np.uint32) if len(first) else np.empty(0, np.uint32)
    return keys[first], shard[first], counts, index


ASK = "shard int, block int, words binary, word_counts binary, grams binary, gram_counts binary"
ANSWER = "block int, shard int, words binary, grams binary, tokens long, types long"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")


def text_scores(docs: DataFrame, learn_from: Column, key: str = "doc_id", text: str = "text",
                order: int = 2) -> DataFrame:
    """The log10 probability of each text under a model of the texts to learn from.

    ``learn_from`` says for each row whether the model learns from it. Tokens
    are a text's words and one end. ``n_known`` counts the tokens that texts
    learned from hold, ``train_tokens`` all of theirs, and ``base_score`` sums
    log10((c + 1) / (N + V + 1)) over the tokens. A null text is empty, a row
    for which ``learn_from`` is null is learned from, and equal rows count
    each. Other columns are ignored. An empty table gives no rows.

    Contexts and words are told apart by 32 bits of their hashes within a
    shard; single words by 64.
    """
    learn = F.coalesce(learn_from, F.lit(True))
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"), learn.alias("learn"))
    blocks = exchange.in_blocks(rows, "doc_id", "text", "learn", each=BLOCKS)
    shards = np.uint64(SHARDS * exchange.partitions(docs))

    def shard_of(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * shards >> np.uint64(32)).astype(np.int32)

    def counted(table: pa.Table):
        tokens, starts = _tokens(table["text"])
        learned = np.repeat(table["learn"].to_numpy(), np.diff(starts))
        words = _counted(tokens, shard_of(tokens), learned)
        found = _grams(tokens, starts, order)
        at = np.concatenate([a for a, _, _ in found]) if found else np.empty(0, np.int64)
        contexts = np.concatenate([c for _, c, _ in found]) if found else np.empty(0, np.uint64)
        keys = np.concatenate([k for _, _, k in found]) if found else np.empty(0, np.uint64)
        return tokens, starts, words, [a for a, _, _ in found], _counted(keys, shard_of(contexts), learned[at])

    def ask(table: pa.Table) -> pa.Table:
        _, _, words, _, grams = counted(table)
        columns: list[list[bytes]] = []
        for keys, shard, counts, _ in (words, grams):
            edges = np.searchsorted(shard, np.arange(int(shards) + 1))
            spans = list(zip(edges[:-1], edges[1:]))
            columns += [[exchange.packed(keys[a:b]) for a, b in spans], [counts[a:b].tobytes() for a, b in spans]]
        n = int(shards)
        return pa.table([pa.array(range(n), pa.int32()), pa.array([table["block"][0].as_py()] * n, pa.int32()),
                         *(pa.array(c, pa.binary()) for c in columns)],
                        ["shard", "block", "words", "word_counts", "grams", "gram_counts"])

    def answer(table: pa.Table) -> pa.Table:
        def summed(keys: str, counts: str):
            parts = [exchange.unpacked(x.as_py(), np.uint64) for x in table[keys]]
            seen = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table[counts]])
            distinct, index = np.unique(np.concatenate(parts), return_inverse=True)
            return distinct, np.bincount(index, seen, len(distinct)), index, np.cumsum([len(p) for p in parts])[:-1]

        _, totals, index, cuts = summed("words", "word_counts")
        words = [x.tobytes() for x in np.split(totals.astype(np.uint32)[index], cuts)]
        keys, seen, index, cuts = summed("grams", "gram_counts")
        trie = Trie(keys[seen > 0], seen[seen > 0])
        grams = [x.tobytes() for x in np.split(trie.answers(keys)[index], cuts)]
        n = len(table)
        return pa.table({"block": table["block"], "shard": table["shard"],
                         "words": pa.array(words, pa.binary()), "grams": pa.array(grams, pa.binary()),
                         "tokens": pa.array([int(totals.sum())] * n), "types": pa.array([int((totals > 0).sum())] * n)})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, starts, words, places, grams = counted(table)
        total = sum(answers["tokens"].to_pylist())
        base = total + sum(answers["types"].to_pylist()) + 1
        counts = exchange.joined_answers(answers, np.uint32, "words")[words[3]].astype(np.float64)
        codes = exchange.joined_answers(answers, np.uint16, "grams")[grams[3]]
        chance = (counts + 1) / base
        base_log, known = np.log10(chance), counts > 0
        at = 0
        for place in places:
            own = codes[at:at + len(place)]
            at += len(place)
            rest = np.where(own == 0, 1.0, _VALUES[own >> 8])
            chance[place] = _VALUES[own & 255] + rest * chance[place]
        per_text = lambda x: np.add.reduceat(x, starts[:-1])
        return pa.table({
            "doc_id": table["doc_id"], "held_out": pa.array(~table["learn"].to_numpy()),
            "n_tokens": np.diff(starts), "n_known": per_text(known.astype(np.int64)),
            "train_tokens": np.full(len(table), total), "base_score": per_text(base_log),
            "score": per_text(np.log10(chance))})

    answers = blocks.groupBy("block").applyInArrow(ask, ASK).groupBy("shard").applyInArrow(answer, ANSWER)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORES)
