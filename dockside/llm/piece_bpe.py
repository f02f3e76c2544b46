"""SentencePiece encoding and decoding, by merge rounds over whole blocks of texts.

Reads a SentencePiece BPE model without text normalisation and with byte
fallback. All symbols of all distinct words of a block stand in one flat
array. A round finds the least pair rank of every word, merges each word's
places of that rank from the left, and closes the gaps, until no pair is left.

A word here is a stretch of text that no piece of the vocabulary crosses, so
words can be merged apart from each other. Only words of thousands of characters
go through a queue of pairs instead: there a round might merge a single place.
"""

from __future__ import annotations

import codecs
import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dockside.llm.words import mix, run_hashes

# Characters of text encoded at a time; a longer text is encoded alone.
SLICE_CHARS = 2_000_000

# How the model writes a space.
SPACE = "▁"

# Longer words than this are merged by a queue.
LONG_WORD = 2000

_CODES = 0x110000
_NONE = np.int64(2**40)


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("each-byte", _each_byte)


class PieceBpe:
    """Encoder and decoder for one model file's bytes."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        names = [library.id_to_piece(i) for i in range(size)]
        self.end = library.eos_id()
        self.size = size
        self.bytes = np.zeros(256, np.int64)
        own: dict[str, int] = {}
        # What each id stands for when decoded.
        self.tokens = [b""] * size
        for i, name in enumerate(names):
            if library.is_byte(i):
                value = int(name[3:-1], 16)
                self.bytes[value], self.tokens[i] = i, bytes([value])
            elif library.is_unknown(i):
                self.tokens[i] = " ⁇ ".encode()
            elif not library.is_control(i):
                own[name], self.tokens[i] = i, name.replace(SPACE, " ").encode()
        self.opens_with_space = {i for name, i in own.items() if name.startswith(SPACE)}

        # Symbols are the ids of pieces; a character without a piece is a symbol beyond them.
        self.symbols = np.arange(size, size + _CODES)
        for name, i in own.items():
            if len(name) == 1:
                self.symbols[ord(name)] = i
        self.symbols[ord(" ")] = self.symbols[ord(SPACE)]
        symbol = lambda text: self.symbols[ord(text)] if len(text) == 1 else own.get(text)
        longer = [name for name in own if len(name) > 1]
        pairs = np.array([(a, b, own[name]) for name in longer for cut in range(1, len(name))
                          if (a := symbol(name[:cut])) is not None and (b := symbol(name[cut:])) is not None], np.int64).reshape(-1, 3)
        order = np.argsort(pairs[:, 0] * (size + _CODES) + pairs[:, 1])
        left, right, self.merged = pairs[order].T
        self.pairs = left * (size + _CODES) + right
        # The highest score merges first.
        score = np.array([library.get_score(i) for i in range(size)])
        of_piece = np.unique(-score, return_inverse=True)[1].astype(np.int64)
        self.pair_rank = of_piece[self.merged]
        # Pieces that can merge on at once, before other places of the rank that made them.
        soonest = np.full(size + _CODES, _NONE)
        np.minimum.at(soonest, left, self.pair_rank)
        np.minimum.at(soonest, right, self.pair_rank)
        self.hasty = soonest[:size] <= of_piece
        self.by_pair: dict[int, tuple[int, int]] = {}
        self.reach = 2 * max(map(len, longer), default=1)

        # Which characters stand side by side in some piece.
        inner = {c: i for i, c in enumerate(sorted({c for name in longer for c in name}), 1)}
        self.column = np.zeros(_CODES, np.int32)
        self.column[[ord(c) for c in inner]] = list(inner.values())
        self.column[ord(" ")] = self.column[ord(SPACE)]
        self.beside = np.zeros((len(inner) + 1, len(inner) + 1), bool)
        for name in longer:
            for a, b in zip(name, name[1:]):
                self.beside[inner[a], inner[b]] = True
        self.values = mix(np.arange(1, _CODES + 1, dtype=np.uint64))
        self.values[ord(" ")] = self.values[ord(SPACE)]

    def _found(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each pair, and its place in the list of pairs."""
        if not len(self.pairs):
            return np.full(len(left), _NONE), np.zeros(len(left), np.int64)
        pair = left * (self.size + _CODES) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_rank[at], _NONE), at

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of words, given as symbols with the sorted number of their word."""
        done = []
        # rank[i] and pair[i] belong to the symbols i and i + 1 of one word.
        rank, pair = np.full(len(symbols), _NONE), np.zeros(len(symbols), np.int64)
        near = np.flatnonzero(word[:-1] == word[1:])
        rank[near], pair[near] = self._found(symbols[near], symbols[near + 1])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(starts, append=len(word))
            low = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            if (over := low == _NONE).any():
                done.append((symbols[over], word[over]))
                live = ~over
                symbols, word, rank, pair, low = symbols[live], word[live], rank[live], pair[live], low[live]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == low)
            step = np.diff(at, prepend=-self.reach - 1)
            step[1:][word[at[1:]] != word[at[:-1]]] = self.reach + 1
            # Of places that overlap, such as in a run of one letter, every second one merges.
            fresh = step > 1
            run = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
            first = (np.arange(len(at)) - run) % 2 == 0
            at = at[first & ((step > self.reach) | ~self.hasty[self.merged[pair[at]]])]
            symbols[at] = self.merged[pair[at]]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            at = np.cumsum(stay)[at] - 1
            symbols, word, rank, pair = symbols[stay], word[stay], rank[stay], pair[stay]
            # Only pairs beside a merged piece are new.
            new = np.unique(np.concatenate([at, at[at > 0] - 1]))
            rank[new] = _NONE
            new = new[new < len(word) - 1]
            new = new[word[new] == word[new + 1]]
            rank[new], pair[new] = self._found(symbols[new], symbols[new + 1])
        symbols, word = (np.concatenate(x) for x in zip(*done)) if done else (symbols, word)
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The pieces of one word, merging the best pair at a time."""
        if not self.by_pair:
            self.by_pair = dict(zip(self.pairs.tolist(), zip(self.pair_rank.tolist(), self.merged.tolist())))
        before, behind = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if 0 <= i and behind[i] < len(symbols):
                pair = symbols[i] * (self.size + _CODES) + symbols[behind[i]]
                if pair in self.by_pair:
                    rank, merged = self.by_pair[pair]
                    heapq.heappush(queue, (rank, i, pair, merged))

        for i in range(len(symbols)):
            offer(i)
        while queue:
            _, i, pair, merged = heapq.heappop(queue)
            # Skip pairs that an earlier merge has changed.
            if symbols[i] < 0 or behind[i] == len(symbols) or symbols[i] * (self.size + _CODES) + symbols[behind[i]] != pair:
                continue
            gone = behind[i]
            symbols[i], symbols[gone], behind[i] = merged, -1, behind[gone]
            if behind[i] < len(symbols):
                before[behind[i]] = i
            offer(i)
            offer(before[i])
        return [s for s in symbols if s >= 0]

    def _merged_words(self, symbols: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of words of the given lengths, and the number of each piece's word."""
        word = np.repeat(np.arange(len(length)), length)
        long = np.flatnonzero(length > LONG_WORD)
        if not len(long):
            return self._merge(symbols, word)
        stops = np.cumsum(length)
        parts = [self._merge_long(symbols[stops[i] - length[i]:stops[i]].tolist()) for i in long.tolist()]
        short = np.repeat(length <= LONG_WORD, length)
        some, own = self._merge(symbols[short], word[short])
        symbols = np.concatenate([some, *map(np.array, parts)])
        word = np.concatenate([own, np.repeat(long, list(map(len, parts)))])
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _spelled(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece as the ids of their bytes."""
        odd = symbols >= self.size
        codes = symbols[odd] - self.size
        spelled = "".join(map(chr, codes.tolist())).encode("utf-8", "surrogatepass")
        length = np.ones(len(symbols), np.int64)
        length[odd] += (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
        ids = np.repeat(symbols, length)
        ids[np.repeat(odd, length)] = self.bytes[np.frombuffer(spelled, np.uint8)]
        return ids, np.repeat(word, length)

    def _encode_slice(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Each text starts with a space; an empty one has no symbol at all.
        size = np.array([len(t) + 1 if t else 0 for t in texts])
        bounds = np.concatenate([[0], np.cumsum(size)])
        chars = np.frombuffer("".join(" " + t for t in texts if t).encode("utf-32-le", "surrogatepass"), np.uint32)
        column = self.column[chars]
        begins = np.ones(len(chars), bool)
        begins[1:] = ~self.beside[column[:-1], column[1:]]
        begins[bounds[:-1][size > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(chars))[:len(starts)]
        _, index, inverse = np.unique(run_hashes(self.values[chars], starts, ends), return_index=True, return_inverse=True)
        length = (ends - starts)[index]
        place = np.arange(length.sum()) + np.repeat(starts[index] - np.cumsum(length) + length, length)
        ids, word = self._spelled(*self._merged_words(self.symbols[chars[place]], length))
        first = np.searchsorted(word, np.arange(len(index) + 1))
        count = np.diff(first)[inverse]
        stops = np.concatenate([[0], np.cumsum(count)])
        ids = ids[np.arange(stops[-1]) + np.repeat(first[:-1][inverse] - stops[:-1], count)]
        return ids, stops[np.searchsorted(starts, bounds)]

    def encode(self, texts: Sequence[str | None], end: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of some texts at a time, with each text's bounds among them.

        With ``end``, each text closes with the end id. A null text is empty.
        """
        start = 0
        while start < len(texts):
            stop, size = start, 0
            while stop < len(texts) and (stop == start or size + len(texts[stop] or "") <= SLICE_CHARS):
                size += len(texts[stop] or "")
                stop += 1
            ids, bounds = self._encode_slice([t or "" for t in texts[start:stop]])
            if end:
                ids, bounds = np.insert(ids, bounds[1:], self.end), bounds + np.arange(len(bounds))
            yield ids.astype(np.int32), bounds
            start = stop

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that opens every text."""
        ids = ids.tolist()
        first = next((i for i in ids if self.tokens[i]), None)
        text = b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "each-byte")
        return text[1:] if first in self.opens_with_space else text


_LOADED: dict[str, PieceBpe] = {}


class PieceModel:
    """A model file: read once by the driver, then broadcast to the tasks."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            self.data = spark.sparkContext.broadcast(file.read())
        self.path = path

    def bpe(self) -> PieceBpe:
        """The encoder, built once for each Python worker."""
        if self.path not in _LOADED:
            _LOADED.clear()
            _LOADED[self.path] = PieceBpe(self.data.value)
        return _LOADED[self.path]


def piece_ids(text: Column | str, model: PieceModel) -> Column:
    """Ids of a text column as array<int>, closed by the end id; for null the end id alone."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        done = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)) for ids, bounds in model.bpe().encode(texts.to_pylist())]
        return pa.concat_arrays(done) if done else pa.array([], pa.list_(pa.int32()))

    return encode(text)


def text_of_pieces(ids: Column | str, model: PieceModel) -> Column:
    """The text that a column of ids stands for; empty for null."""
    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        bpe, values = model.bpe(), lists.flatten().to_numpy(zero_copy_only=False)
        bounds = np.cumsum([0, *np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)])
        return pa.array([bpe.decode(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.string())

    return decode(ids)
