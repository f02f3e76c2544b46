"""Byte-pair encoding and decoding with a word-end vocabulary.

Reads the JSON file of a tokenizer that lower-cases texts, drops white space
and marks the last symbol of each word with an end sign. Words are encoded
with contiguous arrays: one of parts, one of the ranks of adjacent parts. The
least rank is found by a scan, its boundary deleted and the two neighbouring
ranks looked up anew, until no adjacent parts can merge. Words of one length
go through these steps together, as rows of a matrix.

A worker remembers the ids of words it has met in flat arrays, so a text costs
a few array operations and only new words are merged.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from dockside.llm.words import mix, run_hashes

# Words remembered by one Python worker; beyond it the memory starts anew.
MAX_KNOWN = 1_500_000

# Characters of text encoded at a time; a longer text is encoded alone.
SLICE_CHARS = 1_000_000

# From this many bytes on, all places of a word's least rank merge in one step.
LONG_WORD = 256

# Endings that follow an apostrophe as one piece with it.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_NONE = np.int64(2**40)


def _byte_signs() -> list[str]:
    """The printable sign that stands for each byte in the vocabulary file."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = iter(range(256, 512))
    return [chr(b) if b in set(printable) else chr(next(rest)) for b in range(256)]


def _character_kinds() -> np.ndarray:
    """White space, letter, number or other, for each code point."""
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "?" for c in range(0x110000))
    kinds = np.full(0x110000, _OTHER, np.uint8)
    for kind, pattern in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, every):
            kinds[found.start():found.end()] = kind
    return kinds


class WordBpe:
    """Encoder and decoder for one vocabulary file's text."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        vocab, end = data["model"]["vocab"], data["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.tokens = [""] * (1 + max(*vocab.values(), *self.special.values()))
        for token, i in (*vocab.items(), *self.special.items()):
            self.tokens[i] = token
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        signs = _byte_signs()
        self.inner = np.array([vocab[s] for s in signs], np.int64)
        self.final = np.array([vocab[s + end] for s in signs], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        pairs = np.array([vocab[a] * len(self.tokens) + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.pair_rank = pairs[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.kinds = _character_kinds()
        self.values = mix(np.arange(1, 0x110001, dtype=np.uint64))
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)  # sorted hashes of words
        self.first = np.empty(0, np.int64)  # where their ids start in the pool
        self.count = np.empty(0, np.int64)
        self.pool = np.empty(0, np.uint32)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_rank[at], _NONE)

    def _merge(self, parts: np.ndarray) -> list[np.ndarray]:
        """Ids of words of one length, given as rows of single-byte parts."""
        out: list[np.ndarray] = [parts[:0]] * len(parts)
        rows = np.arange(len(parts))
        ranks = self._ranks(parts[:, :-1], parts[:, 1:])
        while True:
            if not parts.shape[1] > 1:
                low = np.full(len(parts), _NONE)
            else:
                at = ranks.argmin(axis=1)
                low = ranks[np.arange(len(parts)), at]
            if (done := low == _NONE).any():
                for row, ids in zip(rows[done].tolist(), parts[done].astype(np.uint32)):
                    out[row] = ids
                if done.all():
                    return out
                live = ~done
                parts, ranks, rows, at, low = parts[live], ranks[live], rows[live], at[live], low[live]
            # Delete the boundary behind the merged part, in both arrays.
            each, columns = np.arange(len(parts)), np.arange(parts.shape[1] - 1)
            parts = np.take_along_axis(parts, columns + (columns > at[:, None]), axis=1)
            parts[each, at] = self.merged[low]
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), axis=1)
            before, after = at > 0, at < parts.shape[1] - 1
            ranks[each[before], at[before] - 1] = self._ranks(parts[each[before], at[before] - 1], parts[each[before], at[before]])
            ranks[each[after], at[after]] = self._ranks(parts[each[after], at[after]], parts[each[after], at[after] + 1])

    def _merge_long(self, parts: np.ndarray) -> np.ndarray:
        """Ids of one long word: every place of the least rank merges in one step.

        A merged part has a greater rank with any neighbour than the pair it
        came from, so the places merge in this order one by one, too.
        """
        while len(parts) > 1:
            ranks = self._ranks(parts[:-1], parts[1:])
            low = ranks.min()
            if low == _NONE:
                break
            at = np.flatnonzero(ranks == low)
            # Of overlapping places, such as in a run of one letter, every second one merges.
            fresh = np.concatenate([[True], np.diff(at) > 1])
            run = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            parts[at] = self.merged[low]
            parts = np.delete(parts, at + 1)
        return parts.astype(np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Merge new words and remember their ids."""
        ids: list[np.ndarray] = [np.empty(0, np.uint32)] * len(words)
        by_length: dict[int, list[int]] = {}
        data = [w.encode() for w in words]
        for i, word in enumerate(data):
            by_length.setdefault(len(word), []).append(i)
        for length, rows in by_length.items():
            parts = np.frombuffer(b"".join([data[i] for i in rows]), np.uint8).reshape(-1, length)
            start = self.inner[parts]
            start[:, -1] = self.final[parts[:, -1]]
            for i, own in zip(rows, self._merge(start) if length < LONG_WORD else map(self._merge_long, start)):
                ids[i] = own
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        first = len(self.pool) + np.cumsum(count) - count
        self.pool = np.concatenate([self.pool, *ids])
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.first = np.insert(self.first, at, first)
        self.count = np.insert(self.count, at, count)

    def _words(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The characters of a lower-cased text, and where its words start and end."""
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = self.kinds[chars]
        begins = np.ones(len(chars), bool)
        begins[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _NUMBER)
        quotes = np.flatnonzero(chars == ord("'"))
        for i in quotes[begins[quotes]].tolist():
            for ending in ENDINGS:
                if text.startswith(ending, i + 1):
                    begins[i + 1] = False
                    if i + 1 + len(ending) < len(chars):
                        begins[i + 1 + len(ending)] = True
                    break
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(chars))
        word = kinds[starts] != _SPACE
        return chars, starts[word], ends[word]

    def _encode_slice(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        low = []
        for text in texts:
            if not text.isascii():
                text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
            low.append(text.lower())
        bounds = np.cumsum([0, *(len(t) + 1 for t in low)])
        joined = "\n".join(low)
        chars, starts, ends = self._words(joined)
        hashes, index, inverse = np.unique(run_hashes(self.values[chars], starts, ends),
                                           return_index=True, return_inverse=True)
        if len(self.known) > MAX_KNOWN:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[inside]
        if new.any():
            own = index[new]
            self._learn(hashes[new], [joined[a:b] for a, b in zip(starts[own].tolist(), ends[own].tolist())])
            at = np.searchsorted(self.known, hashes)
        count, first = self.count[at][inverse], self.first[at][inverse]
        stops = np.cumsum(count)
        total = int(stops[-1]) if len(stops) else 0
        ids = self.pool[np.arange(total) + np.repeat(first - stops + count, count)]
        word = np.searchsorted(starts, bounds)
        return ids, np.concatenate([[0], stops])[word]

    def encode(self, texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of some texts at a time, with each text's bounds among them."""
        start = 0
        while start < len(texts):
            stop, size = start, 0
            while stop < len(texts) and (stop == start or size + len(texts[stop] or "") <= SLICE_CHARS):
                size += len(texts[stop] or "")
                stop += 1
            own = [t or "" for t in texts[start:stop]]
            start = stop
            if self.at_special and any("<|" in t and self.at_special.search(t) for t in own):
                yield self._with_special(own)
            else:
                yield self._encode_slice(own)

    def _with_special(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode_slice``, for texts that may name special tokens."""
        parts = [self.at_special.split(t) for t in texts]
        ids, ends = self._encode_slice([p for own in parts for p in own[::2]])
        out, bounds, at = [], [0], 0
        for own in parts:
            for i, part in enumerate(own):
                if i % 2:
                    out.append(np.array([self.special[part]], np.uint32))
                else:
                    out.append(ids[ends[at]:ends[at + 1]])
                    at += 1
            bounds.append(sum(map(len, out[-len(own):])) + bounds[-1])
        return np.concatenate(out), np.array(bounds)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids``, end signs included, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


_LOADED: dict[str, WordBpe] = {}


class Vocabulary:
    """A vocabulary file: read once by the driver, then broadcast to the tasks."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self.text = spark.sparkContext.broadcast(file.read())
        self.path = path

    def bpe(self) -> WordBpe:
        """The encoder, built once for each Python worker."""
        if self.path not in _LOADED:
            _LOADED.clear()
            _LOADED[self.path] = WordBpe(self.text.value)
        return _LOADED[self.path]


def encoded(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Token ids of a text column as array<int>; an empty array for null."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        done = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32)))
                for ids, ends in vocabulary.bpe().encode(texts.to_pylist())]
        return pa.concat_arrays(done) if done else pa.array([], pa.list_(pa.int32()))

    return encode(text)


def decoded(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """The text that a column of token ids stands for; empty for null."""
    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        bpe, values = vocabulary.bpe(), lists.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
        return pa.array([bpe.decode(x) for x in np.split(values, ends)[:-1]], pa.string())

    return decode(ids)
