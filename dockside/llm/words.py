"""Words of texts as 64-bit hashes, and word shingles, for whole blocks of texts.

A word is a run of bytes other than space, tab and line breaks; only the
letters A-Z are lower-cased. Texts are UTF-8 bytes throughout: all words of a
slice of texts are found and hashed at once, with no Python object for any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed at a time; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    values = (values ^ (values >> np.uint64(27))) * _ODD
    return values ^ (values >> np.uint64(31))


_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}
_INVERSE = np.uint64(pow(int(_ODD), -1, 2**64))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64, n of each."""
    if len(_POWERS["up"]) < n:
        for name, base in (("up", _ODD), ("down", _INVERSE)):
            steps = np.full(max(n, SLICE_BYTES + 1), base)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]``, equal for equal runs."""
    up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


# What each byte counts for in a hash: 0 for white space, A-Z as a-z.
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTES[65:91] = _BYTES[97:123]
_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False


def text_slices(column: pa.ChunkedArray | pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of some texts at a time, and where each text starts and ends.

    A null text is empty.
    """
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if not len(chunk):
            continue
        chunk = chunk.cast(pa.large_binary())
        if chunk.null_count:
            chunk = chunk.fill_null(b"")
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        first = 0
        while first < len(chunk):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
            yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
            first = last


def word_hashes(column: pa.ChunkedArray | pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all words of some texts at a time, and each text's bounds among them."""
    for data, offsets in text_slices(column):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = _IS_WORD[data]
        begins = inside[1:-1] & ~inside[:-2]
        stops = inside[1:-1] & ~inside[2:]
        # A word ends with its text.
        edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        begins[edges] = inside[edges + 1]
        stops[edges - 1] = inside[edges]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        yield run_hashes(_BYTES[data], starts, ends), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    A text with fewer words is one shingle as a whole; one without words has
    none.
    """
    n = len(hashes)
    if n == 0:
        return hashes
    size = min(n, width)
    out = np.full(n - size + 1, size, np.uint64)
    for i in range(size):
        out = out * _ODD + hashes[i:n - size + 1 + i]
    out = mix(out)
    out.sort()
    return out if n == size else out[np.concatenate([[True], out[1:] != out[:-1]])]
