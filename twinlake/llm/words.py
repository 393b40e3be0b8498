"""Words of whole Arrow columns as numpy arrays.

A word is a maximal run of bytes other than space and the control characters 9 to 13.
Every function works on one Arrow batch inside a task, so memory is bounded by the
batch and not by the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes worked on at a time: numpy's arrays then stay in the processor's cache.
BLOCK_BYTES = 1 << 19

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
# One fixed random number per byte value, and an odd multiplier with its inverse.
_BYTE = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(MULTIPLIER, -1, 2**64)


class Words(NamedTuple):
    """Words of a column: byte range of each in ``data``; row r holds the words
    ``first[r]`` to ``first[r + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch in pieces of about ``limit`` text bytes (one row at
    least), so that work arrays stay small whatever the text lengths are."""
    _, offsets = text_buffer(batch.column(column))
    at = 0
    while at < batch.num_rows:
        upto = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
        upto = min(max(upto, at + 1), batch.num_rows)
        yield batch.slice(at, upto - at)
        at = upto


def split_words(column: pa.Array) -> Words:
    return split_buffer(*text_buffer(column))


def split_buffer(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = np.ones(len(data) + 2, bool)
    inside[1:-1] = _IS_SPACE[data]
    space = inside  # with a space before the first byte and one after the last
    here = ~space[1:-1]
    before, after = space[:-2].copy(), space[2:].copy()
    filled = offsets[:-1][np.diff(offsets) > 0]
    before[filled] = True
    after[filled[1:] - 1] = True
    start = np.flatnonzero(here & before)
    end = np.flatnonzero(here & after) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def powers(n: int, base: int) -> np.ndarray:
    """base^0 to base^(n-1) modulo 2^64."""
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
        np.multiply.accumulate(out, out=out)
    return out


_KEPT: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_pair(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_KEPT.get(0, ((),))[0]) < n:
        size = max(n, 1 << 16)
        _KEPT[0] = powers(size, MULTIPLIER), powers(size, _INVERSE)
    up, down = _KEPT[0]
    return up[:n], down[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit numbers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _running(values: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_pair(len(total))[0][:-1], out=total[1:])
    return total


def _between(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((total[end] - total[start]) * _power_pair(len(total))[1][start])


def ranges_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range ``values[start:end]``, equal for equal ranges
    wherever they lie."""
    return _between(_running(values), start, end)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return prefix_hashes(words, [None])[0]


def prefix_hashes(words: Words, lengths: list[int | None]) -> list[np.ndarray]:
    """For each length, a 64-bit hash of each word's first so many bytes (None: of all),
    computed a block of bytes at a time."""
    out = [np.empty(len(words.start), np.uint64) for _ in lengths]
    at = 0
    while at < len(words.start):
        low = words.start[at]
        upto = max(int(np.searchsorted(words.end, low + BLOCK_BYTES, "right")), at + 1)
        start, end = words.start[at:upto] - low, words.end[at:upto] - low
        total = _running(_BYTE[words.data[low:words.end[upto - 1]]])
        for names, length in zip(out, lengths):
            names[at:upto] = _between(total, start, end if length is None else np.minimum(end, start + length))
        at = upto
    return out
