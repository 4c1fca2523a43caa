"""Word hashes and word n-gram hashes of Arrow text columns, vectorised over whole batches.

A word is a maximal run of characters other than space and the control characters tab to carriage return.
These separators are single bytes in UTF-8, so all work is done on the column's bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

CHUNK_BYTES = 4 << 20
LONG_WORD = 64
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_HIGH = np.uint64(32)
_MASKS = np.array([(1 << 8 * k) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)


class Words(NamedTuple):
    """The words of some consecutive rows: word i of the chunk is data[start[i]:end[i]]; row r has words
    bounds[r] to bounds[r + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    values = (values ^ (values >> _HIGH)) * _STEP
    values = (values ^ (values >> _HIGH)) * _MIX
    return values ^ (values >> _HIGH)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; a null is an empty text."""
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def row_chunks(offsets: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about chunk_bytes each; a longer row stands alone."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range data[start:end]."""
    length = end - start
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.lib.stride_tricks.as_strided(padded.view(np.uint8), (len(data) + 1, 8), (1, 1))
    out = mix(length.astype(np.uint64))
    todo = np.flatnonzero(length <= LONG_WORD)
    at = 0
    while len(todo):
        part = eight[start[todo] + at].view(np.uint64)[:, 0] & _MASKS[np.minimum(length[todo] - at, 8)]
        out[todo] = mix(out[todo] ^ part) + _MIX
        at += 8
        todo = todo[length[todo] > at]
    for i in np.flatnonzero(length > LONG_WORD):
        out[i] = xxhash.xxh3_64_intdigest(data[start[i]:end[i]].tobytes())
    return out


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = False, separator: np.ndarray = SEPARATOR) -> Words:
    """Split rows into words at the separator bytes and hash each; lower folds A-Z first."""
    if lower:
        data = LOWER[data]
    inside = ~separator[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), span_hashes(data, start, end))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each n consecutive word hashes; those that cross a row's end are the caller's to drop."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = out * _STEP + hashes[k:k + count]
    return mix(out)


def ngram_starts(bounds: np.ndarray, n: int) -> np.ndarray:
    """Positions of the n-grams that lie inside one row."""
    inside = np.ones(int(bounds[-1]), dtype=bool)
    for back in range(1, n):
        at = bounds[1:] - back
        inside[at[at >= bounds[:-1]]] = False
    return np.flatnonzero(inside)
