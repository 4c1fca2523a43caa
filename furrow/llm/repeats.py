"""Passages that repeat across documents, found by recompression and cut from all documents but the first.

Every text is compressed in the same way, round by round: each symbol's name puts it on the left or the right side, and
a left symbol followed by a right one becomes a new symbol, whose name depends on the two alone.  (Equal neighbours fall
on the same side, so runs stay as they are.)  Whether two symbols pair depends only on themselves, so after r rounds
equal passages have equal symbols everywhere but in their outermost 2 ** r - 1 words.

One symbol of each window of words, named together with the words around it, is the window's anchor.  Equal windows have
equal anchors, and there are far fewer anchors than windows.  So anchors are looked up across all documents first, and
only windows whose anchor occurs in several documents are compared themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.words import SEPARATOR, Words, mix, ngram_hashes, ngram_starts, row_chunks, text_bytes, words_of
from furrow.session import stored

ROUNDS = 2
#: Words at either end of a passage whose symbols may depend on what stands outside it; also the longest symbol less one.
LOST = 2**ROUNDS - 1
_FACTOR = np.uint64(0xA0761D6478BD642F)
_NONE = np.uint64(2**64 - 1)


def recompress(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """First words of the symbols that the rounds of pairing make of each row's words."""
    name, start = hashes, np.arange(len(hashes))
    new_row = np.zeros(len(hashes) + 1, bool)
    new_row[bounds] = True
    for k in range(ROUNDS):
        left = (mix(name + np.uint64(k)) & np.uint64(1)).astype(bool)
        pairs = np.append(left[:-1] & ~left[1:] & ~new_row[start[1:]], False)[:len(name)]
        name = np.where(pairs, mix(name * _FACTOR + np.append(name[1:], name[:1])), name)
        kept = np.append(True, ~pairs[:-1])[:len(name)]
        name, start = name[kept], start[kept]
    return start


def anchors(hashes: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """For each word, the anchor of the window that begins there, if one does: its longest inner symbol."""
    count, start = len(hashes), recompress(hashes, bounds)
    span = np.diff(np.append(start, count))
    best = np.full(count, _NONE)
    for size in range(1, LOST + 2):
        own = start[(span == size) & (start >= LOST) & (start + size + LOST <= count)]
        name = np.zeros(len(own), np.uint64)
        for at in range(-LOST, size + LOST):
            name = name * _FACTOR + hashes[own + at]
        rank = np.full(count + window, _NONE)
        rank[own] = (np.uint64(LOST + 1 - size) << np.uint64(62)) | (mix(name) >> np.uint64(2))
        for shift in range(LOST, window - LOST - size + 1):
            np.minimum(best, rank[shift:shift + count], out=best)
    return best


def _windows(column: pa.Array, window: int) -> Iterator[tuple[int, Words, np.ndarray]]:
    """For consecutive rows of a text column: the first row, their words, and where whole windows start."""
    data, offsets = text_bytes(column)
    for a, b in row_chunks(offsets):
        words = words_of(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        yield a, words, ngram_starts(words.bounds, window)


def _by_row(words: Words, starts: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    cuts = np.searchsorted(starts, words.bounds)
    return [values[a:b] for a, b in zip(cuts, cuts[1:])]


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    flat = np.concatenate(rows) if rows else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """doc_id, and the hashes of its windows that also start in a document with a smaller id, for rows of doc_id, text."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(own) for _, words, starts in _windows(batch.column(1), window)
                     for own in _by_row(words, starts, anchors(words.hashes, words.bounds, window)[starts])]
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(found)], ["doc_id", "anchors"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, shared = [], batch.column(2)
            for first, words, starts in _windows(batch.column(1), window):
                own_anchors = _by_row(words, starts, anchors(words.hashes, words.bounds, window)[starts])
                own_windows = _by_row(words, starts, ngram_hashes(words.hashes, window)[starts])
                for row, (anchor, hashes) in enumerate(zip(own_anchors, own_windows), first):
                    common = shared[row].values.to_numpy().view(np.uint64)
                    found.append(np.unique(hashes[np.isin(anchor, common)]))
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(found)], ["doc_id", "windows"])

    docs = docs.where("doc_id is not null").select("doc_id", "text")
    named = docs.mapInArrow(name, "doc_id long, anchors array<long>").select("doc_id", F.explode("anchors").alias("anchor"))
    common = stored(named.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                    .where("first < last").select("anchor"))
    shared = stored(named.join(common, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("shared")))
    windows = stored(docs.join(shared, "doc_id").mapInArrow(compare, "doc_id long, windows array<long>"))
    each = windows.select("doc_id", F.explode("windows").alias("window"))
    first = stored(each.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                   .where("first < last").select("window", "first"))
    return stored(each.join(first, "window").where("first < doc_id")
                  .groupBy("doc_id").agg(F.collect_set("window").alias("repeated")))


def cut_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_words, n_removed, and kept, the remaining words joined by single spaces.

    A word goes if it lies in a window of so many consecutive words that also starts in a document with a smaller id.
    Words are split at white space and compared as they are.  A null text has no words.  Rows that share an id count as
    one document, and rows without id are neither cut nor compared.  window must be at least 13.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, removed = [], [], []
            data, offsets = text_bytes(batch.column(1))
            for first, words, starts in _windows(batch.column(1), window):
                gone = np.zeros(len(words.hashes) + 1, np.int64)
                hashes = _by_row(words, starts, ngram_hashes(words.hashes, window)[starts])
                for row, (own, at) in enumerate(zip(hashes, _by_row(words, starts, starts)), first):
                    if batch.column(2)[row].is_valid:
                        hit = at[np.isin(own, batch.column(2)[row].values.to_numpy().view(np.uint64))]
                        gone[hit] += 1
                        gone[hit + window] -= 1
                stay = np.cumsum(gone[:-1]) == 0
                rows = len(words.bounds) - 1
                row_ends = offsets[first + 1:first + rows + 1] - offsets[first]
                # Each remaining word takes along the white space that follows it, as one space.
                edge = np.zeros(len(words.data) + 1, np.int8)
                stops = np.minimum(words.end + 1, np.repeat(row_ends, np.diff(words.bounds)))
                edge[words.start[stay]] += 1
                edge[stops[stay]] -= 1
                taken, spaced = np.cumsum(edge[:-1]) > 0, np.where(SEPARATOR[words.data], np.uint8(0x20), words.data)
                for begin, end in zip([0, *row_ends], row_ends):
                    texts.append(spaced[begin:end][taken[begin:end]].tobytes().rstrip(b" "))
                all_kept = np.append(0, np.cumsum(stay))[words.bounds]
                sizes.append(np.diff(words.bounds))
                removed.append(np.diff(words.bounds) - np.diff(all_kept))
            counts = [pa.array(np.concatenate(c) if c else [], pa.int64()) for c in (sizes, removed)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept"])

    return (docs.join(repeated_windows(docs, window), "doc_id", "left").select("doc_id", "text", "repeated")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string"))
