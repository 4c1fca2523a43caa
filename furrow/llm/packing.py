"""Packing documents into fixed-length training sequences with little padding.

The plan is made on the histogram of piece lengths, which has at most one entry a length whatever the corpus holds.
Pieces above a third of the capacity fit at most twice into a sequence, so they are matched in pairs: each, from the
longest down, with the longest partner that still fits.  Smaller pieces then go, longest first, where they leave the
smallest gap.  The plan says how many sequences of each pattern there are; pieces take the places of their length by
their running number, so no task ever sees more than its share.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm.bpe import encoder, vocabulary_on_workers

#: Pieces numbered together in one window group, on average.
GROUP_ROWS = 50_000


def pieces_of(spark: SparkSession, docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole texts, end each with end_id, and cut those over capacity; the first piece takes the rest.

    Returns doc_id, piece, start, length and ids_crc32 (of the ids as little-endian 32-bit numbers).
    """
    name = vocabulary_on_workers(spark, vocabulary)
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, rows = 0, []
            for ids, counts in encoder(name).chunks(batch.column(1)):
                data, end = memoryview(ids.astype("<u4").tobytes()), 0
                for count in counts.tolist():
                    own = data[4 * end:4 * (end + count)].tobytes() + end_id.to_bytes(4, "little")
                    end += count
                    start, stop = 0, (count + 1) % capacity or capacity
                    for piece in range(-(-(count + 1) // capacity)):
                        rows.append((row, piece, start, stop - start, zlib.crc32(own[4 * start:4 * stop])))
                        start, stop = stop, stop + capacity
                    row += 1
            at, *rest = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), *map(pa.array, rest)], names)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece long, start long, length long, ids_crc32 long")


def pack_lengths(lengths: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths that share a sequence, each with its number of sequences, for a histogram of lengths."""
    left = dict(lengths)
    gaps: dict[int, list[tuple[list[int], int]]] = {}
    free: list[int] = []

    def put(pattern: list[int], count: int) -> None:
        gap = capacity - sum(pattern)
        if count and gap not in gaps:
            gaps[gap] = []
            insort(free, gap)
        if count:
            gaps[gap].append((pattern, count))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        longest = large[-1]
        fits = bisect_left(large, capacity - longest + 1) - 1
        if fits < 0:
            put([longest], left[longest])
            large.pop()
            continue
        partner = large[fits]
        pairs = left[longest] // 2 if partner == longest else min(left[longest], left[partner])
        put([longest, partner], pairs)
        left[longest] -= pairs
        left[partner] -= pairs
        if partner == longest and left[longest]:
            large.pop()  # one is left over; it takes the next partner below, if any
            below = bisect_left(large, capacity - longest + 1) - 1
            if below >= 0:
                put([longest, large[below]], 1)
                left[large[below]] -= 1
            else:
                put([longest], 1)
            left[longest] = 0
        large = [length for length in large if left[length]]

    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        todo = left[length]
        while todo:
            at = bisect_left(free, length)
            if at == len(free):
                put([], -(-todo // (capacity // length)))
                continue
            gap = free[at]
            pattern, count = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap]
                free.pop(at)
            each = min(gap // length, todo)
            used = min(count, todo // each)
            put(pattern + [length] * each, used)
            put(pattern, count - used)
            todo -= used * each
    return [(pattern, count) for of_gap in gaps.values() for pattern, count in of_gap if pattern]


def _places(patterns: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int]]:
    """For each place in a pattern: length, first and last running number of the pieces that take it, the sequence
    of the first, and the offset."""
    out, taken, first_sequence = [], {}, 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            first = taken.get(length, 0)
            out.append((length, first, first + count - 1, first_sequence, offset))
            taken[length] = first + count
            offset += length
        first_sequence += count
    return out


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to pieces, each with a length from 1 to capacity.

    Pieces are read twice: give a stored table.  Repeated rows are packed each on their own; an empty table gives
    an empty result.
    """
    histogram = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = spark.createDataFrame(_places(pack_lengths(histogram, capacity)),
                                   "length long, first long, last long, sequence long, offset long")
    groups = max(1, sum(histogram.values()) // GROUP_ROWS)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("length", "group").agg(F.count("*").alias("n"))
               .select("length", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    own = Window.partitionBy("length", "group").orderBy("doc_id", "piece")
    numbered = (dealt.withColumn("own", F.row_number().over(own) - 1).join(offsets, ["length", "group"])
                .withColumn("number", F.col("own") + F.col("before")))
    # One row for each place in a pattern: a few thousand, bounded by the capacity.
    return (numbered.join(F.broadcast(places), "length")
            .where(F.col("number").between(F.col("first"), F.col("last")))
            .withColumn("sequence_id", F.col("sequence") + F.col("number") - F.col("first"))
            .select("doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32",
                    "sequence_id", "offset"))
