"""Which tokens of two tokenizers stand for the same piece of a text.

Both tokenizers cut the same bytes, so every token covers a byte range.  In each batch, every token start of one side
looks up the other side's token that covers it, and the other way round; together these are all overlapping pairs.
Where two overlapping tokens end at the same byte, a group ends: the shortest stretches that both sides cut alike.  The
pair that ends a group is a link, and how often the whole corpus links two ids tells which translation is the usual one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from furrow.functions.keys import small
from furrow.llm.bpe import encoder, token_bytes, vocabulary_on_workers
from furrow.llm.words import row_chunks, text_bytes
from furrow.session import stored

#: Bytes of text aligned together; a longer text stands alone.
CHUNK_BYTES = 1 << 20
#: Distinct id pairs that are still sent to every task.
SENT_PAIRS = 1_000_000
_SPACE_MARK = "▁"


class Pool:
    """The bytes of every id of a vocabulary, one after the other."""

    def __init__(self, entries: dict[int, bytes]):
        self.size = np.zeros(max(entries) + 1, np.int64)
        self.size[list(entries)] = [len(b) for b in entries.values()]
        self.data = np.frombuffer(b"".join(entries[i] for i in sorted(entries)), np.uint8)
        self.start = np.cumsum(self.size) - self.size

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The joined bytes of some tokens."""
        size = self.size[ids]
        end = np.cumsum(size)
        return self.data[np.repeat(self.start[ids] - (end - size), size) + np.arange(int(end[-1]) if len(end) else 0)]


@lru_cache(maxsize=1)
def _piece_model(name: str) -> tuple[SentencePieceProcessor, Pool]:
    model = SentencePieceProcessor(model_file=SparkFiles.get(name))
    entries = {i: bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
               else model.id_to_piece(i).replace(_SPACE_MARK, " ").encode() for i in range(model.get_piece_size())}
    return model, Pool(entries)


@lru_cache(maxsize=1)
def _byte_pool(name: str) -> Pool:
    return Pool({i: b for b, i in token_bytes(encoder(name, False).library).items()})


def _tokens(size: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """One row per token: its text's row, where it starts in the chunk, and its place among the chunk's tokens."""
    return pd.DataFrame({"row": np.repeat(np.arange(len(counts)), counts), "start": np.cumsum(size) - size,
                         "place": np.arange(len(size))})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens of the same text, as their places on both sides.

    Two ranges overlap when one starts inside the other, so looking up both sides' starts finds every pair; of those that
    start together, only one side's start is looked up.
    """
    together = np.zeros(len(b), bool)
    a_starts = pd.merge_asof(a, b, on="start", by="row", suffixes=("_a", "_b"))
    covering = a_starts["place_b"].to_numpy()
    together[covering[b["start"].to_numpy()[covering] == a["start"].to_numpy()]] = True
    b_starts = pd.merge_asof(b[~together], a, on="start", by="row", suffixes=("_b", "_a"))
    return (np.concatenate([a_starts["place_a"], b_starts["place_a"]]), np.concatenate([covering, b_starts["place_b"]]))


@lru_cache(maxsize=1)
def _number_texts(ids: int) -> np.ndarray:
    """Every id as text, followed by a comma, a bar or a semicolon."""
    return np.array([f"{i}{mark}" for mark in ",|;" for i in range(ids)], object)


def _written(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, ids: int) -> np.ndarray:
    """The tokens of both sides as text, group by group: the ids of one side, a bar, those of the other, a semicolon."""
    a_size, b_size = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + np.repeat(b_ends - b_size, a_size)] = a
    codes[np.arange(len(b)) + np.repeat(a_ends, b_size)] = b
    codes[a_ends + b_ends - b_size - 1] += ids
    codes[a_ends + b_ends - 1] += 2 * ids
    return _number_texts(ids)[codes]


def _chunk(texts: pa.Array, byte_name: str, piece_name: str) -> Iterator[tuple]:
    """(n_a, n_b, groups_sha256, linked ids of both sides) of each text."""
    model, pieces = _piece_model(piece_name)
    pool = _byte_pool(byte_name)
    spaced = pc.binary_join_element_wise("", texts, " ")
    parts = list(encoder(byte_name, False).chunks(spaced))
    a_ids, a_counts = (np.concatenate(x) for x in zip(*parts))
    found = model.encode(texts.to_pylist(), num_threads=1)
    b_counts = np.fromiter(map(len, found), np.int64, len(found))
    b_ids = np.array(list(chain.from_iterable(found)), np.int64)
    data, offsets = text_bytes(spaced)

    usable = np.diff(offsets) > 1
    for ids, counts, own in ((a_ids, a_counts, pool), (b_ids, b_counts, pieces)):
        spelled, last = own.spell(ids), np.concatenate([[0], np.cumsum(counts)])
        ends = np.concatenate([[0], np.cumsum(own.size[ids])])[last]
        if not np.array_equal(ends, offsets) or not np.array_equal(spelled, data):
            usable &= [np.array_equal(spelled[a:b], data[c:d])
                       for a, b, c, d in zip(ends, ends[1:], offsets, offsets[1:])]
    a_ids, b_ids = a_ids[np.repeat(usable, a_counts)], b_ids[np.repeat(usable, b_counts)]
    a_counts, b_counts = np.where(usable, a_counts, 0), np.where(usable, b_counts, 0)

    a_size, b_size = pool.size[a_ids], pieces.size[b_ids]
    a_at, b_at = overlaps(_tokens(a_size, a_counts), _tokens(b_size, b_counts))
    ends = np.cumsum(a_size)[a_at] == np.cumsum(b_size)[b_at]
    a_end, b_end = np.sort(a_at[ends]), np.sort(b_at[ends])  # links never cross, so both sides stay in step
    a_link, b_link = a_ids[a_end], b_ids[b_end]
    bounds = np.searchsorted(a_end, np.append(0, np.cumsum(a_counts)))
    written = _written(a_ids, b_ids, a_end + 1, b_end + 1, max(len(pool.size), len(pieces.size)))
    ends = np.cumsum(a_counts + b_counts).tolist()
    for r, (n_a, n_b, end) in enumerate(zip(a_counts.tolist(), b_counts.tolist(), ends)):
        text = "".join(written[end - n_a - n_b:end].tolist())[:-1]
        yield (n_a, n_b, hashlib.sha256(text.encode()).hexdigest() if n_a else "",
               a_link[bounds[r]:bounds[r + 1]], b_link[bounds[r]:bounds[r + 1]])


def align(spark: SparkSession, docs: DataFrame, byte_vocabulary: str, piece_model: str, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_a, n_b (tokens of each side), n_groups, groups_sha256, and links: the pairs (a, b) of
    ids that end together, in text order.

    Side a is a byte-level BPE of a space and the text, side b a sentencepiece model, which adds that space itself;
    special tokens inside texts are plain text.  A text that is null or empty, or that a tokenizer changes before it cuts
    it, has no tokens: zeros, '' and no links.  Repeated rows are each aligned, a null id stays null, other columns are left out.
    """
    byte_name, piece_name = vocabulary_on_workers(spark, byte_vocabulary), vocabulary_on_workers(spark, piece_model)
    pair = pa.struct([("a", pa.int32()), ("b", pa.int32())])

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for first, last in row_chunks(text_bytes(texts)[1], CHUNK_BYTES):
                n_a, n_b, sha, a, b = zip(*_chunk(texts.slice(first, last - first), byte_name, piece_name))
                sizes = np.array([len(x) for x in a])
                links = pa.StructArray.from_arrays([pa.array(np.concatenate(x), pa.int32()) for x in (a, b)], fields=list(pair))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array(sha), pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), links)],
                    ["id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return (rows.mapInArrow(groups, "id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<struct<a: int, b: int>>")
            .withColumnRenamed("id", id_col))


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often the whole corpus links two ids: a, b, n, and whether no other a is linked with b more often (best)."""
    counts = aligned.select(F.explode("links").alias("l")).groupBy("l.a", "l.b").agg(F.count("*").alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def alignment_report(aligned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per row of align(): n_a, n_b, n_groups, n_links, n_best (links that are the usual one for their b), count_sum
    (corpus-wide counts of its links, added up) and groups_sha256."""
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()))
    counts = stored(link_counts(aligned))
    links = (aligned.select("row", F.explode("links").alias("l")).select("row", "l.a", "l.b")
             .join(small(counts, SENT_PAIRS), ["a", "b"]))
    sums = links.groupBy("row").agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))
    return (aligned.drop("links").join(sums, "row", "left")
            .select(id_col, "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),  # each group ends with one link
                    F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
                    "groups_sha256"))
