"""Quality score of a text, learned from labelled ones.

A logistic regression on hashed single tokens and pairs.  Tokens are runs of letters, of digits or of signs, so
that signs glued to words count by themselves.  The weights are learned one text at a time by following the regularised
leader: every weight keeps the sum of its gradients and of their squares, is pulled to zero while those sums stay small,
and moves in ever smaller steps.  A score is the sparse dot product of a text's n-grams and the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.keys import small
from furrow.llm.words import LOWER, SEPARATOR, ngram_hashes, ngram_starts, row_chunks, span_hashes, text_bytes
from furrow.session import stored

#: Bins that n-grams are hashed into, and the longest n-gram.
BINS, LONGEST = 1 << 18, 2
#: The bin of repetitions.
REPETITION = BINS - 1
#: Labelled texts that are learned from, at most about.
SAMPLE = 10_000
PASSES = 5
#: Values of a text's n-grams, added up.
SCALE = 20.0
#: Step size, its damping, and the pulls to zero (absolute and squared).
STEP, DAMPING, PULL, PULL_SQUARED = 1.0, 1.0, 0.02, 0.1
_SPACE, _SIGN, _DIGIT, _LETTER = range(4)
_KIND = np.full(256, _LETTER, np.uint8)
_KIND[:128] = _SIGN
_KIND[0x30:0x3A] = _DIGIT
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
_KIND[SEPARATOR] = _SPACE


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bin of every n-gram, row by row, and where each row's bins end.

    A token that repeats the one before it also counts as a repetition, whichever token it is.
    """
    data = LOWER[data]
    kind = _KIND[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    start = np.flatnonzero(edge)
    start, end = start[:-1], start[1:]
    inside = kind[start] != _SPACE
    start, end = start[inside], end[inside]
    bounds = np.searchsorted(start, offsets)
    hashes = span_hashes(data, start, end)
    bins = np.full((len(start), LONGEST), -1, np.int32)
    for n in range(1, LONGEST + 1):
        at = ngram_starts(bounds, n)
        bins[at, n - 1] = (ngram_hashes(hashes, n)[at] % np.uint64(BINS - 1)).astype(np.int32)
    bins[:-1, 1][(hashes[1:] == hashes[:-1]) & (bins[:-1, 1] >= 0)] = REPETITION
    found = bins.ravel()
    return found[found >= 0], np.cumsum(np.add.reduceat(np.append((bins >= 0).sum(axis=1), 0), bounds[:-1]) * (np.diff(bounds) > 0))


def learn(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and offset from each text's distinct bins with their counts, and its label, 0 or 1.

    An n-gram's value is its share of the text's n-grams, so a long text moves the weights no more than a short one.
    """
    slope, square = np.zeros(BINS + 1), np.zeros(BINS + 1)
    order = np.random.default_rng(7)

    def weight(at: np.ndarray) -> np.ndarray:
        pulled = np.sign(slope[at]) * np.maximum(np.abs(slope[at]) - PULL, 0)
        return -pulled / ((DAMPING + np.sqrt(square[at])) / STEP + PULL_SQUARED)

    for _ in range(PASSES):
        for i in order.permutation(len(texts)):
            at, count = texts[i]
            at, value = np.append(at, BINS), np.append(count * (SCALE / max(count.sum(), 1)), 1)  # the last one is the offset
            now = weight(at)
            gradient = (1 / (1 + np.exp(-np.clip(now @ value, -30, 30))) - labels[i]) * value
            slope[at] += gradient - (np.sqrt(square[at] + gradient ** 2) - np.sqrt(square[at])) / STEP * now
            square[at] += gradient ** 2
    weights = weight(np.arange(BINS + 1))
    return weights[:-1].astype(np.float32), float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> tuple[np.ndarray, float]:
    """Learn from the documents with a text and a label of 0 or 1, from about sample texts at most.

    The sample is taken by a hash of the text, so it is the same on every run; copies with the same label count once.
    Without labelled documents every text scores one half; with one label only, all scores lean to it.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).where("label in (0, 1)")
    known = stored(rows.where("text is not null").select("id", F.xxhash64("text").alias("key")).join(marks, "id")
                   .groupBy("key", "label").agg(F.min("id").alias("id")))
    share = min(1.0, sample / max(known.count(), 1))
    chosen = known.where(F.pmod("key", F.lit(1 << 30)) < (1 << 30) * share)
    taken = rows.join(small(chosen), "id").where(F.xxhash64("text") == F.col("key")).dropDuplicates(["key", "label"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in row_chunks(offsets):
                bins, ends = features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                own = [np.unique(part, return_counts=True) for part in np.split(bins, ends[:-1])]
                sizes = pa.array(np.append(0, np.cumsum([len(x) for x, _ in own])), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(a, b - a), batch.column("label").slice(a, b - a),
                     *(pa.ListArray.from_arrays(sizes, pa.array(np.concatenate(x), pa.int32())) for x in zip(*own))],
                    ["key", "label", "bins", "counts"])

    def lists(column: pa.ChunkedArray) -> list[np.ndarray]:
        rows = column.combine_chunks()
        return np.split(rows.flatten().to_numpy(), (rows.offsets.to_numpy() - rows.offsets[0].as_py())[1:-1])

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("key", "ascending"), ("label", "ascending")])
        weights, offset = learn(list(zip(lists(rows["bins"]), lists(rows["counts"]))), rows["label"].to_numpy())
        return pa.table({"weights": [weights], "offset": [offset]})

    found = (taken.mapInArrow(describe, "key long, label double, bins array<int>, counts array<int>").groupBy()
             .applyInArrow(fit, "weights array<float>, offset double").collect())
    return (np.array(found[0].weights, np.float32), found[0].offset) if found else (np.zeros(BINS, np.float32), 0.0)


def score(docs: DataFrame, model: tuple[np.ndarray, float], text_col: str = "text") -> DataFrame:
    """The rows of docs with score (0 to 1, the chance of label 1) and predicted (1 from one half on) added.

    Every token of the text counts.  A null, empty or blank text has no n-grams and gets the score of the offset alone.
    Columns of the added names are replaced; repeated rows are each scored.
    """
    weights, offset = model
    schema = docs.drop("score", "predicted").withColumn("score", F.lit(0.0)).schema

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(text_col))
            out = np.zeros(batch.num_rows)
            for a, b in row_chunks(offsets):
                bins, ends = features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                sums = np.concatenate([[0], np.cumsum(weights[bins], dtype=np.float64)])[np.append(0, ends)]
                mean = np.diff(sums) / np.maximum(np.diff(ends, prepend=0), 1)
                out[a:b] = 1 / (1 + np.exp(-np.clip(SCALE * mean + offset, -30, 30)))
            kept = [batch.column(n) for n in batch.schema.names if n not in ("score", "predicted")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(out)], schema.names)

    return docs.drop("score", "predicted").mapInArrow(rate, schema).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
