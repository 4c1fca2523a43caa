"""Random forests for many models at once: the trees of each fold are dealt over several tasks, all in one Spark job.

Trees don't depend on each other, so each task grows its part of a fold's forest and scores the fold's other rows with
it; the forest's answer is the mean over its trees.  The rows are item-days, bounded by the catalog and the calendar.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.boosting import bins_of, score_groups

#: Tasks that share the trees of one fold.
PARTS = 4


def forest_scores(x: np.ndarray, y: np.ndarray, train: np.ndarray, categorical: np.ndarray, trees: int, seed: Sequence[int],
                  depth: int = 8, least: int = 21, bins: int = 64) -> np.ndarray:
    """The chance of label 1 for the rows that aren't for training: the mean share of 1 in their leaves.

    Each tree learns from a bootstrap sample and tries a random choice of features at each node, as many as the square
    root of their number.  Missing numbers count as the median of the training rows.
    """
    x = x.copy()
    for i in np.flatnonzero(~categorical):
        missing = np.isnan(x[:, i])
        known = x[train & ~missing, i]
        x[missing, i] = np.median(known) if len(known) else 0.0
    codes, own, others = bins_of(x, train, categorical, bins).astype(np.int16), np.flatnonzero(train), np.flatnonzero(~train)
    score = np.full(len(x), np.nan)
    if not len(own) or not len(others):
        return score
    width, features = int(codes.max()) + 1, x.shape[1]
    tried, label, total = math.ceil(math.sqrt(features)), y.astype(int), np.zeros(len(others))
    random = np.random.default_rng(seed)
    for _ in range(trees):
        times = np.bincount(random.integers(0, len(own), len(own)), minlength=len(own))
        rows, weight = own[times > 0], times[times > 0].astype(float)
        weights, ones = np.repeat(weight, tried), label[rows]
        # Copies that lie together in memory, flat, with the place where each row begins.
        learned, begin = codes[rows].ravel(), np.arange(len(rows)) * features
        node, at = np.zeros(len(rows), int), np.zeros(len(others), int)
        for level in range(depth):
            nodes = np.arange(1 << level)
            choice = random.random((len(nodes), features)).argpartition(tried - 1, axis=1)[:, :tried]
            place = np.arange(len(nodes) * tried).reshape(len(nodes), tried) * width
            cell = learned.take(begin[:, None] + choice.take(node, axis=0)) + place.take(node, axis=0)
            cell += (ones * (place.size * width))[:, None]
            sums = np.bincount(cell.ravel(), weights, 2 * place.size * width).reshape(2, len(nodes), tried, width)
            # Categories are ordered by their share of 1, other bins by value.
            share = sums[1] / np.maximum(sums[0] + sums[1], 1)
            order = np.argsort(np.where(categorical[choice][..., None], share, np.arange(width)), axis=2, kind="stable")
            left = np.cumsum(np.take_along_axis(sums, order[None], axis=3), axis=3)
            right = left[..., -1:] - left
            n_left, n_right = left[0] + left[1], right[0] + right[1]
            purity = ((left[0] ** 2 + left[1] ** 2) / np.maximum(n_left, 1)
                      + (right[0] ** 2 + right[1] ** 2) / np.maximum(n_right, 1))
            whole = purity[:, 0, -1].copy()
            purity[(n_left < least) | (n_right < least)] = -np.inf
            purity = purity.reshape(len(nodes), -1)
            slot, last = np.divmod(purity.argmax(axis=1), width)
            goes_right = np.zeros((len(nodes), width), bool)  # a node without a useful split sends all rows left
            np.put_along_axis(goes_right, order[nodes, slot], np.arange(width) > last[:, None], axis=1)
            goes_right &= (purity.max(axis=1) > whole + 1e-9)[:, None]
            feature = choice[nodes, slot]
            node = node * 2 + goes_right[node, learned.take(begin + feature[node])]
            at = at * 2 + goes_right[at, codes[others, feature[at]]]
        count = np.bincount(node, weight, 1 << depth)
        total += (np.bincount(node, weight * ones, 1 << depth) / np.maximum(count, 1))[at]
    score[others] = total / trees
    return score


def forest(train: DataFrame, others: DataFrame, features: Sequence[str], categorical: Sequence[str], trees: int = 400,
           seed: int = 0) -> DataFrame:
    """``others`` with ``prediction`` added, by one forest per fold, fit on that fold's rows of ``train``."""
    parts = F.explode(F.array(*[F.lit(i) for i in range(PARTS)])).alias("_part")
    rows = train.withColumn("_train", F.lit(True)).unionByName(others.withColumn("_train", F.lit(False))).select("*", parts)
    kept = [c for c in others.columns if c not in features]
    kinds = np.array([c in categorical for c in features])

    def learn(key: tuple, x: np.ndarray, y: np.ndarray, is_train: np.ndarray) -> np.ndarray:
        return forest_scores(x, y, is_train, kinds, trees // PARTS, (seed, key[1].as_py()))

    return score_groups(rows, [*kept, "_part"], ["fold", "_part"], features, "label", learn, "prediction") \
        .groupBy(*kept).agg(F.avg("prediction").alias("prediction"))
