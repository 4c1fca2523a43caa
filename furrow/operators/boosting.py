"""Boosted trees for many models at once: one model per group of rows, all groups in the same Spark job.

A backtest needs one model for each fold, often for several variants of the data.  Each is a group here: Spark deals the
groups over the executors, and the task that holds a group grows its trees on binned features and scores the group's other
rows with them.  The rows are item-days, so a group is bounded by the catalog and the calendar, not by the observations
behind them; beyond ``max_rows`` training rows a model learns from a sample of that size.

Trees grow leaf by leaf, the best split first.  A split may send missing values to either side, and splits categories by
their mean gradient.  Gains and leaf values are damped by an L2 penalty.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.config import BoostingConfig
from furrow.functions.keys import small

#: Pseudo-rows that pull the mean gradient of a rare category to zero before categories are ordered.
RARE = 10.0
#: Sums of slopes are counted in this unit, next to the number of rows, which stays below half of it.
PACK = float(1 << 26)
#: Tasks that the groups are dealt over; most models get one of their own.
TASKS = 96


def bins_of(x: np.ndarray, train: np.ndarray, categorical: np.ndarray, bins: int) -> np.ndarray:
    """Each value's bin: 0 for missing ones; categories by their number, others by quantiles of the training rows."""
    out = np.zeros(x.shape, np.int32)
    for i in range(x.shape[1]):
        known = ~np.isnan(x[:, i])
        if categorical[i]:
            out[known, i] = np.clip(x[known, i], 0, None).astype(np.int32) + 1
        elif (known & train).any():
            edges = np.unique(np.quantile(x[known & train, i], np.linspace(0, 1, bins)[1:-1]))
            out[known, i] = np.searchsorted(edges, x[known, i], side="left") + 1
    return out


def _best_splits(sums: np.ndarray, categorical: np.ndarray, least: int, penalty: float) -> list[tuple]:
    """For each leaf its best split: gain, feature, and which bins go left.  sums is leaf x (g, h, n) x feature x bin."""
    known = sums[:, :, :, 1:].copy()
    order = np.argsort(known[:, 0, categorical] / (known[:, 1, categorical] + RARE), axis=2)
    known[:, :, categorical] = np.take_along_axis(known[:, :, categorical], order[:, None], axis=3)
    left = np.cumsum(known, axis=3)
    left = np.stack([left, left + sums[:, :, :, :1]])  # missing values to the right, or to the left
    total = sums[:, :, :1].sum(axis=3, keepdims=True)
    right = total - left
    gain = (left[:, :, 0] ** 2 / (left[:, :, 1] + penalty) + right[:, :, 0] ** 2 / (right[:, :, 1] + penalty)
            - total[:, 0] ** 2 / (total[:, 1] + penalty))
    gain[(left[:, :, 2] < least) | (right[:, :, 2] < least)] = -np.inf
    out = []
    for leaf in range(sums.shape[0]):
        missing, feature, last = np.unravel_index(np.argmax(gain[:, leaf]), gain[:, leaf].shape)
        goes_left = np.zeros(sums.shape[3], bool)
        first = order[leaf, np.count_nonzero(categorical[:feature])] if categorical[feature] else np.arange(sums.shape[3] - 1)
        goes_left[first[:last + 1] + 1] = True
        goes_left[0] = bool(missing)
        out.append((gain[missing, leaf, feature, last], feature, goes_left))
    return out


def boosted_scores(x: np.ndarray, y: np.ndarray, train: np.ndarray, categorical: np.ndarray, classifier: bool,
                   cfg: BoostingConfig) -> np.ndarray:
    """Learn y from the training rows and predict it for all rows: the chance of 1, or the median of y."""
    codes = bins_of(x, train, categorical, cfg.max_bins)
    width = int(codes.max(initial=0)) + 1
    features = x.shape[1]
    flat, columns = codes + np.arange(features) * width, np.ascontiguousarray(codes.T, np.intp)
    own = np.flatnonzero(train)
    if not len(own):
        return np.full(len(x), np.nan)
    mean = np.clip(y[own].mean(), 1e-6, 1 - 1e-6)
    score = np.full(len(x), np.log(mean / (1 - mean)) if classifier else np.median(y[own]))
    random = np.random.default_rng(cfg.seed)

    def sums_of(rows: np.ndarray) -> np.ndarray:
        at = flat.take(rows, axis=0).ravel()
        if classifier:
            g = np.bincount(at, np.repeat(slope[rows], features), features * width)
            h = np.bincount(at, np.repeat(bend[rows], features), features * width)
            return np.stack([g, h, np.bincount(at, minlength=features * width).astype(float)]).reshape(3, features, width)
        # Slopes are -1, 0 or 1, so one exact sum holds both their total and the number of rows.
        both = np.bincount(at, np.repeat(slope[rows] * PACK + 1, features), features * width)
        g = np.rint(both / PACK)
        n = both - g * PACK
        return np.stack([g, n, n]).reshape(3, features, width)

    for _ in range(cfg.max_iter):
        if classifier:
            chance = 1 / (1 + np.exp(-score))
            slope, bend = chance - y, chance * (1 - chance)
        else:
            slope = np.sign(score - y)
        learned = own if cfg.subsampling_rate >= 1 else own[random.random(len(own)) < cfg.subsampling_rate]
        sums = sums_of(learned)
        leaves = [(*_best_splits(sums[None], categorical, cfg.min_instances_per_node, cfg.penalty)[0], sums, learned, np.arange(len(x)))]
        while len(leaves) < cfg.max_leaves:
            best = max(range(len(leaves)), key=lambda i: leaves[i][0])
            gain, feature, goes_left, sums, rows, every = leaves[best]
            if not gain > 1e-12:
                break
            side, side_of_every = goes_left[columns[feature].take(rows)], goes_left[columns[feature].take(every)]
            parts = rows[side], rows[~side]
            fewer = int(len(parts[1]) < len(parts[0]))
            own_sums = sums_of(parts[fewer])  # the larger side is what remains
            both = [own_sums, sums - own_sums] if fewer == 0 else [sums - own_sums, own_sums]
            splits = _best_splits(np.stack(both), categorical, cfg.min_instances_per_node, cfg.penalty)
            leaves[best:best + 1] = [(*split, s, part, e) for split, s, part, e in
                                     zip(splits, both, parts, (every[side_of_every], every[~side_of_every]))]
        for *_, sums, rows, every in leaves:
            if classifier:
                step = -sums[0, 0].sum() / (sums[1, 0].sum() + cfg.penalty)
            else:
                step = np.median((y - score)[rows]) if len(rows) else 0.0
            score[every] += cfg.step_size * step
    return 1 / (1 + np.exp(-score)) if classifier else score


def fit_and_score(rows: DataFrame, model: Sequence[str], features: Sequence[str], categorical: Sequence[str], label: str,
                  is_train: Column, classifier: bool, cfg: BoostingConfig, name: str = "prediction") -> DataFrame:
    """The rows that aren't for training, with the prediction of their group's model added.

    The columns ``model`` name the group.  Training rows need a label; features may be missing.  A group without
    training rows predicts NULL, one without others gives no rows.
    """
    keep = [c for c in rows.columns if c not in features or c in model]
    tagged = rows.withColumn("_train", is_train)
    sizes = tagged.where("_train").groupBy(*model).agg(F.count("*").alias("_rows"))
    share = F.pmod(F.xxhash64(*keep), F.lit(1 << 30)) / (1 << 30)
    tagged = (tagged.join(small(sizes), list(model), "left")
              .where(~F.col("_train") | (share * F.col("_rows") < cfg.max_rows)))
    kinds = np.array([c in categorical for c in features])

    def learn(key: tuple, x: np.ndarray, y: np.ndarray, train: np.ndarray) -> np.ndarray:
        return boosted_scores(x, y, train, kinds, classifier, cfg)

    return score_groups(tagged, keep, model, features, label, learn, name)


def score_groups(rows: DataFrame, keep: Sequence[str], model: Sequence[str], features: Sequence[str], label: str,
                 learn: Callable[[tuple, np.ndarray, np.ndarray, np.ndarray], np.ndarray], name: str) -> DataFrame:
    """The columns ``keep`` of the rows that aren't for training (``_train`` is false), with ``learn``'s scores as ``name``.

    ``learn`` gets the key, features, labels and training flags of one group of the columns ``model`` at a time.
    """
    width = len(features)
    tagged = rows.select("_train", F.col(label).cast("double").alias("_label"), *keep,
                         F.array(*[F.col(c).cast("double") for c in features]).alias("_x"))

    def grow(key: tuple, group: pa.Table) -> pa.Table:
        x = group["_x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        train = group["_train"].to_numpy()
        order = np.lexsort((*x.T, group["_label"].to_numpy()))  # the same sums on every run
        score = np.empty(len(x))
        score[order] = learn(key, x[order], group["_label"].to_numpy()[order], train[order])
        out = group.select(keep).append_column(name, pa.array(score, from_pandas=True))
        return out.filter(pa.array(~train))

    schema = tagged.select(*keep).withColumn(name, F.lit(0.0).cast("double")).schema
    schema[name].nullable = True
    # A fixed number of partitions, or small groups would be put together and wait for each other in one task.
    return tagged.repartition(TASKS, *model).groupBy(*model).applyInArrow(grow, schema)
