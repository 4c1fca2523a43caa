"""Boosted trees grown group by group, on signals planted for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from furrow.config import BoostingConfig
from furrow.operators import boosting

CFG = BoostingConfig(max_iter=60, step_size=0.1)


def test_first_split_is_the_best_of_all():
    rng = np.random.default_rng(1)
    x, y = rng.integers(0, 6, (300, 3)).astype(float), rng.random(300)
    x[rng.random(x.shape) < 0.1] = np.nan
    codes = boosting.bins_of(x, np.ones(300, bool), np.array([True, False, False]), 64)
    sums = np.zeros((1, 3, 3, codes.max() + 1))
    for row, value in zip(codes, y):
        for f, b in enumerate(row):
            sums[0, :, f, b] += value - 0.5, 1, 1
    gain, feature, left = boosting._best_splits(sums, np.array([True, False, False]), 20, 1.0)[0]

    def gain_of(side):
        g, total = (y - 0.5)[side].sum(), (y - 0.5).sum()
        n = side.sum()
        return g ** 2 / (n + 1) + (total - g) ** 2 / (301 - n) - total ** 2 / 301 if 20 <= n <= 280 else -1

    every = [gain_of((codes[:, f] <= b) & (codes[:, f] > 0) | (codes[:, f] == 0) & missing)
             for f in (1, 2) for b in range(codes.max()) for missing in (True, False)]
    subsets = [gain_of(np.isin(codes[:, 0], [b for b in range(7) if bits >> b & 1])) for bits in range(128)]
    assert np.isclose(gain, gain_of(left[codes[:, feature]])) and gain >= max(every) - 1e-9 and gain >= 0.95 * max(subsets)


def test_each_group_learns_its_own_signal(spark):
    rng = random.Random(4)
    rows = []
    for i in range(3000):
        a, kind = rng.gauss(0, 1), rng.randrange(5)
        seen = None if rng.random() < 0.2 else a
        up = (seen is None) != (a > 0 if i % 2 else kind in (1, 3))
        rows.append((i, f"g{i % 2}", seen, kind, float(up), i < 2400))
    data = spark.createDataFrame(rows + [(9000, "empty", 1.0, 1, 1.0, False)], "id long, grp string, a double, kind int, label double, train boolean")
    found = boosting.fit_and_score(data, ["grp"], ["a", "kind"], ["kind"], "label", F.col("train"), True, CFG)
    scores = {r["id"]: r.prediction for r in found.collect()}
    assert sorted(scores) == [*range(2400, 3000), 9000] and scores[9000] is None
    right = [(scores[i] > 0.5) == (label == 1) for i, _, a, _, label, train in rows if not train and (i % 2 == 0 or a is not None)]
    assert sum(right) > 0.95 * len(right)
    assert scores == {r["id"]: r.prediction for r in boosting.fit_and_score(
        data.repartition(7), ["grp"], ["a", "kind"], ["kind"], "label", F.col("train"), True, CFG).collect()}
