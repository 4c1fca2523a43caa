"""Random forests and logistic regressions of a backtest, on signals planted for the test."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.config import PanelConfig
from furrow.operators import backtest, forest


def test_forest_finds_a_signal_in_numbers_and_categories():
    rng = np.random.default_rng(3)
    x = np.stack([rng.normal(size=4000), rng.integers(0, 6, 4000), rng.normal(size=4000)], axis=1)
    y = ((x[:, 0] > 0) ^ np.isin(x[:, 1], (1, 4))).astype(float)
    x[rng.random(4000) < 0.05, 2] = np.nan
    train, kinds = np.arange(4000) < 3000, np.array([False, True, False])
    found = forest.forest_scores(x, y, train, kinds, 30, (0, 1))
    assert np.isnan(found[train]).all() and found[~train].min() >= 0 and found[~train].max() <= 1
    assert ((found > 0.5) == y)[~train].mean() > 0.95
    assert np.array_equal(found, forest.forest_scores(x, y, train, kinds, 30, (0, 1)), equal_nan=True)


def _jobs(spark) -> int:
    """The number of the newest Spark job."""
    context = spark.sparkContext
    context.setJobGroup("count", "count")
    try:
        context.parallelize([1], 1).count()
        return max(context.statusTracker().getJobIdsForGroup("count"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("learner", ["forest", "logistic"])
def test_a_backtest_needs_few_jobs(spark, learner):
    days = [(i, k, dt.date(2022, 6, 1) + dt.timedelta(days=i)) for i in range(400) for k in range(2)]
    rows = [(f"i{k}", day, 100.0, 101.0, float((i * 7 + k * 3) % 13 - 6), day.month, k) for i, k, day in days]
    features = spark.createDataFrame(rows, "item string, price_date date, price_kg_avg double, future_price double, ret1 double, month int, item_code int") \
        .withColumns({"y": F.col("ret1") / 100, "up": F.col("ret1") > 0})
    config = PanelConfig(folds=(("2023-01-01", "2023-03-31"), ("2023-04-01", "2023-06-30")), features=("ret1", "month", "item_code"))
    active = spark.createDataFrame([("i0",), ("i1",)], "item string")
    before = _jobs(spark)
    found = backtest.alternative_learner(features, active, 2, learner, config).collect()
    jobs = _jobs(spark) - before
    assert len(found) == len({(r.fold, r.item, r.price_date) for r in found}) == 2 * 181
    assert sum((r.prob_up > 0.5) == r.up for r in found) > 0.9 * len(found) and {r.learner for r in found} == {learner}
    if learner == "forest":  # the trees of all folds grow in one job, next to the small ones that prepare it
        assert jobs < 30
