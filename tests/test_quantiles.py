"""Quantiles by ranges equal the ones that hold the whole column."""

import random

import pytest
from pyspark.sql import functions as F

from furrow.functions.quantiles import quantiles

SHARES = (0.0, 0.0005, 0.1, 0.32, 0.5, 0.68, 0.9, 0.9995, 1.0)


def _rows(spark, n):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", None]), rng.choice([0.25, rng.gauss(0, 1), rng.gauss(0, 1), None])) for _ in range(n)]
    return spark.createDataFrame(rows + [("empty", None), ("one", 3.5)], "grp string, v double").repartition(5)


@pytest.mark.parametrize("n", [7, 400, 30_000])
def test_equal_to_percentile(spark, n):
    df = _rows(spark, n)
    wanted = {f"q{i}": (F.col("v"), s) for i, s in enumerate(SHARES)}
    whole = [F.percentile("v", F.lit(s)).alias(f"q{i}") for i, s in enumerate(SHARES)]
    assert quantiles(df, wanted).collect() == df.agg(*whole).collect()
    found = {r.grp: r for r in quantiles(df, wanted, ("grp",)).collect()}
    assert found == {r.grp: r for r in df.groupBy("grp").agg(*whole).collect()}
    assert found["empty"].q4 is None and found["one"].q4 == 3.5


def test_empty_table(spark):
    df = spark.createDataFrame([], "grp string, v double")
    assert quantiles(df, {"q": (F.col("v"), 0.5)}).collect() == [(None,)]
    assert quantiles(df, {"q": (F.col("v"), 0.5)}, ("grp",)).count() == 0
