"""Probability bins at their edges."""

from furrow.operators.metrics import reliability_bins


def test_edges_open_their_own_bin(spark):
    rows = [("a", k / 10, True, 100.0, 110.0) for k in range(10)]
    scored = spark.createDataFrame(rows, "item string, p double, up boolean, price double, future double")
    found = reliability_bins(scored, min_rows=1).collect()
    assert sorted((r.bin, r.mean_p) for r in found) == [(k, k / 10) for k in range(10)]
