"""Scorecard semantics on hand-made predictions."""

import datetime as dt

import pytest

from furrow.operators import metrics


def _scored(spark, rows):
    d0 = dt.date(2024, 1, 1)
    data = [("a", d0 + dt.timedelta(days=i), float(pr), float(fu), float(p), fu > pr)
            for i, (pr, fu, p) in enumerate(rows)]
    return spark.createDataFrame(data, "item string, price_date date, price double, future double, p double, up boolean")


def test_scorecard_example(spark):
    df = _scored(spark, [(100, 120, 0.9), (100, 90, 0.1), (100, 110, 0.45), (100, 100, 0.55)])
    r = metrics.scorecard(df, 0.20).first()
    assert r.n == 4
    assert r.accuracy == pytest.approx(50.0)
    assert r.confident_accuracy == pytest.approx(100.0)
    assert r.coverage == pytest.approx(50.0)
    assert r.gain_pct == pytest.approx(5.0)
    assert r.breakeven_pct == pytest.approx(20.0)
    assert r.brier == pytest.approx(0.15625)


def test_undefined_metrics_are_null(spark):
    df = _scored(spark, [(100, 110, 0.6), (100, 90, 0.45)])
    r = metrics.scorecard(df, 0.20).first()
    assert r.confident_accuracy is None
    assert r.breakeven_pct is None


def test_threshold_is_inclusive_in_doubles(spark):
    # abs(0.3 - 0.5) >= 0.2 holds in doubles while abs(0.7 - 0.5) >= 0.2 does not.
    df = _scored(spark, [(100, 110, 0.7), (100, 90, 0.3)])
    d = metrics.derive(df, 0.2).orderBy("price_date").collect()
    assert [r.confident for r in d] == [False, True]


def test_score_at_coverage_rejects_bad_share(spark):
    df = _scored(spark, [(100, 110, 0.7)])
    with pytest.raises(ValueError):
        metrics.score_at_coverage(df, 0.0)
    with pytest.raises(ValueError):
        metrics.score_at_coverage(df, 1.5)
