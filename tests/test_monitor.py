"""Quality gate checks: coverage against the median of earlier dates and stale prices."""

import datetime as dt

from furrow.operators import monitor


def _mart(spark, rows):
    return spark.createDataFrame(rows, "item string, price_date date, price_kg_avg double")


def test_coverage_fails_when_last_date_drops(spark):
    rows = []
    d0 = dt.date(2024, 1, 1)
    for day in range(9):
        rows += [(f"i{k}", d0 + dt.timedelta(days=day), 1.0 + k) for k in range(16)]
    rows += [(f"i{k}", d0 + dt.timedelta(days=9), 1.0 + k) for k in range(11)]
    mart = _mart(spark, rows)
    items = spark.createDataFrame([(f"i{k}",) for k in range(16)], "item string")
    r = monitor.coverage(mart, items).first()
    assert r.passed is False and r.value == 11.0


def test_single_date_passes_coverage(spark):
    mart = _mart(spark, [("a", dt.date(2024, 1, 1), 1.0)])
    items = spark.createDataFrame([("a",)], "item string")
    assert monitor.coverage(mart, items).first().passed is True


def test_stale_needs_eleven_equal_prices(spark):
    d0 = dt.date(2024, 1, 1)
    rows = [("stale", d0 + dt.timedelta(days=i), 5.0) for i in range(11)]
    rows += [("short", d0 + dt.timedelta(days=i), 5.0) for i in range(10)]
    rows += [("moving", d0 + dt.timedelta(days=i), 5.0 + (i == 10)) for i in range(11)]
    mart = _mart(spark, rows)
    items = spark.createDataFrame([("stale",), ("short",), ("moving",)], "item string")
    assert [r.item for r in monitor.stale_items(mart, items).collect()] == ["stale"]
    gate = {r.check_name: r for r in monitor.stale_check(mart, items).collect()}
    assert gate["stale"].passed is False and gate["stale"].detail == "stale"


def test_freshness_gap(spark):
    mart = _mart(spark, [("a", dt.date(2024, 1, 1), 1.0)])
    assert monitor.freshness(mart, "2024-01-05").first().passed is True
    assert monitor.freshness(mart, "2024-01-06").first().passed is False
