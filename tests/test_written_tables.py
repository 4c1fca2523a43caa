"""Tables that jobs write, the event study per market and offset, and blocked signal runs."""

import datetime as dt

import pytest

from furrow.operators import monitor, panel
from furrow.plans.panel import Panel
from furrow.session import materialize


def test_month_partitions_keep_all_rows(spark, tmp_path):
    rows = spark.createDataFrame([("a", dt.date(2024, 1, 31)), ("a", dt.date(2024, 1, 31)), ("b", dt.date(2024, 2, 1)),
                                  ("c", None)], "item string, price_date date")
    back = materialize(spark, rows, "by-month", [str(tmp_path)], month_of="price_date")
    assert back.columns == rows.columns
    assert sorted(map(str, back.collect())) == sorted(map(str, rows.collect()))
    assert any("month_start=2024-02-01" in f for f in back.inputFiles())


def test_empty_table_keeps_its_columns(spark, tmp_path):
    none = spark.createDataFrame([], "item string, price_date date")
    back = materialize(spark, none, "empty", [str(tmp_path)], month_of="price_date")
    assert back.schema == none.schema and back.count() == 0


def test_event_study_compares_each_market_with_itself(spark):
    end = dt.date(2024, 2, 12)
    days = [(end + dt.timedelta(days=i), i == 0, "new year" if i == 0 else None) for i in range(100)]
    calendar = spark.createDataFrame(days, "cal_date date, is_major_holiday boolean, holiday_name string")
    z = [("east", -11, 9.0, True), ("east", -10, 3.0, False), ("east", 0, -1.5, False), ("east", 1, -3.0, True), ("east", 14, 1.0, False), ("east", 15, 9.0, True), ("east", 31, 1.0, False),
         ("east", 90, -2.0, False), ("west", 1, 2.0, False)]
    z = spark.createDataFrame([(m, end + dt.timedelta(days=o), v, out) for m, o, v, out in z],
                              "market string, price_date date, z double, outlier boolean")
    found = {(r.market, r.offset): (r.abs_z, r.base_abs_z, r.ratio, r.outlier)
             for r in panel.holiday_event_study(z, calendar).collect()}
    assert found == {("east", -10): (3.0, 1.5, 2.0, False), ("east", 0): (1.5, 1.5, 1.0, False), ("east", 1): (3.0, 1.5, 2.0, True), ("east", 14): (1.0, 1.5, 1.0 / 1.5, False),
                     ("west", 1): (2.0, None, None, False)}


def test_blocked_signal_run_names_its_checks_and_logs_nothing(spark, sf_small, tmp_path):
    log = tmp_path / "log"
    with pytest.raises(monitor.GateFailed, match="freshness"):
        Panel(spark, sf_small).daily_signal(today="2040-01-01", log_path=str(log))
    assert not log.exists()
