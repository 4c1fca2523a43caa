"""Steps that very large tables pass through: what one task has to hold, and what is written.  All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from furrow.operators import observations
from furrow.operators.observations import OBS_COLUMNS, OBS_SCHEMA
from furrow.plans.panel import Panel
from furrow.sources import sinks


def observed(spark, n):
    """n observations of 40 days, each observation loaded twice with another price."""
    made = {"price_date": "date_add(date'2024-01-01', cast(id div 2 % 40 as int))", "item": "concat('item ', id div 2 % 7)", "market": "concat('market ', id div 2)",
            "unit_base": "'kg'", "kindname_raw": "'made up'", "price": "cast(id as double)", "unit_price": "cast(id as double)", "unit_qty": "1d", "no_trade": "false",
            "loaded_at": "timestamp'2024-03-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, id)"}
    return spark.range(n).selectExpr(*[f"{made.get(c, repr(c))} as {c}" for c in OBS_COLUMNS])


def test_many_observations_are_sorted_in_more_tasks(spark, monkeypatch):
    rows = observed(spark, 2000)
    usual = sorted(map(str, observations.price_obs_dedupe(rows).collect()))
    assert len(usual) == 1000
    monkeypatch.setattr(observations, "ROWS_PER_TASK", 50)
    dealt = observations.by_item_day(rows)
    assert dealt.rdd.getNumPartitions() == 40
    assert dealt.select("price_date", "item", F.spark_partition_id().alias("task")).distinct().count() == dealt.select("price_date", "item").distinct().count()
    assert sorted(map(str, observations.price_obs_dedupe(rows).collect())) == usual


def test_daily_price_writes_no_table_of_observations(spark, sf_small, monkeypatch):
    written = []
    panel = Panel(spark, sf_small)
    monkeypatch.setattr(panel, "written", lambda name, df, *inputs, **options: written.append(name) or (df() if callable(df) else df))
    assert panel.price_daily().count()
    assert written == ["daily-price"]


def test_each_month_is_written_by_few_tasks(spark, tmp_path):
    rows = observed(spark, 2000).repartition(20)
    table = sinks.MonthTable(spark, str(tmp_path / "table"), OBS_SCHEMA)
    assert table.save(rows) == sinks.Written(2000, 0, dt.date(2024, 1, 1), dt.date(2024, 2, 9))
    assert len(table.read().inputFiles()) == 2  # one for each month, not one for each month and task
    assert sorted(map(str, table.read().collect())) == sorted(map(str, rows.collect()))
