"""Data-quality monitors over the mart: freshness, coverage, stale prices, missing items, column profile."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.operators.mart import MART_COLUMNS
from furrow.functions.keys import small
from furrow.functions.windows import price6

from furrow.operators.cohorts import ITEM_COHORTS_SQL
from furrow.operators.mart import DAILY_MART_SQL, DAILY_PRICE_SQL

# Reference SQL (DuckDB dialect): active items with no mart row on the latest mart date.
MISSING_ITEMS_SQL = f"""
WITH m AS ({DAILY_PRICE_SQL}),
coh AS ({ITEM_COHORTS_SQL}),
last AS (SELECT max(price_date) AS d FROM m)
SELECT DISTINCT c.item FROM coh c
WHERE c.cohort = 'active'
  AND NOT EXISTS (SELECT 1 FROM m, last WHERE m.item = c.item AND m.price_date = last.d)
"""

# Reference SQL (DuckDB dialect): the quality gate as of the run date.
DATA_QUALITY_GATE_SQL = f"""
WITH m AS ({DAILY_PRICE_SQL}),
act AS (SELECT DISTINCT item FROM ({ITEM_COHORTS_SQL}) c WHERE cohort = 'active'),
gap AS (SELECT date_diff('day', max(price_date), current_date) AS g FROM m),
per_date AS (SELECT price_date, count(DISTINCT item) AS n FROM m WHERE item IN (SELECT item FROM act)
             GROUP BY price_date),
lastn AS (SELECT *, row_number() OVER (ORDER BY price_date DESC) AS r FROM per_date),
cov AS (SELECT max(CASE WHEN r = 1 THEN n END) AS last_n, quantile_cont(CASE WHEN r > 1 THEN n END, 0.5) AS med
        FROM lastn WHERE r <= 10),
ranked AS (SELECT item, price_kg_avg, row_number() OVER (PARTITION BY item ORDER BY price_date DESC) AS r
           FROM m WHERE item IN (SELECT item FROM act)),
per AS (SELECT item, count(*) AS n, count(price_kg_avg) AS nn, min(price_kg_avg) AS lo, max(price_kg_avg) AS hi
        FROM ranked WHERE r <= 11 GROUP BY item),
stale AS (SELECT item FROM per WHERE n >= 11 AND nn = n AND lo = hi),
checks AS (
  SELECT 'freshness' AS check_name, g <= 4 AS passed, CAST(g AS DOUBLE) AS value,
         'days since last price: ' || CAST(g AS VARCHAR) AS detail FROM gap
  UNION ALL
  SELECT 'coverage', coalesce(last_n >= med, last_n IS NOT NULL), CAST(last_n AS DOUBLE),
         'median of earlier dates: ' || coalesce(CAST(med AS VARCHAR), 'none') FROM cov
  UNION ALL
  SELECT 'stale', count(*) = 0, CAST(count(*) AS DOUBLE),
         CASE WHEN count(*) > 0 THEN array_to_string(list_sort(list(item)), ', ') END FROM stale)
SELECT * FROM checks
UNION ALL
SELECT 'all', bool_and(passed), CAST(NULL AS DOUBLE), CAST(NULL AS VARCHAR) FROM checks
"""

_PROFILED = [c for c in MART_COLUMNS if c not in ("item", "price_date")]

# Reference SQL (DuckDB dialect): rows, days, span and null share per item and mart column.
COVERAGE_PROFILE_SQL = f"""
WITH m AS ({DAILY_MART_SQL}),
a AS (SELECT item, count(*) AS n, count(DISTINCT price_date) AS days, min(price_date) AS first_date,
             max(price_date) AS last_date,
             [{", ".join(f"{{'c': '{c}', 'v': 100.0 * avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END)}}"
                         for c in _PROFILED)}] AS cells
      FROM m GROUP BY item),
long AS (SELECT item, n, days, first_date, last_date, unnest(cells) AS cell FROM a)
SELECT item, cell.c AS column_name, n::BIGINT AS rows, days::BIGINT AS distinct_days, first_date, last_date,
       cell.v AS null_pct
FROM long
"""

GATE_COLUMNS = "check_name string, passed boolean, value double, detail string"


class GateFailed(RuntimeError):
    """Raised when the quality gate blocks publishing."""


def _today(today) -> F.Column:
    if today is None:
        return F.current_date()
    if isinstance(today, (dt.date, str)):
        return F.lit(str(today)).cast("date")
    return today


def freshness(mart: DataFrame, today=None, max_age_days: int = 4) -> DataFrame:
    gap = F.date_diff(_today(today), F.max("price_date"))
    return mart.agg(gap.alias("_gap")).select(
        F.lit("freshness").alias("check_name"), (F.col("_gap") <= max_age_days).alias("passed"),
        F.col("_gap").cast("double").alias("value"),
        F.concat(F.lit("days since last price: "), F.col("_gap").cast("string")).alias("detail"))


def coverage(mart: DataFrame, items: DataFrame, lookback: int = 10) -> DataFrame:
    """Distinct items on each of the last ``lookback`` dates; the last must reach the median of the rest."""
    per_date = mart.join(small(items), "item", "left_semi").groupBy("price_date") \
        .agg(F.count_distinct("item").alias("n"))
    last = per_date.withColumn("_r", F.row_number().over(Window.orderBy(F.col("price_date").desc()))) \
        .filter(F.col("_r") <= lookback)
    summary = last.agg(
        F.max(F.when(F.col("_r") == 1, F.col("n"))).alias("_last"),
        F.percentile(F.when(F.col("_r") > 1, F.col("n")), F.lit(0.5)).alias("_med"),
    )
    return summary.select(
        F.lit("coverage").alias("check_name"),
        F.coalesce(F.col("_last") >= F.col("_med"), F.col("_last").isNotNull()).alias("passed"),
        F.col("_last").cast("double").alias("value"),
        F.concat(F.lit("median of earlier dates: "), F.coalesce(F.col("_med").cast("string"), F.lit("none")))
        .alias("detail"))


def stale_items(mart: DataFrame, items: DataFrame, run: int = 11) -> DataFrame:
    """Items whose last ``run`` prices are all equal (shorter series pass)."""
    w = Window.partitionBy("item").orderBy(F.col("price_date").desc())
    last = mart.join(small(items), "item", "left_semi") \
        .withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= run)
    per = last.groupBy("item").agg(F.count(F.lit(1)).alias("n"), F.min(price6("price_kg_avg")).alias("lo"),
                                   F.max(price6("price_kg_avg")).alias("hi"), F.count("price_kg_avg").alias("nn"))
    return per.filter((F.col("n") >= run) & (F.col("nn") == F.col("n")) & (F.col("lo") == F.col("hi"))) \
        .select("item")


def stale_check(mart: DataFrame, items: DataFrame, run: int = 11) -> DataFrame:
    stale = stale_items(mart, items, run)
    return stale.agg(
        F.count(F.lit(1)).alias("_n"), F.array_join(F.array_sort(F.collect_list("item")), ", ").alias("_names")
    ).select(F.lit("stale").alias("check_name"), (F.col("_n") == 0).alias("passed"),
             F.col("_n").cast("double").alias("value"),
             F.when(F.col("_n") > 0, F.col("_names")).alias("detail"))


def data_quality_gate(mart: DataFrame, active_items: DataFrame, today=None) -> DataFrame:
    """Freshness, coverage and stale-price checks plus an overall verdict row 'all'."""
    checks = freshness(mart, today).unionByName(coverage(mart, active_items)) \
        .unionByName(stale_check(mart, active_items))
    verdict = checks.agg(F.bool_and("passed").alias("passed")).select(
        F.lit("all").alias("check_name"), "passed", F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("string").alias("detail"))
    return checks.unionByName(verdict)


def require_pass(gate: DataFrame) -> None:
    """Stop the caller when any check failed."""
    failed = [r["check_name"] for r in gate.filter(~F.col("passed")).select("check_name").collect()]
    if failed:
        raise GateFailed("quality gate failed: " + ", ".join(sorted(failed)))


def latest_date(mart: DataFrame) -> DataFrame:
    return mart.agg(F.max("price_date").alias("as_of"))


def missing_items(mart: DataFrame, active_items: DataFrame, as_of=None) -> DataFrame:
    """Active items with no mart row dated ``as_of`` (default: the latest mart date)."""
    day = latest_date(mart) if as_of is None else mart.sparkSession.createDataFrame(
        [(str(as_of),)], "as_of string").select(F.col("as_of").cast("date"))
    on_day = mart.join(F.broadcast(day), mart["price_date"] == day["as_of"]).select("item")
    return active_items.select("item").distinct().join(on_day, "item", "left_anti")


def coverage_profile(mart: DataFrame) -> DataFrame:
    """Per item and mart column: rows, distinct days, date span and null share.

    One aggregation per item computes every column's null share; ``stack`` then turns the wide
    row into one row per column.
    """
    cols = [c for c in MART_COLUMNS if c not in ("item", "price_date") and c in mart.columns]
    agg = mart.groupBy("item").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("price_date").alias("distinct_days"),
        F.min("price_date").alias("first_date"), F.max("price_date").alias("last_date"),
        *[(100.0 * F.avg(F.col(c).isNull().cast("double"))).alias(f"_n_{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', _n_{i}" for i, c in enumerate(cols))
    long = agg.selectExpr("item", "rows", "distinct_days", "first_date", "last_date",
                          f"stack({len(cols)}, {pairs}) as (column_name, null_pct)")
    return long.select("item", "column_name", F.col("rows").cast("bigint"),
                       F.col("distinct_days").cast("bigint"), "first_date", "last_date", "null_pct")


def rows_per_weekday(mart: DataFrame) -> DataFrame:
    """Mart rows per item and weekday (Sunday 1 .. Saturday 7)."""
    return mart.groupBy("item", "dayofweek").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))

