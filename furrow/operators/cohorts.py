"""Item cohorts from the share of unchanged daily prices and shelf life."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.config import PANEL
from furrow.functions import windows as W

from furrow.operators.mart import DAILY_MART_SQL
from furrow.functions.keys import small

COHORTS = ("all", "stagnant", "active", "storable", "focus")

# Reference SQL (DuckDB dialect): cohort membership from the share of unchanged daily prices.
ITEM_COHORTS_SQL = f"""
WITH m AS ({DAILY_MART_SQL}),
steps AS (SELECT item, round_even(price_kg_avg, 6) AS p,
                 lag(round_even(price_kg_avg, 6)) OVER (PARTITION BY item ORDER BY price_date) AS prev
          FROM m),
s AS (SELECT item, 100.0 * sum(CASE WHEN p = prev THEN 1 ELSE 0 END) / count(*) AS stagnation_pct
      FROM steps GROUP BY item),
a AS (SELECT s.item, s.stagnation_pct, c.shelf_life_days, c.is_focus
      FROM s LEFT JOIN crop_dim c ON c.item_name = s.item)
SELECT 'all' AS cohort, item, stagnation_pct FROM a
UNION ALL SELECT 'stagnant', item, stagnation_pct FROM a WHERE stagnation_pct >= 40
UNION ALL SELECT 'active', item, stagnation_pct FROM a WHERE stagnation_pct < 40
UNION ALL SELECT 'storable', item, stagnation_pct FROM a
          WHERE stagnation_pct < 40 AND coalesce(shelf_life_days, 0) >= 10
UNION ALL SELECT 'focus', item, stagnation_pct FROM a WHERE coalesce(is_focus, false)
"""


def stagnation(mart: DataFrame) -> DataFrame:
    """Per item: 100 x rows whose rounded price equals the previous row's / all rows (first row included)."""
    w = W.series()
    p = W.price6("price_kg_avg")
    flat = (p == F.lag(p, 1).over(w))
    rows = mart.select("item", F.coalesce(flat, F.lit(False)).alias("_flat"))
    return rows.groupBy("item").agg((100.0 * F.sum(F.col("_flat").cast("int")) / F.count(F.lit(1)))
                                    .alias("stagnation_pct"))


def item_cohorts(mart: DataFrame, crop_dim: DataFrame, stagnant_pct: float = PANEL.stagnant_pct,
                 storable_days: int = PANEL.storable_days) -> DataFrame:
    """One row per (cohort, item); an item sits in 'all' and in every cohort whose rule it meets."""
    attrs = crop_dim.select(F.col("item_name").alias("item"), "shelf_life_days", "is_focus")
    s = stagnation(mart).join(small(attrs), "item", "left")
    stag = F.col("stagnation_pct") >= stagnant_pct
    storable = ~stag & (F.coalesce(F.col("shelf_life_days"), F.lit(0)) >= storable_days)
    member = F.array_compact(F.array(
        F.lit("all"),
        F.when(stag, F.lit("stagnant")),
        F.when(~stag, F.lit("active")),
        F.when(storable, F.lit("storable")),
        F.when(F.coalesce(F.col("is_focus"), F.lit(False)), F.lit("focus")),
    ))
    return s.select(F.explode(member).alias("cohort"), "item", "stagnation_pct")


def members(cohorts: DataFrame, name: str) -> DataFrame:
    """Items of one cohort."""
    return cohorts.filter(F.col("cohort") == name).select("item")
