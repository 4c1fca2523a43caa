"""Leak-free window features over the item x trading-day mart.

All frames are row frames over ``Window.partitionBy(item).orderBy(price_date)``: a feature of a row only
reads that row and earlier rows, so adding later rows never changes it (the label columns excepted).
Windows sharing the partition key share one exchange; ``(item, month)`` windows reuse it as well,
because a hash partitioning on ``item`` already clusters every (item, month).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions import windows as W

from furrow.operators.mart import DAILY_MART_SQL
from furrow.sources.feeds import IMPORT_INGEST_SQL
from furrow.functions.keys import small

# Reference SQL (DuckDB dialect) of the feature matrix over every mart row: row frames per item,
# minimum counts of non-null values as the Spark guards, seasonal mean over earlier rows of the month.
FEATURE_ROWS_SQL = f"""
WITH m AS ({DAILY_MART_SQL}),
b AS (SELECT item, price_date, price_kg_avg, month, dayofweek, days_to_major_holiday, days_since_major_holiday,
             days_since_solar_term, ln(round_even(price_kg_avg, 6)) AS lp
      FROM m),
d AS (SELECT *, lp - lag(lp, 1) OVER (PARTITION BY item ORDER BY price_date) AS d1 FROM b),
f AS (
  SELECT item, price_date, price_kg_avg, month, dayofweek, days_to_major_holiday, days_since_major_holiday,
         days_since_solar_term,
         lead(lp, 7) OVER w - lp AS y,
         lead(price_kg_avg, 7) OVER w AS future_price,
         lead(price_date, 7) OVER w AS label_date,
         lp - lag(lp, 1) OVER w AS ret1, lp - lag(lp, 2) OVER w AS ret2, lp - lag(lp, 3) OVER w AS ret3,
         lp - lag(lp, 5) OVER w AS ret5, lp - lag(lp, 10) OVER w AS ret10, lp - lag(lp, 20) OVER w AS ret20,
         CASE WHEN count(lp) OVER w5 >= 2 THEN lp - avg(lp) OVER w5 END AS dev5,
         CASE WHEN count(lp) OVER w20 >= 6 THEN lp - avg(lp) OVER w20 END AS dev20,
         CASE WHEN count(lp) OVER w60 >= 20 THEN lp - avg(lp) OVER w60 END AS dev60,
         CASE WHEN count(d1) OVER w5 >= 2 THEN stddev_samp(d1) OVER w5 END AS vol5,
         CASE WHEN count(d1) OVER w20 >= 6 THEN stddev_samp(d1) OVER w20 END AS vol20,
         CASE WHEN count(d1) OVER w60 >= 20 THEN stddev_samp(d1) OVER w60 END AS vol60,
         sin(2 * pi() * dayofyear(price_date) / 365.25) AS doy_sin,
         cos(2 * pi() * dayofyear(price_date) / 365.25) AS doy_cos,
         CASE WHEN count(lp) OVER ws >= 20 THEN lp - avg(lp) OVER ws END AS seas_dev
  FROM d
  WINDOW w AS (PARTITION BY item ORDER BY price_date),
         w5 AS (PARTITION BY item ORDER BY price_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY item ORDER BY price_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w60 AS (PARTITION BY item ORDER BY price_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW),
         ws AS (PARTITION BY item, month ORDER BY price_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
codes AS (SELECT item_name AS item, (row_number() OVER (ORDER BY item_name) - 1)::INTEGER AS item_code
          FROM (SELECT DISTINCT item_name FROM crop_dim) c)
SELECT f.item, price_date, price_kg_avg, month, dayofweek, days_to_major_holiday, days_since_major_holiday,
       days_since_solar_term, y, y > 0 AS up, future_price, label_date, ret1, ret2, ret3, ret5, ret10, ret20,
       dev5, dev20, dev60, vol5, vol20, vol60, doy_sin, doy_cos, seas_dev,
       coalesce(codes.item_code, -1)::INTEGER AS item_code
FROM f LEFT JOIN codes ON codes.item = f.item
"""

# Reference SQL (DuckDB dialect) of the labelled feature matrix.
FEATURE_MATRIX_SQL = f"""
SELECT * FROM ({FEATURE_ROWS_SQL}) rows WHERE y IS NOT NULL
"""

# Reference SQL (DuckDB dialect): leave-one-out mean of the other items' 5-row return per date.
CROSS_ITEM_RETURN_SQL = f"""
WITH f AS ({FEATURE_ROWS_SQL})
SELECT a.item, a.price_date, (SELECT avg(b.ret5) FROM f b WHERE b.price_date = a.price_date AND b.item <> a.item)
       AS cross_ret5
FROM f a
"""

# Reference SQL (DuckDB dialect): previous-row covariates and their gap to the previous 20 rows.
LAGGED_COVARIATES_SQL = f"""
WITH m AS ({DAILY_MART_SQL})
SELECT item, price_date,
       lag(temp_avg) OVER w AS temp_avg_lag1,
       lag(temp_avg) OVER w - CASE WHEN count(temp_avg) OVER p20 >= 7 THEN avg(temp_avg) OVER p20 END
         AS temp_avg_gap20,
       lag(ship_qty) OVER w AS ship_qty_lag1,
       lag(ship_qty) OVER w - CASE WHEN count(ship_qty) OVER p20 >= 7 THEN avg(ship_qty) OVER p20 END
         AS ship_qty_gap20,
       CAST(lag(obs_cnt) OVER w AS DOUBLE) AS obs_cnt_lag1,
       lag(obs_cnt) OVER w - CASE WHEN count(obs_cnt) OVER p20 >= 7 THEN avg(obs_cnt) OVER p20 END
         AS obs_cnt_gap20
FROM m
WINDOW w AS (PARTITION BY item ORDER BY price_date),
       p20 AS (PARTITION BY item ORDER BY price_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
"""

_W = "PARTITION BY item ORDER BY price_date"

# Reference SQL (DuckDB dialect): weather extremes and totals over the previous 7 and 14 rows.
WEATHER_SHOCK_FEATURES_SQL = f"""
WITH m AS ({DAILY_MART_SQL})
SELECT item, price_date,
       CASE WHEN count(temp_min) OVER p7 >= 3 THEN min(temp_min) OVER p7 END AS cold7,
       CASE WHEN count(temp_min) OVER p14 >= 3 THEN min(temp_min) OVER p14 END AS cold14,
       CASE WHEN count(temp_max) OVER p7 >= 3 THEN max(temp_max) OVER p7 END AS heat7,
       CASE WHEN count(temp_max) OVER p14 >= 3 THEN max(temp_max) OVER p14 END AS heat14,
       CASE WHEN count(precip_mm_avg) OVER p7 >= 3 THEN sum(precip_mm_avg) OVER p7 END AS rain7,
       CASE WHEN count(precip_mm_avg) OVER p14 >= 3 THEN sum(precip_mm_avg) OVER p14 END AS rain14,
       CASE WHEN count(*) OVER p14 >= 3 THEN sum(CASE WHEN temp_min < 0 THEN 1.0 ELSE 0.0 END) OVER p14 END AS frost14,
       lag(temp_max - temp_min) OVER w AS trange_l1
FROM m
WINDOW w AS ({_W}),
       p7 AS ({_W} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       p14 AS ({_W} ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
"""

# Reference SQL (DuckDB dialect): lagged shipment changes, trend, 60-row gap and market-count gap.
SHIPMENT_SHOCK_FEATURES_SQL = f"""
WITH m AS ({DAILY_MART_SQL}),
l AS (SELECT item, price_date, ln(1 + ship_qty) AS q, ln(1 + ship_w1_qty) AS q1, ln(1 + ship_w4_qty) AS q4,
             CAST(ship_market_cnt AS DOUBLE) AS mk FROM m)
SELECT item, price_date,
       lag(q - q1) OVER w AS sh_w1, lag(q - q4) OVER w AS sh_w4, lag(q1 - q4) OVER w AS sh_trend,
       lag(q) OVER w - CASE WHEN count(q) OVER p60 >= 20 THEN avg(q) OVER p60 END AS sh_dev60,
       lag(mk) OVER w - CASE WHEN count(mk) OVER p20 >= 7 THEN avg(mk) OVER p20 END AS mkt_dev20
FROM l
WINDOW w AS ({_W}),
       p60 AS ({_W} ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING),
       p20 AS ({_W} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
"""

# Reference SQL (DuckDB dialect): trade counts against their 20-row mean and the high-low spread.
TRADE_INTENSITY_FEATURES_SQL = f"""
WITH m AS ({DAILY_MART_SQL}),
s AS (SELECT *, CASE WHEN price_kg_max > 0 AND price_kg_min > 0 THEN ln(price_kg_max / price_kg_min) END AS spread
      FROM m)
SELECT item, price_date,
       obs_cnt - CASE WHEN count(obs_cnt) OVER f >= 7 THEN avg(obs_cnt) OVER f END AS obs_cnt_dev20,
       market_cnt - CASE WHEN count(market_cnt) OVER f >= 7 THEN avg(market_cnt) OVER f END AS market_cnt_dev20,
       variety_cnt - CASE WHEN count(variety_cnt) OVER f >= 7 THEN avg(variety_cnt) OVER f END AS variety_cnt_dev20,
       spread,
       spread - CASE WHEN count(spread) OVER f >= 7 THEN avg(spread) OVER f END AS spread_dev20
FROM s
WINDOW f AS ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

# Reference SQL (DuckDB dialect): same-day supply and weather features.
SAME_DAY_SUPPLY_FEATURES_SQL = f"""
WITH m AS ({DAILY_MART_SQL}),
l AS (SELECT *, ln(1 + ship_qty) AS lq FROM m)
SELECT item, price_date,
       lq - lag(lq) OVER w AS sup_chg,
       lq - CASE WHEN count(lq) OVER f20 >= 7 THEN avg(lq) OVER f20 END AS sup_gap20,
       CASE WHEN ship_qty <> 0 THEN ship_amt / ship_qty END AS amt_per_qty,
       temp_avg - CASE WHEN count(temp_avg) OVER f20 >= 7 THEN avg(temp_avg) OVER f20 END AS temp_gap20,
       temp_max - temp_min AS temp_range,
       CASE WHEN count(precip_mm_avg) OVER f7 >= 3 THEN sum(precip_mm_avg) OVER f7 END AS rain7
FROM l
WINDOW w AS ({_W}),
       f20 AS ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       f7 AS ({_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

# Reference SQL (DuckDB dialect): monthly import features delayed two months, attached by month.
IMPORT_LAG_FEATURES_SQL = f"""
WITH m AS ({DAILY_MART_SQL}),
imp AS ({IMPORT_INGEST_SQL}),
lv AS (SELECT item, ym, ln(1 + imp_kg) AS lvl FROM imp),
f AS (SELECT item, ym, lvl, lvl - lag(lvl, 1) OVER w AS chg, lvl - lag(lvl, 12) OVER w AS yoy,
             lvl - CASE WHEN count(lvl) OVER w12 >= 6 THEN avg(lvl) OVER w12 END AS gap12
      FROM lv
      WINDOW w AS (PARTITION BY item ORDER BY ym),
             w12 AS (PARTITION BY item ORDER BY ym ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)),
sh AS (SELECT item, CAST(strptime(ym, '%Y.%m') AS DATE) AS month_start,
              lag(lvl, 2) OVER w AS imp_lvl, lag(chg, 2) OVER w AS imp_chg, lag(yoy, 2) OVER w AS imp_yoy,
              lag(gap12, 2) OVER w AS imp_gap12
       FROM f WINDOW w AS (PARTITION BY item ORDER BY ym))
SELECT m.item, m.price_date, sh.imp_lvl, sh.imp_chg, sh.imp_yoy, sh.imp_gap12
FROM m LEFT JOIN sh ON sh.item = m.item AND sh.month_start = date_trunc('month', m.price_date)
"""

RETURN_LAGS = (1, 2, 3, 5, 10, 20)
ROLLING = (5, 20, 60)
SEASONAL_MIN_ROWS = 20


def log_price(c: str = "price_kg_avg"):
    """ln of the price rounded half-even to 6 decimals."""
    return F.ln(W.price6(c))


def feature_matrix(mart: DataFrame, codes: DataFrame, horizon: int = 7) -> DataFrame:
    """Labels, lagged returns, rolling deviation and volatility, season and calendar columns.

    ``codes`` maps item to a stable integer code; unknown items get -1.
    """
    w = W.series()
    base = mart.select("item", "price_date", "price_kg_avg", "month", "dayofweek", "days_to_major_holiday",
                       "days_since_major_holiday", "days_since_solar_term") \
        .withColumn("_lp", log_price())
    lp = F.col("_lp")
    step = base.withColumn("_d1", lp - F.lag(lp, 1).over(w))
    d1 = F.col("_d1")
    cols = {
        "y": F.lead(lp, horizon).over(w) - lp,
        "future_price": F.lead("price_kg_avg", horizon).over(w),
        "label_date": F.lead("price_date", horizon).over(w),
    }
    for k in RETURN_LAGS:
        cols[f"ret{k}"] = lp - F.lag(lp, k).over(w)
    for n in ROLLING:
        frame = W.trailing(w, n)
        cols[f"dev{n}"] = lp - W.rolling_mean(lp, frame, W.min_periods(n))
        cols[f"vol{n}"] = W.rolling_std(d1, frame, W.min_periods(n))
    doy = 2 * math.pi * F.dayofyear("price_date") / 365.25
    cols["doy_sin"] = F.sin(doy)
    cols["doy_cos"] = F.cos(doy)
    seasonal = Window.partitionBy("item", "month").orderBy("price_date") \
        .rowsBetween(Window.unboundedPreceding, -1)
    cols["seas_dev"] = lp - W.rolling_mean(lp, seasonal, SEASONAL_MIN_ROWS)
    out = step.withColumns(cols).withColumn("up", F.col("y") > 0)
    out = out.join(small(codes), "item", "left") \
        .withColumn("item_code", F.coalesce(F.col("item_code"), F.lit(-1)).cast("int"))
    return out.select(
        "item", "price_date", "price_kg_avg", "month", "dayofweek", "days_to_major_holiday",
        "days_since_major_holiday", "days_since_solar_term", "y", "up", "future_price", "label_date",
        *[f"ret{k}" for k in RETURN_LAGS], *[f"dev{n}" for n in ROLLING], *[f"vol{n}" for n in ROLLING],
        "doy_sin", "doy_cos", "seas_dev", "item_code")


def lagged_covariates(mart: DataFrame, covariates=("temp_avg", "ship_qty", "obs_cnt")) -> DataFrame:
    """Previous row's value of each covariate and its gap to the mean of the 20 rows before today."""
    w = W.series()
    before = W.trailing(w, 20, include_today=False)
    cols = []
    for c in covariates:
        v = F.col(c).cast("double")
        lag1 = F.lag(v, 1).over(w)
        cols += [lag1.alias(f"{c}_lag1"), (lag1 - W.rolling_mean(v, before, 7)).alias(f"{c}_gap20")]
    return mart.select("item", "price_date", *cols)


def weather_shock_features(mart: DataFrame) -> DataFrame:
    """Extremes and totals over the previous 7 and 14 rows, frost count and the previous day's range."""
    w = W.series()
    cols = []
    for n in (7, 14):
        f = W.trailing(w, n, include_today=False)
        cols += [W.rolling_min(F.col("temp_min"), f, 3).alias(f"cold{n}"),
                 W.rolling_max(F.col("temp_max"), f, 3).alias(f"heat{n}"),
                 W.rolling_sum(F.col("precip_mm_avg"), f, 3).alias(f"rain{n}")]
    f14 = W.trailing(w, 14, include_today=False)
    frost = F.when(F.count(F.lit(1)).over(f14) >= 3,
                   F.sum(F.when(F.col("temp_min") < 0, 1.0).otherwise(0.0)).over(f14))
    trange = F.lag(F.col("temp_max") - F.col("temp_min"), 1).over(w)
    out = mart.select("item", "price_date", *cols, frost.alias("frost14"), trange.alias("trange_l1"))
    return out.select("item", "price_date", "cold7", "cold14", "heat7", "heat14", "rain7", "rain14",
                      "frost14", "trange_l1")


def shipment_shock_features(mart: DataFrame) -> DataFrame:
    """Shipment changes against one and four weeks earlier, trend, 60-row gap and market-count gap.

    Every input is taken from the previous row, so the features are known before the day's trading.
    """
    w = W.series()
    l = F.log1p
    q, q1, q4 = F.col("ship_qty"), F.col("ship_w1_qty"), F.col("ship_w4_qty")
    mk = F.col("ship_market_cnt").cast("double")
    return mart.select(
        "item", "price_date",
        F.lag(l(q) - l(q1), 1).over(w).alias("sh_w1"),
        F.lag(l(q) - l(q4), 1).over(w).alias("sh_w4"),
        F.lag(l(q1) - l(q4), 1).over(w).alias("sh_trend"),
        (F.lag(l(q), 1).over(w) - W.rolling_mean(l(q), W.trailing(w, 60, False), 20)).alias("sh_dev60"),
        (F.lag(mk, 1).over(w) - W.rolling_mean(mk, W.trailing(w, 20, False), 7)).alias("mkt_dev20"),
    )


def cross_item_return(features: DataFrame) -> DataFrame:
    """Leave-one-out mean of the other items' 5-row return on the same date.

    Sums and counts per date come from a date-partitioned window (no pivot, no join); an item's own
    value is removed only when it is present.
    """
    d = Window.partitionBy("price_date")
    r = F.col("ret5")
    s = F.sum(r).over(d)
    n = F.count(r).over(d)
    own = F.when(r.isNotNull(), 1).otherwise(0)
    num = s - F.coalesce(r, F.lit(0.0))
    den = n - own
    return features.select("item", "price_date", F.when(den > 0, num / den).alias("cross_ret5"))


def trade_intensity_features(mart: DataFrame) -> DataFrame:
    """Observation, market and variety counts against their 20-row mean, and the high-low spread."""
    w = W.series()
    f = W.trailing(w, 20)
    cols = []
    for c in ("obs_cnt", "market_cnt", "variety_cnt"):
        v = F.col(c).cast("double")
        cols.append((v - W.rolling_mean(v, f, 7)).alias(f"{c}_dev20"))
    hi, lo = F.col("price_kg_max"), F.col("price_kg_min")
    spread = F.when((hi > 0) & (lo > 0), F.ln(hi / lo))
    base = mart.withColumn("spread", spread)
    s = F.col("spread")
    return base.select("item", "price_date", *cols, s, (s - W.rolling_mean(s, f, 7)).alias("spread_dev20"))


def same_day_supply_features(mart: DataFrame) -> DataFrame:
    """Same-day shipment change and gap, value per unit, temperature gap and range, 7-row rain."""
    w = W.series()
    lq = F.log1p("ship_qty")
    f20 = W.trailing(w, 20)
    t = F.col("temp_avg")
    return mart.select(
        "item", "price_date",
        (lq - F.lag(lq, 1).over(w)).alias("sup_chg"),
        (lq - W.rolling_mean(lq, f20, 7)).alias("sup_gap20"),
        F.when(F.col("ship_qty") != 0, F.col("ship_amt") / F.col("ship_qty")).alias("amt_per_qty"),
        (t - W.rolling_mean(t, f20, 7)).alias("temp_gap20"),
        (F.col("temp_max") - F.col("temp_min")).alias("temp_range"),
        W.rolling_sum(F.col("precip_mm_avg"), W.trailing(w, 7), 3).alias("rain7"),
    )


def import_lag_features(mart: DataFrame, imports: DataFrame, delay: int = 2) -> DataFrame:
    """Monthly import level, change, year-on-year and 12-row gap, published ``delay`` months late.

    The delay is a shift within each item only; the shifted values join the daily rows by month.
    """
    w = Window.partitionBy("item").orderBy("ym")
    lvl = F.log1p("imp_kg")
    m = imports.select("item", "ym", lvl.alias("lvl"))
    v = F.col("lvl")
    m = m.select("item", "ym", "lvl",
                 (v - F.lag(v, 1).over(w)).alias("chg"),
                 (v - F.lag(v, 12).over(w)).alias("yoy"),
                 (v - W.rolling_mean(v, w.rowsBetween(-11, 0), 6)).alias("gap12"))
    shifted = m.select(
        "item", F.try_to_date("ym", "yyyy.MM").alias("_month"),
        *[F.lag(c, delay).over(w).alias(f"imp_{c}") for c in ("lvl", "chg", "yoy", "gap12")])
    rows = mart.select("item", "price_date").withColumn("_month", F.trunc("price_date", "month"))
    return rows.join(shifted, ["item", "_month"], "left").select(
        "item", "price_date", "imp_lvl", "imp_chg", "imp_yoy", "imp_gap12")
