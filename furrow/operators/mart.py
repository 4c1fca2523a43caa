"""The item x trading-day mart: daily price, weather, shipments and calendar.

Every source is folded to item x day (or day) first and joined afterwards, so the joins see one row
per key on each side.  The aggregates hash-partition on (item, date); the mart's joins reuse that
partitioning, and only the calendar (one row per date, fixed size) is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.keys import small
from furrow.operators.dims import ITEM_NAME_MAP_SQL
from furrow.operators.observations import CURRENT_OBSERVATIONS_SQL
from furrow.sources.feeds import SPECIAL_DAY_INGEST_SQL, WEATHER_INGEST_SQL

# Reference SQL (DuckDB dialect) of the daily price: current observations with canonical item
# names, counted rows only, exact lower median.
DAILY_PRICE_SQL = f"""
WITH cur AS ({CURRENT_OBSERVATIONS_SQL}),
names AS ({ITEM_NAME_MAP_SQL}),
obs AS (
  SELECT coalesce(n.item, c.item) AS item, c.price_date, c.market, c.variety, c.unit_price
  FROM cur c LEFT JOIN names n ON c.item = n.name
  WHERE c.no_trade IS NOT TRUE AND c.unit_price IS NOT NULL AND c.unit_base = 'kg')
SELECT item, price_date, avg(unit_price) AS price_kg_avg,
       percentile_disc(0.5) WITHIN GROUP (ORDER BY unit_price) AS price_kg_med,
       min(unit_price) AS price_kg_min, max(unit_price) AS price_kg_max,
       stddev_samp(unit_price) AS price_kg_std, count(*)::BIGINT AS obs_cnt,
       count(DISTINCT market)::BIGINT AS market_cnt, count(DISTINCT variety)::BIGINT AS variety_cnt
FROM obs
GROUP BY item, price_date
"""

# Major holidays (three days each) and the names that mark market closures or are not days off.
MAJOR_HOLIDAYS = ("Lunar New Year", "Harvest Festival")
NEW_YEAR = "New Year's Day"
NOT_A_DAY_OFF = "Constitution Day"

# Reference SQL (DuckDB dialect): daily shipments per item on the two-part class code.
SHIPMENT_DAILY_SQL = """
WITH rows AS (SELECT DISTINCT * FROM shipment WHERE price_date IS NOT NULL)
SELECT c.item_name AS item, r.price_date, sum(avg_shipment_qty) AS ship_qty, sum(avg_shipment_amt) AS ship_amt,
       sum(w1ago_shipment_qty) AS ship_w1_qty, sum(w2ago_shipment_qty) AS ship_w2_qty,
       sum(w3ago_shipment_qty) AS ship_w3_qty, sum(w4ago_shipment_qty) AS ship_w4_qty,
       count(DISTINCT market_code)::BIGINT AS market_cnt, count(DISTINCT corp_code)::BIGINT AS corp_cnt,
       count(*)::BIGINT AS row_cnt
FROM rows r JOIN crop_dim c ON r.lclsf_code = c.ship_class AND r.mclsf_code = c.ship_subclass
GROUP BY c.item_name, r.price_date
"""

# Reference SQL (DuckDB dialect): daily weather per item over the item's stations.
WEATHER_DAILY_SQL = f"""
WITH w AS ({WEATHER_INGEST_SQL}),
st AS (SELECT DISTINCT item, stn_id FROM (SELECT item_name AS item, unnest(stations) AS stn_id FROM crop_dim) s)
SELECT st.item, w.obs_date, avg(avg_temp) AS temp_avg, min(min_temp) AS temp_min, max(max_temp) AS temp_max,
       min(min_grass_temp) AS grass_temp_min, avg(avg_humidity) AS humidity_avg,
       avg(sunshine_hr) AS sunshine_hr_avg, avg(solar_rad) AS solar_rad_avg, avg(precip_mm) AS precip_mm_avg,
       max(precip_mm) AS precip_mm_max, max(snow_depth_cm) AS snow_depth_cm_max,
       count(DISTINCT w.stn_id)::BIGINT AS stn_cnt
FROM w JOIN st ON w.stn_id = st.stn_id
GROUP BY st.item, w.obs_date
"""

# Reference SQL (DuckDB dialect): the daily calendar with as-of distances written as correlated
# lookups (DuckDB decorrelates them).
CALENDAR_DAILY_SQL = f"""
WITH sd AS ({SPECIAL_DAY_INGEST_SQL}),
days AS (SELECT * FROM sd WHERE special_date IS NOT NULL),
span AS (SELECT make_date(min(year(special_date)), 1, 1) AS lo, make_date(max(year(special_date)), 12, 31) AS hi
         FROM days),
spine AS (SELECT CAST(generate_series AS DATE) AS cal_date
          FROM span, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)),
hol AS (SELECT special_date AS d, array_to_string(list_sort(list_distinct(list(date_name))), ', ') AS names
        FROM days WHERE date_kind = '01' AND date_name NOT LIKE '%Constitution Day%' GROUP BY special_date),
major AS (SELECT DISTINCT special_date AS d FROM days
          WHERE date_kind = '01' AND date_name IN ('Lunar New Year', 'Harvest Festival')),
newyear AS (SELECT DISTINCT special_date AS d FROM days WHERE date_kind = '01' AND date_name = 'New Year''s Day'),
terms AS (SELECT special_date AS d, array_to_string(list_sort(list_distinct(list(date_name))), ', ') AS names,
                 min(date_name) AS first_name
          FROM days WHERE date_kind = '03' GROUP BY special_date),
sundry AS (SELECT special_date AS d, array_to_string(list_sort(list_distinct(list(date_name))), ', ') AS names
           FROM days WHERE date_kind = '04' GROUP BY special_date),
base AS (
  SELECT s.cal_date,
         (SELECT min(m.d) FROM major m WHERE m.d >= s.cal_date) AS next_major,
         (SELECT max(m.d) FROM major m WHERE m.d <= s.cal_date) AS last_major,
         (SELECT max(t.d) FROM terms t WHERE t.d <= s.cal_date) AS last_term
  FROM spine s)
SELECT b.cal_date, (dayofweek(b.cal_date) + 1)::BIGINT AS dayofweek,
       h.names IS NOT NULL AS is_public_holiday, h.names AS holiday_name,
       b.cal_date IN (SELECT d FROM major) AS is_major_holiday,
       date_diff('day', b.cal_date, b.next_major)::BIGINT AS days_to_major_holiday,
       date_diff('day', b.last_major, b.cal_date)::BIGINT AS days_since_major_holiday,
       date_diff('day', b.cal_date, b.next_major) BETWEEN 1 AND 7 AS is_pre_holiday_week,
       (b.cal_date IN (SELECT d FROM major) OR b.cal_date IN (SELECT d FROM newyear)
        OR dayofweek(b.cal_date) = 0) AS is_market_closed,
       t.names AS solar_term, lt.first_name AS current_solar_term,
       date_diff('day', b.last_term, b.cal_date)::BIGINT AS days_since_solar_term,
       x.names AS sundry_name
FROM base b
LEFT JOIN hol h ON h.d = b.cal_date
LEFT JOIN terms t ON t.d = b.cal_date
LEFT JOIN terms lt ON lt.d = b.last_term
LEFT JOIN sundry x ON x.d = b.cal_date
"""

PRICE_DAILY_COLUMNS = ("item", "price_date", "price_kg_avg", "price_kg_med", "price_kg_min", "price_kg_max",
                       "price_kg_std", "obs_cnt", "market_cnt", "variety_cnt")
WEATHER_COLUMNS = ("temp_avg", "temp_min", "temp_max", "grass_temp_min", "humidity_avg", "sunshine_hr_avg",
                   "solar_rad_avg", "precip_mm_avg", "precip_mm_max", "snow_depth_cm_max", "stn_cnt")
SHIPMENT_COLUMNS = ("ship_qty", "ship_amt", "ship_w1_qty", "ship_w2_qty", "ship_w3_qty", "ship_w4_qty",
                    "ship_market_cnt", "corp_cnt", "row_cnt")
CALENDAR_COLUMNS = ("is_public_holiday", "holiday_name", "is_major_holiday", "days_to_major_holiday",
                    "days_since_major_holiday", "is_pre_holiday_week", "is_market_closed", "solar_term",
                    "current_solar_term", "days_since_solar_term", "sundry_name")
MART_COLUMNS = (PRICE_DAILY_COLUMNS + WEATHER_COLUMNS + SHIPMENT_COLUMNS
                + ("year", "month", "dayofweek") + CALENDAR_COLUMNS)
# Columns every mart reader relies on.
REQUIRED_MART_COLUMNS = ("item", "price_date", "price_kg_avg", "month", "dayofweek", "days_to_major_holiday",
                         "days_since_major_holiday", "days_since_solar_term")


# Reference SQL (DuckDB dialect): the item x trading-day mart.
DAILY_MART_SQL = f"""
WITH p AS ({DAILY_PRICE_SQL}),
w AS ({WEATHER_DAILY_SQL}),
s AS ({SHIPMENT_DAILY_SQL}),
c AS ({CALENDAR_DAILY_SQL})
SELECT p.item, p.price_date, p.price_kg_avg, p.price_kg_med, p.price_kg_min, p.price_kg_max, p.price_kg_std,
       p.obs_cnt, p.market_cnt, p.variety_cnt,
       w.temp_avg, w.temp_min, w.temp_max, w.grass_temp_min, w.humidity_avg, w.sunshine_hr_avg, w.solar_rad_avg,
       w.precip_mm_avg, w.precip_mm_max, w.snow_depth_cm_max, w.stn_cnt,
       s.ship_qty, s.ship_amt, s.ship_w1_qty, s.ship_w2_qty, s.ship_w3_qty, s.ship_w4_qty,
       s.market_cnt AS ship_market_cnt, s.corp_cnt, s.row_cnt,
       year(p.price_date)::BIGINT AS year, month(p.price_date)::BIGINT AS month,
       (dayofweek(p.price_date) + 1)::BIGINT AS dayofweek,
       c.is_public_holiday, c.holiday_name, c.is_major_holiday, c.days_to_major_holiday,
       c.days_since_major_holiday, c.is_pre_holiday_week, c.is_market_closed, c.solar_term,
       c.current_solar_term, c.days_since_solar_term, c.sundry_name
FROM p
LEFT JOIN w ON w.item = p.item AND w.obs_date = p.price_date
LEFT JOIN s ON s.item = p.item AND s.price_date = p.price_date
LEFT JOIN c ON c.cal_date = p.price_date
"""

def counted_observations(obs: DataFrame) -> DataFrame:
    """Observations that enter the daily price: traded (NULL passes), priced, and priced per kg."""
    return obs.filter(~F.coalesce(F.col("no_trade"), F.lit(False))
                      & F.col("unit_price").isNotNull() & (F.col("unit_base") == "kg"))


def lower_median(col: str):
    """Exact lower median: the smallest value whose cumulative share reaches one half.

    ``percentile_disc`` keeps a count per distinct value in its partial buffer, so it aggregates
    map-side and a hot group costs its number of distinct prices, not its number of rows.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col})")


def price_daily(obs: DataFrame, approx_median: bool = False) -> DataFrame:
    """Daily price per item over counted observations (canonical items expected), in one aggregate.

    The markets and varieties of one item-day are few, so their sets stay small in any partial buffer.

    ``approx_median`` swaps the exact lower median for ``percentile_approx``, a bounded-memory sketch
    whose answer is an observed value within 1/10000 of the rank.
    """
    rows = counted_observations(obs)
    median = F.percentile_approx("unit_price", 0.5, 10000) if approx_median else lower_median("unit_price")
    daily = rows.groupBy("item", "price_date").agg(
        F.avg("unit_price").alias("price_kg_avg"),
        median.alias("price_kg_med"),
        F.min("unit_price").alias("price_kg_min"),
        F.max("unit_price").alias("price_kg_max"),
        F.stddev_samp("unit_price").alias("price_kg_std"),
        F.count(F.lit(1)).alias("obs_cnt"),
        # Distinct counts as set sizes: one hash aggregate with a partial buffer per group, where
        # count(DISTINCT) would expand every row once per distinct column and shuffle twice.
        F.size(F.collect_set("market")).alias("market_cnt"),
        F.size(F.collect_set("variety")).alias("variety_cnt"),
    )
    return daily.select(
        "item", "price_date", "price_kg_avg", "price_kg_med", "price_kg_min", "price_kg_max", "price_kg_std",
        F.col("obs_cnt").cast("bigint"), F.col("market_cnt").cast("bigint"), F.col("variety_cnt").cast("bigint"))


def weather_daily(weather: DataFrame, bridge: DataFrame) -> DataFrame:
    """Daily weather per item over the item's stations (the bridge row whose name is the item)."""
    stations = small(bridge.filter(F.col("name") == F.col("item"))
                     .select("item", F.explode("stations").alias("stn_id")).distinct())
    w = weather.join(stations, "stn_id")
    return w.groupBy("item", "obs_date").agg(
        F.avg("avg_temp").alias("temp_avg"),
        F.min("min_temp").alias("temp_min"),
        F.max("max_temp").alias("temp_max"),
        F.min("min_grass_temp").alias("grass_temp_min"),
        F.avg("avg_humidity").alias("humidity_avg"),
        F.avg("sunshine_hr").alias("sunshine_hr_avg"),
        F.avg("solar_rad").alias("solar_rad_avg"),
        F.avg("precip_mm").alias("precip_mm_avg"),
        F.max("precip_mm").alias("precip_mm_max"),
        F.max("snow_depth_cm").alias("snow_depth_cm_max"),
        F.size(F.collect_set("stn_id")).cast("bigint").alias("stn_cnt"),
    )


def shipment_daily(shipment: DataFrame, crop_dim: DataFrame) -> DataFrame:
    """Daily shipments per item: rows repeated in every column count once; joined on the class pair."""
    codes = small(crop_dim.select(F.col("item_name").alias("item"), F.col("ship_class").alias("lclsf_code"),
                                  F.col("ship_subclass").alias("mclsf_code")))
    rows = shipment.filter(F.col("price_date").isNotNull()).distinct().join(codes, ["lclsf_code", "mclsf_code"])
    return rows.groupBy("item", "price_date").agg(
        F.sum("avg_shipment_qty").alias("ship_qty"),
        F.sum("avg_shipment_amt").alias("ship_amt"),
        *[F.sum(f"w{k}ago_shipment_qty").alias(f"ship_w{k}_qty") for k in range(1, 5)],
        F.size(F.collect_set("market_code")).cast("bigint").alias("market_cnt"),
        F.size(F.collect_set("corp_code")).cast("bigint").alias("corp_cnt"),
        F.count(F.lit(1)).cast("bigint").alias("row_cnt"),
    )


def _names(kind: str, exclude: str | None = None):
    cond = F.col("date_kind") == kind
    if exclude is not None:
        cond = cond & ~F.col("date_name").contains(exclude)
    names = F.array_sort(F.collect_set(F.when(cond, F.col("date_name"))))
    return F.when(F.size(names) > 0, F.array_join(names, ", ")), names


def calendar_daily(special_days: DataFrame) -> DataFrame:
    """Daily calendar from 1 January of the first special-day year to 31 December of the last.

    The nearest-event lookups (next and last major holiday, current solar term) are as-of joins
    written as running ``min``/``max``/``last`` windows over the date spine.  The spine is one row per
    calendar day, so the unpartitioned window covers a few thousand rows at any data size.
    """
    days = special_days.filter(F.col("special_date").isNotNull())
    holiday, _ = _names("01", NOT_A_DAY_OFF)
    terms, term_list = _names("03")
    sundry, _ = _names("04")
    labels = days.groupBy(F.col("special_date").alias("cal_date")).agg(
        holiday.alias("holiday_name"),
        F.bool_or((F.col("date_kind") == "01") & F.col("date_name").isin(*MAJOR_HOLIDAYS)).alias("_major"),
        F.bool_or((F.col("date_kind") == "01") & (F.col("date_name") == NEW_YEAR)).alias("_new_year"),
        terms.alias("solar_term"),
        F.get(term_list, 0).alias("_first_term"),
        sundry.alias("sundry_name"),
    )
    span = days.agg(F.make_date(F.min(F.year("special_date")), F.lit(1), F.lit(1)).alias("lo"),
                    F.make_date(F.max(F.year("special_date")), F.lit(12), F.lit(31)).alias("hi"))
    spine = span.select(F.explode(F.sequence("lo", "hi")).alias("cal_date"))
    cal = spine.join(small(labels), "cal_date", "left") \
        .withColumn("_major", F.coalesce("_major", F.lit(False))) \
        .withColumn("_new_year", F.coalesce("_new_year", F.lit(False)))
    order = Window.orderBy("cal_date")
    ahead = order.rowsBetween(0, Window.unboundedFollowing)
    behind = order.rowsBetween(Window.unboundedPreceding, 0)
    major_date = F.when(F.col("_major"), F.col("cal_date"))
    term_date = F.when(F.col("solar_term").isNotNull(), F.struct(F.col("cal_date").alias("d"),
                                                                  F.col("_first_term").alias("n")))
    cal = cal.select(
        "*",
        F.date_diff(F.min(major_date).over(ahead), "cal_date").cast("bigint").alias("days_to_major_holiday"),
        F.date_diff("cal_date", F.max(major_date).over(behind)).cast("bigint").alias("days_since_major_holiday"),
        F.last(term_date, ignorenulls=True).over(behind).alias("_term"),
    )
    return cal.select(
        "cal_date",
        F.dayofweek("cal_date").cast("bigint").alias("dayofweek"),
        F.col("holiday_name").isNotNull().alias("is_public_holiday"),
        "holiday_name",
        F.col("_major").alias("is_major_holiday"),
        "days_to_major_holiday",
        "days_since_major_holiday",
        F.col("days_to_major_holiday").between(1, 7).alias("is_pre_holiday_week"),
        (F.col("_major") | F.col("_new_year") | (F.dayofweek("cal_date") == 1)).alias("is_market_closed"),
        "solar_term",
        F.col("_term.n").alias("current_solar_term"),
        F.date_diff("cal_date", F.col("_term.d")).cast("bigint").alias("days_since_solar_term"),
        "sundry_name",
    )


def daily_mart(price: DataFrame, weather: DataFrame | None, shipment: DataFrame | None,
               calendar: DataFrame | None) -> DataFrame:
    """One row per daily price row, with weather, shipments and calendar attached (NULL when missing).

    Optional sources may be None; their columns are then NULL, so the mart's schema never changes.
    """
    mart = price
    if weather is not None:
        mart = mart.join(weather.withColumnRenamed("obs_date", "price_date"), ["item", "price_date"], "left")
    if shipment is not None:
        mart = mart.join(shipment.withColumnRenamed("market_cnt", "ship_market_cnt"), ["item", "price_date"], "left")
    if calendar is not None:
        mart = mart.join(small(calendar.drop("dayofweek").withColumnRenamed("cal_date", "price_date")),
                         "price_date", "left")
    mart = mart.withColumns({
        "year": F.year("price_date").cast("bigint"),
        "month": F.month("price_date").cast("bigint"),
        "dayofweek": F.dayofweek("price_date").cast("bigint"),
    })
    types = {**{c: "double" for c in WEATHER_COLUMNS + SHIPMENT_COLUMNS},
             "stn_cnt": "bigint", "ship_market_cnt": "bigint", "corp_cnt": "bigint", "row_cnt": "bigint",
             "is_public_holiday": "boolean", "holiday_name": "string", "is_major_holiday": "boolean",
             "days_to_major_holiday": "bigint", "days_since_major_holiday": "bigint",
             "is_pre_holiday_week": "boolean", "is_market_closed": "boolean", "solar_term": "string",
             "current_solar_term": "string", "days_since_solar_term": "bigint", "sundry_name": "string"}
    cols = []
    for c in MART_COLUMNS:
        if c in mart.columns:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast(types[c]).alias(c))
    return mart.select(*cols)


def require_mart_columns(mart: DataFrame) -> DataFrame:
    """Fail when a column that every mart reader relies on is missing."""
    missing = [c for c in REQUIRED_MART_COLUMNS if c not in mart.columns]
    if missing:
        raise ValueError(f"mart is missing required columns: {', '.join(missing)}")
    return mart


def load_mart(spark, snapshot_path: str | None, build=None) -> DataFrame:
    """The mart from a Parquet snapshot when one exists, else from ``build()``; required columns checked."""
    if snapshot_path:
        jvm = spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(snapshot_path)
        if jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath):
            return require_mart_columns(spark.read.parquet(snapshot_path))
    if build is None:
        raise FileNotFoundError(f"no mart snapshot at {snapshot_path} and no way to build one")
    return require_mart_columns(build())


def refresh_snapshot(mart: DataFrame, snapshot_path: str) -> int:
    """Write the mart as a Parquet snapshot (replacing the previous one); returns its row count."""
    require_mart_columns(mart)
    mart.write.mode("overwrite").parquet(snapshot_path)
    return mart.sparkSession.read.parquet(snapshot_path).count()
