"""Feed normalisation: landed responses to typed tables.

Each function takes the landed DataFrame (one response or raw row per record) and returns a typed
DataFrame.  Parsing is column expressions only (``get_json_object``, ``from_json``, ``regexp_*``,
``try_*`` casts); bad values become NULL instead of failing, as the feeds are dirty by nature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions import text as T
from furrow.sources.payloads import is_json_object, records, string_struct, xml_elements, xml_field
from furrow.functions.keys import small

PRICE_RECORD = string_struct("itemname", "kindname", "countyname", "marketname", "yyyy", "regday", "price")
WEATHER_RECORD = string_struct("tm", "stnId", "stnNm", "avgTa", "minTa", "maxTa", "avgRhm", "minTg",
                               "sumSsHr", "sumGsr", "sumRn", "ddMefs")
TREND_ENTRY = string_struct("caption", "productclscode", "item")
MONTHLY_RECORD = string_struct("yyyy", *[f"m{i}" for i in range(1, 13)], "yearavg")
YEARLY_RECORD = string_struct("div", "avg_data", "max_data", "min_data", "stddev_data", "cv_data", "af_data")

# Calendar kind codes and their names.
DATE_KIND_NAMES = {"01": "holiday", "02": "anniversary", "03": "solar_term", "04": "sundry"}
# Grade rank codes of the two-grade price feed.
GRADE_NAMES = {"04": "high", "05": "low"}

# Reference SQL (DuckDB dialect) of the price-text rule: commas and spaces dropped, then a plain
# number or NULL.  Used by the reference queries below.
_PRICE_TEXT_SQL = ("CASE WHEN regexp_full_match(regexp_replace({c}, '[,\\s]', '', 'g'), "
                   "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
                   "THEN CAST(regexp_replace({c}, '[,\\s]', '', 'g') AS DOUBLE) END")

# Reference SQL (DuckDB dialect): typed two-grade observations.
GRADE_INGEST_SQL = f"""
SELECT CAST(try_strptime(trim(yyyy) || '/' || trim(regday), '%Y/%m/%d') AS DATE) AS price_date,
       trim(item) AS item, trim(county) AS county, trim(market) AS market, trim(kind) AS kind,
       CASE trim(rank) WHEN '04' THEN 'high' WHEN '05' THEN 'low' END AS grade,
       {_PRICE_TEXT_SQL.format(c="price")} AS price,
       coalesce(trim(price) = '-', false) AS no_trade
FROM grade_obs
"""

# Reference SQL (DuckDB dialect): typed special-day calendar.
SPECIAL_DAY_INGEST_SQL = """
SELECT CAST(try_strptime(CAST(locdate AS VARCHAR), '%Y%m%d') AS DATE) AS special_date,
       date_kind,
       CASE date_kind WHEN '01' THEN 'holiday' WHEN '02' THEN 'anniversary'
                      WHEN '03' THEN 'solar_term' WHEN '04' THEN 'sundry' END AS date_kind_name,
       trim(date_name) AS date_name,
       CASE is_holiday WHEN 'Y' THEN true WHEN 'N' THEN false END AS is_holiday_raw,
       nullif(trim(kst), '') AS kst,
       CAST(seq AS BIGINT) AS seq
FROM special_days
"""


# Reference SQL (DuckDB dialect): trimmed text read as a plain number, else NULL.
_NUMBER_SQL = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
               "THEN CAST(trim({c}) AS DOUBLE) END")

# Reference SQL (DuckDB dialect): one typed row per station and day from OK weather pages; the
# latest fetch, then the highest page, wins (remaining ties like the struct maximum).
WEATHER_INGEST_SQL = f"""
WITH pages AS (
  SELECT fetched_at, page_no, json_extract(payload, '$.response.body.items.item') AS node
  FROM weather_pages
  WHERE json_extract_string(payload, '$.response.header.resultCode') = '00'),
items AS (
  SELECT fetched_at, page_no,
         unnest(CASE json_type(node) WHEN 'ARRAY' THEN CAST(node AS JSON[])
                                     WHEN 'OBJECT' THEN [node] ELSE CAST([] AS JSON[]) END) AS it
  FROM pages),
typed AS (
  SELECT it->>'stnId' AS stn_id,
         CAST(try_strptime(trim(it->>'tm'), '%Y-%m-%d') AS DATE) AS obs_date,
         fetched_at, page_no, it->>'stnNm' AS stn_name,
         {_NUMBER_SQL.format(c="it->>'avgTa'")} AS avg_temp,
         {_NUMBER_SQL.format(c="it->>'minTa'")} AS min_temp,
         {_NUMBER_SQL.format(c="it->>'maxTa'")} AS max_temp,
         {_NUMBER_SQL.format(c="it->>'avgRhm'")} AS avg_humidity,
         {_NUMBER_SQL.format(c="it->>'minTg'")} AS min_grass_temp,
         {_NUMBER_SQL.format(c="it->>'sumSsHr'")} AS sunshine_hr,
         {_NUMBER_SQL.format(c="it->>'sumGsr'")} AS solar_rad,
         coalesce({_NUMBER_SQL.format(c="it->>'sumRn'")}, 0.0) AS precip_mm,
         coalesce({_NUMBER_SQL.format(c="it->>'ddMefs'")}, 0.0) AS snow_depth_cm
  FROM items)
SELECT stn_id, obs_date, stn_name, avg_temp, min_temp, max_temp, avg_humidity, min_grass_temp,
       sunshine_hr, solar_rad, precip_mm, snow_depth_cm
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY stn_id, obs_date
    ORDER BY fetched_at DESC NULLS LAST, page_no DESC NULLS LAST, stn_name DESC NULLS LAST,
             avg_temp DESC NULLS LAST, min_temp DESC NULLS LAST, max_temp DESC NULLS LAST,
             avg_humidity DESC NULLS LAST, min_grass_temp DESC NULLS LAST, sunshine_hr DESC NULLS LAST,
             solar_rad DESC NULLS LAST, precip_mm DESC NULLS LAST, snow_depth_cm DESC NULLS LAST) AS rn
  FROM typed WHERE obs_date IS NOT NULL) ranked
WHERE rn = 1
"""


# Reference SQL (DuckDB dialect) of the daily price feed's records, before routing.
_PRICE_RECORDS_SQL = """
ok AS (SELECT request_id, json_extract(payload, '$.data.item') AS node FROM price_feed
       WHERE http_status = 200 AND json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'OBJECT'),
rec AS (SELECT request_id,
               unnest(CASE json_type(node) WHEN 'ARRAY' THEN CAST(node AS JSON[])
                                           WHEN 'OBJECT' THEN [node] ELSE CAST([] AS JSON[]) END) AS r
        FROM ok),
flat AS (SELECT request_id, r->>'itemname' AS itemname, r->>'kindname' AS kindname, r->>'countyname' AS countyname,
                r->>'marketname' AS marketname, r->>'yyyy' AS yyyy, r->>'regday' AS regday, r->>'price' AS price
         FROM rec)"""

_UNIT_SQL = r"([0-9.]+)\s*(kg|g|ea|head|bunch|net|box|bag)"

# Reference SQL (DuckDB dialect): typed market observations, without the aggregate rows.
PRICE_FEED_INGEST_SQL = f"""
WITH {_PRICE_RECORDS_SQL},
k AS (SELECT *, trim(kindname) AS kind,
             CASE WHEN regexp_matches(trim(kindname), '^[^(]*\\((.*)\\)$')
                  THEN regexp_extract(trim(kindname), '^[^(]*\\((.*)\\)$', 1) END AS unit_raw,
             {_PRICE_TEXT_SQL.format(c="price")} AS price_num
      FROM flat
      WHERE NOT coalesce(trim(countyname) IN ('average', 'normal_year'), false)),
u AS (SELECT *, CASE WHEN regexp_matches(unit_raw, '{_UNIT_SQL}')
                     THEN TRY_CAST(regexp_extract(unit_raw, '{_UNIT_SQL}', 1) AS DOUBLE) END AS unit_qty,
                CASE WHEN regexp_matches(unit_raw, '{_UNIT_SQL}')
                     THEN regexp_extract(unit_raw, '{_UNIT_SQL}', 2) END AS unit_base
      FROM k)
SELECT CAST(request_id AS BIGINT) AS request_id,
       CAST(try_strptime(trim(yyyy) || '/' || trim(regday), '%Y/%m/%d') AS DATE) AS price_date,
       trim(itemname) AS item, trim(split_part(kind, '(', 1)) AS variety, trim(countyname) AS region,
       trim(marketname) AS market, unit_base, unit_raw, kind AS kindname_raw, price_num AS price,
       CASE WHEN unit_qty <> 0 THEN price_num / unit_qty END AS unit_price, unit_qty,
       coalesce(trim(price) = '-', false) AS no_trade
FROM u
"""

# Reference SQL (DuckDB dialect): the average and normal-year rows of the daily price feed.
PRICE_AGG_INGEST_SQL = f"""
WITH {_PRICE_RECORDS_SQL}
SELECT CAST(request_id AS BIGINT) AS request_id,
       CAST(try_strptime(trim(yyyy) || '/' || trim(regday), '%Y/%m/%d') AS DATE) AS price_date,
       trim(itemname) AS item, trim(kindname) AS kindname_raw, trim(countyname) AS agg_type,
       {_PRICE_TEXT_SQL.format(c="price")} AS price,
       coalesce(trim(price) = '-', false) AS no_trade
FROM flat
WHERE coalesce(trim(countyname) IN ('average', 'normal_year'), false)
"""


def _json_list_sql(node: str) -> str:
    """DuckDB expression: a JSON node that is an array, one object or anything else, as a JSON list."""
    return (f"CASE json_type({node}) WHEN 'ARRAY' THEN CAST({node} AS JSON[]) "
            f"WHEN 'OBJECT' THEN [{node}] ELSE CAST([] AS JSON[]) END")


_CAPTION_SQL = "list_transform(string_split(caption, '>'), lambda x: trim(x))"
_YEAR_SQL = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
             "AND CAST(trim({c}) AS DOUBLE) = floor(CAST(trim({c}) AS DOUBLE)) "
             "THEN TRY_CAST(CAST(trim({c}) AS DOUBLE) AS BIGINT) END")


def _trend_sql(kind: str) -> str:
    return f"""
rows AS (SELECT request_id, json_extract(payload, '$.price') AS pnode FROM trend_feed WHERE feed = '{kind}'),
entries AS (SELECT request_id, unnest({_json_list_sql("pnode")}) AS e FROM rows),
recs AS (SELECT request_id, e->>'caption' AS caption, e->>'productclscode' AS productclscode,
                unnest({_json_list_sql("e->'item'")}) AS r
         FROM entries),
parts AS (SELECT *, {_CAPTION_SQL} AS p FROM recs)"""


# Reference SQL (DuckDB dialect): monthly national series, one row per series, year and month,
# with the cutoff 2026-06-30.
TREND_MONTHLY_INGEST_SQL = f"""
WITH {_trend_sql("monthly")},
long AS (SELECT request_id, p, r->>'yyyy' AS yyyy, r->>'yearavg' AS yearavg,
                unnest([{", ".join(f"{{'month': {i}, 'txt': r->>'m{i}'}}" for i in range(1, 13))}]) AS mm
         FROM parts),
typed AS (SELECT request_id, p[1] AS trade_stage, p[2] AS category, p[3] AS item, p[4] AS variety, p[5] AS grade,
                 p[6] AS unit_raw, CAST(len(p) AS BIGINT) AS field_count,
                 {_YEAR_SQL.format(c="yyyy")} AS year, CAST(mm.month AS BIGINT) AS month,
                 {_PRICE_TEXT_SQL.format(c="mm.txt")} AS price, {_PRICE_TEXT_SQL.format(c="yearavg")} AS yearavg_num
          FROM long),
u AS (SELECT *, CASE WHEN regexp_matches(unit_raw, '{_UNIT_SQL}')
                     THEN TRY_CAST(regexp_extract(unit_raw, '{_UNIT_SQL}', 1) AS DOUBLE) END AS unit_qty,
                CASE WHEN regexp_matches(unit_raw, '{_UNIT_SQL}') THEN regexp_extract(unit_raw, '{_UNIT_SQL}', 2) END
                  AS unit_base
      FROM typed)
SELECT request_id, trade_stage, category, item, variety, grade, unit_raw, field_count, year, month,
       CASE WHEN year BETWEEN 1 AND 9999 THEN make_date(year, month, 1) END AS price_date, price,
       CASE WHEN year < 2026 THEN yearavg_num END AS year_avg, unit_qty, unit_base,
       CASE WHEN unit_qty <> 0 THEN price / unit_qty END AS unit_price,
       (year > 2026 OR (year = 2026 AND month > 6)) AS is_future
FROM u
"""

# Reference SQL (DuckDB dialect): yearly national statistics, one row per series and year.
TREND_YEARLY_INGEST_SQL = f"""
WITH {_trend_sql("yearly")},
typed AS (SELECT request_id, p[1] AS trade_stage, p[2] AS category, p[3] AS item, p[4] AS variety, p[5] AS grade,
                 p[6] AS unit_raw, productclscode AS product_cls_code, {_YEAR_SQL.format(c="r->>'div'")} AS year,
                 {_PRICE_TEXT_SQL.format(c="r->>'avg_data'")} AS avg_price,
                 {_PRICE_TEXT_SQL.format(c="r->>'max_data'")} AS max_price,
                 {_PRICE_TEXT_SQL.format(c="r->>'min_data'")} AS min_price,
                 {_PRICE_TEXT_SQL.format(c="r->>'stddev_data'")} AS stddev,
                 {_PRICE_TEXT_SQL.format(c="r->>'cv_data'")} AS cv,
                 {_PRICE_TEXT_SQL.format(c="r->>'af_data'")} AS amp_coef
          FROM parts)
SELECT request_id, trade_stage, category, item, variety, grade, unit_raw, product_cls_code, year,
       CASE WHEN year BETWEEN 1 AND 9999 THEN make_date(year, 1, 1) END AS price_date,
       avg_price, max_price, min_price, stddev, cv, amp_coef,
       CASE WHEN regexp_matches(unit_raw, '{_UNIT_SQL}')
            THEN TRY_CAST(regexp_extract(unit_raw, '{_UNIT_SQL}', 1) AS DOUBLE) END AS unit_qty,
       CASE WHEN regexp_matches(unit_raw, '{_UNIT_SQL}') THEN regexp_extract(unit_raw, '{_UNIT_SQL}', 2) END
         AS unit_base,
       year >= 2026 AS in_progress
FROM typed
"""


# Reference SQL (DuckDB dialect): completeness of each weather request; a re-fetched page counts once
# (its latest fetch), unparsable pages are not OK.
WEATHER_PAGE_AUDIT_SQL = """
WITH p AS (
  SELECT request_id, stn_id, page_no, fetched_at,
         CASE WHEN json_valid(payload)
              THEN coalesce(json_extract_string(payload, '$.response.header.resultCode') = '00', false)
              ELSE false END AS ok,
         CASE WHEN json_valid(payload)
              THEN TRY_CAST(json_extract_string(payload, '$.response.body.totalCount') AS BIGINT) END AS total,
         CASE WHEN json_valid(payload) THEN
              CASE json_type(json_extract(payload, '$.response.body.items.item'))
                WHEN 'ARRAY' THEN json_array_length(json_extract(payload, '$.response.body.items.item'))
                WHEN 'OBJECT' THEN 1 ELSE 0 END
              ELSE 0 END AS n
  FROM weather_pages),
pp AS (SELECT request_id, page_no, min(stn_id) AS stn_id, bool_and(ok) AS ok,
              arg_max(n, fetched_at) AS n, arg_max(total, fetched_at) AS total
       FROM p GROUP BY request_id, page_no),
a AS (SELECT request_id, min(stn_id) AS stn_id, count(page_no) AS pages, bool_and(ok) AS all_ok,
             arg_min(total, page_no) AS declared_total, sum(n) AS rows_received
      FROM pp GROUP BY request_id)
SELECT CAST(request_id AS BIGINT) AS request_id, stn_id, pages::BIGINT AS pages, all_ok,
       declared_total::BIGINT AS declared_total, rows_received::BIGINT AS rows_received,
       all_ok AND coalesce(rows_received = declared_total, false) AS complete
FROM a
"""


# Reference SQL (DuckDB dialect): monthly import weight and value per item from the customs XML.
IMPORT_INGEST_SQL = f"""
WITH el AS (SELECT hs_code, unnest(regexp_extract_all(payload, '(?s)<item>(.*?)</item>', 1)) AS x FROM import_feed),
f AS (SELECT hs_code,
             trim(regexp_extract(x, '(?s)<hsCode>(.*?)</hsCode>', 1)) AS code,
             trim(regexp_extract(x, '(?s)<year>(.*?)</year>', 1)) AS ym,
             coalesce({_PRICE_TEXT_SQL.format(c="regexp_extract(x, '(?s)<impWgt>(.*?)</impWgt>', 1)")}, 0.0) AS kg,
             coalesce({_PRICE_TEXT_SQL.format(c="regexp_extract(x, '(?s)<impDlr>(.*?)</impDlr>', 1)")}, 0.0) AS usd
      FROM el),
codes AS (SELECT DISTINCT item, hs_code FROM (SELECT item_name AS item, unnest(hs_codes) AS hs_code FROM crop_dim) c)
SELECT c.item, f.ym, sum(f.kg) AS imp_kg, sum(f.usd) AS imp_usd
FROM f JOIN codes c ON c.hs_code = f.hs_code
WHERE f.code = f.hs_code AND regexp_full_match(f.ym, '[0-9]{{4}}\\.[0-9]{{2}}')
GROUP BY c.item, f.ym
"""


# ---------------------------------------------------------------- daily price feed
def _price_records(feed: DataFrame) -> DataFrame:
    ok = feed.filter((F.col("http_status") == 200) & is_json_object(F.col("payload")))
    node = F.get_json_object("payload", "$.data.item")
    return ok.select("request_id", F.explode(records(node, PRICE_RECORD)).alias("r")).select("request_id", "r.*")


def _is_aggregate_row(county) -> F.Column:
    return F.coalesce(F.trim(county).isin(*T.AGGREGATE_LABELS), F.lit(False))


def price_feed_ingest(feed: DataFrame) -> DataFrame:
    """Typed market observations from daily price responses, without the average and normal-year rows."""
    r = _price_records(feed).filter(~_is_aggregate_row(F.col("countyname")))
    kind = F.trim("kindname")
    unit_raw = T.unit_text_of(kind)
    price = T.number_text("price")
    qty = T.unit_qty_of(unit_raw)
    return r.select(
        F.col("request_id").cast("bigint"),
        T.date_from_parts("yyyy", "regday").alias("price_date"),
        F.trim("itemname").alias("item"),
        T.variety_of(kind).alias("variety"),
        F.trim("countyname").alias("region"),
        F.trim("marketname").alias("market"),
        T.unit_base_of(unit_raw).alias("unit_base"),
        unit_raw.alias("unit_raw"),
        kind.alias("kindname_raw"),
        price.alias("price"),
        F.try_divide(price, qty).alias("unit_price"),
        qty.alias("unit_qty"),
        T.no_trade_flag("price").alias("no_trade"),
    )


def price_agg_ingest(feed: DataFrame) -> DataFrame:
    """The all-market average and normal-year rows of the daily price feed, keeping their item."""
    r = _price_records(feed).filter(_is_aggregate_row(F.col("countyname")))
    return r.select(
        F.col("request_id").cast("bigint"),
        T.date_from_parts("yyyy", "regday").alias("price_date"),
        F.trim("itemname").alias("item"),
        F.trim("kindname").alias("kindname_raw"),
        F.trim("countyname").alias("agg_type"),
        T.number_text("price").alias("price"),
        T.no_trade_flag("price").alias("no_trade"),
    )


def price_feed_quarantine(feed: DataFrame) -> DataFrame:
    """Responses that cannot be parsed: a status other than 200, or a body that is not a JSON object."""
    bad_status = F.coalesce(F.col("http_status") != 200, F.lit(True))
    reason = F.when(bad_status, F.concat(F.lit("status "), F.col("http_status").cast("string"))) \
        .otherwise(F.lit("not json"))
    return feed.filter(bad_status | ~is_json_object(F.col("payload"))) \
        .select("request_id", "fetched_at", "http_status", reason.alias("reason"))


# ---------------------------------------------------------------- national trend series
def _trend_entries(feed: DataFrame, kind: str) -> DataFrame:
    rows = feed.filter(F.col("feed") == kind)
    entries = records(F.get_json_object("payload", "$.price"), TREND_ENTRY)
    return rows.select("request_id", F.explode(entries).alias("e"))


def _caption_columns(caption) -> list:
    parts = T.caption_parts(caption)
    return [parts[name].alias(name) for name in T.CAPTION_FIELDS] + [parts["field_count"].alias("field_count")]


def trend_monthly_ingest(feed: DataFrame, cutoff: str = "2026-06-30") -> DataFrame:
    """Monthly national series unpivoted to one row per series, year and month."""
    e = _trend_entries(feed, "monthly")
    rec = e.select("request_id", "e.caption", F.explode(records(F.col("e.item"), MONTHLY_RECORD)).alias("r"))
    months = F.array(*[F.struct(F.lit(i).cast("bigint").alias("month"), F.col(f"r.m{i}").alias("txt"))
                       for i in range(1, 13)])
    long = rec.select("request_id", "caption", "r.yyyy", "r.yearavg", F.inline(months))
    cut = F.lit(cutoff).cast("date")
    year = T.trimmed_number("yyyy").try_cast("bigint")
    caption = _caption_columns(F.col("caption"))
    price = T.number_text("txt")
    out = long.select(
        "request_id", *caption,
        F.when(year == T.trimmed_number("yyyy"), year).alias("year"),
        "month",
        price.alias("price"),
        T.number_text("yearavg").alias("_yearavg"),
    )
    qty = T.unit_qty_of(F.col("unit_raw"))
    return out.select(
        "request_id", "trade_stage", "category", "item", "variety", "grade", "unit_raw", "field_count",
        "year", "month",
        _first_of_month(F.col("year"), F.col("month")).alias("price_date"),
        "price",
        F.when(F.col("year") < F.year(cut), F.col("_yearavg")).alias("year_avg"),
        qty.alias("unit_qty"),
        T.unit_base_of(F.col("unit_raw")).alias("unit_base"),
        F.try_divide(F.col("price"), qty).alias("unit_price"),
        ((F.col("year") > F.year(cut)) |
         ((F.col("year") == F.year(cut)) & (F.col("month") > F.month(cut)))).alias("is_future"),
    )


def _first_of_month(year, month):
    """First day of (year, month); NULL unless both are present and form a valid date."""
    return F.when(year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1)))


def trend_yearly_ingest(feed: DataFrame, cutoff: str = "2026-06-30") -> DataFrame:
    """Yearly national statistics: one row per series and year (the 'average' row keeps a NULL year)."""
    e = _trend_entries(feed, "yearly")
    rec = e.select("request_id", "e.caption", "e.productclscode",
                   F.explode(records(F.col("e.item"), YEARLY_RECORD)).alias("r"))
    return _yearly_columns(rec, F.lit(cutoff).cast("date"))


def _yearly_columns(rec: DataFrame, cut) -> DataFrame:
    div = T.trimmed_number("r.div")
    year = F.when(div == F.floor(div), div.try_cast("bigint"))
    cap = T.caption_parts(F.col("caption"))
    qty = T.unit_qty_of(cap["unit_raw"])
    return rec.select(
        "request_id",
        *[cap[name].alias(name) for name in T.CAPTION_FIELDS],
        F.col("productclscode").alias("product_cls_code"),
        year.alias("year"),
        _first_of_month(year, F.lit(1)).alias("price_date"),
        T.number_text("r.avg_data").alias("avg_price"),
        T.number_text("r.max_data").alias("max_price"),
        T.number_text("r.min_data").alias("min_price"),
        T.number_text("r.stddev_data").alias("stddev"),
        T.number_text("r.cv_data").alias("cv"),
        T.number_text("r.af_data").alias("amp_coef"),
        qty.alias("unit_qty"),
        T.unit_base_of(cap["unit_raw"]).alias("unit_base"),
        (year >= F.year(cut)).alias("in_progress"),
    )


# ---------------------------------------------------------------- weather
def _weather_pages(pages: DataFrame) -> DataFrame:
    code = F.get_json_object("payload", "$.response.header.resultCode")
    node = F.get_json_object("payload", "$.response.body.items.item")
    return pages.select(
        "request_id", "stn_id", "page_no", "fetched_at",
        F.coalesce(code == "00", F.lit(False)).alias("ok"),
        F.get_json_object("payload", "$.response.body.totalCount").try_cast("bigint").alias("total"),
        records(node, WEATHER_RECORD).alias("items"),
    )


def weather_ingest(pages: DataFrame) -> DataFrame:
    """One typed row per station and day from OK pages; a re-fetched day keeps the latest fetch."""
    p = _weather_pages(pages).filter("ok")
    r = p.select("fetched_at", "page_no", F.explode("items").alias("r")).select(
        F.col("r.stnId").alias("stn_id"),
        F.try_to_date(F.trim("r.tm"), "yyyy-MM-dd").alias("obs_date"),
        F.struct(
            F.col("fetched_at"), F.col("page_no"),
            F.col("r.stnNm").alias("stn_name"),
            T.trimmed_number("r.avgTa").alias("avg_temp"),
            T.trimmed_number("r.minTa").alias("min_temp"),
            T.trimmed_number("r.maxTa").alias("max_temp"),
            T.trimmed_number("r.avgRhm").alias("avg_humidity"),
            T.trimmed_number("r.minTg").alias("min_grass_temp"),
            T.trimmed_number("r.sumSsHr").alias("sunshine_hr"),
            T.trimmed_number("r.sumGsr").alias("solar_rad"),
            F.coalesce(T.trimmed_number("r.sumRn"), F.lit(0.0)).alias("precip_mm"),
            F.coalesce(T.trimmed_number("r.ddMefs"), F.lit(0.0)).alias("snow_depth_cm"),
        ).alias("v"),
    ).filter(F.col("obs_date").isNotNull())
    # Latest fetch, then highest page, wins; max over a struct is a partial (map-side) aggregate.
    latest = r.groupBy("stn_id", "obs_date").agg(F.max("v").alias("v"))
    return latest.select(
        "stn_id", "obs_date", "v.stn_name", "v.avg_temp", "v.min_temp", "v.max_temp", "v.avg_humidity",
        "v.min_grass_temp", "v.sunshine_hr", "v.solar_rad", "v.precip_mm", "v.snow_depth_cm")


def weather_page_audit(pages: DataFrame) -> DataFrame:
    """Per request: pages seen, all OK, declared total of the first page, records received, complete."""
    p = _weather_pages(pages)
    per_page = p.groupBy("request_id", "page_no").agg(
        F.first("stn_id").alias("stn_id"),
        F.bool_and("ok").alias("ok"),
        F.max_by(F.size("items"), "fetched_at").alias("n"),
        F.max_by("total", "fetched_at").alias("total"),
    )
    audit = per_page.groupBy("request_id").agg(
        F.min("stn_id").alias("stn_id"),
        F.count("page_no").alias("pages"),
        F.bool_and("ok").alias("all_ok"),
        F.min_by("total", "page_no").alias("declared_total"),
        F.sum("n").alias("rows_received"),
    )
    return audit.select(
        F.col("request_id").cast("bigint"), "stn_id", F.col("pages").cast("bigint"), "all_ok",
        F.col("declared_total").cast("bigint"), F.col("rows_received").cast("bigint"),
        (F.col("all_ok") & F.coalesce(F.col("rows_received") == F.col("declared_total"), F.lit(False)))
        .alias("complete"),
    )


# ---------------------------------------------------------------- calendar
def special_day_ingest(days: DataFrame) -> DataFrame:
    """Typed special-day calendar: dates, kind names, holiday flags and blank times."""
    kind_name = F.create_map(*[F.lit(x) for kv in DATE_KIND_NAMES.items() for x in kv])
    kst = F.trim("kst")
    return days.select(
        F.try_to_date(F.col("locdate").cast("string"), "yyyyMMdd").alias("special_date"),
        "date_kind",
        F.try_element_at(kind_name, F.col("date_kind")).alias("date_kind_name"),
        F.trim("date_name").alias("date_name"),
        F.when(F.col("is_holiday") == "Y", True).when(F.col("is_holiday") == "N", False)
        .cast("boolean").alias("is_holiday_raw"),
        F.when(kst != "", kst).alias("kst"),
        F.col("seq").cast("bigint"),
    )


# ---------------------------------------------------------------- customs imports
def import_ingest(feed: DataFrame, items: DataFrame) -> DataFrame:
    """Monthly import weight and value per item from customs XML.

    ``items`` is the item catalog with an ``hs_codes`` array; a code maps to every item listing it.
    """
    el = feed.select("hs_code", F.explode(xml_elements(F.col("payload"), "item")).alias("x"))
    rows = el.select(
        "hs_code",
        F.trim(xml_field(F.col("x"), "hsCode")).alias("code"),
        F.trim(xml_field(F.col("x"), "year")).alias("ym"),
        F.coalesce(T.number_text(xml_field(F.col("x"), "impWgt")), F.lit(0.0)).alias("kg"),
        F.coalesce(T.number_text(xml_field(F.col("x"), "impDlr")), F.lit(0.0)).alias("usd"),
    ).filter((F.col("code") == F.col("hs_code")) & F.col("ym").rlike(r"^[0-9]{4}\.[0-9]{2}$"))
    codes = items.select(F.col("item_name").alias("item"), F.explode("hs_codes").alias("hs_code")).distinct()
    return rows.join(small(codes), "hs_code").groupBy("item", "ym").agg(
        F.sum("kg").alias("imp_kg"), F.sum("usd").alias("imp_usd"))


# ---------------------------------------------------------------- two-grade prices
def grade_ingest(raw: DataFrame) -> DataFrame:
    """Typed two-grade observations: date, grade name, price and no-trade flag."""
    grade = F.create_map(*[F.lit(x) for kv in GRADE_NAMES.items() for x in kv])
    return raw.select(
        T.date_from_parts("yyyy", "regday").alias("price_date"),
        F.trim("item").alias("item"),
        F.trim("county").alias("county"),
        F.trim("market").alias("market"),
        F.trim("kind").alias("kind"),
        F.try_element_at(grade, F.trim("rank")).alias("grade"),
        T.number_text("price").alias("price"),
        T.no_trade_flag("price").alias("no_trade"),
    )


# ---------------------------------------------------------------- requests of several pages
def page_requests(pages: DataFrame, page: str, keys: list[str], ok: Column, declared: Column, rows: Column) -> DataFrame:
    """One row per request: its keys, declared and received records, complete, current, and the payloads of its pages.

    Of a page fetched several times the last counts (ties: greatest payload).  A request is complete if all its pages
    are OK and hold the records that its lowest page declares; that page also gives the request its keys.  Of the complete requests with the same keys, the one
    fetched last is current (ties: largest request_id).  ok, declared and rows read a page's ``payload``.
    """
    good = is_json_object(F.col("payload")) & F.coalesce(ok, F.lit(False))
    last = pages.groupBy("request_id", page).agg(F.max(F.struct("fetched_at", "payload", *keys)).alias("p")) \
        .select("request_id", page, "p.*").withColumns({"ok": F.coalesce(good, F.lit(False)), "declared": declared.try_cast("bigint")}) \
        .withColumn("received", F.when(F.col("ok"), F.size(rows)).otherwise(0))
    requests = last.groupBy("request_id").agg(F.min(F.struct(page, "declared", *keys)).alias("first"), F.sum("received").alias("received"),
        F.bool_and("ok").alias("ok"), F.max("fetched_at").alias("fetched_at"), F.collect_list("payload").alias("payloads")) \
        .select("request_id", *[f"first.{k}" for k in (*keys, "declared")], "received", "ok", "fetched_at", "payloads")
    complete = F.col("ok") & F.coalesce(F.col("received") == F.col("declared"), F.lit(False))
    order = Window.partitionBy(*keys).orderBy(F.desc("complete"), F.desc("fetched_at"), F.desc("request_id"))
    return requests.withColumn("complete", complete).withColumn("current", F.col("complete") & (F.row_number().over(order) == 1)) \
        .drop("ok")


def incomplete_requests(requests: DataFrame) -> DataFrame:
    """The requests that lack pages or records, with what was declared and what came."""
    return requests.where(~F.col("complete")).drop("payloads", "complete", "current")


def current_pages(requests: DataFrame) -> DataFrame:
    """The payloads of the current requests, one row per page."""
    return requests.where("current").select(F.explode("payloads").alias("payload"))


# ---------------------------------------------------------------- shipments
_SHIPMENT_TEXT = {"spmt_ymd": "shipment_ymd", "whsl_mrkt_cd": "market_code", "whsl_mrkt_nm": "market_name", "corp_cd": "corp_code",
                  "corp_nm": "corp_name", "gds_lclsf_cd": "lclsf_code", "gds_lclsf_nm": "lclsf_name", "gds_mclsf_cd": "mclsf_code",
                  "gds_mclsf_nm": "mclsf_name", "gds_sclsf_cd": "sclsf_code", "gds_sclsf_nm": "sclsf_name", "unit_cd": "unit_code",
                  "unit_nm": "unit_name"}
_SHIPMENT_NUMBERS = {"unit_qty": "unit_qty", "avg_spmt_qty": "avg_shipment_qty", "avg_spmt_amt": "avg_shipment_amt"} | {
    f"ww{w}_bfr_avg_spmt_{m}": f"w{w}ago_shipment_{m}" for w in range(1, 5) for m in ("qty", "amt")}


def _shipment_rows() -> Column:
    return records(F.get_json_object("payload", "$.response.body.items.item"), string_struct(*_SHIPMENT_TEXT, *_SHIPMENT_NUMBERS))


def shipment_requests(pages: DataFrame) -> DataFrame:
    """The requests of landed shipment pages, one per day and market, as in :func:`page_requests`."""
    return page_requests(pages, "page_no", ["ship_ymd", "market_code"],
                         F.get_json_object("payload", "$.response.header.resultCode") == "00",
                         F.get_json_object("payload", "$.response.body.totalCount"), _shipment_rows())


def shipment_ingest(requests: DataFrame) -> DataFrame:
    """Typed daily shipments from the current requests; codes stay text, repeated records stay."""
    r = current_pages(requests).select(F.explode(_shipment_rows()).alias("r"))
    return r.select(F.try_to_date("r.spmt_ymd", "yyyyMMdd").alias("price_date"),
                    *[F.col(f"r.{k}").alias(v) for k, v in _SHIPMENT_TEXT.items()],
                    *[T.trimmed_number(F.col(f"r.{k}")).alias(v) for k, v in _SHIPMENT_NUMBERS.items()])


# ---------------------------------------------------------------- farm contracts
#: The node that holds the grid in a landed contract page.
CONTRACT_GRID = "Grid_contract_1"
# Feed fields by what they hold: farms, quantities and amounts, each applied for and contracted; prices per kg of the
# month and of the year; places, goods and packages.
CONTRACT_NUMBERS = {f"GROW_{stage}_{field}": f"{what}_{how}"
                    for stage, how in (("APLY", "applied"), ("CTRT", "contracted"))
                    for field, what in (("FARM_CNT", "farms"), ("QTY", "kg"), ("AMT", "won"))}
CONTRACT_NUMBERS |= {f"{span}_{field}": f"{period}_price_{what}" for span, period in (("PMM", "month"), ("PYY", "year"))
                     for field, what in (("AVGPRC", "mean"), ("HGPRC", "max"), ("LWPRC", "min"))}
CONTRACT_NUMBERS["PMM_STDDVTN"] = "month_price_spread"
CONTRACT_WORDS = {"CTPRVN_NM": "province", "CTNDCT_NM": "district", "ITEM_NM": "item", "ITEM_DTL_NM": "kind", "MART_ITEM_NM": "sold_as",
                  "VRTY_NM": "variety", "GRD_NM": "grade", "UNIT": "package", "UNIT_SZ": "package_size"}


def contract_requests(pages: DataFrame, grid_id: str = CONTRACT_GRID) -> DataFrame:
    """The requests of landed contract pages, one per province and month, as in :func:`page_requests`."""
    return page_requests(pages, "start_row", ["province", "base_ym"],
                         F.get_json_object("payload", f"$.{grid_id}.result.code") == "INFO-000",
                         F.get_json_object("payload", f"$.{grid_id}.totalCnt"),
                         records(F.get_json_object("payload", f"$.{grid_id}.row"), string_struct("CRTR_YM")))


def contract_ingest(grids: DataFrame, grid_id: str = CONTRACT_GRID) -> DataFrame:
    """Monthly farm contracts from the grids in ``payload``, one row per month, district, item, variety and grade.

    ``month`` is the first day of the contract month and ``registered_on`` the day of registration, NULL if invalid;
    what isn't a number is NULL.
    """
    fields = string_struct("CRTR_YM", "REG_DT", *CONTRACT_WORDS, *CONTRACT_NUMBERS)
    r = grids.select(F.explode(records(F.get_json_object("payload", f"$.{grid_id}.row"), fields)).alias("r"))
    day = F.trim("r.REG_DT")
    return r.select(F.try_to_date(F.trim("r.CRTR_YM"), "yyyyMM").alias("month"),
                    *[F.trim(f"r.{field}").alias(name) for field, name in CONTRACT_WORDS.items()],
                    F.coalesce(F.try_to_date(day, "yyyyMMdd"), F.try_to_date(F.substring(day, 1, 10))).alias("registered_on"),
                    *[T.trimmed_number(F.col(f"r.{field}")).alias(name) for field, name in CONTRACT_NUMBERS.items()])
