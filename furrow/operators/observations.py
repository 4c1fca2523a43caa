"""Market observations: the current view of the observation table and its quality audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Reference SQL (DuckDB dialect, over the raw tables as views) used by the tests.
# Current observations: the latest load per key; ties broken like the struct maximum above.
CURRENT_OBSERVATIONS_SQL = """
SELECT price_date, item, variety, region, market, unit_base, unit_raw, kindname_raw,
       price, unit_price, unit_qty, no_trade, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY price_date, item, market, kindname_raw
    ORDER BY loaded_at DESC NULLS LAST, price DESC NULLS LAST, unit_price DESC NULLS LAST,
             variety DESC NULLS LAST, region DESC NULLS LAST, unit_base DESC NULLS LAST,
             unit_raw DESC NULLS LAST, unit_qty DESC NULLS LAST, no_trade DESC NULLS LAST) AS rn
  FROM price_obs) ranked
WHERE rn = 1
"""

# Observation quality per market and variety, over the table as stored.
QUALITY_REPORT_SQL = """
SELECT market, variety, count(*)::BIGINT AS rows, count(price_date)::BIGINT AS dated_rows,
       count(price)::BIGINT AS priced_rows, min(price_date) AS first_date, max(price_date) AS last_date,
       100.0 * count(price) / count(*) AS valid_pct
FROM price_obs
GROUP BY market, variety
ORDER BY valid_pct, market, variety
"""

# No-trade rate per market, per item x market and per month, over the current observations.
NO_TRADE_PROFILE_SQL = f"""
WITH cur AS ({CURRENT_OBSERVATIONS_SQL}),
cells AS (SELECT 'market' AS level, market AS grp, item, price_date, coalesce(no_trade, false) AS nt FROM cur
          UNION ALL SELECT 'item_market', item || '|' || market, item, price_date, coalesce(no_trade, false) FROM cur
          UNION ALL SELECT 'month', CAST(month(price_date) AS VARCHAR), item, price_date, coalesce(no_trade, false)
          FROM cur)
SELECT level, grp, count(*)::BIGINT AS n, count(DISTINCT item)::BIGINT AS items,
       count(DISTINCT price_date)::BIGINT AS days, 100.0 * avg(nt::DOUBLE) AS no_trade_pct
FROM cells GROUP BY level, grp
"""

OBS_KEY = ("price_date", "item", "market", "kindname_raw")
OBS_COLUMNS = ("price_date", "item", "variety", "region", "market", "unit_base", "unit_raw", "kindname_raw",
               "price", "unit_price", "unit_qty", "no_trade", "loaded_at")
OBS_SCHEMA = ("price_date date, item string, variety string, region string, market string, unit_base string, unit_raw string, "
              "kindname_raw string, price double, unit_price double, unit_qty double, no_trade boolean, loaded_at timestamp")
# Candidate grains of the observation table checked by the duplicate audit.
CANDIDATE_KEYS = {
    "variety": ("price_date", "item", "market", "variety"),
    "kind": ("price_date", "item", "market", "kindname_raw"),
}
#: Observations that one task sorts: few enough to stay in its memory, whatever the size of the table.
ROWS_PER_TASK = 500_000


def _grain_audit_sql(name: str, key: tuple[str, ...]) -> str:
    others = [c for c in OBS_COLUMNS if c not in key]
    diff = ", ".join(f"(count(DISTINCT {c}) + CASE WHEN count({c}) < count(*) THEN 1 ELSE 0 END) >= 2 AS d_{c}"
                     for c in others)
    flags = ", ".join(f"CASE WHEN bool_or(n > 1 AND d_{c}) THEN '{c}' END" for c in others)
    return f"""
SELECT '{name}' AS key_name, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_keys,
       count_if(n > 1)::BIGINT AS dup_groups, coalesce(sum(CASE WHEN n > 1 THEN n END), 0)::BIGINT AS dup_rows,
       list_sort(list_filter([{flags}], lambda x: x IS NOT NULL)) AS differing
FROM (SELECT count(*) AS n, {diff} FROM price_obs GROUP BY {", ".join(key)}) g"""


# Reference SQL (DuckDB dialect): duplicate audit under the two candidate grains.
GRAIN_AUDIT_SQL = "\nUNION ALL\n".join(_grain_audit_sql(n, k) for n, k in CANDIDATE_KEYS.items()) + "\n"

def by_item_day(obs: DataFrame) -> DataFrame:
    """The observations with each item-day in one partition, in more partitions than usual when there are very many."""
    tasks = obs.count() // ROWS_PER_TASK
    usual = int(obs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return obs.repartition(*([tasks] if tasks > usual else []), "price_date", "item")


def price_obs_dedupe(obs: DataFrame) -> DataFrame:
    """One row per observation key: the latest load wins, identical rows count once.

    Rows still tied at the latest ``loaded_at`` keep the largest price (NULL lowest), then the largest
    unit price.  Rows are dealt by item and day before they are aggregated: each is sorted once, after the shuffle, and
    an item-day stays in one partition, so that daily aggregates of the result have little left to move.
    """
    rest = [c for c in OBS_COLUMNS if c not in OBS_KEY and c not in ("loaded_at", "price", "unit_price")]
    latest = by_item_day(obs).groupBy(*OBS_KEY).agg(
        F.max(F.struct("loaded_at", "price", "unit_price", *rest)).alias("_v"))
    return latest.select(*[F.col(c) if c in OBS_KEY else F.col(f"_v.{c}").alias(c) for c in OBS_COLUMNS])


def observation_versions(obs: DataFrame) -> DataFrame:
    """Every version of every observation, with ``known_until``, when a later load replaced it (NULL: never).

    At any moment at most one version of an observation is known: the one loaded by then and not yet replaced.  Rows
    loaded at the same time are decided as in :func:`price_obs_dedupe`.
    """
    rest = [c for c in OBS_COLUMNS if c not in OBS_KEY and c not in ("loaded_at", "price", "unit_price")]
    versions = obs.groupBy(*OBS_KEY, "loaded_at").agg(F.max(F.struct("price", "unit_price", *rest)).alias("v")) \
        .select(*OBS_KEY, "loaded_at", "v.*")
    return versions.withColumn("known_until", F.lead("loaded_at").over(Window.partitionBy(*OBS_KEY).orderBy("loaded_at")))


def quality_report(obs: DataFrame) -> DataFrame:
    """Per market and variety: rows, dated and priced rows, date span and valid share, worst first."""
    agg = obs.groupBy("market", "variety").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("price_date").alias("dated_rows"),
        F.count("price").alias("priced_rows"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
    )
    return agg.withColumn("valid_pct", 100.0 * F.col("priced_rows") / F.col("rows")) \
        .orderBy("valid_pct", "market", "variety")


def grain_audit(obs: DataFrame, candidates: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Duplicates under candidate keys and the non-key columns that differ inside duplicate groups.

    A column differs inside a group when its minimum and maximum differ, or when it mixes NULL and
    non-NULL values; both are partial aggregates, so no distinct counts are needed.
    """
    candidates = candidates or CANDIDATE_KEYS
    out = None
    for name, key in candidates.items():
        others = [c for c in obs.columns if c not in key]
        groups = obs.groupBy(*key).agg(
            F.count(F.lit(1)).alias("_n"),
            *[((F.min(c) != F.max(c)) | (F.bool_or(F.col(c).isNull()) & F.bool_or(F.col(c).isNotNull())))
              .alias(f"_d_{c}") for c in others],
        )
        dup = F.col("_n") > 1
        summary = groups.agg(
            F.sum("_n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count_if(dup).alias("dup_groups"),
            F.coalesce(F.sum(F.when(dup, F.col("_n"))), F.lit(0)).alias("dup_rows"),
            *[F.coalesce(F.bool_or(dup & F.col(f"_d_{c}")), F.lit(False)).alias(f"_d_{c}") for c in others],
        )
        differing = F.array_sort(F.array_compact(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in others])))
        row = summary.select(
            F.lit(name).alias("key_name"),
            F.col("rows").cast("bigint"), F.col("distinct_keys").cast("bigint"),
            F.col("dup_groups").cast("bigint"), F.col("dup_rows").cast("bigint"),
            differing.alias("differing"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def no_trade_profile(obs: DataFrame) -> DataFrame:
    """No-trade rate per market, per item x market and per calendar month, in one pass.

    Each row is expanded into its three (level, group) cells and aggregated once.
    """
    cells = F.array(
        F.struct(F.lit("market").alias("level"), F.col("market").alias("grp")),
        F.struct(F.lit("item_market").alias("level"), F.concat_ws("|", "item", "market").alias("grp")),
        F.struct(F.lit("month").alias("level"), F.month("price_date").cast("string").alias("grp")),
    )
    long = obs.select("item", "price_date", F.coalesce("no_trade", F.lit(False)).alias("nt"),
                      F.inline(cells))
    return long.groupBy("level", "grp").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("item").alias("items"),
        F.count_distinct("price_date").alias("days"),
        (100.0 * F.avg(F.col("nt").cast("double"))).alias("no_trade_pct"),
    )
