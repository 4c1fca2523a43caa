"""Market-panel statistics: item x market x day log prices and their cross-market structure.

The panel is built from raw observations with one partial aggregate (item, market, day, kind) that
collapses the fact rows; everything after works on that reduced panel.  Group effects are computed as
aggregates joined back (Catalyst broadcasts the small ones), not as windows over large groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions import keys as K
from furrow.functions import windows as W
from furrow.functions.quantiles import quantiles

from furrow.operators.dims import ITEM_NAME_MAP_SQL
from furrow.operators.observations import CURRENT_OBSERVATIONS_SQL
from furrow.sources.feeds import GRADE_INGEST_SQL
from furrow.session import checkpoint

MEDIAN = 0.5
MAD_SCALE = 1.4826


def _panel_sql(min_markets: int) -> str:
    """Reference SQL (DuckDB dialect) of the relative-price panel with a minimum market count."""
    return f"""
WITH cur AS ({CURRENT_OBSERVATIONS_SQL}),
names AS ({ITEM_NAME_MAP_SQL}),
obs AS (SELECT coalesce(n.item, c.item) AS item, c.market, c.price_date, c.kindname_raw, ln(c.unit_price) AS lp
        FROM cur c LEFT JOIN names n ON c.item = n.name
        WHERE c.no_trade = false AND c.price > 0 AND c.unit_base = 'kg' AND c.unit_price > 0),
kinds AS (SELECT item, market, price_date, kindname_raw, avg(lp) AS k FROM obs
          GROUP BY item, market, price_date, kindname_raw),
per_market AS (SELECT item, price_date, market, avg(k) AS m FROM kinds GROUP BY item, price_date, market),
counted AS (SELECT item, market, price_date, m, m - avg(m) OVER (PARTITION BY item, price_date) AS rel,
                   count(*) OVER (PARTITION BY item, price_date) AS n_markets
            FROM per_market)
SELECT item, market, price_date, m, rel, n_markets::BIGINT AS n_markets FROM counted WHERE n_markets >= {min_markets}
"""


# Reference SQL (DuckDB dialect) of the market-panel statistics.
RELATIVE_PRICE_PANEL_SQL = _panel_sql(4)

MARKET_PREMIUM_SQL = f"""
WITH panel AS ({_panel_sql(1)}),
a AS (SELECT item, market, avg(m) AS a FROM panel GROUP BY item, market)
SELECT item, market, 100.0 * (a - avg(a) OVER (PARTITION BY item)) AS premium FROM a
"""

MARKET_DISPERSION_SQL = f"""
WITH panel AS ({_panel_sql(4)}),
d AS (SELECT item, price_date, exp(max(m)) / exp(min(m)) AS ratio, stddev_samp(m) AS sd
      FROM panel GROUP BY item, price_date)
SELECT item, count(*)::BIGINT AS days, avg(ratio) AS mean_ratio, quantile_cont(ratio, 0.5) AS median_ratio,
       avg(sd) AS mean_sd, quantile_cont(sd, 0.5) AS median_sd
FROM d GROUP BY item
"""

ROBUST_ZSCORE_SQL = f"""
WITH panel AS ({_panel_sql(4)}),
x AS (SELECT market, price_date, avg(rel) AS x FROM panel GROUP BY market, price_date),
med AS (SELECT *, CASE WHEN count(x) OVER fr >= 20 THEN quantile_cont(x, 0.5) OVER fr END AS med
        FROM x WINDOW fr AS (PARTITION BY market ORDER BY price_date ROWS BETWEEN 30 PRECEDING AND 29 FOLLOWING)),
mad AS (SELECT *, CASE WHEN count(abs(x - med)) OVER fr >= 20 THEN quantile_cont(abs(x - med), 0.5) OVER fr END AS mad
        FROM med WINDOW fr AS (PARTITION BY market ORDER BY price_date ROWS BETWEEN 30 PRECEDING AND 29 FOLLOWING)),
z AS (SELECT market, price_date, x, CASE WHEN mad > 0 THEN (x - med) / (1.4826 * mad) END AS z FROM mad)
SELECT market, price_date, x, z, abs(z) >= 3 AS outlier FROM z
"""

ANOMALY_EPISODES_SQL = f"""
WITH z AS ({ROBUST_ZSCORE_SQL.strip()}),
s AS (SELECT market, price_date, z, CASE WHEN coalesce(outlier, false) THEN sign(z) ELSE 0 END AS st FROM z),
b AS (SELECT *, CASE WHEN st IS DISTINCT FROM lag(st) OVER (PARTITION BY market ORDER BY price_date)
                     THEN 1 ELSE 0 END AS brk FROM s),
r AS (SELECT *, sum(brk) OVER (PARTITION BY market ORDER BY price_date ROWS UNBOUNDED PRECEDING) AS run FROM b),
e AS (SELECT market, run, min(price_date) AS start, max(price_date) AS "end", count(*) AS days,
             any_value(st) AS st, avg(z) AS mean_z
      FROM r WHERE st <> 0 GROUP BY market, run)
SELECT market, start, "end", days::BIGINT AS days, CASE WHEN st > 0 THEN 'up' ELSE 'down' END AS direction, mean_z
FROM e WHERE days >= 5
"""


# Reference SQL (DuckDB dialect): spans of panel dates a market misses, merged when close.
OBSERVATION_GAPS_SQL = f"""
WITH cur AS ({CURRENT_OBSERVATIONS_SQL}),
panel_dates AS (SELECT DISTINCT price_date FROM cur),
seen AS (SELECT DISTINCT market, price_date FROM cur),
rng AS (SELECT market, min(price_date) AS lo, max(price_date) AS hi FROM seen GROUP BY market),
grid AS (SELECT r.market, p.price_date FROM rng r JOIN panel_dates p ON p.price_date BETWEEN r.lo AND r.hi),
cov AS (SELECT g.market, 100.0 * count(s.price_date) / count(*) AS coverage_pct
        FROM grid g LEFT JOIN seen s ON s.market = g.market AND s.price_date = g.price_date GROUP BY g.market),
missing AS (SELECT g.market, g.price_date FROM grid g
            WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.market = g.market AND s.price_date = g.price_date)),
gaps AS (SELECT *, date_diff('day', lag(price_date) OVER (PARTITION BY market ORDER BY price_date), price_date) AS gap
         FROM missing),
spans AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 4 THEN 1 ELSE 0 END)
                      OVER (PARTITION BY market ORDER BY price_date ROWS UNBOUNDED PRECEDING) AS span
          FROM gaps),
merged AS (SELECT market, span, min(price_date) AS start, max(price_date) AS "end" FROM spans GROUP BY market, span)
SELECT m.market, m.start, m."end", (date_diff('day', m.start, m."end") + 1)::BIGINT AS days, c.coverage_pct
FROM merged m JOIN cov c USING (market)
WHERE date_diff('day', m.start, m."end") + 1 >= 3
"""

# Reference SQL (DuckDB dialect): matched-pair discount of the low against the high grade.
GRADE_DISCOUNT_SQL = f"""
WITH g AS ({GRADE_INGEST_SQL}),
cells AS (SELECT item, county, market, kind, price_date,
                 avg(CASE WHEN grade = 'high' THEN price END) AS hi, avg(CASE WHEN grade = 'low' THEN price END) AS lo
          FROM g WHERE price > 0 AND no_trade = false AND price_date IS NOT NULL
          GROUP BY item, county, market, kind, price_date),
pairs AS (SELECT item, price_date, 1 - lo / hi AS loss FROM cells WHERE hi IS NOT NULL AND lo IS NOT NULL)
SELECT item, month(price_date)::INTEGER AS month, count(*)::BIGINT AS pairs, quantile_cont(loss, 0.5) AS median_loss,
       avg(loss) AS mean_loss, stddev_samp(loss) AS std_loss
FROM pairs GROUP BY item, month(price_date)
"""

# Reference SQL (DuckDB dialect): monthly gap of each market to the busiest market, and stability.
PARALLEL_TREND_SQL = f"""
WITH panel AS ({_panel_sql(1)}),
bench AS (SELECT market AS benchmark FROM panel GROUP BY market ORDER BY count(*) DESC, market LIMIT 1),
monthly AS (SELECT item, market, date_trunc('month', price_date) AS month, avg(m) AS mm
            FROM panel GROUP BY item, market, date_trunc('month', price_date)),
b AS (SELECT item, month, mm AS bm FROM monthly, bench WHERE market = benchmark),
gaps AS (SELECT o.item, o.market, o.mm - b.bm AS gap
         FROM monthly o JOIN b ON o.item = b.item AND o.month = b.month, bench WHERE o.market <> bench.benchmark),
per AS (SELECT item, market, count(*)::BIGINT AS months, avg(gap) AS mean_gap, stddev_samp(gap) AS sd_gap
        FROM gaps GROUP BY item, market)
SELECT *, CASE WHEN avg(sd_gap) OVER (PARTITION BY item) <> 0
            THEN abs(avg(mean_gap) OVER (PARTITION BY item)) / avg(sd_gap) OVER (PARTITION BY item) END AS stability
FROM per
"""

# Reference SQL (DuckDB dialect): largest total-variation distance between two markets' kind shares.
KIND_MIX_DISTANCE_SQL = f"""
WITH cur AS ({CURRENT_OBSERVATIONS_SQL}),
names AS ({ITEM_NAME_MAP_SQL}),
obs AS (SELECT coalesce(n.item, c.item) AS item, c.market, c.kindname_raw
        FROM cur c LEFT JOIN names n ON c.item = n.name
        WHERE c.no_trade = false AND c.price > 0 AND c.unit_base = 'kg' AND c.unit_price > 0),
cnt AS (SELECT item, market, kindname_raw, count(*) AS c FROM obs GROUP BY item, market, kindname_raw),
share AS (SELECT *, c / sum(c) OVER (PARTITION BY item, market) AS s FROM cnt),
markets AS (SELECT DISTINCT item, market FROM cnt),
pairs AS (SELECT a.item, a.market AS market_a, b.market AS market_b
          FROM markets a JOIN markets b ON a.item = b.item AND a.market < b.market),
overlap AS (SELECT a.item, a.market AS market_a, b.market AS market_b, sum(least(a.s, b.s)) AS ov
            FROM share a JOIN share b ON a.item = b.item AND a.kindname_raw = b.kindname_raw AND a.market < b.market
            GROUP BY a.item, a.market, b.market),
dist AS (SELECT p.*, 1 - coalesce(o.ov, 0.0) AS distance FROM pairs p LEFT JOIN overlap o USING (item, market_a, market_b))
SELECT item, market_a, market_b, distance, distance > 0.10 AS flagged
FROM (SELECT *, row_number() OVER (PARTITION BY item ORDER BY distance DESC, market_a, market_b) AS r FROM dist) x
WHERE r = 1
"""

def panel_rows(obs: DataFrame) -> DataFrame:
    """Traded (no_trade false), positive, per-kg observations with lp = ln(unit price)."""
    return obs.filter((F.col("no_trade") == F.lit(False)) & (F.col("price") > 0) & (F.col("unit_base") == "kg")
                      & (F.col("unit_price") > 0)) \
        .withColumn("lp", F.ln("unit_price"))


def relative_price_panel(obs: DataFrame, min_markets: int = 4) -> DataFrame:
    """m = mean over kinds of the mean lp per kind; rel = m minus the item-day mean over markets."""
    # One exchange on (item, price_date) serves the kind means, the market means and the item-day window.
    kinds = panel_rows(obs).repartition("item", "price_date") \
        .groupBy("item", "market", "price_date", "kindname_raw").agg(F.avg("lp").alias("_k"))
    per_market = kinds.groupBy("item", "price_date", "market").agg(F.avg("_k").alias("m"))
    day = Window.partitionBy("item", "price_date")
    out = per_market.withColumns({"n_markets": F.count(F.lit(1)).over(day), "_mean": F.avg("m").over(day)})
    return out.filter(F.col("n_markets") >= min_markets).select(
        "item", "market", "price_date", "m", (F.col("m") - F.col("_mean")).alias("rel"),
        F.col("n_markets").cast("bigint"))


def market_dispersion(panel: DataFrame) -> DataFrame:
    """Per item-day: max/min price ratio and std of m; summarised per item by mean and median."""
    day = panel.groupBy("item", "price_date").agg(
        (F.exp(F.max("m")) / F.exp(F.min("m"))).alias("ratio"), F.stddev_samp("m").alias("sd"))
    return day.groupBy("item").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.avg("ratio").alias("mean_ratio"), F.percentile("ratio", MEDIAN).alias("median_ratio"),
        F.avg("sd").alias("mean_sd"), F.percentile("sd", MEDIAN).alias("median_sd"))


def market_premium(panel: DataFrame) -> DataFrame:
    """100 x (mean m of the market minus the unweighted mean of market means) per item."""
    a = panel.groupBy("item", "market").agg(F.avg("m").alias("a"))
    return a.select("item", "market",
                    (100.0 * (F.col("a") - F.avg("a").over(Window.partitionBy("item")))).alias("premium"))


def busiest_market(panel: DataFrame) -> DataFrame:
    counts = panel.groupBy("market").agg(F.count(F.lit(1)).alias("n"))
    return K.latest_per_key(counts.withColumn("_k", F.lit(1)), ["_k"], [F.col("n").desc(), F.col("market")]) \
        .select(F.col("market").alias("benchmark"))


def parallel_trend(panel: DataFrame, benchmark: str | None = None) -> DataFrame:
    """Monthly mean log-price gap of each market to a benchmark market, and the gap's stability."""
    monthly = panel.groupBy("item", "market", F.trunc("price_date", "month").alias("month")) \
        .agg(F.avg("m").alias("mm"))
    bench = busiest_market(panel) if benchmark is None else \
        panel.sparkSession.createDataFrame([(benchmark,)], "benchmark string")
    b = monthly.join(F.broadcast(bench), monthly["market"] == bench["benchmark"]) \
        .select("item", "month", F.col("mm").alias("_bm"))
    others = monthly.join(F.broadcast(bench), monthly["market"] != bench["benchmark"]).drop("benchmark")
    gaps = others.join(b, ["item", "month"]).withColumn("gap", F.col("mm") - F.col("_bm"))
    per = gaps.groupBy("item", "market").agg(
        F.count(F.lit(1)).cast("bigint").alias("months"), F.avg("gap").alias("mean_gap"),
        F.stddev_samp("gap").alias("sd_gap"))
    w = Window.partitionBy("item")
    return per.withColumn("stability", F.try_divide(F.abs(F.avg("mean_gap").over(w)), F.avg("sd_gap").over(w)))


def kind_mix_distance(obs: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Largest total-variation distance between two markets' kind shares, per item.

    TV(a, b) = 1 - sum over kinds of min(share_a, share_b), so only kinds present in both markets are
    joined; market pairs come from the per-item market list, whose size does not grow with the rows.
    """
    rows = panel_rows(obs)
    cnt = rows.groupBy("item", "market", "kindname_raw").agg(F.count(F.lit(1)).alias("c"))
    share = cnt.withColumn("s", F.col("c") / F.sum("c").over(Window.partitionBy("item", "market")))
    a, b = share.alias("a"), share.alias("b")
    common = a.join(b, (F.col("a.item") == F.col("b.item")) & (F.col("a.kindname_raw") == F.col("b.kindname_raw"))
                    & (F.col("a.market") < F.col("b.market"))) \
        .groupBy(F.col("a.item").alias("item"), F.col("a.market").alias("market_a"),
                 F.col("b.market").alias("market_b")) \
        .agg(F.sum(F.least(F.col("a.s"), F.col("b.s"))).alias("_overlap"))
    markets = cnt.select("item", "market").distinct()
    ma, mb = markets.alias("ma"), markets.alias("mb")
    pairs = ma.join(mb, (F.col("ma.item") == F.col("mb.item")) & (F.col("ma.market") < F.col("mb.market"))) \
        .select(F.col("ma.item").alias("item"), F.col("ma.market").alias("market_a"),
                F.col("mb.market").alias("market_b"))
    dist = pairs.join(common, ["item", "market_a", "market_b"], "left") \
        .withColumn("distance", 1 - F.coalesce("_overlap", F.lit(0.0)))
    best = K.latest_per_key(dist, ["item"], [F.col("distance").desc(), F.col("market_a"), F.col("market_b")])
    return best.select("item", "market_a", "market_b", "distance", (F.col("distance") > threshold).alias("flagged"))


def market_index(panel: DataFrame) -> DataFrame:
    return panel.groupBy("market", "price_date").agg(F.avg("rel").alias("x"))


def robust_zscore(panel: DataFrame, half: int = 30, min_count: int = 20, cut: float = 3.0) -> DataFrame:
    """z = (x - rolling median) / (1.4826 x rolling MAD) on centred frames of each market's index.

    MAD is the rolling median of every row's distance from its own rolling median, so it takes a
    second window pass over the first one's output.
    """
    x = market_index(panel)
    frame = W.series("market").rowsBetween(-half, half - 1)
    med = x.withColumn("med", W.rolling_median(F.col("x"), frame, min_count))
    dev = med.withColumn("_dev", F.abs(F.col("x") - F.col("med")))
    mad = dev.withColumn("mad", W.rolling_median(F.col("_dev"), frame, min_count))
    z = F.when(F.col("mad") > 0, (F.col("x") - F.col("med")) / (MAD_SCALE * F.col("mad")))
    return mad.select("market", "price_date", "x", z.alias("z")) \
        .withColumn("outlier", F.abs("z") >= cut)


def anomaly_episodes(z: DataFrame, min_len: int = 5) -> DataFrame:
    """Maximal runs of consecutive same-sign outlier rows per market, at least ``min_len`` long."""
    state = F.when(F.coalesce(F.col("outlier"), F.lit(False)), F.signum("z")).otherwise(F.lit(0.0))
    s = z.withColumn("_s", state)
    w = W.series("market")
    s = s.withColumn("_brk", F.col("_s") != F.lag("_s", 1).over(w))
    runs = K.run_ids(s, ["market"], "price_date", F.col("_brk"), "_run").filter(F.col("_s") != 0)
    ep = runs.groupBy("market", "_run").agg(
        F.min("price_date").alias("start"), F.max("price_date").alias("end"),
        F.count(F.lit(1)).cast("bigint").alias("days"), F.first("_s").alias("_sign"), F.avg("z").alias("mean_z"))
    return ep.filter(F.col("days") >= min_len).select(
        "market", "start", "end", "days",
        F.when(F.col("_sign") > 0, "up").otherwise("down").alias("direction"), "mean_z")


def episode_breadth(episodes: DataFrame, panel: DataFrame, lookback_days: int = 90, move: float = 0.05,
                    min_items: int = 3) -> DataFrame:
    """Per episode and item: median rel inside the episode minus the median over the 90 days before.

    An episode is market-wide when at least ``min_items`` items moved by ``move`` in its direction.
    Episodes join the panel on market with a date-range condition.
    """
    e = episodes.select("market", "start", "end", "direction")
    p = panel.select("market", "item", "price_date", "rel")
    j = p.join(K.small(e), (p["market"] == e["market"])
               & p["price_date"].between(F.date_sub(e["start"], lookback_days), e["end"])).drop(e["market"])
    inside = F.col("price_date") >= F.col("start")
    per = j.groupBy("market", "start", "direction", "item").agg(
        F.percentile(F.when(inside, F.col("rel")), MEDIAN).alias("med_in"),
        F.percentile(F.when(~inside, F.col("rel")), MEDIAN).alias("med_before"))
    per = per.withColumn("change", F.col("med_in") - F.col("med_before"))
    sign = F.when(F.col("direction") == "up", 1.0).otherwise(-1.0)
    per = per.withColumn("moved", F.coalesce(sign * F.col("change") >= move, F.lit(False)))
    w = Window.partitionBy("market", "start")
    return per.withColumn("items_moved", F.count_if("moved").over(w).cast("bigint")) \
        .withColumn("market_wide", F.col("items_moved") >= min_items)


def observation_gaps(obs: DataFrame, merge_days: int = 4, min_span: int = 3) -> DataFrame:
    """Spans where a market misses dates seen elsewhere, merged when close, with the market's coverage."""
    panel_dates = obs.select("price_date").distinct()
    seen = obs.select("market", "price_date").distinct()
    rng = seen.groupBy("market").agg(F.min("price_date").alias("lo"), F.max("price_date").alias("hi"))
    grid = panel_dates.join(K.small(rng), F.col("price_date").between(F.col("lo"), F.col("hi")))
    cov = grid.join(seen, ["market", "price_date"], "left") \
        .groupBy("market").agg(F.count(F.lit(1)).alias("_panel"))
    cov = cov.join(seen.groupBy("market").agg(F.count(F.lit(1)).alias("_own")), "market") \
        .select("market", (100.0 * F.col("_own") / F.col("_panel")).alias("coverage_pct"))
    missing = grid.select("market", "price_date").join(seen, ["market", "price_date"], "left_anti")
    w = W.series("market")
    gap = F.date_diff("price_date", F.lag("price_date", 1).over(w))
    spans = K.run_ids(missing.withColumn("_gap", gap), ["market"], "price_date", F.col("_gap") > merge_days, "_span")
    out = spans.groupBy("market", "_span").agg(F.min("price_date").alias("start"), F.max("price_date").alias("end"))
    out = out.withColumn("days", (F.date_diff("end", "start") + 1).cast("bigint")).filter(F.col("days") >= min_span)
    return out.join(cov, "market").select("market", "start", "end", "days", "coverage_pct")


def holiday_ends(calendar: DataFrame) -> DataFrame:
    """Last day of each run of major-holiday dates, with the holiday's name."""
    w = Window.orderBy("cal_date")
    c = calendar.select("cal_date", "is_major_holiday", "holiday_name") \
        .withColumn("_next", F.lead("is_major_holiday", 1).over(w))
    return c.filter(F.col("is_major_holiday") & ~F.coalesce(F.col("_next"), F.lit(False))) \
        .select(F.col("cal_date").alias("holiday_end"), "holiday_name")


def holiday_event_study(z: DataFrame, calendar: DataFrame, post_days: int = 14, base_from: int = 30,
                        base_to: int = 90, pre_days: int = 10) -> DataFrame:
    """|z| per market on each day offset [-pre, post] around the end of a major holiday, against the market's own mean |z|
    over the offsets (base_from, base_to].  Offset 0 is the holiday's last day.

    Holidays are exploded into their day offsets (a fixed-size table) and joined on the date, so the
    range condition becomes an equi-join.
    """
    offs = holiday_ends(calendar).select(
        "holiday_end", "holiday_name", F.explode(F.sequence(F.lit(-pre_days), F.lit(base_to))).alias("offset")) \
        .withColumn("price_date", F.date_add("holiday_end", F.col("offset")))
    after = Window.partitionBy("market", "holiday_end")
    j = z.join(F.broadcast(offs), "price_date").withColumn("abs_z", F.abs("z"))
    j = j.withColumn("base_abs_z", F.avg(F.when(F.col("offset") > base_from, F.col("abs_z"))).over(after))
    return j.filter(F.col("offset") <= post_days).select(
        "holiday_end", "holiday_name", "market", "offset", "abs_z", "base_abs_z",
        F.try_divide("abs_z", "base_abs_z").alias("ratio"), F.coalesce("outlier", F.lit(False)).alias("outlier"))


def balanced_panel(panel: DataFrame, markets: int = 5) -> DataFrame:
    """The rows of the ``markets`` markets with the most item-days, on the item-days that all of them report.

    On an unbalanced panel a day with one market has no spread at all, which would understate the market's share.
    """
    main = panel.groupBy("market").agg(F.count(F.lit(1)).alias("_days")) \
        .orderBy(F.col("_days").desc(), "market").limit(markets).select("market")
    present = F.count(F.lit(1)).over(Window.partitionBy("item", "price_date"))
    return panel.join(F.broadcast(main), "market").withColumn("_present", present) \
        .join(F.broadcast(main.agg(F.count(F.lit(1)).alias("_all"))), F.col("_present") == F.col("_all")) \
        .select(*panel.columns)


def _demean(df: DataFrame, value: str, keys: list[str], effect: str) -> DataFrame:
    """Subtract the group mean of ``value`` (kept as ``effect``); the result is checkpointed.

    Each step reads its input twice (aggregate and join back), so chained steps would double the
    plan every time; writing each step to the checkpoint folder keeps the lineage linear.
    """
    means = df.groupBy(*keys).agg(F.avg(value).alias(effect))
    return checkpoint(df.join(means, keys).withColumn(value, F.col(value) - F.col(effect)))


VARIANCE_STEPS = (("item", ["item"]), ("item_date", ["item", "price_date"]), ("market", ["market"]),
                  ("item_market", ["item", "market"]), ("market_date", ["market", "price_date"]))


def variance_decomposition(panel: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Shares of variance from item, item x date, market, item x market, market x date and residual.

    Sequential demeaning with group means as aggregates joined back; run on levels (m) and on
    changes of m within (item, market) where consecutive rows are at most ``max_gap_days`` apart.
    Both series are stacked under a ``value`` tag and demeaned together, one checkpoint per step.
    """
    w = Window.partitionBy("item", "market").orderBy("price_date")
    changes = panel.withColumn("_gap", F.date_diff("price_date", F.lag("price_date", 1).over(w))) \
        .withColumn("v", F.col("m") - F.lag("m", 1).over(w)) \
        .filter((F.col("_gap") <= max_gap_days) & F.col("v").isNotNull())
    cols = ["value", "item", "market", "price_date", "v"]
    d = panel.select(F.lit("level").alias("value"), "item", "market", "price_date", F.col("m").alias("v")) \
        .unionByName(changes.select(F.lit("change").alias("value"), *cols[1:])) \
        .withColumn("_total", F.col("v"))
    for name, keys in VARIANCE_STEPS:
        d = _demean(d, "v", ["value"] + keys, f"_e_{name}")
    names = [n for n, _ in VARIANCE_STEPS] + ["residual"]
    agg = d.groupBy("value").agg(F.var_samp("_total").alias("_tot"),
                                 *[F.var_samp(f"_e_{n}").alias(n) for n, _ in VARIANCE_STEPS],
                                 F.var_samp("v").alias("residual"))
    pairs = ", ".join(f"'{n}', {n}" for n in names)
    return agg.selectExpr("value", "_tot", f"stack({len(names)}, {pairs}) as (component, variance)") \
        .select("value", "component", "variance",
                (100.0 * F.try_divide(F.col("variance"), F.col("_tot"))).alias("share_pct"))


def item_variance_shares(panel: DataFrame, min_days: int = 200) -> DataFrame:
    """Per item: common (date), fixed-market and idiosyncratic shares of the variance of m."""
    days = panel.groupBy("item").agg(F.count_distinct("price_date").alias("days"))
    keep = days.filter(F.col("days") >= min_days)
    d = panel.join(keep, "item").select("item", "market", "price_date", "days", F.col("m").alias("v"))
    d = _demean(d, "v", ["item"], "_mean").withColumn("_total", F.col("v"))
    d = _demean(d, "v", ["item", "price_date"], "_common")
    d = _demean(d, "v", ["item", "market"], "_market")
    agg = d.groupBy("item", "days").agg(F.var_samp("_total").alias("_t"), F.var_samp("_common").alias("_c"),
                                        F.var_samp("_market").alias("_m"), F.var_samp("v").alias("_i"))
    return agg.select("item", F.col("days").cast("bigint"),
                      (100.0 * F.try_divide(F.col("_c"), F.col("_t"))).alias("common_pct"),
                      (100.0 * F.try_divide(F.col("_m"), F.col("_t"))).alias("market_pct"),
                      (100.0 * F.try_divide(F.col("_i"), F.col("_t"))).alias("idio_pct"))


def grade_discount(grades: DataFrame) -> DataFrame:
    """Matched-pair discount of the low grade against the high grade, per item and month.

    Both grades of a cell come out of one grouped aggregate (a pivot without a pivot table).
    """
    g = grades.filter((F.col("price") > 0) & (F.col("no_trade") == F.lit(False)) & F.col("price_date").isNotNull())
    cells = g.groupBy("item", "county", "market", "kind", "price_date").agg(
        F.avg(F.when(F.col("grade") == "high", F.col("price"))).alias("_hi"),
        F.avg(F.when(F.col("grade") == "low", F.col("price"))).alias("_lo"))
    pairs = cells.filter(F.col("_hi").isNotNull() & F.col("_lo").isNotNull()) \
        .withColumn("loss", 1 - F.col("_lo") / F.col("_hi"))
    pairs = pairs.select("item", F.month("price_date").cast("int").alias("month"), "loss")
    sums = pairs.groupBy("item", "month").agg(F.count(F.lit(1)).cast("bigint").alias("pairs"), F.avg("loss").alias("mean_loss"),
                                              F.stddev_samp("loss").alias("std_loss"))
    medians = quantiles(pairs, {"median_loss": (F.col("loss"), MEDIAN)}, ("item", "month"))
    return sums.alias("s").join(medians.alias("m"), F.expr("s.item <=> m.item and s.month <=> m.month")) \
        .select("s.item", "s.month", "pairs", "median_loss", "mean_loss", "std_loss")
