"""Live signals: the append-only signal log, its outcomes once prices arrive, and track records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.operators.metrics import with_period
from furrow.operators.cohorts import ITEM_COHORTS_SQL
from furrow.operators.dims import canonical_items
from furrow.operators.mart import DAILY_PRICE_SQL, counted_observations
from furrow.operators.observations import observation_versions
from furrow.operators.panel import GRADE_DISCOUNT_SQL
from furrow.functions.keys import small

# Reference SQL (DuckDB dialect) of the signal outcomes: last run per key, the price `horizon`
# trading rows later, and whether the direction was right.
SIGNAL_OUTCOMES_SQL = f"""
WITH daily AS ({DAILY_PRICE_SQL}),
numbered AS (
  SELECT item, price_date, price_kg_avg, row_number() OVER (PARTITION BY item ORDER BY price_date) AS rn
  FROM daily),
runs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY price_date, item
                                 ORDER BY predicted_at DESC, model_version DESC) AS r
    FROM signal_log) ranked
  WHERE r = 1)
SELECT s.predicted_at, s.price_date, s.item, s.price_kg_avg, s.prob_up, s.confidence, s.signal, s.threshold,
       s.storage_days, s.is_storable, s.spec_version, s.model_version, s.train_end, s.train_rows, s.horizon,
       later.price_kg_avg AS realized_price,
       later.price_kg_avg > s.price_kg_avg AS actual_up,
       (s.prob_up > 0.5) = (later.price_kg_avg > s.price_kg_avg) AS direction_correct
FROM runs s
LEFT JOIN numbered here ON here.item = s.item AND here.price_date = s.price_date
LEFT JOIN numbered later ON later.item = s.item AND later.rn = here.rn + s.horizon
"""

# Reference SQL (DuckDB dialect): confidence and accuracy per year, at two thresholds.
SIGNAL_STABILITY_SQL = f"""
WITH o AS (SELECT year(price_date)::INT AS year, price_date, item, direction_correct, abs(prob_up - 0.5) AS sure
           FROM ({SIGNAL_OUTCOMES_SQL}) x WHERE actual_up IS NOT NULL)
SELECT year, t AS threshold, count(DISTINCT price_date)::BIGINT AS days, count(*)::BIGINT AS n,
       count(*) FILTER (sure >= t)::BIGINT AS n_confident, 100.0 * count(*) FILTER (sure >= t) / count(*) AS coverage,
       100.0 * avg(direction_correct::INT) FILTER (sure >= t) AS accuracy,
       count(DISTINCT item) FILTER (sure >= t)::BIGINT AS items
FROM o, (VALUES (0.2::DOUBLE), (0.3::DOUBLE)) v(t) GROUP BY year, t
"""

# Reference SQL (DuckDB dialect): newest signals per item, grouped and ranked by confidence.
LATEST_SIGNALS_SQL = """
WITH newest AS (SELECT max(price_date) AS d FROM signal_log),
runs AS (
  SELECT * FROM (
    SELECT l.*, row_number() OVER (PARTITION BY item ORDER BY predicted_at DESC, model_version DESC) AS r
    FROM signal_log l JOIN newest ON l.price_date = newest.d) ranked
  WHERE r = 1)
SELECT price_date, item, signal, prob_up, confidence, is_storable,
       CASE WHEN signal = 'abstain' THEN 'abstain'
            WHEN signal = 'hold' AND is_storable IS NOT TRUE THEN 'not_storable'
            ELSE 'actionable' END AS grp,
       row_number() OVER (ORDER BY confidence DESC, item ASC)::INTEGER AS rnk
FROM runs
"""

# Reference SQL (DuckDB dialect): live track record per spec over the last 180 days.
LIVE_SCORE_SQL = f"""
WITH o AS ({SIGNAL_OUTCOMES_SQL}),
recent AS (SELECT o.* FROM o, (SELECT max(price_date) AS d FROM o) nw
           WHERE o.price_date >= CAST(nw.d - INTERVAL 180 DAY AS DATE))
SELECT spec_version, count(DISTINCT model_version)::BIGINT AS refits, count(*)::BIGINT AS predictions,
       count(actual_up)::BIGINT AS scored,
       100 * avg(CASE WHEN actual_up IS NOT NULL THEN direction_correct::INTEGER END) AS accuracy,
       100 * avg(CASE WHEN actual_up IS NOT NULL AND confidence >= threshold
                      THEN direction_correct::INTEGER END) AS confident_accuracy,
       min(price_date) AS first_date, max(price_date) AS last_date
FROM recent
GROUP BY spec_version
"""

# Reference SQL (DuckDB dialect): running accuracy by date over scored signals.
CUMULATIVE_ACCURACY_SQL = f"""
WITH o AS ({SIGNAL_OUTCOMES_SQL}),
d AS (SELECT price_date, count(*) AS n, count_if(direction_correct) AS correct
      FROM o WHERE actual_up IS NOT NULL GROUP BY price_date)
SELECT price_date, n::BIGINT AS n, correct::BIGINT AS correct,
       sum(n) OVER (ORDER BY price_date)::BIGINT AS cum_n,
       sum(correct) OVER (ORDER BY price_date)::BIGINT AS cum_correct,
       100.0 * sum(correct) OVER (ORDER BY price_date) / sum(n) OVER (ORDER BY price_date) AS cum_accuracy
FROM d
"""

# Reference SQL (DuckDB dialect): the eight decision metrics of the scored live signals at 0.20.
SCORECARD_SQL = f"""
WITH o AS ({SIGNAL_OUTCOMES_SQL}),
s AS (SELECT item, price_date, price_kg_avg AS price, realized_price AS future, prob_up AS p,
             actual_up::INTEGER AS up, abs(prob_up - 0.5) >= 0.20 AS confident
      FROM o WHERE actual_up IS NOT NULL),
d AS (SELECT *, ((p > 0.5)::INTEGER = up) AS correct, (p > 0.5 AND confident) AS held,
             greatest(least(p, 1 - 1e-15), 1e-15) AS pc FROM s),
r AS (SELECT *, CASE WHEN held THEN future ELSE price END AS realized FROM d)
SELECT count(*)::BIGINT AS n,
       100 * avg(correct::DOUBLE) AS accuracy,
       100 * avg(CASE WHEN confident THEN correct::DOUBLE END) AS confident_accuracy,
       100 * avg(confident::DOUBLE) AS coverage,
       (avg(realized) / avg(price) - 1) * 100 AS gain_pct,
       CASE WHEN avg(held::DOUBLE) > 0 THEN (avg(realized) / avg(price) - 1) * 100 / avg(held::DOUBLE) END
         AS breakeven_pct,
       CASE WHEN date_diff('day', min(price_date), max(price_date)) > 0
            THEN count_if(held) / (date_diff('day', min(price_date), max(price_date)) / 365.25)
                 / count(DISTINCT item) END AS holds_per_item_year,
       avg((p - up) * (p - up)) AS brier,
       -avg(up * ln(pc) + (1 - up) * ln(1 - pc)) AS log_loss
FROM r
"""

# Scored live signals as a reference-SQL fragment (DuckDB dialect): outcome known, with the
# scoring names, the half-year period and the confidence flags at 0.20.
_SCORED_SQL = f"""
o AS ({SIGNAL_OUTCOMES_SQL}),
sc AS (SELECT item, price_date, price_kg_avg AS price, realized_price AS future, prob_up AS p, actual_up AS up,
              CAST(year(price_date) AS VARCHAR) || CASE WHEN month(price_date) <= 6 THEN 'H1' ELSE 'H2' END
                AS period,
              abs(prob_up - 0.5) AS confidence, abs(prob_up - 0.5) >= 0.20 AS confident,
              ((prob_up > 0.5) = actual_up) AS correct
       FROM o WHERE actual_up IS NOT NULL)"""

# Reference SQL (DuckDB dialect): accuracy overall, per half-year and per item.
ACCURACY_BREAKDOWN_SQL = f"""
WITH {_SCORED_SQL},
g AS (SELECT 'all' AS level, 'all' AS grp, * FROM sc
      UNION ALL SELECT 'period', period, * FROM sc
      UNION ALL SELECT 'item', item, * FROM sc)
SELECT level, grp, count(*)::BIGINT AS n, count_if(confident)::BIGINT AS n_confident,
       100 * avg(correct::DOUBLE) AS accuracy, 100 * avg(CASE WHEN confident THEN correct::DOUBLE END)
         AS confident_accuracy, 100 * avg(up::DOUBLE) AS up_rate
FROM g GROUP BY level, grp
"""

# Reference SQL (DuckDB dialect): confident rows per calendar month and their hold share.
CONFIDENT_BY_MONTH_SQL = f"""
WITH {_SCORED_SQL}
SELECT month(price_date)::INTEGER AS month, count(*)::BIGINT AS n_confident, 100 * avg((p > 0.5)::DOUBLE) AS hold_pct
FROM sc WHERE confident GROUP BY month(price_date)
"""

# Reference SQL (DuckDB dialect): 25 equal confidence bins on [0, 0.5], last bin closed, empty bins kept.
CONFIDENCE_HISTOGRAM_SQL = f"""
WITH {_SCORED_SQL},
b0 AS (SELECT confidence AS c, CAST(floor(confidence / 0.02) AS INTEGER) AS k FROM sc),
b AS (SELECT CASE WHEN c < k * 0.02 THEN k - 1 WHEN c >= (k + 1) * 0.02 THEN k + 1 ELSE k END AS k FROM b0),
counts AS (SELECT CASE WHEN k = 25 THEN 24 ELSE k END AS bin, count(*) AS n FROM b
           WHERE k BETWEEN 0 AND 25 GROUP BY 1),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range(25))
SELECT g.bin, g.bin * 0.02 AS lo, (g.bin + 1) * 0.02 AS hi, (g.bin * 0.02 + (g.bin + 1) * 0.02) / 2 AS mid,
       coalesce(c.n, 0)::BIGINT AS n
FROM grid g LEFT JOIN counts c ON c.bin = g.bin
"""

# Reference SQL (DuckDB dialect): value of waiting for sellers and buyers against always waiting.
TIMING_VALUE_SQL = f"""
WITH {_SCORED_SQL},
sides AS (SELECT 'seller' AS side, (p > 0.5 AND confident) AS wait, * FROM sc
          UNION ALL SELECT 'buyer', (p < 0.5 AND confident), * FROM sc),
g AS (SELECT item AS grp, * FROM sides UNION ALL SELECT 'ALL', * FROM sides),
a AS (SELECT side, grp, count(*) AS n, 100 * avg(wait::DOUBLE) AS wait_pct,
             sum(CASE WHEN wait THEN future ELSE price END) AS sw, sum(future) AS sf, sum(price) AS sp
      FROM g GROUP BY side, grp)
SELECT side, grp, n::BIGINT AS n, wait_pct,
       CASE WHEN side = 'seller' THEN (sw / sp - 1) * 100 ELSE (1 - sw / sp) * 100 END AS value_pct,
       CASE WHEN side = 'seller' THEN (sf / sp - 1) * 100 ELSE (1 - sf / sp) * 100 END AS always_pct
FROM a
"""

# Reference SQL (DuckDB dialect): precision, recall and base rate of the 10% spike alarm.
SPIKE_ALARM_SQL = f"""
WITH {_SCORED_SQL},
t AS (SELECT * FROM (VALUES (0.4), (0.5), (0.6), (0.7), (0.8)) v(t)),
d AS (SELECT t.t, sc.p > t.t AS alarm, ln(future / price) > ln(1.1) AS spike FROM sc, t),
a AS (SELECT t, count_if(alarm) AS alarms, count_if(spike) AS spikes, count_if(alarm AND spike) AS hit,
             count(*) AS n FROM d GROUP BY t)
SELECT CAST(t AS DOUBLE) AS t, alarms::BIGINT AS alarms, spikes::BIGINT AS spikes,
       hit / greatest(alarms, 1) AS precision, hit / greatest(spikes, 1) AS recall, spikes / n AS base_rate
FROM a
"""

# Scorecard aggregates over a relation r(level, grp, members, ...) of derived rows, as SQL text.
_CARD_AGGS_SQL = """count(*)::BIGINT AS n,
       100 * avg(correct::DOUBLE) AS accuracy,
       100 * avg(CASE WHEN confident THEN correct::DOUBLE END) AS confident_accuracy,
       100 * avg(confident::DOUBLE) AS coverage,
       (avg(realized) / avg(price) - 1) * 100 AS gain_pct,
       CASE WHEN avg(held::DOUBLE) > 0 THEN (avg(realized) / avg(price) - 1) * 100 / avg(held::DOUBLE) END
         AS breakeven_pct,
       CASE WHEN date_diff('day', min(price_date), max(price_date)) > 0 AND any_value(members) > 0
            THEN count_if(held) / (date_diff('day', min(price_date), max(price_date)) / 365.25)
                 / any_value(members) END AS holds_per_item_year,
       avg((p - y) * (p - y)) AS brier,
       -avg(y * ln(pc) + (1 - y) * ln(1 - pc)) AS log_loss"""

# Reference SQL (DuckDB dialect): scorecard per item and per cohort (declared cohort size).
COHORT_SCORECARD_SQL = f"""
WITH {_SCORED_SQL},
coh AS ({ITEM_COHORTS_SQL}),
size AS (SELECT cohort, count(*) AS sz FROM coh GROUP BY cohort),
r AS (SELECT *, (p > 0.5 AND confident) AS held, up::INTEGER AS y, greatest(least(p, 1 - 1e-15), 1e-15) AS pc,
             CASE WHEN p > 0.5 AND confident THEN future ELSE price END AS realized
      FROM sc),
g AS (SELECT 'item' AS level, item AS grp, 1 AS members, r.* FROM r
      UNION ALL
      SELECT 'cohort', c.cohort, s.sz, r.* FROM r JOIN coh c ON c.item = r.item JOIN size s ON s.cohort = c.cohort)
SELECT level, grp, {_CARD_AGGS_SQL}
FROM g GROUP BY level, grp
"""

# Reference SQL (DuckDB dialect): coverage, accuracy, gain and break-even per cohort and threshold,
# while the cohort keeps at least 50 confident rows.
CONFIDENCE_SWEEP_SQL = f"""
WITH {_SCORED_SQL},
coh AS ({ITEM_COHORTS_SQL}),
t AS (SELECT CAST(t AS DOUBLE) AS t FROM (VALUES (0.0), (0.05), (0.1), (0.15), (0.2), (0.25), (0.3), (0.35), (0.4)) v(t)),
x AS (SELECT c.cohort, t.t, sc.*, abs(sc.p - 0.5) >= t.t AS conf_t
      FROM sc JOIN coh c ON c.item = sc.item CROSS JOIN t),
a AS (SELECT cohort, t, count_if(conf_t) AS n, 100 * avg(conf_t::DOUBLE) AS coverage,
             100 * avg(CASE WHEN conf_t THEN correct::DOUBLE END) AS confident_accuracy,
             (avg(CASE WHEN p > 0.5 AND conf_t THEN future ELSE price END) / avg(price) - 1) * 100 AS gain_pct,
             avg((p > 0.5 AND conf_t)::DOUBLE) AS mh
      FROM x GROUP BY cohort, t),
b AS (SELECT *, min(CASE WHEN n >= 50 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY cohort ORDER BY t ROWS UNBOUNDED PRECEDING) AS ok FROM a)
SELECT cohort, t AS threshold, n::BIGINT AS n, coverage, confident_accuracy, gain_pct,
       CASE WHEN mh > 0 THEN gain_pct / mh END AS breakeven_pct
FROM b WHERE ok = 1
"""

# Reference SQL (DuckDB dialect): scorecard at the threshold that keeps 32% of rows confident.
SCORE_AT_COVERAGE_SQL = f"""
WITH {_SCORED_SQL},
cut AS (SELECT quantile_cont(confidence, 1 - 0.32::DOUBLE) AS threshold FROM sc),
r AS (SELECT sc.*, cut.threshold, confidence >= cut.threshold AS conf_t FROM sc, cut),
d AS (SELECT threshold, item, price_date, price, future, p, correct, conf_t AS confident,
             (p > 0.5 AND conf_t) AS held, up::INTEGER AS y, greatest(least(p, 1 - 1e-15), 1e-15) AS pc,
             CASE WHEN p > 0.5 AND conf_t THEN future ELSE price END AS realized,
             count(DISTINCT item) OVER () AS members
      FROM r)
SELECT threshold, {_CARD_AGGS_SQL}
FROM d GROUP BY threshold
"""

# Reference SQL (DuckDB dialect): holds open on each trading date, counted by brute force.
OPEN_POSITIONS_SQL = f"""
WITH o AS ({SIGNAL_OUTCOMES_SQL}),
daily AS ({DAILY_PRICE_SQL}),
numbered AS (SELECT item, price_date, row_number() OVER (PARTITION BY item ORDER BY price_date) AS rn FROM daily),
holds AS (SELECT item, price_date, horizon FROM o WHERE signal = 'hold' AND realized_price IS NOT NULL),
legs AS (SELECT h.price_date AS entry, x.price_date AS exit
         FROM holds h JOIN numbered n ON n.item = h.item AND n.price_date = h.price_date
         JOIN numbered x ON x.item = h.item AND x.rn = n.rn + h.horizon),
days AS (SELECT DISTINCT price_date AS trade_date FROM daily),
span AS (SELECT min(price_date) AS lo, max(price_date) AS hi FROM holds)
SELECT d.trade_date,
       (SELECT count(*) FROM legs l WHERE l.entry <= d.trade_date AND d.trade_date < l.exit)::BIGINT AS open_holds
FROM days d, span WHERE d.trade_date BETWEEN span.lo AND span.hi
"""

# Reference SQL (DuckDB dialect): predicted against observed up-rate per [k/10, (k+1)/10) bin, n >= 40.
RELIABILITY_BINS_SQL = f"""
WITH {_SCORED_SQL},
b0 AS (SELECT *, CAST(floor(p * 10) AS INTEGER) AS k FROM sc),
b AS (SELECT *, CASE WHEN p < k / 10 THEN k - 1 WHEN p >= (k + 1) / 10 THEN k + 1 ELSE k END AS bin FROM b0),
a AS (SELECT bin, count(*) AS n, avg(p) AS mean_p, avg(up::DOUBLE) AS up_rate, 100 * avg(correct::DOUBLE) AS accuracy
      FROM b WHERE bin BETWEEN 0 AND 9 GROUP BY bin)
SELECT bin::INTEGER AS bin, bin / 10 AS lo, (bin + 1) / 10 AS hi, n::BIGINT AS n, mean_p, up_rate, accuracy
FROM a WHERE n >= 40
"""

# Reference SQL (DuckDB dialect): gain and break-even per item with no threshold, and pooled totals
# of the items with a shelf life of at least 10 days and the rest.
SHELF_LIFE_TRADEOFF_SQL = f"""
WITH {_SCORED_SQL},
r AS (SELECT sc.*, c.shelf_life_days, coalesce(c.shelf_life_days >= 10, false) AS feas, (p > 0.5) AS held,
             CASE WHEN p > 0.5 THEN future ELSE price END AS realized
      FROM sc LEFT JOIN crop_dim c ON c.item_name = sc.item),
per AS (SELECT item, count(*) AS n, (avg(realized) / avg(price) - 1) * 100 AS gain, avg(held::DOUBLE) AS mh,
               any_value(shelf_life_days) AS sl FROM r GROUP BY item),
pooled AS (SELECT feas, count(*) AS n, (avg(realized) / avg(price) - 1) * 100 AS gain, avg(held::DOUBLE) AS mh
           FROM r GROUP BY feas)
SELECT item, n::BIGINT AS n, gain AS gain_pct, CASE WHEN mh > 0 THEN gain / mh END AS breakeven_pct,
       CAST(sl AS BIGINT) AS shelf_life_days, sl >= 10 AS feasible FROM per
UNION ALL
SELECT CASE WHEN feas THEN 'FEASIBLE' ELSE 'INFEASIBLE' END, n::BIGINT, gain, CASE WHEN mh > 0 THEN gain / mh END,
       CAST(NULL AS BIGINT), feas FROM pooled
"""

# Reference SQL (DuckDB dialect): net gain per cohort at storage costs 0, 1, 2 and 5 percent.
NET_GAIN_UNDER_COSTS_SQL = f"""
WITH {_SCORED_SQL},
coh AS ({ITEM_COHORTS_SQL}),
gd AS ({GRADE_DISCOUNT_SQL}),
r AS (SELECT c.cohort, sc.*, (p > 0.5 AND confident) AS held,
             CASE WHEN p > 0.5 AND confident THEN future ELSE price END AS realized
      FROM sc JOIN coh c ON c.item = sc.item),
card AS (SELECT cohort, (avg(realized) / avg(price) - 1) * 100 AS gain_pct, avg(held::DOUBLE) AS mh FROM r GROUP BY cohort),
loss AS (SELECT c.cohort, 100 * sum(g.mean_loss * g.pairs) / sum(g.pairs) AS gl
         FROM gd g JOIN coh c ON c.item = g.item GROUP BY c.cohort),
costs AS (SELECT CAST(c AS DOUBLE) AS cost_pct FROM (VALUES (0.0), (1.0), (2.0), (5.0)) v(c)),
x AS (SELECT card.cohort, costs.cost_pct, gain_pct, mh, gl, CASE WHEN mh > 0 THEN gain_pct / mh END AS be
      FROM card LEFT JOIN loss ON loss.cohort = card.cohort CROSS JOIN costs)
SELECT cohort, cost_pct, gain_pct, mh AS held_share, gain_pct - mh * cost_pct AS net_pct,
       CASE WHEN be IS NOT NULL AND gl IS NOT NULL AND gl <> 0
            THEN least(greatest((be - cost_pct) / gl * 100, 0.0), 100.0) END AS tolerable_pct
FROM x
"""

# Reference SQL (DuckDB dialect): per half-year, the threshold best on earlier half-years by confident
# accuracy (coverage at least 5%, lowest threshold on ties), scored on this half-year.
THRESHOLD_WALK_FORWARD_SQL = f"""
WITH {_SCORED_SQL},
t AS (SELECT CAST(t AS DOUBLE) AS t FROM (VALUES (0.0), (0.05), (0.1), (0.15), (0.2), (0.25), (0.3), (0.35), (0.4)) v(t)),
x AS (SELECT sc.period, t.t, sc.price, sc.future, sc.p, sc.correct, abs(sc.p - 0.5) >= t.t AS conf FROM sc CROSS JOIN t),
y AS (SELECT *, (p > 0.5 AND conf) AS held, CASE WHEN p > 0.5 AND conf THEN future ELSE price END AS realized FROM x),
sums AS (SELECT period, t, count(*) AS n, count_if(conf) AS nc, count_if(conf AND correct) AS hit,
                sum(realized) AS sr, sum(price) AS sp, count_if(held) AS nh
         FROM y GROUP BY period, t),
s AS (SELECT *, sum(n) OVER w AS pn, sum(nc) OVER w AS pnc, sum(hit) OVER w AS phit, count(*) OVER w AS earlier
      FROM sums WINDOW w AS (PARTITION BY t ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
m AS (SELECT period, t, n, earlier, 100.0 * pnc / pn AS p_cov, CASE WHEN pnc > 0 THEN 100.0 * phit / pnc END AS p_acc,
             100.0 * nc / n AS coverage, CASE WHEN nc > 0 THEN 100.0 * hit / nc END AS confident_accuracy,
             CASE WHEN nh > 0 THEN ((sr / sp - 1) * 100) / (nh / n) END AS breakeven_pct
      FROM s),
pick AS (SELECT period, t AS chosen
         FROM (SELECT *, row_number() OVER (PARTITION BY period ORDER BY p_acc DESC, t) AS r
               FROM m WHERE p_cov >= 5 AND p_acc IS NOT NULL) q WHERE r = 1),
periods AS (SELECT DISTINCT period, n FROM m WHERE earlier > 0)
SELECT pe.period, pk.chosen, pe.n::BIGINT AS n, m.coverage, m.confident_accuracy, m.breakeven_pct
FROM periods pe LEFT JOIN pick pk ON pk.period = pe.period LEFT JOIN m ON m.period = pe.period AND m.t = pk.chosen
"""

LOG_SCHEMA = ("predicted_at timestamp, price_date date, item string, price_kg_avg double, prob_up double, "
              "confidence double, signal string, threshold double, storage_days bigint, is_storable boolean, "
              "spec_version string, model_version string, train_end date, train_rows bigint, horizon bigint")
LOG_COLUMNS = ("predicted_at", "price_date", "item", "price_kg_avg", "prob_up", "confidence", "signal",
               "threshold", "storage_days", "is_storable", "spec_version", "model_version", "train_end",
               "train_rows", "horizon")


def last_run(log: DataFrame, keys=("price_date", "item")) -> DataFrame:
    """The row with the latest ``predicted_at`` per key (ties: largest ``model_version``).

    ``max`` over a struct led by the ordering columns is a partial aggregate, so reruns collapse
    before the shuffle.
    """
    rest = [c for c in LOG_COLUMNS if c not in keys and c not in ("predicted_at", "model_version")]
    agg = log.groupBy(*keys).agg(F.max(F.struct("predicted_at", "model_version", *rest)).alias("_v"))
    return agg.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in LOG_COLUMNS])


def signal_outcomes(log: DataFrame, mart: DataFrame) -> DataFrame:
    """Last run per (date, item) with the price ``horizon`` trading rows later and whether it rose.

    Rows are numbered per item in the mart; the outcome is an equi-join on (item, row + horizon), so
    the horizon may differ per logged row.  Pending rows stay with NULL outcomes.
    """
    w = Window.partitionBy("item").orderBy("price_date")
    rows = mart.select("item", "price_date", "price_kg_avg").withColumn("_rn", F.row_number().over(w))
    at = rows.select("item", "price_date", "_rn")
    later = rows.select("item", F.col("_rn").alias("_target"), F.col("price_kg_avg").alias("realized_price"))
    runs = last_run(log)
    out = runs.join(at, ["item", "price_date"], "left") \
        .withColumn("_target", F.col("_rn") + F.col("horizon")) \
        .join(later, ["item", "_target"], "left")
    actual = F.col("realized_price") > F.col("price_kg_avg")
    return out.select(*LOG_COLUMNS, "realized_price", actual.alias("actual_up"),
                      ((F.col("prob_up") > 0.5) == actual).alias("direction_correct"))


def logged_price_revision(log: DataFrame, obs: DataFrame, crop_dim: DataFrame, daily: DataFrame) -> DataFrame:
    """The price each signal was based on against today's price of the same day, after late and corrected observations.

    The known price is the daily price over the observation versions that were loaded and not yet replaced when the signal
    was made, so later loads never change it.  Signals without any price stay.
    """
    signals = last_run(log).select("price_date", "item", "predicted_at")
    days = small(signals.select("price_date").distinct())
    versions = counted_observations(canonical_items(observation_versions(obs.join(days, "price_date", "left_semi")), crop_dim))
    known = versions.join(signals, ["price_date", "item"]) \
        .where((F.col("loaded_at") <= F.col("predicted_at")) & F.coalesce(F.col("known_until") > F.col("predicted_at"), F.lit(True))) \
        .groupBy("price_date", "item").agg(F.avg("unit_price").alias("known_price"), F.count("*").alias("known_obs"))
    current = daily.select("price_date", "item", F.col("price_kg_avg").alias("current_price"), F.col("obs_cnt").alias("current_obs"))
    revision = 100 * (F.col("current_price") / F.nullif("known_price", F.lit(0.0)) - 1)
    return (signals.join(known, ["price_date", "item"], "left").join(current, ["price_date", "item"], "left")
            .select("price_date", "item", "predicted_at", "known_price", F.coalesce("known_obs", F.lit(0)).alias("known_obs"),
                    "current_price", F.coalesce("current_obs", F.lit(0)).alias("current_obs"), revision.alias("revision_pct")))


def signal_stability_by_year(outcomes: DataFrame, thresholds=(0.2, 0.3)) -> DataFrame:
    """Per year and confidence threshold: how often signals were confident, how often those were right, for how many items."""
    levels = F.explode(F.array(*[F.lit(float(t)) for t in thresholds]))
    rows = outcomes.where("actual_up is not null").select(
        F.year("price_date").alias("year"), "price_date", "item", "direction_correct", F.abs(F.col("prob_up") - 0.5).alias("sure"),
        levels.alias("threshold"))
    confident = F.col("sure") >= F.col("threshold")
    return rows.groupBy("year", "threshold").agg(
        F.count_distinct("price_date").alias("days"), F.count("*").alias("n"), F.count_if(confident).alias("n_confident"),
        (100 * F.avg(confident.cast("double"))).alias("coverage"),
        (100 * F.avg(F.when(confident, F.col("direction_correct").cast("double")))).alias("accuracy"),
        F.count_distinct(F.when(confident, F.col("item"))).alias("items"))


def scored_rows(outcomes: DataFrame) -> DataFrame:
    """Outcomes whose direction is known, in the scoring schema (price, future, p, up, period)."""
    s = outcomes.filter(F.col("actual_up").isNotNull()).select(
        "item", "price_date", F.col("price_kg_avg").alias("price"), F.col("realized_price").alias("future"),
        F.col("prob_up").alias("p"), F.col("actual_up").alias("up"), "signal", "confidence", "threshold",
        "horizon")
    return with_period(s)


def latest_signals(log: DataFrame) -> DataFrame:
    """Signals of the newest logged date, last run per item, grouped and ranked by confidence."""
    newest = log.agg(F.max("price_date").alias("price_date"))
    runs = last_run(log.join(F.broadcast(newest), "price_date"), keys=("item",))
    grp = F.when(F.col("signal") == "abstain", "abstain") \
        .when((F.col("signal") == "hold") & ~F.coalesce(F.col("is_storable"), F.lit(False)), "not_storable") \
        .otherwise("actionable")
    rank = F.row_number().over(Window.orderBy(F.col("confidence").desc(), F.col("item").asc()))
    return runs.select("price_date", "item", "signal", "prob_up", "confidence", "is_storable",
                       grp.alias("grp"), rank.cast("int").alias("rnk"))


def live_score(outcomes: DataFrame, days: int = 180) -> DataFrame:
    """Track record per model spec over the last ``days`` days of logged signals."""
    newest = outcomes.agg(F.max("price_date").alias("_newest"))
    recent = outcomes.crossJoin(F.broadcast(newest)) \
        .filter(F.col("price_date") >= F.date_sub("_newest", days))
    scored = F.col("actual_up").isNotNull()
    conf = scored & (F.col("confidence") >= F.col("threshold"))
    return recent.groupBy("spec_version").agg(
        F.count_distinct("model_version").cast("bigint").alias("refits"),
        F.count(F.lit(1)).cast("bigint").alias("predictions"),
        F.count_if(scored).cast("bigint").alias("scored"),
        (100.0 * F.avg(F.when(scored, F.col("direction_correct").cast("double")))).alias("accuracy"),
        (100.0 * F.avg(F.when(conf, F.col("direction_correct").cast("double")))).alias("confident_accuracy"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
    )


def cumulative_accuracy(outcomes: DataFrame) -> DataFrame:
    """Running direction accuracy by date; the running window sees one row per date."""
    daily = outcomes.filter(F.col("actual_up").isNotNull()).groupBy("price_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("direction_correct").alias("correct"))
    w = Window.orderBy("price_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "price_date", F.col("n").cast("bigint"), F.col("correct").cast("bigint"),
        F.sum("n").over(w).cast("bigint").alias("cum_n"),
        F.sum("correct").over(w).cast("bigint").alias("cum_correct"),
    ).withColumn("cum_accuracy", 100.0 * F.col("cum_correct") / F.col("cum_n"))


def open_positions(outcomes: DataFrame, mart: DataFrame) -> DataFrame:
    """Holds open on each trading date over [entry, exit), exit being the date ``horizon`` rows later.

    Each hold adds +1 on its entry date and -1 on its exit date; a running sum over the distinct
    trading dates gives the open count without expanding holds into days.
    """
    w = Window.partitionBy("item").orderBy("price_date")
    dated = mart.select("item", "price_date").withColumn("_rn", F.row_number().over(w))
    holds = outcomes.filter((F.col("signal") == "hold") & F.col("realized_price").isNotNull()) \
        .select("item", "price_date", "horizon")
    legs = holds.join(dated, ["item", "price_date"]).withColumn("_target", F.col("_rn") + F.col("horizon"))
    exits = legs.join(dated.select("item", F.col("_rn").alias("_target"), F.col("price_date").alias("exit")),
                      ["item", "_target"])
    events = exits.select(F.col("price_date").alias("trade_date"), F.lit(1).alias("d")) \
        .unionByName(exits.select(F.col("exit").alias("trade_date"), F.lit(-1).alias("d")))
    delta = events.groupBy("trade_date").agg(F.sum("d").alias("d"))
    span = holds.agg(F.min("price_date").alias("lo"), F.max("price_date").alias("hi"))
    days = mart.select(F.col("price_date").alias("trade_date")).distinct().crossJoin(F.broadcast(span)) \
        .filter(F.col("trade_date").between(F.col("lo"), F.col("hi"))).select("trade_date")
    run = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    before = delta.crossJoin(F.broadcast(span)).filter(F.col("trade_date") < F.col("lo")) \
        .agg(F.coalesce(F.sum("d"), F.lit(0)).alias("_base"))
    return days.join(delta, "trade_date", "left").crossJoin(F.broadcast(before)).select(
        "trade_date",
        (F.col("_base") + F.sum(F.coalesce("d", F.lit(0))).over(run)).cast("bigint").alias("open_holds"))


def daily_signal(features_all: DataFrame, active_items: DataFrame, crop_dim: DataFrame, n_items: int,
                 as_of=None, cfg=None, config=None, storable_days: int = 10) -> DataFrame:
    """Retrain on every labelled row before ``as_of`` (no embargo) and signal the active items on it.

    ``as_of`` defaults to the latest feature date.  One pooled classifier is fit on all labelled rows dated before ``as_of``; it scores the active items' rows dated
    ``as_of``.  hold: a confident rise; sell: a confident non-rise; abstain: not confident.  Every row
    carries the lineage of its model: spec id, model id, last training date and training row count.
    """
    from furrow.config import PANEL, BoostingConfig
    from furrow.operators import backtest

    cfg = cfg or BoostingConfig()
    config = config or PANEL
    spark = features_all.sparkSession
    day = features_all.agg(F.max("price_date").alias("as_of")) if as_of is None else \
        spark.createDataFrame([(str(as_of),)], "as_of string").select(F.col("as_of").cast("date"))
    cols = list(config.features)
    frame = backtest.model_frame(features_all, cols, n_items).crossJoin(F.broadcast(day))
    train = frame.filter(F.col("y").isNotNull() & (F.col("price_date") < F.col("as_of"))) \
        .withColumn("label", F.col("up").cast("double"))
    score = frame.filter(F.col("price_date") == F.col("as_of")) \
        .join(small(active_items.select("item").distinct()), "item", "left_semi")
    stats = train.agg(F.max("price_date").alias("train_end"), F.count(F.lit(1)).alias("train_rows")).first()
    if not stats["train_rows"]:
        raise ValueError("no labelled rows before the signal date")
    spec = backtest.spec_version(backtest.boosting_params(cfg), cfg.seed, cols, config.horizon)
    model_id = backtest.model_version(spec, stats["train_end"], stats["train_rows"])
    scored = backtest.boosted(train, score.withColumn("label", F.lit(None).cast("double")), cols, True, cfg, model=("as_of",))
    shelf = small(crop_dim.select(F.col("item_name").alias("item"),
                                        F.coalesce("shelf_life_days", F.lit(0)).cast("bigint").alias("storage_days")))
    preds = scored.select("item", "price_date", "price_kg_avg", F.col("prediction").alias("prob_up")) \
        .join(shelf, "item", "left").withColumn("storage_days", F.coalesce("storage_days", F.lit(0)).cast("bigint"))
    conf = F.abs(F.col("prob_up") - 0.5)
    t = F.lit(float(config.threshold))
    confident = conf >= t
    signal = F.when(confident & (F.col("prob_up") > 0.5), "hold").when(confident, "sell").otherwise("abstain")
    return preds.select(
        F.current_timestamp().alias("predicted_at"), "price_date", "item", "price_kg_avg", "prob_up",
        conf.alias("confidence"), signal.alias("signal"), t.alias("threshold"), "storage_days",
        (F.col("storage_days") >= storable_days).alias("is_storable"),
        F.lit(spec).alias("spec_version"), F.lit(model_id).alias("model_version"),
        F.lit(stats["train_end"]).cast("date").alias("train_end"),
        F.lit(int(stats["train_rows"])).cast("bigint").alias("train_rows"),
        F.lit(int(config.horizon)).cast("bigint").alias("horizon"),
    ).orderBy(F.col("confidence").desc(), "item")
