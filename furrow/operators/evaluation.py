"""Evaluation of out-of-fold forecasts: error tables, routing rules, variant comparisons and model search.

Inputs are the out-of-fold tables of :mod:`furrow.operators.backtest`: regression rows
``(fold, item, price_date, y, pred_y)`` and classifier rows ``(fold, item, price_date, up, prob_up, ...)``.
Every table here is a grouped aggregation over those rows; the model-search jobs (noise floor, tuning,
permutation importance, ablation, training scope) fit MLlib models per fold through
:func:`backtest.walk_forward`.
"""

from __future__ import annotations

import random
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.config import PANEL, BoostingConfig, PanelConfig
from furrow.operators import backtest, metrics
from furrow.functions import windows as W
from furrow.functions.keys import small
from furrow.functions.quantiles import quantiles
from furrow.session import checkpoint

# Error bands of the absolute 7-row move, as (label, upper bound); the last band is open.
MOVE_BANDS = (("0-2%", 0.02), ("2-5%", 0.05), ("5-10%", 0.10), ("10-20%", 0.20), ("20%+", None))
# Coverages at which two variants are compared on equal footing.
MATCHED_COVERAGES = (0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1)
# Metrics whose spread over noise runs gives the noise floor.
FLOOR_METRICS = ("accuracy", "confident_accuracy", "coverage", "gain_pct", "breakeven_pct", "brier", "log_loss")


# ------------------------------------------------------------------ regression error tables
def _ape(pred: F.Column) -> F.Column:
    return F.try_divide(F.abs(F.exp(pred) - F.exp("y")), F.exp("y"))


def item_fold_mape(reg: DataFrame) -> DataFrame:
    """MAPE of the model and of the naive (zero-change) forecast per (item, fold)."""
    return reg.groupBy("item", "fold").agg(
        (100 * F.avg(_ape(F.col("pred_y")))).alias("mape_model"),
        (100 * F.avg(_ape(F.lit(0.0)))).alias("mape_naive"),
        F.count(F.lit(1)).alias("n"))


def _gain(model: str = "mape_model", naive: str = "mape_naive") -> F.Column:
    return 100 * (F.try_divide(F.col(model), F.col(naive)) - 1)


def mape_by_item(reg: DataFrame) -> DataFrame:
    """MAPE per item against the naive forecast, plus 'ALL' = the mean of the item values."""
    per = reg.groupBy("item").agg((100 * F.avg(_ape(F.col("pred_y")))).alias("mape_model"),
                                  (100 * F.avg(_ape(F.lit(0.0)))).alias("mape_naive")) \
        .withColumn("gain_pct", _gain())
    total = per.agg(F.lit("ALL").alias("item"), F.avg("mape_model").alias("mape_model"),
                    F.avg("mape_naive").alias("mape_naive"), F.avg("gain_pct").alias("gain_pct"))
    return per.unionByName(total)


def fold_stability(reg: DataFrame) -> DataFrame:
    """Per item: mean, spread, worst and win rate of the per-fold MAPE change against naive."""
    chg = item_fold_mape(reg).withColumn("chg", _gain())
    s = chg.groupBy("item").agg(
        F.count("chg").alias("folds"), F.avg("chg").alias("mean_chg"), F.stddev_samp("chg").alias("std_chg"),
        F.max("chg").alias("worst_chg"), (100 * F.avg((F.col("chg") < 0).cast("double"))).alias("win_rate"))
    verdict = F.when((F.col("mean_chg") < 0) & (F.col("win_rate") >= 70), "useful") \
        .when(F.col("mean_chg") > 0, "harmful").otherwise("unstable")
    return s.withColumn("verdict", verdict)


def _band(move: F.Column) -> F.Column:
    expr = None
    for label, hi in MOVE_BANDS:
        cond = F.lit(True) if hi is None else move <= hi
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def error_diagnostics(reg: DataFrame) -> DataFrame:
    """Mean absolute error by size of the actual move and by month; slope and spread ratio overall."""
    r = reg.withColumns({"_err": F.abs(F.col("pred_y") - F.col("y")),
                         "_band": _band(F.abs(F.exp("y") - 1)),
                         "_month": F.month("price_date").cast("string")})
    cells = F.explode(F.array(F.struct(F.lit("band").alias("level"), F.col("_band").alias("grp")),
                              F.struct(F.lit("month").alias("level"), F.col("_month").alias("grp"))))
    by = r.select(cells.alias("c"), "_err").groupBy("c.level", "c.grp").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_err").alias("mae")) \
        .withColumns({"slope": F.lit(None).cast("double"), "std_ratio": F.lit(None).cast("double")})
    overall = r.agg(F.lit("all").alias("level"), F.lit("all").alias("grp"), F.count(F.lit(1)).alias("n"),
                    F.avg("_err").alias("mae"),
                    F.try_divide(F.covar_samp("pred_y", "y"), F.var_samp("y")).alias("slope"),
                    F.try_divide(F.stddev_samp("pred_y"), F.stddev_samp("y")).alias("std_ratio"))
    return by.unionByName(overall)


def direction_skill(clf: DataFrame, reg: DataFrame, min_rows: int = 15, top: int = 5) -> DataFrame:
    """Direction accuracy of the classifier and of the regression sign per item x month cell."""
    j = clf.select(*backtest.KEY, "up", "prob_up").join(reg.select(*backtest.KEY, "pred_y"), list(backtest.KEY))
    up = F.col("up").cast("double")
    cells = j.groupBy("item", F.month("price_date").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(((F.col("prob_up") > 0.5) == F.col("up")).cast("double")).alias("clf_acc"),
        F.avg(((F.col("pred_y") > 0) == F.col("up")).cast("double")).alias("reg_acc"),
        F.avg(up).alias("_u")).filter(F.col("n") >= min_rows)
    cells = cells.withColumn("base", F.greatest(F.col("_u"), 1 - F.col("_u"))) \
        .withColumn("skill", F.col("clf_acc") - F.col("base"))
    # Cells are bounded by items x 12, so one ordered window over them is small.
    rank = F.row_number().over(Window.orderBy(F.col("skill").desc(), "item", "month"))
    return cells.withColumn("top5", rank <= top).drop("_u")


# ------------------------------------------------------------------ routing rules
def item_routing(reg: DataFrame, features: DataFrame, config: PanelConfig = PANEL, stale_pct: float = 20.0,
                 min_win_rate: float = 50.0, min_folds: int = 2) -> DataFrame:
    """Per fold and item, route to naive or model, and compare with the hindsight-best choice.

    The rules use only what is known before the fold.  Rule A: naive when the item's share of
    unchanged prices over the fold's training dates is at least ``stale_pct``.  Rule B: also naive
    when at least ``min_folds`` earlier folds exist and the model beat naive in fewer than
    ``min_win_rate`` percent of them.  ``hindsight`` is the better of the two for the fold.
    """
    folds = F.broadcast(backtest.fold_table(features.sparkSession, config.folds))
    p6 = W.price6("price_kg_avg")
    w = Window.partitionBy("item").orderBy("price_date")
    flat = features.select("item", "price_date", (p6 == F.lag(p6, 1).over(w)).cast("double").alias("_flat"))
    stag = flat.join(folds, F.col("price_date") < F.date_sub("start", config.embargo_days)) \
        .groupBy("fold", "item").agg((100 * F.sum(F.coalesce("_flat", F.lit(0.0))) / F.count(F.lit(1)))
                                     .alias("train_stagnation_pct"))
    per = item_fold_mape(reg)
    won = (F.col("mape_model") < F.col("mape_naive")).cast("double")
    prior = Window.partitionBy("item").orderBy("fold").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumns({"prior_win_rate": 100 * F.avg(won).over(prior),
                           "prior_folds": F.count(won).over(prior).cast("bigint")})
    r = per.join(stag, ["fold", "item"], "left")
    stale = F.coalesce(F.col("train_stagnation_pct"), F.lit(0.0)) >= stale_pct
    losing = (F.col("prior_folds") >= min_folds) & (F.col("prior_win_rate") < min_win_rate)
    rule_a, rule_b = stale, stale | losing
    best = F.when(F.col("mape_model") < F.col("mape_naive"), "model").otherwise("naive")

    def routed(naive):
        return F.when(naive, F.col("mape_naive")).otherwise(F.col("mape_model"))

    return r.select("fold", "item", "n", "train_stagnation_pct", "prior_win_rate", "prior_folds",
                    F.when(rule_a, "naive").otherwise("model").alias("rule_a"),
                    F.when(rule_b, "naive").otherwise("model").alias("rule_b"),
                    best.alias("hindsight"), "mape_model", "mape_naive",
                    routed(rule_a).alias("mape_rule_a"), routed(rule_b).alias("mape_rule_b"),
                    F.least("mape_model", "mape_naive").alias("mape_best"))


# Time-routing rules: thresholds on the forecast's size and on the seasonal deviation.
SIZE_CUTS = (0.02, 0.05, 0.10)
SEASONAL_CUTS = (0.15, 0.30)


def time_routing(reg: DataFrame, features: DataFrame, min_win_rate: float = 50.0, min_rows: int = 8) -> DataFrame:
    """Per row choose the model forecast or naive (no change) by a rule, and score each rule.

    Rules: always model, always naive; 'size>c' uses the model when abs(pred_y) > c; 'seasonal>c' when
    abs(seas_dev) > c; 'past' when the model beat naive on at least ``min_win_rate`` percent of the
    same item x calendar month's rows in earlier folds, or by default when those are fewer than
    ``min_rows``; 'hindsight' uses the model exactly where it erred less (an unreachable bound).
    Error is the MAPE averaged per item first, then over items; ``vs_model`` is the change against
    always using the model (negative is better).
    """
    r = reg.join(features.select("item", "price_date", "seas_dev"), ["item", "price_date"], "left") \
        .withColumns({"_month": F.month("price_date"), "_am": _ape(F.col("pred_y")), "_an": _ape(F.lit(0.0))})
    cell = r.groupBy("item", "_month", "fold").agg(F.sum((F.col("_am") < F.col("_an")).cast("double")).alias("_w"),
                                                   F.count(F.lit(1)).alias("_c"))
    prior = Window.partitionBy("item", "_month").orderBy("fold").rowsBetween(Window.unboundedPreceding, -1)
    cell = cell.withColumns({"_pw": F.sum("_w").over(prior), "_pc": F.sum("_c").over(prior)})
    r = r.join(cell.select("item", "_month", "fold", "_pw", "_pc"), ["item", "_month", "fold"], "left")
    past = F.when(F.coalesce(F.col("_pc"), F.lit(0)) >= min_rows,
                  100 * F.col("_pw") / F.col("_pc") >= min_win_rate).otherwise(F.lit(True))
    rules = [("model", F.lit(True)), ("naive", F.lit(False))]
    rules += [(f"size>{c}", F.abs("pred_y") > c) for c in SIZE_CUTS]
    rules += [(f"seasonal>{c}", F.coalesce(F.abs("seas_dev") > c, F.lit(False))) for c in SEASONAL_CUTS]
    rules += [("past", past), ("hindsight", F.col("_am") < F.col("_an"))]
    picks = F.explode(F.array(*[F.struct(F.lit(k).alias("rule"), F.lit(i).alias("ord"), v.alias("use_model"))
                                for i, (k, v) in enumerate(rules)]))
    x = r.select("item", "_am", "_an", picks.alias("k"))
    per_item = x.groupBy(F.col("k.rule").alias("rule"), F.col("k.ord").alias("ord"), "item").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("k.use_model").cast("double")).alias("share"),
        F.avg(F.when(F.col("k.use_model"), F.col("_am")).otherwise(F.col("_an"))).alias("ape"))
    out = per_item.groupBy("rule", "ord").agg(
        F.sum("n").cast("bigint").alias("n"), (100 * F.sum(F.col("share") * F.col("n")) / F.sum("n")).alias("model_share"),
        (100 * F.avg("ape")).alias("mape"))
    base = out.filter(F.col("rule") == "model").select(F.col("mape").alias("_base"))
    return out.crossJoin(F.broadcast(base)).select(
        "rule", "n", "model_share", "mape", (F.col("mape") - F.col("_base")).alias("vs_model")).orderBy("ord")


# ------------------------------------------------------------------ comparing variants
def _fold_accuracy(preds: DataFrame, name: str) -> DataFrame:
    return preds.select(*backtest.KEY, "up", F.col("prob_up").alias(f"_p_{name}"))


def _accuracy(p: str) -> F.Column:
    return 100 * F.avg(_hit(p))


def _hit(p: str) -> F.Column:
    return ((F.col(p) > 0.5) == F.col("up")).cast("double")


def _selected(p: str, t: str) -> F.Column:
    return F.abs(F.col(p) - 0.5) >= F.col(t)


def fold_consistency(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per fold accuracy difference A - B on rows both have: mean, spread and positive folds."""
    j = _fold_accuracy(a, "a").join(_fold_accuracy(b, "b").drop("up"), list(backtest.KEY))
    per = j.groupBy("fold").agg((_accuracy("_p_a") - _accuracy("_p_b")).alias("d"))
    return per.agg(F.lit("accuracy").alias("metric"), F.count("d").alias("folds"), F.avg("d").alias("mean_diff"),
                   F.stddev_samp("d").alias("std_diff"), F.count_if(F.col("d") > 0).alias("positive"))


def matched_comparison(a: DataFrame, b: DataFrame, coverages=MATCHED_COVERAGES, floor: float = 1.0) -> DataFrame:
    """Confident accuracy of two variants at equal coverage on the rows both have.

    Each variant keeps its own most confident share c of the rows (confidence at or above its (1 - c)
    quantile), so both keep the same number of rows and their accuracies compare directly.  A
    difference counts only when it exceeds ``floor`` percentage points (the noise floor).
    """
    j = _fold_accuracy(a, "a").join(_fold_accuracy(b, "b").drop("up"), list(backtest.KEY))
    cov = F.explode(F.array(*[F.lit(float(c)) for c in coverages])).alias("coverage")
    x = j.select("*", cov)
    wide = quantiles(j, {f"_t{v}{i}": (F.abs(F.col(f"_p_{v}") - 0.5), 1.0 - float(c))
                         for i, c in enumerate(coverages) for v in ("a", "b")})
    cuts = wide.select(F.explode(F.array(*[
        F.struct(F.lit(float(c)).alias("coverage"), F.col(f"_ta{i}").alias("_ta"), F.col(f"_tb{i}").alias("_tb"))
        for i, c in enumerate(coverages)])).alias("c")).select("c.*")
    x = x.join(F.broadcast(cuts), "coverage")
    out = x.groupBy("coverage").agg(
        F.count_if(_selected("_p_a", "_ta")).alias("n_a"), F.count_if(_selected("_p_b", "_tb")).alias("n_b"),
        (100 * F.avg(F.when(_selected("_p_a", "_ta"), _hit("_p_a")))).alias("acc_a"),
        (100 * F.avg(F.when(_selected("_p_b", "_tb"), _hit("_p_b")))).alias("acc_b"))
    diff = F.col("acc_a") - F.col("acc_b")
    verdict = F.when(diff > floor, "a_better").when(diff < -floor, "b_better").otherwise("within_noise")
    return out.withColumns({"diff": diff, "floor": F.lit(float(floor)), "verdict": verdict}).orderBy("coverage")


def signal_spread(scored: DataFrame, threshold: float = PANEL.threshold, min_per_year: float = 20.0,
                  min_months: int = 8, max_top3_pct: float = 50.0) -> DataFrame:
    """Whether confident calls spread over items and months or cluster in a few.

    Per item: confident days, their yearly rate and that of holds (years = the scored rows' date span
    / 365.25), hit rate, share of all confident days and calendar months covered.  An item passes on
    frequency with at least ``min_per_year`` confident days a year and on spread with at least
    ``min_months`` months; the three items with the largest shares must hold less than
    ``max_top3_pct`` percent together.  Items with no confident day appear with zeros.
    """
    d = metrics.derive(scored, threshold)
    span = scored.agg((F.date_diff(F.max("price_date"), F.min("price_date")) / 365.25).alias("_years"))
    per = d.groupBy("item").agg(
        F.count_if("confident").cast("bigint").alias("confident_days"),
        F.count_if("held").alias("_holds"),
        (100 * F.avg(F.when(F.col("confident"), F.col("correct").cast("double")))).alias("hit_pct"),
        F.size(F.collect_set(F.when(F.col("confident"), F.month("price_date")))).cast("bigint").alias("months"))
    # One row per item: the whole-table windows below see the item list only.
    everyone = Window.partitionBy()
    ranked = per.crossJoin(F.broadcast(span)).withColumns({
        "per_year": F.try_divide(F.col("confident_days"), F.col("_years")),
        "holds_per_year": F.try_divide(F.col("_holds"), F.col("_years")),
        "share_pct": 100 * F.try_divide(F.col("confident_days"), F.sum("confident_days").over(everyone)),
    }).withColumn("_rank", F.row_number().over(Window.orderBy(F.col("share_pct").desc_nulls_last(), "item")))
    top3 = F.sum(F.when(F.col("_rank") <= 3, F.col("share_pct"))).over(everyone)
    return ranked.select(
        "item", "confident_days", "per_year", "holds_per_year", "hit_pct", "share_pct", "months",
        (F.col("per_year") >= min_per_year).alias("freq_pass"), (F.col("months") >= min_months).alias("spread_pass"),
        (F.col("_rank") <= 3).alias("top3"), top3.alias("top3_share_pct"),
        (top3 < max_top3_pct).alias("concentration_pass"))


def signal_month_grid(scored: DataFrame, threshold: float = PANEL.threshold) -> DataFrame:
    """Confident days per item and calendar month, zero-filled over every item and month 1..12.

    ``per_year`` divides by the scored rows' date span in years, so empty months show as 0.
    """
    d = metrics.derive(scored, threshold).filter("confident")
    counts = d.groupBy("item", F.month("price_date").cast("int").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("confident_days"))
    span = scored.agg((F.date_diff(F.max("price_date"), F.min("price_date")) / 365.25).alias("_years"))
    months = scored.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    grid = scored.select("item").distinct().crossJoin(F.broadcast(months))
    return grid.join(counts, ["item", "month"], "left").crossJoin(F.broadcast(span)).select(
        "item", "month", F.coalesce("confident_days", F.lit(0)).cast("bigint").alias("confident_days"),
        F.try_divide(F.coalesce("confident_days", F.lit(0)), F.col("_years")).alias("per_year"))


def expectations_from(card: DataFrame) -> DataFrame:
    """Expectations equal to the given scorecard's defined metrics; the shape the check reads.

    Undefined (NULL) metrics carry no expectation, since an expected value is a number.
    """
    return card_long(card).filter(F.col("actual").isNotNull()).select(
        "grp", "metric", F.col("actual").alias("expected"), F.col("n").alias("expected_rows"))


def card_long(card: DataFrame) -> DataFrame:
    """A cohort scorecard as one row per (grp, metric, actual) with the group's row count."""
    cols = [c for c in metrics.SCORE_COLUMNS if c != "n"]
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("actual"))
                                for c in cols]))
    return card.select("grp", "n", pairs.alias("k")).select("grp", "n", "k.metric", "k.actual")


def golden_metric_check(card: DataFrame, expectations: DataFrame, tol: float = 0.01) -> DataFrame:
    """Compare metrics with expectations; a mismatch is a regression only when the row count is unchanged."""
    j = expectations.join(card_long(card), ["grp", "metric"], "left")
    ok = F.coalesce(F.abs(F.col("actual") - F.col("expected")) <= tol, F.lit(False))
    status = F.when(ok, "pass").when(F.col("n") == F.col("expected_rows"), "regression").otherwise("inconclusive")
    return j.select("grp", "metric", F.col("expected").cast("double"), "actual", status.alias("status"))


# ------------------------------------------------------------------ costs and storage
def net_gain_under_costs(scored: DataFrame, cohorts: DataFrame, grades: DataFrame, costs,
                         threshold: float = PANEL.threshold) -> DataFrame:
    """Net gain per cohort after a storage cost per hold, and the grade loss it can tolerate.

    ``grades`` is the grade-discount table (item, month, pairs, mean_loss, ...); a cohort's grade loss
    is the pair-weighted mean loss over its items.
    """
    d = metrics.derive(scored, threshold).join(small(cohorts.select("cohort", "item")), "item")
    card = metrics.finish(d.groupBy("cohort").agg(*metrics.score_aggs()), ["cohort", "_mh"])
    loss = grades.join(small(cohorts.select("cohort", "item")), "item").groupBy("cohort").agg(
        (100 * F.try_divide(F.sum(F.col("mean_loss") * F.col("pairs")), F.sum("pairs"))).alias("_gl"))
    cost = F.explode(F.array(*[F.lit(float(c)) for c in costs])).alias("cost_pct")
    x = card.join(loss, "cohort", "left").select("*", cost)
    ratio = F.try_divide(F.col("breakeven_pct") - F.col("cost_pct"), F.col("_gl")) * 100
    tol = F.when(ratio.isNotNull(), F.least(F.greatest(ratio, F.lit(0.0)), F.lit(100.0)))
    return x.select("cohort", "cost_pct", "gain_pct", F.col("_mh").alias("held_share"),
                    (F.col("gain_pct") - F.col("_mh") * F.col("cost_pct")).alias("net_pct"),
                    tol.alias("tolerable_pct"))


def shelf_life_tradeoff(scored: DataFrame, crop_dim: DataFrame, storable_days: int = PANEL.storable_days) -> DataFrame:
    """Gain and break-even per item with no threshold, with shelf life and pooled feasible totals."""
    life = crop_dim.select(F.col("item_name").alias("item"), "shelf_life_days")
    d = metrics.derive(scored, 0.0).join(small(life), "item", "left") \
        .withColumn("feasible", F.coalesce(F.col("shelf_life_days") >= storable_days, F.lit(False)))
    per = metrics.finish(d.groupBy("item").agg(F.first("shelf_life_days").alias("shelf_life_days"),
                                               *metrics.score_aggs()), ["item", "shelf_life_days"])
    per = per.withColumn("feasible", F.col("shelf_life_days") >= storable_days)
    pooled = metrics.finish(d.groupBy("feasible").agg(*metrics.score_aggs()), ["feasible"]).select(
        F.when(F.col("feasible"), "FEASIBLE").otherwise("INFEASIBLE").alias("item"), "n", "gain_pct",
        "breakeven_pct", F.lit(None).cast("bigint").alias("shelf_life_days"), "feasible")
    return per.select("item", "n", "gain_pct", "breakeven_pct", "shelf_life_days", "feasible").unionByName(pooled)


# ------------------------------------------------------------------ model search
def _scorecard_of(preds: DataFrame) -> DataFrame:
    return metrics.scorecard(backtest.as_scored(preds))


def noise_floor(features: DataFrame, active_items: DataFrame, n_items: int, cfg: BoostingConfig = BoostingConfig(),
                seeds=(0, 1, 2, 3, 4), n_noise: int = 4, config: PanelConfig = PANEL) -> DataFrame:
    """Spread of backtest metrics over reruns with ``n_noise`` standard-normal noise features per seed."""
    def run(seed):
        noisy, names = backtest.with_noise(features, seed, n_noise)
        preds = backtest.walk_forward(noisy, active_items, n_items, "classifier",
                                      feature_cols=list(config.features) + names, cfg=cfg, config=config)
        return _scorecard_of(preds).withColumn("seed", F.lit(seed))

    allc = backtest._union(backtest.run_folds(run, list(seeds)))
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v"))
                                for m in FLOOR_METRICS]))
    long = allc.select(pairs.alias("k")).select("k.metric", "k.v")
    return long.groupBy("metric").agg((F.max("v") - F.min("v")).alias("floor"), F.count("v").alias("runs"))


def macro_mape(reg: DataFrame) -> DataFrame:
    """Mean over items of the item MAPE (one row, column macro_mape)."""
    per = reg.groupBy("item").agg((100 * F.avg(_ape(F.col("pred_y")))).alias("m"))
    return per.agg(F.avg("m").alias("macro_mape"))


def tuning_search(features: DataFrame, active_items: DataFrame, n_items: int, base: BoostingConfig = BoostingConfig(),
                  candidates: int = 60, early: int = 3, confirm: int = 5, seed: int = 0,
                  config: PanelConfig = PANEL) -> DataFrame:
    """Random search of boosting settings on the first ``early`` folds by macro MAPE; the best ``confirm``
    settings are re-scored on the later folds.  Settings are drawn from a seeded generator."""
    rng = random.Random(seed)
    grid = []
    for i in range(candidates):
        grid.append((i, replace(base, max_iter=rng.randint(100, 1000), step_size=round(10 ** rng.uniform(-2.3, -0.7), 4),
                                max_leaves=rng.randint(7, 63), min_instances_per_node=rng.randint(10, 100))))
    early_cfg = replace(config, folds=config.folds[:early])
    late_cfg = replace(config, folds=config.folds[early:])

    def score(cfg_b: BoostingConfig, panel_cfg: PanelConfig) -> float:
        reg = backtest.walk_forward(features, active_items, n_items, "regressor", cfg=cfg_b, config=panel_cfg)
        return float(macro_mape(reg).first()["macro_mape"])

    early_scores = backtest.run_folds(lambda ic: score(ic[1], early_cfg), grid)
    rows = [(i, c, m) for (i, c), m in zip(grid, early_scores)]
    best = sorted(rows, key=lambda r: (r[2], r[0]))[:confirm]
    late = dict(zip([b[0] for b in best], backtest.run_folds(lambda b: score(b[1], late_cfg), best))) \
        if late_cfg.folds else {}
    out = [(i, c.max_iter, c.step_size, c.max_leaves, c.min_instances_per_node, m, late.get(i),
            [b[0] for b in best].index(i) + 1 if i in late else None) for i, c, m in rows]
    schema = ("candidate int, max_iter int, step_size double, max_leaves int, min_instances_per_node int, "
              "early_macro_mape double, late_macro_mape double, early_rank int")
    return features.sparkSession.createDataFrame(out, schema)


def _permute_each(test: DataFrame, cols, seed: int, blocks: int, repeats: int) -> DataFrame:
    """Every (feature, repeat) variant of the test rows with that one feature shuffled, in one pass.

    Rows are copied once per variant, each copy carrying the value of its variant's feature; inside a
    hash block per fold and variant, two seeded orders pair every row with another row's value.  One
    explode, two windows and one join serve all variants.
    """
    tags = F.array(*[F.struct(F.lit(c).alias("feature"), F.lit(r).alias("rep"), F.col(c).cast("double").alias("_v"))
                     for c in cols for r in range(repeats)])
    ex = test.select("*", F.inline(tags))
    k1 = F.xxhash64(F.lit(seed), "feature", "rep", "item", "price_date")
    k2 = F.xxhash64(F.lit(seed + 1), "feature", "rep", "item", "price_date")
    ex = ex.withColumns({"_blk": F.pmod(k1, F.lit(blocks)), "_k1": k1, "_k2": k2})
    part = Window.partitionBy("fold", "feature", "rep", "_blk")
    left = ex.withColumn("_i", F.row_number().over(part.orderBy("_k1", "item", "price_date"))).drop("_v")
    right = ex.select("fold", "feature", "rep", "_blk", F.row_number().over(part.orderBy("_k2", "item", "price_date"))
                      .alias("_i"), "_v")
    j = left.join(right, ["fold", "feature", "rep", "_blk", "_i"])
    swapped = [F.when(F.col("feature") == c, F.col("_v")).otherwise(F.col(c).cast("double")).alias(c) if c in cols
               else F.col(c) for c in test.columns]
    return j.select(*swapped, "feature", "rep")


def permutation_importance(features: DataFrame, active_items: DataFrame, n_items: int,
                           cfg: BoostingConfig = BoostingConfig(), top: int = 15, seed: int = 0,
                           blocks: int = 64, repeats: int = 5, config: PanelConfig = PANEL) -> DataFrame:
    """Mean rise in mean absolute error of the walk-forward regressor over ``repeats`` shuffles of each
    feature; the ``top`` features by that rise, with its spread over the shuffles."""
    cols = list(config.features)
    frame = backtest.model_frame(features, cols, n_items).withColumn("label", F.col("y"))
    train, test = backtest.split_rows(frame, active_items, config)
    # Every variant (unshuffled, and each feature shuffled) in one table, written once; each fold's
    # model then scores all variants of its rows in a single pass.
    test = checkpoint(test)
    base_rows = test.withColumns({"feature": F.lit("__base__"), "rep": F.lit(0)})
    allv = checkpoint(base_rows.unionByName(_permute_each(test, cols, seed, blocks, repeats))
                      .repartition("fold", "feature"))
    scored = backtest.boosted(train, allv, cols, False, cfg).select("feature", "rep", "y", "prediction")
    maes = scored.groupBy("feature", "rep").agg(F.avg(F.abs(F.col("prediction") - F.col("y"))).alias("mae"))
    base = maes.filter(F.col("feature") == "__base__").select(F.col("mae").alias("base_mae"))
    rises = maes.filter(F.col("feature") != "__base__").crossJoin(F.broadcast(base)) \
        .withColumn("_rise", F.col("mae") - F.col("base_mae"))
    out = rises.groupBy("feature").agg(F.avg("mae").alias("mae"), F.first("base_mae").alias("base_mae"),
                                       F.avg("_rise").alias("rise"), F.stddev_samp("_rise").alias("rise_std"),
                                       F.count(F.lit(1)).cast("bigint").alias("repeats"))
    # One row per feature: the ranking window sees the feature list only.
    rank = F.row_number().over(Window.orderBy(F.col("rise").desc(), "feature"))
    return out.withColumn("rnk", rank.cast("int")).filter(F.col("rnk") <= top)


def feature_ablation(features: DataFrame, extras: list[DataFrame], active_items: DataFrame, n_items: int,
                     cfg: BoostingConfig = BoostingConfig(), groups: dict | None = None,
                     config: PanelConfig = PANEL) -> DataFrame:
    """MAPE change when each feature group, and 'all' of them, is added to the price-only base set, overall and per item.

    ``extras`` are per (item, price_date) feature tables joined to the matrix; ``groups`` maps a group
    name to its columns (default: calendar, imports, supply).
    """
    price = [c for c in config.features if c.startswith(("ret", "dev", "vol", "doy", "seas")) or c == "item_code"]
    groups = groups or {
        "calendar": ["month", "dayofweek", "days_to_major_holiday", "days_since_major_holiday", "days_since_solar_term"],
        "imports": ["imp_lvl", "imp_chg", "imp_yoy", "imp_gap12"],
        "supply": ["sup_chg", "sup_gap20", "amt_per_qty", "temp_gap20", "temp_range", "rain7"],
    }
    wide = features
    for e in extras:
        wide = wide.join(e, ["item", "price_date"], "left")
    # Every run reads the joined matrix; write it once to the checkpoint folder instead of re-joining.
    wide = checkpoint(wide)
    runs = {"base": price}
    runs.update({g: price + cols for g, cols in groups.items()})
    runs["all"] = price + [c for cols in groups.values() for c in cols]
    def run(named):
        name, cols = named
        reg = checkpoint(backtest.walk_forward(
            wide, active_items, n_items, "regressor", feature_cols=cols, cfg=cfg,
            config=replace(config, categorical=tuple(c for c in config.categorical if c in cols))))  # read more than once
        return mape_by_item(reg).select(F.lit(name).alias("group"), "item", "mape_model")

    allm = backtest._union(backtest.run_folds(run, list(runs.items())))
    base = allm.filter("group = 'base'").select("item", F.col("mape_model").alias("mape_base"))
    return allm.filter("group != 'base'").join(base, "item").select(
        "group", "item", "mape_base", F.col("mape_model").alias("mape_with"),
        (F.col("mape_model") - F.col("mape_base")).alias("delta"))
