"""Named jobs: each reads a folder of tables and returns one result DataFrame.

Every job has the signature ``job(spark, root) -> DataFrame`` where ``root`` is the folder holding the
``<name>.parquet`` tables.  Jobs compose the operators; the shared chain (observations -> daily price
-> mart -> features -> out-of-fold predictions) is built once per session by :class:`Panel` and read
back from the shared work folder, so running many reports does not repeat the chain.
"""

from __future__ import annotations

import logging
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.config import PANEL
from furrow.operators import (backtest, cohorts, contracts, dims, evaluation, features, live, metrics, monitor,
                              observations, panel, profile, strategies)
from furrow.plans import loading
from furrow.plans.panel import MART_INPUTS, Panel
from furrow.session import stored, work_dir
from furrow.sources import feeds, sinks

_PANELS: dict[tuple[int, str], Panel] = {}
_LOCK = threading.Lock()
LOGGER = logging.getLogger(__name__)


def panel_of(spark: SparkSession, root: str) -> Panel:
    """One :class:`Panel` per (session, folder), so cached intermediates are shared by all jobs."""
    key = (id(spark), root.rstrip("/"))
    with _LOCK:
        p = _PANELS.get(key)
        if p is None or p.spark is not spark:
            p = _PANELS[key] = Panel(spark, root)
        return p


# ------------------------------------------------------------------ ingestion of landed feeds
def price_feed_ingest(spark, root):
    """Market observations of the daily feed, written by month; unreadable responses go to a quarantine table."""
    p = panel_of(spark, root)
    feed = p.tables.read("price_feed")
    p.written("price-feed-quarantine", feeds.price_feed_quarantine(feed), "price_feed")
    return p.written("price-feed", feeds.price_feed_ingest(feed), "price_feed", month_of="price_date")


def price_agg_ingest(spark, root):
    p = panel_of(spark, root)
    return p.written("price-aggregates", feeds.price_agg_ingest(p.tables.read("price_feed")), "price_feed",
                     month_of="price_date")


def trend_monthly_ingest(spark, root):
    p = panel_of(spark, root)
    return p.written("monthly-trend", feeds.trend_monthly_ingest(p.tables.read("trend_feed")), "trend_feed")


def trend_yearly_ingest(spark, root):
    return feeds.trend_yearly_ingest(panel_of(spark, root).tables.read("trend_feed"))


def weather_ingest(spark, root):
    return panel_of(spark, root).weather


def weather_page_audit(spark, root):
    return feeds.weather_page_audit(panel_of(spark, root).tables.read("weather_pages"))


def special_day_ingest(spark, root):
    return panel_of(spark, root).special_days


def shipment_ingest(spark, root):
    return panel_of(spark, root).landed_shipments


def contract_ingest(spark, root):
    return panel_of(spark, root).contracts


def contract_price_gap(spark, root):
    p = panel_of(spark, root)
    return contracts.contract_price_gap(p.contracts, p.price_daily(), p.crop_dim)


def import_ingest(spark, root):
    return panel_of(spark, root).imports


def grade_ingest(spark, root):
    return feeds.grade_ingest(panel_of(spark, root).tables.read("grade_obs"))


# ------------------------------------------------------------------ observations and dimensions
def price_obs_dedupe(spark, root):
    return panel_of(spark, root).obs_current


def price_obs_reload(spark, root, start: str = "2024-01-01", end: str = "2024-12-31"):
    """The observation table after reloading [start, end] from the parsed daily feed; the source table stays as it is."""
    p = panel_of(spark, root)
    return loading.reload_observations(p, feeds.price_feed_ingest(p.tables.read("price_feed")), start, end)[0]


def price_obs_save(spark, root, mode: str = "append", batch: DataFrame | None = None):
    """The observation table after appending the parsed daily feed, or another batch, or replacing all by it."""
    table, written = loading.save_observations(panel_of(spark, root), mode, batch)
    LOGGER.info("%s: %d rows written", mode, written.rows)
    return table


def collection_run(spark, root):
    return loading.collect_feeds(panel_of(spark, root))


def nightly_run(spark, root, end=None):
    return loading.nightly(panel_of(spark, root), end)


def range_preview(spark, root, start: str = "2026-01-01", end: str = "2026-03-31",
                  names=("price_obs", "shipment", "signal_log")):
    return sinks.preview_range(panel_of(spark, root).tables, list(names), start, end)


def catalog_lookup(spark, root, names=None, category_code=None):
    return dims.catalog_lookup(panel_of(spark, root).crop_dim, names, category_code)


def item_dim_bridge(spark, root):
    return panel_of(spark, root).bridge


def grain_audit(spark, root):
    return observations.grain_audit(panel_of(spark, root).tables.read("price_obs"))


def quality_report(spark, root):
    return observations.quality_report(panel_of(spark, root).tables.read("price_obs"))


def no_trade_profile(spark, root):
    return observations.no_trade_profile(panel_of(spark, root).obs_current)


# ------------------------------------------------------------------ daily views and mart
def price_daily(spark, root):
    return panel_of(spark, root).price_daily()


def price_daily_approx(spark, root):
    return panel_of(spark, root).price_daily(approx_median=True)


def weather_daily(spark, root):
    return panel_of(spark, root).weather_daily


def shipment_daily(spark, root):
    return panel_of(spark, root).shipment_daily


def calendar_daily(spark, root):
    return panel_of(spark, root).calendar


def daily_mart(spark, root):
    return panel_of(spark, root).mart


def coverage_profile(spark, root):
    return monitor.coverage_profile(panel_of(spark, root).mart)


def data_quality_gate(spark, root, today=None):
    p = panel_of(spark, root)
    return monitor.data_quality_gate(p.mart, p.active_items, today)


def missing_items(spark, root, as_of=None):
    p = panel_of(spark, root)
    return monitor.missing_items(p.mart, p.active_items, as_of)


# ------------------------------------------------------------------ features
def feature_matrix(spark, root):
    return panel_of(spark, root).feature_matrix(drop_unlabeled=True)


def lagged_covariates(spark, root):
    return features.lagged_covariates(panel_of(spark, root).mart)


def weather_shock_features(spark, root):
    return features.weather_shock_features(panel_of(spark, root).mart)


def shipment_shock_features(spark, root):
    return features.shipment_shock_features(panel_of(spark, root).mart)


def cross_item_return(spark, root):
    return features.cross_item_return(panel_of(spark, root).feature_matrix(drop_unlabeled=False))


def trade_intensity_features(spark, root):
    return features.trade_intensity_features(panel_of(spark, root).mart)


def same_day_supply_features(spark, root):
    return features.same_day_supply_features(panel_of(spark, root).mart)


def import_lag_features(spark, root):
    p = panel_of(spark, root)
    return features.import_lag_features(p.mart, p.imports)


def item_cohorts(spark, root):
    return panel_of(spark, root).cohorts


# ------------------------------------------------------------------ backtests
def fold_assignment(spark, root):
    p = panel_of(spark, root)
    return backtest.fold_assignment(p.feature_matrix(), p.active_items, p.config)


def holdout_split(spark, root, val_start: str = "2025-01-01", test_start: str = "2025-07-01"):
    return backtest.holdout_split(panel_of(spark, root).feature_matrix(), val_start, test_start,
                                  PANEL.embargo_days)


def baseline_forecasts(spark, root):
    return backtest.baseline_forecasts(panel_of(spark, root).feature_matrix())


def walk_forward_backtest(spark, root):
    return panel_of(spark, root).oof_classifier


def walk_forward_regression(spark, root):
    return panel_of(spark, root).oof_regression


def probability_calibration(spark, root, method: str = "isotonic"):
    p = panel_of(spark, root)
    return backtest.calibrated_walk_forward(p.feature_matrix(), p.active_items, p.n_items, method, p.boosting)


def alternative_learners(spark, root):
    p = panel_of(spark, root)
    return p.alternative("forest").unionByName(p.alternative("logistic"))


def ensemble_probability(spark, root, members: str = "learners"):
    """Mean probability per test row: of the base run and the two alternative learners, or of runs with five 'seeds'."""
    if members not in ("learners", "seeds"):
        raise ValueError("members must be 'learners' or 'seeds'")
    p = panel_of(spark, root)
    if members == "seeds":
        return backtest.seed_ensemble(p.feature_matrix(), p.active_items, p.n_items, p.boosting, p.config)
    base = p.oof_classifier.select(*backtest.KEY, "up", "prob_up")
    return backtest.ensemble([base, p.alternative("forest"), p.alternative("logistic")])


def noise_floor(spark, root):
    p = panel_of(spark, root)
    return p.written("noise-floor", lambda: evaluation.noise_floor(p.feature_matrix(), p.active_items, p.n_items, p.boosting), *MART_INPUTS)


def training_scope_comparison(spark, root):
    p = panel_of(spark, root)
    scoped = strategies.by_scope(p.feature_matrix(), p.active_items, p.n_items, False, p.boosting, p.config)
    return strategies.training_scope_comparison(scoped, p.oof_regression)


def refit_frequency(spark, root):
    p = panel_of(spark, root)
    return strategies.refit_frequency(p.feature_matrix(), p.active_items, p.n_items, p.oof_classifier, p.boosting, p.config)


def strategy_crossover_cost(spark, root):
    p = panel_of(spark, root)
    scoped = strategies.by_scope(p.feature_matrix(), cohorts.members(p.cohorts, "focus"), p.n_items, True, p.boosting, p.config)
    return strategies.strategy_crossover_cost(stored(scoped), p.oof_classifier)


def supply_gain_consistency(spark, root):
    p = panel_of(spark, root)
    shipped = ["ship_qty", "ship_amt", "ship_w1_qty", "ship_w2_qty", "ship_w3_qty", "ship_w4_qty", "ship_market_cnt"]
    changes = ["sup_chg", "sup_gap20", "amt_per_qty"]
    key = ["item", "price_date"]
    wide = p.feature_matrix().drop(*shipped, *changes).join(p.mart.select(*key, *shipped), key, "left") \
        .join(features.same_day_supply_features(p.mart).select(*key, *changes), key, "left")
    supply = backtest.walk_forward(wide, p.active_items, p.n_items, feature_cols=[*p.config.features, *shipped, *changes], cfg=p.boosting)
    return strategies.supply_gain_consistency(p.oof_classifier, stored(supply))


def feature_ablation(spark, root):
    p = panel_of(spark, root)
    extra = features.import_lag_features(p.mart, p.imports)
    supply = features.same_day_supply_features(p.mart)
    return evaluation.feature_ablation(p.feature_matrix(), [extra, supply], p.active_items, p.n_items, p.boosting)


def permutation_importance(spark, root):
    p = panel_of(spark, root)
    return evaluation.permutation_importance(p.feature_matrix(), p.active_items, p.n_items, p.boosting)


def tuning_search(spark, root, candidates: int = 20):
    p = panel_of(spark, root)
    return evaluation.tuning_search(p.feature_matrix(), p.active_items, p.n_items, p.boosting, candidates)


# ------------------------------------------------------------------ regression evaluation
def mape_by_item(spark, root):
    return evaluation.mape_by_item(panel_of(spark, root).oof_regression)


def fold_stability(spark, root):
    return evaluation.fold_stability(panel_of(spark, root).oof_regression)


def error_diagnostics(spark, root):
    return evaluation.error_diagnostics(panel_of(spark, root).oof_regression)


def direction_skill(spark, root):
    p = panel_of(spark, root)
    return evaluation.direction_skill(p.oof_classifier, p.oof_regression)


def item_routing(spark, root):
    p = panel_of(spark, root)
    return evaluation.item_routing(p.oof_regression, p.feature_matrix(), p.config)


def time_routing(spark, root):
    p = panel_of(spark, root)
    return evaluation.time_routing(p.oof_regression, p.feature_matrix())


def fold_consistency(spark, root):
    p = panel_of(spark, root)
    return evaluation.fold_consistency(p.oof_classifier, p.alternative("logistic"))


def matched_comparison(spark, root):
    p = panel_of(spark, root)
    floor = noise_floor(spark, root).where("metric = 'confident_accuracy'").first()
    return evaluation.matched_comparison(p.oof_classifier, p.alternative("logistic"), floor=floor["floor"] or 0.0)


# ------------------------------------------------------------------ live signals and decision metrics
def signal_outcomes(spark, root):
    return panel_of(spark, root).outcomes


def logged_price_revision(spark, root):
    p = panel_of(spark, root)
    return live.logged_price_revision(p.tables.read("signal_log"), p.tables.read("price_obs"), p.crop_dim, p.price_daily())


def signal_stability_by_year(spark, root):
    return live.signal_stability_by_year(panel_of(spark, root).outcomes)


def _scored(spark, root) -> DataFrame:
    return live.scored_rows(panel_of(spark, root).outcomes)


def scorecard(spark, root):
    return metrics.scorecard(_scored(spark, root))


def cohort_scorecard(spark, root):
    return metrics.cohort_scorecard(_scored(spark, root), panel_of(spark, root).cohorts)


def score_at_coverage(spark, root, coverage: float = 0.32):
    return metrics.score_at_coverage(_scored(spark, root), coverage)


def confidence_sweep(spark, root):
    return metrics.confidence_sweep(_scored(spark, root), panel_of(spark, root).cohorts)


def accuracy_breakdown(spark, root):
    return metrics.accuracy_breakdown(_scored(spark, root))


def confident_by_month(spark, root):
    return metrics.confident_by_month(_scored(spark, root))


def confidence_histogram(spark, root):
    return metrics.confidence_histogram(_scored(spark, root))


def reliability_bins(spark, root):
    return metrics.reliability_bins(_scored(spark, root))


def timing_value(spark, root):
    return metrics.timing_value(_scored(spark, root))


def spike_alarm(spark, root):
    return metrics.spike_alarm(_scored(spark, root))


def threshold_walk_forward(spark, root):
    return metrics.threshold_walk_forward(_scored(spark, root))


def signal_spread(spark, root):
    return evaluation.signal_spread(_scored(spark, root))


def golden_metric_check(spark, root, expectations: DataFrame | None = None):
    card = metrics.cohort_scorecard(_scored(spark, root), panel_of(spark, root).cohorts)
    if expectations is None:
        expectations = evaluation.expectations_from(card)
    return evaluation.golden_metric_check(card, expectations)


def net_gain_under_costs(spark, root, costs=(0.0, 1.0, 2.0, 5.0)):
    p = panel_of(spark, root)
    grades = panel.grade_discount(feeds.grade_ingest(p.tables.read("grade_obs")))
    return evaluation.net_gain_under_costs(_scored(spark, root), p.cohorts, grades, costs)


def shelf_life_tradeoff(spark, root):
    return evaluation.shelf_life_tradeoff(_scored(spark, root), panel_of(spark, root).crop_dim)


def latest_signals(spark, root):
    return live.latest_signals(panel_of(spark, root).tables.read("signal_log"))


def live_score(spark, root):
    return live.live_score(panel_of(spark, root).outcomes)


def cumulative_accuracy(spark, root):
    return live.cumulative_accuracy(panel_of(spark, root).outcomes)


def open_positions(spark, root):
    p = panel_of(spark, root)
    return live.open_positions(p.outcomes, p.mart)


def daily_signal(spark, root, as_of=None, today=None):
    """Today's signal per active item, logged with lineage; empty when the quality gate blocks the run.

    With no ``today`` the run replays the signal date: the gate checks freshness as of the latest
    mart date, as a daily run on that date would have.  Pass ``today`` to gate against the calendar.
    """
    p = panel_of(spark, root)
    if today is None:
        today = as_of or p.mart.agg(F.max("price_date")).first()[0]
    try:
        signals, missing = p.daily_signal(as_of=as_of, today=today)
    except monitor.GateFailed as failed:
        # A blocked run publishes and logs nothing: the day's signal table is empty.
        LOGGER.warning("no signals: %s", failed)
        return spark.createDataFrame([], live.LOG_SCHEMA)
    if names := sorted(r["item"] for r in missing.collect()):  # at most the item catalog
        LOGGER.warning("active items without a row on the signal date: %s", ", ".join(names))
    return signals


def report_export(spark, root):
    p = panel_of(spark, root)
    out_dir = f"{work_dir(spark)}/export-{sinks.run_token()}"
    reports = {
        "confidence_sweep": confidence_sweep(spark, root),
        "accuracy_breakdown": accuracy_breakdown(spark, root),
        "weekly_price_series": profile.weekly_price_series(p.mart),
    }
    return sinks.export_reports(live.latest_signals(p.tables.read("signal_log")), reports, out_dir)


# ------------------------------------------------------------------ series profiles
def distribution_summary(spark, root):
    return profile.distribution_summary(panel_of(spark, root).mart)


def seasonal_index(spark, root):
    return profile.seasonal_index(panel_of(spark, root).mart)


def seasonal_profile(spark, root):
    return profile.seasonal_profile(panel_of(spark, root).mart)


def holiday_profile(spark, root):
    return profile.holiday_profile(panel_of(spark, root).mart)


def spearman_traits(spark, root):
    return profile.spearman_traits(panel_of(spark, root).mart)


def import_lead_lag(spark, root):
    p = panel_of(spark, root)
    return profile.import_lead_lag(p.mart, p.imports)


def persistence_stats(spark, root):
    return profile.persistence_stats(panel_of(spark, root).mart)


def item_profile(spark, root):
    p = panel_of(spark, root)
    return profile.item_profile(p.mart, cohorts.stagnation(p.mart), evaluation.mape_by_item(p.oof_regression))


def longest_flat_run(spark, root):
    return profile.longest_flat_run(panel_of(spark, root).mart)


def stagnation_diagnosis(spark, root):
    return profile.stagnation_diagnosis(panel_of(spark, root).mart)


def price_quantity_stagnation(spark, root):
    return profile.price_quantity_stagnation(panel_of(spark, root).mart)


def weekly_price_series(spark, root):
    return profile.weekly_price_series(panel_of(spark, root).mart)


def top_movers(spark, root):
    return profile.top_movers(profile.weekly_price_series(panel_of(spark, root).mart))


# ------------------------------------------------------------------ market panel
def relative_price_panel(spark, root):
    return panel_of(spark, root).rel_panel(4)


def market_dispersion(spark, root):
    return panel.market_dispersion(panel_of(spark, root).rel_panel(4))


def market_premium(spark, root):
    return panel.market_premium(panel_of(spark, root).rel_panel(1))


def parallel_trend(spark, root, benchmark=None):
    return panel.parallel_trend(panel_of(spark, root).rel_panel(1), benchmark)


def kind_mix_distance(spark, root):
    return panel.kind_mix_distance(panel_of(spark, root).obs_canonical)


def robust_zscore(spark, root):
    return panel_of(spark, root).zscores


def anomaly_episodes(spark, root):
    return panel.anomaly_episodes(panel_of(spark, root).zscores)


def episode_breadth(spark, root):
    p = panel_of(spark, root)
    rel = p.rel_panel(4)
    return panel.episode_breadth(panel.anomaly_episodes(p.zscores), rel)


def observation_gaps(spark, root):
    return panel.observation_gaps(panel_of(spark, root).obs_current)


def holiday_event_study(spark, root):
    p = panel_of(spark, root)
    return panel.holiday_event_study(p.zscores, p.calendar)


def _compared_markets(spark, root, markets: int | None) -> DataFrame:
    """Item-days with two markets or more; with ``markets``, only those that so many main markets all report."""
    rel = panel_of(spark, root).rel_panel(2)
    return rel if markets is None else panel.balanced_panel(rel, markets)


def variance_decomposition(spark, root, markets: int | None = None):
    return panel.variance_decomposition(_compared_markets(spark, root, markets))


def item_variance_shares(spark, root, markets: int | None = None):
    return panel.item_variance_shares(_compared_markets(spark, root, markets))


def grade_discount(spark, root):
    return panel.grade_discount(feeds.grade_ingest(panel_of(spark, root).tables.read("grade_obs")))

