"""The shared plan of the panel: observations -> daily price -> mart -> features.

``Panel`` composes the operators over one folder of tables.  Intermediates that many jobs reuse (the
mart and the feature matrix) are written once to the shared work folder and read back, which both
cuts lineage and avoids recomputing the whole chain for every report.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.config import PANEL, BoostingConfig, PanelConfig
from furrow.operators import backtest, cohorts, dims, features, live, mart, observations, panel
from furrow.session import materialize
from furrow.sources import feeds
from furrow.sources.tables import Tables

MART_INPUTS = ("price_obs", "crop_dim", "weather_pages", "shipment", "special_days")


class Panel:
    def __init__(self, spark: SparkSession, root: str, config: PanelConfig = PANEL,
                 boosting: BoostingConfig = BoostingConfig()):
        self.spark = spark
        self.tables = Tables(spark, root)
        self.config = config
        self.boosting = boosting

    def written(self, name: str, df, *inputs: str, month_of: str | None = None) -> DataFrame:
        """The table ``name``, written once for the given state of its input tables."""
        return materialize(self.spark, df, name, self.tables.paths(*inputs), month_of=month_of)

    # ------------------------------------------------------------ typed inputs
    @cached_property
    def crop_dim(self) -> DataFrame:
        return self.tables.read("crop_dim")

    @cached_property
    def bridge(self) -> DataFrame:
        return dims.item_dim_bridge(self.crop_dim)

    @cached_property
    def obs_current(self) -> DataFrame:
        """The current observations, written once; every reader loads only the columns it uses."""
        return self.written("current-observations", observations.price_obs_dedupe(self.tables.read("price_obs")), "price_obs")

    @cached_property
    def obs_canonical(self) -> DataFrame:
        return dims.canonical_items(self.obs_current, self.crop_dim)

    @cached_property
    def weather(self) -> DataFrame:
        return self.written("weather", feeds.weather_ingest(self.tables.read("weather_pages")), "weather_pages",
                            month_of="obs_date")

    def requests(self, table: str, read) -> DataFrame:
        """The requests of a landed table of pages; those that lack records are also written as a table of their own."""
        found = self.written(f"{table}-requests", read(self.tables.read(table)), table)
        self.written(f"{table}-incomplete", feeds.incomplete_requests(found), table)
        return found

    @cached_property
    def landed_shipments(self) -> DataFrame:
        return self.written("shipments", feeds.shipment_ingest(self.requests("shipment_pages", feeds.shipment_requests)),
                            "shipment_pages", month_of="price_date")

    @cached_property
    def contracts(self) -> DataFrame:
        requests = self.requests("contract_pages", feeds.contract_requests)
        return self.written("contracts", feeds.contract_ingest(feeds.current_pages(requests)), "contract_pages")

    @cached_property
    def imports(self) -> DataFrame:
        return feeds.import_ingest(self.tables.read("import_feed"), self.crop_dim)

    @cached_property
    def special_days(self) -> DataFrame:
        return feeds.special_day_ingest(self.tables.read("special_days"))

    # ------------------------------------------------------------ daily views
    def price_daily(self, approx_median: bool = False) -> DataFrame:
        """The daily price, from current observations that the same tasks pick and aggregate, without a table in between."""
        def daily() -> DataFrame:
            current = observations.price_obs_dedupe(self.tables.read("price_obs"))
            return mart.price_daily(dims.canonical_items(current, self.crop_dim), approx_median=approx_median)
        return self.written("daily-price-approx" if approx_median else "daily-price", daily, "price_obs", "crop_dim")

    @cached_property
    def weather_daily(self) -> DataFrame:
        return mart.weather_daily(self.weather, self.bridge)

    @cached_property
    def shipment_daily(self) -> DataFrame:
        return mart.shipment_daily(self.tables.read("shipment"), self.crop_dim)

    @cached_property
    def calendar(self) -> DataFrame:
        return mart.calendar_daily(self.special_days)

    def build_mart(self) -> DataFrame:
        ship = self.shipment_daily if self.tables.exists("shipment") else None
        cal = self.calendar if self.tables.exists("special_days") else None
        return mart.daily_mart(self.price_daily(), self.weather_daily, ship, cal)

    @cached_property
    def mart(self) -> DataFrame:
        """The mart snapshot: written once per identity of its inputs, then scanned."""
        snap = materialize(self.spark, self.build_mart(), "mart", self.tables.paths(*MART_INPUTS))
        return mart.require_mart_columns(snap)

    # ------------------------------------------------------------ features
    def feature_matrix(self, drop_unlabeled: bool = True) -> DataFrame:
        full = self.features_all
        return full.filter("y IS NOT NULL") if drop_unlabeled else full

    @cached_property
    def features_all(self) -> DataFrame:
        """Feature matrix of every mart row (labels NULL where the horizon is not reached), persisted."""
        built = features.feature_matrix(self.mart, dims.item_codes(self.crop_dim), self.config.horizon)
        return materialize(self.spark, built, "features", self.tables.paths(*MART_INPUTS),
                           version=f"h{self.config.horizon}")

    # ------------------------------------------------------------ cohorts
    @cached_property
    def cohorts(self) -> DataFrame:
        return cohorts.item_cohorts(self.mart, self.crop_dim, self.config.stagnant_pct, self.config.storable_days)

    @cached_property
    def active_items(self) -> DataFrame:
        return cohorts.members(self.cohorts, "active")

    @cached_property
    def n_items(self) -> int:
        """Size of the item catalog, which fixes the width of the categorical item code."""
        return self.crop_dim.count()

    # ------------------------------------------------------------ out-of-fold predictions
    def _inputs(self):
        return self.tables.paths(*MART_INPUTS)

    def _version(self, *parts) -> str:
        return backtest.spec_version(backtest.boosting_params(self.boosting), self.boosting.seed,
                                     list(self.config.features) + [str(p) for p in parts], self.config.horizon)

    @cached_property
    def oof_classifier(self) -> DataFrame:
        def preds():
            return backtest.walk_forward(self.feature_matrix(), self.active_items, self.n_items, "classifier",
                                         cfg=self.boosting, config=self.config)
        return materialize(self.spark, preds, "oof-classifier", self._inputs(), self._version("clf"))

    @cached_property
    def oof_regression(self) -> DataFrame:
        def preds():
            return backtest.walk_forward(self.feature_matrix(), self.active_items, self.n_items, "regressor",
                                         cfg=self.boosting, config=self.config)
        return materialize(self.spark, preds, "oof-regression", self._inputs(), self._version("reg"))

    def alternative(self, learner: str) -> DataFrame:
        def preds():
            return backtest.alternative_learner(self.feature_matrix(), self.active_items, self.n_items, learner,
                                                self.config)
        return materialize(self.spark, preds, f"oof-{learner}", self._inputs(), self._version(learner))

    # ------------------------------------------------------------ live signals
    @cached_property
    def outcomes(self) -> DataFrame:
        return live.signal_outcomes(self.tables.read("signal_log"), self.mart)

    # ------------------------------------------------------------ market panel
    @cached_property
    def rel_panel_all(self) -> DataFrame:
        """The relative-price panel of every item-day (any number of markets), written once."""
        built = panel.relative_price_panel(self.obs_canonical, 1)
        return materialize(self.spark, built, "relative-panel", self.tables.paths("price_obs", "crop_dim"))

    def rel_panel(self, min_markets: int = 4) -> DataFrame:
        """Item-days with at least ``min_markets`` markets; the relative price does not depend on it."""
        return self.rel_panel_all.filter(self.rel_panel_all["n_markets"] >= min_markets)

    @cached_property
    def zscores(self) -> DataFrame:
        return panel.robust_zscore(self.rel_panel(4))

    # ------------------------------------------------------------ today's signal
    def daily_signal(self, as_of=None, today=None, log_path: str | None = None) -> DataFrame:
        """Gate, retrain, signal, append to the signal log and report missing items.

        The quality gate runs first, over mart rows dated up to ``as_of``, and a failed verdict raises
        :class:`monitor.GateFailed`.  The gate's ``today`` defaults to the run date.  The signals are
        appended to the log at ``log_path`` (by default, one log per panel in the shared work folder);
        active items with no row on the signal date are returned as the second element.
        """
        from furrow.operators import monitor
        from furrow.session import work_dir

        known = self.mart if as_of is None else self.mart.filter(F.col("price_date") <= F.lit(str(as_of)).cast("date"))
        gate = monitor.data_quality_gate(known, self.active_items, today)
        monitor.require_pass(gate)
        signals = live.daily_signal(self.features_all, self.active_items, self.crop_dim, self.n_items,
                                    as_of=as_of, cfg=self.boosting, config=self.config,
                                    storable_days=self.config.storable_days)
        panel_id = hashlib.sha256(self.tables.root.encode()).hexdigest()[:12]
        path = log_path or f"{work_dir(self.spark)}/signal-log-{panel_id}"
        signals.write.mode("append").partitionBy("price_date").parquet(path)
        logged = self.spark.read.parquet(path)
        newest = logged.agg(F.max("predicted_at").alias("predicted_at"))
        run = logged.join(F.broadcast(newest), "predicted_at").select(*live.LOG_COLUMNS)
        missing = monitor.missing_items(self.mart, self.active_items, as_of)
        return run.orderBy(F.col("confidence").desc(), "item"), missing

    # ------------------------------------------------------------ views
    def register_views(self) -> list[str]:
        """Register the daily views as temporary views, idempotently; sources that are absent are skipped.

        Returns the names registered: price_daily, weather_daily, shipment_daily (when the shipment
        table exists), calendar_daily (when the calendar exists) and daily_mart.
        """
        names = []
        views = {"price_daily": lambda: self.price_daily(), "weather_daily": lambda: self.weather_daily}
        if self.tables.exists("shipment"):
            views["shipment_daily"] = lambda: self.shipment_daily
        if self.tables.exists("special_days"):
            views["calendar_daily"] = lambda: self.calendar
        views["daily_mart"] = lambda: self.mart
        for name, make in views.items():
            make().createOrReplaceTempView(name)
            names.append(name)
        return names
