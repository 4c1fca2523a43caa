"""Jobs that write tables: saving and reloading observations, loading all feeds, and the nightly run.

The source tables are never changed.  Each job works on versioned tables of its own in the shared work folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import dims, features, mart, monitor
from furrow.operators.observations import OBS_SCHEMA, price_obs_dedupe
from furrow.plans.panel import Panel
from furrow.session import stored, work_dir
from furrow.sources import feeds, sinks

LOGGER = logging.getLogger(__name__)


def _schema(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def new_table(spark: SparkSession, name: str, schema: str, date_col: str = "price_date") -> sinks.MonthTable:
    return sinks.MonthTable(spark, f"{work_dir(spark)}/{name}-{sinks.run_token()}", schema, date_col)


def stamped(batch: DataFrame) -> DataFrame:
    """A batch of parsed observations, marked as loaded now."""
    return batch.withColumn("loaded_at", F.current_timestamp())


def save_observations(panel: Panel, mode: str = "append", batch: DataFrame | None = None) -> tuple[DataFrame, sinks.Written]:
    """The observation table after appending a batch, or replacing all by it, and what was written."""
    if mode not in sinks.SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {sinks.SAVE_MODES}")
    table = new_table(panel.spark, "observations", OBS_SCHEMA)
    table.save(panel.tables.read("price_obs"))
    written = table.save(stamped(feeds.price_feed_ingest(panel.tables.read("price_feed")) if batch is None else batch), mode)
    return table.read(), written


def reload_observations(panel: Panel, batch: DataFrame, start, end) -> tuple[DataFrame, sinks.Written]:
    """The observation table after replacing the days from start to end by a batch, and what was written.

    Only the months that the range touches are copied; the others are read from the source as they are.
    """
    obs = panel.tables.read("price_obs")
    month, low, high = F.trunc("price_date", "month"), F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    touched = F.coalesce(month.between(F.trunc(low, "month"), F.trunc(high, "month")), F.lit(False))
    table = new_table(panel.spark, "observations", OBS_SCHEMA)
    table.save(obs.where(touched))
    written = table.reload(stamped(batch), start, end)
    return obs.where(~touched).select(*table.read().columns).unionByName(table.read()), written


def collect_feeds(panel: Panel, tables: dict[str, sinks.MonthTable] | None = None) -> DataFrame:
    """Load every landed feed into its typed table and report, per table, the rows written and the dates they span.

    Each table's old content is replaced; a feed without rows leaves its table as it was.
    """
    read = panel.tables.read
    month = F.try_to_date("ym", "yyyy.MM")
    loads = {
        "price_obs": (feeds.price_feed_ingest(read("price_feed")), "price_date"),
        "price_agg": (feeds.price_agg_ingest(read("price_feed")), "price_date"),
        "monthly_price": (feeds.trend_monthly_ingest(read("trend_feed")), "price_date"),
        "yearly_price": (feeds.trend_yearly_ingest(read("trend_feed")), "price_date"),
        "weather": (feeds.weather_ingest(read("weather_pages")), "obs_date"),
        "shipment": (feeds.shipment_ingest(panel.requests("shipment_pages", feeds.shipment_requests)), "price_date"),
        "special_day": (panel.special_days, "special_date"),
        "import": (panel.imports.withColumn("month", month), "month"),
    }
    report = []
    for name, (rows, date_col) in loads.items():
        table = (tables or {}).get(name) or new_table(panel.spark, name, _schema(rows), date_col)
        written = table.save(rows, "replace")
        report.append((name, written.rows, written.undated, written.first, written.last))
    return panel.spark.createDataFrame(report, "table_name string, rows_written long, undated_rows long, first_date date, last_date date")


def nightly(panel: Panel, end=None, days: int = 7) -> DataFrame:
    """Reload the last days of prices, bring the mart up to date, check it and publish the day's signals.

    Returns the mart after the run.  Only item-days in the reloaded range are computed anew; all others are kept as they
    were, so the work grows with the range and not with the history.  The quality gate and the signals look at the latest
    mart date up to ``end``; a failed gate is reported and publishes nothing.
    """
    spark, read = panel.spark, panel.tables.read
    batch = stored(feeds.price_feed_ingest(read("price_feed")))
    end = end or batch.agg(F.max("price_date")).first()[0]
    if end is None:
        return panel.mart
    last = F.lit(str(end)).cast("date")
    start = spark.range(1).select(F.date_sub(last, days)).first()[0]
    obs, written = reload_observations(panel, batch, start, end)
    averages = feeds.price_agg_ingest(read("price_feed"))
    national = new_table(spark, "averages", _schema(averages))
    national.save(averages)
    national.reload(averages, start, end)
    LOGGER.info("reloaded %s to %s: %s", start, end, written)

    inside = F.col("price_date").between(F.lit(start), last)
    snapshot = panel.mart
    if written.rows:
        prices = mart.price_daily(dims.canonical_items(price_obs_dedupe(obs.where(inside)), panel.crop_dim))
        fresh = mart.daily_mart(prices, panel.weather_daily, panel.shipment_daily, panel.calendar)
        snapshot = stored(panel.mart.where(~inside).unionByName(fresh.select(*panel.mart.columns)))

    today = snapshot.where(F.col("price_date") <= last).agg(F.max("price_date")).first()[0]
    updated = Panel(spark, panel.tables.root, panel.config, panel.boosting)
    updated.mart = snapshot
    updated.features_all = features.feature_matrix(snapshot, dims.item_codes(panel.crop_dim), panel.config.horizon)
    try:
        signals, missing = updated.daily_signal(as_of=today, today=end)
        LOGGER.info("%d signals for %s; items without a price: %d", signals.count(), today, missing.count())
    except monitor.GateFailed as failed:
        LOGGER.warning("no signals for %s: %s", today, failed)
    return snapshot
