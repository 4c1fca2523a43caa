"""Jobs that write tables, and reports on late prices, contracts and training strategies.  All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from furrow.config import BoostingConfig
from furrow.operators import contracts, dims, live, mart, strategies
from furrow.operators.observations import OBS_SCHEMA, price_obs_dedupe
from furrow.plans import loading
from furrow.plans.panel import Panel
from furrow.sources import feeds

CROPS = "item_name string, aliases array<string>, stations array<string>, ship_class string, ship_subclass string, " \
        "shelf_life_days long, has_contract boolean, is_focus boolean, category_code string, item_code string, hs_codes array<string>"


def day(text):
    return dt.datetime.fromisoformat(text)


def crops(spark):
    return spark.createDataFrame([("cabbage", ["kale"], [], "1", "1", 5, True, True, "1", "1", [])], CROPS)


@pytest.fixture(scope="module")
def small_panel(spark, sf_small):
    return Panel(spark, sf_small, boosting=BoostingConfig(max_iter=3))


def test_nightly_run_equals_a_full_rebuild(spark, small_panel):
    p = small_panel
    batch = feeds.price_feed_ingest(p.tables.price_feed)
    end = batch.agg(F.max("price_date")).first()[0]
    start = end - dt.timedelta(days=7)
    obs, written = loading.reload_observations(p, batch, start, end)
    assert written.rows and obs.where(F.col("price_date").between(start, end)).count() == written.rows
    prices = mart.price_daily(dims.canonical_items(price_obs_dedupe(obs), p.crop_dim))
    whole = mart.daily_mart(prices, p.weather_daily, p.shipment_daily, p.calendar)

    def plain(df):  # sums of doubles may differ in the last digits
        return sorted((r["item"], r.price_date, round(r.price_kg_avg, 6), r.obs_cnt, r.stn_cnt, r.ship_market_cnt, r.holiday_name,
                       r.days_since_solar_term) for r in df.collect())

    first, second = (plain(loading.nightly(p)) for _ in range(2))
    assert first == second and sorted(map(str, first)) == sorted(map(str, plain(whole)))


def test_saving_observations(small_panel):
    p = small_panel
    old, batch = p.tables.price_obs.count(), feeds.price_feed_ingest(p.tables.price_feed).count()
    table, written = loading.save_observations(p)
    assert (table.count(), written.rows) == (old + batch, batch)
    assert loading.save_observations(p, "replace")[0].count() == batch
    assert loading.save_observations(p, "replace", p.tables.price_obs.limit(0))[0].count() == old
    with pytest.raises(ValueError):
        loading.save_observations(p, "merge")


def test_later_corrections_never_change_the_known_price(spark):
    d = dt.date(2024, 3, 1)

    def seen(item, market, price, loaded, base="kg"):
        return (d, item, "v", "r", market, base, "1kg", "v(1kg)", price, price, 1.0, False, day(loaded))

    obs = [seen("kale", "m1", 100.0, "2024-03-01T10:00"), seen("kale", "m1", 130.0, "2024-03-01T20:00"),
           seen("kale", "m1", 900.0, "2024-03-03T10:00"), seen("cabbage", "m2", 110.0, "2024-03-01T12:00"),
           seen("cabbage", "m3", 700.0, "2024-03-09T12:00")]
    rest = (1.0, 0.9, 0.4, "hold", 0.2, 5, True, "s", "m", d, 1, 7)
    log = [(day("2024-03-01T11:00"), d, "cabbage", *rest), (day("2024-03-01T23:00"), d, "cabbage", *rest), (day("2024-03-01T23:00"), d, "melon", *rest)]
    for rows in (obs, obs[:2] + obs[3:4]):
        table = spark.createDataFrame(rows, OBS_SCHEMA)
        daily = mart.price_daily(dims.canonical_items(price_obs_dedupe(table), crops(spark)))
        found = {r["item"]: r for r in live.logged_price_revision(spark.createDataFrame(log, live.LOG_SCHEMA), table, crops(spark), daily).collect()}
        assert (found["cabbage"].known_price, found["cabbage"].known_obs) == (120.0, 2)
        assert found["melon"].known_price is None and found["melon"].current_obs == 0
        assert found["cabbage"].revision_pct == pytest.approx(375.0 if rows is obs else 0.0)


def test_contract_prices_against_the_market(spark):
    month = dt.date(2024, 5, 1)
    rows = [("cabbage", month, 100.0, 40.0, 8000.0), ("kale", month, None, 10.0, 2000.0), ("melon", month, 0.0, None, 5.0), ("kale", None, 1.0, 1.0, 1.0)]
    grid = spark.createDataFrame(rows, "item string, month date, kg_applied double, kg_contracted double, won_contracted double")
    daily = spark.createDataFrame([("cabbage", dt.date(2024, 5, i), 150.0 + 20 * i) for i in (1, 4)], "item string, price_date date, price_kg_avg double")
    found = {r["item"]: r for r in contracts.contract_price_gap(grid, daily, crops(spark)).collect()}
    c = found["cabbage"]
    assert (c.apply_kg, c.contract_kg, c.uptake_pct, c.contract_price, c.market_price, c.gap_pct) == (100.0, 50.0, 50.0, 200.0, 200.0, 0.0)
    assert len(found) == 2 and found["melon"].uptake_pct is None and found["melon"].contract_price is None


def test_cost_at_which_two_strategies_earn_the_same(spark):
    rows = [("f", "a", dt.date(2024, 1, i + 1), 100.0, 110.0 if i % 2 else 90.0, bool(i % 2)) for i in range(10)]
    names = "fold string, item string, price_date date, price_kg_avg double, future_price double, up boolean"
    table = spark.createDataFrame(rows, names)
    sure = table.select("*", F.when(F.col("up"), 0.9).otherwise(0.1).alias("prediction"), F.lit("item").alias("scope"))
    pooled = table.withColumn("prob_up", F.when(F.col("up") & (F.dayofmonth("price_date") == 2), 0.9).otherwise(0.5))
    r, = strategies.strategy_crossover_cost(sure, pooled).collect()
    assert (r.strategy, r.n, r.held_share, r.base_held_share) == ("item", 10, 0.5, 0.1)
    assert (r.gain_pct, r.base_gain_pct, r.crossover_pct) == (pytest.approx(5.0), pytest.approx(1.0), pytest.approx(10.0))
