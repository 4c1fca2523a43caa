"""Calendar distances, latest-row selection and run detection on hand-made rows."""

import datetime as dt

from furrow.operators import mart, observations, panel


def _days(spark, rows):
    return spark.createDataFrame(rows, "special_date date, date_kind string, date_name string")


def test_pre_holiday_week_and_distances(spark):
    h = dt.date(2024, 2, 10)
    days = _days(spark, [(h, "01", "Lunar New Year"), (dt.date(2024, 3, 5), "03", "Spring Term"),
                         (dt.date(2024, 3, 5), "03", "Another Term"), (dt.date(2024, 3, 1), "01", "Constitution Day")])
    cal = {r.cal_date: r for r in mart.calendar_daily(days).collect()}
    assert cal[dt.date(2024, 1, 1)].cal_date == dt.date(2024, 1, 1) and dt.date(2024, 12, 31) in cal
    flags = [cal[h - dt.timedelta(days=k)].is_pre_holiday_week for k in (8, 7, 1, 0)]
    assert flags == [False, True, True, False]
    assert cal[h].days_to_major_holiday == 0 and cal[h].is_major_holiday and cal[h].is_market_closed
    assert cal[h + dt.timedelta(days=3)].days_since_major_holiday == 3
    assert cal[h + dt.timedelta(days=3)].days_to_major_holiday is None
    assert cal[h + dt.timedelta(days=3)].is_pre_holiday_week is None
    # Names on one date are sorted and joined; the first name is the current term afterwards.
    assert cal[dt.date(2024, 3, 5)].solar_term == "Another Term, Spring Term"
    assert cal[dt.date(2024, 3, 9)].current_solar_term == "Another Term"
    assert cal[dt.date(2024, 3, 9)].days_since_solar_term == 4
    assert cal[dt.date(2024, 3, 4)].current_solar_term is None
    # A listed day that is not a day off is not a public holiday.
    assert cal[dt.date(2024, 3, 1)].is_public_holiday is False
    # Sunday closes the market.
    assert cal[dt.date(2024, 1, 7)].is_market_closed and cal[dt.date(2024, 1, 7)].dayofweek == 1


def test_latest_load_wins_and_ties_prefer_price(spark):
    t0, t1 = dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 3, 8)
    cols = ("price_date date, item string, variety string, region string, market string, unit_base string, "
            "unit_raw string, kindname_raw string, price double, unit_price double, unit_qty double, "
            "no_trade boolean, loaded_at timestamp")
    d = dt.date(2024, 1, 1)
    rows = [
        (d, "a", "v", "r", "m", "kg", "1kg", "k", 10.0, 10.0, 1.0, False, t0),
        (d, "a", "v", "r", "m", "kg", "1kg", "k", 12.0, 12.0, 1.0, False, t1),   # later correction wins
        (d, "a", "v", "r", "m", "kg", "1kg", "k", 12.0, 12.0, 1.0, False, t1),   # exact repeat counts once
        (d, "b", "v", "r", "m", "kg", "1kg", "k", None, None, 1.0, None, t1),
        (d, "b", "v", "r", "m", "kg", "1kg", "k", 5.0, 5.0, 1.0, False, t1),     # tie: larger price, NULL lowest
        (d, "c", "v", "r", None, "kg", "1kg", "k", 1.0, 1.0, 1.0, False, t0),    # NULL market is a key value
        (d, "c", "v", "r", None, "kg", "1kg", "k", 2.0, 2.0, 1.0, False, t0),
    ]
    out = {r.item: r for r in observations.price_obs_dedupe(spark.createDataFrame(rows, cols)).collect()}
    assert len(out) == 3
    assert out["a"].price == 12.0 and out["b"].price == 5.0 and out["c"].price == 2.0


def _steps(df, name):
    """How often a step stands in the plan of a query."""
    return df._jdf.queryExecution().executedPlan().toString().count(name)


def test_observations_are_sorted_once(spark):
    """A sort before the shuffle as well would spill every observation twice on large tables."""
    current = observations.price_obs_dedupe(spark.createDataFrame([], observations.OBS_SCHEMA))
    assert (_steps(current, "- Sort ["), _steps(current, "Exchange hashpartitioning")) == (1, 1)


def test_relative_panel_moves_observations_once(spark):
    rel = panel.relative_price_panel(spark.createDataFrame([], observations.OBS_SCHEMA))
    assert _steps(rel, "Exchange hashpartitioning") == 1


def test_five_positive_then_four_negative_outliers_make_one_episode(spark):
    d0 = dt.date(2024, 1, 1)
    zs = [0.0, 3.5, 4.0, 3.1, 5.0, 3.3, -3.2, -4.0, -3.5, -3.9, 0.5]
    z = spark.createDataFrame([("m1", d0 + dt.timedelta(days=i), 0.0, v, abs(v) >= 3) for i, v in enumerate(zs)],
                              "market string, price_date date, x double, z double, outlier boolean")
    eps = panel.anomaly_episodes(z).collect()
    assert len(eps) == 1
    e = eps[0]
    assert (e.start, e.end, e.days, e.direction) == (d0 + dt.timedelta(days=1), d0 + dt.timedelta(days=5), 5, "up")


def test_variance_shares_use_days_that_all_main_markets_report(spark):
    d0 = dt.date(2024, 1, 1)
    # Market b is always 2 above a; c reports one day only, and on the last day b is missing.
    rows = [("x", m, d0 + dt.timedelta(days=i), v + i % 2) for i in range(6) for m, v in (("a", 1.0), ("b", 3.0))]
    rows += [("x", "c", d0, 50.0), ("x", "a", d0 + dt.timedelta(days=6), 90.0)]
    full = spark.createDataFrame(rows, "item string, market string, price_date date, m double")
    kept = panel.balanced_panel(full, markets=2)
    assert kept.columns == full.columns
    assert sorted(map(tuple, kept.collect())) == sorted(rows[:12])
    share = panel.item_variance_shares(kept, min_days=6).first().asDict()
    # Date effect: +-0.5; market effect: +-1; nothing is left over.
    parts = sorted(v for k, v in share.items() if k not in ("item", "days"))
    assert [round(v, 6) for v in parts] == [0.0, 20.0, 80.0]
