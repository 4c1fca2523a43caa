"""Window features: minimum periods, seasonal history and freedom from look-ahead."""

import datetime as dt

from pyspark.sql import functions as F

from furrow.operators import cohorts, features

MART_COLS = ("item string, price_date date, price_kg_avg double, month bigint, dayofweek bigint, "
             "days_to_major_holiday bigint, days_since_major_holiday bigint, days_since_solar_term bigint")


def _mart(spark, series):
    rows = []
    for item, start, prices in series:
        for i, p in enumerate(prices):
            d = start + dt.timedelta(days=i)
            rows.append((item, d, None if p is None else float(p), d.month, (d.isoweekday() % 7) + 1, 1, 1, 1))
    return spark.createDataFrame(rows, MART_COLS)


def _codes(spark):
    return spark.createDataFrame([("a", 0), ("b", 1)], "item string, item_code int")


def test_labels_and_min_periods(spark):
    prices = [100 + (i % 7) for i in range(30)]
    fm = features.feature_matrix(_mart(spark, [("a", dt.date(2024, 1, 1), prices)]), _codes(spark), 7) \
        .orderBy("price_date").collect()
    assert fm[0].ret1 is None and fm[1].ret1 is not None
    # dev5 needs 2 values, dev20 needs 6, dev60 needs 20 (max(2, w // 3)).
    assert fm[0].dev5 is None and fm[1].dev5 is not None
    assert fm[4].dev20 is None and fm[5].dev20 is not None
    assert fm[18].dev60 is None and fm[19].dev60 is not None
    # The last 7 rows have no label; an unchanged price is not a rise.
    assert all(r.y is None and r.up is None for r in fm[-7:])
    assert fm[0].up == (prices[7] > prices[0])


def test_seasonal_deviation_needs_twenty_earlier_rows(spark):
    # 21 rows of one item within one calendar month: the first 20 have no seasonal deviation.
    fm = features.feature_matrix(_mart(spark, [("a", dt.date(2024, 1, 1), [10 + i for i in range(21)])]),
                                 _codes(spark), 7).orderBy("price_date").collect()
    assert all(r.seas_dev is None for r in fm[:20])
    assert fm[20].seas_dev is not None


def test_future_rows_do_not_change_past_features(spark):
    base = [100 + ((i * 7) % 11) for i in range(80)]
    changed = base[:60] + [500 + i for i in range(20)]
    cols = [c for c in features.feature_matrix(_mart(spark, [("a", dt.date(2024, 1, 1), base)]), _codes(spark))
            .columns if c not in ("y", "up", "future_price", "label_date")]

    def past(prices):
        fm = features.feature_matrix(_mart(spark, [("a", dt.date(2024, 1, 1), prices)]), _codes(spark))
        return fm.filter(F.col("price_date") < dt.date(2024, 3, 1)).select(*cols).orderBy("price_date").collect()

    assert past(base) == past(changed)


def test_items_do_not_leak_into_each_other(spark):
    a = [100 + (i % 5) for i in range(40)]
    one = _mart(spark, [("a", dt.date(2024, 1, 1), a), ("b", dt.date(2024, 1, 1), [50 + i for i in range(40)])])
    two = _mart(spark, [("a", dt.date(2024, 1, 1), a), ("b", dt.date(2024, 1, 1), [900 - i for i in range(40)])])
    pick = lambda m: features.feature_matrix(m, _codes(spark)).filter("item = 'a'").orderBy("price_date").collect()
    assert pick(one) == pick(two)


def test_stagnation_counts_first_row(spark):
    mart = _mart(spark, [("a", dt.date(2024, 1, 1), [1, 1, 1])])
    r = cohorts.stagnation(mart).first()
    assert abs(r.stagnation_pct - 200.0 / 3) < 1e-9
