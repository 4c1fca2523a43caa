"""Spec conformance, CSV scans with a byte-order mark, batch unions, snapshots and views."""

import os
import tempfile

import pytest

from furrow.operators import mart
from furrow.sources import specs

SPEC = "price_date date, item string, price double, qty bigint", {"itemname": "item"}


def test_conform_renames_casts_and_orders(spark):
    df = spark.createDataFrame([("20240105", "12.5", "cabbage", "junk", "x"), ("bad", "n/a", "radish", "3", "y")],
                               "price_date string, price string, itemname string, qty string, extra string")
    rows = specs.conform(df, *SPEC).collect()
    assert specs.conform(df, *SPEC).columns == ["price_date", "item", "price", "qty"]
    assert str(rows[0].price_date) == "2024-01-05" and rows[0].price == 12.5 and rows[0].qty is None
    assert rows[1].price_date is None and rows[1].price is None and rows[1].qty == 3


def test_conform_adds_missing_columns(spark):
    df = spark.createDataFrame([("cabbage",)], "item string")
    r = specs.conform(df, *SPEC).first()
    assert r.item == "cabbage" and r.price is None and r.price_date is None


def test_csv_with_byte_order_mark(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    path = os.path.join(folder, "prices.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\ufeffitemname,price\ncabbage,\"16,760\"\nradish,-\n")
    df = specs.read_text_csv(spark, path)
    assert df.columns == ["itemname", "price"]
    assert [r.price for r in df.orderBy("itemname").collect()] == ["16,760", "-"]


def test_union_skips_empty_batches(spark):
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    b = spark.createDataFrame([], "id int, s string")
    c = spark.createDataFrame([(2,)], "id int")
    out = specs.union_batches([a, b, c])
    assert sorted((r.id, r.s) for r in out.collect()) == [(1, "x"), (2, None)]
    assert specs.union_batches([b]) is None


def test_snapshot_round_trip_and_required_columns(spark):
    cols = ", ".join(f"{c} {t}" for c, t in (("item", "string"), ("price_date", "date"), ("price_kg_avg", "double"),
                                             ("month", "bigint"), ("dayofweek", "bigint"),
                                             ("days_to_major_holiday", "bigint"),
                                             ("days_since_major_holiday", "bigint"),
                                             ("days_since_solar_term", "bigint")))
    df = spark.createDataFrame([("a", None, 1.0, 1, 1, 0, 0, 0)], cols)
    path = tempfile.mkdtemp(prefix="snap-test-") + "/mart"
    assert mart.refresh_snapshot(df, path) == 1
    assert mart.load_mart(spark, path).count() == 1
    with pytest.raises(ValueError):
        mart.require_mart_columns(df.drop("month"))
    with pytest.raises(FileNotFoundError):
        mart.load_mart(spark, path + "-missing")


def test_register_views(spark, sf_small):
    from furrow.plans.jobs import panel_of

    names = panel_of(spark, sf_small).register_views()
    assert names[-1] == "daily_mart" and "calendar_daily" in names
    n = spark.sql("SELECT count(*) FROM daily_mart").first()[0]
    assert n == spark.sql("SELECT count(*) FROM price_daily").first()[0]
