"""Range reload of a month-partitioned table: replace semantics, idempotence and guards."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from furrow.sources import sinks

SCHEMA = "price_date date, item string, market string, price double, loaded_at timestamp"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _table(spark, rows):
    path = tempfile.mkdtemp(prefix="reload-test-") + "/t"
    if rows:
        sinks.MonthTable(spark, path, SCHEMA).save(_rows(spark, rows))
    return sinks.MonthTable(spark, path, SCHEMA)  # a table that another process made


def _key(r):
    return (r[0] or dt.date.min, r[1:])


def _read(table):
    return sorted(((r.price_date, r.item, r.market, r.price) for r in table.read().collect()), key=_key)


T0 = dt.datetime(2024, 1, 1)
OLD = [
    (dt.date(2024, 1, 31), "a", "m1", 1.0, T0),
    (dt.date(2024, 2, 1), "a", "m1", 2.0, T0),
    (dt.date(2024, 2, 2), "b", "m2", 3.0, T0),   # item the batch lacks: still replaced
    (dt.date(2024, 3, 1), "a", "m1", 4.0, T0),
    (None, "a", "m1", 5.0, T0),                  # NULL date always stays
]


def test_replace_range_is_idempotent(spark):
    table = _table(spark, OLD)
    batch = _rows(spark, [(dt.date(2024, 2, 1), "a", "m1", 20.0, None), (None, "a", "m1", 1.0, None),
                          (dt.date(2024, 5, 1), "a", "m1", 99.0, None)])   # outside: clipped
    for run in range(2):
        written = table.reload(batch, "2024-02-01", "2024-02-29")
        assert (written.rows, written.clipped) == (1, 2)
        assert _read(table) == sorted([(dt.date(2024, 1, 31), "a", "m1", 1.0), (dt.date(2024, 2, 1), "a", "m1", 20.0),
                                       (dt.date(2024, 3, 1), "a", "m1", 4.0), (None, "a", "m1", 5.0)], key=_key)


def test_partial_months_keep_rows_outside_the_range(spark):
    table = _table(spark, OLD)
    table.reload(_rows(spark, [(dt.date(2024, 2, 2), "c", "m3", 7.0, None)]), "2024-02-02", "2024-03-10")
    got = _read(table)
    assert got == sorted([(dt.date(2024, 1, 31), "a", "m1", 1.0), (dt.date(2024, 2, 1), "a", "m1", 2.0),
                          (dt.date(2024, 2, 2), "c", "m3", 7.0), (None, "a", "m1", 5.0)], key=_key)  # March is gone


def test_batches_that_change_nothing(spark):
    table = _table(spark, OLD)
    before = _read(table)
    outside = _rows(spark, [(dt.date(2025, 1, 1), "a", "m1", 1.0, None)])
    assert table.reload(outside, "2024-02-01", "2024-02-29").rows == 0
    assert table.save(_rows(spark, []), "replace") == sinks.Written()
    with pytest.raises(ValueError):
        table.reload(_rows(spark, OLD), "2024-03-01", "2024-02-01")
    with pytest.raises(ValueError):
        table.save(outside, "upsert")
    broken = outside.withColumn("price", F.raise_error(F.lit("the source broke off")).cast("double"))
    with pytest.raises(Exception, match="broke off"):
        table.save(broken, "replace")
    assert _read(table) == before


def test_append_twice_then_replace_the_whole_table(spark):
    table = _table(spark, OLD)
    batch = spark.createDataFrame([("20240203", "a", "9.5", "x"), (None, "b", "junk", "y")], "price_date string, item string, price string, other string")
    for _ in range(2):
        assert table.save(batch) == sinks.Written(2, 1, dt.date(2024, 2, 3), dt.date(2024, 2, 3))
    assert len(_read(table)) == len(OLD) + 4
    table.save(batch, "replace")
    assert _read(table) == [(None, "b", None, None), (dt.date(2024, 2, 3), "a", None, 9.5)]


def test_reload_into_an_empty_table(spark):
    table = _table(spark, [])
    table.reload(_rows(spark, [(dt.date(2024, 2, 3), "a", "m1", 9.0, None)]), "2024-02-01", "2024-02-29")
    assert _read(table) == [(dt.date(2024, 2, 3), "a", "m1", 9.0)]
