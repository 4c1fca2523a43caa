"""Price text, unit and caption parsing."""

from pyspark.sql import functions as F

from furrow.functions import text as T


def test_number_text_and_no_trade(spark):
    df = spark.createDataFrame([("16,760",), ("-",), ("",), ("0",), ("n/a",), (" 1 234 ",), (None,)], "s string")
    rows = df.select(T.number_text("s").alias("v"), T.no_trade_flag("s").alias("nt")).collect()
    assert [r.v for r in rows] == [16760.0, None, None, 0.0, None, 1234.0, None]
    assert [r.nt for r in rows] == [False, True, False, False, False, False, False]


def test_kind_split_and_units(spark):
    df = spark.createDataFrame([("spring(10kg(net 3))",), ("plain",), ("x(500g)",)], "k string")
    u = T.unit_text_of("k")
    rows = df.select(T.variety_of("k").alias("v"), u.alias("u"), T.unit_qty_of(u).alias("q"),
                     T.unit_base_of(u).alias("b")).collect()
    assert (rows[0].v, rows[0].u, rows[0].q, rows[0].b) == ("spring", "10kg(net 3)", 10.0, "kg")
    assert (rows[1].v, rows[1].u, rows[1].q, rows[1].b) == ("plain", None, None, None)
    assert (rows[2].q, rows[2].b) == (500.0, "g")


def test_unit_text_reaches_to_the_last_bracket(spark):
    df = spark.createDataFrame([("x(10kg) y",), ("a)b(",), ("x(1.2.3kg)",), ("x(. kg)",), ("x()",), (None,)], "k string")
    u = T.unit_text_of("k")
    rows = df.select(u.alias("u"), T.unit_qty_of(u).alias("q"), T.unit_base_of(u).alias("b")).collect()
    assert [r.u for r in rows] == ["10kg", None, "1.2.3kg", ". kg", "", None]
    assert [(r.q, r.b) for r in rows] == [(10.0, "kg")] + [(None, None)] * 5


def test_caption_parts(spark):
    df = spark.createDataFrame([("wholesale > veg > cabbage > spring > top > 10kg",), ("a > b > c",)], "c string")
    parts = T.caption_parts(F.col("c"))
    rows = df.select(*[parts[k].alias(k) for k in T.CAPTION_FIELDS], parts["field_count"].alias("n")).collect()
    assert rows[0].item == "cabbage" and rows[0].unit_raw == "10kg" and rows[0].n == 6
    assert rows[1].item == "c" and rows[1].variety is None and rows[1].n == 3
