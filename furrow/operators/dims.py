"""Item dimension: conformed names, stations, shipment codes and flags; catalog lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.keys import small

# Reference SQL (DuckDB dialect): every name form and its catalog item; own names beat aliases,
# and an alias listed by several items keeps the first item in name order.
ITEM_NAME_MAP_SQL = """
SELECT name, item FROM (
  SELECT name, item, row_number() OVER (PARTITION BY name ORDER BY own, item) AS rn
  FROM (SELECT item_name AS name, item_name AS item, 0 AS own FROM crop_dim
        UNION ALL
        SELECT unnest(aliases) AS name, item_name AS item, 1 AS own FROM crop_dim) forms
  WHERE name IS NOT NULL) ranked
WHERE rn = 1
"""


# Reference SQL (DuckDB dialect): the conformed item dimension, one row per name form.
ITEM_DIM_BRIDGE_SQL = f"""
WITH names AS ({ITEM_NAME_MAP_SQL})
SELECT n.name, n.item, list_sort(list_distinct(coalesce(c.stations, CAST([] AS VARCHAR[])))) AS stations,
       c.ship_class, c.ship_subclass, CAST(c.shelf_life_days AS BIGINT) AS shelf_life_days, c.has_contract, c.is_focus
FROM names n JOIN crop_dim c ON c.item_name = n.item
"""

# Reference SQL (DuckDB dialect): the whole catalog when no name or category filter is given.
CATALOG_LOOKUP_SQL = """
SELECT DISTINCT item_name, item_code, category_code, true AS found FROM crop_dim
"""

def item_dim_bridge(crop_dim: DataFrame) -> DataFrame:
    """One row per name form (item name or alias) mapped to its item, with the item's attributes.

    An item's own name maps to itself; an alias listed by several items keeps the first item in name
    order, and never overrides an item's own name.
    """
    attrs = crop_dim.select(
        F.col("item_name").alias("item"),
        F.array_sort(F.array_distinct(F.array_compact(F.coalesce("stations", F.array().cast("array<string>")))))
        .alias("stations"),
        "ship_class", "ship_subclass", "shelf_life_days", "has_contract", "is_focus",
    )
    own = crop_dim.select(F.col("item_name").alias("name"), F.col("item_name").alias("item"), F.lit(0).alias("_p"))
    aliases = crop_dim.select(F.explode("aliases").alias("name"), F.col("item_name").alias("item"),
                              F.lit(1).alias("_p"))
    forms = own.unionByName(aliases).filter(F.col("name").isNotNull())
    w = Window.partitionBy("name").orderBy("_p", "item")
    first = forms.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select("name", "item")
    return first.join(attrs, "item").select(
        "name", "item", "stations", "ship_class", "ship_subclass",
        F.col("shelf_life_days").cast("bigint"), "has_contract", "is_focus")


def name_map(crop_dim: DataFrame) -> DataFrame:
    """(name, canonical) pairs for every name form; a small, fixed-size table."""
    return item_dim_bridge(crop_dim).select("name", F.col("item").alias("canonical"))


def canonical_items(df: DataFrame, crop_dim: DataFrame, col: str = "item") -> DataFrame:
    """Replace alias spellings in ``col`` by the catalog's item name; unknown names stay as written."""
    m = small(name_map(crop_dim).withColumnRenamed("name", "_name"))
    return (df.join(m, df[col] == m["_name"], "left")
            .withColumn(col, F.coalesce(F.col("canonical"), F.col(col)))
            .drop("_name", "canonical"))


def item_codes(crop_dim: DataFrame) -> DataFrame:
    """Stable integer code per item: its 0-based position among catalog names in sorted order."""
    w = Window.orderBy("item")
    return crop_dim.select(F.col("item_name").alias("item")).distinct() \
        .withColumn("item_code", (F.row_number().over(w) - 1).cast("int"))


def catalog_lookup(crop_dim: DataFrame, names: list[str] | None = None,
                   category_code: str | None = None) -> DataFrame:
    """Catalog rows matching the requested names and category, plus one not-found row per missing name."""
    cat = crop_dim.select("item_name", "item_code", "category_code").distinct()
    if category_code is not None:
        cat = cat.filter(F.col("category_code") == category_code)
    spark = crop_dim.sparkSession
    if names is not None:
        req = spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "item_name string")
        cat = cat.join(F.broadcast(req), "item_name", "left_semi")
        missing = req.join(cat.select("item_name"), "item_name", "left_anti") \
            .select("item_name", F.lit(None).cast("string").alias("item_code"),
                    F.lit(None).cast("string").alias("category_code"), F.lit(False).alias("found"))
    found = cat.withColumn("found", F.lit(True))
    out = found if names is None else found.unionByName(missing)
    return out.orderBy("item_code", "item_name")
