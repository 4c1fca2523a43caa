"""Batches from outside: fit them to a table's columns, read CSV exports as text, put batches together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "\ufeff"


def conform(df: DataFrame, schema: str, renames: dict[str, str] | None = None) -> DataFrame:
    """Fit a batch to the columns of ``schema``, written as ``"name type, ..."``, in that order.

    Columns are found by name, after ``renames`` (from a source name to a table name).  Values that can't be read as the
    column's type are NULL, dates may be written ``yyyyMMdd``, missing columns are NULL, and all others are dropped.
    """
    df = df.withColumnsRenamed({old: new for old, new in (renames or {}).items() if old in df.columns})

    def fitted(name: str, kind: str) -> Column:
        if name not in df.columns:
            return F.lit(None).cast(kind)
        value = F.col(name).try_cast(kind)
        return F.coalesce(value, F.try_to_date(F.col(name).cast("string"), "yyyyMMdd")) if kind == "date" else value

    columns = [column.split() for column in schema.split(",")]
    return df.select(*[fitted(name, kind).alias(name) for name, kind in columns])


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export with a header, every column read as text and a leading byte-order mark removed."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return raw.toDF(*[c.lstrip(BOM).strip() for c in raw.columns])


def union_batches(frames: list[DataFrame]) -> DataFrame | None:
    """Bag union by column name of the non-empty batches (None when every batch is empty)."""
    kept = [f for f in frames if f is not None and not f.isEmpty()]
    if not kept:
        return None
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), kept)
