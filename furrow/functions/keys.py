"""Keyed row selection: latest row per key, run labelling (gaps and islands), checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key under ``order`` (descending orders pick the latest).

    Written as ``row_number() == 1`` so that Catalyst applies its window group limit, which drops
    rows before the shuffle's sort completes.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def run_ids(df: DataFrame, keys: list[str], order: str, is_break: Column, name: str = "run_id") -> DataFrame:
    """Label runs: a new run starts on every row where ``is_break`` is true (or NULL)."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(
        name, F.sum(F.when(F.coalesce(is_break, F.lit(True)), 1).otherwise(0)).over(
            w.rowsBetween(Window.unboundedPreceding, 0)))


def small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows; otherwise leave the join to AQE.

    Used for dimension tables (catalogs, calendars, fold and threshold tables) whose size does not
    grow with the fact data.  The count is one cheap job over a tiny table.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
