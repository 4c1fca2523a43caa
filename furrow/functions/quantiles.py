"""Exact quantiles of long columns, without holding a column in one task.

An approximate quantile a little below and one a little above the wanted one enclose it.  The values outside that range are only
counted, and the distinct values inside it are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Relative rank error of the approximate quantiles is 1 / ACCURACY; the range reaches MARGIN to both sides, ten times as far.
ACCURACY, MARGIN = 10_000, 0.001


def quantiles(df: DataFrame, wanted: dict[str, tuple[Column, float]], groups: tuple[str, ...] = ()) -> DataFrame:
    """One row per group with a column for each entry of ``wanted``: name -> (value, share from 0 to 1).

    The results equal ``percentile``: linearly interpolated between neighbours, NULL values left out, NULL where a group has
    no value.  Without ``groups`` there is one row, also for an empty table.
    """
    groups = list(groups)
    values = {name: value.cast("double") for name, (value, _) in wanted.items()}
    bounds = []
    for name, (_, share) in wanted.items():
        v = values[name]
        low = F.min(v) if share <= MARGIN else F.percentile_approx(v, share - MARGIN, ACCURACY)
        high = F.max(v) if share >= 1 - MARGIN else F.percentile_approx(v, share + MARGIN, ACCURACY)
        bounds.append(F.struct(F.lit(name).alias("name"), F.lit(float(share)).alias("share"), F.count(v).alias("n"),
                               low.alias("low"), high.alias("high")))
    ranges = df.groupBy(*groups).agg(F.array(*bounds).alias("_ranges"))
    keys = [F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)]
    names = [f"_g{i}" for i in range(len(groups))]

    rows = df.select(*keys, F.explode(F.array(*[F.struct(F.lit(n).alias("name"), v.alias("v")) for n, v in values.items()])).alias("_e")) \
        .select(*names, "_e.name", "_e.v").where("v is not null")
    of_group = ranges.select(*keys, F.inline("_ranges"))
    same = F.lit(True)
    for name in names:
        same = same & rows[name].eqNullSafe(of_group[name])
    # Without groups the ranges are one row for each wanted quantile.
    inside = rows.join(of_group if groups else F.broadcast(of_group), same & (rows["name"] == of_group["name"])) \
        .select(*[rows[n] for n in names], rows["name"], "share", "n", "v",
                F.when(F.col("v") < F.col("low"), -1).when(F.col("v") > F.col("high"), 1).otherwise(0).alias("_side"))
    # Beyond the range, only the value next to it can be a neighbour of the quantile.
    counted = inside.withColumn("_own", F.when(F.col("_side") == 0, F.col("v"))).groupBy(*names, "name", "share", "n", "_side", "_own") \
        .agg(F.count(F.lit(1)).alias("_times"), F.when(F.col("_side") < 0, F.max("v")).otherwise(F.min("v")).alias("v"))
    upward = Window.partitionBy(*names, "name").orderBy("v")
    place = F.col("share") * (F.col("n") - 1)
    found = counted.withColumns({"_upto": F.sum("_times").over(upward), "_place": place}) \
        .groupBy(*names, "name", "_place").agg(
            F.min(F.when(F.col("_upto") > F.floor("_place"), F.col("v"))).alias("_a"),
            F.min(F.when(F.col("_upto") > F.ceil("_place"), F.col("v"))).alias("_b"))
    between = (F.ceil("_place") - F.col("_place")) * F.col("_a") + (F.col("_place") - F.floor("_place")) * F.col("_b")
    exact = F.when(F.col("_a") == F.col("_b"), F.col("_a")).otherwise(between)
    wide = found.groupBy(*names).agg(*[F.max(F.when(F.col("name") == n, exact)).alias(n) for n in wanted])
    if not groups:
        return wide
    every = ranges.select(*groups)
    same = F.lit(True)
    for i, group in enumerate(groups):
        same = same & every[group].eqNullSafe(wide[f"_g{i}"])
    return every.join(wide, same, "left").select(*[every[g] for g in groups], *wanted)
