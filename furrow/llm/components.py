"""Connected components of a graph given as edges, for groups of near duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.session import stored


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """Label each node of edges (a, b) with the smallest node of its component: node, component_id.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its smaller ones, to the
    smallest it knows.  Only minima are aggregated, so a node with very many neighbours costs no large group.  Nodes
    without an edge to another are not listed.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = _fingerprint(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        edges = stored(smaller.select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
            .select("e.*").where("a != b").distinct())
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("component_id")),
        F.struct(F.col("b").alias("node"), F.col("b").alias("component_id")))).alias("e")).select("e.*").distinct()
