"""Mixing sources to target weights by repeating documents.

Each document of a source is repeated a Poisson number of times whose mean is what the source needs to reach its
weight.  The number comes from inverting the Poisson distribution at a hash of the document, so it needs no state,
is the same on every run, and no source has to be gathered or ranked anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.session import stored

#: Larger rates are drawn as a sum of independent parts of at most this mean, which keeps exp(-mean) exact.
PART_MEAN = 16.0
#: Terms of a part's distribution; the chance of a larger count is far below 2 ** -53.
TERMS = 96
#: Up to so many sources their rates go to every task, and texts needn't be shuffled to meet them.
FEW_SOURCES = 100_000


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, total: float | None = None,
                     source_col: str = "source") -> DataFrame:
    """One row per source: source, and rate, the mean number of copies of each of its documents.

    weights has one row per source with columns source and weight; sources that it doesn't name, or gives a null or
    negative weight, are left out of the mix.  Without it all sources weigh the same.  total is the wanted number of
    documents, by default as many as there are.  A null source is a source like any other.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n"))
    weighted = (sizes.withColumn("weight", F.lit(1.0)) if weights is None else
                sizes.join(weights.select(F.col("source").alias("_s"), F.col("weight").cast("double").alias("weight")),
                           F.col("source").eqNullSafe(F.col("_s"))).drop("_s").where("weight > 0"))
    sums = weighted.agg(F.sum("weight").alias("weights"), F.sum("n").alias("rows"))
    wanted = F.col("rows") if total is None else F.lit(float(total))
    return weighted.crossJoin(F.broadcast(sums)).select(
        "source", (wanted * F.col("weight") / F.col("weights") / F.col("n")).alias("rate"))


def _draw(rate, seed: int, *keys):
    """A Poisson number with this mean for each row, from a hash of the keys."""
    parts = F.greatest(F.ceil(rate / PART_MEAN), F.lit(1)).cast("int")
    mean = rate / parts

    def count(part):
        uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), part, *keys), 11) * F.lit(2.0 ** -53)
        start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"), F.lit(0).alias("n"))
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(TERMS)), start,
            lambda a, k: F.when(a["sum"] > uniform, a).otherwise(F.struct(
                (a.p * mean / k).alias("p"), (a["sum"] + a.p * mean / k).alias("sum"), k.alias("n"))),
            lambda a: a.n)

    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda total, part: total + count(part))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, total: float | None = None, seed: int = 17,
                id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Repeat and drop documents so that each source takes its weight's share of the rows, in random order.

    Returns the columns of docs.  Rows with the same id are drawn alike, those without one by their whole content.  An
    empty table stays empty.
    """
    hashed = [f.name for f in docs.schema.fields if "map<" not in f.dataType.simpleString()]
    own = [F.col(id_col), F.when(F.col(id_col).isNull(), F.xxhash64(*hashed))]  # a null leaves a hash as it is
    rates = stored(repetition_rates(docs, weights, total, source_col)
                   .select(F.col("source").alias("_source"), F.col("rate").alias("_rate")))
    if rates.count() <= FEW_SOURCES:
        rates = F.broadcast(rates)
    drawn = (docs.join(rates, F.col(source_col).eqNullSafe(F.col("_source")))
             .withColumn("_copies", _draw(F.col("_rate"), seed, *own)).where("_copies > 0")
             .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
             .withColumn("_place", F.xxhash64(F.lit(seed + 1), *own, F.col("_copy"))))
    return drawn.repartition("_place").sortWithinPartitions("_place").select(*docs.columns)
