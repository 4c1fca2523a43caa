"""Embedding tables as blocks of bounded size, the unit of work of the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """vec_id and x (doubles) of the rows that can be compared.

    Left out are null ids and vectors that are null, empty, zero or hold null or non-finite components, and vectors
    whose length isn't the most frequent one.
    """
    x = F.col(vector_col).cast("array<double>")
    kept = (rows.select(F.col(id_col).cast("long").alias("vec_id"), x.alias("x"))
            .where(F.col("vec_id").isNotNull() & F.coalesce(F.forall("x", lambda v: v.isNotNull()), F.lit(False)))
            .where(F.forall("x", lambda v: ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("x", lambda v: v != 0)))
    size = kept.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return kept.where(F.size("x") == (size["size"] if size else 0))


def packed(rows: DataFrame, keys: list[str], size: int, columns: list[str]) -> DataFrame:
    """Rows gathered by keys into blocks of about size rows: keys, block, and an array of each column.

    A key with many rows gets many blocks, numbered from 0 to its n_blocks - 1.
    """
    counts = rows.groupBy(*keys).agg(F.ceil(F.count("*") / size).cast("int").alias("n_blocks"))
    dealt = rows.join(counts, keys) if keys else rows.crossJoin(F.broadcast(counts))
    return (dealt.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("n_blocks")).cast("int"))
            .groupBy(*keys, "block", "n_blocks")
            .agg(F.collect_list(F.struct(*columns)).alias("rows"))
            .select(*keys, "block", "n_blocks", *[F.col(f"rows.{c}").alias(c) for c in columns]))


def matrix(column: pa.Array, row: int) -> np.ndarray:
    """A block's vectors, one in a row."""
    vectors = column[row].values
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def numbers(column: pa.Array, row: int) -> np.ndarray:
    """A block's plain column."""
    return column[row].values.to_numpy(zero_copy_only=False)
