"""Near duplicates among embeddings: an exact range join in the metric space of directions.

A cosine of c between two vectors means a distance of sqrt(2 - 2c) between their directions.  Each direction lives in
the cell of its nearest pivot, in a block of bounded size.  By the triangle inequality two cells hold a pair within the
radius r only if their pivots lie within r and the reach of both cells.  The blocks of such cells are compared with each
other.  The tasks read them from the stored table, so the comparisons may grow with the square of the rows, but the disk
only grows with the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.llm.components import components
from furrow.llm.vectors import clean_vectors, matrix, numbers, packed
from furrow.session import removed, stored

#: Vectors for one pivot; and the most pivots, since every task holds them all.
CELL_ROWS, MOST_PIVOTS = 4096, 256
BLOCK = 2048
#: The most files of blocks; each task compares the blocks of two groups of files.
MOST_FILES = 64


def _directions(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _cells(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The rows with the number of their nearest pivot and the distance to it."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            far = np.sqrt(np.maximum(0, 2 - 2 * _directions(x) @ pivots.T))
            yield pa.RecordBatch.from_arrays([pa.array(far.argmin(axis=1), pa.int32()), pa.array(far.min(axis=1)), *batch.columns],
                                             ["cell", "away", *batch.schema.names])

    kind = rows.schema["x"].dataType.simpleString()
    return rows.mapInArrow(place, f"cell int, away double, vec_id long, copies long, x {kind}")


def _near_cells(placed: DataFrame, pivots: np.ndarray, radius: float) -> DataFrame:
    """For each cell the cells from its own number on that may hold vectors within the radius of its own."""
    reach = np.full(len(pivots), -np.inf)
    for r in placed.groupBy("cell").agg(F.max("away").alias("away")).collect():  # one row a pivot
        reach[r.cell] = r.away
    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))
    near = np.triu(apart <= reach[:, None] + reach + radius + 1e-6)
    return placed.sparkSession.createDataFrame([(i, np.flatnonzero(row).tolist()) for i, row in enumerate(near)],
                                               "cell int, near array<int>")


def _labels(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each row of a symmetric link matrix reaches."""
    labels = ids
    while True:
        new = np.minimum(labels, np.where(linked, labels, np.iinfo(np.int64).max).min(axis=1))
        if (new == labels).all():
            return labels
        labels = new


def _links(pairs: DataFrame, cosine: float) -> DataFrame:
    """For each vector with links in a pair of blocks: the number of vectors linked, and one it is connected with."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                a_id, b_id = (numbers(batch.column(c), row) for c in ("vec_id", "b_id"))
                a_n, b_n = (numbers(batch.column(c), row) for c in ("copies", "b_copies"))
                linked = _directions(matrix(batch.column("x"), row)) @ _directions(matrix(batch.column("b_x"), row)).T >= cosine
                same = batch.column("same")[row].as_py()
                if same:
                    np.fill_diagonal(linked, False)
                a, b = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
                linked = linked[np.ix_(a, b)]
                ids, links = a_id[a], linked @ b_n[b]
                if not same:
                    ids, links = np.concatenate([ids, b_id[b]]), np.concatenate([links, a_n[a] @ linked])
                    square = np.zeros((len(ids), len(ids)), bool)
                    square[:len(a), len(a):], square[len(a):, :len(a)] = linked, linked.T
                    linked = square
                labels = _labels(linked, ids) if len(ids) else ids
                yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in (ids, links, labels)],
                                                 ["vec_id", "links", "label"])

    return pairs.mapInArrow(compare, "vec_id long, links long, label long")


def link_vectors(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per input row: vec_id, n_links (others with at least this cosine), component_id (smallest id reachable)
    and kept (whether that is its own id).

    Equal vectors are compared once and counted as often as they occur.  Null, zero and non-finite vectors link with
    nothing; a null id stays null, unlinked and kept.
    """
    kind = "array<float>" if vectors.schema[vector_col].dataType.elementType == T.FloatType() else "array<double>"
    rows = clean_vectors(vectors, id_col, vector_col).select(
        "vec_id", F.col("x").cast(kind).alias("x"), F.xxhash64("x").alias("key"), F.xxhash64(F.lit(1), "x").alias("key2"))
    keys = ["key", "key2"]  # 128 bits stand for a vector, so that only its first copy is moved
    least = [F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")]
    classes = stored(rows.groupBy(*keys).agg(*least))
    n_classes = classes.count()
    chosen = classes.orderBy(*keys).limit(min(MOST_PIVOTS, max(1, n_classes // CELL_ROWS))).select(*keys)
    pivots = [r.x for r in rows.join(F.broadcast(chosen), keys).groupBy(*keys).agg(F.first("x").alias("x")).collect()]
    pivots = _directions(np.array(pivots)) if pivots else np.zeros((1, 1))
    placed = stored(_cells(rows.groupBy(*keys).agg(*least, F.first("x").alias("x")).select("vec_id", "copies", "x"), pivots))
    files = min(MOST_FILES, n_classes // (4 * BLOCK) + 1)
    blocks = stored(packed(placed, ["cell"], BLOCK, ["vec_id", "copies", "x"])
                    .join(F.broadcast(_near_cells(placed, pivots, math.sqrt(2 - 2 * cosine))), "cell")
                    .repartition(files, "cell", "block"))
    removed(placed)
    others = blocks.select(F.col("cell").alias("b_cell"), F.col("block").alias("b_block"), F.col("vec_id").alias("b_id"),
                           F.col("copies").alias("b_copies"), F.col("x").alias("b_x"))
    same_cell = F.col("cell") == F.col("b_cell")
    # No column to join on: each task reads the blocks of two files, where a shuffle would write every pair of them.
    pairs = blocks.join(others.hint("shuffle_replicate_nl"), F.array_contains("near", F.col("b_cell"))
                        & (~same_cell | (F.col("block") <= F.col("b_block"))))
    pairs = pairs.withColumn("same", same_cell & (F.col("block") == F.col("b_block")))
    links = stored(_links(pairs.select("vec_id", "copies", "x", "b_id", "b_copies", "b_x", "same"), cosine))

    totals = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = components(links.select(F.col("vec_id").alias("a"), F.col("label").alias("b")))
    of_class = (classes.join(totals, "vec_id", "left").join(groups, classes["vec_id"] == groups["node"], "left")
                .select(*keys, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component_id", classes["vec_id"]).alias("component_id")))
    of_row = rows.join(of_class, keys).select("vec_id", "n_links", "component_id").dropDuplicates(["vec_id"])
    own = F.col(id_col).cast("long")
    return (vectors.select(own.alias("vec_id")).join(of_row, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
