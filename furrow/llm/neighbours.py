"""Approximate nearest neighbours by a few random projections.

Projecting onto m directions drawn from a normal (2-stable) distribution turns a distance d into one whose square is
d squared times a chi-square number with m degrees of freedom.  Each block of vectors keeps its projections in a
kd-tree.  A query takes the leaves from the nearest on, checks the true distances in each, and stops when a neighbour
better than its current k-th would, with the wanted certainty, have been projected nearer than the next leaf.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.vectors import clean_vectors, matrix, numbers, packed

#: Vectors under one tree, and queries that are sent to a tree together.
INDEX_BLOCK, QUERY_BLOCK = 8192, 512
#: Points in a leaf, and leaves checked between two tests of the stopping rule.
LEAF, STEP = 64, 8


def chi_square_quantile(certainty: float, freedom: int) -> float:
    """Where the chi-square distribution with an even number of degrees of freedom reaches certainty."""
    def above(x: float) -> float:
        return math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))

    low, high = 0.0, 1000.0
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (mid, high) if above(mid) > 1 - certainty else (low, mid)
    return high


class Tree:
    """A kd-tree over projected points: the points of each leaf and the leaf's box."""

    def __init__(self, points: np.ndarray):
        self.leaves, todo = [], [np.arange(len(points))]
        while todo:
            own = todo.pop()
            if len(own) <= LEAF:
                self.leaves.append(own)
                continue
            axis = np.argmax(np.ptp(points[own], axis=0))
            own = own[np.argsort(points[own, axis], kind="stable")]
            todo += [own[len(own) // 2:], own[:len(own) // 2]]
        self.low = np.array([points[own].min(axis=0) for own in self.leaves])
        self.high = np.array([points[own].max(axis=0) for own in self.leaves])

    def leaf_distances(self, query: np.ndarray) -> np.ndarray:
        """Squared distance of a query to each leaf's box."""
        return (np.maximum(np.maximum(self.low - query, query - self.high), 0) ** 2).sum(axis=1)


def search(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, directions: np.ndarray,
           limit: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its id, and the ids and distances of the k nearest found in x."""
    tree = Tree(x @ directions)
    for query_id, query, projected in zip(query_ids, queries, queries @ directions, strict=True):
        box = tree.leaf_distances(projected)
        order = np.argsort(box, kind="stable")
        near, far = np.zeros(0, np.int64), np.zeros(0)
        for at in range(0, len(order), STEP):
            if len(near) == k and box[order[at]] > limit * far[-1] + 1e-9:
                break
            own = np.concatenate([tree.leaves[leaf] for leaf in order[at:at + STEP]])
            own = own[ids[own] != query_id]
            near = np.concatenate([near, own])
            far = np.concatenate([far, ((x[own] - query) ** 2).sum(axis=1)])
            best = np.lexsort((ids[near], far))[:k]
            near, far = near[best], far[best]
        yield query_id, ids[near], np.sqrt(far)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, certainty: float = 0.97, dimensions: int = 12,
            seed: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k nearest vectors found for each query: query_id, rank from 1, vec_id and score, the Euclidean distance.

    queries are rows of the same columns; a query never finds its own id.  Ties go to the smaller vec_id, fewer than
    k candidates are all returned.  Null, zero and non-finite vectors take no part; repeated rows each count.
    dimensions must be even.  On average a true neighbour is found with at least the given certainty.
    """
    index = packed(clean_vectors(vectors, id_col, vector_col), [], INDEX_BLOCK, ["vec_id", "x"])
    asked = packed(clean_vectors(queries, id_col, vector_col).dropDuplicates(["vec_id"]), [], QUERY_BLOCK, ["vec_id", "x"])
    blocks = index.agg(F.max("n_blocks").alias("all_blocks"))
    sent = (asked.crossJoin(F.broadcast(blocks))
            .select(F.col("vec_id").alias("query_id"), F.col("x").alias("query"),
                    F.explode(F.sequence(F.lit(0), F.col("all_blocks") - 1)).alias("block")))
    limit = chi_square_quantile(certainty, dimensions)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x = matrix(batch.column("x"), row)
                directions = np.random.default_rng(seed).standard_normal((x.shape[1], dimensions))
                hits = list(search(numbers(batch.column("vec_id"), row), x, numbers(batch.column("query_id"), row),
                                   matrix(batch.column("query"), row), k, directions, limit))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, _, _ in hits], [len(i) for _, i, _ in hits]), pa.int64()),
                     pa.array(np.concatenate([i for _, i, _ in hits]), pa.int64()),
                     pa.array(np.concatenate([d for _, _, d in hits]), pa.float64())], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (index.join(sent, "block").select("vec_id", "x", "query_id", "query")
            .mapInArrow(found, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
