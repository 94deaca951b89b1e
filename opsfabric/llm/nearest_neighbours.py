"""Nearest neighbours by inner product, through query-aware collision counting.

Vectors are projected onto many directions, and each direction keeps the
vectors sorted by their projection.  Around a query's own projections, windows
open in every sorted list and widen in steps, as if hashed again with wider
buckets.  A vector that falls into enough windows is compared exactly.  The
search ends when the k-th best match is nearer than the radius for which the
windows are wide enough to have met it.

Queries and vectors are dealt into blocks of a bounded size; one task searches
one block of vectors for one block of queries, and the best matches of all
blocks are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from opsfabric.llm.storage import store
from opsfabric.sources.tables import read_table

VECTORS_IN_BLOCK = 32_768
QUERIES_IN_BLOCK = 1_024
# Directions of projection, in sets that are orthogonal to each other.
DIRECTIONS = 16
# Half the width of a window, in units of the radius searched.
REACH = 0.5
# Standard deviations below the expected collisions from which a vector is compared.
SLACK = 1.2
FIRST_RADIUS, GROWTH = 0.2, 1.5


class ProjectionIndex:
    """Sorted projections of one block of vectors.

    A further coordinate gives all vectors the length of the longest, so the
    largest inner product with a query belongs to the nearest vector.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.vectors = vectors
        squares = (vectors ** 2).sum(axis=1)
        self.length = math.sqrt(squares.max())
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]) / self.length
        size, random = lifted.shape[1], np.random.default_rng(seed)
        sets = [np.linalg.qr(random.normal(size=(size, size)))[0] for _ in range(-(-DIRECTIONS // size))]
        self.directions = np.column_stack(sets)[:, :DIRECTIONS] * math.sqrt(size)
        projections = (lifted @ self.directions).T
        self.order = np.argsort(projections, axis=1)
        self.sorted = np.take_along_axis(projections, self.order, axis=1)
        inside = math.erf(REACH / math.sqrt(2))
        count = self.directions.shape[1]
        self.enough = max(1, math.floor(inside * count - SLACK * math.sqrt(inside * (1 - inside) * count)))

    def search(self, query: np.ndarray, k: int, skip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of about the ``k`` best vectors, in no order; rows in ``skip`` are left out."""
        unit = np.append(query, 0) / np.linalg.norm(query)
        centres = unit @ self.directions
        hits = np.zeros(len(self.vectors), np.uint8)
        fresh = np.ones(len(self.vectors), bool)
        fresh[skip] = False
        rows, products = np.zeros(0, np.int64), np.zeros(0)
        low = high = np.array([s.searchsorted(c) for s, c in zip(self.sorted, centres)])
        radius, needed = FIRST_RADIUS, 2.0
        while fresh.any():
            wide = REACH * radius
            lower = [s.searchsorted(c - wide) for s, c in zip(self.sorted, centres)]
            upper = [s.searchsorted(c + wide, "right") for s, c in zip(self.sorted, centres)]
            for order, a, b, c, d in zip(self.order, lower, low, high, upper):
                if a < b:
                    hits[order[a:b]] += 1
                if c < d:
                    hits[order[c:d]] += 1
            low, high = lower, upper
            # No two unit vectors are further apart than 2.
            met = np.flatnonzero(fresh & (hits >= self.enough)) if radius < 2 else np.flatnonzero(fresh)
            if len(met):
                fresh[met] = False
                # Fetching many single rows costs more than one pass over the block.
                exact = self.vectors[met] @ query if 16 * len(met) < len(hits) else (self.vectors @ query)[met]
                rows, products = np.concatenate([rows, met]), np.concatenate([products, exact])
                if len(rows) >= k:
                    kth = np.partition(products, len(products) - k)[len(products) - k] / (self.length * np.linalg.norm(query))
                    if 2 - 2 * kth <= radius ** 2:
                        break
                    # What is still to be met lies within the distance of the k-th best.
                    needed = math.sqrt(2 - 2 * kth)
            radius = min(radius * GROWTH, max(needed, radius * 1.01))
        return rows, products


def usable_vectors(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """One row an id (``id``, ``vector``) for vectors that are finite, not zero and of the commonest dimension."""
    values = F.transform(vectors[embedding], lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = (vectors.select(vectors[vec_id].alias("id"), values.alias("vector"))
             .where(F.col("id").isNotNull() & F.col("vector").isNotNull())
             .where(finite & F.exists("vector", lambda x: x != 0))
             .groupBy("id").agg(F.min("vector").alias("vector")))
    sound = store(sound, "vectors")
    common = sound.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return sound.where(F.size("vector") == (common["size"] if common else 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best matches found for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have an ``id`` and a ``vector`` of one dimension.  A vector
    doesn't match the query of its own id; equal scores go by id.
    """
    blocks = max(1, math.ceil(vectors.count() / VECTORS_IN_BLOCK))
    parts = max(1, math.ceil(queries.count() / QUERIES_IN_BLOCK))

    def spread(df, own, others, step_own, step_others):
        mine = F.pmod(F.xxhash64("id"), F.lit(own)) * step_own
        return df.select("id", "vector", F.explode(F.transform(F.sequence(F.lit(0), F.lit(others - 1)),
                                                               lambda i: mine + i * step_others)).alias("task"))

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        found = [[], [], []]
        if len(index) and len(asked):
            ids = index["id"].to_numpy()
            matrix = index["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            wanted = asked["vector"].combine_chunks().flatten().to_numpy().reshape(len(asked), -1)
            lists = ProjectionIndex(matrix)
            for query_id, query in zip(asked["id"].to_pylist(), wanted):
                rows, products = lists.search(query, k, np.flatnonzero(ids == query_id))
                if len(rows) > k:
                    # Matrix products of equal vectors can differ in the last bits, so ties stay in for now.
                    slack = 1e-9 * lists.length * np.linalg.norm(query)
                    rows = rows[products >= np.partition(products, len(rows) - k)[len(rows) - k] - slack]
                products = (matrix[rows] * query).sum(axis=1)
                best = np.lexsort([ids[rows], -products])[:k]
                found[0] += [query_id] * len(best)
                found[1] += ids[rows[best]].tolist()
                found[2] += products[best].tolist()
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()),
                         "score": pa.array(found[2], pa.float64())})

    tasks = spread(vectors, blocks, parts, parts, 1).groupBy("task")
    asked = spread(queries, parts, blocks, 1, parts).groupBy("task")
    found = tasks.cogroup(asked).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding (ids divisible by 20).

    Vectors that are null, zero or hold a null or non-finite number take no part.
    """
    vectors = usable_vectors(read_table(spark, folder, "embeddings", ["vec_id", "embedding"]), "vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("id") % 20 == 0))
