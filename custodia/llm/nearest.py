"""Approximate nearest neighbours by inner product with projected kd-trees.

A further component gives all vectors the same length, so that the largest
inner product has the smallest distance.  Vectors are projected on a few
random normal directions and sorted into a kd-tree.  A query visits the
tree's leaves from the nearest on and computes exact inner products there.
The squared projected distance of a vector, divided by its true one, follows
a chi-square distribution; the visit ends once a vector better than those
found would lie nearer than the next leaf with probability ``SURE``.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodia.session import cut, prepare

DIRECTIONS = 8
LEAF = 256
SURE = 0.98
BLOCK = 16_384
QUERIES = 4_096


def chi_square(x: float, freedom: int = DIRECTIONS) -> float:
    """Distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """Split points at the median of their widest direction until ``LEAF`` are left."""
    done, waiting = [], [np.arange(len(points))]
    while waiting:
        own = waiting.pop()
        if len(own) <= LEAF:
            done.append(own)
            continue
        part = points[own]
        order = np.argpartition(part[:, np.ptp(part, axis=0).argmax()], len(own) // 2)
        waiting += [own[order[: len(own) // 2]], own[order[len(own) // 2 :]]]
    return done


class Index:
    """A kd-tree over the projections of distinct vectors."""

    def __init__(self, vectors: np.ndarray):
        squares = (vectors**2).sum(axis=1)
        self.reach = squares.max()
        directions = np.random.default_rng(11).standard_normal((vectors.shape[1] + 1, DIRECTIONS))
        self.directions = directions[:-1]
        points = vectors @ self.directions + np.sqrt(np.maximum(self.reach - squares, 0))[:, None] * directions[-1]
        self.rows = leaves(points)
        self.vectors = [vectors[rows] for rows in self.rows]
        self.low = np.stack([points[rows].min(axis=0) for rows in self.rows])
        self.high = np.stack([points[rows].max(axis=0) for rows in self.rows])

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of the ``k`` best vectors found."""
        point, square = query @ self.directions, (query**2).sum() + self.reach
        away = (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(axis=1)
        rows, scores = np.zeros(0, int), np.zeros(0)
        for leaf in np.argsort(away):
            if len(rows) == k and chi_square(away[leaf] / max(square - 2 * scores.min(), 1e-300)) >= SURE:
                break
            rows = np.concatenate([rows, self.rows[leaf]])
            scores = np.concatenate([scores, (self.vectors[leaf] * query).sum(axis=1)])
            if len(rows) > k:
                best = np.argpartition(-scores, k - 1)[:k]
                rows, scores = rows[best], scores[best]
        return rows, scores


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """Up to ``k`` neighbours of each query among the vectors but itself: (query_id, vec_id, score).

    Equal vectors are searched as one and stand for all their ids, so that a
    tie goes to the smallest ids however often a vector repeats.
    """
    order = np.lexsort([ids])
    distinct, group = np.unique(vectors[order], axis=0, return_inverse=True)
    order = order[np.argsort(group.ravel(), kind="stable")]
    bounds = np.append(0, np.cumsum(np.bincount(group.ravel(), minlength=len(distinct))))
    index = Index(distinct)
    for query_id, query in zip(query_ids, queries):
        rows, scores = index.search(query, min(k + 1, len(distinct)))
        spans = [ids[order[bounds[row] : min(bounds[row + 1], bounds[row] + k + 1)]] for row in rows]
        found, scores = np.concatenate(spans), np.repeat(scores, [len(span) for span in spans])
        found, scores = found[found != query_id], scores[found != query_id]
        best = np.lexsort([found, -scores])[:k]
        yield np.full(len(best), query_id), found[best], scores[best]


def usable(vector: Column) -> Column:
    """Whether a vector is not null or zero and all its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, k: int = 20, every: int = 20, vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest found of each vector whose id is divisible by ``every``.

    Returns query_id, rank from 1, vec_id and score, the inner product in
    double precision; ties go to the smaller id.  Null, zero and non-finite
    vectors and null ids take no part, vectors of another length than the
    query's are no candidates, and rows that repeat an id are one candidate
    for each different vector.

    Vectors and queries are dealt out in blocks of bounded size, and each task
    searches one block of vectors for one block of queries.
    """
    prepare(vectors.sparkSession)
    rows = cut(
        vectors.select("vec_id", F.col(vector).cast("array<double>").alias("vector"))
        .filter(F.col("vec_id").isNotNull() & usable(F.col("vector")))
        .distinct()
    )
    asked = rows.filter(F.col("vec_id") % every == 0)
    blocks, query_blocks = -(-rows.count() // BLOCK) or 1, -(-asked.count() // QUERIES) or 1

    def dealt(part: DataFrame, own: int, other: int, names: tuple[str, str], is_query: bool) -> DataFrame:
        return part.select(
            F.size("vector").alias("length"),
            F.pmod(F.xxhash64("vec_id"), F.lit(own)).alias(names[0]),
            F.explode(F.sequence(F.lit(0), F.lit(other - 1)).cast("array<bigint>")).alias(names[1]),
            F.lit(is_query).alias("is_query"),
            "vec_id",
            "vector",
        )

    def search(table: pa.Table) -> pa.Table:
        is_query = table.column("is_query").to_numpy()
        ids = table.column("vec_id").to_numpy()
        values = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if not is_query.all():
            parts += search_block(ids[~is_query], values[~is_query], ids[is_query], values[is_query], k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*parts)))))

    names = ("block", "query_block")
    found = (
        dealt(rows, blocks, query_blocks, names, False)
        .unionByName(dealt(asked, query_blocks, blocks, names[::-1], True))
        .groupBy("length", *names)
        .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
