"""Approximate nearest neighbours by collision-counting hashing.

Every vector is projected onto a number of random lines, and each line keeps its
values in order. A query opens a window around its own value on every line and
counts how often it meets each vector. Vectors met often enough are verified with
their exact cosine. The windows widen, which rehashes all vectors virtually,
until the wanted neighbours lie within the radius that the windows stand for.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINES = 160
#: The first radius, half a window for radius 1, and how much a radius exceeds the one before it.
FIRST_RADIUS, HALF_WIDTH, GROWTH = 0.5, 1.43, 1.3
#: Vectors and queries that one task compares at most, on average.
BLOCK_VECTORS, BLOCK_QUERIES = 12_000, 3_000


_MET = math.erf(HALF_WIDTH / math.sqrt(2))
#: Collisions that a vector at the radius reaches in 19 of 20 cases.
THRESHOLD = math.floor(LINES * (_MET - 1.64 * math.sqrt(_MET * (1 - _MET) / LINES)))


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors brought near length 1 by powers of two, which changes no digit and keeps squares from vanishing."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])


class CollisionIndex:
    """Sorted projections of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors = ids, scaled(vectors)
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.lines = np.random.default_rng(11).standard_normal((vectors.shape[1], LINES))
        values = (vectors / self.norms[:, None]) @ self.lines
        order = np.argsort(values, axis=0, kind="stable")
        self.values = np.ascontiguousarray(np.take_along_axis(values, order, axis=0).T)
        self.order = np.ascontiguousarray(order.T)

    def _windows(self, at: np.ndarray, half: float) -> np.ndarray:
        """First and last place of each query's window on every line, shaped (2, queries, lines)."""
        ends = [(np.searchsorted(v, x - half, "left"), np.searchsorted(v, x + half, "right")) for v, x in zip(self.values, at.T)]
        return np.array(ends).transpose(1, 2, 0)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, positions and cosines of the nearest vectors other than its own."""
        queries = scaled(queries)
        norms = np.sqrt((queries * queries).sum(axis=1))
        at = (queries / norms[:, None]) @ self.lines
        met = np.zeros((len(queries), len(self.ids)), np.int64)
        seen = self.ids == query_ids[:, None]
        others = (~seen).sum(axis=1)
        found = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
        open_, radius = np.arange(len(queries)), FIRST_RADIUS
        low = high = self._windows(at, 0)[0]
        while len(open_):
            wider_low, wider_high = self._windows(at[open_], HALF_WIDTH * radius)
            going = []
            for row, q in enumerate(open_.tolist()):
                flanks = [o[a:b] for o, a, b in zip(self.order, wider_low[row].tolist(), low[row].tolist())]
                flanks += [o[a:b] for o, a, b in zip(self.order, high[row].tolist(), wider_high[row].tolist())]
                met[q] += np.bincount(np.concatenate(flanks), minlength=len(self.ids))
                new = np.flatnonzero((met[q] >= THRESHOLD) & ~seen[q])
                seen[q, new] = True
                places = np.concatenate((found[q][0], new))
                scores = np.concatenate((found[q][1], self.vectors[new] @ queries[q] / (self.norms[new] * norms[q])))
                found[q] = places, scores
                best = np.lexsort((self.ids[places], -scores))[:k]
                if len(places) == others[q] or len(best) == k and 2 - 2 * scores[best[-1]] <= radius * radius:
                    found[q] = places[best], scores[best]
                else:
                    going.append(row)
            open_, low, high = open_[going], wider_low[going], wider_high[going]
            radius *= GROWTH
        return found


def _valid(vector) -> F.Column:
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & usable & F.exists(vector, lambda x: x != 0)


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest vectors found for each query, as (query_id, rank, id, score), nearest first.

    Both tables hold ids and vectors. The score is the cosine in double
    precision; ties go to the smaller id. A query's own id is no candidate. Rows
    whose vector is null, zero, or holds null or non-finite numbers take no
    part, and vectors of different lengths are never compared. Of rows that share
    an id, the one with the least vector counts in either table. Blocks of
    queries meet blocks of vectors, so no task holds either table whole.
    """
    def chosen(df: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        return df.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).where(
            _valid(F.col("vector")) & F.col("id").isNotNull()).groupBy("id").agg(F.min("vector").alias("vector"))

    vectors, queries = chosen(vectors), chosen(queries)
    blocks = max(1, round(vectors.count() / BLOCK_VECTORS))
    query_blocks = max(1, round(queries.count() / BLOCK_QUERIES))
    deal = lambda df, n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["size", "block", "query_block"]
    left = vectors.select("id", "vector", F.size("vector").alias("size"), deal(vectors, blocks).alias("block"),
                          every(query_blocks).alias("query_block"))
    right = queries.select("id", "vector", F.size("vector").alias("size"), every(blocks).alias("block"),
                           deal(queries, query_blocks).alias("query_block"))

    def searched(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        matrix = lambda t: t.column("vector").combine_chunks().flatten().to_numpy().reshape(len(t), -1)
        out = {"query_id": [], "id": [], "score": []}
        if len(candidates) and len(asked):
            index = CollisionIndex(candidates.column("id").to_numpy(), matrix(candidates))
            query_ids, queries = asked.column("id").to_numpy(), matrix(asked)
            for first in range(0, len(asked), 128):
                part = slice(first, first + 128)
                for query_id, (found, scores) in zip(query_ids[part].tolist(), index.search(query_ids[part], queries[part], k)):
                    out["query_id"] += [query_id] * len(found)
                    out["id"] += index.ids[found].tolist()
                    out["score"] += scores.tolist()
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "id": pa.array(out["id"], pa.int64()),
                         "score": pa.array(out["score"], pa.float64())})

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(searched, "query_id long, id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")
