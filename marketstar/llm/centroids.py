"""Cluster vectors around centroids with heaps of bounds.

For each vector its cluster keeps the gap between the distance to the nearest
other centroid and that to its own. While centroids have moved by less than the
gap, the vector can't change sides. A cluster's gaps lie in a heap, each offset by
how far centroids had drifted when it was measured, so that a move changes one
number for the cluster and none for its vectors. Only vectors whose gap the
drift has used up are popped and measured again.

All vectors are whole numbers, so distances and centroids are exact.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.runtime import scratch_folder

DIMENSIONS, SCALE, CLUSTERS, ROUNDS, SEED = 64, 64, 16, 3, 1
#: Larger components could give distances beyond 64 bits.
LARGEST = 1 << 27
#: Share of a distance by which its bounds are widened, far above the rounding errors of square roots.
SLACK = 1e-12

_STATE = "id long, vector array<int>, before int, cluster int, gap double"


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, dimensions: int, scale: int) -> DataFrame:
    """Usable vectors as (id, vector) with each component x turned into floor(scale * x)."""
    vector = F.col(vector_column).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < LARGEST))
    return vectors.where(F.col(id_column).isNotNull() & (F.size(vector) == dimensions) & usable).select(
        F.col(id_column).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x * scale).cast("int")).alias("vector"))


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all vectors to all centroids, exact in 64-bit whole numbers."""
    return (vectors * vectors).sum(axis=1)[:, None] - 2 * (vectors @ centroids.T) + (centroids * centroids).sum(axis=1)


class BoundedVectors:
    """Some vectors, their clusters, and for each cluster a heap of (gap plus drift, place)."""

    def __init__(self, vectors: np.ndarray, clusters: np.ndarray, gaps: np.ndarray, centroids: np.ndarray, drift: np.ndarray):
        self.vectors, self.clusters, self.gaps, self.centroids, self.drift = vectors, clusters.copy(), gaps.copy(), centroids, drift
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in centroids]
        for place, (cluster, gap) in enumerate(zip(clusters.tolist(), gaps.tolist())):
            self.heaps[cluster].append((gap, place))
        for heap in self.heaps:  # rows come in the order of the heap that they left, so little moves
            heapq.heapify(heap)

    def expired(self) -> np.ndarray:
        """Pop all vectors whose gap is used up."""
        popped = []
        for heap, used in zip(self.heaps, self.drift.tolist()):
            while heap and heap[0][0] <= used:
                popped.append(heapq.heappop(heap)[1])
        return np.array(popped, np.int64)

    def assign(self, places: np.ndarray) -> None:
        """Find the nearest centroid of some vectors anew and push their gaps."""
        found, rows = distances(self.vectors[places], self.centroids), np.arange(len(places))
        nearest = found.argmin(axis=1)  # the first among equals
        own = np.sqrt(found[rows, nearest])
        found[rows, nearest] = np.iinfo(np.int64).max
        other = np.sqrt(found.min(axis=1)) if len(self.centroids) > 1 else np.inf
        self.clusters[places] = nearest
        self.gaps[places] = other * (1 - SLACK) - own * (1 + SLACK) + self.drift[nearest]
        for cluster, gap, place in zip(nearest.tolist(), self.gaps[places].tolist(), places.tolist()):
            heapq.heappush(self.heaps[cluster], (gap, place))

    def order(self) -> np.ndarray:
        """Places of all vectors, heap by heap."""
        return np.array([place for heap in self.heaps for _, place in heap], np.int64)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(len(batch), -1)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, drift: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The next state of all vectors. At first all belong to centroid 0 with their gaps used up."""
    for batch in batches:
        if not len(batch):
            continue
        before = batch.column("cluster").to_numpy()
        block = BoundedVectors(_matrix(batch), before, batch.column("gap").to_numpy(), centroids, drift)
        block.assign(block.expired())
        order = block.order()
        kept = batch.take(pa.array(order))
        yield pa.RecordBatch.from_arrays(
            [kept.column("id"), kept.column("vector"), kept.column("cluster"), pa.array(block.clusters[order].astype(np.int32)),
             pa.array(block.gaps[order])], ["id", "vector", "before", "cluster", "gap"])


def _changed_sums(batches: Iterator[pa.RecordBatch], shape: tuple[int, int], first: bool) -> Iterator[pa.RecordBatch]:
    """How the size and sum of each cluster change by the vectors that left or joined it."""
    changes = np.zeros(shape, np.int64)
    for batch in batches:
        before, after = batch.column("before").to_numpy(), batch.column("cluster").to_numpy()
        moved = np.ones(len(batch), bool) if first else before != after
        parts = np.column_stack((np.ones(moved.sum(), np.int64), _matrix(batch)[moved]))
        np.add.at(changes, after[moved], parts)
        if not first:
            np.subtract.at(changes, before[moved], parts)
    used = np.flatnonzero(changes)
    yield pa.RecordBatch.from_pydict({"place": pa.array(used), "change": pa.array(changes.ravel()[used])})


def _members(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        away = _matrix(batch) - centroids[batch.column("cluster").to_numpy()] if len(batch) else np.zeros((0, 1), np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("cluster"), pa.array((away * away).sum(axis=1))], ["id", "cluster", "distance"])


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED, dimensions: int = DIMENSIONS,
    scale: int = SCALE, id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """The cluster of every vector, as (id, cluster, distance, cluster_inertia, inertia, centroid_sha256).

    A component x counts as floor(scale * x). Centroids start as the vectors whose
    "seed:id" has the smallest SHA-256. In each round every vector joins the
    nearest centroid, the smaller number among equals, and centroids move to
    the whole part of their vectors' mean; one without vectors stays. At last
    vectors join once more. ``distance`` is squared, and inertia its sum.

    Vectors of another length, with null or non-finite components, with one of
    2^27 / scale or more, or without an id take no part. Rows that repeat an id all
    count. With fewer vectors than clusters, each is a centroid.

    The vectors and their gaps are written after each round and read by the next,
    without a shuffle. The driver sees centroids and their sums only.
    """
    spark = vectors.sparkSession
    folder = scratch_folder(spark, "centroids")
    whole = whole_vectors(vectors, id_column, vector_column, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = whole.orderBy(order, "id", "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, dimensions)
    totals, drift = np.zeros((len(centroids), dimensions + 1), np.int64), np.zeros(len(centroids))

    state = whole.select("*", F.lit(0).alias("cluster"), F.lit(float("-inf")).alias("gap"))
    for turn in range(rounds + 1):
        state.mapInArrow(lambda batches, c=centroids, d=drift: _assigned(batches, c, d), _STATE).write.parquet(f"{folder}/{turn}")
        state = spark.read.parquet(f"{folder}/{turn}")
        if turn == rounds:
            break
        changes = state.select("vector", "before", "cluster").mapInArrow(
            lambda batches, first=turn == 0: _changed_sums(batches, totals.shape, first), "place long, change long")
        for row in changes.groupBy("place").agg(F.sum("change").alias("change")).collect():
            totals[divmod(row["place"], dimensions + 1)] += row["change"]
        moved, filled = centroids.copy(), totals[:, 0] > 0
        moved[filled] = totals[filled, 1:] // totals[filled, :1]
        steps = np.sqrt(((moved - centroids) ** 2).sum(axis=1))
        farthest = np.array([np.delete(steps, i).max(initial=0) for i in range(len(steps))])
        drift, centroids = drift + (steps + farthest) * (1 + SLACK), moved

    members = state.select("id", "vector", "cluster").mapInArrow(
        lambda batches: _members(batches, centroids), "id long, cluster int, distance long")
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    inertia = dict(members.groupBy("cluster").agg(F.sum("distance")).collect())
    about = spark.createDataFrame(
        [(i, inertia[i], sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
         for i, c in enumerate(centroids.tolist()) if i in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
