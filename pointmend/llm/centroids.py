"""Clustering of vectors around centroids by tournaments of sign tests, in whole numbers.

Of two centroids, the nearer one to a vector is told by the side of their
bisecting plane on which the vector lies: one product with the plane's normal,
held against a threshold. Normals and thresholds of all pairs are integers
computed once a round. A vector meets the centroids in ascending order, the
winner so far against the next, so k - 1 tests leave the nearest; a vector on
the plane stays with the smaller number. Only the winner's distance is computed.

Tasks return one sum for each centroid, and all arithmetic is exact, so results
don't depend on how rows are spread or tasks repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmend.session import materialize

SCALE = 64
# Up to this size of a component, no product or squared distance of 64 components leaves 64 bits.
LARGEST = 1 << 26


@dataclass
class Bisectors:
    """The planes between all pairs of centroids: v is nearer to a than to b > a, or as near, if v . normal[a, b] <= threshold[a, b]."""

    centroids: np.ndarray
    normal: np.ndarray
    threshold: np.ndarray

    @classmethod
    def between(cls, centroids: np.ndarray) -> Bisectors:
        squares = (centroids**2).sum(axis=1)
        return cls(centroids, 2 * (centroids[None] - centroids[:, None]), squares[None] - squares[:, None])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, ties to the smaller number, and the squared distance to it."""
        winner = np.zeros(len(vectors), np.int64)
        for challenger in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normal[winner, challenger])
            winner[side > self.threshold[winner, challenger]] = challenger
        return winner, ((vectors - self.centroids[winner]) ** 2).sum(axis=1)


def whole_vectors(vectors: DataFrame, length: int, id_column: str, vector_column: str) -> DataFrame:
    """(vec_id, vector) with every component turned into the integer floor(SCALE * x).

    Vectors that are null, have another length, or hold a component that is null, not
    finite, or beyond ``LARGEST / SCALE`` are left out.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: F.coalesce(F.abs(x) < LARGEST // SCALE, F.lit(False)))
    kept = rows.filter((F.size("vector") == length) & sound)
    return kept.select("vec_id", F.transform("vector", lambda x: F.floor(x * SCALE).cast("int")).alias("vector"))


def _matrix(batch: pa.RecordBatch, length: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(-1, length)


def _sums(rows: DataFrame, planes: Bisectors) -> np.ndarray:
    """For every centroid, over its vectors: the sum of each component, their number, and the sum of their distances."""
    k, length = planes.centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, length + 2), np.int64)
        for batch in batches:
            vectors = _matrix(batch, length)
            winner, distance = planes.nearest(vectors)
            for c in np.unique(winner):
                own = winner == c
                total[c] += [*vectors[own].sum(axis=0), own.sum(), distance[own].sum()]
        cluster, place = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (cluster, place, total)], names=["cluster", "place", "total"])

    parts = rows.select("vector").mapInArrow(add_up, "cluster long, place long, total long")
    # k rows for the driver, whatever the number of vectors.
    total = np.zeros((k, length + 2), np.int64)
    for r in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
        total[r.cluster, r.place] = r.total
    return total


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, length: int = 64, id_column: str = "vec_id", vector_column: str = "embedding"
) -> tuple[DataFrame, DataFrame]:
    """Two tables: (vec_id, cluster, distance) of the vectors, and (cluster, centroid, vectors, cluster_inertia, inertia).

    Components count as integers, ``floor(SCALE * x)``. The first centroids are
    the vectors whose ids have the smallest SHA-256 of ``1:<id>``, or all vectors
    if there are fewer than ``clusters``. Each round assigns all vectors, then
    moves each centroid to the mean of its own, rounded down; one without
    vectors stays. After the last round all are assigned once more. Distances
    are squared; ``cluster_inertia`` sums them over a cluster, ``inertia`` over all.

    Vectors that ``whole_vectors`` leaves out have no row. Repeated rows count as
    often as they occur. A vector without id is clustered like any other, but is
    a first centroid only where the others don't suffice.
    """
    rows = materialize(whole_vectors(vectors, length, id_column, vector_column), "whole-vectors")
    first = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    start = rows.orderBy(first.asc_nulls_last(), "vector").limit(clusters).collect()
    planes = Bisectors.between(np.array([r.vector for r in start], np.int64).reshape(-1, length))
    for _ in range(rounds if start else 0):
        total = _sums(rows, planes)
        count = total[:, length, None]
        planes = Bisectors.between(np.where(count > 0, total[:, :length] // np.maximum(count, 1), planes.centroids))
    total = _sums(rows, planes) if start else np.zeros((0, length + 2), np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            winner, distance = planes.nearest(_matrix(batch, length))
            columns = [batch.column("vec_id"), pa.array(winner.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    inertia = total[:, length + 1].tolist()
    final = list(zip(range(len(total)), planes.centroids.tolist(), total[:, length].tolist(), inertia, [sum(inertia)] * len(total)))
    centroids = rows.sparkSession.createDataFrame(final, "cluster int, centroid array<long>, vectors long, cluster_inertia long, inertia long")
    return rows.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids
