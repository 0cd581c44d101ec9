"""Cluster vectors around centroids, finding each nearest centroid by Orchard's search.

Every centroid keeps the others in order of their distance from it. The search for
a vector walks the list of the closest centroid so far, jumps to another list as soon
as a closer one is met, tries no centroid twice, and stops where the list gets farther
than twice the vector's own distance: by the triangle inequality nothing behind that can
be closer. All vectors of a batch take their steps together.

Components are integers, so distances and means are exact and every run gives the same
clusters, however the rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiranalytics.llm.search_blocks import matrix

#: Components are held within this bound, so that four times a squared distance fits in 64 bits.
LARGEST = 1 << 26


def whole_components(vector: Column, scale: int, width: int) -> Column:
    """The vector with every component x as floor(scale * x), at most ``LARGEST`` from zero.

    Null for a vector that is null, has another width, or holds a null, NaN or infinity.
    """
    usable = (F.size(vector) == width) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))

    def whole(x: Column) -> Column:
        scaled = F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
        return scaled.cast("int")

    return F.when(usable, F.transform(vector, whole))


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.square(a - b).sum(axis=-1)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of every vector and the squared distance; ties go to the smaller number."""
    between = _squared(centroids[:, None], centroids[None])
    lists = np.argsort(between, axis=1, kind="stable")
    reach = np.take_along_axis(between, lists, axis=1)
    best = np.zeros(len(vectors), np.int64)
    distance = _squared(vectors, centroids[0])
    tried = np.zeros((len(vectors), len(centroids)), bool)
    tried[:, 0] = True
    step = np.zeros(len(vectors), np.int64)
    searching = np.arange(len(vectors))
    while len(searching):
        searching = searching[reach[best[searching], step[searching]] <= 4 * distance[searching]]
        met = lists[best[searching], step[searching]]
        step[searching] += 1
        new = ~tried[searching, met]
        rows, met = searching[new], met[new]
        tried[rows, met] = True
        far = _squared(vectors[rows], centroids[met])
        closer = (far < distance[rows]) | ((far == distance[rows]) & (met < best[rows]))
        moved = rows[closer]
        best[moved], distance[moved], step[moved] = met[closer], far[closer], 0
        searching = searching[step[searching] < len(centroids)]
    return best, distance


def _new_means(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the rounded-down mean of its vectors; one without vectors stays."""
    count, width = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros((count, width), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            rows = matrix(batch.column("vector"), width).astype(np.int64)
            cluster, _ = nearest_centroids(rows, centroids)
            np.add.at(total, cluster, rows)
            members += np.bincount(cluster, minlength=count)
        yield pa.RecordBatch.from_pydict({
            "cluster": np.repeat(np.arange(count), width), "component": np.tile(np.arange(width), count),
            "total": total.ravel(), "members": np.repeat(members, width)})

    parts = vectors.select("vector").mapInArrow(sums, "cluster long, component long, total long, members long")
    means = parts.groupBy("cluster", "component").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("members").alias("members"))
    moved = centroids.copy()
    for row in means.where("members > 0").collect():  # one row per centroid and component
        moved[row.cluster, row.component] = int(row.total) // row.members
    return moved


def cluster_vectors(vectors: DataFrame, starts: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Every row with its ``cluster`` and squared ``distance``, and the final centroids.

    ``vectors`` has ``id`` and ``vector``, an integer array as :func:`whole_components`
    makes it, as wide as ``starts``; it is read once per round, so hand over a written table.
    Repeated ids and equal vectors are rows of their own. A table without rows gives none.
    """
    centroids = starts.astype(np.int64)
    for _ in range(rounds if len(starts) else 0):
        centroids = _new_means(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest_centroids(matrix(batch.column("vector"), centroids.shape[1]).astype(np.int64), centroids)
                yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "cluster": cluster.astype(np.int32), "distance": distance})

    return vectors.select("id", "vector").mapInArrow(assign, "id long, cluster int, distance long"), centroids
