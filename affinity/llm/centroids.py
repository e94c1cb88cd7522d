"""K-means on whole numbers, with centroids ruled out by distances to a few pivots.

The pivots form a simplex. The distances of a vector to all of them fix it as the apex over that
simplex: its coordinates there and its height above. The straight line between two such apexes is
never longer than the distance of the vectors, and with one of them mirrored below the base never
shorter. So the apexes, computed once for each vector, tell which centroids can't be the nearest; only
the others are compared component by component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.storage import stored

#: Components beyond this have squared distances that don't fit into 64 bits.
LARGEST = 1 << 26


class PivotSimplex:
    """Up to ``size`` of the given vectors, each chosen for its distance from the space spanned by those
    before; vectors within that space are of no use as pivots."""

    def __init__(self, vectors: np.ndarray, size: int = 8):
        rest = (vectors - vectors[0]).astype(float)
        scale, chosen, axes = max(1.0, float(np.abs(rest).max())), [0], []
        for _ in range(size - 1):
            height = np.linalg.norm(rest, axis=1)
            far = int(height.argmax())
            if height[far] < 1e-6 * scale:
                break
            axis = rest[far] / height[far]
            axes.append(axis)
            chosen.append(far)
            rest = rest - np.outer(rest @ axis, axis)
        self.pivots = vectors[chosen]
        corners = (self.pivots[1:] - self.pivots[0]) @ np.array(axes).T if axes else np.zeros((0, 0))
        self._solve = np.linalg.inv(corners) if axes else corners
        self._lengths = (corners ** 2).sum(1)

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates over the base, then the height, from the squared distances to the pivots."""
        distances = np.stack([((vectors - p) ** 2).sum(1) for p in self.pivots], 1).astype(float)
        base = ((distances[:, :1] + self._lengths - distances[:, 1:]) / 2) @ self._solve.T
        height = np.sqrt(np.maximum(distances[:, 0] - (base ** 2).sum(1), 0))
        return np.column_stack([base, height])


def nearest_centroids(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray,
                      centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector (the first of equally near ones), its squared distance, and how
    many pairs had to be compared in full."""
    base = (apexes[:, None, :-1] - centroid_apexes[None, :, :-1]) ** 2
    low = base.sum(2) + (apexes[:, None, -1] - centroid_apexes[None, :, -1]) ** 2
    high = base.sum(2) + (apexes[:, None, -1] + centroid_apexes[None, :, -1]) ** 2
    # Rounding errors grow with the square of the largest coordinate.
    slack = 1e-6 * (1 + np.square(apexes).sum(1) + np.square(centroid_apexes).sum(1).max())
    possible = low <= (high.min(1) + slack)[:, None]
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    cluster = np.zeros(len(vectors), np.int32)
    for k, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, k])
        distance = ((vectors[rows] - centroid) ** 2).sum(1)
        closer = distance < best[rows]
        best[rows[closer]], cluster[rows[closer]] = distance[closer], k
    return cluster, best, int(possible.sum())


def whole_vectors(embeddings: DataFrame, dimension: int = 64, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``v``, the components times ``scale`` rounded down, of the usable vectors."""
    usable = (F.size("embedding") == dimension) & F.forall("embedding", lambda x: F.coalesce(
        F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    return embeddings.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("v"))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64)


def clustered(embeddings: DataFrame, order: Column, clusters: int = 16, rounds: int = 3, dimension: int = 64,
              scale: int = 64, pivots: int = 8) -> DataFrame:
    """The cluster of every usable vector after ``rounds`` of moving the centroids.

    Reads ``vec_id`` (an integer) and ``embedding`` (an array of numbers). Vectors are left out if they are null,
    have another length than ``dimension``, or a component that is null, not finite or beyond ``LARGEST``
    when multiplied by ``scale``. The centroids start as the vectors that come first by ``order``; ties go by the
    components. If there are fewer vectors than ``clusters``, there are as many clusters as vectors. Repeated
    rows count each time; an empty table gives no row.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, to its centroid), ``cluster_inertia`` and ``inertia``
    (distances added up over its cluster and over all) and ``centroid`` (its components).

    A task adds up its vectors by cluster; only those sums, one row a cluster, reach the driver.
    """
    whole = whole_vectors(embeddings, dimension, scale)
    first = whole.orderBy(order, "v").limit(clusters).select("v").collect()
    names = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<int>"
    if not first:
        return embeddings.sparkSession.createDataFrame([], names)
    centroids = np.array([r["v"] for r in first], np.int64)
    simplex = PivotSimplex(centroids, pivots)

    def with_apexes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(apex=list(simplex.apexes(_matrix(batch["v"])))).astype({"vec_id": "Int64"})

    vectors = stored(whole.mapInPandas(with_apexes, "vec_id long, v array<int>, apex array<double>"), "vectors")

    def nearest(batch: pd.DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = _matrix(batch["v"])
        cluster, distance, _ = nearest_centroids(own, np.stack(batch["apex"].to_numpy()), centroids, simplex.apexes(centroids))
        return own, cluster, distance

    def moved(centroids: np.ndarray) -> np.ndarray:
        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, n = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for batch in batches:
                if len(batch):
                    own, cluster, _ = nearest(batch, centroids)
                    np.add.at(total, cluster, own)
                    n += np.bincount(cluster, minlength=len(n))
            yield pd.DataFrame({"cluster": np.arange(len(n)), "n": n, "total": list(total)})[n > 0]

        sums = vectors.mapInPandas(add_up, "cluster int, n long, total array<long>").groupBy("cluster").agg(
            F.sum("n").alias("n"), *[F.sum(F.get("total", F.lit(i))).alias(f"c{i}") for i in range(dimension)])
        after = centroids.copy()
        for r in sums.collect():
            after[r["cluster"]] = [r[f"c{i}"] // r["n"] for i in range(dimension)]
        return after

    for _ in range(rounds):
        centroids = moved(centroids)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                _, cluster, distance = nearest(batch, centroids)
                yield pd.DataFrame({"vec_id": batch["vec_id"].astype("Int64"), "cluster": cluster, "distance": distance})

    found = stored(vectors.mapInPandas(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = embeddings.sparkSession.createDataFrame(
        [(k, n, sum(inertia.values()), centroids[k].tolist()) for k, n in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<int>")
    # One row a cluster.
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
