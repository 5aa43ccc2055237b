"""Cluster vectors around centroids, finding nearest centroids by the threshold algorithm.

Per dimension the centroids are sorted by their component. For a vector, each of these
lists is walked outward from the vector's own component, one centroid at a time, and
every centroid that turns up is compared in full. A centroid that has not turned up in any
list is at least as far away as the sum of the squared gaps at the lists' frontiers. So the
walk stops when that sum exceeds the best distance; at equality it goes on, as a
centroid with a smaller number may be as near.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.session import ensure_checkpoint_dir

#: Largest component that is taken, so that squared distances of 64 to 512 dimensions fit into 64 bits.
LARGEST = 2**26
_FAR = np.int64(2**29)  # gap of a list that is used up; its square still exceeds the largest distance in one dimension
_ROWS = 2048


def whole_vectors(table: DataFrame, dim: int, scale: float) -> DataFrame:
    """(vec_id, v): the vectors with exactly ``dim`` components as whole numbers, floor(``scale`` * x).

    Vectors that are null, of another length, or hold null, non-finite or extremely large components
    (``LARGEST`` after scaling) are left out. Rows that share an id all stay."""
    x = F.col("embedding").cast("array<double>")
    usable = (F.size("x") == dim) & F.forall("x", lambda c: c.isNotNull() & (F.abs(c) * scale < LARGEST))
    return table.select("vec_id", x.alias("x")).filter(usable).select("vec_id", F.transform("x", lambda c: F.floor(c * scale)).alias("v"))


class NearestCentroid:
    """Nearest centroids (squared distance; at ties the smaller number) for blocks of vectors."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable").T
        self.lists = np.sort(centroids, axis=0).T

    def __call__(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(cluster, distance) per row of ``x``."""
        k, dims = self.centroids.shape[0], np.arange(x.shape[1])
        best = np.full(len(x), np.iinfo(np.int64).max)
        cluster = np.full(len(x), k)
        seen = np.zeros((len(x), k), dtype=bool)
        right = np.stack([np.searchsorted(self.lists[d], x[:, d]) for d in dims], axis=1)
        left, active = right - 1, np.arange(len(x))
        for _ in range(k):
            now, l, r = x[active], left[active], right[active]
            down = np.where(l >= 0, now - self.lists[dims, np.maximum(l, 0)], _FAR)
            up = np.where(r < k, self.lists[dims, np.minimum(r, k - 1)] - now, _FAR)
            lower = down <= up
            found = self.order[dims, np.where(lower, np.maximum(l, 0), np.minimum(r, k - 1))]
            left[active], right[active] = l - lower, r + ~lower

            new = np.zeros((len(active), k), dtype=bool)
            new[np.arange(len(active))[:, None], found] = True
            new &= ~seen[active]
            seen[active] |= new
            row, centroid = np.nonzero(new)
            away = np.full(new.shape, np.iinfo(np.int64).max)
            gap = now[row] - self.centroids[centroid]
            away[row, centroid] = np.einsum("ij,ij->i", gap, gap)
            nearest = away.argmin(axis=1)
            distance = away[np.arange(len(active)), nearest]
            better = (distance < best[active]) | ((distance == best[active]) & (nearest < cluster[active]))
            best[active[better]], cluster[active[better]] = distance[better], nearest[better]

            frontier = np.minimum(down, up)
            active = active[(frontier * frontier).sum(axis=1) <= best[active]]
            if not len(active):
                break
        return cluster, best


def _blocks(batches, dim: int):
    """(ids, vectors) in blocks of bounded size."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS)
            yield part.column(0), part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the mean of their vectors, rounded down. Those without vectors stay."""
    k, dim = centroids.shape

    def sums(batches):
        nearest, total, count = NearestCentroid(centroids), np.zeros((k, dim), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for _, x in _blocks(batches, dim):
            cluster, _ = nearest(x)
            np.add.at(total, cluster, x)
            count += np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_pydict({"at": np.arange(k * (dim + 1)), "sum": np.column_stack([total, count]).ravel()})

    parts = vectors.mapInArrow(sums, "at long, sum long").groupBy("at").agg(F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum"))
    total = [[0] * (dim + 1) for _ in range(k)]
    for r in parts.collect():  # one number per centroid and component
        total[r["at"] // (dim + 1)][r["at"] % (dim + 1)] = int(r["sum"])
    return np.array([[s // t[-1] for s in t[:-1]] if t[-1] else old for t, old in zip(total, centroids.tolist())], dtype=np.int64)


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, seed: str = "0") -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors`` (``vec_id``, ``v``: arrays of whole numbers of one length, see ``whole_vectors``).

    The first centroids are the ``k`` vectors whose ids have the smallest hashes under ``seed``; fewer vectors give
    fewer centroids. ``rounds`` times, all vectors go to their nearest centroid and the centroids move to the means.
    Returns (``vec_id``, ``cluster``, ``distance``) for every row, with squared distances to the final
    centroids, and these centroids. Without vectors both are empty.
    """
    start = vectors.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "v").limit(k).collect()
    schema = "vec_id long, cluster int, distance long"
    if not start:
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((0, 0), dtype=np.int64)
    centroids = np.array([r["v"] for r in start], dtype=np.int64)
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)

    def assign(batches):
        nearest = NearestCentroid(centroids)
        for ids, x in _blocks(batches, centroids.shape[1]):
            cluster, distance = nearest(x)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(assign, schema), centroids


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the distances summed over each vector's cluster and over all, and the digest of its centroid."""
    ensure_checkpoint_dir(assigned.sparkSession)
    assigned = assigned.checkpoint()
    sums = {r["cluster"]: int(r["s"]) for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    known = assigned.sparkSession.createDataFrame([(c, s, sum(sums.values()), digests[c]) for c, s in sums.items()],
                                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
