"""Clusters of integer vectors, with exact distances kept up to date by small changes.

The squared distance of a vector x to a centroid c is x·x - 2 x·c + c·c. The
products x·c are stored with each vector. When a centroid moves, only the
components that changed are multiplied, and the result is added to the stored product. All numbers are
integers, so nothing is lost however many rounds there are, and a task that
runs again gives the same values.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.common import stored

#: Largest size of an integer component; squared distances then fit 64 bits.
LARGEST = 1 << 26

STATE = "vec_id long, components array<int>, products array<long>, cluster int, distance long"


def whole_numbers(embedding: list[float], scale: int) -> np.ndarray:
    return np.floor(scale * np.asarray(embedding, np.float64)).astype(np.int64)


def move_centroids(state: DataFrame, old: np.ndarray, new: np.ndarray) -> DataFrame:
    """Add what the centroids' changed components contribute to every vector's stored
    products, and assign each vector to its nearest centroid (ties: the smaller number)."""
    changes = [(c, np.flatnonzero(delta), delta[delta != 0]) for c, delta in enumerate(new - old)]
    squares = (new * new).sum(axis=1)
    k, dims = new.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            components = batch["components"].flatten().to_numpy().reshape(-1, dims).astype(np.int64)
            products = batch["products"].flatten().to_numpy().reshape(-1, k).copy()
            for c, places, delta in changes:
                products[:, c] += components[:, places] @ delta
            distances = (components * components).sum(axis=1)[:, None] - 2 * products + squares
            cluster = distances.argmin(axis=1)
            kept = pa.ListArray.from_arrays(np.arange(0, products.size + 1, k, np.int32), products.ravel())
            columns = [batch["vec_id"], batch["components"], kept]
            columns += [pa.array(cluster.astype(np.int32)), pa.array(distances[np.arange(len(cluster)), cluster])]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "components", "products", "cluster", "distance"])

    return state.select("vec_id", "components", "products").mapInArrow(run, STATE)


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Cluster all vectors of ``dims`` finite components in ``rounds`` rounds of k-means.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. A component x becomes the
    integer floor(scale * x). The first centroids are the ``k`` vectors whose ids have the smallest SHA-256
    with ``seed``; each round assigns every vector and moves each centroid that has any to their
    mean, rounded down. Returns, per vector, vec_id, cluster, distance (squared), cluster_inertia and inertia (its
    cluster's and the whole table's summed distances) and centroid_sha256.

    Null embeddings, those of another length and those with a null or non-finite component, or one
    of 2^26 or more once it is an integer, are left out. Rows that repeat an id are vectors of
    their own. With fewer than ``k`` vectors each of them starts a cluster; with none, there are no rows.
    """
    x_fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / scale)
    usable = vectors.where((F.size("embedding") == dims) & F.forall("embedding", x_fits))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = usable.orderBy(order, "embedding").select("embedding").limit(k).collect()
    if not first:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    centroids = np.array([whole_numbers(row["embedding"], scale) for row in first])
    state = usable.select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("components"),
        F.array_repeat(F.lit(0).cast("long"), len(centroids)).alias("products"),
    )
    state = stored(move_centroids(state, np.zeros_like(centroids), centroids), "clusters/state")
    for _ in range(rounds):
        sums = state.groupBy("cluster").agg(
            F.count("*").alias("size"), F.array(*[F.sum(F.col("components")[i]) for i in range(dims)]).alias("sums")
        )
        moved = centroids.copy()
        for row in sums.collect():  # one row per cluster
            moved[row["cluster"]] = [total // row["size"] for total in row["sums"]]
        state = stored(move_centroids(state, centroids, moved), "clusters/state")
        centroids = moved

    sizes = dict(state.groupBy("cluster").agg(F.sum("distance")).collect())
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = vectors.sparkSession.createDataFrame(
        [(c, inertia, sum(sizes.values()), names[c]) for c, inertia in sizes.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    # One row per cluster.
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
