"""Clusters of embedding vectors around centroids, in exact integer arithmetic.

Vectors are cut to small integers, so a component takes few values. For each dimension, the
squared difference between every value that occurs and every centroid is tabulated once; the
distances of all vectors are then table look-ups and sums. Tasks return one row of sums for each
cluster, so each round moves little data however large a cluster is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

CLUSTERS = 16
ROUNDS = 3
DIMENSIONS = 64
SCALE = 64
SEED = 1
# Greatest component: with more, squared distances might not fit 64 bits.
LARGEST = 1 << 21


def whole_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows that hold a complete vector, and their components as integers."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(sizes == DIMENSIONS)
    values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, DIMENSIONS)
    good = (np.abs(values) < LARGEST).all(axis=1)  # false for missing and non-finite components too
    return rows[good], np.floor(values[good] * SCALE).astype(np.int64)


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to each centroid."""
    found = np.zeros((len(vectors), len(centroids)), np.int64)
    for component, centers in zip(vectors.T, centroids.T):
        values, which = np.unique(component, return_inverse=True)
        found += np.square(values[:, None] - centers)[which]
    return found


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
    """For each batch: the batch, its whole vectors' rows, the vectors, their clusters and distances."""
    for batch in batches:
        rows, vectors = whole_vectors(batch.column(batch.num_columns - 1))
        far = distances(vectors, centroids)
        nearest = far.argmin(axis=1)  # the first on ties
        yield batch, rows, vectors, nearest, far[np.arange(len(far)), nearest]


def _first_centroids(vectors: DataFrame, id_column: str, vector_column: str) -> np.ndarray:
    """The vectors whose ids have the smallest hashes: a random choice that any run repeats."""
    def run(batches):
        for batch in batches:
            rows, whole = whole_vectors(batch.column(1))
            lists = pa.ListArray.from_arrays(np.arange(len(whole) + 1, dtype=np.int32) * DIMENSIONS, whole.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), lists], names=["hash", "vector"])

    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    whole = vectors.select(digest.alias("hash"), vector_column).mapInArrow(run, "hash string, vector array<bigint>")
    chosen = whole.orderBy("hash", "vector").limit(CLUSTERS).collect()
    return np.array([r["vector"] for r in chosen], np.int64).reshape(-1, DIMENSIONS)


def _sums(vectors: DataFrame, vector_column: str, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Vectors, summed distance and summed components of each cluster that is not empty."""
    names = ["cluster", "vectors", "distance", *(f"d{i}" for i in range(DIMENSIONS))]

    def run(batches):
        totals = np.zeros((len(centroids), DIMENSIONS + 2), np.int64)
        for _, _, whole, nearest, distance in _assigned(batches, centroids):
            for cluster in np.unique(nearest):
                mine = nearest == cluster
                totals[cluster] += [mine.sum(), distance[mine].sum(), *whole[mine].sum(axis=0)]
        used = np.flatnonzero(totals[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (used, *totals[used].T)], names=names)

    sums = vectors.select(vector_column).mapInArrow(run, ", ".join(f"{n} bigint" for n in names))
    rows = sums.groupBy("cluster").agg(*[F.sum(n).alias(n) for n in names[1:]]).collect()  # one row for each cluster
    return {r["cluster"]: (r["vectors"], r["distance"], list(r)[3:]) for r in rows}


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Cluster of each vector, its squared distance, summed distances and the centroid's SHA-256.

    Vectors need ``DIMENSIONS`` finite components smaller than ``LARGEST``; others are left out.
    The nearest centroid wins, the smaller number on ties. A cluster that loses all its vectors
    keeps its centroid. Repeated rows count each time; with fewer vectors than ``CLUSTERS`` each
    starts a cluster, and an empty table gives no rows.
    """
    centroids = _first_centroids(vectors, id_column, vector_column)
    if not len(centroids):
        centroids = np.zeros((1, DIMENSIONS), np.int64)
    for _ in range(ROUNDS):
        for cluster, (count, _, sums) in _sums(vectors, vector_column, centroids).items():
            centroids[cluster] = [s // count for s in sums]
    found = _sums(vectors, vector_column, centroids)
    schema = StructType([StructField(id_column, vectors.schema[id_column].dataType)] + StructType.fromDDL("cluster int, distance bigint").fields)

    def run(batches):
        for batch, rows, _, nearest, distance in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(nearest, pa.int32()), pa.array(distance)], names=schema.names)

    def of_cluster(values: list, kind: str):
        return F.element_at(F.array(*[F.lit(v).cast(kind) for v in values]), F.col("cluster") + 1)

    inertias = [found.get(i, (0, 0))[1] for i in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return vectors.select(id_column, vector_column).mapInArrow(run, schema).select(
        id_column, "cluster", "distance", of_cluster(inertias, "bigint").alias("cluster_inertia"),
        F.lit(sum(inertias)).cast("bigint").alias("inertia"), of_cluster(digests, "string").alias("centroid_sha256"))
