"""Clusters of embeddings by k-means in whole numbers, with a Walsh-Hadamard search for the nearest centroid.

The transform of a vector is 64 signed sums of its components. It keeps
distances up to the factor 64, and its first coefficients, in order of their
number of sign changes, hold the coarse shape. Coefficient differences are
added up from coarse to fine. A centroid whose sum so far exceeds the whole sum
of another one is strictly farther, so it is dropped; the others are compared
in all 64 coefficients. Everything is exact, so ties are real ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.vector_rows import finite_vectors, matrices, summed

SIZE = 64
CLUSTERS = 40
ROUNDS = 5
SCALE = 256
SEED = 2
# Coefficients after which centroids are dropped.
STEPS = [8, 16, 32, 64]
# Components are at most this large after scaling, so that all sums fit a long.
_LARGEST = 1 << 24


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """``floor(256 * x)`` of every component."""
    scaled = np.floor(vectors * SCALE)
    if (np.abs(scaled) > _LARGEST).any():
        raise ValueError(f"an embedding has a component beyond {_LARGEST // SCALE}, whose squared distances may not fit a long")
    return scaled.astype(np.int64)


def _coarse_first() -> np.ndarray:
    """The places of the fast transform's coefficients by their number of sign changes."""
    signs = transform(np.eye(SIZE, dtype=np.int64), np.arange(SIZE))
    return np.argsort((signs[1:] != signs[:-1]).sum(axis=0), kind="stable")


def transform(rows: np.ndarray, order: np.ndarray | None = None) -> np.ndarray:
    """The Walsh-Hadamard coefficients of every row, coarse ones first."""
    out, half = rows, SIZE // 2
    while half:
        pairs = out.reshape(len(rows), -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        half //= 2
    return out.reshape(len(rows), SIZE)[:, _ORDER if order is None else order]


_ORDER = _coarse_first()


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid of every row, ties to the smaller, and the squared distance."""
    n, k = len(rows), len(centroids)
    a, b = transform(rows), transform(centroids)
    every = np.arange(n)
    # the sums so far of all pairs after the first step
    so_far = np.zeros((n, k), np.int64)
    for i in range(STEPS[0]):
        so_far += (a[:, i, None] - b[None, :, i]) ** 2
    # the whole sum of the best one so far bounds the least distance
    best = so_far.argmin(axis=1)
    bound = ((a - b[best]) ** 2).sum(axis=1)
    row, centroid = np.nonzero(so_far <= bound[:, None])
    sums = so_far[row, centroid]
    for start, end in zip(STEPS, STEPS[1:], strict=False):
        sums = sums + ((a[row, start:end] - b[centroid, start:end]) ** 2).sum(axis=1)
        left = sums <= bound[row]
        row, centroid, sums = row[left], centroid[left], sums[left]
    # pairs are in order of row and centroid, so the first least one wins
    order = np.lexsort((centroid, sums, row))
    first = order[np.searchsorted(row[order], every)]
    return centroid[first], sums[first] // SIZE


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors with the ``clusters`` smallest hashes of ``seed:vec_id``, in order of the hash."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.orderBy(key.asc_nulls_last(), "embedding").limit(clusters).collect()
    return whole_numbers(np.array([r.embedding for r in chosen]).reshape(-1, SIZE))


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid as the floor of its vectors' mean; those without vectors stay."""
    k = len(centroids)

    def sums(matrix: np.ndarray) -> np.ndarray:
        rows = whole_numbers(matrix)
        cluster, _ = nearest(rows, centroids)
        out = np.zeros((k, SIZE + 1), np.int64)
        np.add.at(out, cluster, np.column_stack([rows, np.ones(len(rows), np.int64)]))
        return out.ravel()

    totals = np.array(summed(vectors, sums), object).reshape(k, SIZE + 1)
    return np.array([[s // t[-1] for s in t[:-1]] if t[-1] else c for t, c in zip(totals, centroids.tolist(), strict=True)], np.int64)


def clusters(table: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """``vec_id``, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of every vector.

    Vectors that are null, have another length than 64 or an entry that is null
    or not finite are left out. With fewer vectors than ``k`` each starts a
    cluster, equal ones included; without vectors the result is empty. Repeated
    rows each count. Other columns play no part.

    Only ``k`` centroids and their sums pass through the driver. Every round
    reads the vectors again instead of keeping a copy.
    """
    vectors = finite_vectors(table, SIZE)
    centroids = first_centroids(vectors, k, seed)
    k = len(centroids)
    for _ in range(rounds if k else 0):
        centroids = moved(vectors, centroids)

    def distances(matrix: np.ndarray) -> np.ndarray:
        cluster, distance = nearest(whole_numbers(matrix), centroids)
        out = np.zeros(k, np.int64)
        np.add.at(out, cluster, distance)
        return out

    inertias = np.array(summed(vectors, distances) if k else [], np.int64)
    digests = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in matrices(batches):
            cluster, distance = nearest(whole_numbers(matrix), centroids)
            columns = [ids, cluster.astype(np.int32), distance, inertias[cluster], np.full(len(ids), inertias.sum()), digests[cluster]]
            yield pa.record_batch([pa.array(c) for c in columns], names=["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return vectors.mapInArrow(run, "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every vector of the ``embeddings`` table."""
    return clusters(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
