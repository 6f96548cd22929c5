"""Whitened principal components of embeddings, from singular values of the centred rows.

The covariance matrix is never formed. Each task reduces its centred rows, block
by block, to the triangle of a QR decomposition, a few tasks reduce those
triangles, and the driver gets at most ``TRIANGLES`` of them. The singular
values of the last triangle are those of all rows, see ``singular_values``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.singular_values import principal
from tidepool.llm.vector_rows import finite_vectors, matrices, summed

COMPONENTS = 8
SCALE = 1024
OFFSET = 100_000
# Tasks that reduce the triangles of all others, and so the triangles that reach the driver.
TRIANGLES = 64
_LONG = 2.0**63

RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """``floor(1024 * c) + 100000`` of every entry."""
    scaled = np.floor(vectors * SCALE)
    if (np.abs(scaled) >= 2.0**52).any():
        raise ValueError(f"an embedding has an entry beyond {2.0**52 / SCALE:g}, which has no exact whole number")
    return scaled.astype(np.int64) + OFFSET


def triangle(blocks: Iterator[np.ndarray], size: int) -> np.ndarray:
    """The upper triangle of the QR decomposition of all ``blocks`` on top of each other."""
    out = np.zeros((size, size))
    for block in blocks:
        upper = np.linalg.qr(np.vstack([out, block]), mode="r")
        out = upper[:size]
    return out


def _triangles(rows: DataFrame, mean: np.ndarray | None, size: int) -> DataFrame:
    """One triangle of each task of ``rows``: of its centred vectors, or of the triangles in it without ``mean``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if mean is None:
            blocks = (b.column("rows").flatten().to_numpy().reshape(-1, size) for b in batches if b.num_rows)
        else:
            blocks = (whole_numbers(matrix) - mean for _, matrix in matrices(batches))
        yield pa.record_batch([pa.array([triangle(blocks, size).ravel()])], names=["rows"])

    return rows.mapInArrow(run, "rows array<double>")


def deviations(rows: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """The sum of ``(n * x - S)^2`` over the entries of each row, null where it exceeds a long."""
    with np.errstate(over="ignore"):
        # whole numbers wrap around, so a total that fits is right whatever came before it
        exact = ((rows * n - sums) ** 2).sum(axis=1)
    size = ((rows - sums / n) ** 2).sum(axis=1) * float(n) ** 2
    return pa.array(exact, mask=size > _LONG * (1 - 1e-9))


def whiten(table: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first ``components`` whitened principal components of every vector, one row for each, see ``RESULT``.

    Vectors that are null or empty, or hold a null or an entry that is not
    finite, are left out. All others must have one length. Repeated rows each
    count. Without vectors the result is empty. ``whitened`` is null for a
    component without variance, and ``deviation`` where it exceeds a long, as it
    may from some 100,000 vectors on. Other columns play no part.
    """
    vectors = finite_vectors(table)
    spark = vectors.sparkSession
    sums = summed(vectors, lambda matrix: np.append(whole_numbers(matrix).sum(axis=0), len(matrix)))
    if not sums:
        return spark.createDataFrame([], RESULT)
    n, totals = sums[-1], np.array(sums[:-1], np.int64)
    size, mean = len(totals), totals / n

    few = _triangles(_triangles(vectors, mean, size).repartition(TRIANGLES), None, size).collect()
    upper = triangle((np.array(r.rows).reshape(size, size) for r in few), size)
    values, directions = principal(upper / np.sqrt(n), components)
    # what rounding leaves of directions without variance
    varied = values[:components] > values[0] * (size * np.finfo(np.float64).eps) ** 2
    scaled = directions[:, varied] / np.sqrt(values[:components][varied])
    explained = values[:components] / (values.sum() or 1.0)
    k, known = len(explained), scaled.shape[1]

    def products(matrix: np.ndarray) -> np.ndarray:
        white = (whole_numbers(matrix) - mean) @ scaled
        return (white.T @ white).ravel()

    covariance = np.array(summed(vectors, products, "double") if known else []).reshape(known, known) / n
    error = float(np.abs(covariance - np.eye(known)).max(initial=0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in matrices(batches):
            rows = whole_numbers(matrix)
            white = np.zeros((len(rows), k))
            white[:, varied] = (rows - mean) @ scaled
            every = np.repeat(np.arange(len(rows)), k)
            columns = [
                ids.take(pa.array(every)), np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows)), np.full(len(every), n),
                deviations(rows, n, totals).take(pa.array(every)), pa.array(white.ravel(), mask=np.tile(~varied, len(rows))),
                np.tile(explained, len(rows)), np.full(len(every), error),
            ]
            yield pa.record_batch([pa.array(c) for c in columns], names=[f.split()[0] for f in RESULT.split(", ")])

    return vectors.mapInArrow(run, RESULT)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whitened principal components of the ``embeddings`` table."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
