"""Vectors of an ``embeddings`` table as matrices inside tasks, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(table: DataFrame, size: int | None = None) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows whose vector has only finite entries, and ``size`` of them if given."""
    vector = F.col("embedding").cast("array<double>")
    whole = F.size(vector) == size if size else F.size(vector) > 0
    # null, NaN and both infinities all fail the comparison
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return table.filter(vector.isNotNull() & whole & fine).select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("embedding"))


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The ids and the vectors, one a row, of every batch that has any."""
    for batch in batches:
        if batch.num_rows:
            yield batch.column("vec_id"), batch.column("embedding").flatten().to_numpy().reshape(batch.num_rows, -1)


def summed(vectors: DataFrame, sums: Callable[[np.ndarray], np.ndarray], kind: str = "long") -> list:
    """The total of ``sums(matrix)``, an array of one length, over all batches; empty without vectors.

    Every task adds up its own batches, and Spark adds the tasks' arrays place
    by place, so only one array reaches the driver. Whole numbers stay exact.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, matrix in matrices(batches):
            part = sums(matrix)
            total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array([total])], names=["sums"])

    places = vectors.mapInArrow(run, f"sums array<{kind}>").select(F.posexplode("sums").alias("place", "part"))
    exact = F.col("part").cast("decimal(38,0)") if kind == "long" else F.col("part")
    rows = places.groupBy("place").agg(F.sum(exact).alias("total")).orderBy("place").collect()
    return [int(r.total) if kind == "long" else r.total for r in rows]
