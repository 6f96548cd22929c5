"""Blocks of packed rows that all meet each other."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parts of the inner side; each task holds one.
INNER_PARTS = 4


def block_pairs(outer: DataFrame, pack: Callable, packed: str, inner: DataFrame) -> DataFrame:
    """The rows of ``outer``, packed by ``pack`` into blocks of schema ``packed``, each beside every block of ``inner``.

    For comparisons that have no key to join on. ``outer_block`` numbers the packed
    blocks. In a task, the pairs of one follow each other, so what was found in
    earlier pairs can narrow the later ones.
    Neither side is broadcast: there are about as many tasks as shuffle
    partitions, and each meets one part of both sides.
    """
    tasks = int(outer.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:  # the name of the step in query plans
        return pack(batches)

    blocks = outer.repartition(max(1, -(-tasks // INNER_PARTS))).mapInPandas(pack_rows, packed)
    blocks = blocks.withColumn("outer_block", F.monotonically_increasing_id())
    return blocks.hint("shuffle_replicate_nl").crossJoin(inner.repartition(INNER_PARTS))


def frames_of(batches: Iterator[pd.DataFrame], n: int) -> Iterator[pd.DataFrame]:
    """The rows of all ``batches`` in frames of ``n`` rows, only the last one smaller."""
    held, n_held = [], 0
    for pdf in batches:
        held.append(pdf)
        n_held += len(pdf)
        if n_held >= n:
            rows = pd.concat(held, ignore_index=True)
            full = n_held - n_held % n
            yield from (rows.iloc[lo:lo + n] for lo in range(0, full, n))
            held, n_held = [rows.iloc[full:]], n_held - full
    if n_held:
        yield pd.concat(held, ignore_index=True)


def spread_ranges(first: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges of ``n`` numbers from ``first``: which range, and the number, of every entry."""
    owner = np.repeat(np.arange(len(n)), n)
    return owner, np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
