"""The best ``k`` items of each query, first within a scored block and then over all blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sum_of_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sums of products along the first axis, added up in order."""
    total = np.zeros(np.broadcast_shapes(a.shape[1:], b.shape[1:]))
    for x, y in zip(a, b):
        total += x * y
    return total


def best_in_block(scores: np.ndarray, k: int, allowed: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query rows, item columns and scores of each row's ``k`` best columns.

    Scores are rounded to six places; equal ones go to the smaller column.
    Cells where ``allowed`` is false never appear.
    """
    n = scores.shape[1]
    take = min(k, n)
    # one whole number per cell, larger for a better score and then for a smaller column
    order = np.rint(scores * 1e6).astype(np.int64) * n - np.arange(n)
    if allowed is not None:
        order[~allowed] = np.iinfo(np.int64).min
    columns = np.argpartition(order, n - take, axis=1)[:, n - take:].ravel()
    rows = np.repeat(np.arange(len(scores)), take)
    if allowed is not None:
        kept = allowed[rows, columns]
        rows, columns = rows[kept], columns[kept]
    return rows, columns, np.round(scores[rows, columns], 6)


# Columns of which only the best one counts when the k-th best score of a block is estimated.
COLUMNS_PER_GROUP = 8
# Hits of a query block held before those that are surpassed by now are dropped.
HITS_HELD = 1 << 20


def lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """For each row a score that at least ``k`` of its columns reach, -inf if there are few columns."""
    n = scores.shape[1] // COLUMNS_PER_GROUP
    if n < k:
        return np.full(len(scores), -np.inf)
    groups = scores[:, :n * COLUMNS_PER_GROUP].reshape(len(scores), COLUMNS_PER_GROUP, n).max(axis=1)
    return np.partition(groups, n - k, axis=1)[:, n - k].astype(np.float64)


def raise_best(best: np.ndarray, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Those of a block's hits that may rank among the best of all blocks, at most ``k`` for each query.

    ``best`` has the ``k`` best scores of every query so far and takes in the new ones.
    """
    k = best.shape[1]
    kept = scores >= best.min(axis=1)[rows]
    rows, columns, scores = rows[kept], columns[kept], scores[kept]
    order = np.lexsort((columns, -scores, rows))
    rows, columns, scores = rows[order], columns[order], scores[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    rows, columns, scores, place = (v[place < k] for v in (rows, columns, scores, place))
    changed, number = np.unique(rows, return_inverse=True)
    new = np.full((len(changed), k), -np.inf)
    new[number, place] = scores
    best[changed] = np.partition(np.hstack([best[changed], new]), k, axis=1)[:, k:]
    return rows, columns, scores


def _best_hits(hits: pd.DataFrame, k: int, item_id: str) -> pd.DataFrame:
    """The ``k`` best of ``hits`` for each query."""

    def places(ids: np.ndarray) -> np.ndarray:
        return np.arange(len(ids)) - np.searchsorted(ids, ids)

    hits = hits.iloc[np.lexsort((-hits["score"].to_numpy(), hits["query_id"].to_numpy()))]
    ids, scores = hits["query_id"].to_numpy(), hits["score"].to_numpy()
    place = places(ids)
    # ids of items are compared only where equal scores leave a choice
    last = np.minimum(np.arange(len(ids)) - place + k, np.searchsorted(ids, ids, side="right")) - 1
    hits = hits[scores >= scores[last]]
    ids = hits["query_id"].to_numpy()
    tied = np.searchsorted(ids, ids, side="right") - np.searchsorted(ids, ids) > k
    if tied.any():
        more = hits[tied].sort_values(["query_id", "score", item_id], ascending=[True, False, True])
        hits = pd.concat([hits[~tied], more[places(more["query_id"].to_numpy()) < k]])
    return hits


def best_of_pairs(score: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], k: int, item_id: str, block: str = "outer_block"):
    """``score`` for ``mapInPandas``, giving only the ``k`` best hits of each query over all pairs of a task.

    The pairs of a query ``block`` follow each other; its hits are held until its last pair.
    """

    def score_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = (pdf.iloc[i:i + 1] for pdf in batches for i in range(len(pdf)))
        for _, same in groupby(pairs, key=lambda pair: pair[block].iat[0]):
            held, n_held = [], 0
            for hits in score(same):
                held.append(hits)
                n_held += len(hits)
                if n_held > HITS_HELD:
                    held, n_held = [_best_hits(pd.concat(held), k, item_id)], 0
            if held:
                yield _best_hits(pd.concat(held), k, item_id)

    return score_pairs


def keep_best(hits: DataFrame, k: int, item_id: str) -> DataFrame:
    """Hits ranked 1 to ``k`` per ``query_id`` by score, then by the smaller item id."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col(item_id).asc())
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
