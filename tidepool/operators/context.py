"""Merging ranked hit lists and building the prompt context.

A question's merged hit list is short (at most the sum of the retrievers'
``k``), so after the merge each question's hits are one array and the
redundancy filter, the long-context reordering and the context join work
on that row: no self-join and no pair rows. The filter compares the vectors
of many lists at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.ranking import sum_of_products


def interleave_hits(ranked: Sequence[tuple[str, DataFrame, str]], query_id: str = "query_id") -> DataFrame:
    """Merge ranked lists in turn (first list first at each rank); duplicates are kept.

    ``ranked`` holds ``(source_name, hits, rank_col)`` with hits carrying
    ``query_id`` and ``chunk_id``. Returns ``(query_id, chunk_id, source,
    merged_rank)``.
    """
    parts = [
        hits.select(query_id, "chunk_id", F.lit(name).alias("source"), F.col(rank_col).alias("_rank"), F.lit(i).alias("_src"))
        for i, (name, hits, rank_col) in enumerate(ranked)
    ]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    hits = merged.groupBy(query_id).agg(F.array_sort(F.collect_list(F.struct("_rank", "_src", "chunk_id", "source"))).alias("h"))
    return hits.select(query_id, F.posexplode("h").alias("_pos", "_h")).select(
        query_id, "_h.chunk_id", "_h.source", (F.col("_pos") + 1).cast("int").alias("merged_rank")
    )


# Hit lists compared at once.
LISTS_AT_ONCE = 1024


def _repeats(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Whether each hit's cosine with an earlier one of its list exceeds ``threshold``; ``vectors`` has lists, hits and components."""
    parts = np.ascontiguousarray(np.moveaxis(vectors, -1, 0))
    with np.errstate(invalid="ignore", divide="ignore"):
        parts = parts / np.sqrt(sum_of_products(parts, parts))
    repeats = np.zeros(vectors.shape[:2], dtype=bool)
    for i in range(1, vectors.shape[1]):
        repeats[:, i] = (sum_of_products(parts[:, :, :i], parts[:, :, i:i + 1]) > threshold).any(axis=1)
    return repeats


def _without_repeats(hits: Column, threshold: float) -> Column:
    """Those of an array of hits with vector ``_v`` that are no near-duplicates of an earlier one; hits without a vector stay."""

    @F.pandas_udf(T.ArrayType(T.BooleanType()))
    def repeats(sizes: pd.Series, vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(sizes), dtype=object)
        # lists of one length at a time
        for n, same in sizes.groupby(sizes.map(len)):
            for lo in range(0, len(same), LISTS_AT_ONCE):
                part = same.index[lo:lo + LISTS_AT_ONCE]
                filled = np.stack(sizes[part].tolist())
                # a missing vector is not a number, so it is near no other
                table = np.full((len(part), n, filled.max(initial=0)), np.nan)
                table[np.arange(table.shape[2]) < filled[:, :, None]] = np.concatenate(vectors[part].tolist())
                out[part] = pd.Series(list(_repeats(table, threshold)), index=part, dtype=object)
        return out

    vectors = F.transform(hits, lambda h: F.coalesce(h["_v"], F.array().cast("array<float>")))
    found = repeats(F.transform(vectors, lambda v: F.size(v)), F.flatten(vectors))
    marked = F.filter(F.arrays_zip(hits.alias("hit"), found.alias("repeat")), lambda h: ~h["repeat"])
    return F.transform(marked, lambda h: h["hit"])


def long_context_order(n: Column, p: Column) -> Column:
    """Sort key putting the best hits at both ends: with ``i = n - p``, ``-i`` for even ``i``, ``i`` for odd."""
    i = n - p
    return F.when(i % 2 == 0, -i).otherwise(i)


def hybrid_order(merged: DataFrame, vectors: DataFrame, threshold: float = 0.95, query_id: str = "query_id") -> DataFrame:
    """Drop near-duplicate hits, then order the rest for a long context.

    A hit is dropped when its vector's cosine exceeds ``threshold`` with any
    hit of lower ``merged_rank``, dropped or not. The survivors, numbered
    ``p = 1..n`` in merged order, are sorted by ``long_context_order``.
    Returns ``(query_id, position, chunk_id, source, merged_rank)``.
    """
    with_vec = merged.join(vectors.select("chunk_id", F.col("embedding").alias("_v")), "chunk_id", "left")
    per_q = with_vec.groupBy(query_id).agg(
        F.array_sort(F.collect_list(F.struct("merged_rank", "chunk_id", "source", "_v"))).alias("h")
    )
    staged = per_q.select(query_id, _without_repeats(F.col("h"), threshold).alias("k"))
    n = F.size("k")
    ordered = F.transform(
        "k",
        lambda h, i: F.struct(long_context_order(n, i + 1).alias("_key"), h["merged_rank"].alias("merged_rank"),
                              h["chunk_id"].alias("chunk_id"), h["source"].alias("source")),
    )
    return staged.select(query_id, F.posexplode(F.array_sort(ordered)).alias("_pos", "_h")).select(
        query_id, (F.col("_pos") + 1).cast("int").alias("position"), "_h.chunk_id", "_h.source", "_h.merged_rank"
    )


def drop_redundant(hits: DataFrame, vectors: DataFrame, threshold: float = 0.95, query_id: str = "query_id",
                   rank_col: str = "rank") -> DataFrame:
    """Drop each hit whose vector's cosine exceeds ``threshold`` with a better-ranked hit of its query.

    Better-ranked hits count whether or not they were dropped themselves;
    the survivors are renumbered from 1 in ``rank_col``. Each query's hits
    become one bounded array, so no pair rows are formed.
    """
    extra = [c for c in hits.columns if c not in (query_id, rank_col, "chunk_id")]
    with_vec = hits.join(vectors.select("chunk_id", F.col("embedding").alias("_v")), "chunk_id", "left")
    per_q = with_vec.groupBy(query_id).agg(
        F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("_r"), "chunk_id", *extra, "_v"))).alias("h")
    )
    kept = per_q.select(query_id, _without_repeats(F.col("h"), threshold).alias("k"))
    return kept.select(query_id, F.posexplode("k").alias("_pos", "_h")).select(
        query_id, "_h.chunk_id", *[F.col(f"_h.{c}").alias(c) for c in extra], (F.col("_pos") + 1).cast("int").alias(rank_col)
    )


def reorder_long_context(hits: DataFrame, query_id: str = "query_id", rank_col: str = "rank") -> DataFrame:
    """Order each query's hits so the best sit at both ends: adds ``position`` (1..n).

    With ``n`` hits ranked ``p = 1..n`` and ``i = n - p``, hits are sorted by
    ``-i`` for even ``i`` and ``i`` for odd ``i``.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(query_id))
    keyed = hits.withColumn("_key", long_context_order(n, F.col(rank_col)))
    return keyed.withColumn(
        "position", F.row_number().over(Window.partitionBy(query_id).orderBy("_key")).cast("int")
    ).drop("_key")


def join_context(hits: DataFrame, texts: DataFrame, sep: str = "\n\n", query_id: str = "query_id",
                 order_col: str = "position") -> DataFrame:
    """Each query's hit texts in ``order_col`` order joined with ``sep``: ``(query_id, n_hits, context)``."""
    with_text = hits.join(texts.select("chunk_id", "text"), "chunk_id")
    agg = with_text.groupBy(query_id).agg(F.array_sort(F.collect_list(F.struct(order_col, "text"))).alias("_h"))
    return agg.select(
        query_id, F.size("_h").cast("int").alias("n_hits"), F.array_join(F.transform("_h", lambda h: h["text"]), sep).alias("context")
    )


def render_prompt(template: Sequence[str | Column]) -> Column:
    """Fill a template given as alternating literal text and Columns in one ``concat``.

    Values are inserted as they are, so braces or other template syntax
    inside them stays literal; any null value makes the prompt null.
    """
    return F.concat(*[F.lit(t) if isinstance(t, str) else t for t in template])
