"""Embeddings and nearest-neighbour search.

Each partition of the items packs its vectors
into blocks, the queries are packed the same way, and every item block meets
every query block in one matrix product. A task gives at most ``k`` rows per
query, however many blocks it compares.

Approximate search takes the same way over blocks packed beforehand, which also
hold a short code of each vector. The codes' products choose a few items for each
query and block, and only those are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.text import hashed_dimensions
from tidepool.operators.blocks import block_pairs
from tidepool.operators.ranking import best_in_block, best_of_pairs, keep_best, lower_bound, raise_best, sum_of_products

# Vectors packed into one row, on either side.
ITEMS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 4096
# Queries of a block that are scored at once.
QUERIES_AT_ONCE = 512
# Components of a code, fewer than those of long vectors, and the items that approximate search scores exactly for each one it returns.
CODE_SIZE = 64
SHORTLIST = 4
# A packed block: ids, codes (bytes) and vectors (floats) of items of one bucket.
PACKED = "ids array<string>, codes binary, vectors binary, bucket int"


def embed_hashing(df: DataFrame, text_col: str, out: str = "embedding", dims: int = 64) -> DataFrame:
    """Add the hashing embedder's unit vector of ``text_col`` (null without tokens).

    Spark hashes the tokens; the counts per dimension of a whole Arrow batch
    then come from one ``bincount``.
    """

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def count(dimensions: pd.Series) -> pd.Series:
        sizes = dimensions.map(lambda d: 0 if d is None else len(d)).to_numpy(dtype=np.int64)
        out_vals = pd.Series([None] * len(sizes), dtype=object)
        if sizes.any():
            cells = np.repeat(np.arange(len(sizes)) * dims, sizes) + np.concatenate(dimensions[sizes > 0].tolist())
            counts = np.bincount(cells, minlength=len(sizes) * dims).reshape(-1, dims)[sizes > 0]
            units = counts / np.sqrt((counts * counts).sum(axis=1, keepdims=True))
            out_vals[sizes > 0] = pd.Series(list(units.astype(np.float32)), index=np.flatnonzero(sizes), dtype=object)
        return out_vals

    # not deterministic for the optimizer, or every use of the vector would compute it again
    return df.withColumn(out, count.asNondeterministic()(hashed_dimensions(F.col(text_col), dims)))


def embed_with_model(df: DataFrame, text_col: str, load_model: Callable[[], Callable], out: str = "embedding",
                     batch_size: int = 256) -> DataFrame:
    """Add a model's vector of ``text_col``, scaled to unit length; null for null text or a zero vector.

    ``load_model()`` returns a function from a list of texts to a list of
    vectors. It runs once per task (iterator pandas UDF), and texts are sent
    in batches of ``batch_size``.
    """

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model()
        for texts in batches:
            out_vals = [None] * len(texts)
            idx = [i for i, t in enumerate(texts) if t is not None]
            for lo in range(0, len(idx), batch_size):
                part = idx[lo:lo + batch_size]
                vecs = model([texts.iloc[i] for i in part])
                for i, v in zip(part, vecs):
                    arr = np.asarray(v, dtype=np.float64)
                    norm = math.sqrt(float(np.cumsum(arr * arr)[-1])) if arr.size else 0.0
                    out_vals[i] = None if norm == 0.0 else (arr / norm).astype(np.float32).tolist()
            yield pd.Series(out_vals, dtype=object)

    # not deterministic for the optimizer, or a later filter on the vector would run the model again
    return df.withColumn(out, embed.asNondeterministic()(F.col(text_col)))


def embed_text(df: DataFrame, text_col: str, load_model: Callable[[], Callable] | None = None,
               out: str = "embedding") -> DataFrame:
    """Add a unit vector per text: the built-in hashing embedder, or a supplied model."""
    if load_model is None:
        return embed_hashing(df, text_col, out)
    return embed_with_model(df, text_col, load_model, out)


def _unit_rows(vectors) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in vectors]) if len(vectors) else np.zeros((0, 0))


def _blocks(pdf: pd.DataFrame, rows_per_block: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and unit vectors of the rows ``(id, vec)`` in blocks, each in order of id.

    Rows whose vector is null, empty or all zero are left out.
    """
    usable = pdf["vec"].map(lambda v: v is not None and bool(np.any(v))).to_numpy(dtype=bool)
    pdf = pdf[usable & pdf["id"].notna().to_numpy()]
    for lo in range(0, len(pdf), rows_per_block):
        part = pdf.iloc[lo:lo + rows_per_block].sort_values("id")
        vectors = _unit_rows(part["vec"].tolist())
        yield part["id"].to_numpy(), vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def pack_items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for ids, vectors in _blocks(pdf, ITEMS_PER_BLOCK):
            yield pd.DataFrame({"ids": [ids], "vectors": [vectors.tobytes()]})


def _pack_queries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for ids, vectors in _blocks(pdf, QUERIES_PER_BLOCK):
            yield pd.DataFrame({"query_ids": [ids], "query_vectors": [vectors.tobytes()]})


def _code_directions(size: int) -> np.ndarray:
    """Orthonormal directions, the same for all blocks and queries, whose products make a code."""
    length = min(CODE_SIZE, size)
    return np.linalg.qr(np.random.default_rng(11).normal(size=(size, length)))[0].astype(np.float32)


def packed_blocks(items: DataFrame, bucket: str, item_id: str = "chunk_id", vec: str = "embedding") -> DataFrame:
    """The vectors of ``items`` as blocks with short codes, see ``PACKED``; null and zero vectors have none."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for number, rows in pdf.groupby("bucket"):
                for ids, vectors in _blocks(rows, ITEMS_PER_BLOCK):
                    codes = np.rint(127 * (vectors @ _code_directions(vectors.shape[1]))).astype(np.int8)
                    yield pd.DataFrame({
                        "ids": [ids], "codes": [codes.tobytes()], "vectors": [vectors.tobytes()], "bucket": [number],
                    })

    return items.select(F.col(item_id).alias("id"), F.col(vec).alias("vec"), F.col(bucket).alias("bucket")).mapInPandas(pack, PACKED)


def _best_items(queries: np.ndarray, items: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hits among which are the ``k`` best items of each query, as far as they reach its ``floor``."""
    # single precision tells which items come near; its error stays below the margin
    margin = 2e-6 + 2e-7 * items.shape[1]
    coarse = queries.astype(np.float32) @ items.astype(np.float32).T
    if not np.isfinite(floor).all():
        floor = np.maximum(floor, lower_bound(coarse, k) - margin)
    rows, places = np.divmod(np.flatnonzero(coarse >= (floor - margin).astype(np.float32)[:, None]), len(items))
    if len(rows) <= 4 * k * len(queries):
        return rows, places, np.round(np.einsum("nd,nd->n", queries[rows], items[places]), 6)
    return best_in_block(queries @ items.T, k)


def _best_by_codes(queries: np.ndarray, items: np.ndarray, codes: np.ndarray, k: int, shortlist: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of the items whose codes fit each query best."""
    coarse = (queries.astype(np.float32) @ _code_directions(queries.shape[1])) @ codes.T
    take = min(shortlist * k, len(items))
    chosen = np.sort(np.argpartition(coarse, len(items) - take, axis=1)[:, len(items) - take:], axis=1)
    rows, places, scores = best_in_block(np.einsum("qd,qcd->qc", queries, items[chosen]), k)
    return rows, chosen[rows, places], scores


def _scorer(k: int, shortlist: int | None = None):
    """Scores item blocks against query blocks; with ``shortlist``, only the items with the best codes."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, best = None, np.zeros((0, k))
        for pdf in batches:
            for pair in pdf.itertuples(index=False):
                if pair.outer_block != current:
                    current, best = pair.outer_block, np.full((len(pair.query_ids), k), -np.inf)
                items = np.frombuffer(pair.vectors).reshape(len(pair.ids), -1)
                queries = np.frombuffer(pair.query_vectors).reshape(len(pair.query_ids), -1)
                codes = None if shortlist is None else np.frombuffer(pair.codes, np.int8).reshape(len(pair.ids), -1).astype(np.float32)
                for lo in range(0, len(queries), QUERIES_AT_ONCE):
                    part, so_far = queries[lo:lo + QUERIES_AT_ONCE], best[lo:lo + QUERIES_AT_ONCE]
                    hits = _best_items(part, items, k, so_far.min(axis=1)) if codes is None else _best_by_codes(part, items, codes, k, shortlist)
                    rows, places, scores = raise_best(so_far, *hits)
                    yield pd.DataFrame({"query_id": pair.query_ids[lo + rows], "item_id": pair.ids[places], "score": scores})

    return score


HITS = "query_id bigint, item_id string, score double"


def _with_queries(item_blocks: DataFrame, queries: DataFrame) -> DataFrame:
    """Every item block beside every block of the queries ``(id, vec)``."""
    return block_pairs(queries, _pack_queries, "query_ids array<bigint>, query_vectors binary", item_blocks)


def _query_rows(queries: DataFrame, query_id: str, vec: str) -> DataFrame:
    return queries.select(F.col(query_id).cast("bigint").alias("id"), F.col(vec).alias("vec"))


def vector_topk_candidates(items: DataFrame, queries: DataFrame, k: int = 20, item_id: str = "chunk_id",
                           query_id: str = "query_id", vec: str = "embedding") -> DataFrame:
    """Exact top-k by cosine, with both vectors on each hit row.

    Returns ``(query_id, item_id, score, item_vec, query_vec, rank)``.
    """
    hits = vector_topk(items, queries, k, item_id, query_id, vec).withColumnRenamed(item_id, "item_id")
    # joined to the k hits of each query only
    return (
        hits.join(items.select(F.col(item_id).alias("item_id"), F.col(vec).alias("item_vec")), "item_id")
        .join(queries.select(F.col(query_id).cast("bigint").alias("query_id"), F.col(vec).alias("query_vec")), "query_id")
        .select("query_id", "item_id", "score", "item_vec", "query_vec", "rank")
    )


def vector_topk(items: DataFrame, queries: DataFrame, k: int = 20, item_id: str = "chunk_id",
                query_id: str = "query_id", vec: str = "embedding") -> DataFrame:
    """Exact ``k`` nearest items per query by cosine: ``(query_id, chunk_id, rank, score)``.

    Scores are cosines in double rounded to six places; ties go to the
    smaller id. Null or zero vectors take no part.
    """
    blocks = items.select(F.col(item_id).alias("id"), F.col(vec).alias("vec")).mapInPandas(pack_items, "ids array<string>, vectors binary")
    pairs = _with_queries(blocks, _query_rows(queries, query_id, vec))
    hits = keep_best(pairs.mapInPandas(best_of_pairs(_scorer(k), k, "item_id"), HITS), k, "item_id")
    return hits.select("query_id", F.col("item_id").alias(item_id), "rank", "score")


def approx_vector_topk(blocks: DataFrame, queries: DataFrame, k: int = 20, item_id: str = "chunk_id",
                       query_id: str = "query_id", vec: str = "embedding", shortlist: int = SHORTLIST) -> DataFrame:
    """Approximate top-k by cosine over ``packed_blocks``.

    In every block, the ``shortlist * k`` items whose codes fit a query best
    are scored exactly. So scores are right, and only an item outside that list
    can be missed.
    """
    pairs = _with_queries(blocks, _query_rows(queries, query_id, vec))
    hits = keep_best(pairs.mapInPandas(best_of_pairs(_scorer(k, shortlist), k, "item_id"), HITS), k, "item_id")
    return hits.select("query_id", F.col("item_id").alias(item_id), "rank", "score")


MMR_OUT = "query_id bigint, chunk_id string, mmr_rank int, score double"
# Candidate lists compared at once.
LISTS_AT_ONCE = 256


def _diverse(items: np.ndarray, queries: np.ndarray, k: int, lam: float) -> np.ndarray:
    """Places of the picks in each candidate list; ``items`` has lists, candidates by rank, and components."""
    # components first, so that each step of a sum reads neighbouring numbers
    parts, asked = np.ascontiguousarray(np.moveaxis(items, -1, 0)), np.ascontiguousarray(queries.T)
    norms = np.sqrt(sum_of_products(parts, parts))
    to_query = sum_of_products(parts, asked[:, :, None]) / (norms * np.sqrt(sum_of_products(asked, asked))[:, None])
    lists = np.arange(len(items))
    picked = np.zeros((len(items), min(k, items.shape[1])), dtype=np.int64)
    free = np.ones(norms.shape, dtype=bool)
    free[:, 0] = False

    def to_pick(picks: np.ndarray) -> np.ndarray:
        """The similarity of every candidate to its list's latest pick."""
        return sum_of_products(parts, parts[:, lists, picks][:, :, None]) / (norms * norms[lists, picks][:, None])

    closest = to_pick(picked[:, 0])
    for i in range(1, picked.shape[1]):
        value = np.where(free, lam * to_query - (1 - lam) * closest, -np.inf)
        picked[:, i] = np.argmax(value, axis=1)  # first maximum: ties go to the better rank
        free[lists, picked[:, i]] = False
        closest = np.maximum(closest, to_pick(picked[:, i]))
    return picked


def mmr_rerank(candidates: DataFrame, k: int = 5, lam: float = 0.5) -> DataFrame:
    """Maximal marginal relevance over each query's candidate list.

    ``candidates`` has ``(query_id, item_id, rank, score, item_vec,
    query_vec)``, as ``vector_topk_candidates`` returns. The first pick is
    rank 1; each next pick maximises ``lam * sim(query, c) - (1 - lam) *
    max sim(c, picked)``, ties to the better rank. Each query's bounded
    candidate list is one row, and many lists are compared at once.
    """

    def rerank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            # lists of one length at a time; most have all candidates
            for n, same in pdf.groupby(pdf["ids"].map(len)):
                for lo in range(0, len(same), LISTS_AT_ONCE):
                    part = same.iloc[lo:lo + LISTS_AT_ONCE]
                    queries = _unit_rows(part["query_vec"].tolist())
                    items = np.concatenate(part["vectors"].tolist()).astype(np.float64).reshape(len(part), n, -1)
                    picked = _diverse(items, queries, k, lam)
                    ids, scores = (np.take_along_axis(np.stack(part[c].tolist()), picked, axis=1).ravel() for c in ("ids", "scores"))
                    yield pd.DataFrame({
                        "query_id": np.repeat(part["query_id"].to_numpy(), picked.shape[1]),
                        "chunk_id": ids,
                        "mmr_rank": np.tile(np.arange(1, picked.shape[1] + 1, dtype=np.int32), len(part)),
                        "score": scores,
                    })

    lists = candidates.groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "item_id", "score", "item_vec"))).alias("c"), F.first("query_vec").alias("query_vec"))
    rows = lists.select("query_id", F.col("c.item_id").alias("ids"), F.col("c.score").alias("scores"), F.flatten("c.item_vec").alias("vectors"), "query_vec")
    return rows.mapInPandas(rerank, MMR_OUT)
