"""Splitting documents into overlapping, token-bounded chunks.

Splitting, trimming, token counting and assembling chunk text are Spark
expressions. Only the greedy packing - which pieces start and end each
chunk - runs in Python, on the array of per-piece token counts, through an
Arrow-batched pandas UDF: a few integers per piece cross the boundary, never
the text.
"""

from __future__ import annotations

import bisect
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.text import ws_tokens
from tidepool.functions.times import strip_ws

SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])


def pack_pieces(counts: list[int], size: int, overlap: int) -> list[tuple[int, int]]:
    """Greedy chunk spans ``(start, end)`` (inclusive piece indexes) over token counts.

    From start ``s`` a chunk is the longest run ``s..e`` of at most ``size``
    tokens; a piece larger than ``size`` stands alone. After ``e`` (unless it
    is the last piece) the next start is the smallest ``t`` in ``(s, e]``
    whose run ``t..e`` has at most ``overlap`` tokens and ``t..e+1`` at most
    ``size``; when there is none, ``e + 1``.
    """
    n = len(counts)
    if n == 0:
        return []
    prefix = [0]
    for c in counts:
        prefix.append(prefix[-1] + int(c))
    spans = []
    s = 0
    while True:
        # largest e with prefix[e + 1] - prefix[s] <= size, at least s
        e = max(s, bisect.bisect_right(prefix, prefix[s] + size) - 2)
        spans.append((s, e))
        if e >= n - 1:
            return spans
        need = max(prefix[e + 1] - overlap, prefix[e + 2] - size)
        t = bisect.bisect_left(prefix, need, lo=s + 1, hi=e + 1)
        s = t if t <= e else e + 1


def _packer(size: int, overlap: int):
    @F.pandas_udf(T.ArrayType(SPAN))
    def pack(counts: pd.Series) -> pd.Series:
        return counts.apply(
            lambda c: None if c is None else [{"start": a, "end": b} for a, b in pack_pieces(list(c), size, overlap)]
        )

    return pack


def _counter(load_counter: Callable[[], Callable[[list[str]], list[int]]], after: str):
    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count_tokens = load_counter()
        for pieces in batches:
            yield pieces.map(lambda p: [int(n) for n in count_tokens([piece + after for piece in p])] if len(p) else [])

    # not deterministic for the optimizer, or each use of the counts would count again
    return count.asNondeterministic()


def chunk_text(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 512,
    overlap: int = 100,
    sep: str = "\n\n",
    load_counter: Callable[[], Callable[[list[str]], list[int]]] | None = None,
    count_sep: bool = True,
) -> DataFrame:
    """Chunks ``(doc_id, chunk_no, chunk_id, text, n_tokens)`` of every non-null text.

    The text is split at each ``sep``; pieces are trimmed of white space and
    blank ones dropped; a piece's tokens are its white-space separated words.
    Chunk text joins its pieces with ``sep``; ``chunk_id`` is
    ``<doc_id>-<chunk_no>``.

    With ``load_counter``, tokens are those of a model: it is called once per
    task and returns a function from a list of texts to their token counts.
    A piece is then counted with the separator after it, so a chunk of
    several pieces stays within ``size`` as the model sees it; without
    ``count_sep`` the piece alone is counted.
    """
    if size < 1 or overlap < 0:
        raise ValueError("size must be positive and overlap not negative")
    pieces = F.filter(
        F.transform(F.split(F.col(text_col), _java_quote(sep)), strip_ws),
        lambda p: p != "",
    )
    staged = docs.filter(F.col(text_col).isNotNull()).select(F.col(id_col).alias("doc_id"), pieces.alias("_pieces"))
    if load_counter is None:
        counts = F.transform("_pieces", lambda p: F.size(ws_tokens(p)))
    else:
        counts = _counter(load_counter, sep if count_sep else "")(F.col("_pieces"))
    staged = staged.withColumn("_counts", counts)
    spans = staged.select("doc_id", "_pieces", "_counts", F.posexplode(_packer(size, overlap)(F.col("_counts"))).alias("chunk_no", "_span"))
    length = F.col("_span.end") - F.col("_span.start") + 1
    return spans.select(
        "doc_id",
        F.col("chunk_no").cast("int").alias("chunk_no"),
        F.concat_ws("-", F.col("doc_id").cast("string"), F.col("chunk_no").cast("string")).alias("chunk_id"),
        F.array_join(F.slice("_pieces", F.col("_span.start") + 1, length), sep).alias("text"),
        F.aggregate(F.slice("_counts", F.col("_span.start") + 1, length), F.lit(0), lambda a, c: a + c).alias("n_tokens"),
    )


def _java_quote(s: str) -> str:
    """A Java regular expression matching ``s`` literally."""
    return "\\Q" + s.replace("\\E", "\\E\\\\E\\Q") + "\\E"
