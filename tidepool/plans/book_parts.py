"""Stored rows that are made from books and follow them, book by book.

The rows lie in buckets of books, one folder each. When books change, only the
buckets that hold changed, new or removed books are written again, and in those
the rows of unchanged books are copied. So the costly step, such as embedding,
sees new text alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "bucket"
NOTE = "source string, unfinished array<int>"
STATE = f"doc_id bigint, digest string, {BUCKET} int"


def with_buckets(books: DataFrame, buckets: int, settings: str = "") -> DataFrame:
    """``doc_id``, ``text``, ``digest`` and ``bucket`` of the books; the digest covers text and ``settings``."""
    digest = F.sha2(F.concat(F.lit(f"{settings} {buckets} "), F.coalesce(F.concat(F.lit("="), "text"), F.lit(""))), 256)
    return books.select("doc_id", "text", digest.alias("digest"), bucket_of(F.col("doc_id"), buckets).alias(BUCKET))


def bucket_of(doc_id: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(buckets)).cast("int")


def _if_stored(read: Callable[[], DataFrame]) -> DataFrame | None:
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class BookPart:
    """One kind of rows under ``path``, each with the ``bucket`` of its book, one of ``buckets``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark, self.path, self.buckets = spark, path, buckets

    def rows(self) -> DataFrame:
        # a bucket whose books are all gone keeps one row without values
        stored = self.spark.read.parquet(f"{self.path}/rows")
        return stored.filter(F.col(stored.columns[0]).isNotNull())

    def _note(self) -> tuple[str, list[int]]:
        found = _if_stored(lambda: self.spark.read.schema(NOTE).json(f"{self.path}/note"))
        row = found.first() if found else None
        return (row.source, row.unfinished) if row else ("", [])

    def _write_note(self, source: str, unfinished: list[int]) -> None:
        self.spark.createDataFrame([(source, unfinished)], NOTE).coalesce(1).write.mode("overwrite").json(f"{self.path}/note")

    def follow(self, books: DataFrame, source: str, make: Callable[[DataFrame], DataFrame], by_book: bool = True,
               anew: bool = False, finish: Callable[[], None] | None = None) -> None:
        """Bring the rows in line with ``books``, see ``with_buckets``; nothing to do if they came from ``source``.

        ``make(books)`` gives the rows of some books, with ``doc_id``. Without
        ``by_book`` its rows each stand for several books of a bucket, so it gets
        all books of a bucket that changes and adds ``bucket`` itself. ``finish``
        runs after any change. With ``anew`` no stored row is used.

        Before a bucket is touched it is noted as unfinished, so a run that was
        cut off has its buckets made again by the next one.
        """
        noted, unfinished = self._note()
        if noted == source and not unfinished and not anew:
            return
        state = _if_stored(lambda: self.spark.read.schema(STATE).parquet(f"{self.path}/books"))
        if state is None or anew:
            # with other buckets than before, the old ones are emptied
            old = {r[0] for r in state.select(BUCKET).distinct().collect()} if state is not None else set()
            numbers, state = sorted(old | set(unfinished) | set(range(self.buckets))), None
        else:
            state = state.filter(~F.col(BUCKET).isin(unfinished))
            keys = ["doc_id", "digest", BUCKET]
            touched = books.join(state, keys, "left_anti").select(BUCKET).union(state.join(books, keys, "left_anti").select(BUCKET))
            numbers = sorted({r[0] for r in touched.distinct().collect()} | set(unfinished))  # at most one for each bucket
        if numbers:
            self._write_note("", numbers)
            self._rewrite(books.filter(F.col(BUCKET).isin(numbers)), state, numbers, make, by_book)
            if finish:
                finish()
            books.select("doc_id", "digest", BUCKET).write.mode("overwrite").parquet(f"{self.path}/books")
        self._write_note(source, [])

    def _rewrite(self, books: DataFrame, state: DataFrame | None, numbers: list[int], make: Callable[[DataFrame], DataFrame], by_book: bool) -> None:
        if by_book:
            keys = ["doc_id", "digest", BUCKET]
            changed = books.join(state, keys, "left_anti") if state is not None else books
            rows = make(changed).withColumn(BUCKET, bucket_of(F.col("doc_id"), self.buckets))
            if state is not None:
                stored = self.rows().filter(F.col(BUCKET).isin(numbers))
                rows = rows.unionByName(stored.join(books.join(state, keys, "left_semi").select("doc_id"), "doc_id", "left_semi"))
        else:
            rows = make(books)
        # Spark replaces a partition only where it gets rows
        rows = rows.unionByName(self.spark.createDataFrame([(n,) for n in numbers], f"{BUCKET} int"), allowMissingColumns=True)
        written = rows.hint("rebalance", BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        written.partitionBy(BUCKET).parquet(f"{self.path}/rows")
