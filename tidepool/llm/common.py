"""Helpers shared by the document operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import shared_dir


#: The most keys that are taken for frequent ones.
FREQUENT = 1000


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` only, with a null text as the empty one."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def map_texts(docs: DataFrame, rows: Callable[[list[int | None], list[str]], pa.RecordBatch], schema: str) -> DataFrame:
    """Run ``rows(ids, texts)`` over Arrow batches of ``docs``; it returns a batch of ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield rows(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())

    return id_and_text(docs).mapInArrow(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    For results that several later steps read: the files outlive any executor,
    and the steps after them do not repeat the work before them.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tidepool-llm/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_frequent(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Add to ``rows`` the columns of ``values``, one row for each ``key`` with its number of rows as ``n_rows``.

    Keys with over 1 / FREQUENT of all rows, so fewer than FREQUENT of them, are
    broadcast: their rows stay where they are and no task gets them all. The
    others are joined by a shuffle.
    """
    total = values.agg(F.sum("n_rows")).first()[0] or 0
    often = F.col("n_rows") * FREQUENT > total
    hot = F.broadcast(values.filter(often).drop("n_rows").withColumn("is_hot", F.lit(True)))
    marked = rows.join(hot.select(key, "is_hot"), key, "left")
    few = marked.filter("is_hot IS NULL").drop("is_hot").join(values.filter(~often).drop("n_rows"), key)
    return rows.join(hot.drop("is_hot"), key).unionByName(few)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
