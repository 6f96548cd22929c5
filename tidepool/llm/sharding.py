"""Rendezvous hashing of records over weighted shards.

Every shard draws a number from the record's key and its own id, and the
highest draw takes the record. A draw depends on no other shard, so a further
shard takes records only into itself and moves none between the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidepool.llm.common import documents

SHARDS = 16
#: Parts in which the rows of one shard are numbered; no task numbers a whole shard.
SLOT_PARTS = 1024


def shard_of(key: Column, weights: list[float]) -> Column:
    """The shard, from 0, that takes ``key``; a shard takes keys in proportion to its weight."""
    draws = []
    for shard, weight in enumerate(weights):
        # 53 hashed bits as a number inside (0, 1); -weight / ln(u) is largest for shard i with probability weight_i / sum
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / F.lit(float(1 << 53))
        draws.append(F.struct((F.lit(-float(weight)) / F.ln(uniform)).alias("draw"), F.lit(shard).alias("shard")))
    return F.greatest(*draws)["shard"]


def number_rows(df: DataFrame, group: str, order: list[str], parts: int = SLOT_PARTS) -> DataFrame:
    """Add ``slot``, numbering the rows of each ``group`` from 0 without gaps.

    Each group is numbered in ``parts`` hashed parts, shifted by the sizes of
    the parts before them: a table of at most groups x parts counts.
    """
    parted = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parted.groupBy(group, "_part").count().select(group, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return (
        parted.withColumn("_within", within)
        .join(F.broadcast(starts), [group, "_part"])
        .withColumn("slot", F.col("_start") + F.col("_within"))
        .drop("_part", "_start", "_within")
    )


def shard_documents(docs: DataFrame, weights: list[float] | None = None, new_weight: float = 1.0) -> DataFrame:
    """Assign each document to a shard by its ``doc_id``, and tell where it would go with one more shard.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), the text's
    CRC-32, ``law`` (always ``key``: id and shards alone decide), ``shard``,
    ``slot`` (gapless within the shard) and ``grown_shard``. A null text counts
    as empty. Rows with equal ids, null ones too, share a shard and get slots
    of their own.
    """
    weights = weights or [1.0] * SHARDS
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, weights).alias("shard"),
        shard_of(key, [*weights, new_weight]).alias("grown_shard"),
    )
    numbered = number_rows(rows, "shard", ["doc_id", "text_crc32", "size"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents over 16 equal shards."""
    return shard_documents(documents(spark, sf_dir))
