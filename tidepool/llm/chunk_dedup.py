"""Removal of repeated passages by content-defined chunking.

A gear hash rolls over the bytes of every text and cuts where it is low, so a
cut depends on the bytes just before it: an insertion changes the chunks around
it and no others. Chunks meet by digest; one place of each stays and the others
are removed.

A chunk that half of all texts share would flood the task that compares its
places. Each batch of texts therefore settles its own repeats first and sends
on one place of each chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidepool.llm.common import documents, stored

#: Mean distance between cuts, in bytes, beyond the least chunk.
MEAN_GAP = 32
MIN_CHUNK = 16
MAX_CHUNK = 1024
#: Shorter repeats, such as common phrases, stay.
MIN_REPEAT = 64
#: One random number for each byte value, from a fixed seed.
GEAR = np.random.default_rng(20240229).integers(0, 1 << 32, 256, dtype=np.uint32)


def gear_hash(raw: np.ndarray) -> np.ndarray:
    """At each byte the sum of ``GEAR[byte] << age`` over the last 32 bytes, modulo 2 ** 32."""
    value, width = GEAR[raw], 1
    while width < min(32, len(raw)):
        older = value[:-width] << np.uint32(width)
        value = value.copy()
        value[width:] += older
        width *= 2
    return value


def cut_points(raw: bytes) -> list[int]:
    """The end of each chunk of UTF-8 ``raw``, between characters: all but the last have MIN_CHUNK to MAX_CHUNK bytes."""
    data = np.frombuffer(raw, np.uint8)
    starts = np.append(data[1:] & 0xC0 != 0x80, True)  # a character starts after this byte
    low = gear_hash(data) < np.uint32((1 << 32) // MEAN_GAP)
    cuts, last = [], 0
    for cut in [*(np.flatnonzero(low & starts) + 1).tolist(), len(raw)]:
        while cut - last > MAX_CHUNK:
            last += MAX_CHUNK
            while not starts[last - 1]:
                last -= 1
            cuts.append(last)
        if cut - last >= MIN_CHUNK or last < cut == len(raw):
            cuts.append(cut)
            last = cut
    return cuts


def runs(spans: list[tuple[int, int]], least: int) -> list[tuple[int, int]]:
    """Touching ``spans`` joined, without the joined ones shorter than ``least``."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and joined[-1][1] == start:
            start = joined.pop()[0]
        joined.append((start, end))
    return [(start, end) for start, end in joined if end - start >= least]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chunks of each batch, ordered by document and start; ``repeat`` marks all but the first of equal ones.

    Rows equal in key and text are one document with one set of places, so no
    chunk passes for a repeat of itself.
    """
    for batch in batches:
        keys, starts, ends, digests = [], [], [], []
        seen: set[bytes] = set()
        repeat = []
        for key, text in sorted(set(zip(*(c.to_pylist() for c in batch.columns), strict=True))):
            raw, start = text.encode(), 0
            for end in cut_points(raw) if raw else ():
                digest = xxhash.xxh3_128_digest(raw[start:end])
                repeat.append(digest in seen)
                seen.add(digest)
                digests.append(digest)
                keys.append(key)
                starts.append(start)
                ends.append(end)
                start = end
        halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
        columns = [pa.array(keys, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
        columns += [pa.array(np.ascontiguousarray(halves[:, k])) for k in (0, 1)]
        yield pa.record_batch([*columns, pa.array(repeat, pa.bool_())], names=["key", "start", "end", "high", "low", "repeat"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, counts = [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            raw = text.encode()
            cut = runs([(s["start"], s["end"]) for s in spans or ()], MIN_REPEAT)
            edges = [0, *(edge for span in cut for edge in span), len(raw)]
            kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            counts.append((len(raw), len(raw) - len(kept[-1]), len(cut)))
        columns = [pa.array(c, pa.int64()) for c in zip(*counts, strict=True)] if counts else [pa.array([], pa.int64())] * 3
        texts = pa.array([k.decode() for k in kept], pa.string())
        yield pa.record_batch([batch.column("doc_id"), *columns, texts], names=["doc_id", "n_bytes", "n_removed", "n_spans", "text"])


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Every document's text without the chunks that another place already has.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and the remaining ``text``. Of equal chunks one place stays, the first
    in the order of a hash of the documents. Rows that repeat both id and text
    count as one document and are treated alike. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.xxhash64("doc_id", text).alias("key"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    chunks = stored(keyed.select("key", "text").mapInArrow(_chunks, "key long, start int, end int, high long, low long, repeat boolean"), "chunks")
    place = Window.partitionBy("high", "low").orderBy("key", "start")
    later = chunks.filter(~F.col("repeat")).withColumn("place", F.dense_rank().over(place)).filter("place > 1")
    spans = chunks.filter("repeat").select("key", "start", "end").unionByName(later.select("key", "start", "end"))
    cuts = spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = keyed.join(cuts, "key", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_without, "doc_id long, n_bytes long, n_removed long, n_spans long, text string")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without passages that repeat across or within them."""
    return remove_repeated_chunks(documents(spark, sf_dir))
