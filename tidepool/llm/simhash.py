"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

Two 64-bit fingerprints that differ in at most t bits are cut into 4t segments
on a ring. By the pigeonring principle some chain of consecutive segments keeps
its running difference within its share of t: none over the first three
segments and at most one bit over the next four. So the first three are equal,
and of the next four one half is. Fingerprints meet only where they agree on
such a chain; there the budgets are checked for every start of the first
segments, and then the full distance.

Each distinct fingerprint takes part once however many documents have it, and a
meeting place passes on one link for each member, not its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import documents, join_frequent, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
_NO_ID = (1 << 63) - 1


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """XXH64 of every run of ``size`` words, joined by spaces; of all words if there are fewer."""
    if len(words) <= size:
        shingles = [b" ".join(words)] if words else []
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(size)), strict=False))
    digest = xxhash.xxh64_intdigest
    return np.array([digest(s, SEED) for s in shingles], np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """The bits that are set in over half of ``hashes``; zero for none."""
    if not len(hashes):
        return 0
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = np.ascontiguousarray(hashes[k : k + (1 << 16)], ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` (a hash of id and text), ``doc_id`` and ``fingerprint`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            # lower() and split() of bytes know ASCII letters and white space only
            values = [fingerprint(shingle_hashes(t.encode().lower().split(), shingle_words)) for t in texts]
            column = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.record_batch([batch.column("key"), batch.column("doc_id"), column], names=["key", "doc_id", "fingerprint"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.xxhash64("doc_id", text).alias("key"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    return rows.mapInArrow(run, "key long, doc_id long, fingerprint long")


def segment_masks(max_bits: int) -> list[int]:
    """The bits of each of the ``4 * max_bits`` segments."""
    n = 4 * max_bits
    edges = [64 * k // n for k in range(n + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]


def chain_masks(max_bits: int) -> list[tuple[int, int]]:
    """For each start on the ring, both sets of bits of which one is equal in a chain that keeps its budgets."""
    segments = segment_masks(max_bits)
    n = len(segments)
    masks = []
    for start in range(n):
        ring = [segments[(start + k) % n] for k in range(min(7, n))]
        equal = sum(ring[:3])
        halves = (sum(ring[3:5]), sum(ring[5:7])) if n > 4 else (0,)  # of one further segment all may differ by a bit
        masks += [(start, equal | half) for half in halves]
    return masks


def within_budget(difference: np.ndarray, start: np.ndarray, segments: list[int]) -> np.ndarray:
    """Whether the running difference from segment ``start`` on stays within 1/4 bit a segment."""
    n = len(segments)
    masks = np.array(segments, np.uint64)
    total, fine = np.zeros(len(difference), np.int64), np.ones(len(difference), bool)
    for k in range(n):
        total += np.bitwise_count(difference & masks[(start + k) % n])
        fine &= total <= (k + 1) // 4
    return fine


def linked(place: np.ndarray, start: np.ndarray, value: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the values of each place: every member of a connected set but the first, with that first.

    Equal places are adjacent. Rows are compared with the next one, then with
    the one after it, and so on to the end of their place.
    """
    segments = segment_masks(max_bits)
    n = len(value)
    last = np.flatnonzero(np.append(place[1:] != place[:-1], True))
    end = last[np.searchsorted(last, np.arange(n))]
    root = np.arange(n)
    rows, step = np.flatnonzero(end > np.arange(n)), 1
    while len(rows):
        other = rows + step
        apart = root[rows] != root[other]
        a, b = rows[apart], other[apart]
        near = within_budget(value[a] ^ value[b], start[a], segments)
        for x, y in zip(root[a[near]].tolist(), root[b[near]].tolist(), strict=True):
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            root[max(x, y)] = min(x, y)
        while not np.array_equal(up := root[root], root):
            root = up
        step += 1
        rows = rows[end[rows] >= rows + step]
    moved = np.flatnonzero(root != np.arange(n))
    return value[moved], value[root[moved]]


def links(values: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values at most ``max_bits`` apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def link(rows: np.ndarray) -> pa.RecordBatch:
            place = np.flatnonzero(np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
            number = np.repeat(np.arange(len(place)), np.diff(np.append(place, len(rows))))
            a, b = linked(number, rows[:, 0] // 2, np.ascontiguousarray(rows[:, 2]).view(np.uint64), max_bits)
            return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns], axis=1)
            if not len(rows):
                continue
            # the last place may go on in the next batch
            whole = int(np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))[-1:].sum()) + 1
            if (rows[0, :2] == rows[-1, :2]).all():
                if held and (held[-1][-1, :2] != rows[0, :2]).any():
                    yield link(np.concatenate(held))
                    held = []
                held.append(rows)
            else:
                yield link(np.concatenate([*held, rows[:whole]]))
                held = [rows[whole:]]
        if held:
            yield link(np.concatenate(held))

    masks = chain_masks(max_bits)
    chains = [
        F.struct(F.lit(2 * start + k % 2).cast("long").alias("chain"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("equal"))
        for k, (start, mask) in enumerate(masks)
    ]
    placed = values.select(F.explode(F.array(*chains)).alias("at"), "fingerprint").select("at.chain", "at.equal", "fingerprint")
    dealt = placed.repartition("chain", "equal").sortWithinPartitions("chain", "equal", "fingerprint")
    return dealt.mapInArrow(run, "a long, b long").distinct()


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (``a``, ``b``) that is not the least of its component, as ``a``, with that least as ``b``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the least node it knows. Both keep
    the components, and the number of rounds grows with the logarithm of their
    size. Every round is written to the shared folder.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        edges = stored(edges, "edges")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = small.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``fingerprints`` with ``component``: the least (document, fingerprint) that each row reaches."""
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    least = F.struct(F.coalesce(F.min("doc_id"), F.lit(_NO_ID)).alias("doc_id"), "fingerprint").alias("node")
    nodes = stored(rows.groupBy("fingerprint").agg(least, F.count("*").alias("n_rows")), "nodes")
    if max_bits:
        ends = links(nodes.select("fingerprint"), max_bits)
        named = ends.join(nodes.select(F.col("fingerprint").alias("a"), F.col("node").alias("node_a")), "a")
        named = named.join(nodes.select(F.col("fingerprint").alias("b"), F.col("node").alias("node_b")), "b")
        least = components(named.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))
        moved = least.select(F.col("a.fingerprint").alias("fingerprint"), F.col("b").alias("moved"))
        nodes = nodes.join(moved, "fingerprint", "left").select("fingerprint", F.coalesce("moved", "node").alias("node"), "n_rows")
    return join_frequent(rows, nodes.withColumnRenamed("node", "component"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id``, the smallest ``doc_id`` reachable over links.

    Documents link when their fingerprints differ in at most ``max_bits`` bits.
    A null text counts as empty; texts without words have fingerprint zero and
    link like others. Rows without an id never name a component that has one.
    """
    rows = _grouped(docs, shingle_words, max_bits)
    component = F.when(F.col("component.doc_id") != _NO_ID, F.col("component.doc_id"))
    return rows.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), component.alias("component_id"))


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs``, all columns, of one document of each component: that with the smallest id.

    Null texts and texts without words form one component. Of rows equal in id
    and text one stays. An empty table stays empty.
    """
    rows = _grouped(docs, shingle_words, max_bits)
    first = rows.groupBy("component").agg(F.min(F.struct(F.coalesce("doc_id", F.lit(_NO_ID)), "key"))["key"].alias("key"))
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("key"))
    return keyed.join(first.select("key"), "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(documents(spark, sf_dir))
