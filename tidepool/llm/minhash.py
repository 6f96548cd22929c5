"""Near-duplicate documents by MinHash: groups linked by shared runs of words.

A document is the set of its distinct runs of five words. Universal hash
functions take the least value of the set each, and documents alike in all
values of a band meet there. The search then has two steps of one form, see
``links_within``:

1. Where documents meet, those with enough equal minima are linked. This only
   gathers what may be alike.
2. Within such a group, documents are linked if their full sets are alike.

Every distinct set takes part once, however many documents have it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import documents, stored
from tidepool.llm.simhash import components, shingle_hashes

SHINGLE_WORDS = 5
SIMILARITY = 85  # per cent of all shingles of both documents that must be common
# Of two documents at 85 per cent, all of 5 minima agree in one of 26 bands but for 2 in 10 million pairs.
BANDS, ROWS = 26, 5
MINIMA = BANDS * ROWS
# A block of one group that a task holds at a time.
BLOCK_BYTES = 4 << 20
_NO_ID = (1 << 63) - 1

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 63, (2, MINIMA), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Tells for one item which of some others it is near to.
Near = Callable[[int, np.ndarray], np.ndarray]


def shingle_set(text: str, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct hashes of the runs of words; ASCII letters in lower case."""
    return np.unique(shingle_hashes(text.encode().lower().split(), shingle_words))


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of the least value of each hash function ``(a * x + b) >> 32`` over all ``shingles``."""
    least = np.full(MINIMA, (1 << 64) - 1, np.uint64)
    for k in range(0, len(shingles), 4096):
        x = shingles[k : k + 4096, None] >> np.uint64(32)
        np.minimum(least, (x * _FACTORS[0] + _FACTORS[1]).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint16)


def least_equal(similarity: int) -> int:
    """Equal minima of two documents as similar as this, less five standard deviations."""
    share = similarity / 100
    return int(MINIMA * share - 5 * np.sqrt(MINIMA * share * (1 - share)))


def near_signatures(similarity: int) -> Callable[[list[bytes]], Near]:
    """Compares signatures by their number of equal minima."""
    least = least_equal(similarity)

    def prepare(loads: list[bytes]) -> Near:
        rows = np.frombuffer(b"".join(loads), np.uint16).reshape(len(loads), MINIMA)
        return lambda i, others: (rows[others] == rows[i]).sum(axis=1) >= least

    return prepare


def near_sets(similarity: int) -> Callable[[list[bytes]], Near]:
    """Compares full sets by their common shingles."""

    def prepare(loads: list[bytes]) -> Near:
        names, places = np.unique(np.frombuffer(b"".join(loads), np.uint64), return_inverse=True)
        sizes = np.array([len(load) // 8 for load in loads])
        ends = np.append(0, np.cumsum(sizes))

        def near(i: int, others: np.ndarray) -> np.ndarray:
            own = np.zeros(len(names), bool)
            own[places[ends[i] : ends[i + 1]]] = True
            so_far = np.append(0, np.cumsum(own[places]))
            common = so_far[ends[others + 1]] - so_far[ends[others]]
            return 100 * common >= similarity * (sizes[i] + sizes[others] - common)

        return near

    return prepare


def forest(n: int, near: Near) -> list[tuple[int, int]]:
    """Links that connect the same of ``n`` items as all near pairs do. Each item is compared only with those not yet reached."""
    links, left = [], np.arange(n)
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            i = reached.pop()
            hit = near(i, left)
            links += [(i, int(j)) for j in left[hit]]
            reached += left[hit].tolist()
            left = left[~hit]
    return links


def _links_in_blocks(members: DataFrame, loads: DataFrame, prepare: Callable[[list[bytes]], Near]) -> DataFrame:
    """Links ``a``, ``b`` between the nodes of every ``place`` and ``block``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, nodes, held = None, [], []

        def links() -> pa.RecordBatch:
            pairs = [(nodes[i], nodes[j]) for i, j in forest(len(nodes), prepare(held))] if len(nodes) > 1 else []
            return pa.record_batch([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"])

        for batch in batches:
            for place, block, node, load in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != (place, block):
                    yield links()
                    at, nodes, held = (place, block), [], []
                nodes.append(node)
                held.append(load)
        yield links()

    rows = members.join(loads, "node").select("place", "block", "node", "load")
    return rows.repartition("place", "block").sortWithinPartitions("place", "block").mapInArrow(run, "a long, b long")


def links_within(members: DataFrame, loads: DataFrame, prepare: Callable[[list[bytes]], Near]) -> DataFrame:
    """Links ``a``, ``b`` that connect the same nodes as all near pairs of nodes with a common place do.

    ``members`` has ``place``, ``node`` and the ``size`` of its load in bytes,
    ``loads`` what ``prepare`` compares. A large place is dealt over blocks, and
    first only nodes of one block are compared. That joins nearly all copies of
    one text. Only nodes outside the largest group of their place then visit its
    other blocks, so every two nodes are compared or known to be connected.
    """
    places = members.groupBy("place").agg(F.count("*").alias("n"), F.ceil(F.sum("size") / BLOCK_BYTES).alias("blocks"))
    several = members.join(places.filter("n > 1"), "place")
    dealt = stored(several.select("place", "node", "blocks", F.expr("pmod(xxhash64(node), blocks)").alias("block")), "places")
    links = _links_in_blocks(dealt, loads, prepare)
    split = dealt.filter("blocks > 1")
    if split.isEmpty():
        return links
    links = stored(links, "links")
    group = components(links).select(F.col("a").alias("node"), F.col("b").alias("group"))
    grouped = split.join(group, "node", "left").withColumn("group", F.coalesce("group", "node"))
    sizes = grouped.groupBy("place", "group").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("place").agg(F.max_by("group", F.struct("n", "group")).alias("largest"))
    apart = grouped.join(largest, "place").filter("group != largest")
    guests = apart.select("place", "node", "blocks", F.col("block").alias("home"), F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"))
    hosts = split.join(apart.select("place").distinct(), "place", "left_semi")
    met = hosts.unionByName(guests.filter("block != home").drop("home"))
    return links.unionByName(_links_in_blocks(met, loads, prepare))


def _sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``key``, ``doc_id``, ``node`` (a hash of the shingle set), ``n_shingles`` and ``signature`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, shingle_words) for t in batch.column("text").to_pylist()]
            columns = [
                batch.column("key"), batch.column("doc_id"), pa.array([_node(s) for s in sets], pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()), pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary()),
            ]
            yield pa.record_batch(columns, names=["key", "doc_id", "node", "n_shingles", "signature"])

    return _keyed(docs).mapInArrow(run, "key long, doc_id long, node long, n_shingles long, signature binary")


def _node(shingles: np.ndarray) -> int | None:
    """A hash of a whole set, null for an empty one."""
    return int(shingle_hashes([shingles.tobytes()], 1).view(np.int64)[0]) if len(shingles) else None


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.xxhash64("doc_id", text).alias("key"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def _full_sets(docs: DataFrame, keys: DataFrame, shingle_words: int) -> DataFrame:
    """``node`` and the full set as ``load`` of the rows with these keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, shingle_words) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([pa.array([_node(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "load"])

    chosen = _keyed(docs).join(keys, "key", "left_semi").select("text")
    return chosen.mapInArrow(run, "node long, load binary").dropDuplicates(["node"])


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over links) and ``kept`` of every row.

    Two documents link if at least ``similarity`` per cent, 80 or more, of
    their distinct shingles are common. Fewer words than ``shingle_words`` form
    one shingle. Null texts and texts without words link with nothing. A row
    without an id never names a component that has one; it is kept if no row of
    its component has an id. Rows that repeat an id are kept or not together.
    """
    rows = stored(_sets(docs, shingle_words), "sets")
    least = F.min(F.struct(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), "key", "n_shingles", "signature"))
    nodes = stored(rows.filter("node IS NOT NULL").groupBy("node").agg(least.alias("first")).select("node", "first.*"), "nodes")

    band = [F.xxhash64(F.lit(k), F.substring("signature", 2 * ROWS * k + 1, 2 * ROWS)) for k in range(BANDS)]
    meeting = nodes.select(F.explode(F.array(*band)).alias("place"), "node", F.lit(2 * MINIMA).alias("size"))
    alike = components(links_within(meeting, nodes.select("node", F.col("signature").alias("load")), near_signatures(similarity)))

    # the least node of a group names it and is a member too
    groups = alike.select(F.col("b").alias("place"), F.col("a").alias("node")).unionByName(alike.select(F.col("b").alias("place"), F.col("b").alias("node")).distinct())
    groups = stored(groups.join(nodes, "node").select("place", "node", (8 * F.col("n_shingles")).alias("size"), "key"), "groups")
    sets = stored(_full_sets(docs, groups.select("key"), shingle_words), "full-sets")
    links = links_within(groups.drop("key"), sets, near_sets(similarity))

    named = nodes.select("node", F.struct("doc_id", "node").alias("name"))
    for end in ("a", "b"):
        links = links.join(named.select(F.col("node").alias(end), F.col("name").alias(f"name_{end}")), end)
    moved = components(links.select(F.col("name_a").alias("a"), F.col("name_b").alias("b"))).select(F.col("a.node").alias("node"), F.col("b.doc_id").alias("least"))
    component = nodes.select("node", "doc_id").join(moved, "node", "left").select("node", F.coalesce("least", "doc_id").alias("component"))

    # rows without words would all meet at the null node
    linked = rows.filter("node IS NOT NULL").join(component, "node", "left").select("doc_id", "n_shingles", F.expr(f"nullif(component, {_NO_ID})").alias("component_id"))
    alone = rows.filter("node IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_shingle_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate component of every document by its runs of five words."""
    return near_duplicates(documents(spark, sf_dir))
