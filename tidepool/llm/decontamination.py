"""Benchmark items that appear in documents.

Every item is compared with the windows of a document that have as many words
as the item, or with the whole document if that is shorter. Item and window get 64-bit SimHash fingerprints of their five-word
shingles. An index over the fingerprints' four 16-bit blocks finds every item
within RADIUS bits: of so many differing bits one block has a quarter at most,
and each item is listed under all block values that near. The weighted Jaccard
similarity of the shingles, repeats counted, then decides.

Only windows that can reach the similarity are fingerprinted: at least that
share of their shingles must occur in some item.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import documents, id_and_text

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Differing bits allowed; shingle sets at the least similarity differ in about 10, with a standard deviation of 3.
RADIUS = 19
#: Items compared in one pass over the documents.
ITEMS_PER_PASS = 4096

#: ASCII letters and digits and all bytes of other characters stay; anything else is a space.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_FACTORS = np.random.default_rng(5).integers(1 << 62, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def words_of(text: str) -> list[bytes]:
    """Lower-case words without punctuation."""
    return text.lower().encode().translate(_WORD_BYTES).split()


def combined(words: np.ndarray) -> np.ndarray:
    """One hash for each run of SHINGLE_WORDS word hashes."""
    n = len(words) - SHINGLE_WORDS + 1
    mixed = np.zeros(max(n, 0), np.uint64)
    for k, factor in enumerate(_FACTORS if n > 0 else ()):
        mixed += words[k : k + n] * factor
        mixed ^= mixed >> np.uint64(29)
    return mixed * np.uint64(0x9E3779B97F4A7C15)


def window_fingerprints(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` shingles from each of the sorted ``starts`` on."""
    low = int(starts[0])
    part = np.ascontiguousarray(shingles[low : int(starts[-1]) + size]).view(np.uint8).reshape(-1, 8)
    ones = np.zeros((len(part) + 1, 64), np.int32)
    np.cumsum(np.unpackbits(part, axis=1), axis=0, out=ones[1:])
    bits = 2 * (ones[starts - low + size] - ones[starts - low]) > size
    return np.packbits(bits, axis=1).view(np.uint64).ravel()


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two multisets."""
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


class Items:
    """Benchmark items, indexed by size and fingerprint block; those of fewer than SHINGLE_WORDS words by their words."""

    def __init__(self, items: list[tuple[int, str]]):
        every = [(item_id, words) for item_id, text in items if (words := words_of(text))]
        self.short: dict[tuple[bytes, ...], list[int]] = {}
        for item_id, words in every:
            if len(words) < SHINGLE_WORDS:
                self.short.setdefault(tuple(words), []).append(item_id)
        split = [(item_id, words) for item_id, words in every if len(words) >= SHINGLE_WORDS]
        self.ids = [item_id for item_id, _ in split]
        self.word_hashes = {w: xxhash.xxh64_intdigest(w) | 1 for _, words in split for w in words}
        shingles = [combined(np.array([self.word_hashes[w] for w in words], np.uint64)) for _, words in split]
        self.counts = [Counter(s.tolist()) for s in shingles]
        self.known = np.unique(np.concatenate(shingles)) if shingles else np.zeros(0, np.uint64)
        self.prints = np.array([window_fingerprints(s, np.zeros(1, np.int64), len(s))[0] for s in shingles], np.uint64)
        flips = [sum(1 << b for b in bits) for n in range(RADIUS // 4 + 1) for bits in combinations(range(16), n)]
        self.flips = np.array(flips, np.uint16)
        self.sizes: dict[int, np.ndarray] = {}
        for size in {len(s) for s in shingles}:
            self.sizes[size] = np.array([k for k, s in enumerate(shingles) if len(s) == size])
        self.index = {size: [self._block(members, b) for b in range(4)] for size, members in self.sizes.items()}

    def _block(self, members: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
        """All values near the members' ``block``, sorted, and the member of each."""
        values = (self.prints[members].view(np.uint16).reshape(-1, 4)[:, block, None] ^ self.flips).ravel()
        order = np.argsort(values, kind="stable")
        return values[order], np.repeat(members, len(self.flips))[order]

    def near(self, size: int, prints: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a position in ``prints`` and an item of ``size`` within RADIUS bits."""
        found = set()
        blocks = prints.view(np.uint16).reshape(-1, 4)
        for b, (values, members) in enumerate(self.index[size]):
            first, last = (np.searchsorted(values, blocks[:, b], side) for side in ("left", "right"))
            at = np.repeat(np.arange(len(prints)), last - first)
            item = members[np.arange(len(at)) - np.repeat(np.cumsum(last - first) - last, last - first)]
            close = np.bitwise_count(prints[at] ^ self.prints[item]) <= RADIUS
            found.update(zip(at[close].tolist(), item[close].tolist(), strict=True))
        return found

    def matches(self, text: str) -> list[tuple[int, int, int, float]]:
        """Item id, first word, number of words and similarity of the best window for each item in ``text``."""
        words = words_of(text)
        if len(words) < SHINGLE_WORDS:
            return [(item_id, 0, len(words), 1.0) for item_id in self.short.get(tuple(words), [])]
        known = self.word_hashes.get
        hashes = np.array([known(w, 0) for w in words], np.uint64)
        shingles = combined(hashes)
        if not len(shingles) or not len(self.known):
            return []
        place = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        shared = np.concatenate([[0], np.cumsum(self.known[place] == shingles)])
        if not shared[-1]:
            return []
        best: dict[int, tuple[float, int, int]] = {}
        whole = False
        for size in self.sizes:
            width = min(size, len(shingles))  # a document shorter than the item is one window
            starts = np.flatnonzero(shared[width:] - shared[:-width] >= SIMILARITY * size)
            if not len(starts):
                continue
            if not whole:  # the fingerprints need the words that no item has, too
                shingles, whole = combined(np.array([known(w) or xxhash.xxh64_intdigest(w) | 1 for w in words], np.uint64)), True
            for group in np.split(starts, np.flatnonzero(np.diff(starts) > width) + 1):
                for at, item in self.near(size, window_fingerprints(shingles, group, width)):
                    start = int(group[at])
                    alike = similarity(Counter(shingles[start : start + width].tolist()), self.counts[item])
                    if alike >= SIMILARITY:
                        best[item] = max(best.get(item, (0.0, 0, 0)), (alike, -start, width + SHINGLE_WORDS - 1))
        return [(self.ids[item], -start, n, alike) for item, (alike, start, n) in sorted(best.items())]


@lru_cache(maxsize=2)
def indexed(group: tuple[tuple[int, str], ...]) -> Items:
    """The index of ``group``, built once in each worker."""
    return Items(list(group))


def _passes(benchmark: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    """The items, ITEMS_PER_PASS at a time."""
    texts = benchmark.select(F.col("item_id").cast("long"), "text").filter("text is not null").distinct()
    group: list[tuple[int, str]] = []
    for row in texts.toLocalIterator():
        group.append(tuple(row))
        if len(group) == ITEMS_PER_PASS:
            yield tuple(group)
            group = []
    if group:
        yield tuple(group)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document and benchmark item that appears in it: the best window's place and similarity.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Case and punctuation do not count. Null and empty texts match
    nothing. Items of fewer than five words, which ordinary phrases would equal,
    match only documents that hold nothing else. Repeated documents are reported
    each.
    """
    schema = "doc_id long, item_id long, first_word long, n_words long, similarity double"
    kinds = [pa.int64()] * 4 + [pa.float64()]

    def search(group: tuple[tuple[int, str], ...]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = indexed(group)
            for batch in batches:
                pairs = zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
                found = [(doc_id, *match) for doc_id, text in pairs for match in items.matches(text)]
                columns = zip(*found, strict=True) if found else [[]] * len(kinds)
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "item_id", "first_word", "n_words", "similarity"])

        return id_and_text(docs).mapInArrow(run, schema)

    result = docs.sparkSession.createDataFrame([], schema)
    for k, group in enumerate(_passes(benchmark)):
        result = result.unionByName(search(group)) if k else search(group)
    return result


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, in which no benchmark item appears.

    Null and empty texts stay, repeated rows stay or go together, and an empty
    table or benchmark takes nothing away.
    """

    def clean(docs: DataFrame, group: tuple[tuple[int, str], ...]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = indexed(group)
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
                yield batch.filter(pa.array([not items.matches(text or "") for text in texts], pa.bool_()))

        return docs.mapInArrow(run, docs.schema)

    for group in _passes(benchmark):
        docs = clean(docs, group)
    return docs


def documents_with_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which benchmark items appear in which documents."""
    return benchmark_matches(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
