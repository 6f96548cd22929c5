"""Removal of every byte inside a 200-byte string that occurs more than once.

A sparse suffix array finds the repeats. In each window of 200 bytes the 32-byte
string with the lowest hash is its anchor, so equal windows have equal anchors,
and about one position in 85 starts one. Each batch of texts sorts its anchors'
suffixes into a run and front-codes it: every entry has the length of the prefix
it shares with the entry before it, and the rest. Runs are exchanged by a hash
of the anchor and merged by a loser tree that keeps the known common prefixes
and compares only behind them.

Neighbouring windows with one anchor form a segment. Segments that occur twice
as a whole are repeats. Others with an equal anchor, at the edges of repeated
passages, meet once more with their text and compare window by window. At the
edge of a passage that very many texts share, all their segments have one anchor;
such windows are counted by their hashes instead, spread over all tasks.

A batch tells the others of each anchor once, however many of its texts have it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import documents, join_frequent, stored

REPEAT = 200
ANCHOR = 32
#: Longest segment in windows; only very repetitive text has longer ones.
MAX_WINDOWS = 512
#: Segment text compared at a time in one task, if no single anchor has more.
COMPARED_BYTES = 1 << 24
#: Most segments of one anchor that are compared in one task.
COMPARED_SEGMENTS = 10_000
#: Text, in bytes, whose anchors one merge holds in memory.
MERGED_BYTES = 1 << 27
_PLACE_BITS = np.uint64((1 << 20) - 1)

#: An anchor of a batch with one of its segments; ``copied``: the batch has that segment twice; ``several``: others too.
_ENTRY = np.dtype([("key", "<i8"), ("anchor", "<i8"), ("content", "<i8"), ("start", "<i4"), ("windows", "<i4"), ("copied", "?"), ("several", "?")])
#: A segment that repeats as a whole, or is to be compared window by window, or both.
_SPAN = np.dtype([("key", "<i8"), ("anchor", "<i8"), ("start", "<i4"), ("windows", "<i4"), ("repeat", "?"), ("compare", "?")])
_SPAN_SCHEMA = "key long, anchor long, start int, windows int, repeat boolean, compare boolean"


def widen(narrow: np.ndarray, width: int, by: int) -> np.ndarray:
    """Hashes of ``width + by`` bytes from those of ``width`` bytes, for ``by`` up to ``width``."""
    mixed = narrow[:-by] * np.uint64(0xD6E8FEB86659FD93 + 2 * (width + by)) + narrow[by:]
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0x9E3779B97F4A7C15)


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes at each position of ``data``."""
    value, width = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9), 1
    value ^= value >> np.uint64(31)
    while width < size:
        by = min(width, size - width)
        value, width = widen(value, width, by), width + by
    return value


def segments(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, anchor position and anchor hash of each segment of ``data``."""
    hashes = string_hashes(data, ANCHOR)
    lowest, width = (hashes & ~_PLACE_BITS) | (np.arange(len(hashes), dtype=np.uint64) & _PLACE_BITS), 1
    across = REPEAT - ANCHOR + 1
    while width < across:
        by = min(width, across - width)
        lowest, width = np.minimum(lowest[:-by], lowest[by:]), width + by
    starts = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    anchors = starts + ((lowest[starts] - starts.astype(np.uint64)) & _PLACE_BITS).astype(np.int64)
    return starts, np.diff(np.append(starts, len(lowest))), anchors, hashes[anchors]


def front_coded(strings: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Shared prefix lengths and remaining bytes of sorted rows of characters."""
    differ = strings[1:] != strings[:-1]
    shared = np.append(0, np.where(differ.any(axis=1), differ.argmax(axis=1), strings.shape[1])).astype(np.uint8)
    return shared, strings[np.arange(strings.shape[1]) >= shared[:, None]].tobytes()


def merged(runs: list[tuple[bytes, bytes]]) -> Iterator[tuple[int, int, bool]]:
    """Merge front-coded runs of ANCHOR-byte strings: run, position in it, and whether the string equals the one before.

    A loser tree: each inner node keeps the run that lost there, and ``known``
    the length of the prefix that its string shares with the one that beat it.
    The longer that is, the smaller the string; only equal lengths need a
    comparison, which starts behind the shared prefix.
    """
    n = len(runs)
    at, tail = [0] * n, [0] * n
    strings, known = [b""] * n, [0] * n
    ended = b"\xff" * (ANCHOR + 1)

    def advance(run: int) -> None:
        shared, rest = runs[run]
        k = at[run]
        if k == len(shared):
            strings[run], known[run] = ended, -1
            return
        size = ANCHOR - shared[k]
        strings[run] = strings[run][: shared[k]] + rest[tail[run] : tail[run] + size]
        known[run] = shared[k]
        tail[run] += size
        at[run] = k + 1

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        x, y, k = strings[a], strings[b], known[a]
        if x == y:
            known[b] = ANCHOR if x is not ended else -1
            return a, b
        while x[k] == y[k]:
            k += 1
        if x[k] < y[k]:
            known[b] = k
            return a, b
        known[a] = k
        return b, a

    losers = [0] * n
    winners = [0] * n + list(range(n))
    for run in range(n):
        advance(run)
    for node in range(n - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while strings[best] is not ended:
        yield best, at[best] - 1, known[best] == ANCHOR
        advance(best)
        node = (best + n) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _columns(rows: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(np.ascontiguousarray(rows[name])) for name in rows.dtype.names], names=list(rows.dtype.names))


def _table(kind: np.dtype, **columns: np.ndarray) -> np.ndarray:
    rows = np.empty(len(next(iter(columns.values()))), kind)
    for name, values in columns.items():
        rows[name] = values
    return rows


def _text_segments(key: int, text: str) -> tuple[np.ndarray, np.ndarray]:
    """The segments of one text as entries, and their anchor strings."""
    raw = text.encode()
    data = np.frombuffer(raw, np.uint8)
    start, count, place, anchor = segments(data)
    parts = -(-count // MAX_WINDOWS)
    if parts.max() > 1:
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start, count, place, anchor = (np.repeat(x, parts) for x in (start, count, place, anchor))
        start, count = start + nth * MAX_WINDOWS, np.minimum(count - nth * MAX_WINDOWS, MAX_WINDOWS)
    ends = start + count + REPEAT - 1
    content = np.array([xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(start.tolist(), ends.tolist(), strict=True)], np.uint64)
    entries = _table(_ENTRY, key=np.full(len(start), key), anchor=anchor.view(np.int64), content=content.view(np.int64), start=start, windows=count)
    return entries, data[place[:, None] + np.arange(ANCHOR)]


def _batch_runs(entries: np.ndarray, strings: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes | None, bytes | None, bytes]]:
    """A sorted run for each bucket with one entry for each anchor, and first the spans that the batch knows by itself."""
    bucket = entries["anchor"].astype(np.uint64) % np.uint64(buckets)
    order = np.lexsort((entries["content"], *np.ascontiguousarray(strings).view(">u8").T[::-1], bucket))
    entries, strings, bucket = entries[order], strings[order], bucket[order]
    new = np.append(True, (strings[1:] != strings[:-1]).any(axis=1))
    new_content = new | np.append(True, entries["content"][1:] != entries["content"][:-1])
    first, each = np.flatnonzero(new), np.flatnonzero(new_content)
    entries["several"] = np.repeat(np.add.reduceat(new_content.astype(int), first) > 1, np.diff(np.append(first, len(entries))))
    copies = np.diff(np.append(each, len(entries)))
    entries["copied"] = np.repeat(copies > 1, copies)
    own = entries["copied"] | entries["several"]
    shown = entries["several"] & new_content
    known = entries[own]
    yield int(bucket[0]), None, None, _table(_SPAN, **{n: known[n] for n in ("key", "anchor", "start", "windows")}, repeat=known["copied"], compare=shown[own]).tobytes()
    edges = np.flatnonzero(np.append(True, bucket[first][1:] != bucket[first][:-1])).tolist()
    for a, b in zip(edges, [*edges[1:], len(first)], strict=True):
        shared, rest = front_coded(strings[first[a:b]])
        yield int(bucket[first[a]]), shared.tobytes(), rest, entries[first[a:b]].tobytes()


def _same_anchor(entries: np.ndarray) -> np.ndarray:
    """Spans from the entries, one of each batch, that share an anchor.

    Batches with several segments at the anchor have reported all of them. Of
    the others, segments seen twice are repeats, and if there are different
    ones, one copy of each is compared with the rest; all, if some were
    reported before, as those may be further copies.
    """
    _, content, copies = np.unique(entries["content"], return_inverse=True, return_counts=True)
    several = entries["several"].any()
    first = np.zeros(len(entries), bool)
    first[np.unique(content, return_index=True)[1]] = True
    compare = (first & (len(copies) > 1)) | several
    spans = _table(_SPAN, **{n: entries[n] for n in ("key", "anchor", "start", "windows")}, repeat=(copies[content] > 1) | entries["copied"], compare=compare)
    return spans[~entries["several"] & (spans["repeat"] | compare)]


def _merge_bucket(runs: list[tuple[bytes, bytes, np.ndarray]]) -> np.ndarray:
    """The spans of all anchors that at least two batches have."""
    found: list[tuple[int, int]] = []
    sizes: list[int] = []
    last = (0, 0)
    for run, place, same in merged([(shared, rest) for shared, rest, _ in runs]):
        if same:
            if not sizes or found[-1] != last:
                found.append(last)
                sizes.append(1)
            found.append((run, place))
            sizes[-1] += 1
        last = (run, place)
    if not found:
        return np.zeros(0, _SPAN)
    offsets = np.cumsum([0, *(len(entries) for _, _, entries in runs)])
    places = np.array(found)
    entries = np.concatenate([entries for _, _, entries in runs])[offsets[places[:, 0]] + places[:, 1]]
    return np.concatenate([_same_anchor(group) for group in np.split(entries, np.cumsum(sizes)[:-1])])


def repeated_windows(data: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows occur twice, as segment numbers and places in ``data``; segments have ``count`` windows from ``first`` on."""
    segment = np.repeat(np.arange(len(first)), count)
    place = np.arange(len(segment)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
    hashes = string_hashes(data, REPEAT)[place]
    order = np.argsort(hashes, kind="stable")
    equal = hashes[order][1:] == hashes[order][:-1]
    twice = np.zeros(len(place), bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    return segment[twice], place[twice]


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each segment to compare."""
    for batch in batches:
        rows = []
        for key, text, spans in zip(*(batch.column(n).to_pylist() for n in ("key", "text", "spans")), strict=True):
            raw = text.encode()
            rows += [(s["anchor"], key, s["start"], raw[s["start"] : s["start"] + s["windows"] + REPEAT - 1], s["common"]) for s in spans]
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.bool_()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["anchor", "key", "start", "bytes", "common"])


def _hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of each window of each segment."""
    for batch in batches:
        for key, start, raw in zip(*(batch.column(n).to_pylist() for n in ("key", "start", "bytes")), strict=True):
            hashes = string_hashes(np.frombuffer(raw, np.uint8), REPEAT).view(np.int64)
            places = np.arange(start, start + len(hashes), dtype=np.int32)
            yield pa.record_batch([pa.array(hashes), pa.array(np.full(len(hashes), key)), pa.array(places)], names=["hash", "key", "start"])


def _compare_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows in segments that arrive ordered by anchor."""

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        sizes = np.array([len(raw) for *_, raw in rows])
        first = np.cumsum(sizes) - sizes
        segment, place = repeated_windows(np.frombuffer(b"".join(raw for *_, raw in rows), np.uint8), first, sizes - REPEAT + 1)
        begins = np.flatnonzero(np.append(True, (np.diff(place) != 1) | (np.diff(segment) != 0))) if len(place) else np.zeros(0, int)
        windows = np.diff(np.append(begins, len(place)))
        owner = segment[begins]
        start = np.array([r[2] for r in rows])[owner] + place[begins] - first[owner]
        key = np.array([r[1] for r in rows])[owner]
        return pa.record_batch([pa.array(key, pa.int64()), pa.array(start, pa.int32()), pa.array(windows, pa.int32())], names=["key", "start", "windows"])

    held: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if size > COMPARED_BYTES and held[-1][0] != row[0]:
                yield compare(held)
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield compare(held)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*(batch.column(n).to_pylist() for n in ("doc_id", "text", "spans")), strict=True):
            raw, kept, last, runs = text.encode(), [], 0, 0
            for start, windows in sorted((s["start"], s["windows"]) for s in spans or ()):
                if start > last or not runs:
                    kept.append(raw[last:start])
                    runs += 1
                last = max(last, start + windows + REPEAT - 1)
            rest = b"".join([*kept, raw[last:]])
            rows.append((doc_id, len(raw), len(raw) - len(rest), runs, rest))
        kinds = [pa.int64()] * 4 + [pa.binary()]
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _segment_spans(keyed: DataFrame, buckets: int) -> DataFrame:
    """Segments that repeat as a whole and those to compare, by the exchange and merge of sorted runs."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("key").to_pylist(), batch.column("text").to_pylist(), strict=True)
            own = [_text_segments(key, text) for key, text in pairs if len(text) >= REPEAT or len(text.encode()) >= REPEAT]
            if own:
                rows = _batch_runs(np.concatenate([e for e, _ in own]), np.concatenate([s for _, s in own]), buckets)
                kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["bucket", "shared", "rest", "entries"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, runs = None, []
        for batch in batches:
            for number, shared, rest, entries in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if shared is None:
                    yield _columns(np.frombuffer(entries, _SPAN))
                    continue
                if number != bucket and runs:
                    yield _columns(_merge_bucket(runs))
                    runs = []
                bucket = number
                runs.append((shared, rest, np.frombuffer(entries, _ENTRY)))
        if runs:
            yield _columns(_merge_bucket(runs))

    runs = keyed.select("key", "text").mapInArrow(sort, "bucket int, shared binary, rest binary, entries binary")
    return runs.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(merge, _SPAN_SCHEMA)


def remove_repeated_strings(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """Remove from each text all bytes that lie in a REPEAT-byte string occurring anywhere else too.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and the ``kept`` bytes. All copies go; strings are judged on the input
    and never cross documents. A null text counts as empty. Repeated rows are
    copies of each other. ``buckets`` is the number of merges, by default one for
    each MERGED_BYTES of text and at least that of shuffle partitions.
    """
    text = F.coalesce("text", F.lit(""))
    if not buckets:
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // MERGED_BYTES)
    keyed = docs.select(F.xxhash64("doc_id", text).alias("key"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    spans = stored(_segment_spans(keyed, buckets), "segments")
    compare = spans.filter("compare").select("anchor", "key", "start", "windows")
    anchors = stored(compare.groupBy("anchor").agg(F.count("*").alias("n_rows")), "anchors")
    marked = join_frequent(compare, anchors.withColumn("common", F.col("n_rows") > COMPARED_SEGMENTS), "anchor")
    wanted = marked.groupBy("key").agg(F.collect_list(F.struct("anchor", "start", "windows", "common")).alias("spans"))
    cut = keyed.join(wanted, "key").select("key", "doc_id", "text", "spans").mapInArrow(_cut_segments, "anchor long, key long, start int, bytes binary, common boolean")
    few = cut.filter("NOT common").select("anchor", "key", "start", "bytes").repartition("anchor").sortWithinPartitions("anchor")
    compared = few.mapInArrow(_compare_segments, "key long, start int, windows int")
    repeats = spans.filter("repeat").select("key", "start", "windows").unionByName(compared)
    if not anchors.filter(F.col("n_rows") > COMPARED_SEGMENTS).isEmpty():
        windows = stored(cut.filter("common").select("key", "start", "bytes").mapInArrow(_hash_windows, "hash long, key long, start int"), "windows")
        twice = windows.groupBy("hash").agg(F.count("*").alias("n_rows")).filter("n_rows > 1")
        repeats = repeats.unionByName(join_frequent(windows, twice, "hash").select("key", "start", F.lit(1).alias("windows")))
    removed = repeats.groupBy("key").agg(F.collect_set(F.struct("start", "windows")).alias("spans"))
    joined = keyed.join(removed, "key", "left").select("key", "doc_id", "text", "spans")
    return joined.mapInArrow(_without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated 200-byte strings leaves of every document, with a digest of the remaining bytes."""
    return remove_repeated_strings(documents(spark, sf_dir)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
