"""Quality rules for documents: length, repetition and compression bands.

Repetitive text compresses far better than prose and random characters far
worse. How well prose compresses depends on its length, so every length has its
own limits. Whole texts are judged, and also chunks of a fixed size, which show
a repetitive or random stretch inside an otherwise ordinary text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from tidepool.llm.common import documents, map_texts

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
LEVEL = 3
CHUNK_BYTES = 4096
#: A text fails when chunks outside the limits hold more than this share of its bytes.
MAX_BAD_CHUNKS = 0.25
#: Longest text in bytes, lowest and highest ratio of compressed to original size.
#: The lowest ratios lie just under those of 2,400 documents labelled good, in four languages.
BANDS = [
    (256, 0.30, float("inf")),  # a single byte compresses to ten
    (362, 0.58, 0.95),
    (512, 0.54, 0.95),
    (724, 0.53, 0.85),
    (1024, 0.51, 0.85),
    (1448, 0.49, 0.80),
    (2048, 0.475, 0.80),
    (2896, 0.46, 0.75),
    (4096, 0.445, 0.75),
    (5793, 0.435, 0.75),
    (8192, 0.425, 0.75),
    (11585, 0.415, 0.72),
    (16384, 0.41, 0.72),
    (32768, 0.395, 0.72),
    (131072, 0.36, 0.72),
    (float("inf"), 0.30, 0.72),
]
_COLUMNS = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "base_failed": "boolean", "kept": "boolean", "ratio": "double", "bad_chunk_share": "double",
}


def repeat_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice, first occurrences included."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def in_band(ratio: float, size: int) -> bool:
    """Whether ``size`` bytes that compress to ``ratio`` lie within the limits for that length."""
    _, lowest, highest = BANDS[bisect_left(BANDS, (size,))]
    return lowest <= ratio <= highest


def compression(raw: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float]:
    """The ratio of the whole text, and the share of its bytes that lie in chunks outside the limits.

    The last chunk is as long as what is left. A text of one chunk is judged as a whole only.
    """
    if not raw:
        return 1.0, 0.0
    whole = len(compressor.compress(raw)) / len(raw)
    if len(raw) <= CHUNK_BYTES:
        return whole, 0.0
    chunks = [raw[k : k + CHUNK_BYTES] for k in range(0, len(raw), CHUNK_BYTES)]
    bad = sum(len(chunk) for chunk in chunks if not in_band(len(compressor.compress(chunk)) / len(chunk), len(chunk)))
    return whole, bad / len(raw)


def rule_values(text: str, compressor: zstandard.ZstdCompressor) -> tuple:
    """The values of ``_COLUMNS`` for one text."""
    raw = text.encode()
    words = raw.split()  # bytes split at exactly the six characters of WHITE_SPACE
    repeated = repeat_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    ratio, bad_share = compression(raw, compressor)
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        duplicate_lines(text),
        repeated,
        failed,
        not failed and in_band(ratio, len(raw)) and bad_share <= MAX_BAD_CHUNKS,
        ratio,
        bad_share,
    )


def quality_rules(docs: DataFrame) -> DataFrame:
    """Judge every whole text; ``kept`` is false for those that a rule rejects.

    A null or empty text has no words and is rejected as too short. Repeated
    rows are judged each; a null ``doc_id`` stays null.
    """

    def rows(ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        values = zip(*(rule_values(text, compressor) for text in texts), strict=True)
        kinds = {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}
        columns = [pa.array(v, kinds[kind]) for v, kind in zip(values, _COLUMNS.values(), strict=True)]
        return pa.record_batch([pa.array(ids, pa.int64()), *columns], names=["doc_id", *_COLUMNS])

    return map_texts(docs, rows, "doc_id long, " + ", ".join(f"{name} {kind}" for name, kind in _COLUMNS.items()))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose text the rules keep.

    Null and empty texts go, repeated rows stay or go together, and an empty
    table stays empty.
    """
    schema = docs.schema

    def run(batches):
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        kept_at = list(_COLUMNS).index("kept")
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            yield batch.filter(pa.array([rule_values(t or "", compressor)[kept_at] for t in texts], pa.bool_()))

    return docs.mapInArrow(run, schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict of the quality rules on every document."""
    return quality_rules(documents(spark, sf_dir))
