"""Token counts of whole texts, without keeping the tokens.

Texts arrive in Arrow batches. Each is cut into units, a run of spaces and the
word after it, at which the vocabulary can never join two tokens, so a long
text needs no long encoding call. Units not met before go to the tokenizer in
batches of about equal bytes; only their lengths are kept, and a text's count
is the sum over its units.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidepool.llm.common import documents, map_texts, tokenizer_path

MODEL = "piece_bpe_32k.model"
#: Characters handed to the tokenizer in one call.
BATCH_CHARS = 1 << 18
#: Units remembered by one worker; the memory is emptied when full.
REMEMBERED_UNITS = 1_000_000

_UNIT = re.compile(" *[^ ]+| +")
_COUNTERS: dict[str, Callable[[list[str]], list[int]]] = {}


def balanced(texts: list[str], limit: int) -> list[list[str]]:
    """``texts`` in order, in groups of about ``limit`` characters."""
    groups: list[list[str]] = []
    room = 0
    for text in texts:
        if room <= 0:
            groups.append([])
            room = limit
        groups[-1].append(text)
        room -= len(text) + 1
    return groups


def piece_counter(model_path: str) -> Callable[[list[str]], list[int]]:
    """A function from texts to their numbers of sentence pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    # a piece with a space after another character could span two units
    splittable = not any("▁" in piece.lstrip("▁") for piece in pieces)
    known: dict[str, int] = {}

    def learn(units: set[str]) -> None:
        new = units.difference(known)
        if len(known) + len(new) > REMEMBERED_UNITS:
            known.clear()
            new = units
        for group in balanced(list(new), BATCH_CHARS):
            # the model puts a space before each text, which stands for the unit's first one
            known.update(zip(group, map(len, model.encode([u[1:] for u in group], num_threads=1)), strict=True))
        known[" "] = 1

    def units_of(text: str) -> list[str]:
        if "  " in text or text[0] == " " or text[-1] == " ":
            return _UNIT.findall(" " + text)
        return [" " + word for word in text.split(" ")]

    def count(texts: list[str]) -> list[int]:
        counts = []
        for text in texts:
            if not text:
                counts.append(0)
            elif not splittable or "▁" in text:
                counts.append(len(model.encode(text)))
            else:
                units = units_of(text)
                try:
                    counts.append(sum(map(known.__getitem__, units)))
                except KeyError:
                    learn(set(units))
                    counts.append(sum(map(known.__getitem__, units)))
        return counts

    return count


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether the tokens exceed ``limit``.

    A null text counts as empty: no bytes, no tokens. Repeated rows each get
    their own row, and a null ``doc_id`` stays null. Other columns are not read.
    """

    def rows(ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
        if model_path not in _COUNTERS:
            _COUNTERS[model_path] = piece_counter(model_path)
        tokens = _COUNTERS[model_path](texts)
        return pa.record_batch(
            [
                pa.array(ids, pa.int64()),
                pa.array([len(t.encode()) for t in texts], pa.int64()),
                pa.array(tokens, pa.int64()),
                pa.array([n > limit for n in tokens], pa.bool_()),
            ],
            names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
        )

    return map_texts(docs, rows, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every document, and which exceed a context of 4096."""
    return token_counts(documents(spark, sf_dir), tokenizer_path(MODEL))
