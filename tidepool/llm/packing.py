"""Packing of tokenized documents into fixed-length training sequences.

Documents are tokenized on the executors and leave only the place, length and
checksum of their pieces. The pieces, a few dozen bytes each, are dealt over
tasks and packed there by bounded-space best-fit: a fixed number of sequences
is open at a time, found through a bitset keyed by their free space, and the
fullest is closed when another must be opened.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from struct import pack as pack_bytes

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import documents, map_texts, tokenizer_path

VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2
#: Sequences that a packing task keeps open.
OPEN_BINS = 1 << 16
#: Words remembered by one worker; the memory is emptied when full.
REMEMBERED_WORDS = 800_000

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Words made of letters with a full stop or comma, perhaps across one line break: their parts are always encoded apart.
_PLAIN = re.compile(f"([{_LETTERS}]+)([.,]?)(?:(\\n)([{_LETTERS}]+)([.,]?))?")
_ENCODERS: dict[str, Callable[[str], bytes]] = {}


class OpenBins:
    """Best-fit over at most ``limit`` open bins of ``capacity``, found by their free space."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free = 0  # bit f is set while a bin with f free units is open
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = self.made = 0

    def _take(self, free: int) -> int:
        number = self.bins[free].pop()
        if not self.bins[free]:
            self.free &= ~(1 << free)
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The number of the bin that takes ``length`` units, and the offset in it."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            if self.open == self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
            free, number = self.capacity, self.made
            self.made += 1
        if left := free - length:
            self.bins[left].append(number)
            self.free |= 1 << left
            self.open += 1
        return number, self.capacity - free


def id_encoder(path: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids as little-endian unsigned 32-bit integers.

    A byte-level vocabulary never joins a space to the character before it, so
    a text is encoded word by word, and each distinct word only once.
    """
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer = Tokenizer.from_file(path)
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    separator = special[0]
    separator_id = tokenizer.token_to_id(separator)
    # the character that stands for each byte in the vocabulary, read off characters that use all bytes of UTF-8
    sample = "".join(map(chr, [*range(0x800), *range(0x800, 0xD800, 0x800), *range(0xE000, 0x110000, 0x1000)]))
    shown = "".join(text for text, _ in ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(sample))
    byte_characters = dict(zip(sample.encode(), shown, strict=True))
    merge = tokenizer.model.tokenize
    words: dict[str, bytes] = {}  # each with the space before it
    heads: dict[str, bytes] = {"": b""}  # what follows no space

    def encode(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def merged(letters: str) -> bytes:
        """The ids of letters, perhaps after a space: there is nothing to cut, so the merges alone decide."""
        ids = [token.id for token in merge(letters.encode().decode("latin-1").translate(byte_characters))]
        return pack_bytes(f"<{len(ids)}I", *ids)

    def head(text: str) -> bytes:
        if text not in heads:
            if len(heads) > REMEMBERED_WORDS:
                heads.clear()
                heads[""] = b""
            heads[text] = encode(text)
        return heads[text]

    def learn(new: set[str]) -> None:
        other = []
        for word in new:
            if word.isascii() and word.isalpha():
                words[word] = merged(" " + word)
            elif parts := _PLAIN.fullmatch(word):
                stem, stop, line, following, last = parts.groups("")
                if stem not in words:
                    words[stem] = merged(" " + stem)
                words[word] = words[stem] + head(stop) + head(line) + head(following) + head(last)
            else:
                other.append(word)
        for k in range(0, len(other), 512):
            group = other[k : k + 512]
            ids = np.array(tokenizer.encode(separator.join([" " + word for word in group]), add_special_tokens=False).ids, "<u4")
            ends = [*np.flatnonzero(ids == separator_id).tolist(), len(ids)]
            raw, start = ids.tobytes(), 0
            for word, end in zip(group, ends, strict=True):
                words[word] = raw[4 * start : 4 * end]
                start = end + 1

    def ids_of(text: str) -> bytes:
        first, *rest = text.split(" ")
        if "  " in text or not first or rest and not rest[-1] or any(s in text for s in special):
            return encode(text)  # white space that spans words, or special tokens
        try:
            return head(first) + b"".join(map(words.__getitem__, rest))
        except KeyError:
            new = {word for word in rest if word not in words}
            if len(words) + len(new) > REMEMBERED_WORDS:
                words.clear()
                new = set(rest)
            learn(new)
            return head(first) + b"".join(map(words.__getitem__, rest))

    return ids_of


def pieces(n_ids: int, size: int) -> list[tuple[int, int]]:
    """Start and length of each piece of a document: whole if it fits, else full pieces after a shorter first one."""
    if n_ids <= size:
        return [(0, n_ids)]
    short = n_ids % size
    return [(0, short)] * bool(short) + [(start, size) for start in range(short, n_ids, size)]


def token_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of every document with the CRC-32 of their ids; each document ends with ``end_id``."""
    end = np.array([end_id], "<u4").tobytes()

    def rows(ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
        if vocabulary not in _ENCODERS:
            _ENCODERS[vocabulary] = id_encoder(vocabulary)
        encode = _ENCODERS[vocabulary]
        out: list[tuple] = []
        for doc_id, text in zip(ids, texts, strict=True):
            raw = encode(text) + end
            for k, (start, length) in enumerate(pieces(len(raw) // 4, size)):
                out.append((doc_id, k, start, length, zlib.crc32(raw[4 * start : 4 * (start + length)])))
        columns = zip(*out, strict=True)
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_texts(docs, rows, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, open_bins: int = OPEN_BINS) -> DataFrame:
    """Give each row of ``length`` up to ``size`` a ``sequence_id`` and an ``offset`` in it.

    Rows are dealt over tasks by a hash; adaptive execution makes each task as
    large as its advisory size allows, as every task leaves some sequences
    unfilled at its end. Within a task rows come longest first, so long ones
    find room early and short ones fill what is left. The order is total but
    for equal rows, so a repeated task gives the same sequences.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(size, open_bins)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            numbers = pa.array([first + number for number, _ in placed], pa.int64())
            offsets = pa.array([offset for _, offset in placed], pa.int64())
            yield pa.record_batch([*batch.columns, numbers, offsets], names=[*batch.schema.names, "sequence_id", "offset"])

    dealt = pieces.repartition("doc_id", "piece").sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids_crc32")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInArrow(run, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Pack all of ``docs`` into sequences of at most 1,024 tokens.

    One row per piece. A null or empty text is its end token alone. Repeated
    rows are packed each; a null ``doc_id`` stays null. An empty table gives no
    rows. Only documents beyond 1,024 tokens are cut.
    """
    return pack(token_pieces(docs, vocabulary or tokenizer_path(VOCABULARY)))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in the training sequences."""
    return pack_documents(documents(spark, sf_dir))
