"""BM25 keyword retrieval.

The index holds document frequencies, from one aggregation over all chunks,
and postings in blocks of a few hundred chunks each. A search brings blocks of
questions to the posting blocks and adds up scores inside the pair, so a word
that stands in every chunk costs an array addition and no row: a task gives at
most ``k`` rows per question. A block's largest counts bound its scores,
so questions that already have ``k`` better chunks pass it by. In the other blocks,
those whose common words alone would not lift a chunk among the best look only at
chunks with one of their rarer words. The rest add up what each word gains every
chunk, rounded up to small numbers, and score exactly what may rank among the best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import ws_tokens
from tidepool.operators.blocks import block_pairs, frames_of, spread_ranges
from tidepool.operators.ranking import best_in_block, best_of_pairs, keep_best, lower_bound, raise_best

# Chunks in one stored posting block, and at most in one that meets questions.
CHUNKS_PER_BLOCK = 2048
CHUNKS_PER_SEARCH = 4096
# Questions in one question block.
QUERIES_PER_BLOCK = 16384
# Scores of questions and chunks held at once, few enough to stay in a processor's cache.
CELLS = 1 << 17
# Steps of one in scores that are rounded up to two bytes.
STEPS = 256
# More than the error of a sum of scores.
MARGIN = 1e-5
# A word is common in a block if at least one in so many chunks holds it.
COMMON = 32
# A question looks only at chunks with its rarer words if these are at most one in so many.
FEW = 32
# Chunks near the best, for each one wanted, beyond which all scores of a question are computed exactly.
NEAR = 16

# A posting block: its chunks by id, its terms, and for term t the entries
# starts[t] to starts[t + 1] of places (positions in chunk_ids) and counts, and
# the largest count in tops. All its chunks are of one bucket.
POSTINGS = (
    "chunk_ids array<string>, lengths array<int>, terms array<string>, starts array<int>, places array<int>, counts array<int>, "
    "tops array<int>, bucket int"
)


@dataclass
class Bm25Index:
    """The keyword index: term statistics, posting blocks and corpus constants."""

    terms: DataFrame  # term, df, idf
    stats: DataFrame  # n_chunks, avg_len (one row)
    postings: DataFrame  # see POSTINGS


def _postings(terms: np.ndarray, cells: np.ndarray, counts: np.ndarray, n: int) -> dict[str, np.ndarray]:
    """The columns of a block of ``n`` chunks from its ``counts``, each at ``term * n + place`` in ascending order."""
    starts = np.searchsorted(cells, np.arange(len(terms) + 1) * n).astype(np.int32)
    return {
        "terms": terms,
        "starts": starts,
        "tops": np.maximum.reduceat(counts, starts[:-1]).astype(np.int32) if len(terms) else np.zeros(0, np.int32),
        "places": (cells % n).astype(np.int32),
        "counts": counts.astype(np.int32),
    }


def _pack_postings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for bucket, lo, rows in ((b, lo, g) for b, g in pdf.groupby("bucket") for lo in range(0, len(g), CHUNKS_PER_BLOCK)):
            part = rows.iloc[lo:lo + CHUNKS_PER_BLOCK].sort_values("chunk_id")
            n = len(part)
            lengths = part["tokens"].map(len).to_numpy()
            codes, terms = pd.factorize(np.concatenate(part["tokens"].tolist()).astype(object))
            cells, counts = np.unique(codes * n + np.repeat(np.arange(n), lengths), return_counts=True)
            columns = {"chunk_ids": part["chunk_id"].to_numpy(), "lengths": lengths.astype(np.int32), **_postings(terms, cells, counts, n)}
            yield pd.DataFrame({name: [values] for name, values in columns.items()} | {"bucket": [bucket]})


# A posting block as it meets questions: of any buckets, with its numbers as
# bytes, because it is passed on once for every block of questions.
SEARCHED = "chunk_ids array<string>, terms array<string>, lengths binary, starts binary, places binary, counts binary, tops binary"


def _joined(blocks: list) -> pd.DataFrame:
    """One block with the chunks of all ``blocks``, again in order of their ids."""
    ids = np.concatenate([b.chunk_ids for b in blocks])
    order = np.argsort(ids, kind="stable")
    place_of = np.empty(len(ids), dtype=np.int64)
    place_of[order] = np.arange(len(ids))
    codes, terms = pd.factorize(np.concatenate([b.terms for b in blocks]).astype(object))
    code = np.repeat(codes, np.concatenate([np.diff(b.starts) for b in blocks]))
    first = np.cumsum([0] + [len(b.chunk_ids) for b in blocks])
    cells = code * len(ids) + place_of[np.concatenate([b.places + lo for b, lo in zip(blocks, first)])]
    by_cell = np.argsort(cells)
    numbers = _postings(terms, cells[by_cell], np.concatenate([b.counts for b in blocks])[by_cell], len(ids))
    numbers["lengths"] = np.concatenate([b.lengths for b in blocks])[order].astype(np.int32)
    return pd.DataFrame({"chunk_ids": [ids[order]], "terms": [numbers.pop("terms")]} | {name: [v.tobytes()] for name, v in numbers.items()})


def _join_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stored blocks joined to fewer ones, as far as ``CHUNKS_PER_SEARCH`` allows."""
    held, n_held = [], 0
    for block in (block for pdf in batches for block in pdf.itertuples(index=False)):
        if held and n_held + len(block.chunk_ids) > CHUNKS_PER_SEARCH:
            yield _joined(held)
            held, n_held = [], 0
        held.append(block)
        n_held += len(block.chunk_ids)
    if held:
        yield _joined(held)


def _tokens(chunks: DataFrame, id_col: str, text_col: str, bucket: Column) -> DataFrame:
    return chunks.select(
        F.col(id_col).cast("string").alias("chunk_id"),
        F.coalesce(ws_tokens(F.col(text_col)), F.array().cast("array<string>")).alias("tokens"),
        bucket.cast("int").alias("bucket"),
    )


def posting_blocks(chunks: DataFrame, bucket: str, id_col: str = "chunk_id", text_col: str = "text") -> DataFrame:
    """The posting blocks of ``chunks``, each of one ``bucket``, so that buckets can be replaced one by one."""
    return _tokens(chunks, id_col, text_col, F.col(bucket)).mapInPandas(_pack_postings, POSTINGS)


def index_of_blocks(postings: DataFrame) -> Bm25Index:
    """The index over stored posting blocks. Every block brings its own counts, so no text is read again."""
    n_with = F.transform("terms", lambda t, i: F.struct(
        t.alias("term"), (F.element_at("starts", i + 2) - F.element_at("starts", i + 1)).cast("bigint").alias("df"), F.lit(0).cast("bigint").alias("len")))
    totals = F.struct(F.lit(None).cast("string").alias("term"), F.size("chunk_ids").cast("bigint").alias("df"),
                      F.aggregate("lengths", F.lit(0).cast("bigint"), lambda s, n: s + n).alias("len"))
    counts = postings.select(F.explode(F.concat(n_with, F.array(totals))).alias("c")).groupBy("c.term").agg(
        F.sum("c.df").alias("df"), F.sum("c.len").alias("total_len"), F.bool_or(F.col("c.term").isNull()).alias("totals")
    )
    return Bm25Index(*_weights(counts), postings)


def bm25_index(chunks: DataFrame, id_col: str = "chunk_id", text_col: str = "text") -> Bm25Index:
    """Postings and idf over white-space tokens, case and punctuation kept.

    ``idf = ln((N - df + 0.5) / (df + 0.5))``; a negative idf becomes a
    quarter of the mean idf over all terms.
    """
    tokens = _tokens(chunks, id_col, text_col, F.lit(0))
    # each chunk also counts once under the null term, whose row thus holds the corpus totals
    listed = F.concat(F.array_distinct("tokens"), F.array(F.lit(None).cast("string")))
    per_term = tokens.select(F.size("tokens").alias("len"), F.explode(listed).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("len").alias("total_len"), F.bool_or(F.col("term").isNull()).alias("totals")
    )
    return Bm25Index(*_weights(per_term), tokens.mapInPandas(_pack_postings, POSTINGS))


def _weights(per_term: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Term weights and corpus constants from ``df`` per term; the row of totals has the chunks and their length."""
    stats = per_term.agg(
        F.coalesce(F.max(F.when(F.col("totals"), F.col("df"))), F.lit(0)).alias("n_chunks"),
        F.max(F.when(F.col("totals"), F.col("total_len") / F.col("df"))).alias("avg_len"),
    )
    n = stats.select("n_chunks").scalar()
    raw = per_term.filter(~F.col("totals")).withColumn("raw_idf", F.log((n - F.col("df") + 0.5) / (F.col("df") + 0.5)))
    mean_raw = raw.select(F.avg("raw_idf")).scalar()
    terms = raw.select(
        "term", "df", F.when(F.col("raw_idf") < 0, F.lit(0.25) * mean_raw).otherwise(F.col("raw_idf")).alias("idf")
    )
    return terms, stats


# A block of questions: its distinct pairs of a term and a weight, called words, and for
# every word of every question the question's place in query_ids and the word's number.
QUESTIONS = "query_ids binary, owners binary, asked binary, query_terms array<string>, weights binary"


def _pack_queries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in frames_of(batches, QUERIES_PER_BLOCK):
        terms, names = pd.factorize(np.concatenate(part["query_terms"].tolist()).astype(object))
        sizes, weights = pd.factorize(np.concatenate(part["weights"].tolist()))
        words, asked = np.unique(terms * len(weights) + sizes, return_inverse=True)
        yield pd.DataFrame({
            "query_ids": [part["query_id"].to_numpy(dtype=np.int64).tobytes()],
            "owners": [np.repeat(np.arange(len(part), dtype=np.int32), part["query_terms"].map(len)).tobytes()],
            "asked": [asked.astype(np.int32).tobytes()],
            "query_terms": [names[words // len(weights)]],
            "weights": [weights[words % len(weights)].astype(np.float64).tobytes()],
        })


def hopeful(owners: np.ndarray, most: np.ndarray, best: np.ndarray) -> np.ndarray:
    """Whether each question may find a chunk in a block that ranks among its best so far.

    ``most`` bounds what each of the block's terms in a question, whose number
    is in ``owners``, can add to a score; ``best`` has the ``k`` best scores of
    every question so far. Equal scores may still win by their id.
    """
    bound = np.bincount(owners, np.maximum(most, 0), minlength=len(best))
    return np.isin(np.arange(len(best)), owners) & (bound + 1e-6 >= best.min(axis=1))


def deciding(owners: np.ndarray, most: np.ndarray, n_chunks: np.ndarray, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The terms of which a chunk must hold one to reach its question's ``floor``, and what the others add at most.

    ``most`` bounds what a term adds to a score and ``n_chunks`` says how many
    chunks hold it. Terms that add little for many chunks are left out first.
    """
    most = np.maximum(most, 0)
    order = np.lexsort((most / n_chunks, owners))
    owner = owners[order]
    total = np.concatenate([[0.0], np.cumsum(most[order])])
    reached = total[1:] - total[np.searchsorted(owner, owner)]
    needed = reached + MARGIN >= floor[owner]
    others = np.zeros(len(floor))
    np.maximum.at(others, owner[~needed], reached[~needed])
    return order[needed], others


class _Block:
    """A posting block beside a block of questions, with those of their words that it holds.

    Word ``w`` is the block's term ``term_of[w]`` and adds at most ``most[w]`` to a
    score. Question ``q`` has the words ``asked[begin[q]:end[q]]``.
    """

    def __init__(self, pair, k: int, k1: float, b: float):
        self.k, self.n_chunks = k, len(pair.chunk_ids)
        self.places, starts, counts, tops, lengths, owners, asked = (
            np.frombuffer(v, np.int32) for v in (pair.places, pair.starts, pair.counts, pair.tops, pair.lengths, pair.owners, pair.asked))
        self.starts, self.weights = starts.astype(np.int64), np.frombuffer(pair.weights)
        place_of = {term: i for i, term in enumerate(pair.terms)}
        self.term_of = np.array([place_of.get(term, -1) for term in pair.query_terms], dtype=np.int64)
        held = self.term_of[asked] >= 0
        self.owners, self.asked = owners[held], asked[held]
        norm = k1 * (1 - b + b * lengths / pair.avg_len)
        if len(self.asked):
            self.entry_gains = counts * (k1 + 1) / (counts + norm[self.places])
            tops = tops[self.term_of]
            self.most = self.weights * tops * (k1 + 1) / (tops + norm.min())
            self.n_with = np.diff(self.starts)[self.term_of]
            self.begin, self.end = (np.searchsorted(self.owners, np.arange(len(pair.query_ids) // 8), side=side) for side in ("left", "right"))

    def _gains(self, words: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """What each word adds to the score of the chunk at its entry."""
        return self.weights[words] * self.entry_gains[entries]

    def _rounded_gains(self, words: np.ndarray, entries: np.ndarray) -> np.ndarray:
        return np.ceil(np.clip(self._gains(words, entries) * STEPS, 0, np.iinfo(np.uint16).max)).astype(np.uint16)

    def _entries(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entries of all ``words``, each with its place in ``words``."""
        return spread_ranges(self.starts[self.term_of[words]], self.n_with[words])

    def _words(self, questions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words of ``questions``, each with its question's place there."""
        owner, at = spread_ranges(self.begin[questions], self.end[questions] - self.begin[questions])
        return owner, self.asked[at]

    def best(self, questions: np.ndarray, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hits among which are the ``k`` best chunks of each question, as far as they reach its ``floor``."""
        owner, words = self._words(questions)
        terms, others = deciding(owner, self.most[words], self.n_with[words], floor)
        few = np.bincount(owner[terms], self.n_with[words[terms]], len(questions)) * FEW <= self.n_chunks
        terms = terms[few[owner[terms]]]
        hits = [self._with_rare_words(questions, owner[terms], words[terms], floor - others)]
        rest = np.flatnonzero(~few)
        rest = rest[np.argsort(np.bincount(owner, self.common[0][words] >= 0, len(questions))[rest], kind="stable")]
        step = max(1, CELLS // self.n_chunks)
        hits += [self._near_best(questions[part], floor[part]) for part in (rest[lo:lo + step] for lo in range(0, len(rest), step))]
        return tuple(map(np.concatenate, zip(*hits)))

    def _with_rare_words(self, questions: np.ndarray, owner: np.ndarray, words: np.ndarray, needed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The chunks to which these ``words`` add what their question needs, with their whole scores."""
        word, entry = self._entries(words)
        cells, cell = np.unique(owner[word] * self.n_chunks + self.places[entry], return_inverse=True)
        rows, places = np.divmod(cells, self.n_chunks)
        kept = np.bincount(cell, self._gains(words[word], entry), len(cells)) + MARGIN >= needed[rows]
        return self._whole_scores(questions[rows[kept]], places[kept])

    def _near_best(self, questions: np.ndarray, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same as ``best``, from rounded scores of all chunks, which are never below the true ones."""
        owner, words = self._words(questions)
        row_of, table = self.common
        common = row_of[words] >= 0
        # the first common word of every question, then the second of those that have one, and so on
        n = np.bincount(owner[common], minlength=len(questions))
        rows, first = row_of[words[common]], np.cumsum(n) - n
        scores = np.zeros((len(questions), self.n_chunks), dtype=np.uint16)
        for i in range(n.max()):
            more = np.searchsorted(n, i, side="right")  # questions come by their number of common words
            scores[more:] += table[rows[first[more:] + i]]
        rare, owner_of_rare = words[~common], owner[~common]
        word, entry = self._entries(rare)
        np.add.at(scores.ravel(), owner_of_rare[word] * self.n_chunks + self.places[entry], self._rounded_gains(rare[word], entry))
        n_words = np.bincount(owner, minlength=len(questions))
        lowest = np.full(len(questions), np.inf)
        np.minimum.at(lowest, owner, self.weights[words])
        if not np.isfinite(floor).all():
            sure = lower_bound(scores, self.k) - n_words
            floor = np.maximum(floor, np.where((sure > 0) & (lowest >= 0), sure / STEPS - MARGIN, -np.inf))
        least = np.clip((floor - MARGIN) * STEPS, 1, np.iinfo(np.uint16).max).astype(np.uint16)
        rows, places = np.divmod(np.flatnonzero(scores >= least[:, None]), self.n_chunks)
        # sums too large for two bytes, chunks that share only words without a positive weight, or very many near the best
        too_large = np.bincount(owner, np.maximum(self.most[words], 0), len(questions)) * STEPS + n_words > np.iinfo(np.uint16).max
        plain = too_large | (lowest <= 0) & (floor <= MARGIN) | (np.bincount(rows, minlength=len(questions)) > NEAR * self.k)
        near = ~plain[rows]
        hits = self._whole_scores(questions[rows[near]], places[near])
        return tuple(map(np.concatenate, zip(hits, self._all_scores(questions[plain])))) if plain.any() else hits

    def _all_scores(self, questions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best chunks of each question, from the exact scores of all."""
        owner, words = self._words(questions)
        word, entry = self._entries(words)
        cells = owner[word] * self.n_chunks + self.places[entry]
        scores = np.bincount(cells, self._gains(words[word], entry), len(questions) * self.n_chunks)
        shared = np.bincount(cells, minlength=len(scores)) > 0
        rows, places, values = best_in_block(scores.reshape(len(questions), -1), self.k, shared.reshape(len(questions), -1))
        return questions[rows], places, values

    def _whole_scores(self, questions: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The scores of these pairs of a question and a chunk, summed in the order of the terms as everywhere."""
        cell, words = self._words(questions)
        wanted = self.term_of[words] * self.n_chunks + places[cell]
        entry = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        held = self.keys[entry] == wanted
        return questions, places, np.round(np.bincount(cell[held], self._gains(words[held], entry[held]), len(questions)), 6)

    @cached_property
    def common(self) -> tuple[np.ndarray, np.ndarray]:
        """For each word its row in a table, or -1, and the table of what common words gain each chunk, rounded up."""
        words = np.flatnonzero((self.term_of >= 0) & (self.n_with * COMMON >= self.n_chunks))
        row_of = np.full(len(self.term_of), -1)
        row_of[words] = np.arange(len(words))
        table = np.zeros((len(words), self.n_chunks), dtype=np.uint16)
        row, entry = self._entries(words)
        table[row, self.places[entry]] = self._rounded_gains(words[row], entry)
        return row_of, table

    @cached_property
    def keys(self) -> np.ndarray:
        """Term and chunk of every entry as one number, in ascending order."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)) * self.n_chunks + self.places


def _scorer(k: int, k1: float, b: float):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best_of: dict[int, np.ndarray] = {}
        for pdf in batches:
            for pair in pdf.itertuples(index=False):
                query_ids = np.frombuffer(pair.query_ids, np.int64)
                if pair.query_block not in best_of:
                    best_of = {pair.query_block: np.full((len(query_ids), k), -np.inf)}
                best = best_of[pair.query_block]
                block = _Block(pair, k, k1, b)
                if not len(block.asked):
                    continue
                scored = np.flatnonzero(hopeful(block.owners, block.most[block.asked], best))
                if not len(scored):
                    continue
                rows, places, values = raise_best(best, *block.best(scored, best[scored].min(axis=1)))
                yield pd.DataFrame({"query_id": query_ids[rows], "chunk_id": pair.chunk_ids[places], "score": values})

    return score


def bm25_topk(index: Bm25Index, queries: DataFrame, k: int = 5, k1: float = 1.5, b: float = 0.75,
              query_id: str = "query_id", text_col: str = "question") -> DataFrame:
    """The ``k`` best chunks per query: ``(query_id, chunk_id, rank, score)``.

    Every query token occurrence adds ``idf * tf * (k1 + 1) / (tf + k1 *
    (1 - b + b * len / avg_len))`` to each chunk holding it; chunks sharing
    no token are not returned. Ranking uses the score rounded to six places,
    then ``chunk_id``.
    """
    counted = (
        queries.select(F.col(query_id).cast("bigint").alias("query_id"), F.explode(ws_tokens(F.col(text_col))).alias("term"))
        .groupBy("query_id", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    weighted = counted.join(index.terms, "term").groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("term", (F.col("n") * F.col("idf")).alias("weight")))).alias("t")
    )
    questions = weighted.select("query_id", F.col("t.term").alias("query_terms"), F.col("t.weight").alias("weights"))
    # every question may share a word with every chunk, so the blocks have no key to join on
    blocks = index.postings.hint("rebalance").mapInPandas(_join_blocks, SEARCHED)
    pairs = block_pairs(questions, _pack_queries, QUESTIONS, blocks)
    pairs = pairs.withColumnRenamed("outer_block", "query_block").withColumn("avg_len", index.stats.select("avg_len").scalar())
    hits = pairs.mapInPandas(best_of_pairs(_scorer(k, k1, b), k, "chunk_id", "query_block"), "query_id bigint, chunk_id string, score double")
    return keep_best(hits, k, "chunk_id").select("query_id", "chunk_id", "rank", "score")
