"""Hybrid retrieval over a document collection, for every question at once.

The job chunks the books, embeds the chunks, stores a vector index and a
keyword index once, and then answers all questions together: exact vector
top-20, MMR down to 5, BM25 top-5, an alternating merge, a redundancy
filter, long-context ordering and the prompt template.

Stored parts follow the books: jobs use them as they are while the book files
are unchanged, and otherwise replace what belongs to changed books. The vectors
of every embedding model are a part of their own.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import ws_tokens
from tidepool.operators.chunking import chunk_text
from tidepool.operators.context import hybrid_order, interleave_hits, join_context, render_prompt
from tidepool.operators.keyword import Bm25Index, bm25_index, bm25_topk, index_of_blocks, posting_blocks
from tidepool.operators.vectors import (
    approx_vector_topk,
    embed_hashing,
    embed_with_model,
    mmr_rerank,
    packed_blocks,
    vector_topk,
    vector_topk_candidates,
)
from tidepool.plans.book_parts import BUCKET, BookPart, with_buckets
from tidepool.plans.schemas import load
from tidepool.session import input_tag, job_dir
from tidepool.sources.files import files_state, read_corpus

CHUNK_SIZE = 512
CHUNK_OVERLAP = 100
CHUNK_SEP = "\n\n"
VECTOR_K = 20
MMR_K = 5
MMR_LAMBDA = 0.5
KEYWORD_K = 5
REDUNDANT_ABOVE = 0.95
VECTOR_COLUMNS = ["chunk_id", "doc_id", "chunk_no", "text", "n_tokens", "embedding"]


def prompt_template(context: F.Column, question: F.Column) -> F.Column:
    """The answer prompt: the retrieved context, then the question."""
    return render_prompt(["Context:\n", context, "\n\nQuestion: ", question, "\nAnswer:"])


@dataclass
class RetrievalIndex:
    """Stored chunks, their vectors by one embedder, and keyword statistics."""

    chunks: DataFrame  # chunk_id, doc_id, chunk_no, text, n_tokens
    vectors: DataFrame  # the same columns and embedding, for chunks with a vector
    keyword: Bm25Index


def chunk_books_df(books: DataFrame) -> DataFrame:
    return chunk_text(books, "doc_id", "text", CHUNK_SIZE, CHUNK_OVERLAP, CHUNK_SEP)


def vector_rows(chunks: DataFrame, embed: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Chunks with a unit vector, chunks without one dropped.

    For the hashing embedder a chunk has a vector exactly when it has a
    token, so that cheap test filters first (a filter on the vector itself
    would be pushed into, and re-evaluate, the embedding expression).
    """
    if embed is None:
        return embed_hashing(chunks.filter(F.size(ws_tokens(F.col("text"))) > 0), "text").select(*VECTOR_COLUMNS)
    return embed(chunks).filter(F.col("embedding").isNotNull()).select(*VECTOR_COLUMNS)


HASHING = "hashing"
# Folders of books in a stored index. A refresh writes those with changed books again.
BUCKETS = 16


class IndexStore:
    """The stored parts of the retrieval index over a table of books, kept in line with it.

    ``source`` changes whenever the books may have; while it stays, the stored
    parts are used as they are. After a change they take over all that belongs
    to books with the same ``doc_id`` and text.
    """

    def __init__(self, spark: SparkSession, books: DataFrame, source: str, path: str, buckets: int = BUCKETS):
        self.spark, self.source, self.path, self.buckets = spark, source, path, buckets
        self.books = with_buckets(books, buckets, f"{CHUNK_SIZE} {CHUNK_OVERLAP}")

    @staticmethod
    def of_tables(spark: SparkSession, root: str, path: str | None = None) -> IndexStore:
        """The index over ``book_texts`` under ``root``, by default in the shared folder."""
        state = files_state(spark, f"{root.rstrip('/')}/book_texts.parquet")
        return IndexStore(spark, load(spark, root, "book_texts"), state, path or job_dir(spark, "retrieval_index", input_tag(root)))

    def _part(self, kind: str, model: str = "") -> BookPart:
        folder = re.sub(r"[^A-Za-z0-9_.-]+", "_", model)
        return BookPart(self.spark, f"{self.path}/{kind}/{folder}".rstrip("/"), self.buckets)

    def _of_books(self, rows: DataFrame, books: DataFrame) -> DataFrame:
        """Those of ``rows`` that belong to ``books``, with their bucket."""
        return rows.join(books.select("doc_id", BUCKET), "doc_id")

    def chunks(self, anew: bool = False) -> DataFrame:
        part = self._part("chunks")
        part.follow(self.books, self.source, chunk_books_df, anew=anew)
        return part.rows().drop(BUCKET)

    def keyword(self, anew: bool = False) -> Bm25Index:
        part = self._part("keyword")

        def blocks(books: DataFrame) -> DataFrame:
            return posting_blocks(self._of_books(self.chunks(), books), BUCKET)

        def sum_up() -> None:
            index = index_of_blocks(part.rows())
            index.terms.write.mode("overwrite").parquet(f"{self.path}/keyword/terms")
            index.stats.write.mode("overwrite").parquet(f"{self.path}/keyword/stats")

        part.follow(self.books, self.source, blocks, by_book=False, anew=anew, finish=sum_up)
        return Bm25Index(*(self.spark.read.parquet(f"{self.path}/keyword/{name}") for name in ("terms", "stats")), part.rows())

    def vectors(self, model: str = HASHING, embed: Callable[[DataFrame], DataFrame] | None = None, anew: bool = False) -> DataFrame:
        part = self._part("vectors", model)
        part.follow(self.books, self.source, lambda books: vector_rows(self._of_books(self.chunks(), books), embed), anew=anew)
        return part.rows().select(*VECTOR_COLUMNS)

    def packed(self, model: str = HASHING) -> DataFrame:
        """The vectors of ``model`` in blocks with short codes, for approximate search."""
        part = self._part("packed", model)
        part.follow(self.books, self.source, lambda books: packed_blocks(self._of_books(self.vectors(model), books), BUCKET), by_book=False)
        return part.rows()

    def index(self, model: str = HASHING, embed: Callable[[DataFrame], DataFrame] | None = None) -> RetrievalIndex:
        return RetrievalIndex(self.chunks(), self.vectors(model, embed), self.keyword())

    def rebuild(self) -> None:
        """Build chunks, keyword index and hashing vectors anew."""
        self.chunks(anew=True)
        self.keyword(anew=True)
        self.vectors(anew=True)


def question_rows(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "questions").select(F.col("question_id").alias("query_id"), "question")


def question_vectors(questions: DataFrame, embed=None) -> DataFrame:
    """Question vectors; questions without tokens (or a zero model vector) have none."""
    if embed is None:
        return embed_hashing(questions.filter(F.size(ws_tokens(F.col("question"))) > 0), "question").select("query_id", "embedding")
    return embed(questions).filter(F.col("embedding").isNotNull()).select("query_id", "embedding")


# --- the jobs ---------------------------------------------------------------

def chunk_books(spark: SparkSession, root: str) -> DataFrame:
    """Every book split into overlapping chunks of at most 512 tokens along paragraph breaks."""
    return chunk_books_df(load(spark, root, "book_texts"))


def chunk_books_for_model(spark: SparkSession, root: str, load_counter) -> DataFrame:
    """``chunk_books`` with tokens counted by a model's own counter, loaded once per task."""
    books = load(spark, root, "book_texts")
    return chunk_text(books, "doc_id", "text", CHUNK_SIZE, CHUNK_OVERLAP, CHUNK_SEP, load_counter, count_sep=False)


def embed_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Every chunk's 64-dimensional hashing-embedder unit vector."""
    return vector_rows(chunk_books_df(load(spark, root, "book_texts"))).select("chunk_id", "embedding")


def build_retrieval_index(spark: SparkSession, root: str, index_dir: str | None = None) -> DataFrame:
    """Build and store the vector and keyword indexes; return the vector index read back."""
    store = IndexStore.of_tables(spark, root, index_dir)
    store.rebuild()
    return store.vectors()


def refresh_index(spark: SparkSession, books: DataFrame, source: str, index_dir: str) -> DataFrame:
    """Bring both indexes in ``index_dir`` in line with ``books``; return the vector index read back.

    Only chunks of new and changed books are embedded. ``source`` names this
    state of the books: if the indexes came from the same one, nothing is done.
    """
    index = IndexStore(spark, books, source, index_dir).index()
    return index.vectors


def vector_topk_job(spark: SparkSession, root: str, k: int = VECTOR_K, index_dir: str | None = None) -> DataFrame:
    """The ``k`` chunks most similar to each question, exactly."""
    vectors = IndexStore.of_tables(spark, root, index_dir).vectors()
    return vector_topk(vectors, question_vectors(question_rows(spark, root)), k)


def approx_vector_topk_job(spark: SparkSession, root: str, k: int = VECTOR_K, index_dir: str | None = None) -> DataFrame:
    """An approximation of ``vector_topk_job`` that compares short codes first."""
    packed = IndexStore.of_tables(spark, root, index_dir).packed()
    return approx_vector_topk(packed, question_vectors(question_rows(spark, root)), k)


def _mmr_hits(idx: RetrievalIndex, qvec: DataFrame) -> DataFrame:
    cands = vector_topk_candidates(idx.vectors, qvec, VECTOR_K)
    return mmr_rerank(cands, MMR_K, MMR_LAMBDA)


def mmr_rerank_job(spark: SparkSession, root: str, index_dir: str | None = None) -> DataFrame:
    """Each question's 20 vector candidates re-ranked by MMR down to 5."""
    idx = IndexStore.of_tables(spark, root, index_dir).index()
    return _mmr_hits(idx, question_vectors(question_rows(spark, root)))


def bm25_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Per term over all chunks: document frequency and idf."""
    return bm25_index(chunk_books_df(load(spark, root, "book_texts"))).terms


def bm25_topk_job(spark: SparkSession, root: str, k: int = KEYWORD_K, index_dir: str | None = None) -> DataFrame:
    """The ``k`` best chunks per question by BM25."""
    return bm25_topk(IndexStore.of_tables(spark, root, index_dir).keyword(), question_rows(spark, root), k)


def _hybrid(idx: RetrievalIndex, questions: DataFrame, qvec: DataFrame) -> DataFrame:
    vec_hits = _mmr_hits(idx, qvec)
    kw_hits = bm25_topk(idx.keyword, questions, KEYWORD_K)
    merged = interleave_hits([("vector", vec_hits, "mmr_rank"), ("keyword", kw_hits, "rank")])
    return hybrid_order(merged, idx.vectors, REDUNDANT_ABOVE)


def hybrid_hits(spark: SparkSession, root: str, index_dir: str | None = None) -> DataFrame:
    """Vector and keyword hits merged, de-duplicated and ordered for a long context."""
    idx = IndexStore.of_tables(spark, root, index_dir).index()
    questions = question_rows(spark, root)
    return _hybrid(idx, questions, question_vectors(questions))


def question_coverage(spark: SparkSession, root: str, index_dir: str | None = None) -> DataFrame:
    """How far the vector and the keyword hits of every question agree.

    ``overlap`` is the share of chunks in both lists among those in either,
    null for questions without hits.
    """
    idx = IndexStore.of_tables(spark, root, index_dir).index()
    questions = question_rows(spark, root)
    by_vector = _mmr_hits(idx, question_vectors(questions)).select("query_id", "chunk_id", F.lit(1).alias("v"), F.lit(0).alias("k"))
    by_keyword = bm25_topk(idx.keyword, questions, KEYWORD_K).select("query_id", "chunk_id", F.lit(0).alias("v"), F.lit(1).alias("k"))
    chunks = by_vector.unionByName(by_keyword).groupBy("query_id", "chunk_id").agg(F.max("v").alias("v"), F.max("k").alias("k"))
    counts = chunks.groupBy("query_id").agg(
        F.sum("v").alias("n_vector"), F.sum("k").alias("n_keyword"), F.sum(F.col("v") * F.col("k")).alias("n_common"),
        (F.sum(F.col("v") * F.col("k")) / F.count(F.lit(1))).alias("overlap"),
    )
    numbers = (F.coalesce(n, F.lit(0)).cast("int").alias(n) for n in ("n_vector", "n_keyword", "n_common"))
    return questions.select("query_id").distinct().join(counts, "query_id", "left").select("query_id", *numbers, "overlap")


def prompts_for(idx: RetrievalIndex, questions: DataFrame, qvec: DataFrame) -> DataFrame:
    """One prompt per question: ``(query_id, n_hits, context, prompt)``."""
    ordered = _hybrid(idx, questions, qvec)
    ctx = join_context(ordered, idx.chunks, CHUNK_SEP)
    joined = questions.join(ctx, "query_id", "left")
    context = F.coalesce("context", F.lit(""))
    return joined.select(
        "query_id",
        F.coalesce("n_hits", F.lit(0)).cast("int").alias("n_hits"),
        context.alias("context"),
        prompt_template(context, F.col("question")).alias("prompt"),
    )


def rag_prompts(spark: SparkSession, root: str, index_dir: str | None = None) -> DataFrame:
    """The whole retrieval job, reusing stored indexes when present."""
    idx = IndexStore.of_tables(spark, root, index_dir).index()
    questions = question_rows(spark, root)
    return prompts_for(idx, questions, question_vectors(questions))


def _model_embedder(load_model, text_col: str):
    def embed(df: DataFrame) -> DataFrame:
        return embed_with_model(df, text_col, load_model)

    return embed


def embed_chunks_with_model(spark: SparkSession, root: str, load_model, model_name: str,
                            index_dir: str | None = None) -> DataFrame:
    """Embed every chunk with a supplied model and store the unit vectors under the model's name."""
    store = IndexStore.of_tables(spark, root, index_dir)
    return store.vectors(model_name, _model_embedder(load_model, "text"), anew=True).select("chunk_id", "embedding")


def semantic_rag_prompts(spark: SparkSession, root: str, load_model, model_name: str,
                         index_dir: str | None = None) -> DataFrame:
    """``rag_prompts`` with chunk and question vectors from a supplied embedding model.

    Chunk vectors stored under ``model_name`` are reused.
    """
    idx = IndexStore.of_tables(spark, root, index_dir).index(model_name, _model_embedder(load_model, "text"))
    questions = question_rows(spark, root)
    qvec = question_vectors(questions, _model_embedder(load_model, "question"))
    return prompts_for(idx, questions, qvec)


def load_book_files(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of ``<doc_id>.txt`` files as ``(doc_id, path, text)``, one row per file."""
    return read_corpus(spark, folder)
