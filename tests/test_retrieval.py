import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidepool.operators.chunking import pack_pieces
from tidepool.plans import retrieval as R
from tests import retrieval_reference as ref


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, spark, data_root, tmp_path_factory):
    root = f"{data_root}/{request.param}"
    index_dir = str(tmp_path_factory.mktemp("index"))
    books = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/book_texts.parquet").collect()}
    questions = {r.question_id: r.question for r in spark.read.parquet(f"{root}/questions.parquet").collect()}
    chunks = {}
    for doc_id, text in books.items():
        if text is None:
            continue
        for no, (t, n) in enumerate(ref.chunk(text)):
            chunks[f"{doc_id}-{no}"] = (doc_id, no, t, n)
    vectors = {cid: ref.embed(c[2]) for cid, c in chunks.items()}
    vectors = {cid: v for cid, v in vectors.items() if v is not None}
    return dict(root=root, index_dir=index_dir, books=books, questions=questions, chunks=chunks, vectors=vectors)


def test_pack_small_case():
    assert pack_pieces([3, 2, 2, 4, 9, 1], 7, 2) == [(0, 2), (2, 3), (4, 4), (5, 5)]
    assert pack_pieces([], 7, 2) == []
    assert pack_pieces([20], 7, 2) == [(0, 0)]


def test_chunks_fit_a_models_token_count(spark):
    from tidepool.operators.chunking import chunk_text

    def load():
        return lambda texts: [-(-len(t) // 3) for t in texts]  # a made-up tokenizer: three characters a token

    text = "\n\n".join("x" * (7 * i % 40 + 1) for i in range(60)) + "\n\n" + "y" * 500
    docs = spark.createDataFrame([(1, text), (2, ""), (3, None)], "doc_id long, text string")
    chunks = chunk_text(docs, size=30, overlap=8, load_counter=load).orderBy("chunk_no").collect()
    assert {c.doc_id for c in chunks} == {1} and chunks[-1].text == "y" * 500
    assert all(load()([c.text])[0] <= 30 for c in chunks[:-1]) and len(chunks) > 10


def test_chunk_books_matches_reference(spark, world):
    got = {r.chunk_id: (r.doc_id, r.chunk_no, r.text, r.n_tokens) for r in R.chunk_books(spark, world["root"]).collect()}
    assert got == world["chunks"]


def test_embed_chunks_matches_reference(spark, world):
    got = {r.chunk_id: r.embedding for r in R.embed_chunks(spark, world["root"]).collect()}
    assert got.keys() == world["vectors"].keys()
    for cid, v in got.items():
        assert v == pytest.approx(world["vectors"][cid], abs=1e-7)
        assert sum(x * x for x in v) == pytest.approx(1.0, abs=1e-5)


def _qvecs(world):
    return {q: ref.embed(t) for q, t in world["questions"].items() if t is not None and ref.embed(t) is not None}


def _same_ranking(got, want):
    """Equal hit lists, allowing order swaps only between scores equal after rounding."""
    assert len(got) == len(want)
    for (gc, gs), (wc, ws) in zip(got, want):
        assert gs == pytest.approx(ws, abs=2e-6)
    assert {c for c, _ in got} ^ {c for c, _ in want} <= {c for c, s in got + want if abs(s - want[-1][1]) < 2e-6}


def test_vector_topk_matches_brute_force(spark, world):
    qv = _qvecs(world)
    got = {}
    for r in R.vector_topk_job(spark, world["root"], index_dir=world["index_dir"]).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.chunk_id, r.score))
    assert got.keys() == qv.keys()
    for q, v in qv.items():
        hits = [(c, s) for _, c, s in sorted(got[q])]
        _same_ranking(hits, ref.topk(v, world["vectors"], 20))


def test_approx_vector_topk_recall(spark, world):
    qv = _qvecs(world)
    exact = {q: ref.topk(v, world["vectors"], 20) for q, v in qv.items()}
    got = {}
    for r in R.approx_vector_topk_job(spark, world["root"], index_dir=world["index_dir"]).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.chunk_id, r.score))
    shares = []
    for q, hits in exact.items():
        mine = sorted(got.get(q, []))
        assert [rk for rk, _, _ in mine] == list(range(1, len(mine) + 1))
        for _, c, s in mine:
            assert s == pytest.approx(round(ref.cosine(qv[q], world["vectors"][c]), 6), abs=2e-6)
        ids = {c for c, _ in hits}
        found = sum(1 for _, c, s in mine if c in ids or abs(s - hits[-1][1]) < 1e-9)
        shares.append(found / len(hits))
    assert sum(shares) / len(shares) >= 0.9


def test_mmr_matches_brute_force(spark, world):
    qv = _qvecs(world)
    got = {}
    for r in R.mmr_rerank_job(spark, world["root"], index_dir=world["index_dir"]).collect():
        got.setdefault(r.query_id, []).append((r.mmr_rank, r.chunk_id))
    for q, v in qv.items():
        want = [c for c, _ in ref.mmr(v, ref.topk(v, world["vectors"], 20), world["vectors"])]
        assert [c for _, c in sorted(got[q])] == want


def test_bm25_matches_brute_force(spark, world):
    texts = {cid: c[2] for cid, c in world["chunks"].items()}
    docs, avg, df, idf = ref.bm25_stats(texts)
    terms = {r.term: (r.df, r.idf) for r in R.bm25_index_job(spark, world["root"]).collect()}
    assert terms.keys() == df.keys()
    for t, (d, i) in terms.items():
        assert d == df[t] and i == pytest.approx(idf[t], abs=1e-9)
    got = {}
    for r in R.bm25_topk_job(spark, world["root"], index_dir=world["index_dir"]).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.chunk_id, r.score))
    for q, text in world["questions"].items():
        want = ref.bm25(text, docs, avg, idf) if text is not None else []
        hits = [(c, s) for _, c, s in sorted(got.get(q, []))]
        if want:
            _same_ranking(hits, want)
        else:
            assert hits == []


def test_rag_prompts_match_brute_force(spark, world):
    texts = {cid: c[2] for cid, c in world["chunks"].items()}
    docs, avg, df, idf = ref.bm25_stats(texts)
    qv = _qvecs(world)
    got = {r.query_id: r for r in R.rag_prompts(spark, world["root"], index_dir=world["index_dir"]).collect()}
    assert got.keys() == world["questions"].keys()
    hybrid = {}
    for r in R.hybrid_hits(spark, world["root"], index_dir=world["index_dir"]).collect():
        hybrid.setdefault(r.query_id, []).append((r.position, r.chunk_id, r.source, r.merged_rank))
    for q, text in world["questions"].items():
        vec = [c for c, _ in ref.mmr(qv[q], ref.topk(qv[q], world["vectors"], 20), world["vectors"])] if q in qv else []
        kw = [c for c, _ in ref.bm25(text, docs, avg, idf)] if text is not None else []
        want = ref.hybrid(vec, kw, world["vectors"])
        assert [(c, s, m) for _, c, s, m in sorted(hybrid.get(q, []))] == want
        context = "\n\n".join(texts[c] for c, _, _ in want)
        row = got[q]
        assert row.n_hits == len(want) and row.context == context
        if text is None:
            assert row.prompt is None
        else:
            assert row.prompt == f"Context:\n{context}\n\nQuestion: {text}\nAnswer:"


def _copy_tables(spark, world, folder, books):
    books.write.mode("overwrite").parquet(f"{folder}/book_texts.parquet")
    spark.read.parquet(f"{world['root']}/questions.parquet").write.mode("overwrite").parquet(f"{folder}/questions.parquet")


def test_index_follows_the_books(spark, world, tmp_path):
    root, path = str(tmp_path / "tables"), str(tmp_path / "idx")
    books = spark.read.parquet(f"{world['root']}/book_texts.parquet")
    _copy_tables(spark, world, root, books)
    built = R.build_retrieval_index(spark, root, index_dir=path)
    assert built.columns == ["chunk_id", "doc_id", "chunk_no", "text", "n_tokens", "embedding"]
    assert {r.chunk_id for r in built.collect()} == set(world["vectors"])
    files = set(built.inputFiles())
    assert set(R.IndexStore.of_tables(spark, root, path).vectors().inputFiles()) == files  # reused while the books stay
    _copy_tables(spark, world, root, books.filter("doc_id % 2 = 0"))
    stale = {r.chunk_id for r in R.bm25_topk_job(spark, root, index_dir=path).collect()}
    assert {world["chunks"][c][0] % 2 for c in stale} <= {0}
    assert {tuple(r) for r in R.vector_topk_job(spark, root, index_dir=path).collect()} == {
        tuple(r) for r in R.vector_topk_job(spark, root, index_dir=str(tmp_path / "fresh")).collect()}


def _contents(store):
    index, rows = store.index(), {}
    for name, table in (("chunks", index.chunks), ("vectors", index.vectors), ("terms", index.keyword.terms), ("stats", index.keyword.stats)):
        rows[name] = sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in table.collect()), key=str)
    rows["lengths"] = sorted(p for r in index.keyword.postings.collect() for p in zip(r.chunk_ids, r.lengths))
    rows["packed"] = sorted(c for r in store.packed().collect() for c in r.ids)
    return rows


def _counting_model(calls, fail_on=None):
    """The made-up model of ``_toy_model``; it fails on texts that hold ``fail_on``."""

    def load():
        def embed(texts):
            if fail_on and any(fail_on in t for t in texts):
                raise RuntimeError("made-up failure")
            calls.add(len(texts))
            return [[1.0, len(t) % 7] for t in texts]

        return embed

    return load


def test_refresh_equals_a_rebuild_and_embeds_new_text_alone(spark, tmp_path):
    def books(rows):
        return spark.createDataFrame(rows, "doc_id long, text string")

    old = [(i, f"book {i} of the sea\n\nwhale {i % 3}") for i in range(30)] + [(40, None), (41, "gone gone")]
    new = [(i, t if i % 5 else f"changed {i}") for i, t in old if i not in (3, 40, 41)] + [(50, "a new book"), (51, ""), (40, "no longer null")]
    calls = spark.sparkContext.accumulator(0)
    embed = R._model_embedder(_counting_model(calls), "text")
    path = str(tmp_path / "followed")
    first = R.IndexStore(spark, books(old), "one", path)
    _contents(first)
    first.vectors("toy", embed)
    assert calls.value == 31
    second = R.IndexStore(spark, books(new), "two", path)
    assert _contents(second) == _contents(R.IndexStore(spark, books(new), "two", str(tmp_path / "anew")))
    vectors = second.vectors("toy", embed)
    assert calls.value == 31 + 8 and {r.chunk_id for r in vectors.collect()} == {f"{i}-0" for i, t in new if t}
    # the same books under another name of their source: nothing is written again
    files = set(vectors.inputFiles())
    third = R.IndexStore(spark, books(new), "three", path)
    assert set(third.vectors("toy", embed).inputFiles()) == files and calls.value == 39
    # no books at all
    assert not any(_contents(R.IndexStore(spark, books([]), "four", path))[k] for k in ("chunks", "vectors", "terms", "lengths", "packed"))


def test_a_refresh_that_failed_is_made_good(spark, tmp_path):
    calls = spark.sparkContext.accumulator(0)
    old = spark.createDataFrame([(i, f"book {i}") for i in range(20)], "doc_id long, text string")
    new = old.filter("doc_id != 4").unionByName(spark.createDataFrame([(4, "bad book")], old.schema))
    path = str(tmp_path / "idx")
    R.IndexStore(spark, old, "one", path).vectors("toy", R._model_embedder(_counting_model(calls), "text"))
    with pytest.raises(Exception, match="made-up failure"):
        R.IndexStore(spark, new, "two", path).vectors("toy", R._model_embedder(_counting_model(calls, "bad"), "text"))
    for books, source in ((new, "two"), (old, "one")):
        vectors = R.IndexStore(spark, books, source, path).vectors("toy", R._model_embedder(_counting_model(calls), "text"))
        assert sorted((r.doc_id, r.text) for r in vectors.collect()) == sorted(map(tuple, books.collect()))
    assert calls.value < 40  # buckets without the changed book are never embedded again


def _toy_model(sign, calls):
    """A made-up embedding model that counts its texts and gives some texts a zero vector."""

    def load():
        def embed(texts):
            calls.add(len(texts))
            return [[0.0, 0.0] if len(t) % 5 == 0 else [1.0, sign * (len(t) % 7)] for t in texts]

        return embed

    return load


def test_models_have_their_own_vectors_and_see_each_text_once(spark, world, tmp_path):
    path = str(tmp_path / "idx")
    sent = [spark.sparkContext.accumulator(0) for _ in range(2)]
    one, two = (_toy_model(s, c) for s, c in zip((1, -1), sent))
    first = {r.chunk_id: r.embedding for r in R.embed_chunks_with_model(spark, world["root"], one, "one", path).collect()}
    assert sent[0].value == len(world["chunks"])
    assert set(first) == {c for c, v in world["chunks"].items() if len(v[2]) % 5}
    R.semantic_rag_prompts(spark, world["root"], one, "one", path)  # reuses the stored vectors
    assert sent[0].value == len(world["chunks"])
    second = {r.chunk_id: r.embedding for r in R.embed_chunks_with_model(spark, world["root"], two, "two", path).collect()}
    assert all(second[c] == pytest.approx([v[0], -v[1]]) for c, v in first.items())
    # keyword hits without a vector stay in the context
    keyword = {(r.query_id, r.chunk_id) for r in R.bm25_topk_job(spark, world["root"], index_dir=path).collect()}
    contexts = {r.query_id: r.context for r in R.semantic_rag_prompts(spark, world["root"], one, "one", path).collect()}
    assert all(world["chunks"][c][2] in contexts[q] for q, c in keyword if c not in first)


def test_equal_vectors_rank_by_id_and_add_no_rows(spark):
    from tidepool.operators.vectors import vector_topk

    items = spark.range(9000).select(F.format_string("c%04d", "id").alias("chunk_id"), F.expr("array(1f, 2f)").alias("embedding"))
    odd = spark.createDataFrame([("a0", None), ("a1", []), ("a2", [0.0, 0.0])], "chunk_id string, embedding array<float>")
    queries = spark.range(10).select(F.col("id").alias("query_id"), F.expr("array(2f, 1f)").alias("embedding"))
    got = vector_topk(items.unionByName(odd).repartition(4), queries, 20).collect()
    assert sorted((r.query_id, r.rank, r.chunk_id, r.score) for r in got) == [
        (q, i + 1, f"c{i:04d}", 0.8) for q in range(10) for i in range(20)]
    assert vector_topk(items.limit(0), queries).count() == 0 and vector_topk(items, queries.limit(0)).count() == 0


def test_common_word_gives_k_rows_in_id_order(spark):
    from tidepool.operators.keyword import bm25_index, bm25_topk

    chunks = spark.range(3000).select(F.format_string("c%04d", "id").alias("chunk_id"), F.lit("the sea").alias("text"))
    rare = spark.createDataFrame([("r", "the sea whale mast deck sail"), ("n", None), ("e", "")], "chunk_id string, text string")
    index = bm25_index(chunks.unionByName(rare))
    assert {r.term: r.df for r in index.terms.collect()} == {"the": 3001, "sea": 3001, "whale": 1, "mast": 1, "deck": 1, "sail": 1}
    assert index.stats.first().n_chunks == 3003
    queries = spark.createDataFrame([(1, "the the"), (2, "whale"), (3, "none"), (4, None)], "query_id long, question string")
    got = {}
    for r in bm25_topk(index, queries).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.chunk_id)
    assert got == {1: [f"c{i:04d}" for i in range(5)], 2: ["r"]}
    empty = bm25_index(chunks.limit(0))
    assert empty.terms.count() == 0 and bm25_topk(empty, queries).count() == 0


def test_blocks_without_a_chance_are_not_scored(spark, monkeypatch):
    from tidepool.operators import keyword as K

    # made-up chunks: the first block has many short ones about whales, the others mention them once
    texts = [("a%03d" % i, "whale " * (9 + i % 5)) for i in range(40)] + [("b%03d" % i, "whale " + f"w{i} " * 60) for i in range(400)]
    index = K.bm25_index(spark.createDataFrame(texts, "chunk_id string, text string").coalesce(1))
    queries = spark.createDataFrame([(1, "whale"), (2, "whale w7"), (3, "w399 w20"), (4, "other")], "query_id long, question string")
    monkeypatch.setattr(K, "CHUNKS_PER_BLOCK", 40)
    pack, score = K._pack_postings, K._scorer(5, 1.5, 0.75)
    tokens = pd.DataFrame({"chunk_id": [c for c, _ in texts], "tokens": [np.array(t.split(), object) for _, t in texts], "bucket": 0})
    idf = {r.term: r.idf for r in index.terms.collect()}
    asked = {r.query_id: [t for t in sorted(set(r.question.split())) if t in idf] for r in queries.collect()}
    block = next(K._pack_queries([pd.DataFrame({"query_id": [q for q, t in asked.items() if t], "query_terms": [np.array(t, object) for t in asked.values() if t],
                                                "weights": [np.array([idf[x] for x in t]) for t in asked.values() if t]})]))
    pairs = pd.concat(pack([tokens])).merge(block.assign(query_block=0), how="cross").assign(avg_len=index.stats.first().avg_len)
    assert len(pairs) == 11
    seen = [set(out["query_id"]) for out in score([pairs])]
    assert 1 in seen[0] and not any(1 in ids for ids in seen[1:]) and any(3 in ids for ids in seen[1:])
    found = pd.concat(score([pairs])).sort_values(["query_id", "score", "chunk_id"], ascending=[True, False, True]).groupby("query_id").head(5)
    monkeypatch.setattr(K, "hopeful", lambda owners, most, best: np.ones(len(best), bool))
    every = pd.concat(score([pairs])).sort_values(["query_id", "score", "chunk_id"], ascending=[True, False, True]).groupby("query_id").head(5)
    assert found.values.tolist() == every.values.tolist()


def test_common_words_alone_bring_no_chunk():
    from tidepool.operators.keyword import deciding

    # question 0 has two common words and a rare one, question 1 has a common word that may suffice
    owners, most = np.array([0, 0, 0, 1]), np.array([1.0, 0.5, 4.0, 2.0])
    terms, others = deciding(owners, most, np.array([900, 800, 3, 900]), np.array([3.0, 1.5]))
    assert sorted(terms) == [2, 3] and others.tolist() == [1.5, 0.0]


@pytest.mark.parametrize("shortlist", [None, 4])
def test_later_blocks_give_only_better_items(shortlist):
    from tidepool.operators import vectors as V

    r = np.random.default_rng(3)
    items = pd.DataFrame({"id": [f"{i:05}" for i in range(9000)], "vec": list(r.normal(size=(9000, 16))), "bucket": 0})
    packed = []
    for lo in range(0, 9000, 300):
        for ids, vectors in V._blocks(items[lo:lo + 300], 300):
            codes = np.rint(127 * (vectors @ V._code_directions(16))).astype(np.int8)
            packed.append({"ids": ids, "vectors": vectors.tobytes(), "codes": codes.tobytes()})
    queries = pd.concat(V._pack_queries([pd.DataFrame({"id": range(50), "vec": list(r.normal(size=(50, 16)))})])).assign(outer_block=0)
    hits = pd.concat(V._scorer(10, shortlist)([queries.merge(pd.DataFrame(packed), how="cross")]))
    assert len(hits) < 50 * 10 * 30 / 4
    best = hits.sort_values(["query_id", "score", "item_id"], ascending=[True, False, True]).groupby("query_id").head(10)
    all_items, asked = (np.concatenate([np.frombuffer(v).reshape(-1, 16) for v in b]) for b in ([p["vectors"] for p in packed], queries["query_vectors"]))
    want = np.argsort(-np.round(asked @ all_items.T, 6), axis=1, kind="stable")[:, :10]
    assert best["item_id"].astype(int).tolist() == want.ravel().tolist()


def test_a_task_gives_k_hits_for_each_query_however_many_blocks_it_compares():
    from tidepool.operators import vectors as V
    from tidepool.operators.ranking import best_of_pairs

    r = np.random.default_rng(4)
    vectors = r.normal(size=(3000, 16))
    vectors[1000:1400] = vectors[0]  # equal scores, ranked by id
    items = pd.DataFrame({"id": [f"{i:05}" for i in r.permutation(3000)], "vec": list(vectors)})
    asked = r.normal(size=(60, 16))
    asked[0] = vectors[0]
    blocks = pd.concat(V.pack_items([items[lo:lo + 300] for lo in range(0, 3000, 300)]))
    queries = pd.concat(V._pack_queries([pd.DataFrame({"id": range(lo, lo + 30), "vec": list(asked[lo:lo + 30])}) for lo in (0, 30)]))
    pairs = queries.assign(outer_block=[0, 1]).merge(blocks, how="cross")
    hits = pd.concat(best_of_pairs(V._scorer(10), 10, "item_id")([pairs[:7], pairs[7:]]))
    assert len(hits) == 60 * 10
    every = pd.concat(V._scorer(10)([pairs])).sort_values(["query_id", "score", "item_id"], ascending=[True, False, True]).groupby("query_id").head(10)
    assert hits.sort_values(["query_id", "score", "item_id"], ascending=[True, False, True]).values.tolist() == every.values.tolist()


def test_rounded_scores_lose_no_chunk(monkeypatch):
    from tidepool.operators import keyword as K

    # made-up chunks of frequent and rare words; one word has no weight, one a negative one, and one question is very long
    r = np.random.default_rng(6)
    words = np.array([f"w{i}" for i in range(400)], object)
    chunks = [words[np.minimum((r.pareto(0.5, 60) * 3).astype(int), 399)] for _ in range(1500)]
    tokens = pd.DataFrame({"chunk_id": [f"c{i:04}" for i in range(1500)], "tokens": chunks, "bucket": 0})
    weight = {w: i / 40 for i, w in enumerate(words)} | {"w1": -0.5}
    asked = [np.array(sorted(set(c[:n])), object) for c, n in zip(chunks, r.integers(1, 9, 200))] + [np.array(["w0"], object), np.array(["w1"], object), np.sort(words)]
    questions = pd.DataFrame({"query_id": range(len(asked)), "query_terms": asked, "weights": [np.array([weight[w] for w in a]) for a in asked]})
    blocks = pd.concat(K._pack_postings([tokens[lo:lo + 500] for lo in (0, 500, 1000)]))
    pairs = pd.concat(K._pack_queries([questions])).assign(query_block=0).merge(blocks, how="cross").assign(avg_len=60.0)

    def best():
        hits = pd.concat(K._scorer(5, 1.5, 0.75)([pairs])).sort_values(["query_id", "score", "chunk_id"], ascending=[True, False, True])
        return hits.groupby("query_id").head(5).values.tolist()

    in_full, plain = [], K._Block._all_scores
    monkeypatch.setattr(K._Block, "_all_scores", lambda self, questions: in_full.extend(questions) or plain(self, questions))
    found = best()
    assert {200, 201, 202} <= set(in_full) and len(set(in_full)) < len(asked) / 2
    monkeypatch.setattr(K._Block, "best", lambda self, questions, floor: plain(self, questions))
    assert found == best()


def test_small_posting_blocks_are_searched_as_one():
    from tidepool.operators import keyword as K

    # made-up chunks in 16 buckets, whose stored blocks are small; the questions come in many batches
    r = np.random.default_rng(8)
    words = np.array([f"w{i}" for i in range(300)], object)
    tokens = pd.DataFrame({"chunk_id": [f"c{i * 7 % 900:03}" for i in range(900)], "tokens": [r.choice(words, n) for n in r.integers(0, 40, 900)], "bucket": np.arange(900) % 16})
    questions = pd.DataFrame({"query_id": range(400), "query_terms": [np.sort(r.choice(words, 4, replace=False)) for _ in range(400)],
                              "weights": [np.arange(1.0, 5.0)] * 400})
    stored = pd.concat(K._pack_postings([tokens]))
    joined = pd.concat(K._join_blocks([stored[:5], stored[5:]]))
    asked = pd.concat(K._pack_queries([questions[lo:lo + 50] for lo in range(0, 400, 50)]))
    assert (len(stored), len(joined), len(asked)) == (16, 1, 1)
    assert joined["chunk_ids"].iat[0].tolist() == sorted(tokens["chunk_id"])

    def best(blocks):
        pairs = asked.assign(query_block=0).merge(blocks, how="cross").assign(avg_len=20.0)
        hits = pd.concat(K._scorer(5, 1.5, 0.75)([pairs])).sort_values(["query_id", "score", "chunk_id"], ascending=[True, False, True])
        return hits.groupby("query_id").head(5).values.tolist()

    assert best(joined) == best(stored)


def test_ids_are_compared_only_where_scores_are_equal(monkeypatch):
    from tidepool.operators.ranking import _best_hits

    hits = pd.DataFrame({"query_id": np.repeat(np.arange(50), 4), "item": ["d", "b", "c", "a"] * 50, "score": [0.9, 0.8, 0.7, 0.6] * 50})
    hits.loc[hits["query_id"] == 7, "score"] = 0.5
    compared, plain = [], pd.DataFrame.sort_values
    monkeypatch.setattr(pd.DataFrame, "sort_values", lambda self, *args, **options: compared.append(len(self)) or plain(self, *args, **options))
    best = _best_hits(hits.sample(frac=1, random_state=1), 2, "item").groupby("query_id")["item"].agg(set)
    assert compared == [4] and best[7] == {"a", "b"} and all(best.drop(7) == {"b", "d"}) and len(best) == 50


def test_candidate_lists_are_reranked_together(spark):
    from tidepool.operators.vectors import mmr_rerank

    vectors = {"a": [1.0, 0.0], "b": [0.99, 0.14], "c": [0.6, 0.8], "d": [0.6, -0.8]}
    rows = [(q, i, r + 1, 1.0 - r / 10, vectors[i], [0.8, 0.6]) for q, ids in ((1, "abcd"), (2, "ab"), (3, "abcd")) for r, i in enumerate(ids)]
    candidates = spark.createDataFrame(rows, "query_id long, item_id string, rank int, score double, item_vec array<float>, query_vec array<float>")
    picks = mmr_rerank(candidates, 3)
    assert "FlatMapGroups" not in picks._jdf.queryExecution().executedPlan().toString()
    got = {(r.query_id, r.mmr_rank): r.chunk_id for r in picks.collect()}
    assert got == {(q, n + 1): i for q, ids in ((1, "acb"), (2, "ab"), (3, "acb")) for n, i in enumerate(ids)}


def test_standalone_redundancy_and_order(spark):
    from tidepool.operators.context import drop_redundant, reorder_long_context

    vectors = spark.createDataFrame(
        [("a", [1.0, 0.0]), ("b", [0.0, 1.0]), ("c", [0.6, 0.8]), ("d", [0.99, 0.01])],
        "chunk_id string, embedding array<float>",
    )
    hits = spark.createDataFrame([(1, "a", 1), (1, "d", 2), (1, "b", 3), (1, "c", 4), (1, "a", 5)],
                                 "query_id long, chunk_id string, rank int")
    kept = sorted((r.rank, r.chunk_id) for r in drop_redundant(hits, vectors).collect())
    assert kept == [(1, "a"), (2, "b"), (3, "c")]
    five = spark.createDataFrame([(1, f"h{r}", r) for r in range(1, 6)] + [(2, f"g{r}", r) for r in range(1, 5)],
                                 "query_id long, chunk_id string, rank int")
    order = {}
    for r in reorder_long_context(five).collect():
        order.setdefault(r.query_id, []).append((r.position, r.rank))
    assert [rk for _, rk in sorted(order[1])] == [1, 3, 5, 4, 2]
    assert [rk for _, rk in sorted(order[2])] == [2, 4, 3, 1]


def test_chat_history_cap(spark):
    from tidepool.operators.inference import chat_requests

    turns = spark.createDataFrame([(1, t, "user", f"m{t}") for t in range(1, 5)], "conv_id long, turn int, role string, content string")
    got = {r.turn: [m.content for m in r.messages] for r in chat_requests(turns, max_history=2).collect()}
    assert got[4] == ["You are a helpful assistant.", "m3", "m4"] and got[1] == ["You are a helpful assistant.", "m1"]


def test_chunks_by_a_word_counter_equal_plain_chunks(spark, world):
    plain = {tuple(r) for r in R.chunk_books(spark, world["root"]).collect()}
    assert {tuple(r) for r in R.chunk_books_for_model(spark, world["root"], lambda: lambda texts: [len(t.split()) for t in texts]).collect()} == plain


def test_question_coverage_follows_both_lists(spark, world):
    def lists(hits):
        out = {}
        for r in hits.collect():
            out.setdefault(r.query_id, set()).add(r.chunk_id)
        return out

    vector, keyword = lists(R.mmr_rerank_job(spark, world["root"])), lists(R.bm25_topk_job(spark, world["root"]))
    rows = R.question_coverage(spark, world["root"]).collect()
    assert sorted(r.query_id for r in rows) == sorted(world["questions"])
    for r in rows:
        v, k = vector.get(r.query_id, set()), keyword.get(r.query_id, set())
        assert (r.n_vector, r.n_keyword, r.n_common) == (len(v), len(k), len(v & k))
        assert r.overlap == (pytest.approx(len(v & k) / len(v | k)) if v | k else None)


def test_hybrid_order_compares_whole_lists_at_once(spark):
    from tidepool.operators.context import hybrid_order

    units = {"a": [1.0, 0.0], "b": [0.99, 0.1], "c": [0.0, 1.0], "d": None}
    vectors = spark.createDataFrame(list(units.items()), "chunk_id string, embedding array<float>")
    lists = {1: ["a", "b", "c"], 2: ["b"], 3: ["d", "c", "d", "x"], 4: ["c", "c", "a"], 5: ["d", "x"]}
    merged = spark.createDataFrame(
        [(q, c, "vector", i) for q, ids in lists.items() for i, c in enumerate(ids, 1)],
        "query_id bigint, chunk_id string, source string, merged_rank int",
    )
    ordered = hybrid_order(merged, vectors, 0.95)
    kept = {}
    for r in ordered.orderBy("query_id", "merged_rank").collect():
        kept.setdefault(r.query_id, []).append(r.merged_rank)
    # b repeats a; chunks without a vector (d) or not stored at all (x) repeat nothing
    assert kept == {1: [1, 3], 2: [1], 3: [1, 2, 3, 4], 4: [1, 3], 5: [1, 2]}
    # the vectors of a batch of lists are compared together, not pair by pair in row expressions
    plan = ordered._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "exists(" not in plan


def test_mmr_compares_candidates_with_the_picks_only():
    import tracemalloc

    from tidepool.operators.vectors import _diverse

    rng = np.random.default_rng(5)
    items, queries = rng.normal(size=(1, 3000, 4)), rng.normal(size=(1, 4))
    tracemalloc.start()
    picked = _diverse(items, queries, 3, 0.5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3000 * 3000  # a table of all pairs would take eight times as much

    units, query = items[0] / np.linalg.norm(items[0], axis=1, keepdims=True), queries[0] / np.linalg.norm(queries[0])
    expected = [0]
    while len(expected) < 3:
        value = 0.5 * units @ query - 0.5 * (units @ units[expected].T).max(axis=1)
        value[expected] = -np.inf
        expected.append(int(value.argmax()))
    assert picked.tolist() == [expected]
