"""The document operators against brute-force versions, on small made-up rows with odd ones among them."""

import hashlib
import itertools
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from tidepool.llm import (
    chunk_dedup,
    common,
    decontamination,
    line_quality,
    packing,
    personal_data,
    quality_rules,
    sharding,
    simhash,
    suffix_dedup,
    token_counts,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, spans string"
random = np.random.default_rng(3)


def words(n):
    return " ".join("".join(random.choice(list("abcdeé"), 4)) for _ in range(n))


PASSAGE = words(90)
TEXTS = [
    None, "", " ", words(60), words(700), PASSAGE, PASSAGE, words(30) + " " + PASSAGE + "\n" + words(30), PASSAGE[:250] + words(40),
    "a" * 3000, "ab " * 500, "Ünï  çodé 　 \x00 ▁x▁ <|endoftext|> <s>  ", "one.\nTwo, three\n\n four \n", words(80) + "\n" + words(80) + "\n" + words(9),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with null ids, repeated rows and columns named like the operators' own."""
    rows = [(i if i % 7 else None, t, None, "s", None, "k", "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], rows[3]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def pairs(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_token_counts_equal_the_tokenizer(docs, pairs):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=token_counts.tokenizer_path(token_counts.MODEL))
    got = token_counts.token_counts(docs, token_counts.tokenizer_path(token_counts.MODEL), limit=100)
    want = Counter((i, len(t.encode()), n := len(model.encode(t)), n > 100) for i, t in pairs)
    assert Counter(map(tuple, got.collect())) == want


def test_packing_gives_back_the_ids_without_gaps(docs, pairs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.tokenizer_path(packing.VOCABULARY))
    rows = packing.pack_documents(docs).collect()
    want = Counter()
    for doc_id, text in pairs:
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for k, (start, n) in enumerate(packing.pieces(len(ids), 1024)):
            want[doc_id, k, start, n, zlib.crc32(ids[start : start + n].tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in sequences.values():
        ends = np.cumsum([n for _, n in sorted(placed)])
        assert [at for at, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_full_bins_close_first():
    bins = packing.OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 7, 8, 4, 2)] == [(0, 0), (1, 0), (2, 0), (0, 6), (2, 8)]


def test_quality_rules_count_and_reject(docs, pairs):
    got = {(r.doc_id, r.n_words, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in quality_rules.quality_rules(docs).collect()}
    want = set()
    for doc_id, text in pairs:
        split = re.findall("[^\x20\x09-\x0d]+", text)
        windows = [tuple(split[k : k + 3]) for k in range(len(split) - 2)]
        times = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)})
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
        want.add((doc_id, len(split), len(lines) - len(set(lines)), repeated, len(split) < 50 or 100 * repeated > 50 * len(split)))
    assert got == want
    # made-up words of all letters compress like prose, those of six letters are too repetitive
    varied = " ".join("".join(random.choice(list("abcdefghijklmnopqrstuvwxyz"), 5)) for _ in range(300))
    kept = {r.text for r in quality_rules.keep_good(docs.withColumn("text", F.when(F.col("text") == TEXTS[3], varied).otherwise(F.col("text")))).collect()}
    assert varied in kept and TEXTS[4] not in kept and not kept & {"", None, "a" * 3000, "ab " * 500}


def test_repeated_strings_go_as_by_brute_force(docs, pairs):
    seen = Counter(t.encode()[k : k + 200] for _, t in pairs for k in range(len(t.encode()) - 199))
    want = Counter()
    for doc_id, text in pairs:
        raw = text.encode()
        covered = {k + j for k in range(len(raw) - 199) if seen[raw[k : k + 200]] > 1 for j in range(200)}
        want[doc_id, len(covered), bytes(b for k, b in enumerate(raw) if k not in covered)] += 1
    got = suffix_dedup.remove_repeated_strings(docs, 5).select("doc_id", "n_removed", "kept")
    assert Counter((r[0], r[1], bytes(r[2])) for r in got.collect()) == want


def test_segments_of_a_common_anchor_are_compared_by_hash(spark, monkeypatch):
    own = np.random.default_rng(12)
    passage, *around = (" ".join("".join(own.choice(list("abcdefghij"), 5)) for _ in range(n)) for n in (50, *[30] * 40))
    # each passage stands between two characters of its own, so that no copies go on beside it
    around = [f"{text}{chr(65 + k // 2)}" if k % 2 == 0 else f"{chr(65 + k // 2)}{text}" for k, text in enumerate(around)]
    texts = [a + passage + b for a, b in zip(around[::2], around[1::2], strict=True)]
    rows = spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id long, text string").repartition(5)
    want = {(i, len(texts[i]) - len(passage), around[2 * i] + around[2 * i + 1]) for i in range(20)}
    for most in (suffix_dedup.COMPARED_SEGMENTS, 3):
        monkeypatch.setattr(suffix_dedup, "COMPARED_SEGMENTS", most)
        got = suffix_dedup.remove_repeated_strings(rows).filter("doc_id < 99").collect()
        assert {(r.doc_id, len(r.kept), bytes(r.kept).decode()) for r in got} == want


def test_repeated_chunks_stay_once(docs):
    texts = [r.text for r in chunk_dedup.remove_repeated_chunks(docs.filter("doc_id > 2")).collect()]
    inner = PASSAGE[150:-150]
    assert sum(inner in t for t in texts) <= 2  # rows that are equal in id and text count as one document
    assert any(inner[:60] in t for t in texts) and TEXTS[4] in texts


def test_near_duplicates_equal_all_pairs(spark):
    base = words(200).split()
    rows = [(i, " ".join([*base[:k], "new", *base[k + 1 :]])) for i, k in enumerate(range(5, 200, 4))]
    rows += [(100 + i, words(40)) for i in range(20)] + [(200, None), (201, " "), (None, ""), (202, "Same WORDS"), (203, "same words")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    value = {r.doc_id: int(r.fingerprint, 16) for r in got}
    ids = [i for i in value if i is not None]
    reach = {i: i for i in ids}
    for _ in ids:
        reach = {i: min(reach[j] for j in ids if (value[i] ^ value[j]).bit_count() <= 2) for i in ids}
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == reach
    assert value[202] == value[203] == xxhash.xxh64_intdigest("same words", 42) and value[200] == 0


def test_benchmark_items_are_found_and_others_left(spark):
    item, near = words(40), words(40)
    changed = near.split()
    changed[20] = "other"
    items = spark.createDataFrame([(1, item), (2, near), (3, "two words"), (4, None)], "item_id long, text string")
    texts = [words(99) + " " + item.upper() + ", " + words(50), words(9) + " " + near, " ".join([words(30), *changed]), item[: len(item) // 2], "two words", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_matches(rows, items).collect()}
    assert {(0, 1), (1, 2), (4, 3)} <= set(got) <= {(0, 1), (1, 2), (2, 2), (4, 3)} and got[1, 2].first_word == 9
    assert {3, 5} <= {r.doc_id for r in decontamination.without_benchmark(rows, items).collect()} <= {2, 3, 5}


def test_personal_data_by_format_and_by_vote(spark):
    # made-up addresses, numbers and credentials
    key = "AKIA" + "A1B2C3D4E5F6G7H8"
    texts = ["x é a.b@c-d.e@f.g, 1.2.3.4.5.6.7.8 4111 1111 1111 1111", f'password=ab12cd34ef56 {key} token = "{"0a1b2c3d" * 5}"', "300.1.1.1 @@", None, "+1 (555) 123-4567"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert got[0].spans == "email:4:13,ip:19:26,ip:27:34"  # the digit before the card number makes it one of 17 digits
    assert [s.split(":")[0] for s in got[1].spans.split(",")].count("secret") == 3
    assert got[3].spans == "" and got[3].base_sha256 == hashlib.sha256(b"").hexdigest() and got[4].n_phone == 1
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[4] == "<PHONE>" and clean[3] is None and key not in clean[1]


def test_shards_number_their_rows_and_grow_into_the_new_one(docs):
    rows = sharding.shard_documents(docs).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert len(rows) == docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_quality_scores_on_held_out_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    scores = line_quality.document_quality_scores(spark, root)
    known = scores.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").filter("held_out")
    assert known.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9


def test_operators_take_empty_tables(spark, docs):
    none = docs.limit(0)
    for operator in (suffix_dedup.remove_repeated_strings, chunk_dedup.remove_repeated_chunks, simhash.near_duplicates,
                     packing.pack_documents, quality_rules.quality_rules, sharding.shard_documents, personal_data.find_personal_data):
        assert operator(none).count() == 0


def test_pipeline_keeps_columns_until_packing(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    docs = start = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == start.columns
    assert 0 < docs.count() < start.count()
    assert corpus_pipeline.run(spark, root).select("doc_id").distinct().count() == docs.count()


def test_personal_data_in_long_texts_equals_one_search(spark):
    # made-up addresses and keys, spread over several blocks
    text = "".join(f"é {'x' * (k % 37)} a{k}@x.org, 10.0.0.{k % 300}\n token ab{k:06d}cd99ef" for k in range(400))
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    want = [f"email:{m.start()}:{m.end()}" for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    want += [f"ip:{m.start()}:{m.end()}" for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if int(m[0].split(".")[3]) < 256]
    assert [s for s in row.spans.split(",") if s[0] in "ei"] == want and row.spans.count("secret") in (0, 400)


def test_every_part_of_a_text_over_one_chunk_is_judged():
    compressor, own = zstandard.ZstdCompressor(level=quality_rules.LEVEL), np.random.default_rng(8)
    prose, varied = (" ".join("".join(own.choice(list(letters), 5)) for _ in range(3000)) for letters in ("abcdefghij", "abcdefghijklmnopqrstuvwxyz"))
    noise = "".join(map(chr, own.integers(33, 127, 4090)))  # made-up random characters
    advert = "Buy one, get one free, only today at our shop. " * 88
    for text, bad in ((prose[:4096] + noise, 4090), (varied[:12288] + advert[:4090], 4090), (prose[:8192] + "\n", 0), (prose[:4097], 0)):
        ratio, share = quality_rules.compression(text.encode(), compressor)
        assert quality_rules.in_band(ratio, len(text)) and share == bad / len(text)


def test_equal_rows_keep_their_text_however_they_are_dealt(spark):
    own = np.random.default_rng(9)
    text, other = (" ".join("".join(own.choice(list("abcdefghij"), 5)) for _ in range(90)) for _ in range(2))
    rows = spark.createDataFrame([(1, text), (1, text), (None, other), (None, other)], "doc_id long, text string")
    for dealt in (rows.coalesce(1), rows.repartition(4)):
        got = Counter((r.doc_id, r.text) for r in chunk_dedup.remove_repeated_chunks(dealt).collect())
        assert got == {(1, text): 2, (None, other): 2}


def test_passages_of_fifty_words_seldom_stay_whole():
    own = np.random.default_rng(10)
    missed = 0
    for _ in range(500):
        passage, *around = (bytes(own.choice(list(b"abcdefghijklmnop     "), n).astype(np.uint8)) for n in (323, 400, 400, 400, 400))
        chunks = []
        for before, after in (around[:2], around[2:]):
            raw = before + passage + after
            cuts = [0, *chunk_dedup.cut_points(raw)]
            chunks.append({raw[a:b]: (a, b) for a, b in zip(cuts, cuts[1:], strict=False)})
        shared = [place for chunk, place in chunks[1].items() if chunk in chunks[0]]
        missed += not chunk_dedup.runs(shared, chunk_dedup.MIN_REPEAT)
    assert missed < 10


def test_benchmark_items_longer_than_the_document_are_found():
    own = np.random.default_rng(11)
    item = ["".join(own.choice(list("abcdefghij"), 5)) for _ in range(59)]
    items = decontamination.Items([(7, " ".join(item))])
    assert items.matches(" ".join(item[:-1])) == [(7, 0, 58, 54 / 55)]
    assert items.matches(" ".join(item[:40])) == []


def test_compression_rejects_bad_documents_and_keeps_good_ones(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(line_quality.held_out()).select("doc_id", "quality")
    judged = quality_rules.document_quality(spark, root).filter("NOT base_failed").join(labels, "doc_id")
    rejected = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg((~F.col("kept")).cast("int")).alias("share")).collect()}
    assert rejected[0] > 0.5 and rejected[1] < 0.02


def test_stages_leave_columns_of_any_name_alone(spark):
    # made-up address
    rows = [(1, "write to a.b@example.org now", "k", "b", "r"), (2, None, "k2", "b2", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key string, _blocks string, row string")
    assert sorted(map(tuple, simhash.one_of_each(docs).collect()), key=str) == sorted(rows, key=str)
    assert sorted(map(tuple, personal_data.redact(docs).collect()), key=str) == sorted(
        [(1, "write to <EMAIL> now", "k", "b", "r"), rows[1]], key=str)


def test_short_items_match_documents_that_hold_nothing_else(spark):
    docs = spark.createDataFrame([(1, "What is this?"), (2, "So what is this thing"), (3, ""), (None, "what IS this")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "what is this"), (8, "..."), (9, None)], "item_id long, text string")
    found = decontamination.benchmark_matches(docs, items).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 7, 0, 3, 1.0), (None, 7, 0, 3, 1.0)]
    assert {r.doc_id for r in decontamination.without_benchmark(docs, items).collect()} == {2, 3}


def test_training_takes_whole_documents(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "\n".join(["some words here."] * (5 + 400 * (i == 3)))) for i in range(40)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS quality")
    seen = []
    monkeypatch.setattr(line_quality.LineModel, "fit", lambda self, lines, labels: seen.extend(len(sizes) for _, sizes in lines) or self)
    line_quality.train(docs.withColumn("text", F.when(F.col("doc_id") == 5, F.repeat(F.lit("long "), 40_000)).otherwise(F.col("text"))), labels)
    assert max(seen) == 405
    monkeypatch.setattr(line_quality, "TRAINING_LINES", 60)
    seen.clear()
    line_quality.train(docs, labels)
    assert set(seen) == {5} and sum(seen) == 60


def test_votes_are_weighed_by_how_reliable_each_labeler_is():
    # two labelers that agree on 30 candidates, two that vote yes on half of all whatever these are
    counts = {pair | noise << 2: n for pair, n in ((3, 30), (0, 300)) for noise in range(4)}
    posterior = personal_data.vote_posteriors(counts)
    assert posterior[0b0011] > 0.5 > posterior[0b1100]  # a plain majority gives both the same answer


def test_local_phone_numbers_are_told_from_record_numbers(spark):
    # made-up phone, order and serial numbers; order numbers are written like phone numbers
    own = np.random.default_rng(13)
    number = ["-".join(str(own.integers(low, high)) for low, high in ((200, 999), (200, 999), (1000, 9999))) for _ in range(400)]
    lead = ["Call ", "my phone: ", "order ", "invoice no. "]
    texts = [lead[k % 4] + n + " today" for k, n in enumerate(number)] + [f"serial {own.integers(10**15, 10**16)} was read" for _ in range(200)]
    texts += ["+1 (555) 123-4567 or 10.20.30.140", "tel. 1 2 3", None]
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id for r in rows if "local_phone" in r.spans}
    assert found == {k for k in range(400) if k % 4 < 2}
    assert next(r.spans for r in rows if r.doc_id == 600) == "ip:21:33,phone:0:17"


def test_frequent_keys_join_like_others(spark):
    rows = spark.createDataFrame([(k if k < 1500 else 7, k) for k in range(3000)], "a long, b long")
    values = rows.groupBy("a").agg(F.count("*").alias("n_rows"), F.min("b").alias("least"))
    got = common.join_frequent(rows, values, "a").collect()
    assert sorted(map(tuple, got)) == sorted((r.a, r.b, r.a) for r in rows.collect())
    assert common.join_frequent(rows.limit(0), values.limit(0), "a").count() == 0


def test_line_marginals_equal_full_enumeration():
    own = np.random.default_rng(14)
    scores, change = own.normal(size=6), own.normal(size=(2, 2))
    weights, good = 0.0, np.zeros(6)
    for labels in itertools.product((0, 1), repeat=6):
        weight = np.exp(scores @ labels + sum(change[a, b] for a, b in itertools.pairwise(labels)))
        weights, good = weights + weight, good + weight * np.array(labels)
    assert np.allclose(line_quality.forward_backward(scores, change)[0], good / weights)
