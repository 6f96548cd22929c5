import os

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tidepool.operators import inference as M
from tidepool.plans import chat as C
from tidepool.plans import feedback as FB
from tests.oracle import assert_same


def _loads_recorder(folder):
    """A load_model wrapper that records which task attempt loaded the model."""

    def record():
        ctx = TaskContext.get()
        attempt = ctx.taskAttemptId() if ctx else -1
        with open(os.path.join(folder, f"load-{attempt}-{os.getpid()}-{id(object())}"), "w"):
            pass
        return attempt

    return record


def made_up_sentiment(folder):
    """A stand-in sentiment classifier made up for the test: word lists decide."""

    def load():
        _loads_recorder(folder)()

        def classify(texts):
            out = []
            for t in texts:
                pos = sum(w in ("great", "love", "good") for w in t.lower().split())
                neg = sum(w in ("broken", "wrong", "missing", "bad") for w in t.lower().split())
                ranked = [("POSITIVE", 0.9), ("NEGATIVE", 0.1)] if pos >= neg else [("NEGATIVE", 0.8), ("POSITIVE", 0.2)]
                out.append(ranked)
            return out

        return classify

    return load


def made_up_generator():
    """A stand-in text generator made up for the test; it fails on prompts mentioning 'thitorur'."""

    def load():
        def generate(prompt, max_tokens=512, **params):
            if "thitorur" in prompt:
                raise RuntimeError("refused")
            return [f"{len(prompt)}:{max_tokens}:{params.get('temperature')}", "second"]

        return generate

    return load


def made_up_chat():
    """A stand-in chat model made up for the test: echoes the shape of its input."""

    def load():
        def chat(messages, max_tokens=128, **params):
            if messages[-1]["content"] == "":
                raise ValueError("empty")
            return [f"{len(messages)}|{messages[0]['content'][:10]}|{messages[-1]['content'][:10]}|{max_tokens}"]

        return chat

    return load


def _expected_label(text):
    pos = sum(w in ("great", "love", "good") for w in text.lower().split())
    neg = sum(w in ("broken", "wrong", "missing", "bad") for w in text.lower().split())
    return "POSITIVE" if pos >= neg else "NEGATIVE"


@pytest.mark.parametrize("batch_size", [1, 64])
def test_classify_feedback(spark, odd_root, scratch, batch_size):
    df = spark.read.parquet(f"{odd_root}/feedback.parquet")
    out = M.classify_text(df, "feedback", made_up_sentiment(scratch), batch_size=batch_size)
    rows = out.collect()
    assert len(rows) == df.count()
    assert out.columns == ["email", "feedback", "datetime", "label"]
    for r in rows:
        assert r.label == (None if r.feedback is None else _expected_label(r.feedback))
    attempts = [f.split("-")[1] for f in os.listdir(scratch)]
    assert len(attempts) == len(set(attempts))


def test_generate_text_records_failures(spark):
    df = spark.createDataFrame([(1, "hello"), (2, None), (3, "thitorur here"), (4, "")], "query_id long, prompt string")
    got = {r.query_id: (r.answer, r.error) for r in M.generate_text(df, "prompt", made_up_generator(), 512, temperature=0.2).collect()}
    assert got[1] == ("5:512:0.2", None)
    assert got[2] == (None, None)
    assert got[3][0] is None and "refused" in got[3][1]
    assert got[4] == ("0:512:0.2", None)


@pytest.mark.parametrize("batch_size", [1, 3, 100])
def test_batches_of_prompts_give_what_single_calls_give(spark, scratch, batch_size):
    def load():
        """A stand-in generator made up for the test: it takes lists, notes their lengths and fails on 'thitorur'."""
        single = made_up_generator()()

        def generate(prompts, **params):
            with open(os.path.join(scratch, "sizes"), "a") as out:
                out.write(f"{len(prompts)}\n")
            return [single(prompt, **params) for prompt in prompts]

        return generate

    prompts = [(i, None if i % 5 == 1 else ("thitorur" if i == 4 else "x" * i)) for i in range(20)]
    df = spark.createDataFrame(prompts, "query_id long, prompt string").coalesce(1)
    one = M.generate_text(df, "prompt", made_up_generator(), 64).collect()
    assert M.generate_text(df, "prompt", load, 64, batch_size=batch_size).collect() == one
    with open(os.path.join(scratch, "sizes")) as sizes:
        lengths = [int(n) for n in sizes]
    # 16 prompts; those of the failed call are sent once more
    assert sorted(lengths) == {1: [1] * 16, 3: [1] * 4 + [3] * 5, 100: [1] * 16 + [16]}[batch_size]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_chat_requests_match_sql(spark, data_root, which):
    root = f"{data_root}/{which}"
    assert_same(C.chat_requests(spark, root), root, C.CHAT_REQUESTS_SQL)


def test_chat_replies_match_requests(spark, odd_root):
    requests = {(r.conv_id, r.turn): r.messages for r in C.chat_requests(spark, odd_root).collect()}
    replies = C.chat_replies(spark, odd_root, made_up_chat()).collect()
    assert len(replies) == len(requests)
    for r in replies:
        msgs = requests[(r.conv_id, r.turn)]
        if msgs[-1]["content"] == "":
            assert r.reply is None and "empty" in r.error
        else:
            assert r.reply == f"{len(msgs)}|{msgs[0]['content'][:10]}|{msgs[-1]['content'][:10]}|128" and r.error is None


def test_chat_requests_small_case(spark):
    turns = spark.createDataFrame(
        [(1, 0, "System", "Be brief."), (1, 1, "User", "hi"), (1, 2, "assistant", None), (1, 3, "user", "again"),
         (1, 3, "user", "again"), (2, 2, "user", "gap {x}")],
        "conv_id long, turn int, role string, content string",
    )
    got = {(r.conv_id, r.turn): [(m.role, m.content) for m in r.messages] for r in M.chat_requests(turns).collect()}
    assert got == {
        (1, 1): [("system", "Be brief."), ("user", "hi")],
        (1, 3): [("system", "Be brief."), ("user", "hi"), ("user", "again")],
        (2, 2): [("system", "You are a helpful assistant."), ("user", "gap {x}")],
    }


def test_record_feedback_appends(spark, odd_root):
    name = "feedback_test_table"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    first = FB.record_feedback(spark, odd_root, table=name)
    assert_same(first, odd_root, FB.RECORD_FEEDBACK_SQL)
    n = first.count()
    assert FB.record_feedback(spark, odd_root, table=name).count() == 2 * n


def test_export_feedback_csv_round_trip(spark, odd_root, scratch):
    out = FB.export_feedback_csv(spark, odd_root, out_dir=f"{scratch}/csv")
    assert_same(out, odd_root, FB.EXPORT_FEEDBACK_CSV_SQL)
