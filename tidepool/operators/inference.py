"""Batch inference with pluggable models, and chat request assembly.

Models are passed as ``load_model`` callables and loaded inside iterator
pandas UDFs, so each Python worker task loads a model once and reuses it for
all of its Arrow batches. Rows with null input are not sent. A failing call
is kept as a row with an error message instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_SYSTEM_MESSAGE = "You are a helpful assistant."

RESULT = T.StructType([T.StructField("text", T.StringType()), T.StructField("error", T.StringType())])
MESSAGE = T.StructType([T.StructField("role", T.StringType()), T.StructField("content", T.StringType())])


def classify_text(df: DataFrame, text_col: str, load_model: Callable[[], Callable], out: str = "label",
                  batch_size: int = 64) -> DataFrame:
    """Add the top label of a classifier for every non-null text.

    ``load_model()`` returns a function from a list of texts to one ranked
    list of ``(label, score)`` per text; the first entry's label is kept.
    Texts are sent exactly as stored, in batches of ``batch_size``.
    """

    @F.pandas_udf(T.StringType())
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model()
        for texts in batches:
            labels = [None] * len(texts)
            idx = [i for i, t in enumerate(texts) if t is not None]
            for lo in range(0, len(idx), batch_size):
                part = idx[lo:lo + batch_size]
                ranked = model([texts.iloc[i] for i in part])
                for i, r in zip(part, ranked):
                    labels[i] = None if not r else str(r[0][0])
            yield pd.Series(labels, dtype=object)

    return df.withColumn(out, classify(F.col(text_col)))


def _first(completions) -> str | None:
    """The first of a model's completions, which may also be a single one."""
    first = completions[0] if isinstance(completions, (list, tuple)) else completions
    return None if first is None else str(first)


def _generator_udf(load_model: Callable[[], Callable], max_tokens: int, params: dict, as_messages: bool, batch_size: int | None):
    def alone(model: Callable, value) -> tuple[str | None, str | None]:
        try:
            if batch_size is None:
                return _first(model(value, max_tokens=max_tokens, **params)), None
            return _first(model([value], max_tokens=max_tokens, **params)[0]), None
        except Exception as exc:  # a failed call is reported on its row
            return None, f"{type(exc).__name__}: {exc}"

    def together(model: Callable, values: list) -> list[tuple[str | None, str | None]]:
        if len(values) > 1:
            try:
                completions = model(values, max_tokens=max_tokens, **params)
                if len(completions) == len(values):
                    return [(_first(c), None) for c in completions]
            except Exception:  # one bad input fails the whole call: find it by single calls
                pass
        return [alone(model, value) for value in values]

    @F.pandas_udf(RESULT)
    def generate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = load_model()
        for inputs in batches:
            results = [(None, None)] * len(inputs)
            sent = [i for i, value in enumerate(inputs) if value is not None]
            for lo in range(0, len(sent), batch_size or 1):
                part = sent[lo:lo + (batch_size or 1)]
                values = [inputs.iloc[i] for i in part]
                if as_messages:
                    values = [[{"role": m["role"], "content": m["content"]} for m in value] for value in values]
                for i, result in zip(part, together(model, values)):
                    results[i] = result
            yield pd.DataFrame(results, columns=["text", "error"], dtype=object)

    return generate


def generate_text(df: DataFrame, prompt_col: str, load_model: Callable[[], Callable], max_tokens: int = 512,
                  out: str = "answer", error: str = "error", batch_size: int | None = None, **params) -> DataFrame:
    """Add a generator's first completion of every non-null prompt, or the error it raised.

    ``load_model()`` returns ``generate(prompt, max_tokens=..., **params)``
    giving a list of completions (or one completion). With ``batch_size`` it
    gets a list of up to that many prompts instead and gives as many results. If
    such a call fails, each of its prompts is sent again alone, so that only
    those that fail by themselves have an error.
    """
    udf = _generator_udf(load_model, max_tokens, params, as_messages=False, batch_size=batch_size)
    res = df.withColumn("_res", udf(F.col(prompt_col)))
    return res.withColumn(out, F.col("_res.text")).withColumn(error, F.col("_res.error")).drop("_res")


def chat_complete(df: DataFrame, messages_col: str, load_model: Callable[[], Callable], max_tokens: int = 128,
                  out: str = "reply", error: str = "error", batch_size: int | None = None, **params) -> DataFrame:
    """Add a chat model's first completion for every message list, or the error it raised.

    ``load_model()`` returns ``chat(messages, max_tokens=..., **params)``
    where ``messages`` is a list of ``{"role", "content"}`` dicts. With
    ``batch_size`` it gets a list of message lists, as in ``generate_text``.
    """
    udf = _generator_udf(load_model, max_tokens, params, as_messages=True, batch_size=batch_size)
    res = df.withColumn("_res", udf(F.col(messages_col)))
    return res.withColumn(out, F.col("_res.text")).withColumn(error, F.col("_res.error")).drop("_res")


def chat_requests(turns: DataFrame, system_message: str = DEFAULT_SYSTEM_MESSAGE, conv: str = "conv_id",
                  turn: str = "turn", role: str = "role", content: str = "content",
                  max_history: int | None = None) -> DataFrame:
    """For every user turn, the messages a chat model receives.

    ``messages`` starts with the system message (the conversation's own
    turn-0 system content when it has one, else ``system_message``) and
    continues with every turn from 1 up to this one, in order, skipping
    turns without content. Roles are lower-cased; exact repeats count once.
    The history is a running ``collect_list`` over each conversation's
    turns, so no row pairs are formed. ``max_history`` keeps only the last
    that many history messages after the system message.
    """
    # rows equal in (conv, turn) are exact copies: a distinct removes them
    t = turns.select(conv, turn, F.lower(role).alias("role"), content).distinct()
    upto = Window.partitionBy(conv).orderBy(turn).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    entry = F.when((F.col(turn) >= 1) & F.col(content).isNotNull(), F.struct(F.col("role"), F.col(content).alias("content")))
    own_system = F.when((F.col(turn) == 0) & (F.col("role") == "system"), F.col(content))
    staged = t.select(
        conv, turn, "role", content,
        F.collect_list(entry).over(upto).alias("_history"),
        F.first(own_system, ignorenulls=True).over(upto).alias("_system"),
    )
    system = F.struct(F.lit("system").alias("role"), F.coalesce("_system", F.lit(system_message)).alias("content"))
    history = F.col("_history")
    if max_history is not None:
        if max_history < 0:
            raise ValueError("max_history must not be negative")
        history = F.when(F.size(history) > max_history, F.slice(history, -max_history, max_history)).otherwise(history) \
            if max_history > 0 else F.slice(history, 1, 0)
    messages = F.concat(F.array(system), history)
    return staged.filter((F.col("role") == "user") & F.col(content).isNotNull()).select(
        conv, turn, messages.cast(T.ArrayType(MESSAGE)).alias("messages"), F.size(messages).cast("int").alias("n_messages")
    )
