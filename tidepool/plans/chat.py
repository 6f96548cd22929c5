"""Model jobs: feedback sentiment, answers to retrieval prompts, chat requests
and replies. Models are supplied by the caller as ``load_model`` callables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import inference as M
from tidepool.plans import retrieval as R
from tidepool.plans.schemas import load

ANSWER_MAX_TOKENS = 512
REPLY_MAX_TOKENS = 128


def classify_feedback_sentiment(spark: SparkSession, root: str, load_model) -> DataFrame:
    """Every feedback row with its text's top sentiment label."""
    return M.classify_text(load(spark, root, "feedback"), "feedback", load_model, out="label")


def answer_questions(spark: SparkSession, root: str, load_model, max_tokens: int = ANSWER_MAX_TOKENS,
                     index_dir: str | None = None, **params) -> DataFrame:
    """An answer (or error) for every question's retrieval prompt."""
    prompts = R.rag_prompts(spark, root, index_dir=index_dir)
    answered = M.generate_text(prompts, "prompt", load_model, max_tokens, out="answer", error="error", **params)
    return answered.select("query_id", "answer", "error")


def chat_requests(spark: SparkSession, root: str, system_message: str = M.DEFAULT_SYSTEM_MESSAGE) -> DataFrame:
    """The message list for every user turn."""
    return M.chat_requests(load(spark, root, "chat_turns"), system_message)


def chat_replies(spark: SparkSession, root: str, load_model, max_tokens: int = REPLY_MAX_TOKENS, **params) -> DataFrame:
    """A reply (or error) for every user turn, given its message list."""
    requests = chat_requests(spark, root)
    replied = M.chat_complete(requests, "messages", load_model, max_tokens, out="reply", error="error", **params)
    return replied.select("conv_id", "turn", "reply", "error")


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL, over views named like the tables; the tests compare.

CHAT_REQUESTS_SQL = """
WITH t AS (SELECT DISTINCT ON (conv_id, turn) conv_id, turn, lower(role) AS role, content FROM chat_turns),
s AS (SELECT conv_id, max(content) FILTER (WHERE turn = 0 AND role = 'system') AS sys FROM t GROUP BY conv_id),
u AS (SELECT conv_id, turn FROM t WHERE role = 'user' AND content IS NOT NULL)
SELECT u.conv_id, u.turn,
  list_concat([{'role': 'system', 'content': coalesce(s.sys, 'You are a helpful assistant.')}],
    coalesce((SELECT list({'role': h.role, 'content': h.content} ORDER BY h.turn) FROM t h
              WHERE h.conv_id = u.conv_id AND h.turn >= 1 AND h.turn <= u.turn AND h.content IS NOT NULL), [])) AS messages,
  CAST(1 + (SELECT count(*) FROM t h WHERE h.conv_id = u.conv_id AND h.turn >= 1 AND h.turn <= u.turn
            AND h.content IS NOT NULL) AS INTEGER) AS n_messages
FROM u LEFT JOIN s USING (conv_id)
"""
