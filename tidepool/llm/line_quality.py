"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. Its features describe the line and its neighbours,
and transition weights tie it to the label before. Training lines carry the
label of their document. A text's score is the mean probability that a line is
good, by forward-backward and weighted by length, put through a logistic
calibration learned on the same training documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import documents, map_texts

#: Labelled documents to learn from, and all their lines together; both bound what training holds in memory.
TRAINING_DOCUMENTS = 1500
TRAINING_LINES = 300_000
GOOD_SCORE = 0.7
ROUNDS = 80

_SPACE, _UPPER, _DIGIT, _SYMBOL, _STOP, _OTHER = range(6)
_CLASSES = np.full(256, _OTHER, np.uint8)
_CLASSES[list(b" \t\x0b\x0c\r")] = _SPACE
_CLASSES[ord("A") : ord("Z") + 1] = _UPPER
_CLASSES[ord("0") : ord("9") + 1] = _DIGIT
_CLASSES[list(b"#*$%&|<>!=+~^_\\{}[]@/")] = _SYMBOL
_CLASSES[list(b".,;:?'\"()-")] = _STOP
#: Own features of a line; those of the lines before and after follow, then a constant.
OWN = 11
FEATURES = 3 * OWN + 1


def line_features(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features and lengths of the lines of ``raw``."""
    lines = raw.split(b"\n")
    n = len(lines)
    sizes = np.array([len(line) for line in lines])
    data = np.frombuffer(b"".join(lines), np.uint8)
    owner = np.repeat(np.arange(n), sizes)
    counts = np.bincount(owner * 6 + _CLASSES[data], minlength=6 * n).reshape(n, 6) / np.maximum(sizes, 1)[:, None]
    own = np.zeros((n, OWN), np.float32)
    own[:, :5] = counts[:, [_SPACE, _UPPER, _DIGIT, _SYMBOL, _STOP]]
    seen: set[bytes] = set()
    for k, line in enumerate(lines):
        words = line.split()
        own[k, 5] = len(set(words)) / len(words) if words else 1.0
        own[k, 6] = line in seen
        seen.add(line)
    own[:, 7] = np.minimum(np.log1p(sizes) / 8, 1.5)
    own[:, 8] = sizes == 0
    own[:, 9] = counts[:, _SYMBOL] > 0.05
    own[:, 10] = counts[:, _UPPER] > 0.3
    edge = np.zeros((1, OWN), np.float32)
    before, after = np.concatenate([edge, own[:-1]]), np.concatenate([own[1:], edge])
    return np.concatenate([own, before, after, np.ones((n, 1), np.float32)], axis=1), sizes


def forward_backward(scores: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of each line's label, and expected label pairs, for one chain.

    ``scores`` has the log weight of good against bad for each line, ``change``
    those of the four label pairs.
    """
    n, (bad_bad, bad_good), (good_bad, good_good) = len(scores), *np.exp(change).tolist()
    odds = np.exp(np.clip(scores, -30, 30)).tolist()
    ahead, back = [0.0] * n, [0.5] * n  # each normalised to sum 1: the share of good
    ahead[0] = odds[0] / (1 + odds[0])
    for k in range(1, n):
        good = ahead[k - 1]
        up = ((1 - good) * bad_good + good * good_good) * odds[k]
        ahead[k] = up / (up + (1 - good) * bad_bad + good * good_bad)
    for k in range(n - 2, -1, -1):
        good, bad = back[k + 1] * odds[k + 1], 1 - back[k + 1]
        up, down = good_good * good + good_bad * bad, bad_good * good + bad_bad * bad
        back[k] = up / (up + down)
    a, b, o = np.array(ahead), np.array(back), np.array(odds)
    marginal = a * b / (a * b + (1 - a) * (1 - b))
    pairs = np.stack([1 - a[:-1], a[:-1]], 1)[:, :, None] * np.exp(change) * np.stack([1 - b[1:], b[1:] * o[1:]], 1)[:, None, :]
    return marginal, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


class LineModel:
    """Weights of the random field and of the final calibration."""

    def __init__(self) -> None:
        self.weights = np.zeros(FEATURES)
        self.change = np.zeros((2, 2))
        self.slope, self.offset = 1.0, 0.0

    def goodness(self, raw: bytes) -> float:
        """The length-weighted mean probability of good lines; empty lines weigh as one byte."""
        return self._mean_goodness(*line_features(raw))

    def _mean_goodness(self, features: np.ndarray, sizes: np.ndarray) -> float:
        marginal, _ = forward_backward(features @ self.weights, self.change)
        return float(np.average(marginal, weights=sizes + 1))

    def score(self, text: str) -> float:
        """The probability that ``text`` is of good quality."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.goodness(text.encode()) + self.offset, -30, 30))))

    def fit(self, lines: list[tuple[np.ndarray, np.ndarray]], labels: list[int]) -> LineModel:
        """Learn from the features and lengths of each document's lines.

        Maximise the likelihood of the line labels by gradient steps scaled to each weight (Adam).
        """
        chains = [features for features, _ in lines]
        if not chains:
            return self
        labels = np.array(labels, float)
        # both labels count the same, and a document counts the same however long
        share = np.where(labels > 0, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
        ends = np.cumsum([len(c) for c in chains])
        rows, mean, rate = np.concatenate(chains), np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)
        for step in range(1, ROUNDS + 1):
            slope, pairs = np.zeros(len(rows)), np.zeros((2, 2))
            scores = rows @ self.weights
            for end, chain, label, weight in zip(ends, chains, labels, share, strict=True):
                marginal, expected = forward_backward(scores[end - len(chain) : end], self.change)
                slope[end - len(chain) : end] = weight * (label - marginal) / len(chain)
                pairs -= weight * expected / len(chain)
                pairs[int(label), int(label)] += weight * (len(chain) - 1) / len(chain)
            slopes = np.concatenate([slope @ rows - 1e-4 * self.weights, pairs.ravel() - 1e-3 * self.change.ravel()])
            mean, rate = 0.9 * mean + 0.1 * slopes, 0.99 * rate + 0.01 * slopes**2
            move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(rate / (1 - 0.99**step)) + 1e-8)
            self.weights += move[:FEATURES]
            self.change += move[FEATURES:].reshape(2, 2)
        self._calibrate(np.array([self._mean_goodness(*document) for document in lines]), labels)
        return self

    def _calibrate(self, goodness: np.ndarray, labels: np.ndarray) -> None:
        """Logistic regression of the labels on the mean goodness, by Newton steps with a weak prior."""
        x, beta = np.stack([goodness, np.ones(len(goodness))], axis=1), np.zeros(2)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (labels - p) - 0.1 * beta)
        self.slope, self.offset = beta.tolist()


def held_out() -> Column:
    """Whether a document is kept from training: a quarter, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Learn from at most TRAINING_DOCUMENTS labelled documents that are not held out, in order of a hash of their ids.

    Documents are taken whole. One that would bring the lines over TRAINING_LINES is passed over.
    """
    known = labels.filter(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality").dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    n_lines = F.length("text") - F.length(F.translate("text", "\n", "")) + 1
    sizes = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", F.coalesce(n_lines, F.lit(1)).alias("n"))
    fitting, total = [], 0
    for r in sizes.groupBy("doc_id").agg(F.sum("n").alias("n")).orderBy(F.xxhash64("doc_id"), "doc_id").collect():
        if total + r.n <= TRAINING_LINES:
            fitting.append(r.doc_id)
            total += r.n
    chosen = chosen.filter(F.col("doc_id").isin(fitting))

    def rows(ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
        lines = [line_features(text.encode()) for text in texts]
        columns = [pa.array([part.astype(kind).tobytes() for part in parts], pa.binary()) for parts, kind in zip(zip(*lines, strict=True), ("<f4", "<i8"), strict=True)]
        return pa.record_batch([pa.array(ids, pa.int64()), *columns], names=["doc_id", "features", "sizes"])

    # a line's features have a fixed size, however long it is
    sample = map_texts(docs.join(F.broadcast(chosen.select("doc_id")), "doc_id"), rows, "doc_id long, features binary, sizes binary")
    known = sample.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect()
    lines = [(np.frombuffer(r.features, "<f4").reshape(-1, FEATURES), np.frombuffer(r.sizes, "<i8")) for r in known]
    return LineModel().fit(lines, [r.quality for r in known])


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (higher is better) and ``predicted`` (1 from GOOD_SCORE on) of every whole text.

    A null text counts as empty, which has one empty line and a score like any
    other. Repeated rows are scored each; a null ``doc_id`` is not held out.
    """

    def rows(ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(ids, pa.int64()), pa.array([model.score(t) for t in texts], pa.float64())], names=["doc_id", "score"])

    scored = map_texts(docs, rows, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A learned quality score for every document."""
    docs = documents(spark, sf_dir)
    return score_quality(docs, train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
