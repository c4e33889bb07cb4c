"""Toxic spans and document scores by a linear-chain conditional random field.

Labels say which documents are toxic. Words that are far more common in toxic documents than in others
label the tokens of toxic documents, and the field learns from those tokens: what a word, the start of a
word and the previous token's tag say about a token. Forward-backward sums give the chance that each token is
toxic. Their largest value, sum and mean become a document's score; runs of likely tokens are its spans.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.llm.columns import Memo, append_columns, fold, hashed_share

BUCKETS = 1 << 18
WORDS = re.compile(r"[^\W_]+")
#: A word marks toxic tokens if it is in this share of toxic documents and so many times as common there.
LEAST_SHARE, LEAST_RATIO = 0.004, 8.0
ROUNDS, RATE, DECAY = 30, 0.5, 1e-4

START = 5


def _hash(part: str) -> int:
    return zlib.crc32(part.encode("utf-8", "replace")) % BUCKETS


#: The buckets of a word and of its first letters, in one number.
_buckets = Memo(lambda word: _hash(word) * BUCKETS + _hash(word[:START] + "*"))


def tokens(text: str | None) -> np.ndarray:
    """A number for every word of a text."""
    words = WORDS.findall((text or "").lower())
    return np.fromiter(map(_buckets.__getitem__, words), np.int64, len(words))


@dataclass
class Field:
    """Weights of words and of their starts, of any token (``bias``), and of tags in a row."""

    words: np.ndarray
    bias: float
    steps: np.ndarray

    @classmethod
    def new(cls) -> Field:
        return cls(np.zeros((2, BUCKETS)), -4.0, np.zeros((2, 2)))

    def sums(self, found: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Buckets, chances, and forward and backward odds of all tokens of several texts, one after another.

        Each text is a chain; all advance together, the longest first, so a step is one array operation.
        """
        sizes = np.array(list(map(len, found)))
        starts = np.cumsum(sizes) - sizes
        buckets = np.stack(np.divmod(np.concatenate([*found, np.empty(0, np.int64)]), BUCKETS))
        odds = np.exp(np.clip(self.words[0][buckets[0]] + self.words[1][buckets[1]] + self.bias, -20, 20))
        (clean, rise), (fall, stay) = np.exp(self.steps)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        active = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), "right")
        forward, backward = odds.copy(), np.ones_like(odds)
        for at in range(1, len(active)):
            now = starts[: active[at]] + at
            last = forward[now - 1]
            forward[now] *= (rise + stay * last) / (clean + fall * last)
        for at in range(len(active) - 2, -1, -1):
            now = starts[: active[at + 1]] + at
            later = odds[now + 1] * backward[now + 1]
            backward[now] = (fall + stay * later) / (clean + rise * later)
        chances = forward * backward / (1 + forward * backward)
        return buckets, chances, np.roll(forward, 1), odds * backward

    def chances(self, found: list[np.ndarray]) -> list[np.ndarray]:
        """The chance of every token of several texts to be toxic."""
        return np.split(self.sums(found)[1], np.cumsum(list(map(len, found)))[:-1])


def learn_field(found: list[np.ndarray], tags: list[np.ndarray]) -> Field:
    """Fit a field to tagged texts by gradient steps (Adagrad) on the likelihood of all tags."""
    field, truth = Field.new(), np.concatenate(tags).astype(float)
    inner = np.ones(len(truth), bool)
    inner[np.cumsum([0, *map(len, found[:-1])])] = False
    pairs = np.stack([np.where(a, truth, 1 - truth)[inner] for a in (0, 1)])
    earlier = np.roll(truth, 1)[inner]
    seen = np.array([[(a == earlier) @ pairs[b] for b in (0, 1)] for a in (0, 1)])
    size_words, size_steps = np.full(field.words.shape, 1e-8), np.full((2, 2), 1e-8)
    for _ in range(ROUNDS):
        buckets, chances, last, later = field.sums(found)
        slope = np.stack([np.bincount(row, truth - chances, BUCKETS) for row in buckets]) - DECAY * field.words
        step = np.exp(field.steps)
        joint = np.array([[np.full(inner.sum(), step[0, 0]), step[0, 1] * later[inner]], [step[1, 0] * last[inner], step[1, 1] * last[inner] * later[inner]]])
        field.bias += 0.5 * np.sign((truth - chances).sum()) * min(1.0, abs((truth - chances).sum()) / (1 + truth.sum()))
        turn = seen - (joint / joint.sum((0, 1))).sum(2) - DECAY * field.steps
        size_words += slope**2
        size_steps += turn**2
        field.words += RATE * slope / np.sqrt(size_words)
        field.steps += 0.2 * RATE * turn / np.sqrt(size_steps)
    return field


def summary(chances: np.ndarray) -> list[float]:
    """What a document's score sees of its tokens' chances, and a constant."""
    if not len(chances):
        return [0.0, 0.0, 0.0, 1.0]
    return [float(chances.max()), float(np.log1p(chances.sum())), float(np.log1p(100 * chances.mean())), 1.0]


def fit_logistic(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a small ridge."""
    solution = np.zeros(rows.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(rows @ solution, -30, 30)))
        slope = rows.T @ (weights * (labels - chance)) - 0.1 * solution
        curve = (rows * (weights * chance * (1 - chance))[:, None]).T @ rows + 0.1 * np.eye(len(solution))
        solution += np.linalg.solve(curve, slope)
    return solution


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 1500, key: str = "doc_id", text: str = "text", label: str = "toxic") -> tuple[Field, np.ndarray]:
    """A field and the weights of a document's summary, from about ``rows`` toxic and as many other documents.

    The documents are chosen by a hash of ``key``; all are taken where there are fewer. Without any toxic
    or any other document the scores say how common toxic ones are.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    shares = {value: min(1.0, rows / max(1, counts.get(value, 0))) for value in (0, 1)}
    chosen = known.where(F.when(F.col("label") == 1, hashed_share("key", shares[1], "toxic")).otherwise(hashed_share("key", shares[0], "toxic")))
    make = lambda: lambda texts: [pa.array([tokens(value) for value in texts.to_pylist()], pa.list_(pa.int64()))]
    near = docs.where(hashed_share(key, max(shares.values()), "toxic")).select(key, text)
    table = append_columns(near.join(chosen, near[key] == chosen["key"]).select("key", text, "label"), text, "tokens array<long>", make).orderBy("key").select("tokens", "label").toArrow()
    found = [row.values.to_numpy() for row in table["tokens"]]
    toxic = table["label"].to_numpy().astype(bool)
    if not toxic.any() or toxic.all():
        return Field.new(), np.array([0.0, 0.0, 0.0, 4.0 if toxic.any() else -4.0])
    distinct = {f.tobytes(): (np.unique(f // BUCKETS), t) for f, t in zip(found, toxic)}.values()
    holders = [np.bincount(np.concatenate([words for words, t in distinct if t == side]), minlength=BUCKETS) for side in (False, True)]
    rates = [(n + 0.5) / (1 + (toxic == side).sum()) for n, side in zip(holders, (False, True))]
    marks = (holders[1] >= max(3, LEAST_SHARE * toxic.sum())) & (rates[1] >= LEAST_RATIO * rates[0])
    kept = [i for i, f in enumerate(found) if len(f)]
    field = learn_field([found[i] for i in kept], [marks[found[i] // BUCKETS] & toxic[i] for i in kept])
    weights = np.where(toxic, 1 / shares[1], 1 / shares[0])
    summaries = np.array([summary(c) for c in field.chances(found)])
    return field, fit_logistic(summaries, toxic.astype(float), weights / weights.mean())


def toxic_ranges(text: str, chances: np.ndarray) -> list[dict]:
    """``start, end`` in characters (exclusive) of runs of words that are likelier toxic than not."""
    likely = chances >= 0.5
    if not likely.any():
        return []
    places = [match.span() for match in WORDS.finditer(text.lower())]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], likely, [0]])))
    return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(edges[::2], edges[1::2])]


def mark_toxic(docs: DataFrame, model: tuple[Field, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the chance from 0 to 1 that a whole text is toxic, and its ``toxic_spans``.

    A null text counts as empty; its score is that of a text without toxic words. Existing columns of
    these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def make():
        field, weights = shared.value

        def compute(texts):
            texts = texts.to_pylist()
            chances = field.chances([tokens(value) for value in texts])
            scores = 1 / (1 + np.exp(-np.clip(np.array([summary(c) for c in chances]) @ weights, -30, 30)))
            return [pa.array(scores), pa.array([toxic_ranges(t or "", c) for t, c in zip(texts, chances)], span)]

        return compute

    return append_columns(docs, text, "score double, toxic_spans array<struct<start:long,end:long>>", make)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(fold("doc_id", 5) != 0)
    marked = mark_toxic(docs, learn_toxicity(docs, labels))
    return marked.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
