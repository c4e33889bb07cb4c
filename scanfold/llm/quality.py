"""Quality scores of documents, learned from labels.

Every text becomes a few statistics of its characters, words and lines. Random Fourier features turn
ridge regression on them into a close match of regression with a Gaussian kernel: the squares and
products of features are summed in each partition, and the sums are solved once. Isotonic regression then
makes the scores the chance of a good document; it learns from scores of rows that the solution for the
other half of the rows gives, so it corrects what happens on new documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.llm.columns import append_columns, fold
from scanfold.session import run_dir

FEATURES, WIDTH, RIDGE, BINS = 256, 3.0, 1.0, 1000
#: Kinds of bytes that are counted: capitals, small letters, digits, usual marks, white space, symbols, beyond ASCII.
KINDS = b"AaD.W#X"
KIND_OF = bytes(
    ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 else ord("D") if 48 <= b <= 57
    else ord(".") if b in b".,;:'\"?-()" else ord("W") if b in b" \t\r\n" else ord("#") if b < 128 else ord("X")
    for b in range(256)
)


def statistics(text: str | None) -> list[float]:
    """Shares of the kinds of bytes, and sizes and repetition of words and lines."""
    content = (text or "").encode("utf-8", "replace")
    kinds = content.translate(KIND_OF)
    size = max(1, len(content))
    words, lines = content.split(), [line for line in content.split(b"\n") if line.strip()]
    pairs = set(zip(words, words[1:]))
    plain = sum(map(bytes.isalpha, words))
    return [
        *(kinds.count(kind) / size for kind in KINDS),
        kinds.count(b"A") / max(1, kinds.count(b"A") + kinds.count(b"a")),
        np.log1p(len(words)), np.log1p(len(lines)), np.log1p(size / max(1, len(words))), np.log1p(max(map(len, words), default=0)),
        len(set(words)) / max(1, len(words)), (len(pairs) + 1) / max(1, len(words)), len(set(lines)) / max(1, len(lines)), plain / max(1, len(words)),
    ]


def fourier(values: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised rows, always by the same random directions, and a constant."""
    random = np.random.default_rng(7)
    directions = random.normal(0, 1 / WIDTH, (values.shape[1], FEATURES))
    turned = np.clip((values - centre) / scale, -6, 6) @ directions + random.uniform(0, 2 * np.pi, FEATURES)
    return np.hstack([np.cos(turned) * np.sqrt(2 / FEATURES), np.ones((len(values), 1))])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _normal_sums(rows: DataFrame, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """For each half of the rows, the sums of products of features with one another and with the label."""
    width = FEATURES + 1

    def add(batches):
        sums = np.zeros((2, width, width + 1))
        for batch in batches:
            features = fourier(_matrix(batch.column(0)), centre, scale)
            labelled = np.hstack([features, batch.column(1).to_numpy(zero_copy_only=False).astype(float)[:, None]])
            half = batch.column(2).to_numpy(zero_copy_only=False)
            for side in (0, 1):
                sums[side] += features[half == side].T @ labelled[half == side]
        yield pa.record_batch([pa.array([sums.tobytes()])], names=["sums"])

    def merge(batches):
        sums = np.zeros(2 * width * (width + 1))
        for batch in batches:
            for value in batch.column(0):
                sums += np.frombuffer(value.as_py())
        yield pa.record_batch([pa.array([sums.tobytes()])], names=["sums"])

    parts = rows.select("stats", "label", "half").mapInArrow(add, "sums binary").repartition(8).mapInArrow(merge, "sums binary")
    return sum(np.frombuffer(row["sums"]) for row in parts.collect()).reshape(2, width, width + 1)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rising values nearest to ``values`` by weighted squares (neighbours that fall are pooled)."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, n, i), (b, m, j) = pools[-2:]
            pools[-2:] = [[(a * n + b * m) / (n + m), n + m, i + j]]
    return np.repeat([pool[0] for pool in pools], [int(pool[2]) for pool in pools])


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """``key`` and ``score`` for every row of ``docs``: the chance from 0 to 1 that ``label`` is 1.

    Learns from all rows of ``labels`` whose ``label`` is 0 or 1 and whose text is in ``docs``. A null text
    counts as empty. Without any usable label every score is 0.5.
    """
    path = run_dir(docs.sparkSession, "quality")
    make = lambda: lambda texts: [pa.array([statistics(value) for value in texts.to_pylist()], pa.list_(pa.float64()))]
    append_columns(docs.select(key, text), text, "stats array<double>", make).drop(text).write.parquet(path)
    stats = docs.sparkSession.read.parquet(path)
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
    rows = stats.join(known, stats[key] == known["key"]).select("stats", "label", F.pmod(F.xxhash64("key"), F.lit(2)).alias("half"))
    spread = rows.select(F.posexplode("stats")).groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).orderBy("pos").collect()
    if not spread:
        return stats.select(key, F.lit(0.5).alias("score"))
    centre, scale = np.array([r[1] for r in spread]), np.array([max(r[2], 1e-6) for r in spread])
    sums = _normal_sums(rows, centre, scale)
    solve = lambda part: np.linalg.solve(part[:, :-1] + RIDGE * np.eye(FEATURES + 1), part[:, -1])
    other, whole = [solve(sums[1]), solve(sums[0])], solve(sums.sum(0))

    def place(values):
        return np.clip((values + 0.5) / 2 * BINS, 0, BINS - 1).astype(np.int64)

    def judge(batches):
        for batch in batches:
            features = fourier(_matrix(batch.column(0)), centre, scale)
            half = batch.column(2).to_numpy(zero_copy_only=False)
            yield pa.record_batch([pa.array(place(np.where(half == 0, features @ other[0], features @ other[1]))), batch.column(1)], names=["bin", "label"])

    bins = rows.mapInArrow(judge, "bin long, label double").groupBy("bin").agg(F.avg("label"), F.count("label")).orderBy("bin").collect()
    rates = isotonic(np.array([r[1] for r in bins]), np.array([r[2] for r in bins]))
    chances = np.interp(np.arange(BINS), [r[0] for r in bins], rates)

    def final():
        return lambda column: [pa.array(chances[place(fourier(_matrix(column), centre, scale) @ whole)])]

    return append_columns(stats, "stats", "score double", final).select(key, "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by labels outside the held-out third."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(fold("doc_id", 3) != 1)
    scored = score_quality(spark.read.parquet(f"{root}/documents.parquet"), labels)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
