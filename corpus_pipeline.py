"""From raw documents to token ids: the steps that prepare a corpus for training.

Each step takes the documents that the previous one kept, and its result is written before the next one
starts, so a lost executor costs no more than part of a step. All steps but the last return the columns of
the documents they get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.llm.benchmark_overlap import without_benchmark
from scanfold.llm.byte_bpe import encode_texts
from scanfold.llm.languages import UNKNOWN, learn_languages, mark_languages
from scanfold.llm.near_copies import without_near_copies
from scanfold.llm.secret_scan import without_secrets
from scanfold.session import run_dir

#: Tasks remember so many pieces of texts and their ids; executors still hold memory from the steps before.
REMEMBERED_PIECES = 1 << 17
#: Texts whose main language is less certain than this have none.
LEAST_CERTAIN = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters or without a main language, by a model of the labelled ones."""
    model = learn_languages(docs)
    named = docs.toDF(*(f"docs {name}" for name in docs.columns))
    marked = mark_languages(named, model, "docs text").where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_CERTAIN))
    return marked.select(*(F.col(f"`{name}`") for name in named.columns)).toDF(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document of the smallest id of each group of near copies."""
    return without_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts by a mark, and count the characters anew."""
    clean = without_secrets(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with where it comes from."""
    return encode_texts(docs, remembered=REMEMBERED_PIECES).select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("languages", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", hide_secrets),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all steps to the folder's documents and return the last one's result."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
