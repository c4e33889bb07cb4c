"""Exact search for the largest inner products, with cover trees over queries and vectors.

A query goes to a block of vectors only if the covering radius of the block's group lets some vector there
reach the query's worst score so far, which starts with its best scores in a sample. In a block, one cover
tree indexes the vectors and one the queries. Both are walked together: for nodes with centres ``q`` and
``x`` and covering radii ``r`` and ``s`` no pair scores above ``q.x + |q| s + |x| r + r s``, so the pair of
nodes is dropped if every query below has ``k`` better scores.

All scores are inner products of whole numbers, which are exact up to 2 ** 53.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanfold.llm.columns import finite, lists, matrix, some_rows, usable_vectors
from scanfold.llm.cover_trees import SAMPLE, Best, Node, cover_tree, margin, place, search_blocks


def search(queries: np.ndarray, names: np.ndarray, least: np.ndarray, vectors: np.ndarray, ids: np.ndarray, tree: Node, k: int) -> Best:
    """Each query's ``k`` best scores among the vectors that reach its ``least``; the id in ``names`` is its own and does not count."""
    best = Best(len(queries), k)
    sizes, lengths = np.sqrt((queries**2).sum(1)), np.sqrt((vectors**2).sum(1))
    waiting = [(cover_tree(queries), tree)]
    while waiting:
        a, b = waiting.pop()
        bound = queries[a.centre] @ vectors[b.centre] + sizes[a.centre] * b.radius + lengths[b.centre] * a.radius + a.radius * b.radius
        bound += margin((sizes[a.centre] + a.radius) * (lengths[b.centre] + b.radius))
        if bound < np.maximum(least[a.rows], best.worst[a.rows]).min():
            continue
        if not a.children and not b.children:
            scores = queries[a.rows] @ vectors[b.rows].T
            scores[(scores < least[a.rows, None]) | (names[a.rows, None] == ids[b.rows])] = -np.inf
            best.add(a.rows, ids[b.rows], scores)
        elif b.children and (not a.children or b.radius >= a.radius):
            likely = sorted(b.children, key=lambda child: queries[a.centre] @ vectors[child.centre])
            waiting += [(a, child) for child in likely]
        else:
            waiting += [(child, b) for child in a.children]
    return best


def top_products(vectors: DataFrame, is_query: F.Column, k: int = 5, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` largest inner products of every query row with the other rows, ties to the smaller key.

    ``vector`` is an array of whole numbers; rows where the array, one of its numbers or the key is null, or
    whose length is not the most common one, take no part. Returns ``query_id, rank, key, score``, with fewer
    than ``k`` rows for a query if there are fewer vectors. Rows with the same key are as many vectors
    and at most one query, to which none of them is a candidate.
    """
    spark = vectors.sparkSession
    named = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    usable, _, total = usable_vectors(named.where("id is not null"), "vector")
    if not total:
        return spark.createDataFrame([], f"query_id long, rank int, `{key}` long, score long")
    sample = some_rows(usable.select("id", "vector"), SAMPLE, total).toArrow().sort_by("id").combine_chunks()
    known, known_ids = matrix(sample["vector"].combine_chunks()), sample["id"].to_numpy()
    placed, level = place(usable.select("id", "vector"), known, total)

    def send(batches):
        lengths = np.sqrt((level.centres**2).sum(1))
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                names, queries = part.column(0).to_numpy(), matrix(part.column(1))
                scores = queries @ known.T
                scores[names[:, None] == known_ids] = -np.inf
                best = Best(len(queries), k)
                best.add(np.arange(len(queries)), known_ids, scores)
                sizes = np.sqrt((queries**2).sum(1))[:, None]
                reach = queries @ level.centres.T + sizes * level.radii + margin(sizes * (lengths + level.radii))
                rows, blocks = level.visits(reach >= best.worst[:, None])
                yield pa.record_batch({"block": blocks, "id": names[rows], "vector": lists(queries[rows]), "least": best.worst[rows]})

    asked = usable.where("query").dropDuplicates(["id"]).select("id", "vector").mapInArrow(send, "block long, id long, vector array<double>, least double")

    def build(table):
        points = matrix(table["vector"].combine_chunks())
        return points, table["id"].to_numpy(), cover_tree(points)

    def answer(index, table):
        names = table["id"].to_numpy()
        best = search(matrix(table["vector"].combine_chunks()), names, table["least"].to_numpy(), *index, k)
        row, place = np.nonzero(best.scores > -np.inf)
        return pa.table({"query_id": names[row], "id": best.ids[row, place], "score": best.scores[row, place].astype(np.int64)})

    scored = search_blocks(placed, asked, int(level.blocks.sum()), build, answer, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


def in_steps(vector: str, steps: int) -> F.Column:
    """Every number in whole steps, of which one has ``steps``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others, in steps of 1/256."""
    table = spark.read.parquet(f"{root}/embeddings.parquet").where(finite("embedding"))
    return top_products(table.select("vec_id", in_steps("embedding", 256).alias("vector")), F.col("vec_id") % 50 == 0)
