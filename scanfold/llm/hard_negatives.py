"""Hard negatives: for an anchor and each of its positives, vectors of other labels that score almost as high.

Candidates get one more dimension that gives them all the same length. Large inner products with an anchor
are then small distances, so the covering radius of a cover-tree node bounds the scores below it from both
sides, at every level. The search takes the most promising node first, skips nodes whose bounds lie outside
all windows of the anchors or below what they found already, and computes the scores of leaves exactly.

All scores are inner products of whole numbers, which are exact up to 2 ** 53.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanfold.llm.columns import finite, lists, matrix, some_rows, usable_vectors
from scanfold.llm.cover_trees import SAMPLE, Best, Node, cover_tree, margin, place, search_blocks
from scanfold.llm.vector_search import in_steps
from scanfold.session import shared_dir


def augment(points: np.ndarray, square: float) -> np.ndarray:
    """The vectors with one more number, so that all have the squared length ``square``, which none exceeds."""
    return np.hstack([points, np.sqrt(np.maximum(square - (points**2).sum(1), 0))[:, None]])


def score_bounds(products: np.ndarray, sizes: np.ndarray, radius, square: float) -> tuple[np.ndarray, np.ndarray]:
    """The least and largest score of anchors with vectors within ``radius`` of a centre.

    ``products`` are the anchors' scores with the centre and ``sizes`` their lengths. The vectors lie on a sphere
    of squared radius ``square``, where a score follows from the distance alone.
    """
    both = sizes**2 + square
    away = np.sqrt(np.maximum(both - 2 * products, 0))
    spare = margin(both + sizes * radius + radius**2)
    low = np.maximum(products - sizes * radius, (both - (away + radius) ** 2) / 2)
    high = np.minimum(products + sizes * radius, (both - np.maximum(away - radius, 0) ** 2) / 2)
    return low - spare, high + spare


def descend(tree: Node, points: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchors: tuple, square: float, same: bool, k: int) -> Best:
    """For every window of every anchor, the ``k`` best scores in it, row by row of the anchors.

    ``anchors`` are their ids, labels and vectors, and the windows' lower and upper ends as matrices.
    ``points`` are augmented. Candidates have the anchor's label if ``same``, and another one if not.
    """
    names, own, queries, low, high = anchors
    windows = low.shape[1]
    best = Best(low.size, k)
    sizes, queries = np.sqrt((queries**2).sum(1)), np.hstack([queries, np.zeros((len(queries), 1))])
    turn = count()

    def promising(node: Node, rows: np.ndarray) -> None:
        least, most = score_bounds(queries[rows] @ points[node.centre], sizes[rows], node.radius, square)
        worst = np.maximum(low[rows], best.worst.reshape(-1, windows)[rows])
        open_ = ((most[:, None] >= worst) & (least[:, None] <= high[rows])).any(1)
        if open_.any():
            heapq.heappush(waiting, (-float(most[open_].max()), next(turn), node, rows[open_]))

    waiting = []
    promising(tree, np.arange(len(names)))
    while waiting:
        _, _, node, rows = heapq.heappop(waiting)
        if node.children:
            for child in node.children:
                promising(child, rows)
            continue
        scores = queries[rows, :-1] @ points[node.rows, :-1].T
        wrong = ((own[rows, None] == labels[node.rows]) != same) | (names[rows, None] == ids[node.rows])
        scores[wrong] = -np.inf
        for window in range(windows):
            slots = rows * windows + window
            worst = np.maximum(low[rows, window], best.worst[slots])[:, None]
            fits = (scores >= worst) & (scores <= high[rows, window, None])
            some = fits.any(1)
            best.add(slots[some], ids[node.rows], np.where(fits[some], scores[some], -np.inf))
    return best


def hard_negatives(
    vectors: DataFrame, is_anchor: F.Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
    key: str = "vec_id", label: str = "label", vector: str = "vector",
) -> DataFrame:
    """For each anchor row and each of its positives, the best negatives within a window of the positive's score.

    Positives are the ``positives`` other rows of the anchor's label with the largest inner products. Negatives
    are the ``negatives`` best rows of other labels whose score is ``window`` percent of the positive's score,
    from and to. Ties go to the smaller key; there are fewer rows where fewer fit. Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.

    ``vector`` is an array of whole numbers and ``label`` a whole number. Rows where the key, the label, the
    array or one of its numbers is null, or whose array has an unusual length, take no part. Rows with the same
    key are as many candidates, none of them to an anchor of that key, and one anchor: the one with the smallest label.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    named = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")
    )
    usable, _, total = usable_vectors(named.where("id is not null and label is not null"), "vector")
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not total:
        return spark.createDataFrame([], result)
    square = usable.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))).first()[0]
    known = matrix(some_rows(usable.select("vector"), SAMPLE, total).toArrow()["vector"].combine_chunks())
    placed, level = place(usable.select("id", "label", "vector"), known, total, lambda points: augment(points, square))
    from_, to = window

    def searched(anchors: DataFrame, same: bool, k: int) -> DataFrame:
        """``anchor_id, place, id, score``: the ``k`` best candidates in each of the anchors' windows ``low`` to ``high``."""

        def send(batches):
            for part in (batch.slice(start, 1024) for batch in batches for start in range(0, batch.num_rows, 1024)):
                names, own = part.column(0).to_numpy(), part.column(1).to_numpy()
                queries, low, high = map(matrix, part.columns[2:])
                least, most = score_bounds(queries @ level.centres[:, :-1].T, np.sqrt((queries**2).sum(1))[:, None], level.radii, square)
                reached = ((most[:, :, None] >= low[:, None]) & (least[:, :, None] <= high[:, None])).any(2)
                rows, blocks = level.visits(reached)
                yield pa.record_batch({"block": blocks, "id": names[rows], "label": own[rows], "vector": lists(queries[rows]), "low": lists(low[rows]), "high": lists(high[rows])})

        def build(table):
            points = augment(matrix(table["vector"].combine_chunks()), square)
            return points, table["id"].to_numpy(), table["label"].to_numpy(), cover_tree(points)

        def answer(index, table):
            points, ids, labels, tree = index
            names, own = table["id"].to_numpy(), table["label"].to_numpy()
            queries, low, high = (matrix(table[name].combine_chunks()) for name in ("vector", "low", "high"))
            best = descend(tree, points, ids, labels, (names, own, queries, low, high), square, same, k)
            slot, place = np.nonzero(best.scores > -np.inf)
            return pa.table({"anchor_id": names[slot // low.shape[1]], "place": slot % low.shape[1], "id": best.ids[slot, place], "score": best.scores[slot, place].astype(np.int64)})

        asked = anchors.select("id", "label", "vector", "low", "high").mapInArrow(send, "block long, id long, label long, vector array<double>, low array<double>, high array<double>")
        found = search_blocks(placed, asked, int(level.blocks.sum()), build, answer, "anchor_id long, place long, id long, score long")
        order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    endless = float("inf")
    anchors = usable.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    best = searched(anchors.select("*", F.array(F.lit(-endless)).alias("low"), F.array(F.lit(endless)).alias("high")), True, positives)
    positive = F.struct((F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    shared_dir(spark)
    chosen = best.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(positive)).alias("chosen")).checkpoint()

    def ends(percent: int, rounded, missing: float) -> F.Column:
        """One end of the window of each positive, and ``missing`` where an anchor has fewer."""
        known = F.transform("chosen", lambda p: rounded(p["positive_score"] * percent / 100).cast("double"))
        return F.concat(known, F.array_repeat(F.lit(missing), F.lit(positives) - F.size("chosen")))

    bounds = ends(from_, F.ceil, endless).alias("low"), ends(to, F.floor, -endless).alias("high")
    found = searched(anchors.join(chosen, "id").select("*", *bounds), False, negatives)
    each = chosen.select(F.col("id").alias("anchor_id"), F.explode("chosen").alias("p")).select("anchor_id", "p.*")
    return found.join(each, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mined_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, in steps of 1/256; every seventh row counts under the next of ten labels."""
    table = spark.read.parquet(f"{root}/embeddings.parquet").where(finite("embedding"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(table.select("vec_id", label.alias("label"), in_steps("embedding", 256).alias("vector")), F.col("vec_id") % 100 == 0)
