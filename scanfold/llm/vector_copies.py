"""Near copies among vectors: pairs of one label whose cosine reaches a threshold.

1. A bounded sample shows where many vectors lie close together. Each such place has a leader, and vectors
   within half the threshold's angle of it form its ball. Two of them are linked in any case, so a ball is
   counted, not compared. The balls' radii also settle most links of other vectors with them; vectors that
   a radius leaves in doubt are compared with the ball's members, block by block.
2. Other vectors are compared by spherical caps. A direction of the product code is made of one random
   direction for each half of the (rotated) vector. A vector's list holds the directions whose score
   exceeds its own limit, that of its ``listed``-th best one. Decoding needs only the best few of each half.
3. Vectors that share a label and a direction meet, and their cosines are computed. A pair counts at the
   first direction that both lists hold, so it counts once.
4. Links are followed to the smallest key of each component. Tasks report chains of links, not every pair.

Links that are found are exact. With a cosine of 0.93, about 98 % of the links between vectors outside
balls are found; closer vectors are missed less often, at 0.98 about one pair in a thousand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.llm.columns import finite, lists, matrix, some_rows, usable_vectors
from scanfold.llm.cover_trees import search_blocks
from scanfold.plans.graph import connected_components
from scanfold.session import run_dir

#: Vectors that leaders are chosen from, and how many of them must lie near one.
SAMPLE, DENSE = 4096, 5
#: Vectors that meet at a direction, on average, and the most that are compared in one piece.
MEETING, PIECE = 2048, 4096
#: Rows compared at a time.
ROWS = 1024


def units(points: np.ndarray) -> np.ndarray:
    return points / np.sqrt((points**2).sum(1))[:, None]


def chains(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the first one that links between ``a`` and ``b`` lead to."""
    label, before = np.arange(size), None
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(label, b, label[a])
        np.minimum.at(label, a, label[b])
        label = label[label]
    return label


def leaders(points: np.ndarray, labels: np.ndarray, cosine: float) -> np.ndarray:
    """Rows with many others of their label within ``cosine``, none of them within it of another one."""
    close = np.zeros((len(points), len(points)), bool)
    for start in range(0, len(points), ROWS):
        part = slice(start, start + ROWS)
        close[part] = (points[part] @ points.T >= cosine) & (labels[part, None] == labels)
    found, crowd = [], close.sum(1)
    free = np.ones(len(points), bool)
    for row in np.argsort(-crowd, kind="stable"):
        if crowd[row] >= DENSE and free[row]:
            found.append(row)
            free &= ~close[row]
    return np.array(found, np.int64)


class ProductCode:
    """Random directions, each made of one of ``size`` directions for either half of a rotated vector."""

    def __init__(self, width: int, size: int):
        chance = np.random.default_rng(width)
        self.turn = np.linalg.qr(chance.normal(size=(width, width)))[0]
        self.halves = [units(chance.normal(size=(size, len(half)))) for half in np.array_split(np.arange(width), 2) if len(half)]
        self.size = size

    def lists(self, points: np.ndarray, listed: int) -> np.ndarray:
        """The ``listed`` directions of each vector with the best scores; a direction is a whole number."""
        points, start = points @ self.turn, 0
        scores, names = np.zeros((len(points), 1)), np.zeros((len(points), 1), np.int64)
        for half in self.halves:
            own = points[:, start : start + half.shape[1]] @ half.T
            start += half.shape[1]
            best = np.argsort(-own, axis=1)[:, :listed]
            scores = (scores[:, :, None] + np.take_along_axis(own, best, 1)[:, None]).reshape(len(points), -1)
            names = (names[:, :, None] * self.size + best[:, None]).reshape(len(points), -1)
            best = np.argsort(-scores, axis=1)[:, :listed]
            scores, names = np.take_along_axis(scores, best, 1), np.take_along_axis(names, best, 1)
        return names


def linked_pairs(points: np.ndarray, listed: np.ndarray, sides: np.ndarray, direction: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows, across the two sides if there are two, that reach ``cosine`` and first meet at ``direction``."""
    found = [np.empty((2, 0), np.int64)]
    across = len(np.unique(sides)) > 1
    for start in range(0, len(points), ROWS):
        a, b = np.nonzero(points[start : start + ROWS] @ points[start:].T >= cosine)
        a, b = a[a < b] + start, b[a < b] + start
        if across:
            a, b = a[sides[a] != sides[b]], b[sides[a] != sides[b]]
        for first in range(0, len(a), 1 << 16):
            one, other = a[first : first + (1 << 16)], b[first : first + (1 << 16)]
            common = (listed[one][:, :, None] == listed[other][:, None]).any(2)
            here = np.where(common, listed[one], np.iinfo(np.int64).max).min(1) == direction
            found.append(np.stack([one[here], other[here]]))
    return tuple(np.hstack(found))


def met_links(vectors: DataFrame, width: int, total: int, cosine: float) -> DataFrame:
    """``row, host, n, item`` for rows of ``vectors`` that are linked: ``n`` others, those of a chain with one ``item``."""
    size = max(8, math.ceil(math.sqrt(total / MEETING * 8)))
    listed = 8 + max(0, math.ceil(2 * math.log2(size / 64)))
    listed = min(listed, size)
    names = ["label", "direction", "row", "host", "vector", "listed"]
    kinds = dict(vectors.dtypes)

    def decode(batches):
        code = ProductCode(width, size)
        for part in (batch.slice(start, ROWS) for batch in batches for start in range(0, batch.num_rows, ROWS)):
            row, host, label, vector = part.columns
            found = code.lists(units(matrix(vector)), listed)
            times = pa.array(np.repeat(np.arange(len(found)), found.shape[1]))
            yield pa.RecordBatch.from_arrays([label.take(times), pa.array(found.reshape(-1)), row.take(times), host.take(times), vector.take(times), lists(found).take(times)], names=names)

    sent = vectors.select("row", "host", "label", "vector").mapInArrow(
        decode, f"label long, direction long, row long, host {kinds['host']}, vector {kinds['vector']}, listed array<long>"
    )
    place = ["label", "direction"]
    large = sent.groupBy(*place).count().where(F.col("count") > PIECE).select(*place, F.ceil(F.col("count") / PIECE).cast("int").alias("pieces"))
    pieces = F.coalesce("pieces", F.lit(1))
    sides = sent.join(large, place, "left").withColumn("side", F.pmod(F.xxhash64("row"), pieces).cast("int"))
    sides = sides.withColumn("other", F.explode(F.sequence(F.lit(0), pieces - 1)))
    key = [*place, "i", "j"]
    dealt = sides.select(*place, F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "side", "row", "host", "vector", "listed")

    def met(table: pa.Table):
        points, listed = units(matrix(table["vector"].combine_chunks())), matrix(table["listed"].combine_chunks()).astype(np.int64)
        a, b = linked_pairs(points, listed, table["side"].to_numpy(), table["direction"][0].as_py(), cosine)
        n = np.bincount(np.concatenate([a, b]), minlength=len(points))
        rows = np.flatnonzero(n)
        items = table["row"].to_numpy()[chains(len(points), a, b)]
        return pa.RecordBatch.from_arrays([table["row"].take(rows).combine_chunks(), table["host"].take(rows).combine_chunks(), pa.array(n[rows]), pa.array(items[rows])], names=["row", "host", "n", "item"])

    def compare(batches: Iterator[pa.RecordBatch]):
        current, held = None, []
        for batch in batches:
            places = np.stack([column.to_numpy() for column in batch.columns[:4]], 1)
            changes = np.flatnonzero((np.diff(places, axis=0) != 0).any(1)) + 1
            for start, end in zip([0, *changes], [*changes, len(places)]):
                if tuple(places[start]) != current:
                    if sum(map(len, held)) > 1:
                        yield met(pa.Table.from_batches(held))
                    current, held = tuple(places[start]), []
                held.append(batch.slice(start, end - start))
        if sum(map(len, held)) > 1:
            yield met(pa.Table.from_batches(held))

    return dealt.repartition(*key).sortWithinPartitions(*key, "row").mapInArrow(compare, f"row long, host {kinds['host']}, n long, item long")


def vector_copies(vectors: DataFrame, cosine: float = 0.93, key: str = "vec_id", label: str = "label", vector: str = "vector") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine`` (over 0).

    Returns for every row ``key, n_links`` (other rows linked with it), ``component_id`` (the smallest key
    that links lead to, its own included) and ``kept`` (true for the row with that key). ``label`` is a whole
    number. A row without key or label, or whose vector is null, empty, zero, of an unusual length or holds a
    null, NaN or infinite number, has no links; without a key its component is null and it is kept. Rows
    with the same key are vectors of their own. Other columns are ignored.
    """
    spark = vectors.sparkSession
    table = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite("vector") & F.exists("vector", lambda x: x != 0)
    _, width, total = usable_vectors(table.where(usable), "vector")
    usable = F.coalesce(usable & (F.size("vector") == width), F.lit(False))
    alone = table.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if not total:
        return alone.withColumnRenamed("id", key)
    table = table.where(usable)
    angle = math.acos(cosine)
    half = math.cos(angle / 2) + 1e-9
    sample = some_rows(table.select("label", "vector"), SAMPLE, total).toArrow()
    known, owned = units(matrix(sample["vector"].combine_chunks())), sample["label"].to_numpy()
    chosen = leaders(known, owned, half)
    centres, owned = known[chosen], owned[chosen]

    def nearest(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The cosines with all leaders of a vector's label (others are -2), and the ball it is in, or -1."""
        products = units(matrix(batch.column(2))) @ centres.T
        products[batch.column(1).to_numpy()[:, None] != owned] = -2
        if not len(centres):
            return products, np.full(len(products), -1)
        best = products.argmax(1)
        return products, np.where(products[np.arange(len(best)), best] >= half, best, -1)

    def assign(batches):
        for batch in batches:
            products, ball = nearest(batch)
            within = np.flatnonzero(ball >= 0)
            yield pa.record_batch({"ball": ball[within], "id": batch.column(0).take(pa.array(within)), "near": products[within, ball[within]]})

    sizes, radii, least = np.zeros(len(centres), np.int64), np.zeros(len(centres)), np.zeros(len(centres), np.int64)
    balls = table.mapInArrow(assign, "ball long, id long, near double").groupBy("ball").agg(F.count("*"), F.min("near"), F.min("id"))
    for ball, n, near, first in balls.collect():
        sizes[ball], radii[ball], least[ball] = n, math.acos(min(1.0, near)) + 1e-7, first

    def relate(batches):
        for part in (batch.slice(start, ROWS) for batch in batches for start in range(0, batch.num_rows, ROWS)):
            products, ball = nearest(part)
            away = np.where(products > -2, np.arccos(np.clip(products, -1, 1)), np.inf)
            own = ball[:, None] == np.arange(len(centres))
            sure = (own | (away + radii <= angle - 1e-7)) & (sizes > 0)
            unsure = ~sure & (away - radii <= angle + 1e-7) & (sizes > 0)
            links = sure @ sizes - (ball >= 0)
            names = [pa.array([np.flatnonzero(row) for row in some], pa.list_(pa.int64())) for some in (sure, unsure)]
            first = np.where(ball >= 0, least[ball] if len(least) else 0, part.column(0).to_numpy())
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ball), pa.array(first), pa.array(links), *names], names=["id", "label", "vector", "ball", "first", "links", "sure", "unsure"])

    path = run_dir(spark, "vector-copies")
    related = table.mapInArrow(relate, f"id long, label long, vector {dict(table.dtypes)['vector']}, ball long, first long, links long, sure array<long>, unsure array<long>")
    related.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/related")
    node = F.when(F.col("ball") >= 0, -1 - F.col("ball")).otherwise(F.col("row"))
    related = spark.read.parquet(f"{path}/related").withColumn("host", F.struct("first", node.alias("node")))
    outside = related.where("ball < 0")

    # Vectors in doubt meet the members of the ball, which is cut into blocks.
    blocks = sizes // PIECE + 1
    first = np.cumsum(blocks) - blocks
    of = lambda numbers, ball: F.element_at(F.array(*(F.lit(int(n)) for n in [*numbers, 0])), ball.cast("int") + 1)
    ball = F.col("unsure ball")
    visits = related.select("*", F.explode("unsure").alias("unsure ball")).withColumn("block", F.explode(F.sequence(of(first, ball), of(first + blocks, ball) - 1)))
    asked = visits.select("block", F.col("row").alias("id"), "host", "vector", (F.col("ball") < 0).alias("outside"), (-1 - ball).alias("item"))
    doubted = related.select(F.explode("unsure").alias("ball")).distinct()
    members = related.where("ball >= 0").join(F.broadcast(doubted), "ball", "left_semi")
    held = members.select((of(first, F.col("ball")) + F.pmod(F.xxhash64("row"), of(blocks, F.col("ball")))).alias("block"), F.col("row").alias("id"), "host", "vector")

    def build(table):
        return table, units(matrix(table["vector"].combine_chunks()))

    def answer(index, table):
        members, points = index
        linked = units(matrix(table["vector"].combine_chunks())) @ points.T >= cosine
        n, back = linked.sum(1), linked[table["outside"].to_numpy()].sum(0)
        visitors, met = table.filter(pa.array(n > 0)), members.filter(pa.array(back > 0))
        return pa.concat_tables([
            pa.table({"row": visitors["id"], "host": visitors["host"], "n": n[n > 0], "item": visitors["item"]}),
            pa.table({"row": met["id"], "host": met["host"], "n": back[back > 0], "item": pa.nulls(len(met), pa.int64())}),
        ])

    compared = search_blocks(held, asked, int(blocks.sum()) or 1, build, answer, "row long, host struct<first:long,node:long>, n long, item long")
    met_links(outside, width, total, cosine).union(compared).write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")

    chained = related.select("host", F.explode(F.transform("sure", lambda ball: -1 - ball)).alias("item")).union(links.where("item is not null").select("host", "item"))
    labels = connected_components(chained.distinct(), spark).select("host.node", F.col("label.first").alias("component"))
    counts = links.groupBy("row").agg(F.sum("n").alias("n"))
    # There is one row for each leader at most in these two.
    guests = outside.select(F.explode("sure").alias("ball")).groupBy("ball").agg(F.count("*").alias("guests"))
    balls = labels.where("node < 0").select((-1 - F.col("node")).alias("ball"), F.col("component").alias("ball component"))
    singles = labels.where("node >= 0").withColumnRenamed("node", "row")
    whole = related.select("id", "row", "ball", "links").join(counts, "row", "left").join(singles, "row", "left")
    whole = whole.join(F.broadcast(guests), "ball", "left").join(F.broadcast(balls), "ball", "left")
    n_links = F.col("links") + F.coalesce("n", F.lit(0)) + F.coalesce("guests", F.lit(0))
    component = F.coalesce("ball component", "component", "id")
    return whole.select("id", n_links.alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept")).union(alone).withColumnRenamed("id", key)


def copied_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of embeddings of one label with a cosine of 0.93 or more."""
    return vector_copies(spark.read.parquet(f"{root}/embeddings.parquet"), 0.93, vector="embedding")
