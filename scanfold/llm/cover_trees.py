"""Cover trees over vectors that are spread over Spark's partitions.

The upper level is a set of centres from a bounded sample. Every vector belongs to its nearest centre, the
largest distance there is the centre's covering radius, and large groups are cut into blocks of bounded
size. A query goes to the blocks that its bounds can't rule out. Each block has a cover tree of its own,
which is built and searched inside one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanfold.llm.columns import matrix

#: Vectors in one block, queries that search it together, and the most blocks that have a partition of their own.
BLOCK, QUERIES, PARTITIONS = 8192, 512, 1 << 14
#: The most centres of the upper level, and the vectors they are chosen from.
CENTRES, SAMPLE = 256, 4096
#: Nodes with fewer vectors are not split, and children have at least ``LEAST`` of them. ``TRIES`` centres are tried for each node.
LEAF, LEAST, TRIES = 256, 32, 32


@dataclass
class Node:
    """All ``rows`` (ascending) lie within ``radius`` of the row ``centre``."""

    centre: int
    rows: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray) -> Node:
    """A tree whose nodes hold children of at most half their radius, with centres further apart than that.

    Vectors that have too few others near them stay together in one more child with the parent's centre, to
    be compared by one matrix product: far apart as they are, nodes of their own would rule nothing out.
    """

    def distances(rows: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(((vectors[rows] - vectors[centre]) ** 2).sum(1)) * (1 + 1e-12)

    everything = np.arange(len(vectors))
    root = Node(0, everything, float(distances(everything, 0).max()))
    chance = np.random.default_rng(0)
    waiting = [root]
    while waiting:
        parent = waiting.pop()
        if len(parent.rows) < LEAF or not parent.radius:
            continue
        rest = parent.rows
        for centre in [parent.centre, *chance.choice(parent.rows, TRIES, replace=False)]:
            if not len(rest) or (centre != parent.centre and rest[np.searchsorted(rest, centre) % len(rest)] != centre):
                continue
            away = distances(rest, centre)
            near = away <= parent.radius / 2
            if near.sum() >= LEAST:
                parent.children.append(Node(int(centre), rest[near], float(away[near].max())))
                rest = rest[~near]
        if parent.children:
            waiting += parent.children
            if len(rest):
                parent.children.append(Node(parent.centre, rest, float(distances(rest, parent.centre).max())))
                waiting.append(parent.children[-1])
    return root


def first_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """For each row, the columns of the ``k`` largest scores (ties to the left), in ascending order."""
    if scores.shape[1] <= k:
        return np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    chosen, equal = scores > least, scores == least
    room = k - chosen.sum(1)
    crowded = equal.sum(1) > room
    equal[crowded] &= equal[crowded].cumsum(1) <= room[crowded, None]
    return np.nonzero(chosen | equal)[1].reshape(len(scores), k)


class Best:
    """The ``k`` largest scores for each of ``size`` searches, ties to the smaller id."""

    def __init__(self, size: int, k: int):
        self.k = k
        self.scores = np.full((size, k), -np.inf)
        self.ids = np.full((size, k), np.iinfo(np.int64).max)

    def add(self, searches: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores of ``searches`` with vectors of ascending ``ids``; minus infinity stands for none."""
        columns = first_columns(scores, self.k)
        found = np.hstack([self.scores[searches], np.take_along_axis(scores, columns, 1)])
        names = np.hstack([self.ids[searches], np.where(found[:, self.k :] > -np.inf, ids[columns], np.iinfo(np.int64).max)])
        order = np.lexsort((names, -found))[:, : self.k]
        self.scores[searches] = np.take_along_axis(found, order, 1)
        self.ids[searches] = np.take_along_axis(names, order, 1)

    @property
    def worst(self) -> np.ndarray:
        return self.scores[:, -1]


def margin(size):
    """What rounding can take from a bound, at most, whose terms add up to no more than ``size`` without their signs."""
    return size * 1e-9 + 1e-6


@dataclass
class UpperLevel:
    """Centres of groups, the covering radius of each, and its blocks: ``first`` and the ones after it."""

    centres: np.ndarray
    radii: np.ndarray
    first: np.ndarray
    blocks: np.ndarray

    def visits(self, reached: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For a matrix of queries by groups: each query's row and block, for all blocks of groups that it reaches."""
        rows, groups = np.nonzero(reached)
        copies = self.blocks[groups]
        within = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        return np.repeat(rows, copies), np.repeat(self.first[groups], copies) + within


def place(vectors: DataFrame, known: np.ndarray, total: int, extend: Callable[[np.ndarray], np.ndarray] = lambda points: points) -> tuple[DataFrame, UpperLevel]:
    """``vectors`` (``id``, ``vector`` and more) with their ``block``, and the upper level.

    Centres are chosen from the sample ``known``, each as far as possible from those before it. Distances
    are those of the vectors after ``extend``.
    """
    known = extend(known)
    centres = known[:1]
    nearest = ((known - centres[0]) ** 2).sum(1)
    while len(centres) < min(CENTRES, total // BLOCK + 1) and nearest.max() > 0:
        centres = np.vstack([centres, known[nearest.argmax()]])
        nearest = np.minimum(nearest, ((known - centres[-1]) ** 2).sum(1))
    position, names = vectors.columns.index("vector"), [*vectors.columns, "group", "distance"]

    def group(batches):
        for batch in batches:
            points = extend(matrix(batch.column(position)))
            squares = (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)
            found = squares.argmin(1)
            away = np.sqrt(((points - centres[found]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found), pa.array(away)], names=names)

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in vectors.schema)
    grouped = vectors.mapInArrow(group, f"{fields}, `group` long, distance double")
    blocks, radii = np.zeros(len(centres), np.int64), np.zeros(len(centres))
    for name, count, radius in grouped.groupBy("group").agg(F.count("*"), F.max("distance")).collect():
        blocks[name], radii[name] = count // BLOCK + 1, radius * (1 + 1e-12)
    level = UpperLevel(centres, radii, np.cumsum(blocks) - blocks, blocks)
    first, size = (F.element_at(F.array(*(F.lit(int(n)) for n in numbers)), F.col("group").cast("int") + 1) for numbers in (level.first, blocks))
    return grouped.withColumn("block", first + F.pmod(F.xxhash64("id", "vector"), size)).drop("group", "distance"), level


def search_blocks(held: DataFrame, asked: DataFrame, blocks: int, build: Callable, answer: Callable, schema: str) -> DataFrame:
    """What ``answer(build(held rows), asked rows)`` returns for each block, with at most ``QUERIES`` asked rows at a time.

    ``held`` and ``asked`` share the column ``block``; either may lack columns of the other. ``build`` gets
    the held rows of one block in the order of ``id``. Both functions take Arrow tables.
    """
    rows = held.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    at, side = rows.columns.index("block"), rows.columns.index("asks")

    def run(batches: Iterator[pa.RecordBatch]):
        block, kept, questions, index = None, [], [], None

        def answers():
            nonlocal index, kept, questions
            if questions and (index or kept):
                index = index or build(pa.Table.from_batches(kept))
                kept = []
                yield from answer(index, pa.Table.from_batches(questions)).to_batches()
            questions = []

        for batch in batches:
            places, asks = batch.column(at).to_numpy(), batch.column(side).to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((np.diff(places) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for start, end in zip([0, *changes], [*changes, len(places)]):
                if places[start] != block:
                    yield from answers()
                    block, kept, index = places[start], [], None
                if not asks[start]:
                    kept.append(batch.slice(start, end - start))
                    continue
                for first in range(start, end, QUERIES):
                    questions.append(batch.slice(first, min(QUERIES, end - first)))
                    if sum(map(len, questions)) >= QUERIES:
                        yield from answers()
        yield from answers()

    return rows.repartitionById(min(blocks, PARTITIONS), F.col("block").cast("int")).sortWithinPartitions("block", "asks", "id").mapInArrow(run, schema)
