"""Jobs over vectors against brute force, on small made-up tables with odd, repeated and crowded rows."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanfold.llm import cover_trees, hard_negatives, vector_copies, whitening

SCHEMA = "vec_id long, vector array<long>, label int, rank string"


def made_rows(seed, width=5):
    """Made-up rows: scattered vectors, a third of all rows equal, tight clusters, ties and unusable rows."""
    chance = np.random.default_rng(seed)
    centres = chance.integers(-50, 50, (6, width))
    points = np.vstack([
        chance.integers(-50, 50, (400, width)), np.tile(centres[:1], (300, 1)),
        centres[chance.integers(0, 6, 300)] + chance.integers(-2, 3, (300, width)),
    ])
    chance.shuffle(points)
    rows = [(i, [int(x) for x in p], int(chance.integers(3)), "x") for i, p in enumerate(points)]
    odd = [(None, [1] * width, 1, "x"), (2000, None, 1, "x"), (2001, [None] * width, 1, "x"), (2002, [1], 1, None), (2003, [], 1, "x"), (2010, [7] * width, None, "x")]
    return rows, odd


@pytest.mark.parametrize("seed, block", [(1, 8192), (2, 60)])
def test_hard_negatives(spark, monkeypatch, seed, block):
    monkeypatch.setattr(cover_trees, "BLOCK", block)
    rows, odd = made_rows(seed)
    rows.append(rows[40])  # a repeated row is one more candidate to others
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 40 == 0, 3, 4, (50, 95)).collect()
    ids, points, labels = (np.array(column) for column in list(zip(*rows))[:3])
    expected = []
    for anchor in range(0, 1000, 40):
        scores = points @ points[anchor]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != anchor]
        for positive in [i for i in order if labels[i] == labels[anchor]][:3]:
            fits = [i for i in order if labels[i] != labels[anchor] and 50 * scores[positive] <= 100 * scores[i] <= 95 * scores[positive]]
            expected += [(anchor, ids[positive], rank, ids[i], scores[positive], scores[i]) for rank, i in enumerate(fits[:4], 1)]
    assert len(expected) > 100 and Counter(map(tuple, got)) == Counter(expected)


def test_cover_tree_nodes_cover_their_rows():
    chance = np.random.default_rng(3)
    points = np.vstack([chance.normal(size=(500, 8)), chance.normal(size=(700, 8)) / 100 + 2, np.ones((300, 8))])
    waiting, nodes = [cover_trees.cover_tree(points)], 0
    while waiting:
        node = waiting.pop()
        nodes += 1
        assert np.sqrt(((points[node.rows] - points[node.centre]) ** 2).sum(1)).max() <= node.radius
        if node.children:
            assert sorted(np.concatenate([child.rows for child in node.children])) == list(node.rows)
        waiting += node.children
    assert 3 <= nodes < 200


def brute_links(rows, cosine):
    links, label = Counter(), {row[0]: row[0] for row in rows}
    points = vector_copies.units(np.array([row[1] for row in rows], float))
    for i, j in zip(*np.nonzero(np.triu(points @ points.T >= cosine, 1))):
        if rows[i][2] == rows[j][2]:
            a, b = rows[i][0], rows[j][0]
            links.update([a, b])
            low, high = sorted((label[a], label[b]))
            if low != high:
                label = {name: low if x == high else x for name, x in label.items()}
    return {name: (links[name], first, name == first) for name, first in label.items()}


@pytest.mark.parametrize("seed, piece, dense", [(1, 4096, 5), (2, 40, 5), (3, 40, 10**6)])
def test_vector_copies(spark, monkeypatch, seed, piece, dense):
    monkeypatch.setattr(vector_copies, "PIECE", piece)
    monkeypatch.setattr(vector_copies, "DENSE", dense)
    rows, odd = made_rows(seed, 6)
    odd.append((2005, [0] * 6, 1, "x"))
    got = vector_copies.vector_copies(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), 0.9).collect()
    expected = brute_links(rows, 0.9) | {row[0]: (0, row[0], True) for row in odd}
    assert len(got) == len(rows) + len(odd)
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got}
    assert all(found[name][0] <= expected[name][0] for name in found)
    assert sum(n for n, *_ in found.values()) >= 0.98 * sum(n for n, *_ in expected.values()) > 1000
    assert np.mean([found[name] == expected[name] for name in found]) > 0.9


def test_borderline_copies_of_wide_vectors_are_found(spark):
    chance = np.random.default_rng(5)
    points = vector_copies.units(chance.normal(size=(1500, 64)))
    others = points * 0.935 + vector_copies.units(chance.normal(size=(1500, 64))) * 0.32
    rows = [(i, p.tolist(), i % 1500 % 2) for i, p in enumerate(np.vstack([points, others]))]
    links = vector_copies.vector_copies(spark.createDataFrame(rows, "vec_id long, vector array<double>, label int"))
    expected = sum(n for n, *_ in brute_links(rows, 0.93).values())
    found = links.agg(F.sum("n_links")).first()[0]
    assert 0.95 * expected <= found <= expected and expected > 1000


def test_vector_copies_of_repeated_keys_and_empty_tables(spark):
    table = spark.createDataFrame([(4, [1, 2], 1, "x"), (4, [1, 2], 1, "x"), (3, [2, 4], 1, "x"), (3, [-2, 4], 1, "x")], SCHEMA)
    assert Counter(map(tuple, vector_copies.vector_copies(table).collect())) == {(4, 2, 3, False): 2, (3, 2, 3, True): 1, (3, 0, 3, True): 1}
    assert vector_copies.vector_copies(table.limit(0)).count() == 0


@pytest.mark.parametrize("by_count", [False, True])
def test_whitening(spark, by_count):
    rows, odd = made_rows(4)
    rows = [(name, [x + 1_000_000 for x in point], *rest) for name, point, *rest in rows]
    got = whitening.whiten(spark.createDataFrame(rows + odd[1:5], SCHEMA).repartition(3), 4, by_count).toPandas()
    assert sorted(zip(got.vec_id, got.component)) == [(i, c) for i in range(len(rows)) for c in range(1, 5)]
    points = np.array([row[1] for row in rows])
    fit = points if by_count else np.unique(points, axis=0)
    spread = np.cov(fit.T, bias=True)
    values, axes = np.linalg.eigh(spread)
    expected = (points - fit.mean(0)) @ axes[:, ::-1] / np.sqrt(values[::-1])
    found = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(found), np.abs(expected[:, :4]), atol=1e-6)
    assert np.allclose(np.abs((found * expected[:, :4]).sum(0)), (found**2).sum(0))  # one sign for each axis
    first = got[got.component == 1].set_index("vec_id").sort_index()
    assert [int(x) for x in first.deviation] == [sum((len(fit) * int(x) - int(s)) ** 2 for x, s in zip(p, fit.sum(0))) for p in points]
    assert set(first.n) == {len(fit)} and np.allclose(first.explained, values[-1] / values.sum()) and first.identity_error.max() < 1e-9


def test_whitening_without_spread(spark):
    table = spark.createDataFrame([(1, [3, 4], 0, "x"), (2, [3, 4], 0, "x")], SCHEMA)
    assert whitening.whiten(table).count() == 0 == whitening.whiten(table.limit(0)).count()
    flat = spark.createDataFrame([(1, [3 * 10**9, 4], 0, "x"), (None, [-3 * 10**9, 4], 0, "x")], SCHEMA)
    assert sorted(map(tuple, whitening.whiten(flat).select("vec_id", "component", "deviation", "explained").collect()), key=str) == [(1, 1, 36 * 10**18, 1.0), (None, 1, 36 * 10**18, 1.0)]
