"""Classifiers by held-out accuracy on made-up texts, and vector search against brute force."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanfold.llm import cover_trees, languages, quality, toxic_spans, vector_search

SCHEMA = "doc_id long, text string, label int, lang string"
TONGUES = {"xx": "ka lo mi tuna seko rila", "yy": "grof schnit blark wuzz dremp plonk", "zz": "дом река мир лес"}


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts in three languages; those with label 1 hold a made-up insult, symbols and capitals."""
    chance = random.Random(8)
    rows = [(-1, None, 1, "xx"), (-2, "", 0, "yy"), (-3, "123 !?", 0, None)]
    for i in range(600):
        lang = chance.choice(list(TONGUES))
        words = chance.choices(TONGUES[lang].split(), k=chance.randint(5, 60))
        label = int(chance.random() < 0.3)
        if label:
            words[chance.randrange(len(words))] = "vilebrute"
            words += ["###", "LOUD!!"] * 4
        rows.append((i, " ".join(words), label, lang))
    return spark.createDataFrame(rows, SCHEMA).cache()


def held_out_accuracy(scored, docs):
    found = scored.join(docs, "doc_id").where("doc_id % 3 = 0 and doc_id >= 0")
    return found.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("label")).cast("int"))).first()[0]


def test_quality(docs):
    labels = docs.where("doc_id % 3 != 0").select("doc_id", F.col("label").alias("quality"))
    scored = quality.score_quality(docs.select("doc_id", "text"), labels)
    assert scored.count() == docs.count() and held_out_accuracy(scored, docs) > 0.95
    assert {r["score"] for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_toxic_spans(docs):
    labels = docs.where("doc_id % 3 != 0").select("doc_id", F.col("label").alias("toxic"))
    model = toxic_spans.learn_toxicity(docs.select("doc_id", "text"), labels)
    marked = toxic_spans.mark_toxic(docs.select("doc_id", "text"), model)
    assert held_out_accuracy(marked.select("doc_id", "score"), docs) > 0.95
    row = marked.where("text like '%vilebrute%' and doc_id % 3 = 0").first()
    assert "vilebrute" in [row["text"][s["start"] : s["end"]] for s in row["toxic_spans"]]
    assert toxic_spans.learn_toxicity(docs, labels.limit(0)) is not None


def test_languages(docs):
    model = languages.learn_languages(docs.where("doc_id % 3 != 0"))
    rows = languages.mark_languages(docs, model).collect()
    assert {r["lang_pred"] for r in rows if r["doc_id"] < 0} == {"und"}
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows if r["doc_id"] >= 0]) > 0.98
    parts = [TONGUES["xx"] * 3, TONGUES["yy"] * 3]
    spans = model.identify(" ".join(parts))[2]
    assert [s["lang"] for s in spans] == ["xx", "yy"] and abs(spans[0]["end"] - len(parts[0])) < 8


def test_the_path_of_languages_is_the_best_one():
    """Against all paths through made-up scores."""
    model = languages.LanguageModel(["xx", "yy", "zz"], np.zeros((1, 3), np.float32), {})
    chance = np.random.default_rng(5)
    changed = 0
    for _ in range(20):
        scores = np.repeat(-12 * chance.random((4, 3)), 2, 0).astype(np.float32)
        value = lambda path: scores[np.arange(8), list(path)].sum(dtype=float) - languages.SWITCH * np.count_nonzero(np.diff(path))
        found = model.path(scores)
        changed += len(set(found)) > 1
        assert value(found) == pytest.approx(max(map(value, itertools.product(range(3), repeat=8))))
    assert changed


def test_rare_languages_are_learned(spark, docs):
    rare = spark.createDataFrame([(1000 + i, "γη νερο φως αερας", 0, "ww") for i in range(3)], SCHEMA)  # made-up texts
    model = languages.learn_languages(docs.union(rare), rows=20)
    assert model.languages == ["ww", *TONGUES]
    assert model.identify("φως νερο γη")[:2] == ("ww", pytest.approx(1, abs=0.01))
    assert languages.learn_languages(docs.limit(0)).languages == []


@pytest.mark.parametrize("seed", [1, 2])
def test_top_products(spark, monkeypatch, seed):
    monkeypatch.setattr(cover_trees, "BLOCK", 50)
    chance = np.random.default_rng(seed)
    points = np.vstack([chance.integers(-40, 40, (300, 6)), np.tile(chance.integers(-40, 40, (1, 6)), (150, 1))])
    table = spark.createDataFrame([(i, [int(x) for x in p], i) for i, p in enumerate(points)], "vec_id long, vector array<long>, rank long")
    odd = spark.createDataFrame([(900, None, 1), (None, [1] * 6, 1), (901, [None] * 6, 1), (902, [1], 1)], table.schema)
    got = vector_search.top_products(table.union(odd), F.col("vec_id") % 50 == 0).collect()
    expected = []
    for query in range(0, len(points), 50):
        scores = points @ points[query]
        best = [i for i in np.lexsort((np.arange(len(points)), -scores)) if i != query][:5]
        expected += [(query, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == expected
    assert vector_search.top_products(table.limit(0), F.lit(True)).count() == 0


def test_top_products_below_zero(spark):
    points = [[100], [-10], [-20], [-40], [-60], [-80]]
    table = spark.createDataFrame(list(enumerate(points)), "vec_id long, vector array<long>")
    got = vector_search.top_products(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(1, -1000), (2, -2000), (3, -4000), (4, -6000), (5, -8000)]
