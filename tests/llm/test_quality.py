"""Scores tell good texts from bad ones that were not learned from."""

from __future__ import annotations

import random

import numpy as np

from ovenflow.llm import quality

COMMON = ["the", "of", "and", "to", "in", "is", "it", "was"]


def made_text(rng, good):
    """Made up for the test: words of random syllables; bad texts have odd signs, capitals or repeats."""
    words = [rng.choice(COMMON) if rng.random() < 0.4 else "".join(rng.choices(["ka", "lo", "mi", "tu", "re"], k=4)) for _ in range(rng.randint(15, 150))]
    kind = None if good else rng.choice(["signs", "capitals", "repeats"])
    if kind == "signs":
        words = [w + rng.choice(["###", "$$$"]) for w in words]
    if kind == "capitals":
        words = [w.upper() for w in words]
    if kind == "repeats":
        words = [w for w in words[:5] for _ in range(20)]
    return " ".join(words)


def test_held_out_texts(spark):
    rng = random.Random(7)
    rows = [(i, made_text(rng, i % 7 > 0), int(i % 7 > 0), "old") for i in range(1500)]
    odd = [(1500, None, 1, "x"), (1501, " ", 1, "x"), (1502, "the kalomitu of " * 30_000, 1, "x"), rows[1], rows[1]]
    docs = spark.createDataFrame(rows + odd, "doc_id int, text string, truth int, score string").repartition(4)
    labels = docs.where("doc_id % 2 = 0").selectExpr("doc_id", "truth as quality").union(spark.sql("select null, 1 union all select 2, null union all select 4, 9"))
    model = quality.learn_quality(docs, labels)
    found = quality.score_quality(docs, model).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 for r in found)
    new = [r for r in found if r["doc_id"] % 2 and r["doc_id"] < 1500]
    assert np.mean([(r["score"] >= 0.5) == r["truth"] for r in new]) > 0.97
    assert len({r["score"] for r in found if r["doc_id"] == 1}) == 1
    bad = [r["score"] for r in new if not r["truth"]]
    assert np.mean(bad) < 0.1  # probabilities, not only an order


def test_meanings_are_sums_over_neighbours(spark):
    texts, words = ["a b c a", "c", None, "", "b x b"], ("a", "b", "c")
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(2)
    own = quality.word_meanings(docs, words, "text", 4096, window=0)
    near = quality.word_meanings(docs, words, "text", 4096, window=1)
    expected = {"a": {"a": 2, "b": 1, "c": 1}, "b": {"b": 3, "a": 1, "c": 1}, "c": {"c": 2, "a": 1, "b": 1}}
    for i, word in enumerate(words):
        total = sum(n * own[words.index(w) + 1] for w, n in expected[word].items())
        np.testing.assert_allclose(near[i + 1], total / np.linalg.norm(total), atol=1e-12)


def test_without_examples(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id int, text string")
    for labels, score in [("select 1 as doc_id, 1 as quality where false", 0.5), ("select 1 as doc_id, 1 as quality", 1.0)]:
        model = quality.learn_quality(docs, spark.sql(labels))
        assert [round(r["score"], 6) for r in quality.score_quality(docs, model).collect()] == [score, score]
    assert quality.score_quality(docs.limit(0), model).collect() == []
