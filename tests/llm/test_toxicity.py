"""Severity rises with telling words, on documents that were not learned from."""

from __future__ import annotations

import random

import numpy as np

from ovenflow.llm import toxicity

#: Made up for the test; the bad words are nonsense.
GOOD = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(12) for j in range(12)]
BAD = ["grumpf", "snorkx", "blarg"]


def corpus(spark, n=600):
    rng = random.Random(3)
    docs, labels = [], []
    for i in range(n):
        grade = rng.choices([0, 1, 2], [7, 2, 1])[0]
        words = [rng.choice(GOOD) for _ in range(rng.randint(20, 200))]
        for _ in range((0, 1, 6)[grade]):
            words.insert(rng.randrange(len(words)), rng.choice(BAD).upper() + "!")
        docs.append((i, " ".join(words), grade, "x"))
        if i % 2:
            labels.append((i, min(grade, 1)))
    docs += [(n, None, 0, "x"), (n + 1, "", 0, "x"), (n + 2, "worda " * 60_000 + "blarg", 1, "x"), (0, docs[0][1], docs[0][2], "x")]
    labels += [(None, 1), (4, None), (6, 9), (1, labels[0][1])]
    return spark.createDataFrame(docs, "doc_id int, text string, truth int, toxic string"), spark.createDataFrame(labels, "doc_id int, toxic int")


def test_held_out_grades(spark):
    docs, labels = corpus(spark)
    model = toxicity.learn_severity(docs, labels)
    assert set(BAD) <= set(model.words) and (np.diff(model.thresholds) > 0).all()
    rows = toxicity.score_severity(docs, model).collect()
    assert len(rows) == docs.count()
    new = [r for r in rows if r["doc_id"] % 2 == 0]
    assert sum(r["toxic"] == (r["truth"] > 0) for r in new) >= 0.97 * len(new)
    mean = [np.mean([r["severity"] for r in new if r["truth"] == g]) for g in range(3)]
    assert mean[0] < 0.5 < mean[1] < 1.5 < mean[2]  # the expected grade rounds to the true one


def test_without_examples(spark):
    docs, labels = corpus(spark, 20)
    for some in (labels.limit(0), labels.where("toxic = 0")):
        rows = toxicity.score_severity(docs, toxicity.learn_severity(docs, some)).collect()
        assert len(rows) == docs.count() and not any(r["toxic"] for r in rows)
    assert toxicity.score_severity(docs.limit(0), toxicity.learn_severity(docs, labels)).collect() == []
