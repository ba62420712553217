"""Rates meet the targets, and domains are told apart on documents without labels."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ovenflow.llm import mixing

#: Made up for the test.
WORDS = {"cook": "pan oven salt bread flour", "code": "loop array bug compile stack", "sea": "wave sail harbour tide fish"}


def corpus(spark, n=300):
    rng = random.Random(9)
    docs, labels = [], []
    for i in range(n):
        domain = rng.choices(list(WORDS), [6, 3, 1])[0]
        docs.append((i, " ".join(rng.choice(WORDS[domain].split() + ["the", "a"]) for _ in range(rng.randint(5, 50))), domain, 1))
        if i % 2:
            labels.append((i, domain))
    docs += [(n, None, "", 1), (n + 1, "", "", 1), (n + 2, "salt " * 60_000, "cook", 1), (3, docs[3][1], docs[3][2], 1), (None, "tide", "sea", 1)]
    labels += [(None, "cook"), (7, None), (5, "other"), (1, "sea")]
    return spark.createDataFrame(docs, "doc_id int, text string, truth string, rate int"), spark.createDataFrame(labels, "doc_id int, domain string")


def test_targets_are_met(spark):
    docs, labels = corpus(spark)
    targets = {"cook": 0.4, "code": 0.595, "sea": 0.005}
    rows = mixing.mix_sources(docs, labels, targets).collect()
    assert len(rows) == docs.count()
    total = sum(r["n_words"] for r in rows)
    for k, (domain, share) in enumerate(targets.items()):
        assert abs(sum(r["n_words"] * r["rate"] * r["probabilities"][k] for r in rows) / total - share) < 0.01 * share
    sure = [r for r in rows if r["n_words"] > 3]
    right = sum(list(targets)[max(range(3), key=lambda k: r["probabilities"][k])] == r["truth"] for r in sure)
    assert right > 0.97 * len(sure)
    assert all(r["rate"] >= 0 and abs(r["copies"] - r["rate"]) <= 1 and abs(sum(r["probabilities"]) - 1) < 1e-9 for r in rows)


def test_unreachable_and_empty(spark):
    docs, labels = corpus(spark, 40)
    assert mixing.mix_sources(docs.limit(0), labels, {"cook": 1, "code": 1}).collect() == []
    rows = mixing.mix_sources(docs, labels.limit(0), {"cook": 1, "code": 1}).collect()
    assert len(rows) == docs.count() and all(r["rate"] >= 0 for r in rows)


def test_only_drawn_documents_are_split(spark, tmp_path):
    docs, labels = corpus(spark, 40)
    more = spark.createDataFrame([(41, " \n\t"), (42, "\u00a0"), (43, "!")], "doc_id int, text string")
    docs.select("doc_id", "text").union(more).write.parquet(str(tmp_path / "docs"))
    drawn = F.broadcast(spark.range(20, 44).select(F.col("id").cast("int").alias("doc_id")))
    found = mixing.labelled_tokens(spark.read.parquet(str(tmp_path / "docs")), drawn, F.lit(1), "doc_id", "text")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("regexp_extract_all") < plan.index("Join") and plan.count("regexp_extract_all") == 1
    assert found.count() == 20 + 3 and found.where(F.size("_tokens") == 0).count() == 0
