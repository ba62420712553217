"""The corpus pipeline keeps clean documents and takes out, mends or mixes the others."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

LETTERS = {"en": "the and of to in is was that for with", "de": "der und die das ist nicht ein mit von auf"}
TOPICS = {"good": "river bridge market garden letter winter", "plain": "click menu login cookie banner footer", "toxic": "idiot moron trash scum loser filth"}


def prose(rng, lang, domain, n=60):
    return " ".join(rng.choice(LETTERS[lang].split() + TOPICS[domain].split()) + rng.choice(["", "", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Invented documents, with the kinds of text that each stage looks for at the end."""
    rng = random.Random(4)
    path = str(tmp_path_factory.mktemp("tables"))
    docs, labels = [], []
    for i in range(240):
        lang, domain = ("en", "de")[i % 2], ("toxic" if i % 10 == 0 else "plain" if i % 10 == 1 else "good")
        docs.append((i, prose(rng, lang, domain), lang))
        labels.append((i, int(domain == "good"), int(domain == "toxic")))
    question = prose(rng, "en", "good", 30)
    extra = {
        1000: docs[5][1],  # a copy
        1001: f"{prose(rng, 'en', 'good')} {question} {prose(rng, 'en', 'good')}",
        1002: f"{prose(rng, 'en', 'good')} write to made.up@example.org {prose(rng, 'en', 'good')}",
        1003: None,
        1004: "12345 67890",
        1005: prose(rng, "en", "good", 2_000),
    }
    docs += [(i, text, "en") for i, text in extra.items()] + [docs[7], (None, prose(rng, "de", "good"), "de")]
    rows = [(i, text, lang, "web", len(text or ""), 1.0) for i, text, lang in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, rate double").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", question), ("q2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage_takes_effect(spark, tables):
    rows = corpus_pipeline.run(spark, tables).collect()
    kept = {r["doc_id"] for r in rows}
    assert not kept & {1000, 1001, 1003, 1004}
    assert {1002, 1005, None} <= kept
    text = next(r["text"] for r in rows if r["doc_id"] == 1002)
    assert "made.up@example.org" not in text and "write to" in text
    clean, toxic = ({i for i in range(240) if (i % 10 == 0) == bad} for bad in (False, True))
    assert len(clean & kept) >= 0.97 * len(clean)
    # The target leaves 0.5 % of all words to them, one or two texts; a hash decides which.
    assert len(toxic & kept) <= 6 < len(toxic) / 3
    assert len({(r["doc_id"], r["copy"]) for r in rows}) == len(rows) == sum(r["copies"] for r in rows if r["copy"] == 1)


def test_stages_accept_an_empty_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs.limit(0), tables)
        assert found.collect() == [], name
        assert name == "mixing" or found.columns == docs.columns


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_given_tables(spark, request, folder):
    path = request.getfixturevalue(folder)
    ids = {r["doc_id"] for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id").collect()}
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, path).select("doc_id").collect()}
    assert kept and kept <= ids
