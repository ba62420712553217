"""Languages of texts that were not learned from are found again."""

from __future__ import annotations

import os

from ovenflow.llm import language, queries
from tests.conftest import data_root

#: Made up for the test: a few words per language.
WORDS = {"en": "the house and street with water under old bridge", "de": "das haus und die strasse mit wasser unter alter brücke", "fr": "la maison et une rue avec eau sous vieux pont"}


def sample(spark):
    rows = []
    for lang, known in WORDS.items():
        w = known.split()
        rows += [(lang, " ".join(w[(i * k) % len(w)] for k in range(1, 60))) for i in range(1, 30)]
    return spark.createDataFrame(rows + [(None, "the the"), ("en", None)], "lang string, text string")


def test_odd_texts(spark):
    dictionaries = language.learn_dictionaries(sample(spark))
    assert set(dictionaries) == set(WORDS)
    docs = spark.createDataFrame(
        [(0, None, 1), (1, "", 1), (2, "12 ?! 3", 1), (3, "und die alter brücke mit wasser", 1), (4, "la maison et une rue " * 20000, 1), (3, "und die alter brücke mit wasser", 1)],
        "id int, text string, score int",
    )
    got = language.identify_language(docs, dictionaries).collect()
    assert len(got) == 6
    by_id = {r["id"]: (r["lang_pred"], r["accepted"]) for r in got}
    assert by_id == {0: ("und", False), 1: ("und", False), 2: ("und", False), 3: ("de", True), 4: ("fr", True)}
    assert all(0 <= r["score"] <= 1 for r in got)


def test_nothing_learned(spark):
    empty = sample(spark).limit(0)
    assert language.learn_dictionaries(empty) == {}
    assert language.identify_language(sample(spark), {}).select("lang_pred").distinct().collect()[0][0] == "und"
    assert language.identify_language(empty, {}).collect() == []


def test_held_out_accuracy(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    known = queries.read(spark, data_dir, "documents").select("doc_id", "lang")
    got = queries.document_languages(spark, data_dir).where("held_out").join(known, "doc_id").where("lang is not null")
    rows = got.collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows) > 0
