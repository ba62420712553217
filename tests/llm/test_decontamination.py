"""Contamination found by the automaton equals a word-by-word search."""

from __future__ import annotations

import random
import re

from ovenflow.llm.decontamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_search(text, items, size=10):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        n = min(size, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            for j in range(len(own) - n + 1):
                if own[j : j + n] == w[i : i + n]:
                    hit.update(range(j, j + n))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_equals_word_by_word_search(spark):
    rng = random.Random(3)
    vocabulary = ["ab", "b", "é", "Éa", "c1", "A", "x9", "日本"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-", "\x01"]) for _ in range(n))
    items = [(i, text(rng.randint(0, 25))) for i in range(12)] + [(3, "ab b ab"), (90, None), (None, "b b"), (91, "...")]
    docs = [(i, text(rng.randint(0, 60))) for i in range(40)]
    docs += [(50 + i, f"{text(5)}...{items[i][1].upper()} {text(4)}") for i in range(12)]
    docs += [(70, None), (71, ""), (72, " - "), (73, "ab b ab"), (74, "ab b ab " * 5000), (73, "ab b ab")]
    got = find_contamination(
        spark.createDataFrame(docs, "doc_id int, text string"),
        spark.createDataFrame(items, "item_id int, text string"),
    ).collect()
    assert len(got) == len(docs)
    known = [x for x in items if x[0] is not None]
    for r in got:
        if r["doc_id"] == 74:
            assert r["n_words"] == r["n_hit"] == 15000 and len(r["spans"]) == 1
            continue
        assert (r["n_words"], r["n_hit"], r["items"]) == by_search(r["text"], known)
        assert r["contaminated"] == (r["n_hit"] > 0)
        assert sum(len(words(r["text"][a:b])) for a, b in r["spans"]) == r["n_hit"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], "doc_id int, text string, n_hit string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert find_contamination(docs, none).first()["n_hit"] == 0
    assert find_contamination(docs.limit(0), none).collect() == []


def test_large_benchmark_in_parts(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["ab", "b", "é", "c1", "日本"]) for _ in range(n))
    items = [(i, text(rng.choice([3, 12, 25, 200]))) for i in range(30)]
    docs = [(i, f"{text(8)}. {items[i][1][:90]} {items[i - 1][1]}, {text(8)}") for i in range(30)] + [(3, None), (None, items[0][1])]
    df = spark.createDataFrame(docs, "doc_id int, text string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    whole = find_contamination(df, benchmark)
    parts = find_contamination(df, benchmark, part_bytes=500)
    assert parts.columns == whole.columns
    got = sorted(parts.collect(), key=str)
    assert got == sorted(whole.collect(), key=str)
    for r in got:
        assert (r["n_words"], r["n_hit"], r["items"]) == by_search(r["text"], items)
