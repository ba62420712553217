"""Runs equal those of a plain search over all periods."""

from __future__ import annotations

import random
import re

from ovenflow.llm import repetition


def plain_runs(words, least_words=6):
    """Every maximal stretch for every period, unless a smaller period fits it too."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            length = end - start
            if length >= max(least_words, 4 * period):
                stretch = words[start:end]
                if not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                    found.append((start, length, period))
            start = end - period + 1
    return sorted(found)


def plain_collapse(words, runs):
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


def made_texts(n, seed):
    """Made up for the test: words of small alphabets with nested and broken repetition."""
    rng = random.Random(seed)
    for _ in range(n):
        words = []
        while len(words) < rng.choice([5, 40, 300]):
            piece = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.choice([1, 2, 3, 4, 5, 7, 8, 9, 16, 17, 31, 40]))]
            if rng.random() < 0.4:
                piece = piece * rng.randint(1, 5) + [rng.choice("xy")]
            piece = piece * rng.choice([1, 1, 3, 4, 5, 9])
            words += piece[: len(piece) - rng.randint(0, 3)] or ["z"]
            if rng.random() < 0.3:
                words[rng.randrange(len(words))] = "q"
        yield rng.choice([" ", "\n", " \t", "\r\x0b\x0c"]).join(words)


def test_equals_plain_search():
    texts = [t.encode().split() for t in made_texts(800, 4)] + [[], [b"a"], [b"a"] * 5, [b"a"] * 6]
    for words, (runs, collapsed) in zip(texts, repetition.search_texts(texts, 6), strict=True):
        expected = plain_runs(words)
        assert [tuple(r.values()) for r in runs] == expected, words
        assert collapsed.decode() == plain_collapse([w.decode() for w in words], expected)


def test_table_with_odd_rows(spark):
    long = " ".join(f"w{i % 7000}" for i in range(40_000)) + " x" * 9
    texts = [*made_texts(60, 9), None, "", " \n", "no break space " * 8, "É é " * 5, long, "same " * 7, "same " * 7]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, runs string").repartition(3)
    rows = {r["doc_id"]: r for r in repetition.find_repetition(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = [w for w in re.split("[ \t-\r]+", text or "") if w]
        expected = [(0, 40_000, 7000), (40_000, 9, 1)] if text is long else plain_runs(words)
        assert [tuple(r) for r in rows[i]["runs"]] == expected
        assert rows[i]["collapsed"] == plain_collapse(words, expected)
    assert repetition.find_repetition(docs.limit(0)).collect() == []
