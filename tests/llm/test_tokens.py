"""Token counts equal encoding each whole text on its own."""

from __future__ import annotations

import os

import pytest

from ovenflow.llm import tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

#: Made up for the test: mixed scripts, special tokens, long texts with and without white space.
TEXTS = [
    "It's the cat's 12 pies, isn't it?",
    "",
    None,
    "<|startoftext|> plain <|endoftext|>",
    "École über ΑΣ é ́ ñ\n\tx",
    "we'll  go\n" * 9000,
    "ab1" * 30000,
    "word " * 7 + "x" * 70000 + " it's over",
    "same",
    "same",
]


def test_counts_equal_encoding_whole_texts(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    got = {r["id"]: r for r in tokens.count_tokens(df, TOKENIZER, token_limit=3).collect()}
    whole = tokens.load_tokenizer(open(TOKENIZER, encoding="utf-8").read())
    for i, text in enumerate(TEXTS):
        expected = len(whole.encode(text or "", add_special_tokens=False).ids)
        assert (got[i]["n_tokens"], got[i]["n_bytes"]) == (expected, len((text or "").encode()))
        assert got[i]["over_limit"] == (expected > 3)


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "text string, n_tokens string")
    assert tokens.count_tokens(empty, TOKENIZER).collect() == []
    clash = spark.createDataFrame([("a b", "old")], "text string, n_tokens string")
    assert tokens.count_tokens(clash, TOKENIZER).first()["n_tokens"] == 2


def test_full_memory_changes_nothing(monkeypatch):
    tokenizer = tokens.load_tokenizer(open(TOKENIZER, encoding="utf-8").read())
    texts = [f"word{i} ΑΣ\x1c other{i % 7}\ttab {'y' * i}" for i in range(300)] * 2
    expected = [len(tokenizer.encode(t, add_special_tokens=False)) for t in texts]
    assert tokens.token_lengths(texts, tokenizer, {}) == expected
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 10)
    monkeypatch.setattr(tokens, "GROUP_BYTES", 100)
    assert tokens.token_lengths(texts, tokenizer, {}) == expected


@pytest.mark.parametrize("size", [5, 16, 1000])
def test_pieces_lose_nothing(size):
    for text in TEXTS:
        assert "".join(tokens.pieces(text or "", size)) == (text or "")
