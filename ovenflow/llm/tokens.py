"""Token counts of whole texts with a public tokenizer.

Texts go to Python as Arrow batches and only lengths come back.  Inside a
batch the texts are cut into pieces at white space, and the pieces are counted in groups
of about equal size in bytes, so one very long text neither holds up a group nor makes the
encodings of a group outgrow the task's memory.  Tokens don't span white space, so each
different word is encoded once and its length remembered within the task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of one piece of a text, and bytes of one group of pieces that is counted together.
PIECE_CHARS = 32_768
GROUP_BYTES = 262_144
#: Words whose length is remembered at once, and the longest word to remember.
REMEMBERED_WORDS = 300_000
REMEMBERED_CHARS = 64


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut ``text`` before white space, into pieces of about ``size`` characters.

    A tokenizer that splits at white space before merging gives the pieces
    together the tokens of the whole.  A stretch without any white space stays
    in one piece, however long it is.
    """
    start = 0
    while len(text) - start > size:
        cut = max(text.rfind(" ", start + 1, start + size), text.rfind("\n", start + 1, start + size))
        if cut < 0:
            ahead = [x for x in (text.find(" ", start + size), text.find("\n", start + size)) if x >= 0]
            if not ahead:
                break
            cut = min(ahead)
        yield text[start:cut]
        start = cut
    yield text[start:]


@lru_cache(maxsize=2)
def load_tokenizer(definition: str):
    """The tokenizer of a JSON definition, built once per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_lengths(texts: list[str], tokenizer, known: dict[str, int]) -> list[int]:
    """Tokens per text, counting pieces in groups of about ``GROUP_BYTES`` bytes.

    ``known`` holds the lengths of words met before and is emptied when it is full.
    """
    counts = [0] * len(texts)
    group: list[tuple[int, list[str]]] = []
    size = 0

    def flush() -> None:
        nonlocal size
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        new = list({word for _, words in group for word in words if word not in known})
        known.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        for owner, words in group:
            counts[owner] += sum(map(known.__getitem__, words))
        for word in new:
            if len(word) > REMEMBERED_CHARS:
                del known[word]
        group.clear()
        size = 0

    for i, text in enumerate(texts):
        for piece in pieces(text):
            group.append((i, piece.replace("\n", " ").split(" ")))
            size += len(piece.encode("utf-8", "surrogatepass"))
            if size >= GROUP_BYTES:
                flush()
    flush()
    return counts


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text", token_limit: int = 2048
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` to every row of ``docs``.

    ``tokenizer_file`` is a tokenizer definition in JSON whose tokens never
    span white space; it is read once on the driver and sent to the executors
    (a few megabytes).  Begin and end tokens are not added; strings of special
    tokens inside a text count as the tokenizer's default has it.

    A null text counts as an empty one: 0 bytes, 0 tokens.  Repeated rows and an
    empty table give as many rows as they have.  Columns of ``docs`` that bear
    one of the three new names are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer, known = load_tokenizer(definition.value), {}
        for texts in batches:
            yield pd.Series(token_lengths(texts.tolist(), tokenizer, known), dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumns(
        {"n_bytes": F.octet_length(text).cast("long"), "n_tokens": lengths(text)}
    ).withColumn("over_limit", F.col("n_tokens") > token_limit)
