"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Per language, a
raw-content zstandard dictionary is filled from labelled texts; a text is then
compressed with each dictionary and gets the language of the smallest result.
When the two smallest are nearly equal, the text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Bytes of text that are compressed at once, so that long texts keep profiting from the dictionary.
BLOCK_BYTES = 8192
LEVEL = 7


def letters_only(text_col: str) -> F.Column:
    """Lower-case letters of a text, with one space for whatever stands between them."""
    return F.regexp_replace(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[^\p{L}]++", " ")


def learn_dictionaries(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    documents_per_language: int = 400,
    dictionary_bytes: int = 110_000,
) -> dict[str, bytes]:
    """Fill one dictionary per language from a bounded sample of labelled texts.

    About ``documents_per_language`` documents of each language are drawn at
    random with a fixed seed, cut into pieces of 1,000 characters, and
    pieces are taken in hash order until ``dictionary_bytes`` are reached.  What
    reaches the driver is bounded by the number of languages times
    ``dictionary_bytes``.  Rows without text or language are left out; repeated
    pieces are taken once.  The most frequent language comes first: it wins ties.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    )
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    shares = F.create_map(
        *[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, documents_per_language / n))]
    )
    drawn = rows.where(F.rand(seed=7) < shares[F.col("lang")]).withColumn("text", letters_only("text"))
    cut = drawn.select(
        "lang",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.floor(F.length("text") / 1000).cast("int")),
                lambda i: F.substring(F.col("text"), i * 1000 + 1, F.lit(1000)),
            )
        ).alias("piece"),
    )
    in_hash_order = Window.partitionBy("lang").orderBy(F.xxhash64("piece"), "piece")
    taken = (
        cut.where(F.trim("piece") != "")
        .distinct()
        .withColumn("before", F.sum(F.octet_length("piece")).over(in_hash_order) - F.octet_length("piece"))
        .where(F.col("before") < dictionary_bytes)
        .groupBy("lang")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("before", "piece"))), lambda x: x["piece"]), " ").alias("content"))
    )
    content = {r["lang"]: r["content"].encode()[:dictionary_bytes] for r in taken.collect()}
    return {lang: content[lang] for lang in sorted(content, key=lambda x: (-counts[x], x))}


@lru_cache(maxsize=4)
def load_compressors(contents: tuple[bytes, ...]) -> list:
    """One compressor per dictionary, built once per Python worker."""
    import zstandard as zstd

    made = []
    for content in contents:
        settings = zstd.ZstdCompressionParameters.from_level(
            LEVEL, source_size=BLOCK_BYTES, dict_size=len(content), min_match=3, write_content_size=False
        )
        dictionary = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        made.append(zstd.ZstdCompressor(dict_data=dictionary, compression_params=settings))
    return made


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text", min_margin: float = 0.005
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to every row of ``docs``.

    ``score`` is the margin: by what share of the second smallest size the
    smallest one is smaller (0 to 1).  ``accepted`` is false where it is below
    ``min_margin``.  The whole text counts, in blocks of ``BLOCK_BYTES``.

    A text that is null or has no letter gets ``und``, score 0 and is not
    accepted; so does every text when ``dictionaries`` is empty.  With one
    dictionary the margin is 1.  Equal sizes go to the dictionary that comes
    first.  Existing columns of the three names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast((list(dictionaries), tuple(dictionaries.values())))

    @F.pandas_udf("lang_pred string, score double")
    def smallest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        langs, contents = sent.value
        compressors = load_compressors(contents)
        for texts in batches:
            found = []
            for text in texts:
                if not langs or not text.strip():
                    found.append((UNDETERMINED, 0.0))
                    continue
                blocks = [text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
                sizes = [sum(len(c.compress(b)) for b in blocks) for c in compressors]
                best = sizes.index(min(sizes))
                second = min((s for i, s in enumerate(sizes) if i != best), default=None)
                found.append((langs[best], 1.0 if second is None else (second - sizes[best]) / second))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return (
        docs.withColumn("_language", smallest(letters_only(text_col).cast("binary")))
        .withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")})
        .withColumn("accepted", (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_margin))
        .drop("_language")
    )
