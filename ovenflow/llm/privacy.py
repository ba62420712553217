"""Find and take out personal data, and the words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form.  Words that stand near one of them again and again, and hardly
anywhere else, disclose it even after it is gone: seeing the word tells nearly as
much as the value would.  Such words are generalised or removed as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenflow.modeling.util import broadcast_if_small
from ovenflow.session import run_path
from ovenflow.sources.sinks import write_parquet

KINDS = ["email", "ip", "card", "phone"]

# Possessive quantifiers and the look-behinds keep the search linear on long runs of digits or letters.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

WORD = r"[^\p{L}\p{N}]++"


def passes_luhn(value: F.Column) -> F.Column:
    """The check sum of card numbers: every second digit from the right counts double."""
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))
    doubled = F.array(*[F.lit(d) for d in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)),
        F.lit(0),
        lambda t, i: t
        + F.when(i % 2 == 0, F.get(doubled, F.substring(digits, i, F.lit(1)).cast("int"))).otherwise(
            F.substring(digits, i, F.lit(1)).cast("int")
        ),
    )
    return total % 10 == 0


def matches(text: F.Column, kind: str, pattern: str) -> F.Column:
    """All matches of a pattern, as structs of kind, start, end (code points, end exclusive) and value."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    return F.aggregate(
        F.arrays_zip(gaps.alias("gap"), values.alias("value")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>").alias("found")),
        lambda s, x: F.struct(
            (s["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["value"]), F.lit(0))).alias("at"),
            F.when(x["value"].isNull(), s["found"])
            .otherwise(
                F.array_append(
                    s["found"],
                    F.struct(
                        F.lit(kind).alias("kind"),
                        (s["at"] + F.length(x["gap"])).alias("start"),
                        (s["at"] + F.length(x["gap"]) + F.length(x["value"])).alias("end"),
                        x["value"].alias("value"),
                    ),
                )
            )
            .alias("found"),
        ),
        lambda s: s["found"],
    )


def personal_spans(text: F.Column) -> F.Column:
    """E-mail addresses, IP addresses, card and phone numbers of a text, by kind and start."""
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    n_digits = lambda x: F.length(F.regexp_replace(x["value"], "[^0-9]", ""))
    emails = F.when(text.contains("@"), matches(text, "email", EMAIL)).otherwise(none)
    ips = F.when(text.rlike(r"[0-9]\.[0-9]"), F.filter(matches(text, "ip", IP), lambda x: x["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")))
    cards = F.when(text.rlike(CARD), F.filter(matches(text, "card", CARD), lambda x: passes_luhn(x["value"])))
    phones = F.when(text.contains("+"), F.filter(matches(text, "phone", PHONE), lambda x: n_digits(x).between(8, 15)))
    return F.concat(emails, F.coalesce(ips, none), F.coalesce(cards, none), F.coalesce(phones, none))


def near_words(text: F.Column, span: F.Column, reach: int) -> F.Column:
    """Words within ``reach`` characters of a span that stand there whole, as structs of word, start and end."""
    kind = "array<struct<word:string,start:int,end:int>>"

    def side(begin: F.Column, end: F.Column) -> F.Column:
        # One character more on either side tells whether the outermost words are whole.
        first = F.greatest(F.lit(0), begin - 1)
        part = F.substring(text, first + 1, F.least(end + 1, F.length(text)) - first)
        gaps, words = F.split(part, r"[\p{L}\p{N}]++", -1), F.regexp_extract_all(part, F.lit(r"[\p{L}\p{N}]++"), F.lit(0))
        found = F.aggregate(
            F.arrays_zip(gaps.alias("gap"), words.alias("word")),
            F.struct(first.alias("at"), F.array().cast(kind).alias("found")),
            lambda s, x: F.struct(
                (s["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["word"]), F.lit(0))).alias("at"),
                F.when(x["word"].isNull(), s["found"])
                .otherwise(
                    F.array_append(
                        s["found"],
                        F.struct(
                            F.lower(x["word"]).alias("word"),
                            (s["at"] + F.length(x["gap"])).alias("start"),
                            (s["at"] + F.length(x["gap"]) + F.length(x["word"])).alias("end"),
                        ),
                    )
                )
                .alias("found"),
            ),
            lambda s: s["found"],
        )
        return F.filter(found, lambda w: (w["start"] >= begin) & (w["end"] <= end))

    return F.concat(
        side(F.greatest(F.lit(0), span["start"] - reach), span["start"]),
        side(span["end"], F.least(F.length(text), span["end"] + reach)),
    )


def word_spans(text: F.Column, kinds: F.Column) -> F.Column:
    """Every place of the words that are keys of ``kinds``, as structs of kind, start, end and value."""
    found = F.aggregate(
        F.arrays_zip(
            F.split(text, r"[\p{L}\p{N}]++", -1).alias("gap"),
            F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]++"), F.lit(0)).alias("word"),
        ),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>").alias("found")),
        lambda s, x: F.struct(
            (s["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["word"]), F.lit(0))).alias("at"),
            F.when(
                F.coalesce(F.map_contains_key(kinds, F.lower(F.coalesce(x["word"], F.lit("")))), F.lit(False)),
                F.array_append(
                    s["found"],
                    F.struct(
                        kinds[F.lower(x["word"])].alias("kind"),
                        (s["at"] + F.length(x["gap"])).alias("start"),
                        (s["at"] + F.length(x["gap"]) + F.length(x["word"])).alias("end"),
                        F.lower(x["word"]).alias("value"),
                    ),
                ),
            )
            .otherwise(s["found"])
            .alias("found"),
        ),
        lambda s: s["found"],
    )
    return F.array_sort(found)


def disclosing_words(contexts: DataFrame, docs: DataFrame, text_col: str, threshold: float, min_documents: int) -> DataFrame:
    """Words with the largest share of a value's information that each ``disclosed``.

    A value that occurs in a share p of the documents carries -log p; a word near
    it in a share q of the documents that have the word leaves -log q of that
    open.  Most values are too rare to be judged one by one, so all values
    together are judged as one more: a word that hardly occurs without some value
    near it discloses that there was one.  Words below ``threshold`` or with
    fewer than ``min_documents`` documents are left out.
    """
    spark = docs.sparkSession
    together = F.count_distinct("doc").alias("together")
    enough = F.col("together") >= min_documents
    of_value = contexts.groupBy("value").agg(F.count_distinct("doc").alias("value_documents"))
    near_one = contexts.groupBy("value", "word").agg(together).where(enough).join(of_value, "value").drop("value")
    with_any = F.lit(contexts.select("doc").distinct().count())
    near_any = contexts.groupBy("word").agg(together).where(enough).withColumn("value_documents", with_any)
    near = write_parquet(near_one.unionByName(near_any), run_path(spark, "near-words"))
    words = broadcast_if_small(near.select("word").distinct(), 200_000)
    all_words = docs.select(F.explode(F.array_distinct(F.split(F.lower(text_col), WORD))).alias("word"))
    frequency = all_words.join(words, "word", "left_semi").groupBy("word").agg(F.count("*").alias("documents"))
    total = F.lit(float(max(docs.count(), 2)))
    information = F.log(total / F.least(F.col("value_documents"), total - 1))
    open_part = F.log(F.greatest(F.lit(1.0), F.col("documents") / F.col("together")))
    return near.join(frequency, "word").groupBy("word").agg(F.max(1 - open_part / information).alias("disclosed")).where(F.col("disclosed") >= threshold)


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    generalise_at: float = 0.9,
    remove_at: float = 0.99,
    min_documents: int = 3,
    reach: int = 60,
) -> DataFrame:
    """Add ``spans`` to every row of ``docs``: structs of kind, start, end and value, by kind and start.

    Kinds are email, ip, card and phone, then ``general`` and ``remove`` for
    words that disclose at least ``generalise_at`` and ``remove_at`` of one of
    these, or of there being any, seen within ``reach`` characters of it in at
    least ``min_documents`` documents.  Such words are found wherever they stand, in all documents.

    Null texts count as empty and have no spans.  Rows that share an id and a text
    get the same spans; rows that share an id only don't mix.  Rows without id
    don't count for what a word discloses.  An empty table gives an empty one; an existing
    column ``spans`` is replaced.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.drop("spans").withColumn("spans", personal_spans(text))
    key = F.xxhash64(F.col(id_col), text)
    held = (
        found.where(F.col(id_col).isNotNull())
        .select(key.alias("doc"), F.explode("spans").alias("span"), text.alias("_text"))
        .select("doc", F.col("span.value").alias("value"), F.explode(near_words(F.col("_text"), F.col("span"), reach)).alias("near"))
        .select("doc", "value", "near.*")
        .distinct()
    )
    contexts = write_parquet(held, run_path(spark, "personal-contexts"))
    telling = disclosing_words(contexts, docs, text_col, generalise_at, min_documents)
    kind = F.when(F.col("disclosed") >= remove_at, "remove").otherwise("general")
    words = write_parquet(telling.select("word", kind.alias("kind")), run_path(spark, "disclosing-words"))
    held_words = (
        found.select(key.alias("doc"), F.explode(F.array_distinct(F.split(F.lower(text), WORD))).alias("word"))
        .join(broadcast_if_small(words, 200_000), "word")
        .groupBy("doc")
        .agg(F.map_from_entries(F.collect_set(F.struct("word", "kind"))).alias("_words"))
    )
    held_words = write_parquet(held_words, run_path(spark, "documents-with-words"))
    joined = found.withColumn("doc", key).join(broadcast_if_small(held_words, 20_000), "doc", "left").drop("doc")
    # Words inside a value go with it.
    outside = lambda w: ~F.exists("spans", lambda s: (s["start"] <= w["start"]) & (w["end"] <= s["end"]))
    added = F.filter(word_spans(text, F.col("_words")), outside)
    return joined.withColumn("spans", F.when(F.col("_words").isNull(), F.col("spans")).otherwise(F.concat("spans", added))).drop("_words")


def without_spans(text: F.Column, spans: F.Column) -> F.Column:
    """The text with each span replaced by its kind in angle brackets, and ``remove`` spans by nothing.

    Where spans overlap, the one that begins first counts, up to the end of the last.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    merged = F.aggregate(
        ordered,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda s, x: F.struct(
            F.greatest(s["at"], x["end"]).alias("at"),
            F.when(x["start"] < s["at"], s["parts"])
            .otherwise(
                F.concat(
                    s["parts"],
                    F.array(
                        F.substring(text, s["at"] + 1, x["start"] - s["at"]),
                        F.when(x["kind"] == "remove", "").otherwise(F.concat(F.lit("<"), x["kind"], F.lit(">"))),
                    ),
                )
            )
            .alias("parts"),
        ),
        lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) == 0, text).otherwise(merged)


def span_list(spans: F.Column) -> F.Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
