"""The corpus operators applied to whole tables, with production settings.

Each function takes a session and a folder of Parquet tables and returns one
row per row of the table it judges.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenflow.llm import (
    centroids,
    decontamination,
    embeddings,
    language,
    mixing,
    privacy,
    quality,
    repetition,
    simhash,
    tokens,
    toxicity,
    url_filter,
)
from ovenflow.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokens.count_tokens(docs, tokenizer).drop("text")


def held_out(parts: int = 4, part: int = 2) -> F.Column:
    """Whether a document is kept from training: a fixed one of ``parts`` equal parts of all ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out())
    dictionaries = language.learn_dictionaries(docs.where(~F.col("held_out")))
    found = language.identify_language(docs, dictionaries)
    return found.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in a passage of the benchmark, and the items found."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: 3-word shingles, at most 2 differing bits."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle_words=3, radius=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


#: Hosts with one of these names are blocked unless a rule says otherwise.
BLOCKED_NAMES = ["adult-x", "ads-track", "casino-win", "cheap-pills", "free-bets", "spam-farm"]
URL_RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url may be used: by rule, else by whether its host is listed."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    listed = F.arrays_overlap(F.split("key", r"\."), F.array(*[F.lit(x) for x in BLOCKED_NAMES]))
    return url_filter.judge_urls(pages, URL_RULES, listed).drop("url")


#: Wanted share of words per domain.
MIX = {"good": 0.85, "plain": 0.145, "toxic": 0.005}


def label_domains(labels: DataFrame) -> DataFrame:
    """Domains of the labelled documents: toxic ones, and the others by quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "plain")
    return labels.select("doc_id", domain.alias("domain"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is to be read so that the domains' words meet their target shares."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return mixing.mix_sources(docs, label_domains(read(spark, data_dir, "labels")), MIX).drop("text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a hash of what was found by form, and all spans."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = privacy.find_personal_data(docs)
    of_kind = lambda kinds: F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *[F.size(of_kind([k])).cast("long").alias(f"n_{k}") for k in privacy.KINDS],
        F.sha2(privacy.span_list(of_kind(privacy.KINDS)), 256).alias("base_sha256"),
        privacy.span_list(F.col("spans")).alias("spans"),
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.learn_severity(docs, read(spark, data_dir, "labels"))
    return toxicity.score_severity(docs, model).drop("text")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors that are linked by a cosine of 0.9 or more."""
    return embeddings.near_duplicate_vectors(read(spark, data_dir, "embeddings"), threshold=0.9)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every vector of 64 components: 16 centroids, moved three times."""
    found = centroids.cluster_vectors(read(spark, data_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def repeated_words(docs: DataFrame) -> DataFrame:
    """Stretches of repeating words in every document: their number, the one with most periods, and hashes.

    ``runs_sha256`` is of all runs, ``collapsed_sha256`` of the text with one period of each.
    """
    found = repetition.find_repetition(docs.select("doc_id", "text"))
    more_periods = lambda a, b: a["length"] * b["period"] >= b["length"] * a["period"]
    longest = F.reduce(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))),
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(more_periods(best, run), best).otherwise(run),
    )
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"longest.{c}").alias(c) for c in ("start", "length", "period")],
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda r: F.concat(r, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of all ids."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").select("doc_id", "quality").where(~held_out(5, 0))
    found = quality.score_quality(docs, quality.learn_quality(docs, labels))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
