"""Clean a corpus of documents for training: five stages, each over all that the one before kept.

A stage takes the session, the documents and the folder of tables, and returns
documents.  ``run`` writes every stage's result to the shared work folder and
reads it again, so a stage starts from files and not from a long plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenflow.llm import decontamination, language, mixing, privacy, queries, simhash
from ovenflow.session import run_path
from ovenflow.sources.sinks import write_parquet


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is clear."""
    dictionaries = language.learn_dictionaries(docs)
    return language.identify_language(docs, dictionaries).where("accepted").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, once.

    Rows that share an id but not a text stay; so do documents without id, which no group can name.
    """
    groups = simhash.near_duplicates(docs, shingle_words=3, radius=2)
    first = groups.where("doc_id = component_id").select("doc_id")
    named = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.select(docs.columns).union(docs.where("doc_id is null"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontamination.find_contamination(docs, queries.read(spark, sf_dir, "benchmark"))
    return found.where("not contaminated").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and the words that disclose it; every document stays."""
    found = privacy.find_personal_data(docs)
    return found.withColumn("text", privacy.without_spans(F.col("text"), F.col("spans"))).withColumn(
        "n_chars", F.length("text").cast("long")
    ).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Read each document as often as the target shares of words ask for.

    A document with two copies has two rows, numbered by ``copy``; one without copies, mostly
    toxic text, has none.  ``n_words``, ``probabilities``, ``rate`` and ``copies`` tell why.
    """
    labels = queries.label_domains(queries.read(spark, sf_dir, "labels"))
    found = mixing.mix_sources(docs, labels, queries.MIX).where("copies > 0")
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("personal_data", without_personal_data),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = queries.read(spark, sf_dir, "documents")
    path = run_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), os.path.join(path, name))
    return docs
