"""Licences of files, from notices in their text or from the nearest licence file above them.

Sentences that speak of a licence are compared with the usual notices by the
cosine of their TF-IDF vectors.  Files without a notice of their own inherit
from the nearest directory, their own or one above it, that has a licence file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenflow.modeling.util import broadcast_if_small
from ovenflow.session import run_path
from ovenflow.sources.sinks import write_parquet

#: The usual notices, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0, no rights reserved."),
]
CUE = r"(?i)licen[cs]|permission is|redistribution|rights reserved|\bCC0\b"
SENTENCE_END = r"\n|(?<=[.;!?])\s"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\.(txt|md))?$"


def terms(text: F.Column) -> F.Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]++"), lambda t: t != "")


def match_notices(docs: DataFrame, key: str, text_col: str, min_similarity: float) -> DataFrame:
    """Best licence per ``key`` with its ``similarity``; texts without a notice have no row."""
    spark = docs.sparkSession
    sentences = F.filter(F.split(text_col, SENTENCE_END), lambda s: s.rlike(CUE))
    said = write_parquet(
        docs.select(key, F.explode(F.array_distinct(sentences)).alias("sentence")), run_path(spark, "licence-sentences")
    )
    # Equal sentences are compared once, however many texts hold them.
    distinct = said.groupBy("sentence").agg(F.count("*").alias("texts"))
    counted = distinct.select("sentence", "texts", F.explode(terms(F.col("sentence"))).alias("term"))
    total = said.count()
    notices = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(NOTICES)], "notice int, license string, words string")
    notice_terms = notices.select("notice", "license", F.explode(terms(F.col("words"))).alias("term"))
    frequency = counted.groupBy("sentence", "texts", "term").count().groupBy("term").agg(F.sum("texts").alias("texts"))
    known = frequency.join(F.broadcast(notice_terms.select("term").distinct()), "term", "right").select("term", F.coalesce("texts", F.lit(0)).alias("n"))
    weight = F.log((1.0 + total) / (1.0 + F.col("n"))) + 1
    weights = F.broadcast(known.select("term", weight.alias("weight")))  # as many rows as the notices have words
    rare = F.lit(1.0) + F.log(F.lit((1.0 + total) / 2))
    notice_vectors = notice_terms.groupBy("notice", "license", "term").count().join(weights, "term").select("notice", "license", "term", (F.col("count") * F.col("weight")).alias("y"))
    notice_norms = notice_vectors.groupBy("notice").agg(F.sqrt(F.sum(F.col("y") ** 2)).alias("notice_norm"))
    vectors = counted.groupBy("sentence", "term").count().join(weights, "term", "left").select("sentence", "term", (F.col("count") * F.coalesce("weight", rare)).alias("x"))
    norms = vectors.groupBy("sentence").agg(F.sqrt(F.sum(F.col("x") ** 2)).alias("norm"))
    products = vectors.join(F.broadcast(notice_vectors), "term").groupBy("sentence", "notice", "license").agg(F.sum(F.col("x") * F.col("y")).alias("product"))
    similarity = F.col("product") / (F.col("norm") * F.col("notice_norm"))
    best = (
        products.join(norms, "sentence")
        .join(F.broadcast(notice_norms), "notice")
        .groupBy("sentence")
        .agg(F.max(F.struct(similarity.alias("similarity"), "license")).alias("best"))
        .where(F.col("best.similarity") >= min_similarity)
    )
    return said.join(broadcast_if_small(best, 50_000), "sentence").groupBy(key).agg(F.max("best").alias("best")).select(key, "best.license", "best.similarity")


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text", min_similarity: float = 0.75) -> DataFrame:
    """One row per row of ``files``: ``path``, ``license``, ``similarity``, ``origin`` and ``inherited_from``.

    ``origin`` is ``notice`` where the text has a notice of its own, ``directory``
    where the licence file of the nearest directory applies, else null.  Of
    several notices the most similar counts, of equally similar ones the last by
    name; the same holds for several licence files in one directory.

    Null texts have no notice.  Files without path inherit nothing and their
    notices are not read.  Rows that share a path share their notices.  An
    empty table gives an empty one; further columns are ignored.
    """
    directory = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    known = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    own = write_parquet(match_notices(known.where("path is not null"), "path", "text", min_similarity), run_path(files.sparkSession, "licences"))
    paths = known.select("path", directory.alias("directory"))
    of_directory = (
        own.where(F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE))
        .groupBy(directory.alias("above"))
        .agg(F.max(F.struct("similarity", "license")).alias("found"))
    )
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        paths.where("directory is not null")
        .select("directory")
        .distinct()
        .select("directory", F.explode(F.array_distinct(above)).alias("above"))
        .join(of_directory, "above")
        .groupBy("directory")
        .agg(F.max_by(F.struct("above", "found"), F.length("above")).alias("inherited"))
    )
    return (
        paths.join(own, "path", "left")
        .join(broadcast_if_small(nearest, 100_000), "directory", "left")
        .select(
            "path",
            F.coalesce("license", "inherited.found.license").alias("license"),
            F.coalesce("similarity", "inherited.found.similarity").alias("similarity"),
            F.when(F.col("license").isNotNull(), "notice").when(F.col("inherited").isNotNull(), "directory").alias("origin"),
            F.when(F.col("license").isNull(), F.col("inherited.above")).alias("inherited_from"),
        )
    )
