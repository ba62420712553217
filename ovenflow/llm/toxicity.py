"""Severity of toxic language by ordinal regression on telling words.

A cumulative-link model shares one weight per word across the ordered
thresholds between severity grades; a document's score is its expected grade.
The features are sparse: only words that stand out in toxic documents count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenflow.llm.language import letters_only
from ovenflow.modeling.util import broadcast_if_small
from ovenflow.session import run_path
from ovenflow.sources.sinks import write_parquet

#: Beginnings of longer words are features as well, so that compounds of a telling stem count.
STEM_LETTERS = range(4, 8)


@dataclass(frozen=True)
class SeverityModel:
    """Weights per word, and the thresholds between grades in rising order."""

    words: tuple[str, ...]
    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, features: np.ndarray) -> np.ndarray:
        """Per document the probability of at least grade 1, 2, ..."""
        return logistic((features @ self.weights)[:, None] - self.thresholds[None, :])


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def word_features(texts: list[str], index: dict[str, int]) -> np.ndarray:
    """Log counts of the indexed words and stems, one row per text."""
    out = np.zeros((len(texts), len(index)))
    for row, text in zip(out, texts):
        words = text.split()
        found = Counter(w for w in words if w in index)
        for n in STEM_LETTERS:
            found.update(stem for w in words if len(w) > n and (stem := w[:n] + "+") in index)
        for form, count in found.items():
            row[index[form]] = np.log1p(count)
    return out


def fit_cumulative_link(x: np.ndarray, grades: np.ndarray, n_grades: int, penalty: float = 0.3, steps: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of a proportional-odds model: Newton's method on the likelihood less an L2 penalty."""
    n_words = x.shape[1]
    # A grade lies between two thresholds; each side is linear in weights and thresholds.
    marks = np.eye(n_grades + 1)[:, 1:-1]
    upper, lower = np.hstack([-x, marks[grades + 1]]), np.hstack([-x, marks[grades]])
    shares = np.array([(grades >= g).sum() + 0.5 for g in range(1, n_grades)]) / (len(grades) + 1)
    found = np.concatenate([np.zeros(n_words), np.log(1 / np.minimum(shares, 1 - 1e-9) - 1) + 1e-3 * np.arange(n_grades - 1)])
    shrink = np.where(np.arange(len(found)) < n_words, penalty, 1e-6)

    def sides(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        up = np.where(grades == n_grades - 1, 1.0, logistic(upper @ at))
        down = np.where(grades == 0, 0.0, logistic(lower @ at))
        return up, down, np.maximum(up - down, 1e-300)

    def loss(at: np.ndarray) -> float:
        if (np.diff(at[n_words:]) <= 0).any():
            return np.inf
        return -np.log(sides(at)[2]).sum() + (shrink * at**2).sum() / 2

    now = loss(found)
    for _ in range(steps):
        up, down, between = sides(found)
        a, b = up * (1 - up) / between, down * (1 - down) / between
        slope = upper.T @ a - lower.T @ b - shrink * found
        cross = upper.T @ (lower * (a * b)[:, None])
        curve = upper.T @ (upper * (a * a - a * (1 - 2 * up))[:, None]) + lower.T @ (lower * (b * b + b * (1 - 2 * down))[:, None]) - cross - cross.T
        step = np.linalg.solve(curve + np.diag(shrink), slope)
        while (after := loss(found + step)) > now and np.abs(step).max() > 1e-9:
            step = step / 2
        if now - after < 1e-6:
            break
        found, now = found + step, after
    return found[:n_words], found[n_words:]


def learn_severity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_grades: int = 3,
    labelled_rows: int = 10_000,
    max_words: int = 300,
    min_documents: int = 4,
) -> SeverityModel:
    """Learn from about ``labelled_rows`` labelled documents at most; the bound holds whatever the corpus.

    ``labels`` has the id and ``toxic`` (0 or 1); with several labels 1 counts.  A
    fit with a single threshold orders the toxic texts, which are then dealt
    into the grades 1 to ``n_grades - 1`` in equal parts, and the model of all grades
    is fitted to these.  Equal texts count once.  Words that occur in at least
    ``min_documents`` sampled documents and clearly more often in toxic ones
    become features, ``max_words`` at most.  Without examples of both kinds all texts
    get the grade at hand.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max("toxic").cast("int").alias("_toxic"))
    share = labelled_rows / max(known.count(), labelled_rows)
    drawn = known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share * 1_000_000)
    sample = write_parquet(
        docs.select(id_col, letters_only(text_col).alias("text"))
        .join(broadcast_if_small(drawn, 2 * labelled_rows), id_col)
        .groupBy(F.xxhash64("text").alias("print"))
        .agg(F.max("_toxic").alias("label"), F.first("text").alias("text")),
        run_path(docs.sparkSession, "labelled-texts"),
    )
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    n_toxic, n_other = totals.get(1, 0), totals.get(0, 0)
    if not n_toxic or not n_other:
        return SeverityModel((), np.zeros(0), np.full(n_grades - 1, 500.0 if n_other or not n_toxic else -500.0))
    in_toxic, in_other = F.col("toxic") / n_toxic, F.col("other") / n_other
    overall = (F.col("toxic") + F.col("other")) / (n_toxic + n_other)
    stands_out = (in_toxic - in_other) / F.sqrt(overall * (1 - overall) * (1 / n_toxic + 1 / n_other) + 1e-12)
    words = F.split("text", " ")
    stems = [F.transform(F.filter(words, lambda w: F.length(w) > n), lambda w: F.concat(F.substring(w, 1, n), F.lit("+"))) for n in STEM_LETTERS]
    chosen = (
        sample.select("label", F.explode(F.array_distinct(F.concat(words, *stems))).alias("word"))
        .where("word <> ''")
        .groupBy("word")
        .agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("other"))
        .where(F.col("toxic") + F.col("other") >= min_documents)
        .withColumn("stands_out", stands_out)
        .where("stands_out > 4")
        .orderBy(F.desc("stands_out"), "word")
        .limit(max_words)
    )
    words = tuple(r["word"] for r in chosen.collect())
    index = {w: i for i, w in enumerate(words)}

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = word_features(batch["text"].tolist(), index)
            yield pd.DataFrame({"label": batch["label"], "features": list(x)})

    rows = sample.mapInPandas(featured, "label int, features array<double>").toPandas()
    features, labelled = np.stack(rows["features"]).reshape(len(rows), len(words)), rows["label"].to_numpy()
    score = features @ fit_cumulative_link(features, labelled, 2)[0]
    grades = labelled.astype(int)
    toxic = np.flatnonzero(labelled)
    grades[toxic[np.argsort(score[toxic], kind="stable")]] = 1 + np.arange(len(toxic)) * (n_grades - 1) // len(toxic)
    return SeverityModel(words, *fit_cumulative_link(features, grades, n_grades))


def score_severity(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """Add ``severity`` (the expected grade) and ``toxic`` (more likely than not above grade 0) to every row.

    Whole texts count.  Null and empty texts, and those without any telling
    word, get the model's score for no telling words.  Repeated rows get equal scores;
    an empty table gives an empty one; existing columns of the names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("severity double, toxic boolean")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = {w: i for i, w in enumerate(sent.value.words)}
        for texts in batches:
            reach = sent.value.reach(word_features(texts.tolist(), index))
            yield pd.DataFrame({"severity": reach.sum(axis=1), "toxic": reach[:, 0] >= 0.5})

    return (
        docs.withColumn("_severity", scored(letters_only(text_col)))
        .withColumns({"severity": F.col("_severity.severity"), "toxic": F.col("_severity.toxic")})
        .drop("_severity")
    )
