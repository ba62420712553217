"""Score the quality of texts with word vectors from random indexing and a small neural network.

Every known word has a fixed sparse random vector.  A word's meaning is the sum of
the random vectors of the words around it, over all texts; a text is the mean of its
words' meanings.  A network with one hidden layer, fitted to labelled texts, turns that
mean into a score, and a temperature chosen on texts that it wasn't fitted to makes the
score a probability.  Words that are not known count by their form, such as
capital letters, digits or odd signs.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenflow.modeling.util import broadcast_if_small
from ovenflow.session import run_path
from ovenflow.sources.sinks import write_parquet

#: Stands for a word that repeats the one before it.
REPEAT = "↻"
#: Words looked up at once.
BLOCK_WORDS = 200_000


def form(word: str) -> str:
    """A word's case, and its last sign unless that is a letter; ``0`` stands for all digits.

    A form holds a space, so that no word can equal it.
    """
    last = word[-1]
    return ("A " if word.isupper() else "a ") + ("" if last.isalpha() else "0" if last.isdecimal() else last)


class Lookup:
    """Numbers the words of a text: a known word has its own number, others that of their form, or 0."""

    def __init__(self, words: tuple[str, ...]):
        self.known = {w: i + 1 for i, w in enumerate(words)}

    def numbers(self, text: str) -> np.ndarray:
        words, known = text.split(), self.known.get
        found = np.array([known(w) or known(form(w), 0) for w in words], dtype=np.int64)
        repeats = np.fromiter(map(operator.eq, words[1:], words), dtype=bool, count=max(len(words) - 1, 0))
        found[1:][repeats] = known(REPEAT, 0)
        return found


def means(texts: list[str], lookup: Lookup, vectors: np.ndarray) -> np.ndarray:
    """Mean vector of each text's words; zeros without words."""
    out = np.zeros((len(texts), vectors.shape[1]))
    for row, text in zip(out, texts):
        numbers = lookup.numbers(text)
        for start in range(0, len(numbers), BLOCK_WORDS):
            row += vectors[numbers[start : start + BLOCK_WORDS]].sum(axis=0)
        row /= max(len(numbers), 1)
    return out


@dataclass(frozen=True)
class QualityModel:
    """Known words with their meanings as the network's hidden layer sees them, and the rest of the network."""

    words: tuple[str, ...]
    inputs: np.ndarray
    hidden_bias: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str], lookup: Lookup) -> np.ndarray:
        hidden = np.tanh(means(texts, lookup, self.inputs) + self.hidden_bias)
        return logistic(hidden @ self.weights + self.bias)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int, steps: int = 600, rate: float = 0.01, penalty: float = 1e-4) -> list[np.ndarray]:
    """Weights and biases of both layers, by gradient descent with adaptive steps on the cross-entropy."""
    rng = np.random.default_rng(0)
    parts = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    slopes, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        inner = np.tanh(x @ parts[0] + parts[1])
        error = (logistic(inner @ parts[2] + parts[3]) - y) / len(y)
        back = np.outer(error, parts[2]) * (1 - inner**2)
        for i, slope in enumerate([x.T @ back, back.sum(axis=0), inner.T @ error, error.sum(keepdims=True)]):
            slope = slope + penalty * parts[i]
            slopes[i] = 0.9 * slopes[i] + 0.1 * slope
            squares[i] = 0.999 * squares[i] + 0.001 * slope**2
            parts[i] = parts[i] - rate * (slopes[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
    return parts


def best_temperature(values: np.ndarray, y: np.ndarray) -> float:
    """The divisor that makes the network's outputs most likely on texts it wasn't fitted to."""
    choices = np.geomspace(0.25, 8, 61)
    losses = [-np.log(np.where(y == 1, p := logistic(values / t), 1 - p) + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def word_meanings(docs: DataFrame, words: tuple[str, ...], text_col: str, dimensions: int, window: int = 2, marks: int = 4) -> np.ndarray:
    """For each known word the sum of the random vectors of itself and its neighbours, over all texts.

    Sums are whole numbers, so the order in which tasks finish doesn't matter.  A task sends its
    sums, at most one per word and dimension, and Spark adds them up.  Row 0 is for words without number.
    """
    rng = np.random.default_rng(1)
    places = rng.integers(0, dimensions, (marks, len(words) + 1))
    signs = rng.choice([-1.0, 1.0], (marks, len(words) + 1))
    signs[:, 0] = 0
    size = (len(words) + 1) * dimensions
    apart = np.zeros(window, dtype=np.int64)

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup, total = Lookup(words), np.zeros(size)

        def add(texts: list[np.ndarray]) -> None:
            numbers = np.concatenate(texts)
            for shift in range(-window, window + 1):
                of, near = numbers[max(-shift, 0) : len(numbers) - max(shift, 0)], numbers[max(shift, 0) : len(numbers) + min(shift, 0)]
                for place, sign in zip(places, signs):
                    np.add(total, np.bincount(of * dimensions + place[near], sign[near], size), out=total)

        waiting, count = [apart], 0
        for batch in batches:
            for text in batch["text"]:
                waiting += [lookup.numbers(text), apart]
                count += len(waiting[-2])
                if count >= BLOCK_WORDS:
                    add(waiting)
                    waiting, count = [apart], 0
        add(waiting)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"cell": used, "total": total[used]})

    summed = (
        docs.select(F.col(text_col).alias("text"))
        .where("text is not null")
        .mapInPandas(added, "cell int, total bigint")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()  # at most one row per component of the known words
    )
    out = np.zeros(size)
    out[summed["cell"].to_numpy()] = summed["total"].to_numpy()
    out = out.reshape(-1, dimensions)
    out[0] = 0
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1)


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    labelled_rows: int = 10_000,
    min_share: float = 0.01,
    dimensions: int = 64,
    hidden: int = 24,
) -> QualityModel:
    """Learn from ``labels`` (id and label 0 or 1) and from all texts of ``docs``.

    The network is fitted to about ``labelled_rows`` labelled texts at most, drawn by a
    hash of their id, so memory on the driver is bounded; one in five of them sets the temperature.
    Words and forms in at least ``min_share`` of these texts, and in three, are the known ones.
    Their meanings come from all texts.  With several labels for an id the largest
    counts; other values than 0 and 1 and null ids are left out.  Without examples of both
    kinds every text gets the same score: the share of label 1, or 0.5 without any example.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).cast("int").alias("_label"))
    share = labelled_rows / max(known.count(), labelled_rows)
    drawn = known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share * 1_000_000)
    sample = write_parquet(
        docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .join(broadcast_if_small(drawn, 2 * labelled_rows), id_col)
        .select(F.xxhash64("text").alias("print"), F.col("_label").alias("label"), "text")
        .dropDuplicates(["print", "label"]),
        run_path(docs.sparkSession, "quality-examples"),
    )
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(totals) < 2:
        bias = 0.0 if not totals else 30.0 if 1 in totals else -30.0
        return QualityModel((), np.zeros((1, 1)), np.zeros(1), np.zeros(1), bias)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                words = text.split()
                found.update({*words, *map(form, set(words)), *([REPEAT] if any(map(operator.eq, words[1:], words)) else [])})
        yield pd.DataFrame({"word": list(found), "documents": list(found.values())})

    often = (
        sample.select("text")
        .mapInPandas(counted, "word string, documents bigint")
        .groupBy("word")
        .agg(F.sum("documents").alias("documents"))
        .where(F.col("documents") >= max(3, min_share * sum(totals.values())))
    )
    words = tuple(sorted(r["word"] for r in often.collect()))
    meanings = word_meanings(docs, words, text_col, dimensions)

    def pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup = Lookup(words)
        for batch in batches:
            yield pd.DataFrame({"print": batch["print"], "label": batch["label"], "mean": list(means(batch["text"].tolist(), lookup, meanings))})

    rows = sample.mapInPandas(pooled, "print bigint, label int, mean array<double>").toPandas().sort_values(["print", "label"])
    x, y = np.stack(rows["mean"]), rows["label"].to_numpy()
    middle, width = x.mean(axis=0), x.std(axis=0) + 1e-6
    spare = np.arange(len(x)) % 5 == 4
    first, first_bias, second, second_bias = fit_network((x[~spare] - middle) / width, y[~spare], hidden)
    inner = np.tanh((x[spare] - middle) / width @ first + first_bias)
    heat = best_temperature(inner @ second + second_bias, y[spare]) if spare.any() else 1.0
    first = first / width[:, None]
    return QualityModel(words, (meanings @ first).astype(np.float32), first_bias - middle @ first, second / heat, float(second_bias[0]) / heat)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability of label 1, to every row.

    Whole texts count.  Null, empty and blank texts get the score of a text without known
    words.  Repeated rows get equal scores; an empty table gives an empty one; an existing
    column ``score`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lookup = Lookup(sent.value.words)
        for texts in batches:
            yield pd.Series(sent.value.score(texts.tolist(), lookup))

    return docs.withColumn("score", scored(F.coalesce(F.col(text_col), F.lit(""))))
