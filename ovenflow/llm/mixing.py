"""Mix a corpus to target shares of domains that overlap.

A logistic regression, learned from a table of labels, gives each document a
probability for each domain.  Projected-gradient least squares then finds
nonnegative rates, one per document, such that the expected words per domain meet
the targets.  All of it is DataFrame work: the sums over documents run as
aggregations, and a rate is an expression over the document's probabilities.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, UnivariateFeatureSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenflow.modeling.util import broadcast_if_small
from ovenflow.session import run_path
from ovenflow.sources.sinks import write_parquet

#: Words and runs of other signs.
TOKEN = r"\p{L}++|[^\p{L}\s]++"


def literal(values: list[float]) -> F.Column:
    """A constant array, which Spark computes once while planning."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<double>")


def tokens(text_col: str) -> F.Column:
    return F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(TOKEN), F.lit(0))


def labelled_tokens(docs: DataFrame, drawn: DataFrame, domain: F.Column, id_col: str, text_col: str) -> DataFrame:
    """``_domain`` and the distinct ``_tokens`` of the documents in ``drawn`` that have any.

    A text has tokens if it holds more than white space.  Spark tests that before the join, on
    every document, so the test mustn't split the text.
    """
    return (
        docs.select(id_col, text_col)
        .where(F.col(text_col).rlike(r"\S"))
        .join(drawn, id_col)
        .select(domain.cast("double").alias("_domain"), F.array_distinct(tokens(text_col)).alias("_tokens"))
    )


def learn_domains(
    docs: DataFrame,
    labels: DataFrame,
    domains: list[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    labelled_rows: int = 10_000,
    min_documents: int = 3,
    false_discovery: float = 0.05,
) -> PipelineModel | None:
    """Multinomial logistic regression on which tokens a text has, from about ``labelled_rows`` labelled documents at most.

    ``labels`` has the id and a string column ``domain``; a document with
    several labels counts for the first by name.  All tokens in at least ``min_documents``
    sampled documents are tested for whether they depend on the domain (chi-squared), and
    those that do are features, about a share ``false_discovery`` of them by chance.  The L1
    penalty keeps few, so a long text isn't judged by the sum of many weak hints.  Where
    no token tells two domains apart there is nothing to learn, and the result is None.
    """
    known = labels.where(F.col("domain").isin(domains) & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min("domain").alias("_domain"))
    share = labelled_rows / max(known.count(), labelled_rows)
    drawn = known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share * 1_000_000)
    number = F.array_position(F.array(*[F.lit(d) for d in domains]), F.col("_domain")) - 1
    sample = write_parquet(
        labelled_tokens(docs, broadcast_if_small(drawn, 2 * labelled_rows), number, id_col, text_col),
        run_path(docs.sparkSession, "labelled-documents"),
    ).coalesce(8)  # small, and read once per step of the fit
    frequent = sample.select(F.explode("_tokens").alias("token")).groupBy("token").count().where(F.col("count") >= min_documents)
    vocabulary = [r["token"] for r in frequent.select("token").orderBy("token").collect()]
    if not vocabulary:
        return None
    present = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="_tokens", outputCol="_present")
    telling = (
        UnivariateFeatureSelector(featuresCol="_present", labelCol="_domain", outputCol="_features", selectionMode="fdr")
        .setFeatureType("categorical")
        .setLabelType("categorical")
        .setSelectionThreshold(false_discovery)
        .fit(present.transform(sample))
    )
    if not telling.selectedFeatures:
        return None
    features = [vocabulary[i] for i in sorted(telling.selectedFeatures)]
    chosen = CountVectorizerModel.from_vocabulary(features, inputCol="_tokens", outputCol="_features")
    regression = LogisticRegression(
        featuresCol="_features",
        labelCol="_domain",
        probabilityCol="_probability",
        rawPredictionCol="_raw",
        predictionCol="_prediction",
        family="multinomial",
        regParam=0.001,
        elasticNetParam=1.0,
        maxIter=100,
    )
    return PipelineModel([chosen, regression.fit(chosen.transform(sample))])


def judge_domains(docs: DataFrame, model: PipelineModel | None, n_domains: int, text_col: str = "text") -> DataFrame:
    """Add ``n_words`` and ``probabilities``, the posterior of each domain.

    Without a model all domains are equally likely.
    """
    read = docs.withColumn("_all", tokens(text_col)).withColumns(
        {"n_words": F.size("_all").cast("long"), "_tokens": F.array_distinct("_all")}
    )
    if model is None:
        found = read.withColumn("_posterior", F.array(*[F.lit(1 / n_domains)] * n_domains))
    else:
        found = model.transform(read).withColumn("_posterior", vector_to_array("_probability"))
    # Domains that no label names come after those that the model knows.
    each = [F.coalesce(F.get("_posterior", F.lit(i)), F.lit(0.0)) for i in range(n_domains)]
    return found.withColumn("probabilities", F.array(*each)).select(
        *[c for c in docs.columns if c.lower() not in ("n_words", "probabilities")], "n_words", "probabilities"
    )


def rate_after(steps: list[list[float]], probabilities: F.Column) -> F.Column:
    """A document's rate after ``steps`` of projected gradient, from 1; it depends on its probabilities only."""
    if not steps:
        return F.lit(1.0)
    per_domain = [literal([step[k] for step in steps]) for k in range(len(steps[0]))]
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(len(steps) - 1)),
        F.lit(1.0),
        lambda rate, i: F.greatest(F.lit(0.0), rate - sum(s[i] * probabilities[k] for k, s in enumerate(per_domain))),
    )


def fit_rates(judged: DataFrame, targets: Mapping[str, float], tolerance: float = 1e-5, max_steps: int = 30) -> list[list[float]]:
    """Gradient steps that bring the expected word shares of the domains to ``targets``.

    ``judged`` has ``probabilities`` and ``n_words`` and is read once per step.  The gradient
    of the squared misses is scaled by the domains' overlap among the documents that are still
    read, so a few steps do; negative rates are set to 0 after each.  Domains without
    any words can't be reached.  A step that leads away from the targets is halved.  Ends within
    ``tolerance``, where even a small step leads away, or after ``max_steps`` readings.
    """
    goal = np.array(list(targets.values()), float) / sum(targets.values())
    p, k = F.col("probabilities"), range(len(goal))
    steps: list[list[float]] = []
    nearest, halved = np.inf, 0
    for _ in range(max_steps + 1):
        words = F.col("n_words") * F.col("rate")
        read = F.when(F.col("rate") > 0, F.col("n_words")).otherwise(0)
        sums = judged.withColumn("rate", rate_after(steps, p)).agg(
            F.sum("n_words"), *[F.sum(words * p[i]) for i in k], *[F.sum(read * p[i] * p[j]) for i in k for j in k]
        )
        total, *found = [x or 0.0 for x in sums.first()]
        if not total:
            return []
        shares, overlap = np.split(np.array(found, float) / total, [len(goal)])
        miss = shares - goal
        far = float(miss @ miss)
        if far >= nearest:  # too far a step: documents left or joined those that are read
            if halved == 8:
                return steps[:-1]
            steps[-1] = [x / 2 for x in steps[-1]]
            halved += 1
            continue
        halved = 0
        nearest = far
        if np.abs(miss).max() < tolerance:
            break
        overlap = overlap.reshape(len(goal), -1)
        steps.append(np.linalg.lstsq(overlap, np.where(overlap.diagonal() > 0, miss, 0.0), rcond=1e-6)[0].tolist())
    return steps


def mix_sources(
    docs: DataFrame, labels: DataFrame, targets: Mapping[str, float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``probabilities``, ``rate`` and ``copies`` to every row of ``docs``.

    ``labels`` gives a ``domain`` for some ids, ``targets`` the wanted share of
    words per domain.  ``probabilities`` follow the order of ``targets``.
    ``copies`` is ``rate`` rounded up or down by a hash of the id, so that the
    copies add up to the rates over many documents.

    Null and empty texts have no words, get the model's probabilities for a text
    without known tokens and change no total.  Repeated rows each count.  An empty table
    gives an empty one.  Existing columns of the four names are replaced.
    """
    model = learn_domains(docs, labels, list(targets), id_col, text_col)
    judged = write_parquet(
        judge_domains(docs, model, len(targets), text_col),
        run_path(docs.sparkSession, "judged-documents"),  # read for the fit and for the result
    )
    steps = fit_rates(judged.select("probabilities", "n_words"), targets)
    chance = F.pmod(F.coalesce(F.xxhash64(id_col), F.lit(0)), F.lit(1_000_000)) / 1_000_000
    return judged.withColumn("rate", rate_after(steps, F.col("probabilities"))).withColumn(
        "copies", F.floor(F.col("rate") + chance).cast("long")
    )
