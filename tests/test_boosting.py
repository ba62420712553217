"""Boosted trees equal a plain search for splits, however the rows are spread."""

from __future__ import annotations

import math
import pickle

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD

from ovenflow.modeling import boosting
from ovenflow.modeling.boosting import BoostedTrees, TrainingSet
from ovenflow.modeling.folds import INDEX
from ovenflow.modeling.models import RbfSvr

ALL_ROWS = {"subsample": 1.0, "colsample": 1.0}


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    x = rng.integers(0, [24, 7, 12, 40], (900, 4)).astype(float)
    y = 5 * np.sin(x[:, 0] / 4) + 3 * (x[:, 1] > 4) * (x[:, 2] > 6) + rng.normal(0, 0.5, 900)
    return pd.DataFrame({INDEX: np.arange(900), "a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "d": x[:, 3], "y": y})


def plain_predictions(x, y, new, settings):
    """Grow each tree by trying every value of every feature at every node."""

    def score(r):
        return max(abs(r.sum()) - settings.l1, 0) ** 2 / (len(r) + settings.l2)

    def grow(at, fresh, depth):
        r = residual[at]
        best = (1e-9, None)
        for j in range(x.shape[1]) if depth else ():
            for limit in np.unique(x[at, j]):
                left = x[at, j] <= limit
                if min(left.sum(), (~left).sum()) >= settings.min_child_weight:
                    best = max(best, (score(r[left]) + score(r[~left]) - score(r), (-j, -limit)), key=lambda b: b[0])
        if best[1] is None:
            value = settings.learning_rate * math.copysign(max(abs(r.sum()) - settings.l1, 0), r.sum()) / (len(r) + settings.l2)
            step[at] = value
            predicted[fresh] += value
            return
        j, limit = -best[1][0], -best[1][1]
        grow(at[x[at, j] <= limit], fresh[new[fresh, j] <= limit], depth - 1)
        grow(at[x[at, j] > limit], fresh[new[fresh, j] > limit], depth - 1)

    residual, predicted = y - y.mean(), np.full(len(new), y.mean())
    for _ in range(settings.n_trees):
        step = np.zeros(len(y))
        grow(np.arange(len(y)), np.arange(len(new)), settings.max_depth)
        residual = residual - step
    return predicted


def test_equals_plain_search(spark, rows, monkeypatch):
    monkeypatch.setattr(boosting, "TASK_ROWS", 200)
    settings = BoostedTrees(n_trees=6, learning_rate=0.3, **ALL_ROWS)
    sets = [TrainingSet(("a", "b", "c", "d"), 900), TrainingSet(("b", "a"), 500), TrainingSet(("a", "c"), 700, -4.0, 4.0)]
    models = settings.fit_together(spark.createDataFrame(rows), sets, "y")
    for chosen, model in zip(sets, models, strict=True):
        train = rows[(rows[INDEX] < chosen.rows_before) & rows["y"].between(chosen.lower, chosen.upper)]
        x, new = train[list(chosen.features)].to_numpy(), rows[list(chosen.features)].to_numpy()
        np.testing.assert_allclose(model.predict(new), plain_predictions(x, train["y"].to_numpy(), new, settings), atol=1e-4)


def test_order_and_partitions_change_nothing(spark, rows, monkeypatch):
    settings = BoostedTrees(n_trees=4)
    one = settings.fit(spark.createDataFrame(rows), ["a", "b", "c"], "y")
    monkeypatch.setattr(boosting, "TASK_ROWS", 100)
    many = settings.fit(spark.createDataFrame(rows.sample(frac=1, random_state=1)).repartition(5), ["a", "b", "c"], "y")
    assert (one.columns == many.columns).all() and (one.thresholds == many.thresholds).all() and np.allclose(one.leaves, many.leaves, atol=1e-9)


def test_learns_the_signal(spark, rows):
    model = BoostedTrees(n_trees=60, learning_rate=0.1).fit(spark.createDataFrame(rows[:700]), ["a", "b", "c", "d"], "y")
    scored = model.transform(spark.createDataFrame(rows[700:])[["d", "c", "y", "b", "a"]]).toPandas()
    assert ((scored["prediction"] - scored["y"]) ** 2).mean() < 0.1 * scored["y"].var()
    assert model.transform(spark.createDataFrame(rows[:0], "row_index long, a double, b double, c double, d double, y double")).count() == 0


@pytest.mark.parametrize("task_rows", [1_000, 100])
def test_sums_stay_with_the_executors(spark, rows, monkeypatch, task_rows):
    monkeypatch.setattr(boosting, "TASK_ROWS", task_rows)
    fetched, collect = [], RDD.collect
    monkeypatch.setattr(RDD, "collect", lambda rdd: fetched.append(collect(rdd)) or fetched[-1])
    fine = rows.assign(a=np.random.default_rng(1).permutation(900) / 7)  # as many bins as there can be
    BoostedTrees(n_trees=2, **ALL_ROWS).fit(spark.createDataFrame(fine), ["a", "b"], "y")
    assert len(fetched) == 6 and max(len(pickle.dumps(x)) for x in fetched) < 1_500
    fetched.clear()
    RbfSvr(n_components=50, task_rows=task_rows).fit(spark.createDataFrame(fine), ["a", "b"], "y")
    assert len(fetched) > 3 and max(len(pickle.dumps(x)) for x in fetched) < 2_500
