"""Model fits checked against independent solutions and planted signals."""

from __future__ import annotations

import math
import warnings

import numpy as np
import pandas as pd
import pytest

from ovenflow.modeling import backtest as bt
from ovenflow.modeling.models import ElasticNet, RbfSvr
from ovenflow.operators.features import FEATURE_SETS, TARGET
from ovenflow.plans import forecast


def elastic_net_cd(x: np.ndarray, y: np.ndarray, l1: float, l2: float, iters: int = 200000, tol: float = 1e-13):
    """Coordinate descent for (1/2m)|y - b - Xw|^2 + l1 |w|_1 + l2/2 |w|^2."""
    m, d = x.shape
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    w = np.zeros(d)
    sq = (xc * xc).sum(axis=0)
    r = yc.copy()
    for _ in range(iters):
        biggest = 0.0
        for j in range(d):
            if sq[j] == 0:
                continue
            old = w[j]
            rho = xc[:, j] @ r + sq[j] * old
            new = np.sign(rho) * max(abs(rho) - m * l1, 0.0) / (sq[j] + m * l2)
            if new != old:
                r -= xc[:, j] * (new - old)
                w[j] = new
                biggest = max(biggest, abs(new - old) * math.sqrt(sq[j]))
        if biggest < tol * max(1.0, math.sqrt((yc * yc).sum())):
            break
    return w, ym - xm @ w


@pytest.fixture(scope="module")
def indexed(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("models"))
    return forecast.indexed_features(spark, sf001, out)


@pytest.mark.parametrize("feature_set", ["no_lag", "quantity_sales_lag", "all_lag"])
def test_elastic_net_matches_coordinate_descent(spark, indexed, feature_set):
    feats = FEATURE_SETS[feature_set]
    fold = 3
    train, test = bt.training_rows(indexed, fold)
    fitted = ElasticNet().fit(train, feats, TARGET)
    pred = fitted.transform(test).select("prediction", TARGET).toPandas()
    tr = train.select(*feats, TARGET).toPandas().astype("float64")
    te = test.select(*feats, TARGET).toPandas().astype("float64")
    w, b = elastic_net_cd(tr[feats].to_numpy(), tr[TARGET].to_numpy(), 0.05, 0.05)
    exact = te[feats].to_numpy() @ w + b
    mse_spark = float(((pred[TARGET] - pred["prediction"]) ** 2).mean())
    mse_exact = float(((te[TARGET].to_numpy() - exact) ** 2).mean())
    assert math.isclose(mse_spark, mse_exact, rel_tol=1e-4)


def test_rbf_svr_beats_the_mean_on_a_nonlinear_signal(spark):
    rng = np.random.default_rng(7)
    n = 3000
    x = rng.uniform(-3, 3, size=(n, 2))
    y = np.sin(x[:, 0]) * 5 + np.cos(x[:, 1]) * 3 + rng.normal(0, 0.3, n)
    train = spark.createDataFrame(pd.DataFrame({"a": x[:2400, 0], "b": x[:2400, 1], "y": y[:2400]}))
    test = spark.createDataFrame(pd.DataFrame({"a": x[2400:, 0], "b": x[2400:, 1], "y": y[2400:]}))
    model = RbfSvr(n_components=100).fit(train, ["a", "b"], "y")
    pred = model.transform(test).toPandas()
    mse = float(((pred["y"] - pred["prediction"]) ** 2).mean())
    baseline = float(((pred["y"] - y[:2400].mean()) ** 2).mean())
    assert mse < 0.2 * baseline
    again = RbfSvr(n_components=100).fit(train, ["a", "b"], "y").transform(test).toPandas()
    assert np.allclose(pred["prediction"].to_numpy(), again["prediction"].to_numpy())


def test_rbf_svr_reaches_the_minimum_of_its_loss(spark):
    rng = np.random.default_rng(1)
    x = rng.uniform(-2, 2, (400, 1))
    y = 3 * np.sin(2 * x[:, 0]) + rng.standard_t(2, 400)
    rows = spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "y": y}))
    with warnings.catch_warnings():
        warnings.simplefilter("error", UserWarning)
        model = RbfSvr(n_components=30, task_rows=100).fit(rows, ["a"], "y")
    z = model.components(pd.DataFrame({"a": x[:, 0]}))

    def loss(coef, intercept):
        return (coef**2).sum() / 2 + np.maximum(np.abs(z @ coef + intercept - y) - 0.1, 0).sum()

    least = loss(model.coef, model.intercept)
    for _ in range(300):  # no way leads down by more than the rounded corners allow
        step = rng.normal(0, 1, 31) * 10.0 ** rng.uniform(-4, 0)
        assert loss(model.coef + step[:30], model.intercept + step[30]) > least - 0.05 * 400 * 0.02
