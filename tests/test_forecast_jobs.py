"""Backtest jobs with small models: fold sizes, errors and the link between predictions and errors."""

from __future__ import annotations

import math

import pytest

from ovenflow.modeling.models import BoostedTrees, ElasticNet, RbfSvr
from ovenflow.operators.features import HOUR_KEY
from ovenflow.plans import exports, features, forecast
from ovenflow.sources.tables import read_order_lines
from tests.conftest import assert_same_rows, spark_rows

FEW_TREES = BoostedTrees(n_trees=2)
SMALL_SVR = RbfSvr(n_components=10, max_iter=2)


@pytest.fixture(scope="module")
def n_hours(spark, sf0001) -> int:
    return features.hourly_rollup(spark, sf0001).count()


def check_folds(rows, n: int, removed: bool = False):
    test = n // 6
    for r in rows:
        all_train = r["train_rows"] + (r["removed_rows"] if removed else 0)
        assert all_train == n - (6 - r["fold"]) * test and r["test_rows"] == test
        assert r["mse"] > 0 and r["mae"] > 0 and math.isclose(r["rmse"], math.sqrt(r["mse"]))


def test_errors_follow_from_predictions(spark, sf0001, n_hours):
    models = [ElasticNet()]
    predictions = forecast.backtest_predictions(spark, sf0001, models=models).toPandas()
    errors = forecast.evaluate_forecast_models(spark, sf0001, models=models).collect()
    assert len(errors) == 15
    check_folds(errors, n_hours)
    assert len(predictions) == 3 * 5 * (n_hours // 6)
    assert (predictions["actual"] - predictions["predicted"] - predictions["residual"]).abs().max() < 1e-9
    squares = (predictions["residual"] ** 2).groupby([predictions[c] for c in ("model", "feature_set", "fold")]).mean()
    for r in errors:
        assert math.isclose(r["mse"], squares[r["model"], r["feature_set"], r["fold"]], rel_tol=1e-9)


@pytest.mark.filterwarnings("ignore:rbf_svr stopped")
def test_kernel_regression_backtest(spark, sf0001, n_hours):
    rows = forecast.rbf_svr_backtest(spark, sf0001, model=SMALL_SVR).collect()
    assert len(rows) == 15
    check_folds(rows, n_hours)


def test_outlier_filtered_backtest(spark, sf0001, n_hours):
    rows = forecast.outlier_filtered_backtest(spark, sf0001, model=FEW_TREES).collect()
    removed = {r["fold"]: r["removed_rows"] for r in forecast.fold_iqr_outlier_filter(spark, sf0001).collect()}
    assert {r["fold"]: r["removed_rows"] for r in rows} == removed and len(rows) == 5
    check_folds(rows, n_hours, removed=True)


def test_final_model_and_last_residuals(spark, sf0001, n_hours, tmp_path):
    errors = forecast.train_final_model(spark, sf0001, str(tmp_path), FEW_TREES).collect()
    assert [r["fold"] for r in errors] == [1, 2, 3, 4, 5]
    check_folds(errors, n_hours)
    model, names = forecast.load_model(spark, str(tmp_path / "final_model"))
    assert names == forecast.CALENDAR_SET["no_lag"] and model.n_trees == 2
    last = forecast.last_fold_residuals(spark, sf0001, model=FEW_TREES).toPandas()
    assert len(last) == n_hours // 6 and last[HOUR_KEY].is_monotonic_increasing
    assert math.isclose((last["residual"] ** 2).mean(), errors[-1]["mse"], rel_tol=1e-9)


def test_unified_sources_add_up(spark, sf0001):
    lines = exports.unified_sales_lines(spark, sf0001)
    per_source = {r["source"]: r["count"] for r in lines.groupBy("source").count().collect()}
    assert per_source["order_lines"] == read_order_lines(spark, sf0001).count()
    assert per_source["csv_export"] == exports.ingest_csv_exports(spark, sf0001).count()
    dated = lines.where("order_ts is not null")
    units = dated.selectExpr("date_trunc('hour', order_ts) as hour_start", "coalesce(quantity, 0) as quantity")
    expected = units.groupBy("hour_start").agg({"quantity": "sum"})
    hourly = exports.unified_hourly_features(spark, sf0001)
    assert_same_rows(spark_rows(hourly.select(HOUR_KEY, "total_quantity")), spark_rows(expected))
