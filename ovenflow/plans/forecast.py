"""Forecasting jobs: folds, outlier fences, scaling statistics and backtests.

All jobs start from the hourly feature table of the order lines, written to
the shared work folder, numbered in time order and written once more.  With
``n`` feature rows and ``t = n // 6``, fold ``i`` (1 to 5) tests rows
``n - (6 - i) t`` to ``n - (5 - i) t - 1`` and trains on every earlier row.
The target is ``total_quantity``.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenflow.modeling import backtest as bt
from ovenflow.modeling.boosting import BoostedTrees, TrainingSet, TreesModel
from ovenflow.modeling.folds import INDEX, fold_roles, leading_fraction
from ovenflow.modeling.models import ElasticNet, RbfSvr
from ovenflow.modeling.outliers import iqr_fences
from ovenflow.operators.features import FEATURE_SETS, HOUR_KEY, TARGET
from ovenflow.plans.features import feature_table
from ovenflow.plans.sales import sales
from ovenflow.session import run_path
from ovenflow.sources.sinks import write_parquet

CALENDAR_SET = {"no_lag": FEATURE_SETS["no_lag"]}
MODEL_FILE = "model"
FEATURE_NAMES_FILE = "feature_names.json"


def indexed_features(spark: SparkSession, data_dir: str, out_dir: str) -> bt.IndexedFeatures:
    """Build, write and number the feature table of the order lines."""
    table = feature_table(sales(spark, data_dir, parse_once=True), out_dir, preview=False)
    return bt.index_features(table)


def expanding_folds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each feature row with every fold that uses it and its role there."""
    data = indexed_features(spark, data_dir, out_dir or run_path(spark, "expanding_folds"))
    return fold_roles(data.table, data.plan).select(HOUR_KEY, F.col("fold").cast("int"), "role")


def leading_fraction_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The first 80 percent of feature rows in time order as ``train``, the rest ``holdout``."""
    data = indexed_features(spark, data_dir, out_dir or run_path(spark, "leading_fraction_split"))
    split = leading_fraction(data.table, data.n)
    return split.select(HOUR_KEY, F.col(INDEX).alias("row_number"), "role")


def fold_iqr_outlier_filter(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per fold: exact interquartile fences of the training target and rows outside them."""
    data = indexed_features(spark, data_dir, out_dir or run_path(spark, "fold_iqr_outlier_filter"))
    return bt.outlier_counts(data).orderBy("fold")


def approx_target_quartiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per fold: approximate quartile fences of the training target."""
    data = indexed_features(spark, data_dir, out_dir or run_path(spark, "approx_target_quartiles"))
    train = fold_roles(data.table, data.plan).where(F.col("role") == "train")
    fences = iqr_fences(train, TARGET, ["fold"], approximate=True, accuracy=10000)
    return fences.select(
        "fold", F.col("rows").alias("train_rows"), "q1", "q3", "lower_fence", "upper_fence"
    ).orderBy("fold")


def target_outlier_flags(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hours of the leading 80 percent flagged against fences of that same stretch."""
    data = indexed_features(spark, data_dir, out_dir or run_path(spark, "target_outlier_flags"))
    train = leading_fraction(data.table, data.n).where(F.col("role") == "train")
    fences = iqr_fences(train, TARGET)
    cols = {c: fences.select(c).scalar() for c in ("q1", "q3", "lower_fence", "upper_fence")}
    v = F.col(TARGET).cast("double")
    return train.select(
        HOUR_KEY,
        F.col(TARGET),
        ((v < cols["lower_fence"]) | (v > cols["upper_fence"])).alias("is_outlier"),
        *[c.alias(name) for name, c in cols.items()],
    )


def standardize_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per fold and feature of the 36-column set: mean and population std over training rows."""
    data = indexed_features(spark, data_dir, out_dir or run_path(spark, "standardize_features"))
    feats = FEATURE_SETS["all_lag"]
    train = fold_roles(data.table, data.plan).where(F.col("role") == "train")
    long = train.select(
        "fold", *[F.col(c).cast("double").alias(c) for c in feats]
    ).unpivot(["fold"], feats, "feature", "value")
    return long.groupBy("fold", "feature").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std")
    ).select(F.col("fold").cast("int"), "feature", "mean", "std")


def hour_mean_baseline_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Errors of the training mean per hour of day (else the overall training mean) per fold."""
    data = indexed_features(spark, data_dir, out_dir or run_path(spark, "hour_mean_baseline_backtest"))
    roles = fold_roles(data.table, data.plan)
    train = roles.where(F.col("role") == "train")
    test = roles.where(F.col("role") == "test")
    y = F.col(TARGET).cast("double")
    per_hour = train.groupBy("fold", "hour").agg(F.avg(y).alias("hour_mean"))
    overall = train.groupBy("fold").agg(F.avg(y).alias("fold_mean"))
    scored = (
        test.join(per_hour, ["fold", "hour"], "left")
        .join(F.broadcast(overall), "fold", "left")
        .select(
            "fold",
            F.lit("hour_mean").alias("model"),
            F.lit("hour").alias("feature_set"),
            (y - F.coalesce("hour_mean", "fold_mean")).alias("residual"),
        )
    )
    errors = bt.fold_errors(scored, data.plan)
    return errors.select("fold", "train_rows", "test_rows", "mse", "mae", "rmse").orderBy("fold")


def _backtest_errors(
    spark, data_dir, out_dir, job, models, feature_sets, keys, filter_outliers=False, parallelism=8
) -> DataFrame:
    out_dir = out_dir or run_path(spark, job)
    data = indexed_features(spark, data_dir, out_dir)
    preds = bt.run_backtests(
        data, models, feature_sets, out_dir, filter_outliers=filter_outliers, parallelism=parallelism
    )
    return bt.fold_errors(preds, data.plan).select(*keys, "fold", "train_rows", "test_rows", "mse", "mae", "rmse")


def elastic_net_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Elastic net on each feature set over the five folds."""
    return _backtest_errors(
        spark, data_dir, out_dir, "elastic_net_backtest", [ElasticNet()], FEATURE_SETS, ["feature_set"]
    ).orderBy("feature_set", "fold")


def rbf_svr_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, model: RbfSvr | None = None
) -> DataFrame:
    """Approximate RBF support-vector regression on each feature set over the five folds."""
    return _backtest_errors(
        spark, data_dir, out_dir, "rbf_svr_backtest", [model or RbfSvr()], FEATURE_SETS, ["feature_set"]
    ).orderBy("feature_set", "fold")


def all_models() -> list[object]:
    return [BoostedTrees(), ElasticNet(), RbfSvr()]


def backtest_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, models: Sequence[object] | None = None
) -> DataFrame:
    """Per-hour test predictions of every model, feature set and fold."""
    out_dir = out_dir or run_path(spark, "backtest_predictions")
    data = indexed_features(spark, data_dir, out_dir)
    return bt.run_backtests(data, models or all_models(), FEATURE_SETS, out_dir)


def evaluate_forecast_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, models: Sequence[object] | None = None
) -> DataFrame:
    """Errors of three regressors on three feature sets over five folds: 45 rows."""
    models, keys = models or all_models(), ["model", "feature_set"]
    return _backtest_errors(
        spark, data_dir, out_dir, "evaluate_forecast_models", models, FEATURE_SETS, keys
    ).orderBy("model", "feature_set", "fold")


def outlier_filtered_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, model: BoostedTrees | None = None
) -> DataFrame:
    """Boosted trees on calendar features after dropping outlying training targets per fold."""
    out_dir = out_dir or run_path(spark, "outlier_filtered_backtest")
    data = indexed_features(spark, data_dir, out_dir)
    preds = bt.run_backtests(data, [model or BoostedTrees()], CALENDAR_SET, out_dir, filter_outliers=True)
    errors = bt.fold_errors(preds, data.plan)
    removed = bt.outlier_counts(data).select("fold", "removed_rows")
    return errors.join(removed, "fold").select(
        "fold",
        "removed_rows",
        (F.col("train_rows") - F.col("removed_rows")).alias("train_rows"),
        "test_rows",
        "mse",
        "mae",
        "rmse",
    ).orderBy("fold")


def last_fold_residuals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, model: BoostedTrees | None = None
) -> DataFrame:
    """Actual, predicted and residual units for each test hour of the last fold."""
    out_dir = out_dir or run_path(spark, "last_fold_residuals")
    data = indexed_features(spark, data_dir, out_dir)
    last = data.plan.k
    preds = bt.run_backtests(data, [model or BoostedTrees()], CALENDAR_SET, out_dir, folds=[last])
    return preds.select(HOUR_KEY, "actual", "predicted", "residual").orderBy(HOUR_KEY)


def save_model(spark: SparkSession, model: TreesModel, path: str) -> str:
    """Save fitted trees, one row per tree, with the ordered feature names beside them."""
    trees = [(i, *(x[i].tolist() for x in (model.columns, model.thresholds, model.leaves))) for i in range(model.n_trees)]
    schema = "tree int, columns array<int>, thresholds array<double>, leaves array<double>"
    spark.createDataFrame(trees, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, MODEL_FILE))
    names = json.dumps({"features": model.features, "target": TARGET, "base": model.base})
    spark.createDataFrame([(names,)], "value string").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, FEATURE_NAMES_FILE)
    )
    return path


def load_model(spark: SparkSession, path: str) -> tuple[TreesModel, list[str]]:
    """Load saved trees and their ordered feature names."""
    about = json.loads(spark.read.text(os.path.join(path, FEATURE_NAMES_FILE)).first()[0])
    trees = spark.read.parquet(os.path.join(path, MODEL_FILE)).orderBy("tree").collect()
    parts = [np.array([r[c] for r in trees]) for c in ("columns", "thresholds", "leaves")]
    return TreesModel(about["features"], about["base"], *parts), about["features"]


def fit_final_model(data: bt.IndexedFeatures, out_dir: str, model: BoostedTrees | None = None) -> str:
    """Fit boosted trees on calendar features over all feature rows and save the model."""
    fitted = (model or BoostedTrees()).fit(data.table, FEATURE_SETS["no_lag"], TARGET)
    return save_model(data.table.sparkSession, fitted, os.path.join(out_dir, "final_model"))


def train_final_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, model: BoostedTrees | None = None
) -> DataFrame:
    """Backtest boosted trees on calendar features, and save the model fitted to all rows.

    The fit to all rows is grown beside those of the folds.
    """
    out_dir = out_dir or run_path(spark, "train_final_model")
    data, model = indexed_features(spark, data_dir, out_dir), model or BoostedTrees()
    features = tuple(FEATURE_SETS["no_lag"])
    ends = [*map(data.plan.test_start, data.plan.folds()), data.n]
    *folds, final = model.fit_together(data.table, [TrainingSet(features, end) for end in ends], TARGET)
    save_model(spark, final, os.path.join(out_dir, "final_model"))
    preds = bt.run_backtests(data, [bt.FittedFolds(model.name, folds)], CALENDAR_SET, out_dir)
    errors = bt.fold_errors(preds, data.plan).select("fold", "train_rows", "test_rows", "mse", "mae", "rmse")
    return write_parquet(errors, os.path.join(out_dir, "fold_errors")).orderBy("fold")


__all__ = [
    "expanding_folds",
    "leading_fraction_split",
    "fold_iqr_outlier_filter",
    "approx_target_quartiles",
    "target_outlier_flags",
    "standardize_features",
    "hour_mean_baseline_backtest",
    "elastic_net_backtest",
    "rbf_svr_backtest",
    "backtest_predictions",
    "evaluate_forecast_models",
    "outlier_filtered_backtest",
    "last_fold_residuals",
    "train_final_model",
    "fit_final_model",
    "save_model",
    "load_model",
]
