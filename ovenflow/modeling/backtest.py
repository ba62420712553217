"""Expanding-window backtests of regressors on the hourly feature table.

A backtest fits one model per (model, feature set, fold) on that fold's
training rows only and scores its test rows.  Models that can be fitted together
are; other fits are independent Spark jobs, so a bounded thread pool submits several at once, as MLlib's own
``CrossValidator(parallelism=...)`` does; on a busy cluster set
``parallelism=1``.  Each fit writes its test predictions to its own folder of
a partitioned Parquet table (``model=/feature_set=/fold=``), so a lost
executor or a retried fit never duplicates rows, and fold errors are one
aggregation over that table.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenflow.modeling.boosting import TrainingSet
from ovenflow.modeling.folds import INDEX, FoldPlan, fold_roles, fold_split, time_index
from ovenflow.modeling.outliers import iqr_fences, outside
from ovenflow.operators.features import HOUR_KEY, TARGET
from ovenflow.session import run_path
from ovenflow.sources.sinks import write_parquet

PREDICTION_COLUMNS = ["model", "feature_set", "fold", HOUR_KEY, "actual", "predicted", "residual"]


@dataclass
class IndexedFeatures:
    """A feature table numbered in time order, materialised, with its fold plan."""

    table: DataFrame
    plan: FoldPlan

    @property
    def n(self) -> int:
        return self.plan.n


def index_features(features: DataFrame, k: int = 5, order_col: str = HOUR_KEY) -> IndexedFeatures:
    """Number feature rows by time and write them once for repeated fold scans.

    Reading the written table cuts the lineage back to the raw lines, and holds
    no executor memory after the fits.
    """
    path = run_path(features.sparkSession, "indexed-features")
    indexed = write_parquet(time_index(features, order_col), path)
    return IndexedFeatures(indexed, FoldPlan(indexed.count(), k))


@dataclass(frozen=True)
class FitTask:
    model: object
    feature_set: str
    features: tuple[str, ...]
    fold: int


def _fold_sizes(spark: SparkSession, plan: FoldPlan) -> DataFrame:
    rows = [(f, plan.train_rows(f), plan.test_size) for f in plan.folds()]
    return spark.createDataFrame(rows, "fold int, train_rows bigint, test_rows bigint")


def training_rows(
    data: IndexedFeatures, fold: int, label: str = TARGET, filter_outliers: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Training rows of a fold (optionally without outlying targets) and its test rows."""
    train, test = fold_split(data.table, data.plan, fold)
    if filter_outliers:
        fences = iqr_fences(train, label)
        v = F.col(label).cast("double")
        lower = fences.select("lower_fence").scalar()
        upper = fences.select("upper_fence").scalar()
        train = train.where((v >= lower) & (v <= upper))
    return train, test


@dataclass(frozen=True)
class FittedFolds:
    """Models that have been fitted already, one per fold of a single feature set."""

    name: str
    models: Sequence[object]

    def fit_together(self, rows: DataFrame, sets: Sequence[TrainingSet], label: str) -> Sequence[object]:
        return self.models


def training_sets(data: IndexedFeatures, tasks: Sequence[FitTask], label: str, filter_outliers: bool) -> list[TrainingSet]:
    """The rows and features of each task, for models that are fitted together."""
    fences = {}
    if filter_outliers:
        train = fold_roles(data.table, data.plan).where(F.col("role") == "train")
        fences = {r["fold"]: (r["lower_fence"], r["upper_fence"]) for r in iqr_fences(train, label, ["fold"]).collect()}
    return [TrainingSet(t.features, data.plan.test_start(t.fold), *fences.get(t.fold, ())) for t in tasks]


def _run_fit(data: IndexedFeatures, task: FitTask, out: str, label: str, filter_outliers: bool, fitted: object | None) -> str:
    train, test = training_rows(data, task.fold, label, filter_outliers and fitted is None)
    fitted = fitted or task.model.fit(train, list(task.features), label)
    scored = fitted.transform(test)
    actual = F.col(label).cast("double")
    preds = scored.select(
        F.col(HOUR_KEY),
        actual.alias("actual"),
        F.col("prediction").cast("double").alias("predicted"),
        (actual - F.col("prediction")).alias("residual"),
    )
    path = os.path.join(out, f"model={task.model.name}", f"feature_set={task.feature_set}", f"fold={task.fold}")
    preds.coalesce(1).write.mode("overwrite").parquet(path)
    return path


def run_backtests(
    data: IndexedFeatures,
    models: Sequence[object],
    feature_sets: dict[str, Sequence[str]],
    out_dir: str,
    label: str = TARGET,
    folds: Sequence[int] | None = None,
    filter_outliers: bool = False,
    parallelism: int = 8,
) -> DataFrame:
    """Fit every model on every feature set and fold; return all test predictions."""
    spark = data.table.sparkSession
    out = os.path.join(out_dir, "predictions")
    tasks = [
        FitTask(m, fs, tuple(cols), f)
        for m in models
        for fs, cols in feature_sets.items()
        for f in (folds or data.plan.folds())
    ]

    def fit_group(group: list[FitTask]) -> None:
        fitted, model = [None] * len(group), group[0].model
        if hasattr(model, "fit_together"):
            fitted = model.fit_together(data.table, training_sets(data, group, label, filter_outliers), label)
        for task, found in zip(group, fitted):
            _run_fit(data, task, out, label, filter_outliers, found)

    together = [[t for t in tasks if t.model is m] for m in models if hasattr(m, "fit_together")]
    groups = together + [[t] for t in tasks if not hasattr(t.model, "fit_together")]
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(groups)))) as pool:
        list(pool.map(fit_group, groups))
    preds = spark.read.parquet(out)
    return preds.select(
        F.col("model").cast("string"),
        F.col("feature_set").cast("string"),
        F.col("fold").cast("int"),
        HOUR_KEY,
        "actual",
        "predicted",
        "residual",
    )


def fold_errors(predictions: DataFrame, plan: FoldPlan, keys: Sequence[str] = ("model", "feature_set")) -> DataFrame:
    """Per key and fold: training and test sizes, mse, mae and rmse of the test rows."""
    keys = list(keys)
    errors = predictions.groupBy(*keys, "fold").agg(
        F.avg(F.col("residual") * F.col("residual")).alias("mse"),
        F.avg(F.abs("residual")).alias("mae"),
    )
    sizes = F.broadcast(_fold_sizes(predictions.sparkSession, plan))
    return errors.join(sizes, "fold").select(
        *keys,
        "fold",
        "train_rows",
        "test_rows",
        "mse",
        "mae",
        F.sqrt("mse").alias("rmse"),
    )


def outlier_counts(data: IndexedFeatures, label: str = TARGET, approximate: bool = False) -> DataFrame:
    """Per fold: training size, removed rows and the fences of the training target."""
    train = fold_roles(data.table, data.plan).where(F.col("role") == "train")
    fences = iqr_fences(train, label, ["fold"], approximate=approximate)
    flagged = train.join(F.broadcast(fences), "fold").groupBy("fold").agg(
        F.count_if(outside(label)).cast("bigint").alias("removed_rows")
    )
    return fences.join(flagged, "fold").select(
        "fold",
        F.col("rows").alias("train_rows"),
        "removed_rows",
        "q1",
        "q3",
        "lower_fence",
        "upper_fence",
    )


__all__ = [
    "INDEX",
    "IndexedFeatures",
    "index_features",
    "run_backtests",
    "fold_errors",
    "outlier_counts",
    "training_rows",
]
