"""The three demand regressors, each fitted as a distributed Spark job.

* ``BoostedTrees`` - gradient-boosted trees with squared error, in ``boosting``; the
  fits of a backtest are grown together.
* ``ElasticNet`` - MLlib linear regression with the elastic-net penalty on
  unscaled features.  MLlib scales the label by its standard deviation ``s``
  before solving, so the penalty
  ``alpha * l1_ratio * |w|_1 + alpha * (1 - l1_ratio) / 2 * |w|^2`` of the
  unscaled problem is passed as ``regParam = alpha * l1_ratio + alpha * (1 -
  l1_ratio) * s`` and ``elasticNetParam = alpha * l1_ratio / regParam``.
  The normal-equation solver gathers the feature covariance in one pass over
  the rows and solves the penalised problem on that small matrix, so a fit
  is one distributed job whatever the row count (up to 4096 features).
* ``RbfSvr`` - support-vector regression with an RBF kernel, approximated by
  random Fourier features (Rahimi and Recht, 2007) so it scales linearly in
  the rows.  Newton's method minimises the epsilon-insensitive loss with its corners rounded,
  ever less so.  A step is one pass that sums loss, slope and curvature over
  all partitions, for all fits of a backtest at once, followed by small dense solves
  on the executors.

Every fitted model has ``transform(df)``, which appends ``prediction`` and
binds features by column name.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ovenflow.modeling.boosting import BoostedTrees, TrainingSet
from ovenflow.modeling.folds import INDEX
from ovenflow.modeling.util import summed

FEATURES_VECTOR = "features"


def _assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES_VECTOR, handleInvalid="error")


@dataclass
class ElasticNet:
    """Least squares with the elastic-net penalty on unscaled features."""

    alpha: float = 0.1
    l1_ratio: float = 0.5
    max_iter: int = 1000
    tol: float = 1e-10
    name: str = "elastic_net"

    def spark_params(self, label_std: float) -> tuple[float, float]:
        """``(regParam, elasticNetParam)`` equal to this penalty for a label of std ``label_std``."""
        l1 = self.alpha * self.l1_ratio
        reg = l1 + self.alpha * (1 - self.l1_ratio) * label_std
        return reg, (l1 / reg if reg > 0 else 0.0)

    def fit(self, train: DataFrame, features: list[str], label: str) -> PipelineModel:
        label_std = train.agg(F.stddev_samp(F.col(label).cast("double"))).first()[0] or 0.0
        reg, mix = self.spark_params(label_std)
        lr = LinearRegression(
            featuresCol=FEATURES_VECTOR,
            labelCol=label,
            regParam=reg,
            elasticNetParam=mix,
            standardization=False,
            fitIntercept=True,
            maxIter=self.max_iter,
            tol=self.tol,
            solver="normal",
        )
        return Pipeline(stages=[_assembler(features), lr]).fit(train)


@dataclass
class RbfSvrModel:
    features: list[str]
    mean: np.ndarray
    scale: np.ndarray
    weights_in: np.ndarray
    phase: np.ndarray
    coef: np.ndarray
    intercept: float
    iterations: int = 0

    def components(self, rows: pd.DataFrame) -> np.ndarray:
        """The random Fourier features that stand in for the kernel."""
        x = (rows[self.features].to_numpy(dtype="float64") - self.mean) / self.scale
        return math.sqrt(2.0 / len(self.phase)) * np.cos(x @ self.weights_in + self.phase)

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        def score(batches):
            for pdf in batches:
                yield pdf.assign(**{output: self.components(pdf) @ self.coef + self.intercept})

        schema = T.StructType(df.schema.fields + [T.StructField(output, T.DoubleType())])
        return df.mapInPandas(score, schema)


@dataclass
class _Descent:
    """One fit on its way down: where it is, the loss there, and the step it tries next."""

    at: np.ndarray
    step: np.ndarray
    loss: float = math.inf
    slope: float = 0.0
    rounding: int = 0
    done: bool = False


@dataclass
class RbfSvr:
    """Epsilon-insensitive regression with an approximate RBF kernel.

    Features are standardised with the training rows' mean and population
    standard deviation; the kernel coefficient defaults to one over the
    number of features.  ``n_components`` random Fourier features stand in
    for the kernel.  ``roundings`` are the widths over which the corners of the
    loss are rounded, one after the other; the last one is part of the result.
    """

    c: float = 1.0
    epsilon: float = 0.1
    gamma: float | None = None
    n_components: int = 200
    max_iter: int = 300
    tol: float = 1e-7
    seed: int = 42
    name: str = "rbf_svr"
    roundings: tuple[float, ...] = (10.0, 1.0, 0.1)
    task_rows: int = 2_000

    def fit(self, train: DataFrame, features: Sequence[str], label: str) -> RbfSvrModel:
        """Fit to all rows of ``train``."""
        rows = train if INDEX in train.columns else train.withColumn(INDEX, F.lit(0))
        return self.fit_together(rows, [TrainingSet(tuple(features), 2**62)], label)[0]

    def fit_together(self, rows: DataFrame, sets: Sequence[TrainingSet], label: str) -> list[RbfSvrModel]:
        """Fit one model per training set, all in the same passes over the rows."""
        features = list(dict.fromkeys(c for s in sets for c in s.features))
        rows = rows.select(INDEX, *[F.col(c).cast("double").alias(c) for c in features], F.col(label).cast("double").alias("_y"))
        rows = rows.repartition(max(1, math.ceil(rows.count() / self.task_rows))).persist()
        try:
            models = [self._start(s, *sums) for s, sums in zip(sets, self._moments(rows, sets))]
            self._descend(rows, sets, models)
        finally:
            rows.unpersist()
        return models

    def _moments(self, rows: DataFrame, sets: Sequence[TrainingSet]) -> list[tuple[np.ndarray, np.ndarray, float]]:
        """Mean and spread of each training set's features, and its mean label."""

        def parts(batch: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
            for i, s in enumerate(sets):
                own = _inside(batch, s)
                x = own[list(s.features)].to_numpy()
                yield i, np.concatenate([[len(own), own["_y"].sum()], x.sum(axis=0), (x**2).sum(axis=0)])

        out, sums = [], _summed(rows, parts, {i: 2 + 2 * len(s.features) for i, s in enumerate(sets)}, lambda _, total: total)
        for found in map(sums.get, range(len(sets))):
            n, (mean, square) = max(found[0], 1), found[2:].reshape(2, -1) / max(found[0], 1)
            scale = np.sqrt(np.maximum(square - mean**2, 0))
            out.append((mean, np.where(scale > 1e-9 * (1 + np.abs(mean)), scale, 1.0), found[1] / n))
        return out

    def _start(self, chosen: TrainingSet, mean: np.ndarray, scale: np.ndarray, label: float) -> RbfSvrModel:
        """A model that predicts the mean, with its random features drawn."""
        d, rng = len(mean), np.random.default_rng(self.seed)
        gamma = self.gamma if self.gamma is not None else 1.0 / d
        weights = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(d, self.n_components))
        phase = rng.uniform(0.0, 2.0 * math.pi, size=self.n_components)
        return RbfSvrModel(list(chosen.features), mean, scale, weights, phase, np.zeros(self.n_components), label)

    def _descend(self, rows: DataFrame, sets: Sequence[TrainingSet], models: list[RbfSvrModel]) -> None:
        size, c, epsilon = self.n_components + 1, self.c, self.epsilon
        paths = [_Descent(np.append(m.coef, m.intercept), np.zeros(size)) for m in models]
        held = np.append(np.ones(size - 1), 0.0)  # the intercept isn't held back
        for turn in range(1, self.max_iter + 1):
            going = [i for i, p in enumerate(paths) if not p.done]
            tried = {i: (paths[i].at + paths[i].step, self.roundings[paths[i].rounding]) for i in going}

            def parts(batch: pd.DataFrame, tried=tried) -> Iterator[tuple[int, np.ndarray]]:
                for i, (theta, width) in tried.items():
                    own = _inside(batch, sets[i])
                    z = np.column_stack([models[i].components(own), np.ones(len(own))])
                    error = z @ theta - own["_y"].to_numpy()
                    beyond = np.abs(error) - epsilon
                    bent, out = (beyond > 0) & (beyond < width), beyond >= width
                    loss = c * np.where(out, beyond - width / 2, np.where(bent, beyond**2 / (2 * width), 0))
                    slope = c * np.sign(error) * np.where(out, 1.0, np.where(bent, beyond / width, 0))
                    yield i, np.concatenate([[loss.sum()], z.T @ slope, (z[bent].T @ z[bent]).ravel() * c / width])

            def newton(i: int, total: np.ndarray, tried=tried) -> tuple[float, np.ndarray, np.ndarray]:
                """Loss and slope where the fit is now, and the step from there."""
                theta = tried[i][0]
                slope = total[1 : 1 + size] + held * theta
                curve = total[1 + size :].reshape(size, size) + np.diag(held + 1e-6)
                return total[0] + (held * theta**2).sum() / 2, slope, -np.linalg.solve(curve, slope)

            for i, (loss, slope, step) in _summed(rows, parts, dict.fromkeys(going, 1 + size + size**2), newton).items():
                path = paths[i]
                if loss > path.loss + 1e-4 * path.slope and np.abs(path.step).max() > 1e-12:
                    path.step, path.slope = path.step / 2, path.slope / 2
                    continue
                path.at, path.loss, path.step = tried[i][0], loss, step
                path.slope = float(slope @ path.step)
                models[i].iterations = turn
                if -path.slope < self.tol * (1 + loss):
                    path.rounding, path.loss = path.rounding + 1, math.inf
                    path.step = np.zeros(size)
                    path.done = path.rounding == len(self.roundings)
            if all(p.done for p in paths):
                break
        else:
            warnings.warn(f"{self.name} stopped after {self.max_iter} passes without converging", stacklevel=3)
        for model, path in zip(models, paths):
            model.coef, model.intercept = path.at[:-1], float(path.at[-1])


def _inside(batch: pd.DataFrame, chosen: TrainingSet) -> pd.DataFrame:
    return batch[(batch[INDEX] < chosen.rows_before) & batch["_y"].between(chosen.lower, chosen.upper)]


def _summed(
    rows: DataFrame,
    parts: Callable[[pd.DataFrame], Iterator[tuple[int, np.ndarray]]],
    sizes: dict[int, int],
    finish: Callable[[int, np.ndarray], object],
) -> dict[int, object]:
    """Sum the numbered arrays that ``parts`` gives for each batch over all rows; see ``summed``."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = {i: np.zeros(size) for i, size in sizes.items()}
        for batch in batches:
            for i, part in parts(batch):
                total[i] += part
        yield pd.DataFrame({"number": list(total), "part": [t.tobytes() for t in total.values()]})

    found = rows.mapInPandas(partial, "number int, part binary").rdd
    return summed(found.map(lambda r: (r["number"], np.frombuffer(r["part"]))), finish)


MODELS = {
    "boosted_trees": BoostedTrees,
    "elastic_net": ElasticNet,
    "rbf_svr": RbfSvr,
}
