"""Time-ordered row numbers and expanding-window folds.

Rows are numbered 0 to n-1 by an order key without a global single-task
sort: rows are counted per day, the running offset of each day is taken over
that small per-day table, and rows are ranked within their day.  Only the
per-day table (one row per calendar day) is ever ordered in one place.

With ``k`` folds and ``t = n // (k + 1)``, fold ``i`` (1 to ``k``) tests rows
``[n - (k - i + 1) t, n - (k - i) t)`` and trains on every earlier row, the
usual expanding-window backtest.  Fold membership is computed per row with
arithmetic on ``n`` and ``t``; no join is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenflow.modeling.util import broadcast_if_small

INDEX = "row_index"


def time_index(df: DataFrame, order_col: str, index_col: str = INDEX) -> DataFrame:
    """Append a 0-based row number in ``order_col`` order (the key must be unique)."""
    day = F.to_date(F.col(order_col))
    per_day = df.groupBy(day.alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select("_day", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    offsets = broadcast_if_small(offsets, max_rows=1_000_000)
    within = Window.partitionBy("_day").orderBy(order_col)
    return (
        df.withColumn("_day", day)
        .join(offsets, "_day")
        .select("*", (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint").alias(index_col))
        .drop("_day", "_offset")
    )


@dataclass(frozen=True)
class FoldPlan:
    """Bounds of ``k`` expanding-window folds over ``n`` time-ordered rows."""

    n: int
    k: int = 5

    def __post_init__(self):
        if self.n <= self.k:
            raise ValueError(f"need more than {self.k} rows for {self.k} folds, got {self.n}")

    @property
    def test_size(self) -> int:
        return self.n // (self.k + 1)

    def test_start(self, fold: int) -> int:
        return self.n - (self.k - fold + 1) * self.test_size

    def test_end(self, fold: int) -> int:
        return self.n - (self.k - fold) * self.test_size

    def folds(self) -> list[int]:
        return list(range(1, self.k + 1))

    def train_rows(self, fold: int) -> int:
        return self.test_start(fold)


def fold_roles(indexed: DataFrame, plan: FoldPlan, index_col: str = INDEX) -> DataFrame:
    """One row per input row and fold that uses it, with ``fold`` and ``role`` (train/test).

    A row before the first test block trains every fold; a tested row belongs
    to one fold's test block and trains all later folds.
    """
    n, k, t = plan.n, plan.k, plan.test_size
    idx = F.col(index_col)
    fold = F.col("fold")
    start = F.lit(n) - (F.lit(k) - fold + 1) * F.lit(t)
    end = F.lit(n) - (F.lit(k) - fold) * F.lit(t)
    return (
        indexed.select("*", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("fold"))
        .where(idx < end)
        .withColumn("role", F.when(idx >= start, F.lit("test")).otherwise(F.lit("train")))
    )


def fold_split(indexed: DataFrame, plan: FoldPlan, fold: int, index_col: str = INDEX) -> tuple[DataFrame, DataFrame]:
    """Training rows and test rows of one fold."""
    idx = F.col(index_col)
    train = indexed.where(idx < F.lit(plan.test_start(fold)))
    test = indexed.where((idx >= F.lit(plan.test_start(fold))) & (idx < F.lit(plan.test_end(fold))))
    return train, test


def leading_fraction(indexed: DataFrame, n: int, fraction: float = 0.8, index_col: str = INDEX) -> DataFrame:
    """Role ``train`` for the first ``floor(fraction * n)`` rows, ``holdout`` for the rest."""
    cut = int(fraction * n)
    return indexed.withColumn(
        "role", F.when(F.col(index_col) < F.lit(cut), F.lit("train")).otherwise(F.lit("holdout"))
    )
