"""Interquartile fences of a target and the rows outside them.

Quartiles use linear interpolation between order statistics (``percentile``),
as NumPy does by default: for 1, 2, 4, 8 they are 1.75 and 5.  The exact
aggregate keeps one entry per distinct value, which suits integer unit counts;
``approximate=True`` uses ``percentile_approx`` for long continuous series.
Fences are inclusive: a value equal to a fence is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def iqr_fences(
    df: DataFrame,
    value: str,
    group_by: Sequence[str] = (),
    factor: float = 1.5,
    approximate: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """Per group: ``q1, q3, lower_fence, upper_fence`` of ``value``."""
    v = F.col(value).cast("double")
    q = F.percentile_approx(v, [0.25, 0.75], accuracy) if approximate else F.percentile(v, [0.25, 0.75])
    stats = df.groupBy(*group_by).agg(q.alias("_q"), F.count(F.lit(1)).alias("_rows"))
    iqr = F.col("_q")[1] - F.col("_q")[0]
    return stats.select(
        *group_by,
        F.col("_rows").cast("bigint").alias("rows"),
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("q3"),
        (F.col("_q")[0] - F.lit(factor) * iqr).alias("lower_fence"),
        (F.col("_q")[1] + F.lit(factor) * iqr).alias("upper_fence"),
    )


def outside(value: str) -> Column:
    """True when ``value`` lies strictly outside the fences joined onto the row."""
    v = F.col(value).cast("double")
    return (v < F.col("lower_fence")) | (v > F.col("upper_fence"))
