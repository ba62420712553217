"""Small planning helpers shared by the modeling jobs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The row count is measured, so the broadcast side has a proven bound; a
    larger table is left to a shuffle join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def summed(parts: RDD, finish: Callable[[int, np.ndarray], object]) -> dict[int, object]:
    """Sum the arrays of each number over all partitions, and return what ``finish`` makes of each sum.

    ``parts`` has ``(number, array)`` once per number and partition.  The sums stay with the
    executors, so only what is made of them reaches the driver, however large they are.
    """
    if parts.getNumPartitions() > 1:
        parts = parts.reduceByKey(lambda a, b: a + b, parts.context.defaultParallelism)
    return parts.map(lambda part: (part[0], finish(*part))).collectAsMap()
