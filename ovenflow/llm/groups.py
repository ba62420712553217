"""Compare the members of groups of any size: large groups are dealt to many tasks in tiles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenflow.modeling.util import broadcast_if_small


def deal_tiles(rows: DataFrame, keys: Sequence[str], member: str, tile_rows: int) -> DataFrame:
    """Deal groups out so that every pair of members meets exactly once, sorted by group.

    A group of up to ``tile_rows`` members stays whole.  A larger one is cut
    into tiles by a hash of ``member``, and every two tiles meet, so no task
    holds more than about two tiles of it.  Adds ``tile`` (the row's own),
    ``tile_a`` and ``tile_b`` (the two that meet).  ``rows`` is read twice.
    """
    large = rows.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > tile_rows)
    tiles = F.coalesce(F.ceil(F.col("_n") / tile_rows), F.lit(1)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1))
    met = [*keys, "tile_a", "tile_b"]
    return (
        rows.join(broadcast_if_small(large, 100_000), list(keys), "left")
        .withColumn("_tiles", tiles)
        .withColumn("tile", F.pmod(F.xxhash64(member), F.col("_tiles")).cast("int"))
        .withColumn("_other", other)
        .withColumns({"tile_a": F.least("tile", "_other"), "tile_b": F.greatest("tile", "_other")})
        .drop("_n", "_tiles", "_other")
        .repartition(*met)
        .sortWithinPartitions(*met)
    )


def whole_groups(
    batches: Iterator[pd.DataFrame], keys: Sequence[str], block_rows: int = 512
) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Regroup sorted batches into blocks of whole groups, with the group number of each row.

    Small groups share a block of about ``block_rows`` rows.  Groups of one row are left out.
    """

    def packed(frame: pd.DataFrame, starts: np.ndarray):
        sizes = np.diff(np.append(starts, len(frame)))
        number = np.repeat(np.arange(len(sizes)), sizes)
        chosen = np.repeat(sizes > 1, sizes)
        frame, number, sizes = frame[chosen], number[chosen], sizes[sizes > 1]
        ends = np.cumsum(sizes)
        begin = 0
        while begin < len(frame):
            end = int(ends[min(np.searchsorted(ends, begin + block_rows), len(ends) - 1)])
            yield frame.iloc[begin:end], number[begin:end]
            begin = end

    rest = None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        if batch.empty:
            continue
        columns = [batch[k].to_numpy() for k in keys]
        change = np.logical_or.reduce([c[1:] != c[:-1] for c in columns]) if len(batch) > 1 else np.array([], bool)
        starts = np.concatenate([[0], np.flatnonzero(change) + 1])
        yield from packed(batch.iloc[: starts[-1]], starts[:-1])
        rest = batch.iloc[starts[-1] :]
    if rest is not None:
        yield from packed(rest, np.array([0]))


def may_meet(number: np.ndarray, frame: pd.DataFrame) -> np.ndarray:
    """Pairs of a block that are to be compared there: of one group, and of two tiles where tiles meet."""
    tile = frame["tile"].to_numpy()
    within = (frame["tile_a"] == frame["tile_b"]).to_numpy()
    allowed = (number[:, None] == number[None, :]) & (within[:, None] | (tile[:, None] != tile[None, :]))
    np.fill_diagonal(allowed, False)
    return allowed


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that it reaches."""
    roots = np.arange(len(linked))
    while True:
        nearest = np.minimum(roots, np.where(linked, roots[None, :], len(roots)).min(axis=1, initial=len(roots)))
        nearest = nearest[nearest]
        if (nearest == roots).all():
            return roots
        roots = nearest
