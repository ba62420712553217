"""Cluster vectors around centroids in exact integers, comparing few of them in full.

Distances to a few pivots are computed once per vector and kept.  They place a
vector as the apex of a simplex over the pivots, and the distance between two
apexes, with both on the same side of the base or on opposite sides, bounds the
distance between their vectors from below and above.  A centroid whose lower
bound exceeds another one's upper bound can't be the nearest; only the others
are compared component by component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenflow.session import run_path
from ovenflow.sources.sinks import write_parquet

#: Scaled components beyond this could make a squared distance too large for 64 bits.
LARGEST_COMPONENT = 2**26
#: Rows compared at once in a task.
BLOCK_ROWS = 2_048


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the integer rows of ``a`` and ``b``."""
    return np.stack([((a - row) ** 2).sum(axis=1) for row in b], axis=1)


@dataclass(frozen=True)
class Simplex:
    """Pivots, and the coordinates of all but the first, which is the origin, as a lower triangle."""

    pivots: np.ndarray
    corners: np.ndarray

    @staticmethod
    def over(candidates: np.ndarray) -> Simplex:
        """Use every candidate that does not lie in the plane of those before it."""
        simplex = Simplex(candidates[:1], np.zeros((0, 0)))
        for row in candidates[1:]:
            apex = simplex.apexes(row[None, :])[0]
            if apex[-1] > 1e-3 * (1 + np.abs(apex).max()):
                n = len(apex)
                corners = np.zeros((n, n))
                corners[:-1, :-1] = simplex.corners
                corners[-1] = apex
                simplex = Simplex(np.vstack([simplex.pivots, row]), corners)
        return simplex

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of vectors from nothing but their distances to the pivots; the last one is the height."""
        squares = squared_distances(vectors, self.pivots).astype(float)
        base = np.zeros((len(vectors), len(self.corners)))
        if len(self.corners):
            sides = (squares[:, :1] + (self.corners**2).sum(axis=1) - squares[:, 1:]) / 2
            base = np.linalg.solve(self.corners, sides.T).T
        height = np.sqrt(np.maximum(squares[:, 0] - (base**2).sum(axis=1), 0))
        return np.column_stack([base, height])


def possible(apexes: np.ndarray, centroid_apexes: np.ndarray) -> np.ndarray:
    """Which centroids can be the nearest of each vector, by the bounds alone."""
    a, b = apexes[:, :-1], centroid_apexes[:, :-1]
    base = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1)[None, :] - 2 * a @ b.T
    heights, centroid_heights = apexes[:, -1:], centroid_apexes[:, -1][None, :]
    lower = base + (heights - centroid_heights) ** 2
    upper = base + (heights + centroid_heights) ** 2
    rounding = 1e-6 * (1 + (apexes**2).sum(axis=1).max() + (centroid_apexes**2).sum(axis=1).max())
    return lower <= upper.min(axis=1, keepdims=True) + rounding


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; ties go to the smaller number."""
    rows, numbers = np.nonzero(possible(apexes, centroid_apexes))
    distances = np.full((len(vectors), len(centroids)), np.iinfo(np.int64).max)
    distances[rows, numbers] = ((vectors[rows] - centroids[numbers]) ** 2).sum(axis=1)
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(vectors)), cluster]


def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            yield batch.iloc[start : start + BLOCK_ROWS]


def scaled_vectors(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """``id`` and ``vector``, whose components are ``floor(scale * x)``, of all usable rows."""
    x = F.col(vector_col)
    unusable = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    kept = vectors.where((F.size(x) == dimensions) & ~unusable)
    numbers = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long"))
    fits = F.forall(numbers, lambda v: F.abs(v) <= LARGEST_COMPONENT)
    too_large = F.raise_error(F.lit(f"components times {scale} must not exceed {LARGEST_COMPONENT}")).cast("array<bigint>")
    return kept.select(F.col(id_col).alias("id"), F.when(fits, numbers).otherwise(too_large).alias("vector"))


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dimensions: int = 64,
    scale: int = 64,
    clusters: int = 16,
    rounds: int = 3,
    seed: int = 1,
) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` of moving them.

    Components become ``floor(scale * x)``, and all later work is in integers,
    so partitions and retries can't change the result.  The first centroids are the
    vectors with the smallest SHA-256 of ``seed:id``; they also serve as pivots.  A
    round assigns all vectors and moves each centroid to the floor of its vectors'
    mean; a centroid without vectors stays.

    Returns one row per usable vector: the id column, ``cluster``, ``distance``
    (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all) and ``centroid``.  Other columns are not carried, so names can't clash.

    Vectors that are null, have another number of components or hold a null or
    non-finite one are left out.  Repeated rows count as often as they occur.
    With fewer vectors than ``clusters`` each of them starts a cluster; an empty
    table gives an empty one.  Rows without id are assigned but start no cluster before
    rows with one.  Components beyond ``LARGEST_COMPONENT`` after scaling raise an error.
    """
    spark = vectors.sparkSession
    path = run_path(spark, "centroids")
    usable = scaled_vectors(vectors, id_col, vector_col, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = usable.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], dtype=np.int64).reshape(len(first), dimensions)
    id_type = usable.schema["id"].dataType.simpleString()
    result = f"id {id_type}, cluster int, distance bigint"
    if not first:
        return _described(spark.createDataFrame([], result), centroids, id_col)
    simplex = Simplex.over(centroids)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(batches):
            yield block.assign(apex=list(simplex.apexes(np.stack(block["vector"]))))

    table = write_parquet(usable.mapInPandas(placed, f"id {id_type}, vector array<bigint>, apex array<double>"), f"{path}/vectors")

    def moved(centroids: np.ndarray) -> np.ndarray:
        apexes = simplex.apexes(centroids)

        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, count = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
            for block in blocks(batches):
                rows = np.stack(block["vector"])
                cluster, _ = nearest(rows, np.stack(block["apex"]), centroids, apexes)
                np.add.at(total, cluster, rows)
                count += np.bincount(cluster, minlength=len(count))
            used = np.flatnonzero(count)
            if len(used):
                yield pd.DataFrame({"cluster": used, "count": count[used], "total": list(total[used])})

        summed = (
            table.select("vector", "apex")
            .mapInPandas(sums, "cluster int, count bigint, total array<bigint>")
            .select("cluster", "count", F.posexplode("total").alias("component", "total"))
            .groupBy("cluster", "component")
            .agg(F.sum("total").alias("total"), F.sum("count").alias("count"))
        )
        after = centroids.copy()
        for r in summed.collect():  # one row per centroid and component
            after[r["cluster"], r["component"]] = r["total"] // r["count"]
        return after

    for _ in range(rounds):
        centroids = moved(centroids)
    apexes = simplex.apexes(centroids)

    def assigned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(batches):
            cluster, distance = nearest(np.stack(block["vector"]), np.stack(block["apex"]), centroids, apexes)
            yield pd.DataFrame({"id": block["id"], "cluster": cluster, "distance": distance})

    return _described(write_parquet(table.mapInPandas(assigned, result), f"{path}/clusters"), centroids, id_col)


def _described(assigned: DataFrame, centroids: np.ndarray, id_col: str) -> DataFrame:
    """Add the sums of distances and the centroid; the joined side has one row per cluster."""
    spark = assigned.sparkSession
    sums = {r["cluster"]: r["distance"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("distance")).collect()}
    known = [(i, sums[i], sum(sums.values()), c.tolist()) for i, c in enumerate(centroids) if i in sums]
    each = spark.createDataFrame(known, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(each), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
