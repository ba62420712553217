"""Near-duplicate vectors by NN-descent.

Every vector starts with neighbours from random partitions of the space; then
neighbours of neighbours are compared and the best kept, until no more links
appear.  Where a list is full of links it is enlarged to all vectors that
links connect.  The recall is audited against a full comparison of a fixed number
of vectors, small groups apart from large ones, and the search goes on from new
partitions where it falls short.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenflow.llm.components import connected_components
from ovenflow.llm.groups import deal_tiles, may_meet, whole_groups
from ovenflow.session import run_path
from ovenflow.sources.sinks import write_parquet

CODE_BITS = 24
LEAF_ROWS = 512
CANDIDATES = "node long, other long, similarity double"


def padded(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision, zero-padded to one length, and their own lengths."""
    lengths = np.array([len(v) for v in vectors])
    rows = np.zeros((len(vectors), lengths.max(initial=0)))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True), lengths


def similarities(frame: pd.DataFrame, allowed: np.ndarray) -> np.ndarray:
    """Cosines of a block's ``allowed`` pairs; -2 elsewhere and between vectors of different lengths."""
    rows, lengths = padded(frame["vector"])
    return np.where(allowed & (lengths[:, None] == lengths[None, :]), rows @ rows.T, -2.0)


def best_pairs(nodes: np.ndarray, similarity: np.ndarray, count: int) -> pd.DataFrame:
    """Each row's ``count`` most similar others."""
    count = min(count, len(nodes) - 1)
    best = np.argpartition(-similarity, count, axis=1)[:, :count] if count else np.zeros((len(nodes), 0), int)
    found = np.take_along_axis(similarity, best, axis=1).ravel()
    pairs = pd.DataFrame({"node": np.repeat(nodes, count), "other": nodes[best.ravel()], "similarity": found})
    return pairs[found > -2]


def from_partitions(vectors: DataFrame, seed: int, tables: int, neighbours: int) -> DataFrame:
    """Neighbour candidates of vectors that lie side by side when sorted by the signs of random projections."""

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            rows, _ = padded(batch["vector"])
            for table in range(tables):
                planes = np.random.default_rng([seed, table]).standard_normal((rows.shape[1], CODE_BITS))
                code = (rows @ planes > 0) @ (1 << np.arange(CODE_BITS)[::-1])
                yield batch.assign(table=table, code=code)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            while len(rest) >= 2 * LEAF_ROWS:
                yield leaf(rest.iloc[:LEAF_ROWS])
                rest = rest.iloc[LEAF_ROWS:]
        if rest is not None and len(rest):
            yield leaf(rest)

    def leaf(frame: pd.DataFrame) -> pd.DataFrame:
        table, nodes = frame["table"].to_numpy(), frame["node"].to_numpy()
        allowed = (table[:, None] == table[None, :]) & (nodes[:, None] != nodes[None, :])
        return best_pairs(nodes, similarities(frame, allowed), neighbours)

    tagged = vectors.select("node", "vector").mapInPandas(coded, "node long, vector array<float>, table int, code long")
    tie = F.xxhash64("node", "table")  # equal codes are dealt out at random
    return tagged.withColumn("tie", tie).repartitionByRange("table", "code", "tie").sortWithinPartitions("table", "code", "tie").mapInPandas(compared, CANDIDATES)


def from_neighbours(vectors: DataFrame, lists: DataFrame) -> DataFrame:
    """Candidates among the vectors that stand in one list, its owner included."""
    members = lists.select("node", F.col("other").alias("member")).union(lists.select("node", "node").distinct())
    rows = members.withColumnRenamed("node", "owner").join(vectors.select(F.col("node").alias("member"), "vector"), "member")

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, number in whole_groups(batches, ["owner"]):
            allowed = number[:, None] == number[None, :]
            np.fill_diagonal(allowed, False)
            yield best_pairs(frame["member"].to_numpy(), similarities(frame, allowed), 4)

    return rows.repartition("owner").sortWithinPartitions("owner").mapInPandas(compared, CANDIDATES)


def keep_best(candidates: DataFrame, neighbours: int) -> DataFrame:
    order = Window.partitionBy("node").orderBy(F.desc("similarity"), "other")
    best = candidates.groupBy("node", "other").agg(F.max("similarity").alias("similarity"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).drop("rank")


def count_links(vectors: DataFrame, components: DataFrame, threshold: float, tile_rows: int = 1024) -> DataFrame:
    """Enlarge every list to its whole component: ``node``, ``component`` and ``links``, copies counted each."""
    members = write_parquet(vectors.join(components, "node"), run_path(vectors.sparkSession, "linked-vectors"))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, number in whole_groups(batches, ["component", "tile_a", "tile_b"]):
            linked = similarities(frame, may_meet(number, frame)) >= threshold
            yield pd.DataFrame({"node": frame["node"], "component": frame["component"], "links": linked @ frame["copies"].to_numpy()})

    dealt = deal_tiles(members, ["component"], "node", tile_rows)
    return dealt.mapInPandas(counted, "node long, component long, links long").groupBy("node", "component").agg(F.sum("links").alias("links"))


def true_links(vectors: DataFrame, counts: DataFrame, threshold: float, neighbours: int, queries: int) -> DataFrame:
    """Compare drawn vectors with all others: ``node``, ``crowded`` and ``true_links``, copies counted each.

    By hash, ``queries`` vectors are drawn from those with more than ``neighbours`` found
    links and as many from the others, so that a large group leaves room for small ones.
    """
    known = vectors.join(counts.select("node", "links"), "node", "left").withColumn("crowded", F.coalesce(F.col("links") > neighbours, F.lit(False)))
    some = lambda side: known.where(side).orderBy(F.xxhash64("node"), "node").limit(queries).select("node", "vector", "crowded")
    drawn = some(F.col("crowded")).union(some(~F.col("crowded"))).toPandas()
    sent = vectors.sparkSession.sparkContext.broadcast(drawn)

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = sent.value
        for batch in batches:
            for begin in range(0, len(batch), 2048):
                part = batch.iloc[begin : begin + 2048]
                both = pd.concat([asked["vector"], part["vector"]], ignore_index=True)
                rows, lengths = padded(both)
                n = len(asked)
                near = (rows[:n] @ rows[n:].T >= threshold) & (lengths[:n, None] == lengths[None, n:])
                near &= asked["node"].to_numpy()[:, None] != part["node"].to_numpy()[None, :]
                yield pd.DataFrame({"node": asked["node"], "crowded": asked["crowded"], "true_links": near @ part["copies"].to_numpy()})

    found = vectors.select("node", "vector", "copies").mapInPandas(searched, "node long, crowded boolean, true_links long")
    return found.groupBy("node", "crowded").agg(F.sum("true_links").alias("true_links"))


def audited_recall(audited: DataFrame, counts: DataFrame) -> float:
    """Mean share of its links that were found for an audited vector, in large or in small groups, whichever is less."""
    found = F.least("true_links", F.coalesce("links", F.lit(0))) / F.col("true_links")
    of_vector = audited.where("true_links > 0").join(counts, "node", "left").select("crowded", found.alias("recall"))
    least = of_vector.groupBy("crowded").agg(F.avg("recall").alias("recall")).agg(F.min("recall")).first()[0]
    return 1.0 if least is None else least


def near_duplicate_vectors(
    table: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    neighbours: int = 10,
    tables: int = 6,
    least_recall: float = 0.97,
    audit_queries: int = 1000,
) -> DataFrame:
    """One row per row of ``table``: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link at a cosine of ``threshold`` or more, in double precision;
    ``n_links`` counts the other rows linked directly, copies included.
    ``component_id`` is the smallest id reachable, and ``kept`` marks its row.
    Links are missed at the rate that the audit measures.  The search goes on from new
    partitions until ``least_recall`` is reached; where they bring no further
    link before that, a warning says so.

    Vectors that are null, empty, zero or hold a null or non-finite component link
    with nothing, and so do vectors of different lengths with each other.  Rows
    without id link with nothing.  Rows that share an id and a vector count as copies.
    An empty table gives an empty one; further columns are ignored.
    """
    spark = table.sparkSession
    rows = table.select(F.col(id_col).cast("long").alias("_id"), F.col(vector_col).cast("array<float>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    vectors = write_parquet(
        rows.where(usable).groupBy("vector").agg(F.min("_id").alias("node"), F.count("*").alias("copies")),
        run_path(spark, "distinct-vectors"),
    )
    work = run_path(spark, "neighbour-lists")
    lists = audited = None
    settled = -1
    for restart in count():
        candidates = from_partitions(vectors, restart, tables, neighbours)
        lists = write_parquet(keep_best(candidates if lists is None else candidates.union(lists), neighbours), f"{work}/{restart}-0")
        links = lists.where(F.col("similarity") >= threshold).count()
        for turn in range(1, 20):
            lists = write_parquet(keep_best(from_neighbours(vectors, lists).union(lists), neighbours), f"{work}/{restart}-{turn}")
            before, links = links, lists.where(F.col("similarity") >= threshold).count()
            if links <= before * 1.002:
                break
        linked = lists.where(F.col("similarity") >= threshold).select(F.col("node").alias("a"), F.col("other").alias("b"))
        counts = write_parquet(count_links(vectors, connected_components(linked), threshold), f"{work}/{restart}-counts")
        if audited is None:
            audited = write_parquet(true_links(vectors, counts, threshold, neighbours, audit_queries), run_path(spark, "audited-vectors"))
        recall = audited_recall(audited, counts)
        if recall >= least_recall:
            break
        if links == settled:
            warnings.warn(f"near-duplicate vectors: {recall:.3f} of an audited vector's links were found", stacklevel=2)
            break
        settled = links
    found = vectors.join(counts, "node", "left").select(
        "vector", "node", F.coalesce("component", "node").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    joined = rows.where(usable).join(found, "vector")
    alone = rows.where(~usable).select(F.col("_id"), F.lit(0).cast("long").alias("links"), F.col("_id").alias("component"))
    return joined.select("_id", "links", "component").union(alone).select(
        F.col("_id").alias(id_col),
        F.col("links").alias("n_links"),
        F.col("component").alias("component_id"),
        F.coalesce(F.col("_id") == F.col("component"), F.lit(True)).alias("kept"),
    )
