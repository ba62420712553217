"""Connected components of a graph of any size, without gathering it on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenflow.session import run_path
from ovenflow.sources.sinks import write_parquet


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node``, ``component``.

    ``links`` has the long columns ``a`` and ``b``; direction, repeats, nulls and
    links to oneself don't matter.  Each round links every node's neighbours to
    its smallest neighbour (alternating small and large stars), which needs
    about as many rounds as the logarithm of the longest path.  A round's links
    are written to the shared work folder, so a lost executor costs no round.
    Nodes without links have no row.
    """
    spark = links.sparkSession
    path = run_path(spark, "components")
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    before = None
    for turn in range(1_000):
        stars = write_parquet(stars, f"{path}/{turn}")
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        smallest = stars.groupBy("hi").agg(F.min("lo").alias("root"))
        small = (
            stars.join(smallest, "hi")
            .select(F.when(F.col("lo") == F.col("root"), F.col("hi")).otherwise(F.col("lo")).alias("hi"), F.col("root").alias("lo"))
            .distinct()
        )
        above = small.groupBy("hi").agg(F.min("lo").alias("root")).withColumnRenamed("hi", "lo")
        stars = small.join(above, "lo", "left").select("hi", F.coalesce("root", "lo").alias("lo")).distinct()
    else:
        raise RuntimeError("components did not settle")
    roots = stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)
