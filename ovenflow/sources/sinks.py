"""Writers for the tables that jobs hand to later stages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table read back.

    Reading the written table back cuts the lineage: later stages scan the
    files instead of recomputing the plan, and survive lost executors.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of headed CSV files, without an index column."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_csv(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder with a declared schema; columns are bound by header name."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
