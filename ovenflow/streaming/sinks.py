"""Idempotent micro-batch writers for ``foreachBatch``.

Structured Streaming replays a micro-batch after a failure, so every writer
here produces the same files when called again with the same batch id:

* ``write_batch`` writes a batch to its own ``batch_id=N`` folder with
  overwrite, the append sink for stateless outputs;
* ``write_latest`` does so too and merges earlier batches from time to time,
  and ``read_latest`` keeps the newest row per key, which makes them the sink for
  running aggregates emitted in update mode.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: So many batches, or merged folders of one size, are merged into one.
MERGE_EVERY = 16


def write_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Write one micro-batch to ``table_dir/batch_id=N``, replacing a replayed copy."""
    batch.write.mode("overwrite").parquet(os.path.join(table_dir, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    """All rows written by ``write_batch``, without the batch folder column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_dir)
    return df.drop("batch_id") if "batch_id" in df.columns else df


def _committed(spark: SparkSession, path: str) -> bool:
    """Whether a job finished writing the folder ``path``."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def _last_batch(spark: SparkSession, table_dir: str) -> int:
    """The highest batch id that has a folder, or -1."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(table_dir)
    names = [f.getPath().getName() for f in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)]
    return max((int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id=")), default=-1)


def _merged_path(table_dir: str, first: int, span: int) -> str:
    return os.path.join(table_dir, "_merged", f"{first}-{first + span - 1}")


def _read_span(
    spark: SparkSession, table_dir: str, key: str, schema: T.StructType, first: int, last: int, below: int | None = None
) -> DataFrame:
    """Latest row per ``key`` among batches ``first`` to ``last``, with its ``batch_id``.

    Reads the longest merged folders that fit, of fewer than ``below`` batches if
    given, and single batches where none does.
    """
    merged, single = [], []
    while first <= last:
        span = 1
        while first % (span * MERGE_EVERY) == 0 and first + span * MERGE_EVERY - 1 <= last:
            span *= MERGE_EVERY
        while span > 1 and (span >= (below or span + 1) or not _committed(spark, _merged_path(table_dir, first, span))):
            span //= MERGE_EVERY
        path = _merged_path(table_dir, first, span) if span > 1 else os.path.join(table_dir, f"batch_id={first}")
        if span > 1:
            merged.append(path)
        elif _committed(spark, path):
            single.append(path)
        first += span
    numbered = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    rows = spark.createDataFrame([], numbered)
    if merged:
        rows = rows.union(spark.read.schema(numbered).parquet(*merged))
    if single:
        rows = rows.union(spark.read.schema(numbered).option("basePath", table_dir).parquet(*single))
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*schema.names), "batch_id").alias("row"), F.max("batch_id").alias("batch_id"))
    return latest.select("row.*", "batch_id")


def write_latest(batch: DataFrame, batch_id: int, table_dir: str, key: str) -> None:
    """Write one micro-batch of a table of which only the latest row per ``key`` counts.

    Every ``MERGE_EVERY`` batches are merged into one folder, as many of those
    into a larger one, and so on, so readers open a few folders however many
    batches there were, and each row is rewritten a few times at most.  The
    single batches stay: a stop during a merge loses nothing, and the replayed
    batch merges again.
    """
    write_batch(batch, batch_id, table_dir)
    span = 1
    while (batch_id + 1) % (span * MERGE_EVERY) == 0:
        span *= MERGE_EVERY
        first = batch_id + 1 - span
        rows = _read_span(batch.sparkSession, table_dir, key, batch.schema, first, batch_id, below=span)
        rows.repartitionByRange(key).sortWithinPartitions(key).write.mode("overwrite").parquet(_merged_path(table_dir, first, span))


def read_latest(spark: SparkSession, table_dir: str, key: str, schema: T.StructType, last: int | None = None) -> DataFrame:
    """Per ``key`` the row of the latest batch that wrote it, from a table of ``write_latest``.

    Batches whose writing was stopped don't count.  A stream that reads its own table
    passes its batch id as ``last``, which saves listing the folder.
    """
    last = _last_batch(spark, table_dir) if last is None else last
    return _read_span(spark, table_dir, key, schema, 0, last).drop("batch_id")
