"""Structured Streaming jobs: hourly rollup, CSV export ingest and request scoring.

Every job reads a folder of Parquet files as they land, keeps its progress
in a checkpoint folder, and writes through an idempotent ``foreachBatch``
sink, so it can be stopped and restarted at any point without losing or
double counting a row.  With ``trigger="availableNow"`` a run processes what
has landed and stops, which suits scheduled runs; ``processingTime`` keeps
it running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ovenflow.operators import cleaning, features, scoring
from ovenflow.sources import csv_exports
from ovenflow.sources.tables import CSV_LINES, ORDER_LINES, PREDICT_REQUESTS
from ovenflow.streaming.sinks import read_batches, read_latest, write_batch, write_latest

#: Files of about so many bytes in all make a micro-batch: enough to keep all cores busy, so that
#: the fixed cost of a batch hardly counts, and little to repeat after a stop.
BATCH_BYTES = 2 * 2**30


def read_stream(spark: SparkSession, source_dir: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    """The files of a folder as they land, in batches of ``BATCH_BYTES`` or of ``max_files`` files."""
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(source_dir)


def _start(writer, checkpoint_dir: str, trigger: str, query_name: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir).queryName(query_name)
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    query = writer.start()
    if trigger == "availableNow":
        query.awaitTermination()
    return query


# Hourly rollup ---------------------------------------------------------------


def hourly_rollup_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    trigger: str = "availableNow",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the hourly demand table at ``out_dir/hourly`` current as order lines land.

    The running totals per hour live in the aggregation state and every
    micro-batch emits the hours it changed (update mode), which are added as a
    batch of their own; readers take the latest row of each hour.  There is no watermark: a
    line arriving after later hours still updates its own hour.  The state
    holds one row per hour ever seen, a size set by the time span, not by the
    number of lines.
    """
    lines = read_stream(spark, source_dir, ORDER_LINES, max_files_per_trigger)
    hourly = features.hourly_rollup(cleaning.parse_order_lines(lines, parse_once=True))
    table = os.path.join(out_dir, "hourly")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_latest(batch, batch_id, table, features.HOUR_KEY)

    writer = hourly.writeStream.outputMode("update").foreachBatch(sink)
    return _start(writer, os.path.join(out_dir, "checkpoint"), trigger, f"hourly_rollup_{os.path.basename(out_dir)}")


def hourly_schema(spark: SparkSession) -> T.StructType:
    """Columns of the hourly demand table."""
    return features.hourly_rollup(cleaning.parse_order_lines(spark.createDataFrame([], ORDER_LINES))).schema


def read_hourly_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The hourly table kept by ``hourly_rollup_stream``."""
    return read_latest(spark, os.path.join(out_dir, "hourly"), features.HOUR_KEY, hourly_schema(spark))


# CSV export ingest -----------------------------------------------------------

_HEADERS = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("names", T.ArrayType(T.StringType()))]
)


def export_ingest_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    trigger: str = "availableNow",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Ingest export lines as they land: parsed lines and quarantined lines, each once.

    Headers go to a table of their own, one short row per file, so data lines
    that land in a later micro-batch than their header are still mapped by
    name.  A replayed batch writes its headers anew before it reads the table.
    Only headers between the batch's first and last file name are read.
    """
    lines = read_stream(spark, source_dir, CSV_LINES, max_files_per_trigger)
    headers_dir = os.path.join(out_dir, "headers")
    parsed_dir = os.path.join(out_dir, "lines")
    quarantine_dir = os.path.join(out_dir, "quarantine")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_latest(csv_exports.header_lines(batch), batch_id, headers_dir, "file_name")
        first, last = batch.agg(F.min("file_name"), F.max("file_name")).first()
        headers = read_latest(batch.sparkSession, headers_dir, "file_name", _HEADERS, last=batch_id)
        headers = headers.where(F.col("file_name").between(F.lit(first), F.lit(last)))
        tokens = csv_exports.parse_export_lines(batch, headers).persist()
        try:
            write_batch(csv_exports.typed_lines(tokens.where(F.col("reason").isNull())), batch_id, parsed_dir)
            write_batch(
                tokens.where(F.col("reason").isNotNull()).select(*csv_exports.QUARANTINE_COLUMNS),
                batch_id,
                quarantine_dir,
            )
        finally:
            tokens.unpersist()

    writer = lines.writeStream.foreachBatch(sink)
    return _start(writer, os.path.join(out_dir, "checkpoint"), trigger, f"export_ingest_{os.path.basename(out_dir)}")


def read_ingested_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, "lines")).select(*csv_exports.OUTPUT_COLUMNS)


def read_quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, "quarantine")).select(*csv_exports.QUARANTINE_COLUMNS)


# Request scoring -------------------------------------------------------------


def request_scoring_stream(
    spark: SparkSession,
    source_dir: str,
    model,
    out_dir: str,
    trigger: str = "availableNow",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Score prediction requests as they land with an already loaded model.

    Scoring is stateless: each micro-batch is validated, valid requests are
    scored and appended to ``predictions``, invalid ones to ``rejected``.
    """
    requests = read_stream(spark, source_dir, PREDICT_REQUESTS, max_files_per_trigger)
    pred_dir = os.path.join(out_dir, "predictions")
    reject_dir = os.path.join(out_dir, "rejected")

    def sink(batch: DataFrame, batch_id: int) -> None:
        checked = scoring.validate_requests(batch).persist()
        try:
            write_batch(scoring.score_requests(model, checked.where(F.col("is_valid"))), batch_id, pred_dir)
            write_batch(checked.where(~F.col("is_valid")).select("request_id", "error"), batch_id, reject_dir)
        finally:
            checked.unpersist()

    writer = requests.writeStream.foreachBatch(sink)
    return _start(writer, os.path.join(out_dir, "checkpoint"), trigger, f"request_scoring_{os.path.basename(out_dir)}")


def read_stream_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, "predictions")).select(*scoring.SCORED_COLUMNS)
