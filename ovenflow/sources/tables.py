"""Declared schemas of the raw inputs and readers that never infer types.

Schema inference costs an extra pass over the data and silently changes
types when a file happens to hold odd values, so every reader here passes a
declared schema.  Parquet readers keep Spark's column pruning and predicate
pushdown; the CSV reader is the till-export layout of ``ORDER_LINES``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ovenflow.modeling.util import broadcast_if_small
from ovenflow.session import run_path
from ovenflow.sources.sinks import write_parquet

#: A line of whole CSV fields: plain ones without quotes, or quoted ones that end in the line.
WHOLE_FIELDS = r'^(?:"(?:[^"]++|"")*+"|[^",]*+)(?:,(?:"(?:[^"]++|"")*+"|[^",]*+))*+$'

#: Stands for an empty CSV field while a file is read, so that it differs from empty text.
NO_TEXT = "\x01"

ORDER_LINES = T.StructType(
    [
        T.StructField("pizza_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("pizza_name_id", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("order_time", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("total_price", T.DoubleType()),
        T.StructField("pizza_size", T.StringType()),
        T.StructField("pizza_category", T.StringType()),
        T.StructField("pizza_ingredients", T.StringType()),
        T.StructField("pizza_name", T.StringType()),
    ]
)

CSV_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

PREDICT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("client", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

SCHEMAS = {
    "order_lines": ORDER_LINES,
    "counter_lines": ORDER_LINES,
    "sales_csv_lines": CSV_LINES,
    "predict_requests": PREDICT_REQUESTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the raw input tables from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_csv_lines")


def read_predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predict_requests")


def csv_headers(spark: SparkSession, *paths: str) -> DataFrame:
    """``file``, ``columns`` and ``by_line`` of every CSV file below the paths.

    ``columns`` are the names in the first line.  ``by_line`` says that every line is a record
    of its own: all of them hold whole fields, none is blank, and all end alike.  Line by line the
    files can be split, and each split sends one short row per file.
    """
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id().alias("line")).alias("place")
    text = spark.read.text(list(paths), lineSep="\n").select(F.col("_metadata.file_path").alias("file"), "value", place)
    line, windows = F.regexp_replace("value", r"\r$", ""), F.endswith("value", F.lit("\r"))
    whole = ~line.contains("\r") & ~line.rlike(r"^[\x00-\x20]+$") & (~line.contains('"') | line.rlike(WHOLE_FIELDS))
    lines = text.groupBy("file").agg(
        F.min_by(F.regexp_extract("value", r"^[^\r]*", 0), "place").alias("line"),
        (F.bool_and(whole) & (F.bool_and(windows) | ~F.bool_or(windows))).alias("by_line"),
    )
    names = F.split(F.regexp_replace("line", r"^\ufeff", ""), ",")
    return lines.select("file", F.transform(names, lambda n: F.regexp_replace(n, r'^\s*"?|"?\s*$', "")).alias("columns"), "by_line")


def read_order_lines_csv(spark: SparkSession, *paths: str) -> DataFrame:
    """Read headed order-line CSV files and type them with the declared ``ORDER_LINES`` schema.

    Fields go to columns by the names in their own file's header, so files may
    have different column orders and further columns; a missing column is null.  Quoted
    fields may hold commas, doubled quotes and line breaks, and keep them; an empty field is
    null, a quoted empty one is empty text.  Large files are split among tasks; only a file
    in which a line break is part of a field is read by one task.  Malformed numbers become null
    instead of failing the job; the cleaning step reports them.
    """
    headers = write_parquet(csv_headers(spark, *paths), run_path(spark, "csv-headers"))
    width = headers.agg(F.max(F.size("columns"))).first()[0] or 1
    fields = [f"_f{i}" for i in range(width)]
    unsplit = [r["file"] for r in headers.where(~F.col("by_line")).select("file").collect()]

    def records(multi_line: bool) -> DataFrame:
        reader = spark.read.schema(", ".join(f"{f} string" for f in fields))
        reader = reader.options(header=True, multiLine=multi_line, escape='"', nullValue=NO_TEXT, emptyValue="")
        file = F.col("_metadata.file_path")
        found = reader.csv(list(paths)).where(file.isin(unsplit) == F.lit(multi_line)) if unsplit else reader.csv(list(paths))
        return found.select(F.array(*fields).alias("fields"), file.alias("file"))

    text = records(False).union(records(True)) if unsplit else records(False)
    named = text.join(broadcast_if_small(headers, 100_000), "file")
    field = lambda name: F.get("fields", (F.array_position("columns", name) - 1).cast("int"))
    return named.select(*[field(f.name).try_cast(f.dataType).alias(f.name) for f in ORDER_LINES.fields])
