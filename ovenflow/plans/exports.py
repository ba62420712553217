"""Jobs over the till CSV exports and the union of both sales sources."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenflow.operators import cleaning, reports
from ovenflow.plans.features import feature_table
from ovenflow.session import run_path
from ovenflow.sources import csv_exports
from ovenflow.sources.sinks import write_parquet
from ovenflow.sources.tables import read_csv_lines, read_order_lines, read_order_lines_csv


def ingest_csv_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the export lines, write parsed and quarantined lines, return the parsed table.

    The tokenised lines are written once and both outputs are read from that
    write, so the text is parsed a single time.
    """
    out_dir = out_dir or run_path(spark, "ingest_csv_exports")
    parsed = write_parquet(
        csv_exports.parse_export_lines(read_csv_lines(spark, data_dir)), os.path.join(out_dir, "tokenised")
    )
    write_parquet(
        parsed.where(F.col("reason").isNotNull()).select(*csv_exports.QUARANTINE_COLUMNS),
        os.path.join(out_dir, "quarantine"),
    )
    good = csv_exports.typed_lines(parsed.where(F.col("reason").isNull()))
    return write_parquet(good, os.path.join(out_dir, "order_lines"))


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The malformed data lines of the exports with the reason."""
    return csv_exports.quarantine_csv_lines(read_csv_lines(spark, data_dir))


def unified_sales(spark: SparkSession, data_dir: str, parse_once: bool = False) -> DataFrame:
    """Canonical sales frame over the order-line table and the well-formed export lines."""
    table = cleaning.parse_order_lines(read_order_lines(spark, data_dir), parse_once).withColumn(
        "source", F.lit("order_lines")
    )
    exported = csv_exports.ingest_csv_exports(read_csv_lines(spark, data_dir))
    csv = cleaning.parse_order_lines(exported, parse_once).withColumn("source", F.lit("csv_export"))
    return table.unionByName(csv)


def unified_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return unified_sales(spark, data_dir)


def unified_hourly_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, preview: bool = False
) -> DataFrame:
    """The hourly feature table over both sales sources, written as Parquet."""
    out_dir = out_dir or run_path(spark, "unified_hourly_features")
    return feature_table(unified_sales(spark, data_dir, parse_once=True).drop("source"), out_dir, preview)


def revenue_share_of_csv_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Revenue and units per category and size of headed order-line CSV files.

    The files of one path share a column order; each path may have its own.
    """
    lines = cleaning.parse_order_lines(read_order_lines_csv(spark, *paths))
    return reports.revenue_share(lines, ["category", "size"])
