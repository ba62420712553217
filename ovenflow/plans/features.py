"""Feature jobs: the hourly demand table and the lagged feature table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ovenflow.operators import features
from ovenflow.plans.sales import sales
from ovenflow.session import run_path
from ovenflow.sources.sinks import read_csv, write_csv, write_parquet


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units by size and category, total units and revenue for every hour with a sale."""
    return features.hourly_rollup(sales(spark, data_dir, parse_once=True))


def feature_table(sales_frame: DataFrame, out_dir: str, preview: bool = True) -> DataFrame:
    """Build the lagged hourly feature table, write it as Parquet and return it.

    With ``preview`` the first 20 rows in time order are printed, a quick look
    at the table handed to training.
    """
    table = write_parquet(features.hourly_features(sales_frame), os.path.join(out_dir, "features"))
    if preview:
        table.orderBy(features.HOUR_KEY).show(20, truncate=False)
    return table


def build_hourly_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, preview: bool = True
) -> DataFrame:
    """The feature job: raw order lines to the written 48-column hourly feature table."""
    out_dir = out_dir or run_path(spark, "build_hourly_features")
    return feature_table(sales(spark, data_dir, parse_once=True), out_dir, preview)


def feature_schema(table: DataFrame) -> T.StructType:
    """Declared schema of a feature table, used to read its CSV export back."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in table.schema.fields])


def export_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feature table as a headed CSV folder and read it back with declared types."""
    out_dir = out_dir or run_path(spark, "export_feature_table")
    table = features.hourly_features(sales(spark, data_dir, parse_once=True))
    schema = feature_schema(table)
    path = os.path.join(out_dir, "features_csv")
    write_csv(table, path)
    return read_csv(spark, path, schema).select(*[F.col(c) for c in schema.names])
