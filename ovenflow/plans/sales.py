"""Jobs over the order-line table: cleaning, reports and profiles.

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame.  Jobs that produce a table for other stages also write
it under the session's shared work folder (``spark.checkpoint.dir``) and
return the written table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ovenflow.operators import cleaning, profile, reports
from ovenflow.session import run_path
from ovenflow.sources.sinks import write_parquet
from ovenflow.sources.tables import read_order_lines, read_table


def sales(spark: SparkSession, data_dir: str, parse_once: bool = False) -> DataFrame:
    """The canonical sales frame of the order-line table (see ``parse_order_lines``)."""
    return cleaning.parse_order_lines(read_order_lines(spark, data_dir), parse_once)


def parse_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order lines typed and parsed into the canonical sales frame."""
    return sales(spark, data_dir)


def quarantine_order_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the lines without an order timestamp, with the reason, and return that table."""
    out_dir = out_dir or run_path(spark, "quarantine_order_lines")
    bad = cleaning.quarantine_order_lines(read_order_lines(spark, data_dir))
    return write_parquet(bad, os.path.join(out_dir, "quarantine"))


def dedupe_order_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one row per line id and return that table."""
    out_dir = out_dir or run_path(spark, "dedupe_order_lines")
    unique = cleaning.dedupe_order_lines(read_order_lines(spark, data_dir))
    return write_parquet(unique, os.path.join(out_dir, "order_lines"))


def repair_order_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the order lines mended, one row per line id, and return that table."""
    out_dir = out_dir or run_path(spark, "repair_order_lines")
    return write_parquet(cleaning.repair_order_lines(read_order_lines(spark, data_dir)), os.path.join(out_dir, "order_lines"))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products in the same orders, with support, confidence and lift."""
    return reports.pair_affinity(read_order_lines(spark, data_dir))


def product_demand_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units of every product with trend, weekly pattern and rest."""
    return reports.demand_trends(sales(spark, data_dir))


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_totals(sales(spark, data_dir))


def category_size_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_share(sales(spark, data_dir), ["category", "size"])


def product_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and units per product code with shares of the grand total."""
    return reports.revenue_share(sales(spark, data_dir), ["pizza_name_id"])


def monthly_revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_revenue_by_year(sales(spark, data_dir))


def price_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Till and counter lines whose total price doesn't fit quantity and unit price."""
    lines = read_order_lines(spark, data_dir).unionByName(read_table(spark, data_dir, "counter_lines"))
    return reports.price_mismatches(lines)


def order_basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders have each number of distinct lines, and their units."""
    return reports.basket_sizes(sales(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_hour_demand(sales(spark, data_dir, parse_once=True))


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_demand(sales(spark, data_dir))


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_demand(sales(spark, data_dir))


def hour_size_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hour_dimension_demand(sales(spark, data_dir), "size")


def hour_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hour_dimension_demand(sales(spark, data_dir), "category")


def month_size_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.month_size_demand(sales(spark, data_dir, parse_once=True))


def size_mix_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.size_mix_share(sales(spark, data_dir))


def size_demand_with_subtotal(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.size_demand_with_subtotal(sales(spark, data_dir))


def category_line_share_for_size(spark: SparkSession, data_dir: str, size: str = "S") -> DataFrame:
    return reports.category_line_share_for_size(sales(spark, data_dir), size)


def category_line_share_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_line_share_by_size(sales(spark, data_dir))


def ingredient_demand(spark: SparkSession, data_dir: str, threshold: float = 0) -> DataFrame:
    return reports.token_demand(sales(spark, data_dir), "ingredients", ", ", threshold, "ingredient")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile(read_order_lines(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile(read_order_lines(spark, data_dir), approximate=True)


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_value_counts(read_order_lines(spark, data_dir))
