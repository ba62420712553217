"""The hourly demand table and its lag features.

``hourly_rollup`` turns sales lines into one row per hour that had a sale:
units per size and per category (conditional sums, so a level with no
sales in an hour is 0), total units and revenue.  Grouping is on the hour
bucket alone, a single key that Spark aggregates partially on the map side;
weekday, month and hour are derived from the bucket afterwards.

``add_lags`` adds lagged copies of the measures in one projection over one
window specification, which plans as a single ``Window`` node.  Lags count
rows, not hours: within a partition (by default the month number, so years
are pooled) the row ``k`` places earlier is used, and 0 when there is none.

The hourly table has one row per distinct hour, so its size follows the time
span covered, not the number of lines: three years are about 26,000 rows
whatever the line volume.  The lag window therefore sorts a small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenflow.functions.parsing import hour_bucket

# Size and category levels that get their own unit column, in output order.
SIZE_LEVELS = ["S", "M", "L", "XL", "XXL"]
CATEGORY_LEVELS = ["Classic", "Chicken", "Supreme", "Veggie"]
# Measures that get lags, in output order, and the default lag offsets.
LAGGED_MEASURES = ["total_quantity", "total_sales"] + [f"{s}_count" for s in SIZE_LEVELS] + CATEGORY_LEVELS
LAG_OFFSETS = [1, 3, 5]

HOUR_KEY = "order_timestamp_hour"
CALENDAR_COLUMNS = ["day_of_week", "month", "hour"]


def measure_columns(sizes: Sequence[str] = SIZE_LEVELS, categories: Sequence[str] = CATEGORY_LEVELS) -> list[str]:
    return [f"{s}_count" for s in sizes] + list(categories) + ["total_quantity", "total_sales"]


def hourly_rollup(
    sales: DataFrame,
    sizes: Sequence[str] = SIZE_LEVELS,
    categories: Sequence[str] = CATEGORY_LEVELS,
) -> DataFrame:
    """One row per hour with at least one line that has an order timestamp.

    Sizes and categories match by exact text; other or null values count only
    in the totals.  Null quantities or prices add nothing.
    """
    q = F.col("quantity")

    def units_where(col: str, level: str):
        return F.coalesce(F.sum(F.when(F.col(col) == F.lit(level), q)), F.lit(0)).cast("bigint")

    kept = sales.where(F.col("order_ts").isNotNull()).select(
        hour_bucket(F.col("order_day"), F.col("hour")).alias(HOUR_KEY),
        "size",
        "category",
        "quantity",
        "total_price",
    )
    agg = kept.groupBy(HOUR_KEY).agg(
        *[units_where("size", s).alias(f"{s}_count") for s in sizes],
        *[units_where("category", c).alias(c) for c in categories],
        F.coalesce(F.sum(q), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(28,2)").alias("total_sales"),
    )
    ts = F.col(HOUR_KEY)
    return agg.select(
        HOUR_KEY,
        F.dayofweek(ts).alias("day_of_week"),
        F.month(ts).alias("month"),
        F.hour(ts).alias("hour"),
        *measure_columns(sizes, categories),
    )


def lag_column_names(measures: Sequence[str] = LAGGED_MEASURES, offsets: Sequence[int] = LAG_OFFSETS) -> list[str]:
    return [f"lag_{m}_{k}" for m in measures for k in offsets]


def add_lags(
    df: DataFrame,
    measures: Sequence[str] = LAGGED_MEASURES,
    offsets: Sequence[int] = LAG_OFFSETS,
    partition_by: Sequence[str] = ("month",),
    order_by: str = HOUR_KEY,
) -> DataFrame:
    """Append ``lag_{measure}_{k}``: the value ``k`` rows earlier in the partition, else 0."""
    w = Window.partitionBy(*partition_by).orderBy(order_by)
    types = dict(df.dtypes)
    lags = [
        F.coalesce(F.lag(m, k).over(w), F.lit(0)).cast(types[m]).alias(f"lag_{m}_{k}")
        for m in measures
        for k in offsets
    ]
    return df.select("*", *lags)


def hourly_features(sales: DataFrame) -> DataFrame:
    """The 48-column feature table: hourly rollup plus 33 lags within month number."""
    return add_lags(hourly_rollup(sales))


FEATURE_SETS = {
    "no_lag": ["hour", "month", "day_of_week"],
    "quantity_sales_lag": ["hour", "month", "day_of_week"]
    + lag_column_names(["total_quantity", "total_sales"]),
    "all_lag": ["hour", "month", "day_of_week"] + lag_column_names(),
}
TARGET = "total_quantity"
