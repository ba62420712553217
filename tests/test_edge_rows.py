"""Small hand-built order lines with odd values and the results they must give."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ovenflow.modeling.folds import FoldPlan, fold_roles, time_index
from ovenflow.modeling.outliers import iqr_fences, outside
from ovenflow.operators import cleaning, features, profile, reports
from ovenflow.sources.tables import ORDER_LINES

# Order lines made up for the test: both date separators, an hour boundary, gaps, a month
# boundary, an impossible date, a missing ingredient list, a repeated token and a bare comma.
EDGE_ROWS = [
    ("1/2/2015", "11:05:00", "S", "Classic", "Tomato, Basil", 1.0, 10.25),
    ("1/2/2015", "11:59:59", "M", "Veggie", "Tomato, Olive", 2.0, 31.50),
    ("1/2/2015", "14:00:00", "L", "Chicken", "Chicken, Tomato", 1.0, 20.75),
    ("13-02-2015", "12:30:00", "XL", "Classic", "Feta, Olive", 1.0, 25.50),
    ("28-02-2015", "23:10:00", "XXL", "Classic", "Feta,Olive", 3.0, 107.85),
    ("1/3/2015", "9:15:00", "S", "Supreme", "Ham, Ham", 2.0, 24.00),
    ("31-02-2015", "10:00:00", "M", "Veggie", None, 1.0, 16.00),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        (i + 1, 100 + i, "p", q, d, t, p / q, p, s, c, ing, "name")
        for i, (d, t, s, c, ing, q, p) in enumerate(EDGE_ROWS)
    ]
    return spark.createDataFrame(rows, ORDER_LINES)


@pytest.fixture(scope="module")
def sales(raw):
    return cleaning.parse_order_lines(raw)


def test_hourly_rows_and_lags(sales):
    table = features.hourly_features(sales).orderBy(features.HOUR_KEY).collect()
    got = [
        (r.order_timestamp_hour, r.day_of_week, r.total_quantity, float(r.total_sales),
         r.lag_total_quantity_1, r.lag_total_quantity_3)
        for r in table
    ]
    assert got == [
        (dt.datetime(2015, 2, 1, 11), 1, 3, 41.75, 0, 0),
        (dt.datetime(2015, 2, 1, 14), 1, 1, 20.75, 3, 0),
        (dt.datetime(2015, 2, 13, 12), 6, 1, 25.50, 1, 0),
        (dt.datetime(2015, 2, 28, 23), 7, 3, 107.85, 1, 3),
        (dt.datetime(2015, 3, 1, 9), 1, 2, 24.00, 0, 0),
    ]


def test_impossible_date_keeps_its_hour(sales):
    row = sales.where(F.col("pizza_id") == 7).first()
    assert row.order_day is None and row.order_ts is None and row.hour == 10
    assert row.day_of_week is None and row.month is None


def test_totals_and_share(sales):
    totals = reports.sales_totals(sales).first()
    assert totals.quantity == 11 and float(totals.revenue) == pytest.approx(235.85)
    first = reports.revenue_share(sales).first()
    assert (first.category, first.size, first.revenue, first.revenue_pct, first.quantity, first.quantity_pct) == (
        "Classic", "XXL", 107.85, 45.73, 3, 27.27
    )


def test_size_mix(sales):
    got = {r.size: (r.quantity, r.share_pct) for r in reports.size_mix_share(sales).collect()}
    assert got == {"S": (3, 27.3), "M": (3, 27.3), "L": (1, 9.1), "XL + XXL": (4, 36.4)}


def test_ingredient_tokens(sales):
    got = [(r.ingredient, r.quantity) for r in reports.token_demand(sales).collect()]
    assert got == [("Ham", 4), ("Tomato", 4), ("Feta,Olive", 3), ("Olive", 3), ("Basil", 1), ("Chicken", 1), ("Feta", 1)]
    above = [(r.ingredient, r.quantity) for r in reports.token_demand(sales, threshold=3).collect()]
    assert above == [("Ham", 4), ("Tomato", 4)]


def test_missing_counts(raw):
    got = {r.column_name: r.missing for r in profile.missing_value_counts(raw).collect()}
    assert got["pizza_ingredients"] == 1
    assert all(v == 0 for k, v in got.items() if k != "pizza_ingredients")


def test_quarantine_reason(raw):
    got = [(r.pizza_id, r.reason) for r in cleaning.quarantine_order_lines(raw).collect()]
    assert got == [(7, "date")]


def test_subtotal_row(sales):
    rows = {(r.size, r.is_subtotal): r.quantity for r in reports.size_demand_with_subtotal(sales).collect()}
    assert rows[("XL + XXL", True)] == 4
    empty = reports.size_demand_with_subtotal(sales.where(F.col("size").isin("S", "M"))).collect()
    assert [r.quantity for r in empty if r.is_subtotal] == [None]


def test_twenty_rows_in_five_folds(spark):
    base = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(base + dt.timedelta(hours=7 * i), i) for i in range(20)], "ts timestamp_ntz, v int")
    indexed = time_index(df, "ts")
    assert [r.row_index for r in indexed.orderBy("ts").collect()] == list(range(20))
    roles = fold_roles(indexed, FoldPlan(20)).groupBy("fold", "role").count().collect()
    sizes = {(r.fold, r.role): r["count"] for r in roles}
    assert [sizes[(f, "train")] for f in range(1, 6)] == [5, 8, 11, 14, 17]
    assert all(sizes[(f, "test")] == 3 for f in range(1, 6))


@pytest.mark.parametrize("values,removed", [([1, 2, 3, 4, 7], 0), ([1, 2, 3, 4, 8], 1)])
def test_fences(spark, values, removed):
    df = spark.createDataFrame([(v,) for v in values], "y int")
    fences = iqr_fences(df, "y").first()
    assert (fences.lower_fence, fences.upper_fence) == (-1.0, 7.0)
    bounds = F.lit(fences.lower_fence).alias("lower_fence"), F.lit(fences.upper_fence).alias("upper_fence")
    out = df.select("y", *bounds).where(outside("y")).count()
    assert out == removed


def test_interpolated_quartiles(spark):
    df = spark.createDataFrame([(v,) for v in (1, 2, 4, 8)], "y int")
    f = iqr_fences(df, "y").first()
    assert (f.q1, f.q3) == (1.75, 5.0)


def test_error_metrics(spark):
    from ovenflow.modeling.backtest import fold_errors

    preds = spark.createDataFrame(
        [("m", "s", 1, float(a - p)) for a, p in [(3, 2), (1, 1), (4, 6)]], "model string, feature_set string, fold int, residual double"
    )
    row = fold_errors(preds, FoldPlan(12)).first()
    assert row.mse == pytest.approx(5 / 3) and row.mae == pytest.approx(1.0)
    assert row.rmse == pytest.approx(math.sqrt(5 / 3))


def test_parse_once_gives_the_same_rows(spark, odd):
    from ovenflow.sources.tables import read_order_lines
    from tests.conftest import assert_same_rows, spark_rows

    raw_lines = read_order_lines(spark, odd)
    plain = cleaning.parse_order_lines(raw_lines)
    once = cleaning.parse_order_lines(raw_lines, parse_once=True)
    assert plain.schema == once.schema
    assert_same_rows(spark_rows(once), spark_rows(plain))
    kept = once.where(F.col("order_ts").isNotNull()).count()
    assert kept == plain.where(F.col("order_ts").isNotNull()).count()
