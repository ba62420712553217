"""Each deterministic job against the same result written in DuckDB SQL.

Runs over the sf0.01 tables and over the ``odd`` tables, which hold nulls,
repeated rows, repeated keys and malformed values.
"""

from __future__ import annotations

import pytest

from ovenflow.plans import duckdb_sql as sql
from ovenflow.plans import features, forecast, sales
from tests.conftest import assert_same_rows, rows_of, run_duckdb, spark_rows

CASES = {
    "parse_order_lines": (sales.parse_order_lines, sql.PARSE_ORDER_LINES, False),
    "quarantine_order_lines": (sales.quarantine_order_lines, sql.QUARANTINE_ORDER_LINES, False),
    "sales_totals": (sales.sales_totals, sql.SALES_TOTALS, False),
    "category_size_revenue_share": (sales.category_size_revenue_share, sql.CATEGORY_SIZE_REVENUE_SHARE, True),
    "weekday_hour_demand": (sales.weekday_hour_demand, sql.WEEKDAY_HOUR_DEMAND, True),
    "product_revenue_share": (sales.product_revenue_share, sql.PRODUCT_REVENUE_SHARE, True),
    "order_basket_sizes": (sales.order_basket_sizes, sql.ORDER_BASKET_SIZES, True),
    "monthly_revenue_by_year": (sales.monthly_revenue_by_year, sql.MONTHLY_REVENUE_BY_YEAR, True),
    "price_consistency_check": (sales.price_consistency_check, sql.PRICE_CONSISTENCY_CHECK, False),
    "product_pair_affinity": (sales.product_pair_affinity, sql.PRODUCT_PAIR_AFFINITY, False),
    "product_demand_trends": (sales.product_demand_trends, sql.PRODUCT_DEMAND_TRENDS, False),
    "daily_demand": (sales.daily_demand, sql.DAILY_DEMAND, True),
    "monthly_demand": (sales.monthly_demand, sql.MONTHLY_DEMAND, True),
    "hour_size_demand": (sales.hour_size_demand, sql.HOUR_SIZE_DEMAND, True),
    "hour_category_demand": (sales.hour_category_demand, sql.HOUR_CATEGORY_DEMAND, True),
    "month_size_demand": (sales.month_size_demand, sql.MONTH_SIZE_DEMAND, True),
    "size_mix_share": (sales.size_mix_share, sql.SIZE_MIX_SHARE, True),
    "size_demand_with_subtotal": (sales.size_demand_with_subtotal, sql.SIZE_DEMAND_WITH_SUBTOTAL, False),
    "category_line_share_for_size": (sales.category_line_share_for_size, sql.CATEGORY_LINE_SHARE_FOR_SIZE, True),
    "category_line_share_by_size": (sales.category_line_share_by_size, sql.CATEGORY_LINE_SHARE_BY_SIZE, True),
    "ingredient_demand": (sales.ingredient_demand, sql.INGREDIENT_DEMAND, False),
    "missing_value_counts": (sales.missing_value_counts, sql.MISSING_VALUE_COUNTS, False),
    "column_profile": (sales.column_profile, sql.COLUMN_PROFILE, False),
    "hourly_rollup": (features.hourly_rollup, sql.HOURLY_ROLLUP, False),
    "build_hourly_features": (
        lambda s, d: features.build_hourly_features(s, d, preview=False),
        sql.HOURLY_FEATURES,
        False,
    ),
}


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, dataset, name):
    data_dir = request.getfixturevalue(dataset)
    job, query, ordered = CASES[name]
    actual = job(spark, data_dir)
    expected = run_duckdb(query, data_dir)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(spark_rows(actual), rows_of(expected), ordered=ordered, tol=1e-9)


FORECAST_CASES = {
    "expanding_folds": (forecast.expanding_folds, sql.EXPANDING_FOLDS),
    "leading_fraction_split": (forecast.leading_fraction_split, sql.LEADING_FRACTION_SPLIT),
    "fold_iqr_outlier_filter": (forecast.fold_iqr_outlier_filter, sql.FOLD_IQR_OUTLIER_FILTER),
    "target_outlier_flags": (forecast.target_outlier_flags, sql.TARGET_OUTLIER_FLAGS),
    "standardize_features": (forecast.standardize_features, sql.STANDARDIZE_FEATURES),
    "hour_mean_baseline_backtest": (forecast.hour_mean_baseline_backtest, sql.HOUR_MEAN_BASELINE_BACKTEST),
}


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(FORECAST_CASES))
def test_forecast_matches_sql(spark, request, dataset, name):
    data_dir = request.getfixturevalue(dataset)
    job, query = FORECAST_CASES[name]
    actual = job(spark, data_dir)
    expected = run_duckdb(query, data_dir)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(spark_rows(actual), rows_of(expected), tol=1e-7)
