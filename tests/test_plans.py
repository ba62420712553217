"""Physical plans: one window for all lags, no Python in reports, pruned scans."""

from __future__ import annotations

import pytest

from ovenflow.operators import features
from ovenflow.plans import sales
from ovenflow.sources.tables import ORDER_LINES, read_order_lines_csv


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lags_plan_as_one_window(spark, sf001):
    table = features.hourly_features(sales.sales(spark, sf001))
    plan = plan_text(table)
    assert plan.count("Window [") == 1, plan


REPORTS = [
    sales.sales_totals,
    sales.category_size_revenue_share,
    sales.weekday_hour_demand,
    sales.daily_demand,
    sales.monthly_demand,
    sales.hour_size_demand,
    sales.month_size_demand,
    sales.size_mix_share,
    sales.size_demand_with_subtotal,
    sales.category_line_share_for_size,
    sales.category_line_share_by_size,
    sales.ingredient_demand,
    sales.column_profile,
    sales.missing_value_counts,
]


@pytest.mark.parametrize("job", REPORTS, ids=lambda j: j.__name__)
def test_reports_run_in_the_jvm(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(sales.sales_totals(spark, sf001))
    schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "quantity" in schema and "total_price" in schema
    assert "pizza_name" not in schema and "order_date" not in schema


def test_csv_reader_binds_columns_by_header(spark, tmp_path):
    # A small export made up for the test, with its columns in another order.
    names = [f.name for f in ORDER_LINES.fields]
    shuffled = list(reversed(names))
    row = {
        "pizza_id": "7",
        "order_id": "8",
        "pizza_name_id": "x_m",
        "quantity": "2",
        "order_date": "1/2/2015",
        "order_time": "11:05:00",
        "unit_price": "5.5",
        "total_price": "11.0",
        "pizza_size": "M",
        "pizza_category": "Classic",
        "pizza_ingredients": '"Tomato, Basil"',
        "pizza_name": "The X",
    }
    path = tmp_path / "export.csv"
    path.write_text(",".join(shuffled) + "\n" + ",".join(row[c] for c in shuffled) + "\n")
    got = read_order_lines_csv(spark, str(path)).first()
    assert got.pizza_id == 7 and got.quantity == 2.0 and got.pizza_ingredients == "Tomato, Basil"
    assert got.order_date == "1/2/2015"
