"""Mended order lines, files in any column order, and the plan for the next day."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ovenflow.modeling.boosting import BoostedTrees
from ovenflow.operators import cleaning, reports
from ovenflow.operators.features import HOUR_KEY
from ovenflow.plans import forecast, planning, sales
from ovenflow.sources.tables import ORDER_LINES, csv_headers, read_order_lines, read_order_lines_csv


def plain_name(text, names):
    bare = "".join(c for c in unicodedata.normalize("NFD", (text or "").strip()) if not unicodedata.combining(c)).lower()
    return next((n for n in names if n.lower() == bare), None)


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_repair_equals_plain_rules(spark, request, dataset):
    lines = read_order_lines(spark, request.getfixturevalue(dataset))
    unique = cleaning.dedupe_order_lines(lines).persist()
    parsed = {r["pizza_id"]: r for r in cleaning.parse_order_lines(unique).collect()}
    raw = {r["pizza_id"]: r for r in unique.collect()}
    mended = {r["pizza_id"]: r for r in cleaning.repair_order_lines(unique.union(unique.limit(50)).repartition(3)).collect()}
    assert mended.keys() == raw.keys()
    usual = {}
    for column, out, names in (("pizza_size", "size", cleaning.SIZES), ("pizza_category", "category", cleaning.CATEGORIES)):
        counts = Counter((r["pizza_name_id"], plain_name(r[column], names)) for r in raw.values())
        for (product, name), n in counts.items():
            if product is not None and name:
                best = usual.get((product, out))
                if best is None or (n, -names.index(name)) > (counts[product, best], -names.index(best)):
                    usual[product, out] = name
        for key, row in mended.items():
            assert row[out] == (plain_name(raw[key][column], names) or usual.get((raw[key]["pizza_name_id"], out)))
    for key, row in mended.items():
        before, given = parsed[key], raw[key]
        if before["order_day"] is not None:
            assert row["order_day"] == before["order_day"]
        elif row["order_day"] is not None:
            assert row["order_day"] == dt.date.fromisoformat(given["order_date"].strip())
        if given["quantity"] is not None:
            assert row["quantity"] == before["quantity"]
        elif given["total_price"] is not None and given["unit_price"]:
            assert abs(row["quantity"] - given["total_price"] / given["unit_price"]) <= 0.5 + 1e-9
        compared = ("order_ts", "size", "category", "quantity", "total_price")
        assert row["repaired"] == any(row[c] != before[c] for c in compared)
    assert any(r["repaired"] for r in mended.values())


def test_lines_are_shuffled_before_they_are_sorted(spark, tmp_path):
    # Made up for the test: one line was exported again and again.
    rows = spark.range(6000).select(F.greatest("id", F.lit(5000)).alias("pizza_id"), F.lit("x").alias("pizza_name"))
    rows.write.parquet(str(tmp_path / "lines"))
    unique = cleaning.dedupe_order_lines(spark.read.parquet(str(tmp_path / "lines")))
    plan = unique._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("Sort")
    assert sorted(map(tuple, unique.collect())) == [(i, "x") for i in range(5000, 6000)]


def test_files_in_two_column_orders(spark, tmp_path):
    # Made up for the test: texts that a careless reader would change.
    texts = ["a,b", 'say "hi"', "two\nlines", "two\r\nlines", " space ", "", None, "back\\slash", "é", "a,b"]
    rows = [(i, i // 2, t, i / 3, t, None, 0.1, None, t, "x", t, "") for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, ORDER_LINES)
    for part in (lines.where("pizza_id < 4"), lines.where("pizza_id >= 4").select("pizza_name", *reversed(lines.columns[:-1]))):
        part.write.mode("append").options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(str(tmp_path))
    (tmp_path / "more.csv").write_bytes(b'\xef\xbb\xbf"order_id",pizza_id,other\r\n7,99,x\r\n')
    found = read_order_lines_csv(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == [*rows, (99, 7, *[None] * 10)]


def test_large_files_are_split(spark, tmp_path):
    # Made up for the test.
    rows = [(i, i, 'a "b", c' if i % 2 else "", 1.0, None, "11:05:00", 0.5, 0.5, "M", " x ", "é", "y") for i in range(3000)]
    lines = spark.createDataFrame(rows, ORDER_LINES).coalesce(1)
    lines.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(str(tmp_path / "a"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = read_order_lines_csv(spark, str(tmp_path / "a"))
        assert found.rdd.getNumPartitions() > 3
        assert sorted(map(tuple, found.collect())) == rows
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_only_files_with_whole_lines_are_split(spark, tmp_path):
    # Made up for the test: files that differ in their line ends and quotes.
    files = {
        "plain": (b"a,b\n1,2\n", True),
        "windows": (b"a,b\r\n1,2\r\n", True),
        "doubled": (b'a,b\n"say ""hi"", you",2\n', True),
        "mixed": (b"a,b\r\n1,2\n", False),
        "broken": (b'a,b\n1,"x\ny"\n', False),
        "blank": (b"a,b\n  \n1,2\n", False),
        "stray": (b'a,b\n5" x,"y\nz"\n', False),
    }
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(content)
    found = {r["file"].rsplit("/", 1)[-1]: (r["columns"], r["by_line"]) for r in csv_headers(spark, str(tmp_path)).collect()}
    assert found == {name: (["a", "b"], by_line) for name, (_, by_line) in files.items()}


def test_pairs_of_products(spark):
    rows = [(1, "x"), (1, "y"), (1, "y"), (2, "x"), (2, "y"), (3, "x"), (4, "z"), (5, None)]
    found = reports.pair_affinity(spark.createDataFrame(rows, "order_id int, pizza_name_id string")).collect()
    assert len(found) == 1 and tuple(found[0])[:3] == ("x", "y", 2)
    assert [round(x, 9) for x in tuple(found[0])[3:]] == [0.5, round(2 / 3, 9), 1.0, round(4 / 3, 9)]


def test_next_day_plan(spark, sf0001, tmp_path):
    data = forecast.indexed_features(spark, sf0001, str(tmp_path))
    saved = forecast.fit_final_model(data, str(tmp_path), BoostedTrees(n_trees=3))
    hours = planning.forecast_next_day(spark, sf0001, model_dir=saved).collect()
    last = sales.sales(spark, sf0001).agg(F.max("order_ts")).first()[0]
    start = dt.datetime.combine(last.date(), dt.time()) + dt.timedelta(days=1)
    assert [r[HOUR_KEY] for r in hours] == [start + dt.timedelta(hours=h) for h in range(24)]
    assert {(r["day_of_week"], r["month"]) for r in hours} == {(start.isoweekday() % 7 + 1, start.month)}
    plan = planning.ingredient_purchase_plan(spark, sf0001, model_dir=saved).collect()
    open_hours = {r["hour"] for r in data.table.select("hour").distinct().collect()}
    units = sum(r["predicted_quantity"] for r in hours if r["hour"] in open_hours)
    assert plan and all(math.isclose(r["portions"] / r["portions_per_unit"], units) and r["order_day"] == start.date() for r in plan)
    assert len(plan) == sales.ingredient_demand(spark, sf0001).count()


def test_price_check_and_profile_details(spark):
    rows = [(1, 1.0, 17.75, 17.76), (2, 1.0, 17.75, 17.7600001), (3, 1.0, 1.0, 2e12), (4, math.nan, 1.0, 2.0), (5, 1.0, None, 2.0), (6, 2.0, 9.75, 19.0)]
    df = spark.createDataFrame(rows, "pizza_id int, quantity double, unit_price double, total_price double").withColumn("order_id", F.lit(1))
    assert {r["pizza_id"]: round(r["difference"], 7) for r in reports.price_mismatches(df).collect()} == {2: 0.0100001, 3: 2e12 - 1, 6: -0.5}
    from ovenflow.operators.profile import column_profile

    counts = {r["column_name"]: r["count"] for r in column_profile(df).collect()}
    assert (counts["quantity"], counts["unit_price"]) == (6, 5)
