"""CSV export ingest checked against Python's csv module, line by line."""

from __future__ import annotations

import csv
import re

import pytest
from pyspark.sql import functions as F

from ovenflow.plans import exports
from ovenflow.sources import csv_exports
from ovenflow.sources.tables import ORDER_LINES, read_csv_lines
from tests.conftest import assert_same_rows, spark_rows

WHOLE = re.compile(r"^[+-]?\d+$")
NUMBER = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


def expected_ingest(rows):
    """Parse (line_id, file_name, line_no, line) tuples the slow, obvious way."""
    headers = {}
    for line_id, file_name, line_no, line in rows:
        if line_no == 1:
            text = line[:-1] if line.endswith("\r") else line
            headers[file_name] = next(csv.reader([text.lstrip("\ufeff")]))
    good, bad = [], []
    for line_id, file_name, line_no, line in rows:
        if line_no == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text.strip() == "":
            continue
        fields = next(csv.reader([text]))
        names = headers.get(file_name)
        if names is None or len(fields) != len(names):
            bad.append((line_id, file_name, line_no, line, "field_count"))
            continue
        rec = dict(zip(names, fields))
        ok = all(WHOLE.match(rec[c]) for c in ("pizza_id", "order_id")) and all(
            rec[c] == "" or NUMBER.match(rec[c]) for c in ("quantity", "unit_price", "total_price")
        )
        if not ok:
            bad.append((line_id, file_name, line_no, line, "type"))
            continue
        out = []
        for f in ORDER_LINES.fields:
            v = rec[f.name]
            if f.name in ("pizza_id", "order_id"):
                out.append(int(v))
            elif f.name in ("quantity", "unit_price", "total_price"):
                out.append(float(v) if v != "" else None)
            else:
                out.append(v if v != "" else None)
        good.append(tuple(out) + (file_name, line_no))
    return good, bad


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_ingest_matches_python_csv(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    lines = read_csv_lines(spark, data_dir)
    raw = [tuple(r) for r in lines.collect()]
    good, bad = expected_ingest(raw)
    assert_same_rows(spark_rows(csv_exports.ingest_csv_exports(lines)), good)
    assert_same_rows(spark_rows(csv_exports.quarantine_csv_lines(lines)), bad)
    non_blank_data = sum(1 for r in raw if r[2] > 1 and r[3].rstrip("\r").strip() != "")
    assert len(good) + len(bad) == non_blank_data


def test_ingest_job_writes_both_outputs(spark, sf001, tmp_path):
    parsed = exports.ingest_csv_exports(spark, sf001, out_dir=str(tmp_path))
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    direct = csv_exports.quarantine_csv_lines(read_csv_lines(spark, sf001))
    assert quarantined.count() == direct.count() > 0
    assert parsed.count() == csv_exports.ingest_csv_exports(read_csv_lines(spark, sf001)).count()


def test_quoted_fields_and_odd_lines(spark):
    # Export lines made up for the test.
    header = "pizza_id,order_id,pizza_name_id,quantity,order_date,order_time,unit_price,total_price,pizza_size,pizza_category,pizza_ingredients,pizza_name"
    rows = [
        (1, "f.csv", 1, "\ufeff" + header + "\r"),
        (2, "f.csv", 2, '1,2,a_m,1,1/2/2015,11:05:00,10.5,10.5,M,Classic,"Tomato, ""Basil""",The A\r'),
        (3, "f.csv", 3, "1,2,a_m,1,1/2/2015,11:05:00,10.5,10.5,M,Classic,Tomato, Basil,The A"),
        (4, "f.csv", 4, ""),
        (5, "f.csv", 5, '1,2,a_m,1,1/2/2015,11:05:00,10.5,10.5,M,Classic,"Tomato, Basil'),
        (6, "f.csv", 6, "x,2,a_m,1,1/2/2015,11:05:00,10.5,10.5,M,Classic,Tomato,The A"),
        (7, "f.csv", 7, "3,4,a_m,,1/2/2015,11:05:00,,10.5,M,Classic,Tomato,"),
    ]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")
    good = {r.line_no: r for r in csv_exports.ingest_csv_exports(lines).collect()}
    bad = {r.line_no: r.reason for r in csv_exports.quarantine_csv_lines(lines).collect()}
    assert good[2].pizza_ingredients == 'Tomato, "Basil"'
    assert good[7].quantity is None and good[7].pizza_name is None
    assert bad == {3: "field_count", 5: "field_count", 6: "type"}


def test_fields_of_any_length(spark):
    quoted, unclosed = '"' + 'a,""' * 30_000 + '"', '"' + "b," * 50_000
    df = spark.createDataFrame([(f"1,{quoted},2",), (f"1,{unclosed}",)], "line string")
    got = [r[0] for r in df.select(F.transform(csv_exports.split_csv_line(F.col("line")), csv_exports.unquote)).collect()]
    assert got == [["1", 'a,"' * 30_000, "2"], ["1", "b," * 50_000]]
