"""Streams take all the files that have landed together, and restart where they stopped."""

from __future__ import annotations

import os

import numpy as np

from ovenflow.modeling.boosting import TreesModel
from ovenflow.sources.tables import CSV_LINES, ORDER_LINES, PREDICT_REQUESTS
from ovenflow.streaming import jobs


def batches(out_dir) -> int:
    return len([f for f in os.listdir(out_dir / "checkpoint" / "commits") if f.isdigit()])


def order_line(number: int, hour: int) -> tuple:
    return number, number, "a_m", 1.0, "1/2/2015", f"{hour}:05:00", 10.5, 10.5, "M", "Classic", "Tomato", "The A"


def test_rollup_takes_landed_files_together(spark, tmp_path):
    source = str(tmp_path / "landing")
    for hours in ([11, 12, 13, 11], [11]):
        lines = spark.createDataFrame([order_line(i, h) for i, h in enumerate(hours)], ORDER_LINES)
        lines.repartition(len(hours)).write.mode("append").parquet(source)
        jobs.hourly_rollup_stream(spark, source, str(tmp_path))
    assert batches(tmp_path) == 2
    assert {r["hour"]: r["total_quantity"] for r in jobs.read_hourly_table(spark, str(tmp_path)).collect()} == {11: 3, 12: 1, 13: 1}


def test_scoring_takes_landed_files_together(spark, tmp_path):
    source = str(tmp_path / "landing")
    body = '{"hour": 8, "day_of_week": 2, "month": 9}'  # made up for the test, as is the model
    requests = spark.createDataFrame([(i, None, None, "c", body if i else "") for i in range(3)], PREDICT_REQUESTS)
    requests.repartition(3).write.parquet(source)
    model = TreesModel(["hour", "day_of_week", "month"], 1.5, np.zeros((1, 1), int), np.zeros((1, 1)), np.array([[0.0, 2.0]]))
    jobs.request_scoring_stream(spark, source, model, str(tmp_path))
    assert batches(tmp_path) == 1
    assert sorted(map(tuple, jobs.read_stream_predictions(spark, str(tmp_path)).collect())) == [(i, 8.0, 2.0, 9.0, 3.5) for i in (1, 2)]


def test_ingest_takes_landed_files_together(spark, tmp_path):
    source = str(tmp_path / "landing")
    names = ",".join(f.name for f in ORDER_LINES.fields)
    data = ",".join(map(str, order_line(7, 11)))  # an export made up for the test
    for number, line in enumerate([names, data, data, "broken"], 1):
        spark.createDataFrame([(number, "a.csv", number, line)], CSV_LINES).coalesce(1).write.mode("append").parquet(source)
    jobs.export_ingest_stream(spark, source, str(tmp_path))
    assert batches(tmp_path) == 1
    assert sorted(map(tuple, jobs.read_ingested_lines(spark, str(tmp_path)).collect())) == [(*order_line(7, 11), "a.csv", n) for n in (2, 3)]
    assert [r["line_no"] for r in jobs.read_quarantined_lines(spark, str(tmp_path)).collect()] == [4]
