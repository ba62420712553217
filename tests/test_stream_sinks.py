"""Micro-batch sinks give the same table when a batch is replayed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ovenflow.streaming import sinks
from ovenflow.streaming.sinks import read_batches, read_latest, write_batch, write_latest
from tests.conftest import assert_same_rows, spark_rows


def hourly(spark, rows):
    return spark.createDataFrame(rows, "order_timestamp_hour timestamp_ntz, total_quantity bigint")


def test_latest_rows_survive_stops_and_replays(spark, tmp_path):
    table = tmp_path / "t"
    jan, feb, late = dt.datetime(2024, 1, 5, 10), dt.datetime(2024, 2, 7, 12), dt.datetime(2024, 1, 5, 11)
    first, update = hourly(spark, [(jan, 3), (feb, 1)]), hourly(spark, [(jan, 5), (late, 2)])
    read = lambda: spark_rows(read_latest(spark, str(table), "order_timestamp_hour", first.schema))
    (table / "batch_id=0" / "_temporary").mkdir(parents=True)  # the first batch died before its commit
    assert read() == []
    write_latest(first, 0, str(table), "order_timestamp_hour")
    assert_same_rows(read(), [(jan, 3), (feb, 1)])
    (table / "batch_id=1" / "_temporary").mkdir(parents=True)  # so did the second
    assert_same_rows(read(), [(jan, 3), (feb, 1)])
    for _ in range(2):  # and was replayed twice
        write_latest(update, 1, str(table), "order_timestamp_hour")
        assert_same_rows(read(), [(jan, 5), (late, 2), (feb, 1)])


def test_batch_folders_replace_a_replayed_batch(spark, tmp_path):
    out = str(tmp_path / "out")
    batch = spark.range(5).withColumn("v", F.col("id") * 2)
    write_batch(batch, 0, out)
    write_batch(batch.where("id < 3"), 1, out)
    write_batch(batch.where("id < 3"), 1, out)
    assert read_batches(spark, out).count() == 8


def test_merged_batches_equal_all_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_EVERY", 2)
    table, expected = tmp_path / "t", {}
    for batch in range(9):
        rows = [(k, batch * 10 + k) for k in range(batch % 3, 12, batch % 4 + 1)]
        expected |= dict(rows)
        write_latest(spark.createDataFrame(rows, "k int, v int"), batch, str(table), "k")
        got = read_latest(spark, str(table), "k", spark.createDataFrame([], "k int, v int").schema)
        assert dict(spark_rows(got)) == expected
    assert (table / "_merged" / "0-7" / "_SUCCESS").exists()
    assert {f.split("/")[-2] for f in got.inputFiles()} == {"0-7", "batch_id=8"}
    (table / "_merged" / "0-7" / "_SUCCESS").unlink()  # as if the merge had been stopped
    got = read_latest(spark, str(table), "k", got.schema)
    assert dict(spark_rows(got)) == expected
    assert {f.split("/")[-2] for f in got.inputFiles()} == {"0-3", "4-7", "batch_id=8"}


def test_stop_during_a_merge_loses_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_EVERY", 2)
    table = str(tmp_path / "t")
    first, second = (spark.createDataFrame(rows, "k int, v int") for rows in ([(1, 1), (2, 2)], [(2, 3)]))
    write_latest(first, 0, table, "k")
    with monkeypatch.context() as stopped, pytest.raises(RuntimeError):
        stopped.setattr(sinks, "_merged_path", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        write_latest(second, 1, table, "k")
    assert dict(spark_rows(read_latest(spark, table, "k", first.schema))) == {1: 1, 2: 3}
    write_latest(second, 1, table, "k")
    assert dict(spark_rows(read_latest(spark, table, "k", first.schema))) == {1: 1, 2: 3}
