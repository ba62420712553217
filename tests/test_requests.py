"""Prediction-request validation and scoring."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ovenflow.operators.scoring import validate_requests
from ovenflow.plans import duckdb_sql as sql
from ovenflow.plans import serving
from ovenflow.sources.tables import read_predict_requests
from tests.conftest import assert_same_rows, rows_of, run_duckdb, spark_rows


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_validation_matches_sql(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    checked = validate_requests(read_predict_requests(spark, data_dir))
    assert checked.where(F.col("is_valid") == F.col("error").isNull()).count() == checked.count()
    actual = checked.drop("error")
    expected = run_duckdb(sql.REQUEST_FEATURES_CHECK, data_dir)
    assert_same_rows(spark_rows(actual), rows_of(expected))


def test_validation_cases(spark):
    # Bodies made up for the test: the layouts a client may send.
    bodies = [
        (1, '{"hour": 14, "day_of_week": 6, "month": 12}', True),
        (2, '{"month": 1, "hour": " 9.5 ", "day_of_week": "2", "store": "north"}', True),
        (3, '{\n  "hour": 30,\n  "day_of_week": 3,\n  "month": 12\n}', True),
        (4, '{"hour": 16, "day_of_week": null, "month": 2}', False),
        (5, '{"hour": 16, "day_of_week": 7, "mon', False),
        (6, "", False),
        (7, None, False),
        (8, '{"hour": "two pm", "day_of_week": 6, "month": 1}', False),
        (9, '{"day_of_week": 5, "month": 6}', False),
        (10, "[14, 6, 12]", False),
        (11, '{"hour": true, "day_of_week": 6, "month": 1}', False),
    ]
    df = spark.createDataFrame([(i, b) for i, b, _ in bodies], "request_id bigint, body string")
    got = {r.request_id: r for r in validate_requests(df).collect()}
    for i, _, ok in bodies:
        assert got[i].is_valid is ok, (i, got[i])
        assert (got[i].error is None) is ok
    assert got[2].hour == 9.5 and got[2].day_of_week == 2.0 and got[2].month == 1.0
    assert got[3].hour == 30.0


def test_score_with_saved_model_binds_by_name(spark, sf0001, tmp_path):
    out = str(tmp_path)
    scored = serving.predict_demand_requests(spark, sf0001, out_dir=out)
    rows = scored.orderBy("request_id").toPandas()
    valid = validate_requests(read_predict_requests(spark, sf0001)).where("is_valid").count()
    assert len(rows) == valid
    assert list(scored.columns) == ["request_id", "hour", "day_of_week", "month", "predicted_quantity"]
    model, names = serving.forecast.load_model(spark, f"{out}/final_model")
    assert names == ["hour", "month", "day_of_week"]
    shuffled = (
        validate_requests(read_predict_requests(spark, sf0001))
        .where("is_valid")
        .select("month", "request_id", "day_of_week", "hour")
    )
    again = model.transform(shuffled).select("request_id", "prediction").orderBy("request_id").toPandas()
    assert (again["prediction"].to_numpy() == rows["predicted_quantity"].to_numpy()).all()
    same_input = rows.groupby(["hour", "day_of_week", "month"])["predicted_quantity"].nunique()
    assert (same_input == 1).all()


def test_text_after_the_object_is_invalid(spark):
    body = '{"hour": 1, "day_of_week": 2, "month": 3}'
    bodies = [body, f" {body}\n", f"{body} junk", f"{body}}}", f"{body} {body}", f"{body}, {body}", f"{body}]", f"{body}] junk", f"{body}]}}", f"{body}}}]"]
    df = spark.createDataFrame(list(enumerate(bodies)), "request_id int, body string")
    valid = {r["request_id"]: r["is_valid"] for r in validate_requests(df).collect()}
    assert valid == {0: True, 1: True, 2: False, 3: False, 4: False, 5: False, 6: False, 7: False, 8: False, 9: False}
