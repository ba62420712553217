"""Serving jobs: validate prediction requests and score them with the demand model."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenflow.modeling import backtest as bt
from ovenflow.operators import scoring
from ovenflow.plans import forecast
from ovenflow.plans.features import feature_table
from ovenflow.plans.sales import sales
from ovenflow.session import run_path
from ovenflow.sources.sinks import write_parquet
from ovenflow.sources.tables import read_predict_requests


def split_requests(requests: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate requests, write the rejected ones aside and return (all checked, valid)."""
    checked = write_parquet(scoring.validate_requests(requests), os.path.join(out_dir, "checked"))
    write_parquet(
        checked.where(~F.col("is_valid")).select("request_id", "error"), os.path.join(out_dir, "rejected")
    )
    return checked, checked.where(F.col("is_valid"))


def validate_prediction_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every request with its three features or an error; rejects are also written apart."""
    out_dir = out_dir or run_path(spark, "validate_prediction_requests")
    checked, _ = split_requests(read_predict_requests(spark, data_dir), out_dir)
    return checked


def demand_model(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Fit the final demand model on the order lines and return where it was saved."""
    data = bt.index_features(feature_table(sales(spark, data_dir, parse_once=True), out_dir, preview=False))
    return forecast.fit_final_model(data, out_dir)


def predict_demand_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, model_dir: str | None = None
) -> DataFrame:
    """Score every valid request with the saved demand model.

    ``model_dir`` names a model saved by the final training job; without it
    the model is trained on the order lines first and saved in this run.
    """
    out_dir = out_dir or run_path(spark, "predict_demand_requests")
    model_dir = model_dir or demand_model(spark, data_dir, out_dir)
    model, _ = forecast.load_model(spark, model_dir)
    _, valid = split_requests(read_predict_requests(spark, data_dir), out_dir)
    return scoring.score_requests(model, valid)


def read_model_bytes(spark: SparkSession, path: str) -> bytes:
    """Bytes of a model file on shared storage (the file, not the data, crosses to the driver)."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def score_with_exported_model(
    spark: SparkSession,
    requests: DataFrame,
    model_path: str,
    feature_columns: Sequence[str] = ("hour", "day_of_week", "month"),
) -> DataFrame:
    """Score valid requests with an exported ONNX model, features in the given order."""
    valid = scoring.validate_requests(requests).where(F.col("is_valid"))
    scored = scoring.score_onnx(
        valid.select("request_id", *feature_columns), read_model_bytes(spark, model_path), feature_columns
    )
    return scored
