"""Prediction requests: validation, scoring with a saved model, and ONNX scoring.

Scoring a table of requests replaces a one-request-per-call prediction
service: the saved model binds its features by column name, so the
request columns may come in any order, and every partition is scored in one
vectorised pass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ovenflow.functions.requests import REQUEST_FEATURES, body_error, numeric_field, parse_body
from ovenflow.modeling.boosting import TreesModel

VALIDATED_COLUMNS = ["request_id", *REQUEST_FEATURES, "is_valid", "error"]
SCORED_COLUMNS = ["request_id", *REQUEST_FEATURES, "predicted_quantity"]


def validate_requests(requests: DataFrame, body: str = "body", key: str = "request_id") -> DataFrame:
    """One row per request: the three features as doubles when valid, else an error text.

    The JSON body is parsed inside a generator, so a filter on ``is_valid``
    pushed below the projection reuses that one parse.
    """
    parsed = F.struct(F.col(body).alias("_body"), parse_body(F.col(body)).alias("_p"))
    staged = requests.select(key, F.inline(F.array(parsed)))
    error = body_error(F.col("_body"), F.col("_p"))
    checked = staged.select(key, "_p", error.alias("error"))
    valid = F.col("error").isNull()
    return checked.select(
        key,
        *[F.when(valid, numeric_field(F.col("_p"), f)).alias(f) for f in REQUEST_FEATURES],
        valid.alias("is_valid"),
        "error",
    )


def score_requests(model: TreesModel, valid: DataFrame, key: str = "request_id") -> DataFrame:
    """Append ``predicted_quantity`` to valid request rows; predictions are not clipped."""
    scored = model.transform(valid.select(key, *REQUEST_FEATURES))
    return scored.select(key, *REQUEST_FEATURES, F.col("prediction").alias("predicted_quantity"))


def score_onnx(
    df: DataFrame,
    model_bytes: bytes,
    feature_columns: Sequence[str],
    output: str = "score",
) -> DataFrame:
    """Score rows with an ONNX model: float32 features in the given order, first output back.

    The model bytes are broadcast once and every task opens one inference
    session for all its Arrow batches.  Rows with a null feature get a null
    score instead of failing the batch.
    """
    spark = df.sparkSession
    shipped = spark.sparkContext.broadcast(model_bytes)
    cols = list(feature_columns)

    def run(batches):
        import onnxruntime as ort

        session = ort.InferenceSession(shipped.value, providers=["CPUExecutionProvider"])
        input_name = session.get_inputs()[0].name
        output_name = session.get_outputs()[0].name
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype="float32", na_value=np.nan)
            ok = ~np.isnan(x).any(axis=1)
            out = np.full(len(pdf), np.nan)
            if ok.any():
                y = session.run([output_name], {input_name: x[ok]})[0]
                out[ok] = np.asarray(y, dtype="float64").reshape(int(ok.sum()), -1)[:, 0]
            yield pdf.assign(**{output: np.where(ok, out, None)})

    schema = T.StructType(df.schema.fields + [T.StructField(output, T.DoubleType())])
    return df.mapInPandas(run, schema)
