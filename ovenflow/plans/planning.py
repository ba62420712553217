"""Plans for the next day: expected units per hour, and the ingredients they take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenflow.functions.parsing import hour_bucket
from ovenflow.operators.features import HOUR_KEY
from ovenflow.plans import forecast
from ovenflow.plans.sales import ingredient_demand, sales
from ovenflow.session import run_path


def next_day(sales_frame: DataFrame) -> DataFrame:
    """One row per hour of the day after the last sale; none without a dated sale."""
    last = sales_frame.agg(F.max("order_ts").alias("last")).where("last is not null")
    day = last.select(F.date_add(F.to_date("last"), 1).alias("order_day"))
    return day.select(
        "order_day",
        F.dayofweek("order_day").alias("day_of_week"),
        F.month("order_day").alias("month"),
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"),
    )


def _forecast(spark: SparkSession, data_dir: str, out_dir: str, model_dir: str | None) -> tuple[DataFrame, DataFrame]:
    """The next day's hours with predictions, and the hours of day that ever had a sale."""
    data = forecast.indexed_features(spark, data_dir, out_dir)
    model, _ = forecast.load_model(spark, model_dir or forecast.fit_final_model(data, out_dir))
    predicted = model.transform(next_day(sales(spark, data_dir, parse_once=True)), "predicted_quantity")
    return predicted, data.table.select("hour").distinct()


def forecast_next_day(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, model_dir: str | None = None
) -> DataFrame:
    """Units expected in each hour of the day after the last sale, by the saved final model.

    Without ``model_dir`` the model is trained on the order lines first and saved in this run.
    """
    predicted, _ = _forecast(spark, data_dir, out_dir or run_path(spark, "forecast_next_day"), model_dir)
    hour = hour_bucket(F.col("order_day"), F.col("hour")).alias(HOUR_KEY)
    return predicted.select(hour, "day_of_week", "month", "hour", "predicted_quantity").orderBy(HOUR_KEY)


def ingredient_purchase_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, model_dir: str | None = None
) -> DataFrame:
    """Portions of each ingredient for the next day.

    The units expected in the hours that ever had a sale, times the portions of the
    ingredient per unit sold so far.
    """
    out_dir = out_dir or run_path(spark, "ingredient_purchase_plan")
    predicted, open_hours = _forecast(spark, data_dir, out_dir, model_dir)
    planned = predicted.join(F.broadcast(open_hours), "hour", "left_semi").groupBy("order_day").agg(F.sum("predicted_quantity").alias("units"))
    days = [tuple(r) for r in planned.collect()]  # one row, or none
    listed = sales(spark, data_dir).where("ingredients is not null")
    sold = listed.agg(F.sum("quantity").alias("sold")).scalar()
    per_unit = ingredient_demand(spark, data_dir).withColumn("sold", sold)
    day, units = days[0] if days else (None, None)
    return (
        per_unit.where(F.lit(bool(days)))
        .select("ingredient", F.lit(day).cast("date").alias("order_day"), F.try_divide(F.col("quantity").cast("double"), "sold").alias("portions_per_unit"))
        .withColumn("portions", F.col("portions_per_unit") * F.lit(units).cast("double"))
        .orderBy(F.desc("portions"), "ingredient")
    )
