"""Blending and scoring of load forecasts produced by external tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_distinct

from meterflow.forecasting import blending
from meterflow.forecasting.scoring import with_place
from meterflow.functions.metrics import mean_absolute_error
from meterflow.operators.cleaning import drop_incomplete
from meterflow.operators.joins import join_dimension
from meterflow.provisioning.demand import (
    FORECAST_SERIES,
    deduplicate_forecasts,
    filter_planned_homes,
    step_loads,
    step_start,
)
from meterflow.sources.tables import read_table

DELIVERY_PRESETS = ("hourly_1", "hourly_2", "hourly_3", "daily_1", "daily_2", "daily_3")

_STEP_KEYS = ["home_id", "step_no"]


def blend_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the external model forecasts using each fixed weight preset."""
    return blending.blend_forecasts(
        read_table(spark, data_dir, "load_forecasts"), _STEP_KEYS, DELIVERY_PRESETS
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each external forecast value to the actual measured load."""
    homes = read_table(spark, data_dir, "homes")
    forecasts = deduplicate_forecasts(read_table(spark, data_dir, "load_forecasts"))
    return (
        join_dimension(forecasts, filter_planned_homes(homes), ["home_id"], "step_no")
        .join(
            step_loads(read_table(spark, data_dir, "meter_readings"), homes),
            _STEP_KEYS,
            "left",
        )
        .select(
            *FORECAST_SERIES.keys,
            "step_no",
            step_start().alias("ts"),
            "prediction_kw",
            "actual_kw",
        )
    )


def forecast_leaderboard(
    spark: SparkSession, data_dir: str, *, baseline_lag: int = 2
) -> DataFrame:
    """Rank each home's external forecasts by MAE on the steps they all cover, and report the naive baseline's MAE."""
    forecasts = read_table(spark, data_dir, "load_forecasts")
    actuals = step_loads(
        read_table(spark, data_dir, "meter_readings"),
        read_table(spark, data_dir, "homes"),
    )
    baseline = actuals.select(
        "home_id",
        (col("step_no") + baseline_lag).alias("step_no"),
        col("actual_kw").alias("baseline_kw"),
    )
    model_counts = forecasts.groupBy("home_id").agg(
        count_distinct("model_name").alias("models")
    )
    common_step_forecasts = (
        join_dimension(
            drop_incomplete(deduplicate_forecasts(forecasts)),
            model_counts,
            ["home_id"],
            "step_no",
        )
        .withColumn("present", count("*").over(Window.partitionBy(*_STEP_KEYS)))
        .filter(col("present") == col("models"))
    )
    scores = (
        common_step_forecasts.join(actuals, _STEP_KEYS)
        .join(baseline, _STEP_KEYS)
        .groupBy(*FORECAST_SERIES.keys)
        .agg(
            count("*").alias("n_steps"),
            mean_absolute_error("prediction_kw", "actual_kw").alias("mae"),
            mean_absolute_error("baseline_kw", "actual_kw").alias("baseline_mae"),
        )
    )
    return with_place(scores, ["home_id"])
