"""Prepare demand and forecast series as inputs to the provisioning policies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    explode,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from meterflow.functions.clock import HALF_HOUR, tick_to_timestamp, to_tick
from meterflow.functions.numeric import mark_non_nullable, zero_if_null
from meterflow.operators.cleaning import drop_incomplete, deduplicate_by_arrival
from meterflow.operators.joins import join_dimension
from meterflow.operators.resample import resample
from meterflow.operators.series import SeriesSpec, add_row_numbers
from meterflow.runtime import repartition_for_compute

DEMAND_SERIES = SeriesSpec(("home_id",), "ts", HALF_HOUR)
PLAN_SERIES = SeriesSpec(("home_id",), "step_no")
FORECAST_SERIES = SeriesSpec(("home_id", "model_name"), "step_no")

# A planning period is 14 days of half-hour steps.
PLAN_STEPS = 672


def half_hour_demand(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by first arrival and average them into ``demand_kw`` per home and non-empty clock half hour."""
    deduplicated = deduplicate_by_arrival(readings, ["home_id", "ts"], ["reading_id"])
    return drop_incomplete(
        resample(deduplicated, DEMAND_SERIES, [avg("use_kw").alias("demand_kw")])
    )


def slice_steps(
    df: DataFrame, series: SeriesSpec, offset: int, length: int
) -> DataFrame:
    """Take ``length`` rows from each series after skipping ``offset``, and renumber them from 1."""
    return (
        add_row_numbers(df, series)
        .withColumns(
            {
                "row_no": col("row_no") - offset,
                "n_rows": least(col("n_rows") - offset, lit(length)),
            }
        )
        .filter(col("row_no").between(1, length))
    )


def filter_planned_homes(homes: DataFrame) -> DataFrame:
    """Return ``home_id`` and ``plan_start`` for the homes that have a planning period."""
    return drop_incomplete(homes.select("home_id", "plan_start"))


def step_start() -> Column:
    """Return the start timestamp of ``step_no``. Step 1 starts at ``plan_start`` and steps are half an hour apart."""
    return tick_to_timestamp(col("step_no") - 1, HALF_HOUR, col("plan_start"))


def step_loads(readings: DataFrame, homes: DataFrame) -> DataFrame:
    """Compute the measured ``actual_kw`` per planned home and ``step_no``; steps before the plan are numbered 0 and below.

    Filters on ``step_no`` are pushed down, so they apply before the readings are shuffled.
    """
    step_no = mark_non_nullable(to_tick("ts", HALF_HOUR, col("plan_start")) + 1)
    readings_with_step = join_dimension(
        readings, filter_planned_homes(homes), ["home_id"], "reading_id"
    ).withColumn("step_no", step_no)
    deduplicated = deduplicate_by_arrival(
        readings_with_step, ["home_id", "step_no", "ts"], ["reading_id"]
    )
    return drop_incomplete(
        deduplicated.groupBy("home_id", "step_no").agg(avg("use_kw").alias("actual_kw"))
    )


def explode_steps(df: DataFrame, last_step: int, first_step: int = 1) -> DataFrame:
    """Explode each row into one row per ``step_no`` from ``first_step`` to ``last_step``, inclusive."""
    steps = sequence(lit(first_step).cast("bigint"), lit(last_step))
    return repartition_for_compute(df, *df.columns).withColumn(
        "step_no", explode(steps)
    )


def number_dense_steps(df: DataFrame, n_steps: int) -> DataFrame:
    """Add ``row_no`` and ``n_rows`` without a shuffle. Each series must contain every step from 1 to ``n_steps``."""
    return df.withColumns(
        {"row_no": col("step_no"), "n_rows": lit(n_steps).cast("bigint")}
    )


def planning_period(
    readings: DataFrame, homes: DataFrame, n_steps: int = PLAN_STEPS
) -> DataFrame:
    """Return ``demand_kw`` for every step of each planning period, zero-filled where ``measured`` is false."""
    loads = step_loads(readings, homes).filter(col("step_no").between(1, n_steps))
    return (
        explode_steps(filter_planned_homes(homes), n_steps)
        .join(loads, ["home_id", "step_no"], "left")
        .select(
            "home_id",
            "step_no",
            step_start().alias("ts"),
            zero_if_null("actual_kw").alias("demand_kw"),
            col("actual_kw").isNotNull().alias("measured"),
        )
    )


def deduplicate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row per home, model and step. Assumes that duplicates are exact copies."""
    return forecasts.select(
        *FORECAST_SERIES.keys, "step_no", "prediction_kw"
    ).distinct()


def forecast_series(forecasts: DataFrame) -> DataFrame:
    """Return row-numbered ``forecast_kw`` per home and model, skipping missing steps and filling nulls with zero."""
    predictions = deduplicate_forecasts(forecasts).withColumn(
        "forecast_kw", zero_if_null("prediction_kw")
    )
    return add_row_numbers(predictions.drop("prediction_kw"), FORECAST_SERIES)


def forecast_period(forecasts: DataFrame, homes: DataFrame, n_steps: int) -> DataFrame:
    """Return steps 1 to ``n_steps`` of each planned home's forecasts, filling missing ``forecast_kw`` with zero.

    Out-of-range steps collapse into one placeholder row, so a model with no in-range steps is still included. Each
    series thus has at most ``n_steps + 1`` rows to sort, and each row is then exploded to fill the gap after it.
    """
    in_range = col("step_no").between(1, n_steps)
    known_step = col("known_step")
    predictions = (
        join_dimension(
            forecasts,
            filter_planned_homes(homes).select("home_id"),
            ["home_id"],
            "step_no",
        )
        .groupBy(
            *FORECAST_SERIES.keys,
            when(in_range, col("step_no")).otherwise(0).alias("known_step"),
        )
        .agg(F.max("prediction_kw").alias("prediction_kw"))
    )
    window = Window.partitionBy(*FORECAST_SERIES.keys).orderBy(known_step)
    first_step = when(row_number().over(window) == 1, 1).otherwise(known_step)
    last_step = lead(known_step, 1, n_steps + 1).over(window) - 1
    prediction = when(col("step_no") == known_step, col("prediction_kw"))
    filled = (
        repartition_for_compute(predictions, *FORECAST_SERIES.keys)
        .withColumns({"first": first_step, "last": last_step})
        .filter(col("first") <= col("last"))
        .withColumn("step_no", explode(sequence("first", "last")))
        .select(
            *FORECAST_SERIES.keys,
            "step_no",
            zero_if_null(prediction).alias("forecast_kw"),
        )
    )
    return number_dense_steps(filled, n_steps)


def find_incomplete_forecasts(
    forecasts: DataFrame, homes: DataFrame, n_steps: int
) -> DataFrame:
    """Return the forecasts of planned homes that lack a value for at least one step from 1 to ``n_steps``."""
    valid_step = when(
        col("step_no").between(1, n_steps) & col("prediction_kw").isNotNull(),
        col("step_no"),
    )
    return (
        forecasts.groupBy(*FORECAST_SERIES.keys)
        .agg(
            count_distinct(valid_step).alias("steps_delivered"),
            lit(n_steps).alias("steps_needed"),
        )
        .filter(col("steps_delivered") < n_steps)
        .join(filter_planned_homes(homes), "home_id", "left_semi")
    )
