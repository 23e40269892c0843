"""Evaluation of appliance power estimates against submeter ground truth."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from meterflow.disaggregation.signals import (
    CHANNEL_KEYS,
    resample_channels,
    resample_non_null,
)
from meterflow.functions import metrics
from meterflow.functions.clock import MINUTE, period_start, to_tick
from meterflow.operators.joins import join_dimension
from meterflow.operators.resample import resample_mean
from meterflow.operators.runs import spans_to_runs, overlay_runs
from meterflow.operators.series import SeriesSpec


def _join_ground_truth(
    estimates: DataFrame,
    channels: DataFrame,
    readings: DataFrame,
    meters: DataFrame,
    missing_is_on: bool,
    every: timedelta = MINUTE,
) -> DataFrame:
    means = resample_channels(
        readings,
        channels.select(*CHANNEL_KEYS).distinct(),
        partial(resample_non_null, every=every),
    )
    ground_truth = means.withColumnRenamed("watts", "true_watts")
    aligned = estimates.withColumnRenamed("watts", "estimate_watts").join(
        ground_truth, [*CHANNEL_KEYS, "ts"], "left"
    )
    return _with_on_off_states(aligned, meters, missing_is_on)


def _with_on_off_states(
    aligned: DataFrame, meters: DataFrame, missing_is_on: bool
) -> DataFrame:
    states = {
        "estimate_on": metrics.on_off_state(
            "estimate_watts", "on_threshold", missing_is_on
        ),
        "true_on": metrics.on_off_state("true_watts", "on_threshold", missing_is_on),
    }
    thresholds = meters.select(*CHANNEL_KEYS, "on_threshold")
    return (
        join_dimension(aligned, thresholds, CHANNEL_KEYS, "ts", "left")
        .withColumns(states)
        .drop("on_threshold")
    )


def align_meters(
    estimates: DataFrame,
    readings: DataFrame,
    meters: DataFrame,
    missing_is_on: bool = True,
    every: timedelta = MINUTE,
) -> DataFrame:
    """Align estimated and true watts and on/off states for every period from a meter's first estimate to its last."""
    resampled = resample_mean(
        estimates, SeriesSpec(CHANNEL_KEYS, "ts", every), ["watts"], dense=True
    )
    return _join_ground_truth(
        resampled, estimates, readings, meters, missing_is_on, every
    )


def align_runs(
    estimates: DataFrame,
    ground_truth: DataFrame,
    meters: DataFrame,
    every: timedelta,
    missing_is_on: bool = True,
) -> DataFrame:
    """Like :func:`align_meters`, but both inputs and the result are run-length encoded (``samples`` periods per row)."""
    first_tick = to_tick("ts", every)
    bounds = F.min(first_tick).alias("first"), F.max(
        first_tick + col("samples") - 1
    ).alias("last")
    all_runs = spans_to_runs(
        estimates.groupBy(*CHANNEL_KEYS).agg(*bounds), every
    ).withColumn("is_scored", lit(True))
    runs_by_col = {"estimate_watts": estimates, "true_watts": ground_truth}
    for name, runs in runs_by_col.items():
        all_runs = all_runs.unionByName(
            runs.withColumnRenamed("watts", name), allowMissingColumns=True
        )
    aligned = (
        overlay_runs(all_runs, CHANNEL_KEYS, [*runs_by_col, "is_scored"], every)
        .filter("is_scored")
        .drop("is_scored")
    )
    return _with_on_off_states(aligned, meters, missing_is_on)


def align_samples(
    estimates: DataFrame,
    readings: DataFrame,
    meters: DataFrame,
    missing_is_on: bool = True,
) -> DataFrame:
    """Like :func:`align_meters`, but return one row per estimate, joined to the ground truth for its minute."""
    samples = estimates.withColumns(
        {"ts": period_start("ts", MINUTE), "watts": col("watts").cast("double")}
    )
    return _join_ground_truth(samples, estimates, readings, meters, missing_is_on)


def score_estimates(aligned: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Compute per-meter on/off confusion counts and metrics, relative energy error, and MAE and RMSE in watts.

    ``weight_col`` names an optional column with the number of periods each row represents; the default is one.
    """
    watts_cols = ("estimate_watts", "true_watts")
    state_metrics = metrics.state_metrics()
    aggregated = aligned.groupBy(*CHANNEL_KEYS).agg(
        (F.sum(weight_col) if weight_col else count("*")).alias("minutes"),
        *metrics.confusion_counts("estimate_on", "true_on", weight_col),
        metrics.relative_energy_error(*watts_cols, weight_col).alias("energy_error"),
        metrics.mean_absolute_error(*watts_cols, weight_col).alias("mae"),
        metrics.root_mean_squared_error(*watts_cols, weight_col).alias("rmse"),
    )
    columns = [
        *CHANNEL_KEYS,
        "minutes",
        "tp",
        "tn",
        "fp",
        "fn",
        *state_metrics,
        "energy_error",
        "mae",
        "rmse",
    ]
    return aggregated.withColumns(state_metrics).select(columns)
