"""Queries and jobs that estimate appliance power, then store and score the estimates."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterflow.disaggregation import curves, signals
from meterflow.disaggregation.evaluation import (
    align_meters,
    align_runs,
    score_estimates,
)
from meterflow.disaggregation.held import build_signal_runs
from meterflow.disaggregation.pairs import (
    add_balancing_weights,
    downsample_to_smallest_building,
    compute_max_input,
    join_observed_pairs,
)
from meterflow.disaggregation.pooled import fit_pooled_stack
from meterflow.disaggregation.signals import (
    BUILDING_KEYS,
    CHANNEL_KEYS,
    DEFAULT_APPLIANCE,
    DEFAULT_CUTOFF,
)
from meterflow.functions.clock import SECOND
from meterflow.operators.cleaning import drop_incomplete, filter_window
from meterflow.operators.runs import (
    run_length_encode,
    merge_runs_into_sections,
    explode_runs,
)
from meterflow.operators.sections import (
    MAX_GAP,
    MIN_SAMPLES,
    good_sections,
    filter_within_sections,
)
from meterflow.plans.power import POWER_TABLES, read_channels
from meterflow.runtime import materialize, repartition_for_compute
from meterflow.sources.outputs import JobRun, resolve_output_folder
from meterflow.sources.power_store import (
    append_estimates,
    build_timeframe_metadata,
    get_estimate_store,
    build_run_metadata,
)
from meterflow.sources.tables import validate_schemas, read_table

_ESTIMATE_TABLES = ("appliance_estimates", *POWER_TABLES)
_SHARED_MODEL_COLUMNS = ("scale_watts", "mains_watts", "actual_watts", "estimate_watts")


def _join_actuals(
    estimates: DataFrame, targets: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    actuals = targets.select(*keys, "ts", col("target_watts").alias("actual_watts"))
    return estimates.join(actuals, [*keys, "ts"], "left")


def disaggregate_all_appliances(
    spark: SparkSession, data_dir: str, *, cut: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate the power of every submetered appliance using only its building's mains signal."""
    readings, meters = read_channels(spark, data_dir)
    train_df = filter_window(readings, None, cut)
    test_df = filter_window(readings, cut, None)
    targets = signals.select_submeters(meters)
    pairs = join_observed_pairs(
        signals.mains_signal(train_df, meters), signals.target_signal(train_df, targets)
    )
    models = materialize(
        curves.fit_disaggregator(materialize(pairs, "pairs"), CHANNEL_KEYS), "models"
    )
    estimates = curves.disaggregate(
        repartition_for_compute(
            signals.mains_signal(test_df, meters), *BUILDING_KEYS, "ts"
        ),
        models,
        BUILDING_KEYS,
    )
    return _join_actuals(
        estimates, signals.target_signal(test_df, targets), CHANNEL_KEYS
    ).select(
        *CHANNEL_KEYS,
        "ts",
        col("input_watts").alias("mains_watts"),
        "actual_watts",
        "estimate_watts",
    )


def _run_pooled_model(
    spark: SparkSession,
    data_dir: str,
    appliance: str,
    cut: date,
    fit_predict: Callable[[DataFrame, float, DataFrame], DataFrame],
) -> DataFrame:
    """Run a pooled model by calling ``fit_predict`` with the training pairs, their maximum input and the test inputs."""
    readings, meters = read_channels(spark, data_dir)
    train_df = filter_window(readings, None, cut)
    test_df = filter_window(readings, cut, None)
    targets = signals.select_target_meters(meters, appliance)
    pairs = join_observed_pairs(
        signals.mains_signal(train_df, meters), signals.target_signal(train_df, targets)
    )
    pairs = materialize(pairs, "pairs")
    (scale_watts,) = compute_max_input(pairs, []).first()
    inputs = signals.mains_signal(test_df, meters)
    if scale_watts is None:
        estimates = inputs.limit(0).withColumns(
            {"estimate_watts": lit(0.0), "pairs_each": lit(0).cast("bigint")}
        )
    else:
        estimates = fit_predict(pairs, scale_watts, inputs)
    joined_df = _join_actuals(
        estimates, signals.target_signal(test_df, targets), BUILDING_KEYS
    )
    return joined_df.withColumns(
        {
            "scale_watts": lit(scale_watts).cast("double"),
            "mains_watts": col("input_watts"),
        }
    )


def disaggregate_across_buildings(
    spark: SparkSession,
    data_dir: str,
    *,
    appliance: str = DEFAULT_APPLIANCE,
    cut: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Fit one appliance curve on equal-sized samples per building and apply it to all buildings, submetered or not."""

    def fit_predict(
        pairs: DataFrame, scale_watts: float, inputs: DataFrame
    ) -> DataFrame:
        balanced_pairs, pairs_per_building = downsample_to_smallest_building(pairs)
        estimates = curves.disaggregate_with_shared(
            inputs, curves.fit_shared_disaggregator(balanced_pairs, scale_watts)
        )
        return estimates.withColumn(
            "pairs_each", lit(pairs_per_building).cast("bigint")
        )

    result_df = _run_pooled_model(spark, data_dir, appliance, cut, fit_predict)
    return result_df.select("building_id", "ts", "pairs_each", *_SHARED_MODEL_COLUMNS)


def disaggregate_by_pooled_stack(
    spark: SparkSession,
    data_dir: str,
    *,
    appliance: str = DEFAULT_APPLIANCE,
    cut: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Estimate an appliance's power in all buildings with stacked MLlib regressors, weighting buildings equally."""

    def fit_predict(
        pairs: DataFrame, scale_watts: float, inputs: DataFrame
    ) -> DataFrame:
        return fit_pooled_stack(add_balancing_weights(pairs), scale_watts).transform(
            inputs
        )

    result_df = _run_pooled_model(spark, data_dir, appliance, cut, fit_predict)
    return result_df.select("building_id", "ts", *_SHARED_MODEL_COLUMNS)


def _train_and_estimate(
    run: JobRun,
    signals_df: DataFrame,
    meters: DataFrame,
    cut: date,
    every: timedelta,
    max_gap: timedelta,
) -> DataFrame:
    """Write ``models``, ``estimates``, ``store``, ``metadata`` and ``scores`` from the input and target signals."""
    train_df = drop_incomplete(filter_window(signals_df, None, cut))
    test_df = filter_window(signals_df, cut, None)
    models = run.table(
        "models", lambda: curves.fit_stacked_disaggregator(train_df, CHANNEL_KEYS)
    )

    def estimate_long_sections() -> DataFrame:
        inputs = drop_incomplete(test_df, ["input_watts"]).drop("meter_no")
        long_sections = good_sections(
            inputs, BUILDING_KEYS, "input_watts", max_gap
        ).filter(col("samples") >= MIN_SAMPLES)
        return curves.disaggregate(
            filter_within_sections(inputs, long_sections, BUILDING_KEYS),
            models,
            BUILDING_KEYS,
        ).select(
            *BUILDING_KEYS,
            "ts",
            "meter_no",
            "input_watts",
            col("target_watts").alias("actual_watts"),
            "estimate_watts",
        )

    estimates = run.table("estimates", estimate_long_sections)

    def store_and_score() -> DataFrame:
        store = get_estimate_store(run.folder / "store")
        append_estimates(store, estimates, estimates)
        actuals = test_df.select(
            *CHANNEL_KEYS, "ts", col("target_watts").alias("watts")
        )
        stored_estimates = store.read().filter(col("kind") == "estimate")
        return score_estimates(
            align_meters(stored_estimates, actuals, meters, every=every)
        ).withColumnRenamed("minutes", "samples")

    metadata_input = estimates.withColumnRenamed("estimate_watts", "watts")
    run.tables(
        {
            "scores": store_and_score,
            "metadata": lambda: build_run_metadata(metadata_input, every, max_gap),
        }
    )
    return estimates


def _train_and_estimate_runs(
    run: JobRun, signals_df: DataFrame, meters: DataFrame, cut: date, every: timedelta
) -> DataFrame:
    """Like :func:`_train_and_estimate`, but for run-length encoded signals. Runs are exploded only on write."""
    train_df = drop_incomplete(filter_window(signals_df, None, cut))
    test_df = filter_window(signals_df, cut, None)
    models = run.table(
        "models",
        lambda: curves.fit_stacked_disaggregator(train_df, CHANNEL_KEYS, "samples"),
    )
    inputs = (
        drop_incomplete(test_df, ["input_watts"])
        .drop("meter_no")
        .withColumnRenamed("target_watts", "actual_watts")
    )
    long_sections = merge_runs_into_sections(inputs, BUILDING_KEYS, every).filter(
        col("samples") >= MIN_SAMPLES
    )
    estimate_runs = run.table(
        "runs",
        lambda: curves.disaggregate(
            filter_within_sections(inputs, long_sections, BUILDING_KEYS),
            models,
            BUILDING_KEYS,
        ),
    )
    output_columns = "meter_no", "input_watts", "actual_watts", "estimate_watts"
    estimates = explode_runs(estimate_runs, BUILDING_KEYS, every).select(
        *BUILDING_KEYS, "ts", *output_columns
    )

    def store_and_score() -> DataFrame:
        store = replace(get_estimate_store(run.folder / "store"), rebalance=False)
        append_estimates(store, estimates)
        actuals = drop_incomplete(
            test_df.select(
                *CHANNEL_KEYS, "ts", "samples", col("target_watts").alias("watts")
            )
        )
        stored_estimates = (
            store.read()
            .filter(col("kind") == "estimate")
            .select(*CHANNEL_KEYS, "ts", col("watts").cast("double"))
        )
        aligned_runs = align_runs(
            materialize(run_length_encode(stored_estimates, every), "stored-runs"),
            actuals,
            meters,
            every,
        )
        return score_estimates(aligned_runs, "samples").withColumnRenamed(
            "minutes", "samples"
        )

    def build_metadata() -> DataFrame:
        return build_timeframe_metadata(
            merge_runs_into_sections(estimate_runs, CHANNEL_KEYS, every), every
        )

    return run.tables(
        {
            "estimates": lambda: estimates,
            "scores": store_and_score,
            "metadata": build_metadata,
        }
    )["estimates"]


def _sample_period(seconds: int) -> timedelta:
    if seconds < 1:
        raise ValueError("The sample period must be at least one second.")
    return seconds * SECOND


def disaggregation_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    appliance: str = DEFAULT_APPLIANCE,
    cut: date = DEFAULT_CUTOFF,
    sample_seconds: int = 60,
) -> DataFrame:
    """Train a stacked appliance model per building, then compute, store and score estimates for the test period.

    The input is the sum of a building's five largest submeters, and only sections with at least ``MIN_SAMPLES`` samples
    are estimated. The readings are scanned once to build ``signals``. Derived from it are ``models``, ``estimates``
    (with inputs and actuals), the estimate ``store`` with its ``metadata``, and ``scores`` for the stored estimates.
    """
    every = _sample_period(sample_seconds)
    settings = {"appliance": appliance, "cut": cut, "seconds": sample_seconds}
    run = JobRun.start(
        spark, "disaggregation", data_dir, POWER_TABLES, output_dir, **settings
    )
    readings, meters = read_channels(spark, data_dir)

    def build_signals() -> DataFrame:
        resampled_df = signals.resample_channels(
            readings,
            signals.select_submeters(meters),
            partial(signals.resample_non_null, every=every),
        )
        inputs = signals.top_submeter_signal(resampled_df, cut).select(
            *BUILDING_KEYS, "ts", col("watts").alias("input_watts")
        )
        targets = signals.filter_by_channels(
            resampled_df, signals.select_target_meters(meters, appliance)
        )
        return inputs.join(
            targets.withColumnRenamed("watts", "target_watts"),
            [*BUILDING_KEYS, "ts"],
            "full",
        )

    return _train_and_estimate(
        run,
        run.table("signals", build_signals),
        meters,
        cut,
        every,
        max(every, MAX_GAP),
    )


def disaggregate_by_second_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    appliance: str = DEFAULT_APPLIANCE,
    cut: date = DEFAULT_CUTOFF,
    sample_seconds: int = 1,
) -> DataFrame:
    """Disaggregate above the meters' sampling rate, forward-filling each channel for up to two minutes.

    Writes the same tables as ``disaggregation_job``, but sections allow no gaps. ``signals`` is run-length encoded,
    with one row per run of ``samples`` unchanged periods, and ``runs`` holds the estimates in the same encoding.
    """
    every = _sample_period(sample_seconds)
    settings = {"appliance": appliance, "cut": cut, "seconds": sample_seconds}
    run = JobRun.start(
        spark, "disaggregate_by_second", data_dir, POWER_TABLES, output_dir, **settings
    )
    readings, meters = read_channels(spark, data_dir)

    def build_signals() -> DataFrame:
        targets = signals.select_target_meters(meters, appliance)
        channels = signals.select_submeters(meters).join(
            targets, list(BUILDING_KEYS), "left_semi"
        )
        resampled_df = signals.resample_channels(
            readings, channels, partial(signals.resample_non_null, every=every)
        )
        return build_signal_runs(resampled_df, targets, every, cut)

    return _train_and_estimate_runs(
        run, run.table("signals", build_signals), meters, cut, every
    )


def align_estimates(
    spark: SparkSession, data_dir: str, *, missing_is_on: bool = True
) -> DataFrame:
    """Align external appliance estimates with actual power on a one-minute grid and add on/off states."""
    return align_meters(
        *(read_table(spark, data_dir, name) for name in _ESTIMATE_TABLES), missing_is_on
    )


def estimate_evaluation_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    missing_is_on: bool = True,
) -> DataFrame:
    """Score external appliance estimates against the submeters using on/off and error metrics; write ``scores``."""
    run = JobRun.start(
        spark,
        "estimate_evaluation",
        data_dir,
        _ESTIMATE_TABLES,
        output_dir,
        missing_is_on=missing_is_on,
    )
    return run.table(
        "scores",
        lambda: score_estimates(
            align_estimates(spark, data_dir, missing_is_on=missing_is_on)
        ),
    )


def write_estimate_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write external estimates and their mains input to a ``store`` that supports idempotent appends."""
    validate_schemas(spark, data_dir, _ESTIMATE_TABLES)
    store = get_estimate_store(
        resolve_output_folder(spark, output_dir, "estimate_store") / "store"
    )
    estimates = signals.resample_non_null(
        read_table(spark, data_dir, "appliance_estimates")
    )
    estimated_minutes = estimates.select(*BUILDING_KEYS, "ts").distinct()
    inputs = estimated_minutes.join(
        signals.mains_signal(*read_channels(spark, data_dir)),
        [*BUILDING_KEYS, "ts"],
        "left",
    )
    append_estimates(
        store, estimates.withColumnRenamed("watts", "estimate_watts"), inputs
    )
    return store.read()


def estimate_run_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``metadata`` with the time ranges, sample period and measurement type of each meter's estimates."""
    run = JobRun.start(
        spark, "estimate_run_metadata", data_dir, ["appliance_estimates"], output_dir
    )
    return run.table(
        "metadata",
        lambda: build_run_metadata(read_table(spark, data_dir, "appliance_estimates")),
    )
