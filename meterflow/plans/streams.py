"""Run the streaming jobs by replaying stored tables in several batches.

To run a job on live data instead, instantiate its class from :mod:`meterflow.streaming` and call ``start`` with any
streaming DataFrame.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterflow.disaggregation import signals
from meterflow.disaggregation.curves import fit_disaggregator
from meterflow.disaggregation.pairs import join_observed_pairs
from meterflow.disaggregation.signals import (
    BUILDING_KEYS,
    DEFAULT_APPLIANCE,
    DEFAULT_CUTOFF,
)
from meterflow.functions.clock import SECOND, to_tick
from meterflow.operators.cleaning import filter_window
from meterflow.plans.power import POWER_TABLES, read_channels
from meterflow.provisioning.costs import DEFAULT_PRICES, Prices
from meterflow.provisioning.descent import DEFAULT_STEP_SIZE
from meterflow.sources.outputs import JobRun
from meterflow.sources.tables import read_table
from meterflow.streaming.appliances import (
    StreamingApplianceEstimator,
    StreamingEstimateScorer,
    StreamingCurveTrainer,
)
from meterflow.streaming.demand import HalfHourDemand
from meterflow.streaming.descent import OnlineGradientDescent
from meterflow.streaming.horizon import RecedingHorizonControl
from meterflow.streaming.replay import DEFAULT_DELIVERIES, replay
from meterflow.streaming.sections import StreamingSectionMerger


def _read_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_readings").select(
        "reading_id", "home_id", "ts", "use_kw"
    )


def stream_half_hour_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Deduplicate streaming meter readings and aggregate them into half-hourly demand, including late-arriving rows."""
    run = JobRun.start(
        spark, "stream_half_hour_demand", data_dir, ["meter_readings"], output_dir
    )
    return replay(
        HalfHourDemand(run.folder),
        _read_loads(spark, data_dir),
        "reading_id",
        deliveries,
    )


def stream_ogd(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    step_size: float = DEFAULT_STEP_SIZE,
    prices: Prices = DEFAULT_PRICES,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Provision each home with online gradient descent as its readings arrive."""
    settings = {"step_size": step_size, "prices": prices}
    run = JobRun.start(
        spark, "stream_ogd", data_dir, ["meter_readings"], output_dir, **settings
    )
    return replay(
        OnlineGradientDescent(run.folder, step_size, prices),
        _read_loads(spark, data_dir),
        "reading_id",
        deliveries,
    )


def stream_rhc(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    steps: int = 3,
    prices: Prices = DEFAULT_PRICES,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Commit receding horizon decisions as soon as enough consecutive forecast steps have arrived."""
    run = JobRun.start(
        spark,
        "stream_rhc",
        data_dir,
        ["load_forecasts"],
        output_dir,
        steps=steps,
        prices=prices,
    )
    forecasts = read_table(spark, data_dir, "load_forecasts")
    return replay(
        RecedingHorizonControl(run.folder, steps, prices),
        forecasts,
        "step_no",
        deliveries,
    )


def stream_good_sections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Incrementally track each power channel's usable sections, merging them when late readings close a gap."""
    run = JobRun.start(
        spark, "stream_good_sections", data_dir, ["power_readings"], output_dir
    )
    readings = read_table(spark, data_dir, "power_readings")
    return replay(
        StreamingSectionMerger(run.folder), readings, to_tick("ts", SECOND), deliveries
    )


def stream_estimate_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Update the on/off counts and error sums for each appliance as estimates arrive."""
    run = JobRun.start(
        spark,
        "stream_estimate_metrics",
        data_dir,
        ["appliance_estimates", *POWER_TABLES],
        output_dir,
    )
    estimates = read_table(spark, data_dir, "appliance_estimates")
    return replay(
        StreamingEstimateScorer(run.folder, *read_channels(spark, data_dir)),
        estimates,
        to_tick("ts", SECOND),
        deliveries,
    )


def stream_train_disaggregator(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    appliance: str = DEFAULT_APPLIANCE,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Incrementally train each building's appliance model on mains and submeter readings and return its curve points."""
    run = JobRun.start(
        spark,
        "stream_train_disaggregator",
        data_dir,
        POWER_TABLES,
        output_dir,
        appliance=appliance,
    )
    readings, meters = read_channels(spark, data_dir)
    return replay(
        StreamingCurveTrainer(run.folder, meters, appliance),
        readings,
        to_tick("ts", SECOND),
        deliveries,
    )


def stream_disaggregate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    appliance: str = DEFAULT_APPLIANCE,
    cut: date = DEFAULT_CUTOFF,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Write ``models`` trained on pre-cutoff data, then estimate appliance power as later mains readings arrive."""
    run = JobRun.start(
        spark,
        "stream_disaggregate",
        data_dir,
        POWER_TABLES,
        output_dir,
        appliance=appliance,
        cut=cut,
    )
    readings, meters = read_channels(spark, data_dir)
    train_readings = filter_window(readings, None, cut)
    targets = signals.target_signal(
        train_readings, signals.select_target_meters(meters, appliance)
    )
    pairs = join_observed_pairs(signals.mains_signal(train_readings, meters), targets)
    job = StreamingApplianceEstimator(
        run.folder,
        run.table("models", lambda: fit_disaggregator(pairs, BUILDING_KEYS)),
        meters,
    )
    return replay(
        job, filter_window(readings, cut, None), to_tick("ts", SECOND), deliveries
    )
