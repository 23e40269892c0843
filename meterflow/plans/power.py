"""Plans for selecting, storing and summarizing building power channels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from meterflow.disaggregation import signals
from meterflow.disaggregation.pairs import (
    compute_max_input,
    max_normalize,
    build_dense_signal,
    join_zero_filled_pairs,
)
from meterflow.disaggregation.signals import (
    BUILDING_KEYS,
    CHANNEL_KEYS,
    DEFAULT_APPLIANCE,
    DEFAULT_CUTOFF,
    TOP_SUBMETERS,
)
from meterflow.operators import sections
from meterflow.operators.cleaning import filter_window
from meterflow.operators.joins import join_dimension
from meterflow.operators.resample import resample_mean
from meterflow.sources.outputs import JobRun
from meterflow.sources.power_store import PowerStore
from meterflow.sources.tables import read_table

POWER_TABLES = ("power_readings", "power_meters")


def read_channels(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the ``power_readings`` and ``power_meters`` tables."""
    return read_table(spark, data_dir, "power_readings"), read_table(
        spark, data_dir, "power_meters"
    )


def power_store_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cut: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Write readings to the ``power`` store by building, then read back and summarize the train and test windows."""
    store = PowerStore(
        JobRun.start(
            spark, "power_store", data_dir, ["power_readings"], output_dir
        ).folder
        / "power"
    )
    store.write(read_table(spark, data_dir, "power_readings"))
    train_df = store.read(end=cut).withColumn("period", lit("train"))
    test_df = store.read(start=cut).withColumn("period", lit("test"))
    return (
        train_df.union(test_df)
        .groupBy(*CHANNEL_KEYS, "period")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("watts").alias("n_values"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max("watts").alias("max_watts"),
            avg("watts").alias("mean_watts"),
        )
    )


def appliance_power_series(
    spark: SparkSession,
    data_dir: str,
    *,
    appliances: Sequence[str] = ("dish washer", "microwave"),
) -> DataFrame:
    """Resample every channel of the given appliances to a dense one-minute grid."""
    readings_df, meters_df = read_channels(spark, data_dir)
    submeters_df = signals.select_submeters(meters_df, appliances).select(
        *CHANNEL_KEYS, "appliance"
    )
    sparse_df = signals.resample_channels(
        readings_df, submeters_df, signals.resample_readings
    )
    dense_df = resample_mean(sparse_df, signals.CHANNEL_MINUTES, ["watts"], dense=True)
    return join_dimension(dense_df, submeters_df, CHANNEL_KEYS, "ts").select(
        *CHANNEL_KEYS, "ts", "appliance", "watts"
    )


def top_submeters(
    spark: SparkSession, data_dir: str, *, count: int = TOP_SUBMETERS
) -> DataFrame:
    """Return the top ``count`` submeters per building by energy consumption."""
    ranked_df = signals.top_k_meters(*read_channels(spark, data_dir), count)
    return ranked_df.select(
        "building_id", "place", "meter_no", "appliance", "energy_kwh"
    )


def top_submeter_signal(
    spark: SparkSession,
    data_dir: str,
    *,
    cut: date = DEFAULT_CUTOFF,
    count: int = TOP_SUBMETERS,
) -> DataFrame:
    """Sum each building's top submeters into a synthetic mains signal."""
    readings_df, meters_df = read_channels(spark, data_dir)
    return signals.top_submeter_signal(
        signals.resample_channels(readings_df, signals.select_submeters(meters_df)),
        cut,
        count,
    )


def good_sections(
    spark: SparkSession, data_dir: str, *, min_samples: int = sections.MIN_SAMPLES
) -> DataFrame:
    """Split each power channel at data gaps and flag sections with at least ``min_samples`` samples as usable."""
    sections_df = sections.good_sections(
        read_table(spark, data_dir, "power_readings"), CHANNEL_KEYS, "watts"
    )
    return sections_df.withColumn("usable", col("samples") >= min_samples)


def normalized_training_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    appliance: str = DEFAULT_APPLIANCE,
    cut: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Align each building's mains and appliance signals by minute, and normalize both by the mains maximum."""
    readings_df, meters_df = read_channels(spark, data_dir)
    train_df = filter_window(readings_df, None, cut)
    inputs_df = build_dense_signal(
        train_df, signals.select_mains(meters_df), "input_watts"
    )
    targets_df = build_dense_signal(
        train_df, signals.select_target_meters(meters_df, appliance), "target_watts"
    )
    scales_df = compute_max_input(inputs_df, BUILDING_KEYS).filter(
        col("scale_watts") > 0
    )
    return max_normalize(
        join_dimension(
            join_zero_filled_pairs(inputs_df, targets_df),
            scales_df,
            BUILDING_KEYS,
            "ts",
        )
    ).select(
        "building_id",
        "ts",
        "scale_watts",
        col("input").alias("mains_norm"),
        col("target").alias("target_norm"),
    )
