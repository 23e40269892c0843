"""Per-minute training pairs of a building's ``input_watts`` and an appliance's ``target_watts``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from meterflow.disaggregation.signals import (
    BUILDING_KEYS,
    BUILDING_MINUTES,
    resample_channels,
    resample_readings,
)
from meterflow.functions.numeric import zero_if_null
from meterflow.operators.joins import join_dimension
from meterflow.operators.resample import resample
from meterflow.operators.series import add_row_numbers


def join_observed_pairs(inputs: DataFrame, targets: DataFrame) -> DataFrame:
    """Inner join inputs and targets on building and minute."""
    return targets.join(inputs, [*BUILDING_KEYS, "ts"])


def build_dense_signal(
    readings: DataFrame, channels: DataFrame, output_col: str
) -> DataFrame:
    """Sum the channels' per-minute means into ``output_col``, for every minute from a building's first to its last."""
    minute_means = resample_channels(readings, channels, resample_readings)
    return resample(
        minute_means, BUILDING_MINUTES, [F.sum("watts").alias(output_col)], dense=True
    )


def join_zero_filled_pairs(inputs: DataFrame, targets: DataFrame) -> DataFrame:
    """Inner join two dense signals on building and minute, filling null watts with zero."""
    return join_observed_pairs(inputs, targets).withColumns(
        {name: zero_if_null(name) for name in ("input_watts", "target_watts")}
    )


def compute_max_input(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's maximum input as ``scale_watts``, which is used to normalize both input and target."""
    return df.groupBy(*keys).agg(F.max("input_watts").alias("scale_watts"))


def max_normalize(df: DataFrame) -> DataFrame:
    """Add ``input`` and ``target``: the corresponding watts columns divided by ``scale_watts``."""
    return df.withColumns(
        {
            name: col(f"{name}_watts") / col("scale_watts")
            for name in ("input", "target")
        }
    )


def downsample_to_smallest_building(pairs: DataFrame) -> tuple[DataFrame, int | None]:
    """Return each building's earliest N pairs along with N, the smallest pair count of any building."""
    (min_count,) = pairs.groupBy(*BUILDING_KEYS).count().agg(F.min("count")).first()
    return (
        add_row_numbers(pairs, BUILDING_MINUTES)
        .filter(col("row_no") <= lit(min_count))
        .select(pairs.columns),
        min_count,
    )


def add_balancing_weights(pairs: DataFrame) -> DataFrame:
    """Add ``weight``, the inverse of the building's pair count, so that all buildings contribute equally."""
    weights = pairs.groupBy(*BUILDING_KEYS).agg((1 / count("*")).alias("weight"))
    return join_dimension(pairs, weights, BUILDING_KEYS, "ts")
