"""Channel selection and per-minute power signals for buildings."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lead, lower, trim, when

from meterflow.functions.clock import (
    HOUR,
    MICROSECOND,
    MINUTE,
    timestamp_ntz_lit,
    micros_between,
    period_start,
)
from meterflow.functions.numeric import zero_if_null
from meterflow.operators.cleaning import drop_incomplete
from meterflow.operators.joins import fits_broadcast, join_dimension
from meterflow.operators.ranking import top_k
from meterflow.operators.resample import resample_mean
from meterflow.operators.sections import MAX_GAP
from meterflow.operators.series import BLOCK_COLUMN, SeriesSpec

BUILDING_KEYS = ("building_id",)
CHANNEL_KEYS = ("building_id", "meter_no")
CHANNEL_MINUTES = SeriesSpec(CHANNEL_KEYS, "ts", MINUTE)
BUILDING_MINUTES = SeriesSpec(BUILDING_KEYS, "ts", MINUTE)

DEFAULT_APPLIANCE = "dish washer"

# Train/test cutoff: models train on readings before this date and predict those on or after it.
DEFAULT_CUTOFF = date(2011, 4, 30)

TOP_SUBMETERS = 5

_WATT_MICROSECONDS_PER_KWH = 1000 * (HOUR / MICROSECOND)


def train_test_label(cutoff: date) -> Column:
    """Return ``train`` if ``ts`` is before the cutoff and ``test`` otherwise."""
    return when(col("ts") < timestamp_ntz_lit(cutoff), "train").otherwise("test")


def select_mains(meters: DataFrame) -> DataFrame:
    """Return the mains meters."""
    return meters.filter("is_mains")


def select_submeters(
    meters: DataFrame, appliances: Sequence[str] | None = None
) -> DataFrame:
    """Return the submeters, optionally filtered by appliance.

    Appliance labels are entered manually, so they are trimmed and lowercased when filtering.
    """
    submeters = meters.filter(~col("is_mains"))
    if appliances is None:
        return submeters
    normalized_names = [name.strip().lower() for name in appliances]
    return submeters.withColumn("appliance", lower(trim("appliance"))).filter(
        col("appliance").isin(normalized_names)
    )


def select_target_meters(meters: DataFrame, appliance: str) -> DataFrame:
    """Return each building's lowest-numbered submeter for the given appliance."""
    return (
        select_submeters(meters, [appliance])
        .groupBy(*BUILDING_KEYS)
        .agg(F.min("meter_no").alias("meter_no"))
    )


def filter_by_channels(df: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the rows that belong to the given channels."""
    return join_dimension(df, channels.select(*CHANNEL_KEYS), CHANNEL_KEYS, "ts")


def resample_readings(readings: DataFrame, every: timedelta = MINUTE) -> DataFrame:
    """Average ``watts`` per channel and clock-aligned period that has rows; null if all its values are null."""
    return resample_mean(readings, SeriesSpec(CHANNEL_KEYS, "ts", every), ["watts"])


def resample_non_null(readings: DataFrame, every: timedelta = MINUTE) -> DataFrame:
    """Average ``watts`` per channel and clock-aligned period, omitting periods without a non-null value."""
    return resample_readings(drop_incomplete(readings, ["watts"]), every)


def resample_channels(
    readings: DataFrame,
    channels: DataFrame,
    resample_fn: Callable[[DataFrame], DataFrame] = resample_non_null,
) -> DataFrame:
    """Resample the readings of the given channels, by default to per-minute means.

    If the channel keys can be broadcast, filter before resampling. Otherwise filter afterwards, so that raw readings
    are never shuffled and high-frequency channels are already aggregated before the join.
    """
    if fits_broadcast(channels.select(*CHANNEL_KEYS)):
        return resample_fn(filter_by_channels(readings, channels))
    return filter_by_channels(resample_fn(readings), channels)


def sum_by_building(minute_means: DataFrame) -> DataFrame:
    """Sum the available channel means into ``input_watts`` per building and minute."""
    return minute_means.groupBy(*BUILDING_KEYS, "ts").agg(
        F.sum("watts").alias("input_watts")
    )


def mains_signal(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Return each building's total mains power per minute as ``input_watts``."""
    return sum_by_building(resample_channels(readings, select_mains(meters)))


def target_signal(readings: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the per-minute means of the given channels as ``target_watts``."""
    return resample_channels(readings, channels).withColumnRenamed(
        "watts", "target_watts"
    )


def top_submeter_signal(
    minute_means: DataFrame, cutoff: date, k: int = TOP_SUBMETERS
) -> DataFrame:
    """Sum ``watts`` over the top ``k`` submeters per building and minute, and count the contributing ``meters``.

    ``minute_means`` contains the submeters' per-minute means. They are ranked separately for each train/test ``period``.
    """
    with_period = minute_means.withColumn("period", train_test_label(cutoff))
    totals = with_period.groupBy(*CHANNEL_KEYS, "period").agg(
        F.round(F.sum("watts"), 6).alias("total")
    )
    top_meters = top_k(
        totals, [*BUILDING_KEYS, "period"], [desc("total"), "meter_no"], k
    ).select(*CHANNEL_KEYS, "period")
    return (
        join_dimension(with_period, top_meters, [*CHANNEL_KEYS, "period"], "ts")
        .groupBy(*BUILDING_KEYS, "ts", "period")
        .agg(F.sum("watts").alias("watts"), count("*").alias("meters"))
    )


def compute_channel_energy(
    readings: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Compute ``energy_kwh`` per channel, holding each reading until the next and skipping gaps over ``max_gap``.

    Energy is pre-aggregated by hour. The per-channel window only processes these partial sums and each hour's last
    reading, whose duration depends on the next hour with data.
    """

    def micros_to_next_row(*partition_cols: str) -> Column:
        return micros_between(
            col("ts"),
            lead("ts").over(Window.partitionBy(*partition_cols).orderBy("ts")),
        )

    duration_micros = col("held")
    energy = when(
        duration_micros <= max_gap // MICROSECOND, col("watts") * duration_micros
    )
    return (
        drop_incomplete(readings, ["watts"])
        .groupBy(*CHANNEL_KEYS, "ts")
        .agg(avg("watts").alias("watts"))
        .withColumn(BLOCK_COLUMN, period_start("ts", HOUR))
        .withColumn("held", micros_to_next_row(*CHANNEL_KEYS, BLOCK_COLUMN))
        .groupBy(*CHANNEL_KEYS, BLOCK_COLUMN, duration_micros.isNull().alias("is_last"))
        .agg(
            F.min("ts").alias("ts"),
            F.max("watts").alias("watts"),
            F.sum(energy).alias("energy"),
        )
        .withColumn("held", micros_to_next_row(*CHANNEL_KEYS))
        .withColumn("energy", when(col("is_last"), energy).otherwise(col("energy")))
        .groupBy(*CHANNEL_KEYS)
        .agg((F.sum("energy") / _WATT_MICROSECONDS_PER_KWH).alias("energy_kwh"))
    )


def top_k_meters(
    readings: DataFrame, meters: DataFrame, k: int = TOP_SUBMETERS
) -> DataFrame:
    """Return each building's top ``k`` submeters by energy, ranked in ``place``; the lower ``meter_no`` wins ties."""
    candidates = select_submeters(meters).join(
        compute_channel_energy(readings), list(CHANNEL_KEYS), "left"
    )
    energies = candidates.withColumn("energy_kwh", zero_if_null("energy_kwh"))
    return top_k(
        energies, BUILDING_KEYS, [F.round("energy_kwh", 9).desc(), "meter_no"], k
    )
