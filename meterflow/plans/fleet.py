"""Hourly and daily views of the home fleet, shared by the preparation and forecasting plans."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterflow.functions.clock import DAY, HOUR, epoch_to_local, local_to_epoch
from meterflow.functions.numeric import log_transform
from meterflow.operators.cleaning import drop_incomplete, filter_window
from meterflow.operators.joins import join_weather
from meterflow.operators.resample import daily_rollup, resample_mean
from meterflow.operators.series import SeriesSpec
from meterflow.sources.tables import KW_COLUMNS, WEATHER_MEASURES, read_table

HOURLY_SERIES = SeriesSpec(("home_id",), "ts", HOUR)
DAILY_SERIES = SeriesSpec(("home_id",), "day", DAY)
STATION_HOURLY_SERIES = SeriesSpec(("station_id",), "ts", HOUR)

FLEET_TABLES = ("meter_readings", "homes", "weather_hours")

# Weather features used by the models. Apparent temperature and precipitation probability are omitted
# because they are largely redundant with other measures.
WEATHER_FEATURES = (
    "temperature",
    "humidity",
    "visibility",
    "pressure_log",
    "wind_speed",
    "wind_bearing",
    "cloud_cover",
    "precip_intensity",
    "dew_point",
)


def with_pressure_log(weather_df: DataFrame) -> DataFrame:
    """Add ``pressure_log``, the natural log of the mean pressure, or null if the pressure is not positive."""
    return weather_df.withColumn("pressure_log", log_transform("pressure"))


@dataclass(frozen=True)
class Fleet:
    """Raw meter readings, homes and weather. Each view aggregates readings and weather before joining them."""

    readings: DataFrame
    homes: DataFrame
    weather: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Fleet:
        """Read the fleet tables from ``data_dir``."""
        return cls(*(read_table(spark, data_dir, name) for name in FLEET_TABLES))

    def between(self, start: date | None, end: date) -> Fleet:
        """Filter readings and weather to ``[start, end)``, using predicates that push down to both scans."""
        weather_df = self.weather.filter(col("epoch_seconds") < local_to_epoch(end))
        if start is not None:
            weather_df = weather_df.filter(
                col("epoch_seconds") >= local_to_epoch(start)
            )
        return replace(
            self, readings=filter_window(self.readings, start, end), weather=weather_df
        )

    def station_hours(self) -> DataFrame:
        """Return hourly means of each weather measure per station, omitting hours with no rows."""
        local_time_df = self.weather.withColumn("ts", epoch_to_local("epoch_seconds"))
        return with_pressure_log(
            resample_mean(local_time_df, STATION_HOURLY_SERIES, WEATHER_MEASURES)
        )

    def hours(self, dense: bool = False) -> DataFrame:
        """Return hourly means of the kW columns and weather measures. If ``dense``, include hours with no readings."""
        kw_cols = [name for name in KW_COLUMNS if name in self.readings.columns]
        return join_weather(
            resample_mean(self.readings, HOURLY_SERIES, kw_cols, dense),
            self.homes,
            self.station_hours(),
        )

    def days(self) -> DataFrame:
        """Return daily means of the hourly means for every day from a home's first reading to its last."""
        load_df = daily_rollup(
            resample_mean(self.readings, HOURLY_SERIES, KW_COLUMNS),
            HOURLY_SERIES,
            KW_COLUMNS,
            dense=True,
        )
        weather_df = with_pressure_log(
            daily_rollup(self.station_hours(), STATION_HOURLY_SERIES, WEATHER_MEASURES)
        )
        return join_weather(load_df, self.homes, weather_df, "day")


def hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean hourly load per home, dropping hours with no valid load."""
    return drop_incomplete(
        resample_mean(
            read_table(spark, data_dir, "meter_readings"), HOURLY_SERIES, ["use_kw"]
        )
    )
