"""Training tables, splits and scaling for load models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterflow.functions import clock
from meterflow.operators import splits
from meterflow.operators.cleaning import (
    drop_incomplete,
    fill_missing,
    filter_day,
    non_finite_to_null,
)
from meterflow.operators.features import add_lag_features
from meterflow.operators.joins import join_weather
from meterflow.operators.profiling import missing_profile
from meterflow.operators.resample import daily_rollup, resample_mean
from meterflow.operators.series import add_row_numbers
from meterflow.plans.fleet import (
    DAILY_SERIES,
    FLEET_TABLES,
    HOURLY_SERIES,
    Fleet,
    hourly_load,
)
from meterflow.runtime import materialize, repartition_for_wide_sort
from meterflow.sources.outputs import JobRun
from meterflow.sources.tables import CIRCUIT_COLUMNS, KW_COLUMNS, WEATHER_MEASURES

HISTORY_DEPTH = 8
SCORING_DAY = date(2014, 11, 8)

# Features taken only from the current hour, without lags.
CURRENT_FEATURES = (*CIRCUIT_COLUMNS, "visibility")


@dataclass(frozen=True)
class Horizon:
    """A forecast horizon in hours, which is also the lag interval, and the variables to build lag features for."""

    hours: int
    history: tuple[str, ...]

    @property
    def ahead(self) -> timedelta:
        """The lead time between a feature row and its label."""
        return self.hours * clock.HOUR

    @property
    def target_time(self) -> Column:
        """``target_ts``, the start of the forecast hour for a feature row at ``ts``."""
        return (col("ts") + lit(self.ahead)).alias("target_ts")

    @property
    def lags(self) -> dict[str, str]:
        """A mapping from each lag array column to its hourly source column."""
        return {
            f"{name}_lags": "use_kw" if name == "load" else name
            for name in self.history
        }


NEXT_HOUR = Horizon(
    hours=1,
    history=(
        "load",
        "temperature",
        "wind_speed",
        "humidity",
        "pressure_log",
        "cloud_cover",
        "wind_bearing",
        "precip_intensity",
        "dew_point",
    ),
)
DAY_AHEAD = Horizon(hours=24, history=(*NEXT_HOUR.history, "precip_probability"))


def add_history_features(
    hourly_df: DataFrame,
    horizon: Horizon,
    current_features: Sequence[str] = CURRENT_FEATURES,
) -> DataFrame:
    """Add lags and ``label_kw`` (the load at the horizon, or null), keeping rows whose features are all finite."""
    features_df = add_lag_features(
        non_finite_to_null(hourly_df),
        HOURLY_SERIES,
        horizon.lags,
        HISTORY_DEPTH,
        horizon.hours,
        {"label_kw": "use_kw"},
    )
    return drop_incomplete(features_df, current_features).select(
        "home_id", "ts", "label_kw", *current_features, *horizon.lags
    )


def build_feature_rows(fleet: Fleet, horizon: Horizon) -> DataFrame:
    """Build the fleet's hourly rows with lag features and labels."""
    return add_history_features(fleet.hours(), horizon)


def build_feature_rows_for_day(fleet: Fleet, horizon: Horizon, day: date) -> DataFrame:
    """Build one day's feature rows. The scans are filtered explicitly because the window blocks predicate pushdown."""
    start = clock.as_datetime(day)
    filtered_fleet = fleet.between(
        start - (HISTORY_DEPTH - 1) * horizon.ahead, start + clock.DAY + horizon.ahead
    )
    return filter_day(build_feature_rows(filtered_fleet, horizon), day)


def next_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the next-hour training table: eight hours of load and weather, current circuit loads and the label."""
    return drop_incomplete(
        build_feature_rows(Fleet.read(spark, data_dir), NEXT_HOUR), ["label_kw"]
    )


def day_ahead_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the day-ahead training table: same-hour lags over eight days, labelled with the load 24 hours later."""
    return drop_incomplete(
        build_feature_rows(Fleet.read(spark, data_dir), DAY_AHEAD), ["label_kw"]
    )


def features_for_day(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = SCORING_DAY,
    day_ahead: bool = False,
) -> DataFrame:
    """Build one day's unlabelled feature rows for scoring, including lags from previous days."""
    return build_feature_rows_for_day(
        Fleet.read(spark, data_dir), DAY_AHEAD if day_ahead else NEXT_HOUR, day
    ).drop("label_kw")


def gappy_meter_features_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build next-hour training rows for meters with gaps, using row-based lags and labels that skip the gaps.

    Incomplete meter hours are dropped and missing weather measures are filled with zero. Writes ``features`` and
    ``missing_values``, which holds each column's missing value count before cleaning.
    """
    run = JobRun.start(
        spark, "gappy_meter_features", data_dir, FLEET_TABLES, output_dir
    )
    fleet = Fleet.read(spark, data_dir)
    load = materialize(
        resample_mean(fleet.readings, HOURLY_SERIES, KW_COLUMNS, dense=True),
        "hourly-load",
    )
    weather = materialize(fleet.station_hours(), "station-hours")

    def profile_missing_values() -> DataFrame:
        meter_profile = missing_profile(load, [], KW_COLUMNS).withColumn(
            "source", lit("meter")
        )
        return meter_profile.union(
            missing_profile(weather, [], WEATHER_MEASURES).withColumn(
                "source", lit("weather")
            )
        )

    def build_features() -> DataFrame:
        cleaned_df = join_weather(
            drop_incomplete(load), fleet.homes, fill_missing(weather, WEATHER_MEASURES)
        )
        # Repartition by home once so that row numbering and lag features share a single shuffle.
        numbered_df = add_row_numbers(
            repartition_for_wide_sort(cleaned_df, "home_id"),
            HOURLY_SERIES,
            in_blocks=False,
        )
        lags = NEXT_HOUR.lags
        leads = {"target_ts": "ts", "label_kw": "use_kw"}
        features_df = add_lag_features(
            numbered_df, HOURLY_SERIES.by_row, lags, HISTORY_DEPTH, leads=leads
        )
        return drop_incomplete(features_df, ["label_kw"]).select(
            "home_id", "ts", *leads, *CURRENT_FEATURES, *lags
        )

    return run.tables(
        {"missing_values": profile_missing_values, "features": build_features}
    )["features"]


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar features and their cyclical sine/cosine encodings to each home's hourly load."""
    return hourly_load(spark, data_dir).withColumns(
        clock.calendar_features("ts") | clock.cyclical_features("ts")
    )


def chronological_split(
    spark: SparkSession, data_dir: str, *, test_share: float = 0.2
) -> DataFrame:
    """Split each home's hourly load into an earlier training set and a later test set."""
    split_df = splits.chronological_split(
        hourly_load(spark, data_dir), HOURLY_SERIES, test_share
    )
    return split_df.select("home_id", "ts", "use_kw", "row_no", "split")


def expanding_folds(
    spark: SparkSession, data_dir: str, *, folds: int = 10
) -> DataFrame:
    """Split each home's hourly load into expanding-window validation folds that train only on earlier data."""
    return splits.expanding_folds(hourly_load(spark, data_dir), HOURLY_SERIES, folds)


def shuffled_folds(
    spark: SparkSession, data_dir: str, *, folds: int = 10, seed: int = 42
) -> DataFrame:
    """Assign each home's hourly rows to balanced, reproducible random folds."""
    folds_df = splits.shuffled_folds(
        hourly_load(spark, data_dir), HOURLY_SERIES, folds, seed
    )
    return folds_df.select("home_id", "ts", "use_kw", "fold")


def robust_scale(
    spark: SparkSession, data_dir: str, *, test_share: float = 0.2
) -> DataFrame:
    """Scale each home's hourly load by the median and interquartile range of its training hours."""
    split_df = splits.chronological_split(
        hourly_load(spark, data_dir), HOURLY_SERIES, test_share
    )
    return splits.robust_scale(
        split_df, HOURLY_SERIES, "use_kw", col("split") == "train"
    ).select(
        "home_id",
        "ts",
        "split",
        "use_kw",
        col("median").alias("median_kw"),
        col("iqr").alias("iqr_kw"),
        "scaled",
    )


def persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the naive forecast (the load two rows earlier) for each home at hourly and daily grain."""
    hourly_df = hourly_load(spark, data_dir)
    hourly_scores = splits.persistence_baseline(
        hourly_df, HOURLY_SERIES, "use_kw"
    ).withColumn("grain", lit("hour"))
    daily_df = daily_rollup(hourly_df, HOURLY_SERIES, ["use_kw"])
    daily_scores = splits.persistence_baseline(
        daily_df, DAILY_SERIES, "use_kw"
    ).withColumn("grain", lit("day"))
    return hourly_scores.union(daily_scores).select("home_id", "grain", "n_test", "mae")
