"""Training examples for the four load prediction tasks, each with ``features`` and ``label`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from meterflow.functions.clock import (
    CALENDAR_FEATURES,
    CYCLICAL_FEATURES,
    calendar_features,
    cyclical_features,
)
from meterflow.operators.cleaning import drop_incomplete, non_finite_to_null
from meterflow.operators.features import assemble_features
from meterflow.plans.features import (
    CURRENT_FEATURES,
    DAY_AHEAD,
    HISTORY_DEPTH,
    NEXT_HOUR,
    Horizon,
    add_history_features,
)
from meterflow.plans.fleet import WEATHER_FEATURES, Fleet
from meterflow.plans.preparation import DAILY_CIRCUITS
from meterflow.runtime import repartition_for_wide_sort
from meterflow.sources.tables import CIRCUIT_COLUMNS

# Minimum number of examples required to train a model for a home.
MIN_HOURS = 100
MIN_DAYS = 14

_CALENDAR_COLUMNS = (*CALENDAR_FEATURES, *CYCLICAL_FEATURES)

DAY_AHEAD_FEATURE_NAMES = (
    *_CALENDAR_COLUMNS,
    *CURRENT_FEATURES,
    *(f"{name}_d{days}" for name in DAY_AHEAD.history for days in range(HISTORY_DEPTH)),
)


def _with_calendar(df: DataFrame) -> DataFrame:
    return df.withColumns(calendar_features("ts") | cyclical_features("ts"))


def _assemble_examples(
    df: DataFrame, time_col: str, label_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    return df.select(
        "home_id",
        time_col,
        assemble_features(feature_cols).alias("features"),
        col(label_col).alias("label"),
    )


def build_forecast_inputs(
    df: DataFrame, horizon: Horizon, *extra_cols: Column
) -> DataFrame:
    """Assemble model inputs and append any ``extra_cols``. Day-ahead inputs also include calendar features."""
    calendar_cols = _CALENDAR_COLUMNS if horizon == DAY_AHEAD else ()
    current_cols = (name for name in CURRENT_FEATURES if name in df.columns)
    features = assemble_features(
        (*calendar_cols, *current_cols), list(horizon.lags)
    ).alias("features")
    return _with_calendar(df).select(
        "home_id", "ts", features, col("label_kw").alias("label"), *extra_cols
    )


def _build_forecast_examples(fleet: Fleet, horizon: Horizon) -> DataFrame:
    # Repartition by home first, so the shuffle happens before lag features make the rows eight times as wide.
    features_df = add_history_features(
        repartition_for_wide_sort(fleet.hours(), "home_id"), horizon
    )
    return drop_incomplete(build_forecast_inputs(features_df, horizon), ["label"])


def next_hour_examples(fleet: Fleet) -> DataFrame:
    """Build examples to predict next-hour load from current circuit readings and eight hours of load and weather."""
    return _build_forecast_examples(fleet, NEXT_HOUR)


def day_ahead_examples(fleet: Fleet) -> DataFrame:
    """Build examples to predict load 24 hours ahead.

    Uses calendar features, current circuit readings and eight days of same-hour history.
    """
    return _build_forecast_examples(fleet, DAY_AHEAD)


def same_hour_examples(fleet: Fleet) -> DataFrame:
    """Build examples to predict hourly load from the same hour's calendar, circuit and weather features.

    Hours with any missing load, circuit or weather value are dropped.
    """
    measure_cols = (*CIRCUIT_COLUMNS, *WEATHER_FEATURES, "precip_probability")
    complete_df = drop_incomplete(
        non_finite_to_null(fleet.hours()),
        ["use_kw", "apparent_temperature", *measure_cols],
    )
    return _assemble_examples(
        _with_calendar(complete_df), "ts", "use_kw", (*_CALENDAR_COLUMNS, *measure_cols)
    )


def same_day_examples(fleet: Fleet) -> DataFrame:
    """Build examples to predict daily load from the same day's circuit and weather features."""
    measure_cols = (*DAILY_CIRCUITS, *WEATHER_FEATURES)
    return _assemble_examples(
        drop_incomplete(non_finite_to_null(fleet.days()), ["use_kw", *measure_cols]),
        "day",
        "use_kw",
        measure_cols,
    )
