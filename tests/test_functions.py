"""Tests for column expressions against manually verified values."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from meterflow.functions import clock, numeric
from meterflow.functions.clock import HALF_HOUR, timestamp_ntz_lit


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression on a list of values of a given Spark SQL type."""

    def evaluate_expr(expr_fn, values, data_type):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(expr_fn(col("value"))).collect()]

    return evaluate_expr


def test_floor_div_rounds_down_without_precision_loss(evaluate):
    values = [-(2**60) - 1, -8, -7, -1, 0, 6, 7, 2**60 + 1]
    assert evaluate(lambda value: numeric.floor_div(value, 7), values, "bigint") == [
        value // 7 for value in values
    ]


def test_log_and_clip_preserve_nulls(evaluate):
    assert evaluate(numeric.log_transform, [1.0, 0.0, -1.0, None], "double") == [
        0.0,
        None,
        None,
        None,
    ]
    assert evaluate(numeric.clip_nonnegative, [2.0, -1.0, None], "double") == [
        2.0,
        0.0,
        None,
    ]


def test_epoch_conversion_uses_fixed_offset_or_time_zone(evaluate):
    winter_and_summer = [1388552400, 1404190800]
    assert evaluate(clock.epoch_to_local, winter_and_summer, "bigint") == [
        datetime(2014, 1, 1),
        datetime(2014, 7, 1),
    ]
    new_york_times = evaluate(
        lambda value: clock.epoch_to_local(value, zone="America/New_York"),
        winter_and_summer,
        "bigint",
    )
    assert new_york_times == [datetime(2014, 1, 1), datetime(2014, 7, 1, 1)]
    assert clock.local_to_epoch(date(2014, 1, 1)) == 1388552400


def test_ticks_use_wall_clock_time_across_dst_gap(evaluate):
    origin = timestamp_ntz_lit(datetime(2014, 3, 9, 1))
    timestamps = [
        datetime(2014, 3, 9, 0, 59, 59, 999_999),
        datetime(2014, 3, 9, 2, 30),
        datetime(2014, 3, 9, 4),
    ]
    assert evaluate(
        lambda ts: clock.to_tick(ts, HALF_HOUR, origin), timestamps, "timestamp_ntz"
    ) == [-1, 3, 6]


def test_parse_timestamp_uses_strict_format_or_custom_pattern(evaluate):
    raw_timestamps = [
        "2016-02-29 23:59:59",
        "2015-02-29 00:00:00",
        "2016-1-1 00:00:00",
        "2016-01-01T00:00:00",
        None,
    ]
    assert evaluate(clock.parse_timestamp, raw_timestamps, "string") == [
        datetime(2016, 2, 29, 23, 59, 59),
        *[None] * 4,
    ]
    parsed = evaluate(
        lambda value: clock.parse_timestamp(value, "M/d/yyyy H:mm"),
        ["12/16/2015 0:29"],
        "string",
    )
    assert parsed == [datetime(2015, 12, 16, 0, 29)]


def test_calendar_fields(spark):
    df = spark.createDataFrame([(datetime(2016, 1, 1, 6),)], "ts timestamp_ntz")
    row = df.withColumns(
        clock.calendar_features("ts") | clock.cyclical_features("ts")
    ).first()
    assert (
        row.day_of_week,
        row.week,
        row.quarter,
        row.day_of_year,
        row.hour_x,
        row.hour_y,
    ) == (4, 53, 1, 1, 1.0, 0.0)
    assert row.day_of_year_x == pytest.approx(math.sin(2 * math.pi / 365))


@pytest.fixture
def samples(spark):
    pairs = zip([0.0, 20.0, 15.0, 5.0, None, 10.0], [0.0, 30.0, 0.0, 12.0, 0.0, 10.0])
    return spark.createDataFrame(list(pairs), "estimate double, truth double")
