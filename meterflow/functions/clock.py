"""Date and time helpers. All timestamps are ``timestamp_ntz``, and no result depends on the session time zone."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    cos,
    date_add,
    date_sub,
    dayofmonth,
    dayofyear,
    hour,
    lit,
    month,
    quarter,
    sin,
    to_timestamp_ntz,
    weekday,
    weekofyear,
    when,
    window,
)

from meterflow.functions.numeric import as_column, floor_div

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1)

# The fleet uses a fixed UTC-5 offset with no daylight saving time.
UTC_OFFSET = timedelta(hours=-5)

CALENDAR_FEATURES = (
    "day_of_week",
    "month",
    "day_of_month",
    "day_of_year",
    "week",
    "quarter",
    "hour",
)
CYCLICAL_FEATURES = ("hour_x", "hour_y", "day_of_year_x", "day_of_year_y")


def as_datetime(dt: date) -> datetime:
    """Convert a date to a datetime at midnight. Datetimes are returned unchanged."""
    return dt if isinstance(dt, datetime) else datetime(dt.year, dt.month, dt.day)


def timestamp_ntz_lit(dt: date) -> Column:
    """Create a ``timestamp_ntz`` literal. ``lit`` alone would interpret a datetime in the system time zone."""
    return lit(as_datetime(dt).isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of whole microseconds from ``start`` to ``end``."""
    return call_function("div", end - start, lit(MICROSECOND))


def to_tick(ts: str | Column, every: timedelta, origin: Column | None = None) -> Column:
    """Return the number of periods from ``origin`` (default: the Unix epoch) to a timestamp or date, rounded down."""
    start = timestamp_ntz_lit(EPOCH) if origin is None else origin
    return floor_div(
        micros_between(start, as_column(ts).cast("timestamp_ntz")), every // MICROSECOND
    )


def tick_to_timestamp(
    tick: Column, every: timedelta, origin: Column | None = None
) -> Column:
    """Convert a period index from :func:`to_tick` to the period's start timestamp."""
    return (timestamp_ntz_lit(EPOCH) if origin is None else origin) + lit(every) * tick


def period_start(ts: str | Column, every: timedelta) -> Column:
    """Return the start of the tumbling window containing ``ts``. Spark allows one such expression per ``select``."""
    return window(as_column(ts), f"{every // MICROSECOND} microseconds").start


def week_start(ts: str | Column) -> Column:
    """Return the Monday of the ISO week containing ``ts``."""
    day = as_column(ts).cast("date")
    return date_sub(day, weekday(day))


def week_end(ts: str | Column) -> Column:
    """Return the Sunday of the ISO week containing ``ts``."""
    return date_add(week_start(ts), 6)


def epoch_to_local(
    seconds: str | Column, offset: timedelta = UTC_OFFSET, zone: str | None = None
) -> Column:
    """Convert epoch seconds to local time, using a fixed ``offset`` or, if given, a DST-aware ``zone``."""
    utc = tick_to_timestamp(as_column(seconds), SECOND)
    return (
        utc + lit(offset)
        if zone is None
        else convert_timezone(lit("UTC"), lit(zone), utc)
    )


def local_to_epoch(dt: date, offset: timedelta = UTC_OFFSET) -> int:
    """Convert local time to epoch seconds, rounded up, for use in filters that can be pushed down to the scan."""
    return math.ceil((as_datetime(dt) - offset - EPOCH) / SECOND)


def parse_timestamp(text: str | Column, pattern: str | None = None) -> Column:
    """Parse a string column as ``timestamp_ntz``.

    By default, anything other than a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss`` returns null.
    With a Spark datetime ``pattern``, malformed input is handled according to the session's ANSI setting.
    """
    text = as_column(text)
    if pattern is not None:
        return to_timestamp_ntz(text, lit(pattern))
    return when(
        text.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"),
        text.try_cast("timestamp_ntz"),
    )


def calendar_features(ts: str | Column) -> dict[str, Column]:
    """Return calendar feature columns keyed by name. Monday is day 0 and weeks follow ISO 8601."""
    extractors = (weekday, month, dayofmonth, dayofyear, weekofyear, quarter, hour)
    return {
        name: extractor(ts)
        for name, extractor in zip(CALENDAR_FEATURES, extractors, strict=True)
    }


def cyclical_features(ts: str | Column) -> dict[str, Column]:
    """Encode the hour and day of year as sine (``_x``) and cosine (``_y``) pairs, so that each cycle wraps around.

    The annual period is 365 days, even in leap years. Rounding makes mathematically equal values compare equal.
    """
    angles = (2 * math.pi * hour(ts) / 24, 2 * math.pi * dayofyear(ts) / 365)
    encodings = (
        F.round(trig_fn(angle), 10) for angle in angles for trig_fn in (sin, cos)
    )
    return dict(zip(CYCLICAL_FEATURES, encodings, strict=True))
