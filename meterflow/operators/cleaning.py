"""Column selection, row filtering, deduplication and missing value handling."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, row_number, struct, when

from meterflow.functions.clock import DAY, timestamp_ntz_lit
from meterflow.functions.numeric import all_not_null, as_column, is_finite
from meterflow.functions.text import UNSAFE_NAME_CHARACTERS


def project_columns(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Select and drop columns by their literal names. Unlike ``DataFrame.drop``, this raises on unknown columns."""
    unknown = sorted({*(keep or ()), *drop} - set(df.columns))
    if unknown:
        raise ValueError(f"No such columns: {unknown}")
    return df.select(
        *(as_column(name) for name in keep or df.columns if name not in drop)
    )


def sanitize_names(df: DataFrame) -> DataFrame:
    """Replace the characters that ML libraries reject in column names; raise if the resulting names collide."""
    replacements = str.maketrans(dict.fromkeys(UNSAFE_NAME_CHARACTERS, "_"))
    names = [name.translate(replacements) for name in df.columns]
    collisions = sorted(name for name, count in Counter(names).items() if count > 1)
    if collisions:
        raise ValueError(f"Column names collide once cleaned: {collisions}")
    return df.toDF(*names)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark sorts NaN above all numbers and propagates it through sums."""
    float_cols = [
        (name, dtype) for name, dtype in df.dtypes if dtype in ("float", "double")
    ]
    cleaned = {
        name: nanvl(as_column(name), lit(None).cast(dtype))
        for name, dtype in float_cols
    }
    return df.withColumns(cleaned) if cleaned else df


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace non-finite doubles with null, since models cannot train on them."""
    double_cols = (name for name, dtype in df.dtypes if dtype == "double")
    return df.withColumns(
        {
            name: when(is_finite(as_column(name)), as_column(name))
            for name in double_cols
        }
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns by default)."""
    return df.filter(all_not_null(df.columns if columns is None else columns))


def fill_missing(df: DataFrame, columns: Sequence[str], value: float = 0) -> DataFrame:
    """Fill nulls in ``columns`` with ``value``."""
    return df.withColumns(
        {name: coalesce(as_column(name), lit(value)) for name in columns}
    )


def filter_at(df: DataFrame, timestamp: date, time_col: str = "ts") -> DataFrame:
    """Return the rows at exactly ``timestamp``."""
    return df.filter(as_column(time_col) == timestamp_ntz_lit(timestamp))


def filter_time_range(
    df: DataFrame, start: date, end: date, time_col: str = "ts"
) -> DataFrame:
    """Return the rows from ``start`` to ``end``, both inclusive."""
    return df.filter(
        as_column(time_col).between(timestamp_ntz_lit(start), timestamp_ntz_lit(end))
    )


def filter_window(
    df: DataFrame, start: date | None, end: date | None, time_col: str = "ts"
) -> DataFrame:
    """Return the rows from ``start`` (inclusive) to ``end`` (exclusive); ``None`` leaves that side unbounded."""
    if start is not None:
        df = df.filter(as_column(time_col) >= timestamp_ntz_lit(start))
    if end is not None:
        df = df.filter(as_column(time_col) < timestamp_ntz_lit(end))
    return df


def filter_day(df: DataFrame, day: date, time_col: str = "ts") -> DataFrame:
    """Return the rows for one calendar day."""
    return filter_window(df, day, day + DAY, time_col)


def deduplicate_by_arrival(
    df: DataFrame, keys: Sequence[str], arrival_cols: Sequence[str]
) -> DataFrame:
    """Keep the entire first row per key, ordered by ``arrival_cols``, and add the key's row count as ``copies``.

    ``arrival_cols`` must be unique within a key. Most keys occur once, so an aggregation would buffer and spill nearly
    all rows on both sides of its shuffle. Using a window instead shuffles the rows unaggregated and sorts them once.
    """
    sort_key = col(arrival_cols[0]) if len(arrival_cols) == 1 else struct(*arrival_cols)
    key_window = Window.partitionBy(*keys).orderBy(sort_key.asc_nulls_last())
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = df.withColumns(
        {
            "_place": row_number().over(key_window),
            "_copies": F.count("*").over(unbounded_window),
        }
    )
    value_exprs = [
        when(sort_key.isNotNull(), as_column(name)).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return ranked.filter(col("_place") == 1).select(
        *keys, *value_exprs, col("_copies").alias("copies")
    )
