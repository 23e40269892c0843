"""Fixed-interval resampling, dense time grids and rollups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from meterflow.functions.clock import (
    DAY,
    period_start,
    tick_to_timestamp,
    to_tick,
    week_end,
)
from meterflow.functions.numeric import as_column, zero_if_null
from meterflow.operators.series import BLOCK_COLUMN, SeriesSpec, explode_spans


def _mean_aggregates(columns: Sequence[str]) -> list[Column]:
    return [avg(as_column(name)).alias(name) for name in columns]


def resample(
    df: DataFrame, series: SeriesSpec, aggregates: Sequence[Column], dense: bool = False
) -> DataFrame:
    """Aggregate raw rows onto the time grid of ``series``. Periods are left-closed and labelled by their start.

    With ``dense``, empty periods between a series' first and last row are included with null values. The same aggregation
    also computes each series' time range, which is exploded into the full grid, so the raw rows are scanned only once.
    """
    keys, time_col = series.keys, series.order
    bucketed = df.withColumn(time_col, period_start(time_col, series.every))
    if not dense:
        return bucketed.groupBy(*keys, time_col).agg(*aggregates)
    bounds = {"_first": F.min(time_col), "_last": F.max(time_col)}
    spans = (
        bucketed.withColumn("_period", col(time_col))
        .groupingSets([[*keys, "_period"], [*keys]], *keys, "_period")
        .agg(
            *(
                to_tick(bound, series.every).alias(name)
                for name, bound in bounds.items()
            ),
            *aggregates,
        )
    )
    is_period = col("_period").isNotNull()
    value_aggs = (
        F.max(when(is_period, as_column(name))).alias(name)
        for name in spans.columns[-len(aggregates) :]
    )
    grid = (
        explode_spans(spans, keys, "_first", "_last", time_col)
        .groupBy(*keys, BLOCK_COLUMN, time_col)
        .agg(*value_aggs)
    )
    return grid.withColumn(
        time_col, tick_to_timestamp(col(time_col), series.every)
    ).drop(BLOCK_COLUMN)


def resample_mean(
    df: DataFrame, series: SeriesSpec, columns: Sequence[str], dense: bool = False
) -> DataFrame:
    """Compute the mean of each column per series and period. Duplicate rows are included and nulls are ignored."""
    return resample(df, series, _mean_aggregates(columns), dense)


def daily_rollup(
    hourly: DataFrame, series: SeriesSpec, columns: Sequence[str], dense: bool = False
) -> DataFrame:
    """Average the hourly means per ``day``, so that every hour has equal weight regardless of its sample count."""
    daily = resample_mean(hourly, replace(series, every=DAY), columns, dense)
    return daily.select(
        *series.keys,
        col(series.order).cast("date").alias("day"),
        *map(as_column, columns),
    )


def weekly_summary(
    df: DataFrame, series: SeriesSpec, sum_cols: Sequence[str], mean_cols: Sequence[str]
) -> DataFrame:
    """Aggregate by Monday-to-Sunday week, labelled by its Sunday in ``week_end``.

    Each of ``sum_cols`` produces ``<name>_sum`` (zero if all values are null) and ``<name>_count``; ``mean_cols`` are
    averaged and keep their names.
    """
    totals = [
        zero_if_null(F.sum(as_column(name))).alias(f"{name}_sum") for name in sum_cols
    ]
    counts = [count(as_column(name)).alias(f"{name}_count") for name in sum_cols]
    by_week = df.groupBy(*series.keys, week_end(series.order).alias("week_end"))
    return by_week.agg(*totals, *counts, *_mean_aggregates(mean_cols))


def stitch_frequencies(
    df: DataFrame, series: SeriesSpec, columns: Sequence[str], cutover_col: str
) -> DataFrame:
    """Restore a single frequency for a meter whose sampling rate increased at the timestamp in ``cutover_col``.

    Rows up to and including the cutover are unchanged, as are series without a cutover. Later rows are downsampled to
    means on the grid of ``series``. A period that starts at or before the cutover is already covered by the
    low-frequency rows, so its values are left null.
    """
    is_after_cutover = coalesce(col(series.order) > col(cutover_col), lit(False))
    downsampled = resample(
        df.filter(is_after_cutover),
        series,
        [*_mean_aggregates(columns), F.max(cutover_col).alias(cutover_col)],
    )
    downsampled = downsampled.withColumns(
        {name: when(is_after_cutover, as_column(name)) for name in columns}
    )
    output_cols = [as_column(name) for name in (*series.keys, series.order, *columns)]
    return (
        df.filter(~is_after_cutover)
        .select(output_cols)
        .unionByName(downsampled.select(output_cols))
    )
