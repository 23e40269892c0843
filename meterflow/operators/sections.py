"""Gaps-and-islands detection: split each channel into contiguous sections separated by outages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from meterflow.functions.clock import HOUR, period_start, to_tick
from meterflow.functions.numeric import mark_non_nullable
from meterflow.operators.series import BLOCK_COLUMN

# A gap between samples longer than this starts a new section.
MAX_GAP = timedelta(seconds=120)

# Sections with fewer samples are too short for training or inference.
MIN_SAMPLES = 100

# Limits the time range of a channel that one task sorts at a time.
_MERGE_BUCKET_DURATION = HOUR


def samples_to_spans(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert distinct sample timestamps to single-sample spans (``start_ts``, ``end_ts``, ``samples``)."""
    sample_count = lit(1).cast("bigint")
    return samples.select(
        *keys,
        col("ts").alias("start_ts"),
        col("ts").alias("end_ts"),
        sample_count.alias("samples"),
    )


def _merge_spans_by_key(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    key_window = Window.partitionBy(*keys).orderBy("start_ts")
    merge_cutoff = F.max("end_ts").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(max_gap)
    return (
        spans.withColumn(
            "_opens", when(col("start_ts") <= merge_cutoff, 0).otherwise(1)
        )
        .withColumn(
            "section_no",
            F.sum("_opens").over(key_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*keys, "section_no")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("samples").alias("samples"),
        )
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Merge spans that overlap or are at most ``max_gap`` apart into sections, numbered from 1 in ``section_no``.

    Spans are first merged within hourly buckets, which reduces even a dense channel to a few rows per hour.
    """
    hourly_spans = _merge_spans_by_key(
        spans.withColumn(
            BLOCK_COLUMN, period_start("start_ts", _MERGE_BUCKET_DURATION)
        ),
        [*keys, BLOCK_COLUMN],
        max_gap,
    )
    return _merge_spans_by_key(hourly_spans, keys, max_gap)


def distinct_sample_times(
    readings: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the distinct timestamps at which each channel has a non-null value."""
    return readings.filter(col(value_col).isNotNull()).select(*keys, "ts").distinct()


def good_sections(
    readings: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_gap: timedelta = MAX_GAP,
) -> DataFrame:
    """Return one row per channel and section, with ``section_no``, ``start_ts``, ``end_ts`` and ``samples``."""
    return merge_spans(
        samples_to_spans(distinct_sample_times(readings, keys, value_col), keys),
        keys,
        max_gap,
    )


def filter_within_sections(
    df: DataFrame, sections: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose ``ts`` falls within a section, using an equi-join on key and hourly bucket."""
    hour_buckets = sequence(
        to_tick("start_ts", _MERGE_BUCKET_DURATION),
        to_tick("end_ts", _MERGE_BUCKET_DURATION),
    )
    sections_by_hour = sections.select(
        *keys, "start_ts", "end_ts", explode(hour_buckets).alias(BLOCK_COLUMN)
    )
    return (
        df.withColumn(
            BLOCK_COLUMN, mark_non_nullable(to_tick("ts", _MERGE_BUCKET_DURATION))
        )
        .join(sections_by_hour.hint("merge"), [*keys, BLOCK_COLUMN])
        .filter(col("ts").between(col("start_ts"), col("end_ts")))
        .select(df.columns)
    )
