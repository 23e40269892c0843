"""Ordered operations on series of any length.

A window partitioned only by the series key sends a whole series to one task. These operators first split each
series into blocks to handle skew, so a meter that accounts for much of the table is still spread across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
)
from pyspark.sql.types import StructType

from meterflow.functions.clock import to_tick
from meterflow.functions.numeric import floor_div, mark_non_nullable
from meterflow.runtime import get_block_rows, repartition_for_compute

BLOCK_COLUMN = "_block"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SeriesSpec:
    """The key and ordering columns that define the series in a table.

    Rows with equal ``keys`` form one series, and ``order`` is unique within it; neither is ever null.
    ``order`` is an integer step or, if ``every`` is given, a timestamp on a grid with that interval.
    """

    keys: tuple[str, ...]
    order: str
    every: timedelta | None = None

    @property
    def position(self) -> Column:
        """The ordering column as an integer index that increases by one per step."""
        return (
            col(self.order) if self.every is None else to_tick(self.order, self.every)
        )

    @property
    def by_row(self) -> SeriesSpec:
        """The same series ordered by ``row_no`` from :func:`add_row_numbers`, which has no gaps."""
        return SeriesSpec(self.keys, "row_no")


def add_running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None,
    weight: Column | None = None,
) -> DataFrame:
    """Add ``row_no``, the running row count within each series, and ``n_rows``, the series total.

    ``block`` must be non-decreasing in ``order``. Rows are counted within their block, so only the block sizes
    of a series go to a single task. Each row counts ``weight`` times. Without a ``block``, each series is counted in
    one task, which needs no shuffle if the rows are already partitioned by ``keys``.
    """
    if block is None:
        row_count = F.sum(lit(1) if weight is None else weight)
        series_window = Window.partitionBy(*keys).orderBy(*order)
        full_window = series_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_window = series_window.rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumns(
            {
                "row_no": row_count.over(running_window),
                "n_rows": row_count.over(full_window),
            }
        )
    blocked_df = df.withColumn(BLOCK_COLUMN, mark_non_nullable(block))
    block_sizes = blocked_df.groupBy(*keys, BLOCK_COLUMN).agg(
        F.sum(lit(1) if weight is None else weight).alias("_size")
    )
    offset_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    total_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = block_sizes.select(
        *keys,
        BLOCK_COLUMN,
        (F.sum("_size").over(offset_window) - col("_size")).alias("_offset"),
        F.sum("_size").over(total_window).alias("n_rows"),
    )
    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order)
    block_row_no = (
        row_number().over(block_window)
        if weight is None
        else F.sum(weight).over(block_window)
    )
    # The window leaves the rows partitioned and sorted for a sort-merge join, so the join shuffles only the offsets.
    return (
        blocked_df.drop("n_rows")
        .withColumn("row_no", block_row_no)
        .join(offsets.hint("merge"), [*keys, BLOCK_COLUMN])
        .withColumn("row_no", col("_offset") + col("row_no"))
        .drop(BLOCK_COLUMN, "_offset")
    )


def add_row_numbers(
    df: DataFrame, series: SeriesSpec, in_blocks: bool = True
) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each series, and ``n_rows``, the series length."""
    block = floor_div(series.position, get_block_rows(df)) if in_blocks else None
    return add_running_count(df, series.keys, [series.order], block)


def apply_window_in_blocks(
    df: DataFrame,
    series: SeriesSpec,
    window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Apply window functions that look at most ``before`` steps back and ``after`` steps ahead.

    Each block is padded with that many steps from adjacent blocks, ``window_fn`` adds columns using the given window,
    and the padding rows are then dropped. The result is equivalent to a single window over the whole series.
    """
    block_size = max(get_block_rows(df), before + after)
    position = col("_position")
    block_ids = sequence(
        floor_div(position - after, block_size),
        floor_div(position + before, block_size),
    )
    padded_df = df.withColumn("_position", series.position).withColumn(
        BLOCK_COLUMN, explode(block_ids)
    )
    windowed_df = window_fn(
        padded_df, Window.partitionBy(*series.keys, BLOCK_COLUMN).orderBy("_position")
    )
    return windowed_df.filter(
        col(BLOCK_COLUMN) == floor_div(position, block_size)
    ).drop(BLOCK_COLUMN, "_position")


def explode_spans(
    spans: DataFrame, keys: Sequence[str], start_col: str, end_col: str, step_col: str
) -> DataFrame:
    """Explode each span into one row per ``step_col`` value from ``start_col`` to ``end_col``, inclusive.

    Spans are split into blocks and shuffled before they are exploded, so no task generates a whole series and grouping
    the result by the keys, ``BLOCK_COLUMN`` and step needs no shuffle.
    """
    block_size = get_block_rows(spans)
    block_ids = sequence(
        floor_div(col(start_col), block_size), floor_div(col(end_col), block_size)
    )
    steps = sequence(
        greatest(start_col, col(BLOCK_COLUMN) * block_size),
        least(end_col, (col(BLOCK_COLUMN) + 1) * block_size - 1),
    )
    return repartition_for_compute(
        spans.withColumn(BLOCK_COLUMN, explode(block_ids)), *keys, BLOCK_COLUMN
    ).withColumn(step_col, explode(steps))


def scan_series(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    scan_fn: Callable[[Batches], Batches],
    schema: StructType,
) -> DataFrame:
    """Run a recurrence that cannot be split into blocks because each step depends on all previous steps.

    ``scan_fn`` receives one series as an ordered stream of Arrow batches. Spark does the sorting and spills to disk
    as needed, so memory use does not grow with the series length.
    """

    def split_batches_by_key(
        batches: Batches,
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
            key_changes = np.flatnonzero(
                np.any([column[1:] != column[:-1] for column in key_columns], axis=0)
            )
            for start, end in pairwise([0, *(key_changes + 1), len(batch)]):
                yield tuple(column[start] for column in key_columns), batch.slice(
                    start, end - start
                )

    def scan_partition(batches: Batches) -> Batches:
        for _, series_batches in groupby(
            split_batches_by_key(batches), key=lambda keyed_batch: keyed_batch[0]
        ):
            yield from scan_fn(batch for _, batch in series_batches)

    return (
        repartition_for_compute(df, *keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(scan_partition, schema)
    )
