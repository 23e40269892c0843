"""Run-length encoded signals: each row's values apply to ``samples`` consecutive periods starting at ``ts``.

Processing cost scales with the number of value changes rather than the resolution of the time grid.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    explode,
    greatest,
    isnotnull,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from meterflow.functions.clock import tick_to_timestamp, to_tick
from meterflow.functions.numeric import floor_div
from meterflow.operators.sections import merge_spans
from meterflow.operators.series import BLOCK_COLUMN, Batches
from meterflow.runtime import get_block_rows, repartition_for_compute
from meterflow.tasks import extend_schema

_SAMPLES_PER_TASK = 500_000


def spans_to_runs(spans: DataFrame, every: timedelta) -> DataFrame:
    """Replace the ``first`` and ``last`` tick columns with ``ts`` and ``samples``."""
    run_exprs = {
        "ts": tick_to_timestamp(col("first"), every),
        "samples": col("last") - col("first") + 1,
    }
    return spans.withColumns(run_exprs).drop("first", "last")


def overlay_runs(
    runs: DataFrame, keys: Sequence[str], layers: Sequence[str], every: timedelta
) -> DataFrame:
    """Overlay the runs in each group, starting a new run at every input run boundary.

    Each run has values in a subset of the ``layers`` columns, and runs in the same layer must not overlap. In the result,
    a layer is null wherever none of its runs is active.
    """
    block_size = get_block_rows(runs)
    boundary = col("_edge")
    start_tick = to_tick("ts", every)
    spans = runs.select(
        *keys,
        *layers,
        start_tick.alias("_from"),
        (start_tick + col("samples")).alias("_until"),
    )
    block_ids = sequence(
        floor_div(col("_from"), block_size), floor_div(col("_until") - 1, block_size)
    )
    clipped_bounds = {
        "_from": greatest("_from", col(BLOCK_COLUMN) * block_size),
        "_until": least("_until", (col(BLOCK_COLUMN) + 1) * block_size),
    }
    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(boundary)

    def forward_fill(layer: str) -> Column:
        started_run = when(
            (boundary == col("_from")) & col(layer).isNotNull(), struct("_until", layer)
        )
        return (
            last(started_run, ignorenulls=True)
            .over(block_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias(layer)
        )

    segments = (
        repartition_for_compute(
            spans.withColumn(BLOCK_COLUMN, explode(block_ids)), *keys, BLOCK_COLUMN
        )
        .withColumns(clipped_bounds)
        .withColumn("_edge", explode(array("_from", "_until")))
        .select(
            *keys,
            boundary.alias("first"),
            (lead(boundary).over(block_window) - 1).alias("last"),
            *map(forward_fill, layers),
        )
        .withColumns(
            {
                layer: when(col(layer)["_until"] > col("first"), col(layer)[layer])
                for layer in layers
            }
        )
    )
    is_covered = array_contains(array(*map(isnotnull, layers)), True)
    return spans_to_runs(
        segments.filter((col("first") <= col("last")) & is_covered), every
    )


def merge_runs_into_sections(
    runs: DataFrame, keys: Sequence[str], every: timedelta
) -> DataFrame:
    """Merge each group's runs into gap-free sections, with the same schema as ``good_sections``."""
    end_ts = tick_to_timestamp(col("samples") - 1, every, col("ts")).alias("end_ts")
    return merge_spans(
        runs.select(*keys, col("ts").alias("start_ts"), end_ts, "samples"), keys, every
    )


def explode_runs(runs: DataFrame, keys: Sequence[str], every: timedelta) -> DataFrame:
    """Explode runs to one row per sample. Repartitions by group and day first, scaling partitions to the sample count."""
    (total_samples,) = runs.agg(zeroifnull(F.sum("samples"))).first()
    num_partitions = max(
        runs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_samples / _SAMPLES_PER_TASK),
    )
    return (
        runs.repartition(num_partitions, *keys, col("ts").cast("date"))
        .withColumn("_sample", explode(sequence(lit(0), col("samples") - 1)))
        .withColumn("ts", tick_to_timestamp(col("_sample"), every, col("ts")))
        .drop("_sample", "samples")
    )


def run_length_encode(samples: DataFrame, every: timedelta) -> DataFrame:
    """Collapse adjacent rows with consecutive ``ts`` and equal values in all other columns, without a shuffle.

    The result is correct for any row order, but time-ordered input produces the fewest runs.
    """
    value_cols = [name for name in samples.columns if name != "ts"]
    with_ticks = samples.select(*value_cols, to_tick("ts", every).alias("first"))

    def encode_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            *columns, ticks = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            is_boundary = np.any(
                [
                    np.diff(ticks) != 1,
                    *(column[1:] != column[:-1] for column in columns),
                ],
                axis=0,
            )
            yield batch.filter(np.append(True, is_boundary)).append_column(
                "last", ticks[np.append(is_boundary, True)]
            )

    return spans_to_runs(
        with_ticks.mapInArrow(
            encode_batches, extend_schema(with_ticks.schema, "last bigint")
        ),
        every,
    )
