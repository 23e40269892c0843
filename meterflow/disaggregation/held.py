"""Forward-filled signals on a grid finer than the meters' sampling interval.

Each channel is stored as constant-value spans of ticks. Channels are ranked on these spans, and the top ones are
overlaid.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    when,
)

from meterflow.disaggregation.signals import BUILDING_KEYS, CHANNEL_KEYS, TOP_SUBMETERS
from meterflow.functions.clock import EPOCH, as_datetime
from meterflow.functions.numeric import total, zero_if_null
from meterflow.operators.joins import join_dimension
from meterflow.operators.ranking import top_k
from meterflow.operators.runs import spans_to_runs, overlay_runs
from meterflow.operators.sections import MAX_GAP
from meterflow.operators.series import SeriesSpec, apply_window_in_blocks
from meterflow.runtime import materialize


def forward_fill_spans(
    means: DataFrame, every: timedelta, max_age: timedelta = MAX_GAP
) -> DataFrame:
    """Forward-fill each channel's ``watts`` for up to ``max_age``, as spans from tick ``first`` to tick ``last``."""
    series = SeriesSpec(CHANNEL_KEYS, "ts", every)
    max_fill_ticks = max_age // every

    def add_span_end(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "last", least(lead("first").over(window) - 1, col("first") + max_fill_ticks)
        )

    spans = apply_window_in_blocks(
        means.withColumn("first", series.position),
        series,
        add_span_end,
        after=max_fill_ticks,
    )
    return spans.select(*CHANNEL_KEYS, "first", "last", "watts")


def build_signal_runs(
    means: DataFrame,
    targets: DataFrame,
    every: timedelta,
    cutoff: date,
    k: int = TOP_SUBMETERS,
) -> DataFrame:
    """Build per-building runs of ``input_watts`` (sum of the top ``k`` submeters) and the target's ``target_watts``.

    ``means`` contains the submeters' mean power per tick. Submeters are ranked by the sum of their forward-filled
    values, separately before and after the cutoff.
    """
    spans = materialize(
        _split_at_cutoff(forward_fill_spans(means, every), every, cutoff), "spans"
    )
    total_watts = F.round(
        F.sum(col("watts") * (col("last") - col("first") + 1)), 3
    ).alias("total")
    split_keys = [*CHANNEL_KEYS, "is_test"]
    top_meters = top_k(
        spans.groupBy(split_keys).agg(total_watts),
        [*BUILDING_KEYS, "is_test"],
        [desc("total"), "meter_no"],
        k,
    )
    rank_cols = {
        f"watts_{rank}": when(col("place") == rank, col("watts"))
        for rank in range(1, k + 1)
    }
    inputs = join_dimension(
        spans,
        materialize(top_meters.select(*split_keys, "place"), "largest"),
        split_keys,
        "first",
    ).drop("meter_no")
    all_spans = inputs.withColumns(rank_cols).unionByName(
        join_dimension(spans, targets, CHANNEL_KEYS, "first").withColumnRenamed(
            "watts", "target_watts"
        ),
        allowMissingColumns=True,
    )
    input_watts = when(
        coalesce(*rank_cols).isNotNull(),
        total([zero_if_null(name) for name in rank_cols]),
    )
    return overlay_runs(
        spans_to_runs(all_spans, every),
        BUILDING_KEYS,
        [*rank_cols, "meter_no", "target_watts"],
        every,
    ).select(
        *BUILDING_KEYS,
        "ts",
        "samples",
        input_watts.alias("input_watts"),
        "meter_no",
        "target_watts",
    )


def _split_at_cutoff(spans: DataFrame, every: timedelta, cutoff: date) -> DataFrame:
    """Split spans that cross the cutoff and flag those on or after it as ``is_test``."""
    first_test_tick = math.ceil((as_datetime(cutoff) - EPOCH) / every)
    is_test = col("is_test")
    bounds = {
        "first": greatest("first", when(is_test, first_test_tick)),
        "last": least("last", when(~is_test, first_test_tick - 1)),
    }
    return (
        spans.withColumn("is_test", explode(lit([False, True])))
        .withColumns(bounds)
        .filter("first <= last")
    )
