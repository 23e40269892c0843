"""Lag features and labels for supervised learning on time series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lag,
    lead,
    lit,
    pmod,
    reverse,
    struct,
    when,
)

from meterflow.functions.numeric import all_not_null, as_column, floor_div
from meterflow.operators.series import SeriesSpec, apply_window_in_blocks


def add_lag_features(
    df: DataFrame,
    series: SeriesSpec,
    lags: Mapping[str, str],
    depth: int,
    period: int = 1,
    leads: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add lag feature arrays, dropping rows with an incomplete history.

    ``lags`` maps each output array column to its source column. Each array holds the values at lags of 0 to
    ``depth - 1`` periods, newest first. A period is ``period`` steps, so 24 on an hourly series gives the same hour on
    previous days. ``leads`` likewise adds the next period's values, null if missing, in the same shuffle.

    Steps are defined by ``series``: lags on a time grid never cross a gap, while lags over ``series.by_row``
    count rows and ignore gaps.
    """
    cycle = col("_cycle")
    current_values = array(*map(as_column, lags.values()))
    fields = (current_values[index].alias(f"_{index}") for index in range(len(lags)))
    with_cycles = df.withColumns(
        {
            "_phase": pmod(series.position, lit(period)),
            "_cycle": floor_div(series.position, period),
            "_now": when(all_not_null(lags.values()), struct(*fields)),
        }
    )
    lag_cols = [f"_back_{offset}" for offset in range(depth)]

    def add_shifted_columns(block_df: DataFrame, window: WindowSpec) -> DataFrame:
        columns = {
            name: lag("_now", offset).over(window)
            for offset, name in enumerate(lag_cols)
        }
        columns["_unbroken"] = lag(cycle, depth - 1).over(window) == cycle - (depth - 1)
        has_next = lead(cycle).over(window) == cycle + 1
        for name, source in (leads or {}).items():
            columns[name] = when(has_next, lead(as_column(source)).over(window))
        return block_df.withColumns(columns)

    shifted = apply_window_in_blocks(
        with_cycles,
        SeriesSpec((*series.keys, "_phase"), "_cycle"),
        add_shifted_columns,
        depth - 1,
        1,
    )
    # Extracting a field from an array of structs compiles to one loop, whereas a lambda would be interpreted. Reversing
    # stops the optimizer from inlining every element, which would generate a method too large for the JVM to compile.
    newest_first = reverse(array(*reversed(lag_cols)))
    complete = shifted.filter(col("_unbroken") & all_not_null(lag_cols)).withColumn(
        "_history", newest_first
    )
    lag_arrays = [
        col("_history")[f"_{index}"].alias(name) for index, name in enumerate(lags)
    ]
    return complete.select(*map(as_column, [*df.columns, *(leads or {})]), *lag_arrays)


def add_lead_target(
    df: DataFrame,
    series: SeriesSpec,
    source_col: str,
    horizon: int,
    label_col: str = "label",
) -> DataFrame:
    """Add the value of ``source_col`` from ``horizon`` steps ahead as ``label_col``; null where that step has no row."""
    return add_lag_features(
        df, series, {}, depth=1, period=horizon, leads={label_col: source_col}
    )


def assemble_features(
    scalar_cols: Sequence[str | Column], array_cols: Sequence[str] = ()
) -> Column:
    """Concatenate the scalar features, followed by the array features, into one array of doubles."""
    return concat(
        array(*(as_column(column).cast("double") for column in scalar_cols)),
        *array_cols,
    )
