"""Per-series training, validation and test splits, with robust scaling and a persistence baseline."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from meterflow.functions.metrics import mean_absolute_error
from meterflow.functions.numeric import EPSILON, floor_div
from meterflow.operators.joins import join_dimension
from meterflow.operators.ranking import exact_quantiles
from meterflow.operators.series import (
    SeriesSpec,
    add_row_numbers,
    apply_window_in_blocks,
    add_running_count,
)

# Fold index for the earliest rows of a series, which are in every expanding fold's training set and in no test set.
INITIAL_TRAIN_FOLD = -1


def training_row_count(test_share: float) -> Column:
    """Return ``n_rows`` minus the ``ceil(n_rows * test_share)`` holdout rows, using exact arithmetic."""
    train_share = 1 - Fraction(test_share).limit_denominator(1_000_000)
    return floor_div(col("n_rows") * train_share.numerator, train_share.denominator)


def chronological_split(
    df: DataFrame, series: SeriesSpec, test_share: float = 0.2
) -> DataFrame:
    """Add row numbers and ``split``: ``test`` for the last ``test_share`` of each series, otherwise ``train``."""
    split = when(col("row_no") > training_row_count(test_share), "test").otherwise(
        "train"
    )
    return add_row_numbers(df, series).withColumn("split", split)


def expanding_fold(n_rows: Column, folds: int) -> Column:
    """Return the 0-based test fold of ``row_no`` in an expanding-window split of ``n_rows`` rows.

    Each fold tests ``n_rows // (folds + 1)`` consecutive rows, and the last ends at the end of the series. Each trains
    on all earlier rows, i.e. those with a lower fold index; rows before fold 0 get :data:`INITIAL_TRAIN_FOLD`.
    """
    fold_size = floor_div(n_rows, folds + 1)
    test_row_no = col("row_no") - (n_rows - folds * fold_size)
    return (
        when(test_row_no > 0, floor(try_divide(test_row_no - 1, fold_size)))
        .otherwise(INITIAL_TRAIN_FOLD)
        .cast("int")
    )


def expanding_folds(df: DataFrame, series: SeriesSpec, folds: int = 10) -> DataFrame:
    """Return the sizes and bounds of each series' expanding folds, omitting series too short to fill them."""
    fold_stats = (
        add_row_numbers(df, series)
        .groupBy(*series.keys, expanding_fold(col("n_rows"), folds).alias("fold"))
        .agg(
            (F.min("row_no") - 1).alias("train_rows"),
            count("*").alias("test_rows"),
            F.min(series.order).alias("test_start"),
            F.max(series.order).alias("test_end"),
        )
    )
    train_end = F.lag("test_end").over(Window.partitionBy(*series.keys).orderBy("fold"))
    return fold_stats.select(
        *series.keys,
        "fold",
        "train_rows",
        "test_rows",
        train_end.alias("train_end"),
        "test_start",
        "test_end",
    ).filter(col("fold") != INITIAL_TRAIN_FOLD)


def shuffled_folds(
    df: DataFrame,
    series: SeriesSpec,
    folds: int = 10,
    seed: int = 42,
    in_blocks: bool = True,
) -> DataFrame:
    """Add a balanced, 0-based random ``fold`` that depends only on the seed and the series' own keys and steps."""
    hashed_df = df.withColumn("_draw", xxhash64(lit(seed), *series.keys, series.order))
    hash_prefix = shiftright("_draw", 58) if in_blocks else None
    numbered_df = add_running_count(
        hashed_df, series.keys, ["_draw", series.order], hash_prefix
    )
    return numbered_df.withColumn(
        "fold", ((col("row_no") - 1) % folds).cast("int")
    ).drop("_draw")


def robust_divisor(iqr: Column) -> Column:
    """Return the interquartile range, or 1 if it is near zero."""
    return when(iqr < EPSILON, 1.0).otherwise(iqr)


def median_and_iqr(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` and interquartile range ``iqr`` of each group."""
    quartiles = exact_quantiles(
        df, keys, value_col, {"q25": 0.25, "median": 0.5, "q75": 0.75}
    )
    return quartiles.select(*keys, "median", (col("q75") - col("q25")).alias("iqr"))


def robust_scale(
    df: DataFrame, series: SeriesSpec, value_col: str, is_training: Column
) -> DataFrame:
    """Add ``scaled`` as ``(value - median) / iqr``, with both statistics computed on the series' training rows.

    Series without training rows are dropped.
    """
    train_stats = median_and_iqr(df.filter(is_training), series.keys, value_col)
    scaled = (col(value_col) - col("median")) / robust_divisor(col("iqr"))
    return join_dimension(df, train_stats, series.keys, series.order).withColumn(
        "scaled", scaled
    )


def add_persistence_forecast(
    numbered_df: DataFrame, series: SeriesSpec, value_col: str, lag: int = 2
) -> DataFrame:
    """Add ``baseline``, a naive forecast equal to the value ``lag`` rows earlier."""
    return apply_window_in_blocks(
        numbered_df,
        series.by_row,
        lambda df, window: df.withColumn(
            "baseline", F.lag(value_col, lag).over(window)
        ),
        before=lag,
    )


def persistence_baseline(
    df: DataFrame,
    series: SeriesSpec,
    value_col: str,
    lag: int = 2,
    test_share: float = 0.2,
) -> DataFrame:
    """Return ``n_test`` and the ``mae`` of the naive forecast on each series' test split."""
    forecast = add_persistence_forecast(
        chronological_split(df, series, test_share), series, value_col, lag
    )
    return (
        forecast.filter((col("split") == "test") & col("baseline").isNotNull())
        .groupBy(*series.keys)
        .agg(
            count("*").alias("n_test"),
            mean_absolute_error("baseline", value_col).alias("mae"),
        )
    )
