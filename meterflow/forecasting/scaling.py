"""Robust scaling statistics: the exact median and interquartile range of every feature, per series and split."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_sort,
    col,
    collect_list,
    element_at,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    struct,
)
from pyspark.sql.types import StructType

from meterflow.forecasting.examples import Examples, FoldSplit
from meterflow.functions.numeric import EPSILON
from meterflow.runtime import get_block_rows, repartition_for_compute
from meterflow.tasks import to_matrix, extend_schema, build_table_from_records

# Multiplied by the rows per block to give the number of values a task holds.
_COLUMNS_PER_BLOCK = 512

_STATISTICS = ("center", "scale")
SCALER_COLS = (*_STATISTICS, "label_center")


def _sorted_quantile(sorted_values: np.ndarray, quantile: float) -> np.ndarray:
    """Return the interpolated quantile of each presorted row, avoiding the redundant search NumPy would do."""
    index, fraction = divmod((sorted_values.shape[1] - 1) * quantile, 1)
    low = sorted_values[:, int(index)]
    high = sorted_values[:, int(index) + (fraction > 0)]
    return (
        low + (high - low) * fraction
        if fraction < 0.5
        else high - (high - low) * (1 - fraction)
    )


def _compute_column_stats(
    values: np.ndarray, folds: np.ndarray, splits: Sequence[FoldSplit]
) -> list[dict]:
    """Compute each column's center and scale per split, sorting only once since filtering rows preserves order."""
    columns, records = values.T.copy(), []
    sort_idx = columns.argsort()
    sorted_values = np.take_along_axis(columns, sort_idx, axis=1).ravel()
    for split in splits:
        train_values = sorted_values.compress(
            np.isin(folds, split.trains_on).take(sort_idx.ravel())
        ).reshape(len(columns), -1)
        if train_values.size:
            train_values[np.isnan(train_values[:, -1])] = np.nan
            q25, center, q75 = (
                _sorted_quantile(train_values, quantile)
                for quantile in (0.25, 0.5, 0.75)
            )
            scale = np.where(q75 - q25 < EPSILON, 1.0, q75 - q25)
            records.append({"fit": split.fold, "center": center, "scale": scale})
    return records


def compute_series_scalers(
    values: np.ndarray, folds: np.ndarray, splits: Sequence[FoldSplit]
) -> list[dict]:
    """Compute the :func:`fit_scalers` rows for one series. ``values`` holds the features followed by the label."""
    return [
        record
        | {name: record[name][:-1] for name in _STATISTICS}
        | {"label_center": record["center"][-1]}
        for record in _compute_column_stats(values, folds, splits)
    ]


def fit_without_shuffle(
    examples: Examples,
    fit_fn: Callable[[np.ndarray, np.ndarray], list[dict]],
    schema: StructType,
) -> DataFrame:
    """Apply ``fit_fn`` to each short series' training values and folds within the series' existing partition."""
    keys, schema = list(examples.series.keys), schema.toNullable()

    def fit_series(table: pa.Table) -> pa.Table:
        values = np.column_stack([to_matrix(table["features"]), table["label"]])
        return build_table_from_records(
            table, keys, fit_fn(values, table["fold"].to_numpy()), schema
        )

    return (
        examples.training.select(*keys, "fold", "features", "label")
        .groupBy(keys)
        .applyInArrow(fit_series, schema)
    )


def fit_scalers(examples: Examples, splits: Sequence[FoldSplit]) -> DataFrame:
    """Fit a robust scaler per series and split (the ``fit`` column), using only that split's training rows.

    ``center`` and ``scale`` hold each feature's median and interquartile range, with a scale of 1 where that range
    is near zero. ``label_center`` is the median label.
    """
    short_series, long_series = examples.by_length()
    long_scalers_df = fit_scalers_by_column_block(long_series, splits)
    return long_scalers_df.union(
        fit_without_shuffle(
            short_series,
            lambda values, folds: compute_series_scalers(values, folds, splits),
            long_scalers_df.schema,
        )
    )


def fit_scalers_by_column_block(
    examples: Examples, splits: Sequence[FoldSplit]
) -> DataFrame:
    """Compute the :func:`fit_scalers` output for series of any length. Longer series get fewer columns per task."""
    keys = list(examples.series.keys)
    values = array_append("features", col("label"))
    values_per_task = get_block_rows(examples.rows) * _COLUMNS_PER_BLOCK
    block_width = greatest((values_per_task / col("n_rows")).cast("int"), lit(1))
    blocks_df = (
        examples.training.select(
            *keys, "fold", values.alias("values"), block_width.alias("width")
        )
        .withColumn("start", explode(sequence(lit(1), size("values"), "width")))
        .select(
            *keys, "start", "fold", F.slice("values", "start", "width").alias("values")
        )
    )
    fields = "fit int, " + ", ".join(f"{name} array<double>" for name in _STATISTICS)
    schema = extend_schema(blocks_df.select(*keys, "start").schema, fields)

    def compute_block_stats(block: pa.Table) -> pa.Table:
        records = _compute_column_stats(
            to_matrix(block["values"]), block["fold"].to_numpy(), splits
        )
        return build_table_from_records(block, [*keys, "start"], records, schema)

    def drop_label_stat(name: str) -> Column:
        return F.slice(name, 1, size(name) - 1).alias(name)

    sorted_blocks = array_sort(collect_list(struct("start", *_STATISTICS)))
    return (
        repartition_for_compute(blocks_df, *keys, "start")
        .groupBy(*keys, "start")
        .applyInArrow(compute_block_stats, schema)
        .groupBy(*keys, "fit")
        .agg(*(flatten(sorted_blocks[name]).alias(name) for name in _STATISTICS))
        .select(
            *keys,
            "fit",
            drop_label_stat("center"),
            drop_label_stat("scale"),
            element_at("center", -1).alias("label_center"),
        )
    )
