"""Per-series ridge, lasso and elastic net, with the penalty cross-validated on each series' own folds.

Each block of examples is reduced to per-fold means and cross-products. These are fixed-size sufficient statistics
for a linear fit and its squared error, so every fold and penalty is evaluated without another pass over the
examples. MLlib would fit one model per job, while a fleet needs millions. A short series' cross-products are larger
than its examples, so they stay in the task that reads the series and are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from meterflow.forecasting.examples import Examples, FoldSplit
from meterflow.forecasting.scaling import (
    fit_without_shuffle,
    fit_scalers_by_column_block,
    compute_series_scalers,
)
from meterflow.functions.numeric import dot, floor_div
from meterflow.operators.series import BLOCK_COLUMN
from meterflow.runtime import get_block_rows, repartition_for_compute
from meterflow.tasks import to_matrix, extend_schema, build_table_from_records

_MODEL_SCHEMA = (
    "struct<alpha: double, l1_ratio: double, intercept: double, weights: array<double>>"
)
_MOMENTS_SCHEMA = "fold int, count bigint, mean array<double>, upper_products binary"

# Added to the unit variances so that a fit with more features than examples still has a unique solution.
_JITTER = 1e-11

# Gradients that exceed their L1 penalty by less than this relative tolerance are treated as rounding error.
_OPTIMALITY_TOL = 1e-7


@dataclass(frozen=True)
class Penalty:
    """A regularization penalty on the weights ``w`` of the robustly scaled features. The intercept is not penalized.

    Without ``l1_ratio``, the objective is ridge: the sum of squared errors plus ``alpha * sum(w ** 2)``. Otherwise it
    is half the mean squared error plus ``alpha * (l1_ratio * sum(abs(w)) + (1 - l1_ratio) * sum(w ** 2) / 2)``.
    """

    alpha: float
    l1_ratio: float | None = None

    def strengths(self, n_rows: int) -> tuple[float, float]:
        """Return the L1 and L2 strengths, scaled for a loss of half the mean squared error."""
        if self.l1_ratio is None:
            return 0.0, self.alpha / n_rows
        return self.alpha * self.l1_ratio, self.alpha * (1 - self.l1_ratio)


class _Moments(NamedTuple):
    """Row count, means and centered cross-products of the features and the label (last column)."""

    count: int
    mean: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> _Moments:
        mean = values.mean(axis=0)
        centered = values - mean
        return cls(len(values), mean, centered.T @ centered)

    @classmethod
    def from_record(cls, record: Mapping) -> _Moments:
        n_cols = len(record["mean"])
        upper_mask = np.tri(n_cols, dtype=bool).T
        products = np.empty((n_cols, n_cols))
        products[upper_mask] = products.T[upper_mask] = np.frombuffer(
            record["upper_products"]
        )
        return cls(record["count"], np.array(record["mean"]), products)

    def as_record(self) -> dict:
        upper_mask = np.tri(len(self.mean), dtype=bool).T
        return {
            "count": self.count,
            "mean": self.mean,
            "upper_products": self.products[upper_mask].tobytes(),
        }

    @classmethod
    def pool(cls, parts: Sequence[_Moments]) -> _Moments:
        counts = np.array([part.count for part in parts])
        means = np.array([part.mean for part in parts])
        mean = counts @ means / counts.sum()
        between_scatter = (means - mean).T * counts @ (means - mean)
        return cls(
            int(counts.sum()),
            mean,
            sum(part.products for part in parts) + between_scatter,
        )

    def squared_errors(self, intercepts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return each model's mean squared error on the rows summarized by these moments."""
        residual_coefs = np.column_stack([weights, -np.ones(len(weights))])
        return (residual_coefs @ self.products * residual_coefs).sum(
            axis=1
        ) / self.count + (residual_coefs @ self.mean + intercepts) ** 2


def _solve_active_set(
    hessian: np.ndarray, rhs: np.ndarray, l1: np.ndarray, initial_weights: np.ndarray
) -> np.ndarray:
    """Minimize ``w @ hessian @ w / 2 - rhs @ w + l1 @ abs(w)`` exactly with an active-set method.

    Coordinate descent would converge slowly because consecutive lags are nearly collinear and the penalties are small.
    """
    weights = initial_weights.copy()
    signs = np.sign(initial_weights)
    visited = set()
    while True:
        (active,) = signs.nonzero()
        candidate = np.linalg.solve(
            hessian.take(active, 0).take(active, 1), (rhs - l1 * signs)[active]
        )
        (sign_changes,) = (candidate * signs[active] < 0).nonzero()
        if len(sign_changes):
            current = weights[active]
            step_sizes = current[sign_changes] / (current - candidate)[sign_changes]
            step_size = step_sizes.min()
            weights[active] = current + step_size * (candidate - current)
            leaving = active[sign_changes[step_sizes == step_size]]
            weights[leaving] = signs[leaving] = 0
            continue
        weights[active] = candidate
        neg_gradient = rhs - hessian @ weights
        neg_gradient[active] = 0
        (entering,) = (np.abs(neg_gradient) > l1 * (1 + _OPTIMALITY_TOL)).nonzero()
        if not len(entering) or signs.tobytes() in visited:
            return weights
        visited.add(signs.tobytes())
        signs[entering] = np.sign(neg_gradient[entering])


def _fit_penalty_grid(
    moments: _Moments, scale: np.ndarray, penalties: Sequence[Penalty]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each penalty on standardized features and return the intercepts and weights in the original units."""
    covariance = moments.products / moments.count
    std = np.maximum(np.sqrt(np.diag(covariance)[:-1]), 1e-9 * scale)
    correlation = covariance[:-1, :-1] / np.outer(std, std)
    rhs = covariance[:-1, -1] / std
    strengths = [penalty.strengths(moments.count) for penalty in penalties]
    squared_scale = (scale / std) ** 2
    hessian = correlation.copy()
    weights = np.empty((len(penalties), len(std)))
    solution = np.zeros(len(std))
    # Warm-start from the solution for the next stronger penalty, where most signs are already correct.
    for index in sorted(range(len(penalties)), key=strengths.__getitem__, reverse=True):
        l1, l2 = strengths[index]
        hessian.flat[:: len(std) + 1] = correlation.diagonal() + np.maximum(
            l2 * squared_scale, _JITTER
        )
        if l1:
            solution = _solve_active_set(hessian, rhs, l1 * scale / std, solution)
        else:
            solution = np.linalg.solve(hessian, rhs)
        weights[index] = solution / std
    return moments.mean[-1] - weights @ moments.mean[:-1], weights


def _compute_fold_moments(examples: Examples) -> DataFrame:
    keys = list(examples.series.keys)
    schema = extend_schema(examples.rows.select(keys).schema, _MOMENTS_SCHEMA)
    block_id = floor_div(col("row_no"), get_block_rows(examples.rows)).alias(
        BLOCK_COLUMN
    )
    blocks_df = examples.training.select(*keys, block_id, "fold", "features", "label")

    def aggregate_block(table: pa.Table) -> pa.Table:
        values = np.column_stack([to_matrix(table["features"]), table["label"]])
        folds = table["fold"].to_numpy()
        records = [
            {"fold": fold, **_Moments.of(values[folds == fold]).as_record()}
            for fold in np.unique(folds)
        ]
        return build_table_from_records(table, keys, records, schema)

    return (
        repartition_for_compute(blocks_df, *keys, BLOCK_COLUMN)
        .groupBy(*keys, BLOCK_COLUMN)
        .applyInArrow(aggregate_block, schema)
    )


def fit_linear(
    examples: Examples,
    grids: Mapping[str, Sequence[Penalty]],
    splits: Sequence[FoldSplit],
) -> DataFrame:
    """Fit linear models and return the :func:`fit_scalers` output plus one model struct column per named grid.

    Each split selects the penalty with the lowest squared error on the validation folds within its training set, so
    an expanding-window fold is tuned only on past data. If there are no such folds, the grid's first penalty is used.
    """
    keys = list(examples.series.keys)
    validation_splits = examples.validation_fits
    all_splits = list(dict.fromkeys([*validation_splits, *splits]))
    short_series, long_series = examples.by_length()
    scalers_df = fit_scalers_by_column_block(long_series, all_splits)
    schema = extend_schema(
        scalers_df.schema, ", ".join(f"{name} {_MODEL_SCHEMA}" for name in grids)
    )

    def fit_from_moments(
        fold_moments: Mapping[int, _Moments], scaler_rows: Sequence[dict]
    ) -> list[dict]:
        records = {record["fit"]: record for record in scaler_rows}
        trainable = [split for split in all_splits if split.fold in records]
        train_moments = {
            split: _Moments.pool(
                [fold_moments[fold] for fold in split.trains_on if fold in fold_moments]
            )
            for split in trainable
        }

        for name, grid in grids.items():
            models = {
                split: _fit_penalty_grid(
                    train_moments[split], np.array(records[split.fold]["scale"]), grid
                )
                for split in trainable
            }
            eval_splits = [
                split
                for split in validation_splits
                if split in models and split.fold in fold_moments
            ]
            errors = {
                split.fold: fold_moments[split.fold].squared_errors(*models[split])
                for split in eval_splits
            }
            for split, (intercepts, weights) in models.items():
                best = np.argmin(sum(errors.get(fold, 0) for fold in split.trains_on))
                records[split.fold][name] = vars(grid[best]) | {
                    "intercept": intercepts[best],
                    "weights": weights[best],
                }
        return [records[split.fold] for split in splits if split.fold in records]

    def fit_from_rows(values: np.ndarray, folds: np.ndarray) -> list[dict]:
        fold_moments = {
            fold: _Moments.of(values[folds == fold])
            for fold in np.unique(folds).tolist()
        }
        return fit_from_moments(
            fold_moments, compute_series_scalers(values, folds, all_splits)
        )

    def fit_from_blocks(moments_table: pa.Table, scalers_table: pa.Table) -> pa.Table:
        block_moments = defaultdict(list)
        for record in moments_table.to_pylist():
            block_moments[record["fold"]].append(_Moments.from_record(record))
        fold_moments = {
            fold: _Moments.pool(blocks) for fold, blocks in block_moments.items()
        }
        return build_table_from_records(
            moments_table,
            keys,
            fit_from_moments(fold_moments, scalers_table.to_pylist()),
            schema,
        )

    cogrouped = (
        repartition_for_compute(_compute_fold_moments(long_series), *keys)
        .groupBy(keys)
        .cogroup(repartition_for_compute(scalers_df, *keys).groupBy(keys))
    )
    return cogrouped.applyInArrow(fit_from_blocks, schema).union(
        fit_without_shuffle(short_series, fit_from_rows, schema)
    )


def linear_prediction(model_col: str) -> Column:
    """Return the prediction for ``features`` using a model column produced by :func:`fit_linear`."""
    return col(model_col).intercept + dot("features", col(model_col).weights)
