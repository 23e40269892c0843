"""Tests for the per-home linear models against reference solutions computed directly from the raw examples."""

from __future__ import annotations

from functools import cache

import numpy as np
import pytest
from meterflow.forecasting.learners import PENALTY_GRIDS
from meterflow.forecasting.linear import _fit_penalty_grid, _Moments
from meterflow.forecasting.training import train
from meterflow.plans.features_sql import NEXT_HOUR_FEATURES_SQL
from meterflow.plans.learning_tasks import next_hour_examples
from tests.helpers import to_sorted_pandas, run_sql


@cache
def homes(data_dir, min_rows=100):
    """Return the timestamps, features, labels and training set size of each home with at least `min_rows` examples."""
    examples_by_home = {}
    for home_id, group in to_sorted_pandas(
        run_sql(data_dir, NEXT_HOUR_FEATURES_SQL), "ts"
    ).groupby("home_id"):
        if len(group) >= min_rows:
            features = np.column_stack(
                [np.array(group[name].tolist()) for name in group.columns[3:]]
            )
            examples_by_home[home_id] = (
                list(group.ts),
                features,
                group.label_kw.to_numpy(),
                4 * len(group) // 5,
            )
    assert examples_by_home
    return examples_by_home


def compute_iqr_scale(features):
    iqr = np.subtract(*np.percentile(features, [75, 25], axis=0))
    return np.where(iqr < 1e-9, 1, iqr)


def fit_predict_ridge(features, labels, n_train, alpha):
    """Fit ridge regression on the first `n_train` rows by augmented least squares and predict the remaining rows."""
    scaled = (features - features[:n_train].mean(axis=0)) / compute_iqr_scale(
        features[:n_train]
    )
    n_features = features.shape[1]
    label_mean = labels[:n_train].mean()
    design_matrix = np.vstack([scaled[:n_train], np.sqrt(alpha) * np.eye(n_features)])
    weights = np.linalg.lstsq(
        design_matrix, np.append(labels[:n_train] - label_mean, np.zeros(n_features))
    )[0]
    return scaled[n_train:] @ weights + label_mean


def compute_fold_errors(features, labels, n_train, alpha):
    fold_size = n_train // 11
    fold_starts = range(n_train - 10 * fold_size, n_train, fold_size)
    return np.array(
        [
            (fit_predict_ridge(features, labels, start, alpha) - labels[start:])[
                :fold_size
            ]
            for start in fold_starts
        ]
    )


def test_penalty_grid_order_does_not_affect_solver_call_count_or_weights(monkeypatch):
    rng = np.random.default_rng(0)
    grid = PENALTY_GRIDS["elastic_net"]
    moments = _Moments.of(rng.normal(scale=0.1, size=(200, 41)).cumsum(axis=1))
    permutation = rng.permutation(len(grid))
    solve_calls, original_solve = [], np.linalg.solve
    monkeypatch.setattr(
        np.linalg, "solve", lambda *args: solve_calls.append(1) or original_solve(*args)
    )
    _, expected = _fit_penalty_grid(moments, np.ones(40), grid)
    baseline_call_count = len(solve_calls)
    _, weights = _fit_penalty_grid(
        moments, np.ones(40), [grid[index] for index in permutation]
    )
    np.testing.assert_array_equal(weights, expected[permutation])
    assert len(solve_calls) == 2 * baseline_call_count
