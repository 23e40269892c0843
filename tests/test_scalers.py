"""Tests for computing scaler medians and interquartile ranges within a task."""

from __future__ import annotations

import numpy as np
import pytest

from meterflow.forecasting.examples import FoldSplit
from meterflow.forecasting.scaling import compute_series_scalers


@pytest.mark.parametrize("n_rows", [1, 2, 3, 4, 5, 100, 101, 102, 103])
def test_quartiles_use_sorted_values_without_calling_np_quantile(n_rows, monkeypatch):
    values = np.random.default_rng(n_rows).normal(size=(n_rows, 6))
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75], axis=0)
    monkeypatch.setattr(np, "quantile", lambda *_, **__: pytest.fail("searched again"))
    (scaler,) = compute_series_scalers(
        values, np.zeros(n_rows, int), [FoldSplit(1, (0,))]
    )
    np.testing.assert_array_equal([*scaler["center"], scaler["label_center"]], median)
    np.testing.assert_array_equal(scaler["scale"], (q3 - q1)[:-1] if n_rows > 1 else 1)


def test_all_fits_share_one_sort():
    sorted_shapes = []

    class ArgsortSpy(np.ndarray):
        def argsort(self, *args, **kwargs):
            sorted_shapes.append(self.shape)
            return np.asarray(self).argsort(*args, **kwargs)

    values = np.random.default_rng(0).normal(size=(90, 4))
    folds = np.arange(90) % 5
    splits = [FoldSplit(fold, tuple(range(fold))) for fold in range(5)]
    scalers = compute_series_scalers(values.view(ArgsortSpy), folds, splits)
    assert sorted_shapes == [(4, 90)] and [scaler["fit"] for scaler in scalers] == [
        1,
        2,
        3,
        4,
    ]
    for scaler in scalers:
        np.testing.assert_allclose(
            scaler["center"], np.median(values[folds < scaler["fit"], :-1], axis=0)
        )
