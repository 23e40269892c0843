"""Tests for forests grown as top-level trees plus subtrees: splits against exhaustive search, and shuffle volume."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, rand, sin

from meterflow.forecasting import branches
from meterflow.forecasting.branches import GrowthParams, predict_by_leaf_size
from meterflow.forecasting.learners import (
    RAW_FEATURES_COL,
    VALIDATION_COL,
    make_pooled_learner,
)
from tests.helpers import shuffled


def fit_by_exhaustive_search(bins, labels, min_leaf_size):
    split_masks = [
        column <= threshold for column in bins.T for threshold in np.unique(column)
    ]
    split_masks = [
        left
        for left in split_masks
        if min_leaf_size <= left.sum() <= len(left) - min_leaf_size
    ]
    predictions = np.full(len(labels), labels.mean())
    if split_masks:
        left = min(
            split_masks,
            key=lambda left: sum(
                labels[mask].var() * mask.sum() for mask in (left, ~left)
            ),
        )
        for mask in (left, ~left):
            predictions[mask] = fit_by_exhaustive_search(
                bins[mask], labels[mask], min_leaf_size
            )
    return predictions


def test_subtree_selects_best_split_at_every_node():
    rng = np.random.default_rng(0)
    bins = rng.integers(8, size=(300, 4), dtype=np.uint8)
    labels = np.sin(bins[:, 0].astype(float)) + rng.normal(size=300)
    subtree = GrowthParams(
        n_bins=8, n_candidates=4, smallest_leaf=5, max_depth=30, bootstrap=False
    ).grow(bins, labels, rng)
    coarse_predictions, fine_predictions = predict_by_leaf_size(
        subtree, bins, [300, 5]
    ).T
    np.testing.assert_allclose(
        fine_predictions, fit_by_exhaustive_search(bins, labels, 5)
    )
    np.testing.assert_allclose(coarse_predictions, labels.mean())


@pytest.mark.parametrize("name", ["bagging", "extra_trees"])
def test_deep_forest_shuffles_input_about_once_per_tree(spark, name):
    feature_cols = [rand(seed) for seed in range(12)]
    label = sin(9 * feature_cols[0]) + sin(9 * feature_cols[1])
    columns = {
        RAW_FEATURES_COL: array_to_vector(array(*feature_cols)),
        "label": label,
        VALIDATION_COL: col("id") % 7 == 1,
    }
    df = spark.range(6000, numPartitions=8).withColumns(columns)
    models = []
    _, shuffled_bytes = shuffled(
        spark, lambda: models.append(make_pooled_learner(name).fit(df))
    )
    assert shuffled_bytes < 10 * 6000 * 12 * 8
    assert (
        models[0]
        .transform(df)
        .agg(avg(F.abs(col("prediction") - col("label"))))
        .first()[0]
        < 0.3
    )


@pytest.mark.parametrize("n_candidates", [2, 6])
def test_wide_level_histograms_are_computed_in_node_batches(monkeypatch, n_candidates):
    rng = np.random.default_rng(0)
    train_data = rng.integers(8, size=(900, 6), dtype=np.uint8), rng.normal(size=900)
    params = GrowthParams(
        n_bins=8,
        n_candidates=n_candidates,
        smallest_leaf=2,
        max_depth=30,
        bootstrap=True,
    )
    expected_tree = params.grow(*train_data, np.random.default_rng(1))
    histogram_sizes = []
    original_best_cuts = GrowthParams._best_cuts
    monkeypatch.setattr(branches, "_SLICE_VALUES", 40)
    monkeypatch.setattr(branches, "_SLICE_CELLS", 150)
    monkeypatch.setattr(
        GrowthParams,
        "_best_cuts",
        lambda *args: histogram_sizes.append(args[1].size) or original_best_cuts(*args),
    )
    np.testing.assert_array_equal(
        params.grow(*train_data, np.random.default_rng(1)), expected_tree
    )
    assert max(histogram_sizes) <= 150 < len(expected_tree)
