"""Tests for tree learners that fit one model per pool of series."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import array, col, lit, pmod, sin, xxhash64

from meterflow.forecasting import training
from meterflow.forecasting.branches import GrowthParams, predict_by_leaf_size
from meterflow.forecasting.examples import Examples
from meterflow.forecasting.learners import VALIDATION_COL, build_standard_suite
from meterflow.forecasting.pools import POOL_COL, array_column_name, fit_by_pool
from meterflow.forecasting.small_trees import BinnedFeatures, Tree
from meterflow.operators.series import SeriesSpec
from tests.helpers import to_sorted_pandas, assert_same_rows


@pytest.fixture(scope="module")
def examples(spark):
    """Return examples for twelve homes whose load depends on two of five features."""
    feature_cols = [pmod(xxhash64("id", lit(seed)), 1000) / 1000 for seed in range(5)]
    columns = {
        "home": col("id") % 12,
        "features": array(*feature_cols),
        "label": sin(6 * feature_cols[0]) + feature_cols[1],
    }
    df = spark.range(6000, numPartitions=2).withColumns(columns)
    return Examples.in_time_order(
        df, SeriesSpec(("home",), "id"), min_rows=100, folds=2
    )


@pytest.fixture(autouse=True)
def several_pools(monkeypatch):
    monkeypatch.setattr(training, "_PARTITION_ROWS", 2000)


def run_and_count_jobs(spark, action):
    scheduler = spark._jsc.sc().dagScheduler()
    first_job_id = scheduler.nextJobId()
    return action(), scheduler.nextJobId() - first_job_id


def assert_accurate_predictions(predictions_df, model_name, expected_df):
    result = to_sorted_pandas(predictions_df, "id")
    assert list(result.id) == list(to_sorted_pandas(expected_df, "id").id)
    assert (result.label - result[model_name]).abs().groupby(
        result.home
    ).mean().max() < 0.3


@pytest.mark.parametrize(
    "name", ["boost_shallow", "boost_robust", "extra_trees", "bagging"]
)
def test_training_does_not_launch_jobs_per_tree(spark, examples, name):
    forecaster, job_count = run_and_count_jobs(
        spark, lambda: training.train(examples, build_standard_suite([name]))
    )
    assert (
        job_count < 20
        and forecaster.per_series.select(POOL_COL).distinct().count() == 3
    )
    assert_accurate_predictions(
        forecaster.predict(examples.held_out), name, examples.held_out
    )


def test_pooled_boosting_matches_separate_mllib_fits(spark):
    feature_cols = [
        pmod(xxhash64("id", lit(seed)), 6).cast("double") for seed in range(3)
    ]
    pool = (col("id") / 700).cast("int")
    columns = {
        POOL_COL: pool,
        "features": array_to_vector(array(*feature_cols)),
        array_column_name("features"): array(*feature_cols),
        "label": sin(feature_cols[0] + 3 * pool) * feature_cols[1]
        + 0.3 * sin(col("id") ** 2),
        VALIDATION_COL: col("id") % 7 == 1,
    }
    df = spark.range(1400, numPartitions=1).withColumns(columns)
    booster = GBTRegressor(
        maxDepth=2,
        stepSize=0.25,
        validationIndicatorCol=VALIDATION_COL,
        validationTol=0.1,
    )
    predictions_df = fit_by_pool(df, {"prediction": booster}, 2, ["id"], 7)[
        "prediction"
    ].transform(df.drop("features"))
    for pool_filter in (col(POOL_COL) == 0, col(POOL_COL) == 1):
        expected_df = booster.fit(df.where(pool_filter)).transform(
            df.where(pool_filter)
        )
        assert_same_rows(
            predictions_df.where(pool_filter).select("id", "prediction"),
            expected_df.select("id", "prediction"),
        )


@pytest.mark.parametrize("size", [5, 20, 80, 1000])
def test_pre_pruning_matches_pruning_fully_grown_tree(size):
    rng = np.random.default_rng(0)
    features = BinnedFeatures(rng.normal(size=(4, 600)).astype(np.float32), 16)
    grow_args = features.bins.T, np.sin(features.values[0]) + rng.normal(size=600), rng
    full_tree, pre_pruned_tree = (
        GrowthParams(16, 4, 5, 30, False, min_parent_size).grow(*grow_args)
        for min_parent_size in (0, size + 5)
    )
    predictions = Tree.pruned(pre_pruned_tree, features.edges, size, 1.0).predict(
        features.values
    )
    np.testing.assert_allclose(
        predictions, predict_by_leaf_size(full_tree, features.bins.T, [size])[:, 0]
    )


def test_stacking_runs_few_jobs_per_fold(spark, examples):
    suite = build_standard_suite(["ridge", "boost_shallow", "extra_trees", "stack"])
    forecaster, job_count = run_and_count_jobs(
        spark, lambda: training.train(examples, suite)
    )
    assert job_count < 80
    assert_accurate_predictions(
        forecaster.predict(examples.held_out), "stack", examples.held_out
    )
