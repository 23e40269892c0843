"""Tests for the pooled gradient boosting model trained from aggregated histograms."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, cos, lit, pmod, sin, xxhash64

from meterflow.forecasting import histograms
from meterflow.forecasting.histograms import HistogramBooster
from meterflow.forecasting.learners import (
    RAW_FEATURES_COL,
    VALIDATION_COL,
    make_pooled_learner,
)
from meterflow.forecasting.training import fit_pooled
from tests.helpers import shuffled


@pytest.fixture
def rows(spark):
    feature_cols = [
        pmod(xxhash64("id", lit(seed)), 6).cast("double") for seed in range(3)
    ]
    columns = {
        RAW_FEATURES_COL: array(*feature_cols),
        "features": array_to_vector(array(*feature_cols)),
        "label": sin(feature_cols[0]) * feature_cols[1]
        + cos(feature_cols[2])
        + 0.3 * sin(col("id") ** 2),
        VALIDATION_COL: col("id") % 7 == 1,
    }
    return spark.range(3000, numPartitions=2).withColumns(columns)


def test_subsampled_trees_are_partition_invariant_and_shuffle_only_packed_bins(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(histograms, "_FEWEST_TASK_ROWS", 1000)
    params = {
        "featuresCol": RAW_FEATURES_COL,
        "validationIndicatorCol": VALIDATION_COL,
        "maxIter": 3,
    }
    boosters = {
        "load": HistogramBooster(
            make_pooled_learner("boost_subsampled"), ["id"], **params
        )
    }
    models = []
    shuffled_rows, _ = shuffled(
        spark, lambda: models.append(fit_pooled(rows, boosters)["load"])
    )
    assert shuffled_rows < 10 and len(models[0].trees) == 3
    for tree, refitted_tree in zip(
        models[0].trees,
        fit_pooled(rows.repartition(5), boosters)["load"].trees,
        strict=True,
    ):
        np.testing.assert_array_equal(tree.nodes, refitted_tree.nodes)
