"""Tests for pooled learners, stacking and model persistence on synthetic data."""

from __future__ import annotations

import math
import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    corr,
    floor,
    lit,
    randn,
    sin,
    when,
)

from meterflow.forecasting import training
from meterflow.forecasting.adaboost import AdaBoostRegressor, WeightedMedian
from meterflow.forecasting.blending import MODELS
from meterflow.forecasting.boosting import RoundBooster
from meterflow.forecasting.examples import Examples
from meterflow.forecasting.forecaster import Forecaster
from meterflow.forecasting.kernel import KernelRegressor
from meterflow.forecasting.learners import (
    CENTERED_COL,
    RAW_FEATURES_COL,
    VALIDATION_COL,
    ModelSuite,
    make_pooled_learner,
    build_standard_suite,
)
from meterflow.forecasting.training import train, train_and_validate
from meterflow.operators.series import SeriesSpec
from meterflow.sources.folders import SharedPath
from tests.helpers import (
    to_sorted_pandas,
    assert_same_rows,
    override_settings,
    shuffled,
)

STEP_SERIES = SeriesSpec(("home",), "step")


def synthetic_loads(spark):
    """Generate one constant-load home and three with different base loads, daily seasonality and a temperature term."""
    home = col("id") % 4
    step = floor(col("id") / 4)
    df = spark.range(0, 1600, numPartitions=2).select(
        home.alias("home"),
        step.alias("step"),
        randn(1).alias("cold"),
        randn(2).alias("noise"),
    )
    seasonality, *lagged = (
        sin((col("step") - lag) * 2 * math.pi / 24) for lag in range(4)
    )
    occupied_load = (
        2 * col("home") + seasonality + 0.3 * col("cold") + 0.05 * col("noise")
    )
    load = when(col("home") == 0, 0.1).otherwise(occupied_load)
    features = array(seasonality, *lagged, "cold", lit(5.0))
    return df.select("home", "step", features.alias("features"), load.alias("label"))


@pytest.fixture(scope="module")
def trained(spark):
    examples = Examples.in_time_order(
        synthetic_loads(spark), STEP_SERIES, min_rows=100, folds=2
    )
    return examples, *train_and_validate(examples, build_standard_suite(MODELS))


def test_every_model_beats_per_home_mean_baseline(trained):
    examples, forecaster, _ = trained
    labels = to_sorted_pandas(examples.training, "step").groupby("home").label
    held_out = to_sorted_pandas(forecaster.predict(examples.held_out), "home", "step")
    baseline_mae = (held_out.label - held_out.home.map(labels.mean())).abs().mean()
    assert len(held_out) == 320
    for model in MODELS:
        assert (
            held_out.label - held_out[model]
        ).abs().mean() < 0.6 * baseline_mae, model


def test_boosters_stop_early_on_validation_error(trained):
    shallow, subsampled, robust = (
        trained[1].pooled[f"boost_{name}"]
        for name in ("shallow", "subsampled", "robust")
    )
    assert shallow.stages[0].getMaxBins() == 200
    for stages, max_depth in [
        (shallow.stages[:-1], 2),
        ([subsampled], 4),
        (robust.stages[:-1], 4),
    ]:
        depths = [tree.depth for stage in stages for tree in stage.trees]
        assert max(depths) == max_depth and 1 < len(depths) < 1000


def test_model_is_independent_of_parallelism_and_other_suite_models(
    spark, trained, monkeypatch
):
    examples = trained[0]
    names = ["bagging", "boost_subsampled"]
    monkeypatch.setattr(training, "_PARTITION_ROWS", 500)
    full_suite_df = train(
        examples, build_standard_suite([*names, "extra_trees"])
    ).predict(examples.held_out)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1000)
    with override_settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.sql.files.minPartitionNum": 1}
    ):
        reduced_suite_df = train(examples, build_standard_suite(names)).predict(
            examples.held_out
        )
    assert_same_rows(reduced_suite_df, full_suite_df.drop("extra_trees"))


def test_all_fits_share_one_shuffle_of_the_examples(trained, recorded_plans):
    train_and_validate(
        trained[0],
        ModelSuite(pooled={"tree": DecisionTreeRegressor(featuresCol=CENTERED_COL)}),
    )
    plans = recorded_plans().split("== Physical Plan ==")
    fit_plans = [plan for plan in plans if "InMemoryRelation" in plan]
    assert fit_plans and not any(
        "hashpartitioning" in plan.replace("ExistingRDD, hashpartitioning", "")
        for plan in fit_plans
    )
    assert sum("collect_list(struct(row_no" in plan for plan in plans) == 1


def test_only_robust_booster_tolerates_outliers(spark):
    def compute_holdout_maes(df):
        examples = Examples.in_time_order(df, STEP_SERIES, min_rows=100)
        names = ["boost_robust", "boost_subsampled"]
        predictions_df = train(examples, build_standard_suite(names)).predict(
            examples.held_out
        )
        return np.array(
            predictions_df.agg(
                *(avg(F.abs(col(name) - col("label"))) for name in names)
            ).first()
        )

    is_outlier = (col("home") == 2) & (col("step") % 31 == 5) & (col("step") < 310)
    with_outliers_df = synthetic_loads(spark).withColumn(
        "label", when(is_outlier, 1000.0).otherwise(col("label"))
    )
    robust_ratio, squared_loss_ratio = compute_holdout_maes(
        with_outliers_df
    ) / compute_holdout_maes(synthetic_loads(spark))
    assert robust_ratio < 1.2 < squared_loss_ratio


def test_failed_fit_raises_error(spark, trained):
    examples, forecaster, _ = trained
    nan_model = SQLTransformer(
        statement="SELECT *, double('NaN') AS kernel FROM __THIS__"
    )
    with pytest.raises(
        SparkRuntimeException,
        match="kernel predicted a value that is not a finite number",
    ):
        replace(forecaster, pooled={"kernel": nan_model}).predict(
            examples.held_out
        ).collect()
    with pytest.raises(RuntimeError, match="did not converge"):
        KernelRegressor(featuresCol="x", maxIter=2).fit(make_curve_df(spark, sin))


def test_every_training_example_gets_one_out_of_fold_prediction(trained):
    examples, forecaster, out_of_fold = trained
    predictions_df = out_of_fold.dropna(subset=list(MODELS[:-1]))
    assert_same_rows(
        predictions_df.select("home", "step"), examples.training.select("home", "step")
    )
    assert len(forecaster.stack_bases) == 9 and "kernel" not in forecaster.stack_bases


def test_save_and_load_preserves_predictions(spark, trained, tmp_path):
    examples, forecaster, _ = trained
    forecaster.save(str(tmp_path / "model"))
    loaded = Forecaster.load(SharedPath(spark, str(tmp_path / "model")))
    assert_same_rows(
        loaded.predict(examples.held_out), forecaster.predict(examples.held_out)
    )


def test_predictions_are_independent_of_held_out_labels_and_row_order(spark, trained):
    examples, forecaster, _ = trained
    corrupted_df = synthetic_loads(spark).withColumn(
        "label", when(col("step") >= 320, 99.0).otherwise(col("label"))
    )
    corrupted_examples = Examples.in_time_order(
        corrupted_df.repartition(5), STEP_SERIES, min_rows=100, folds=2
    )
    predictions_df = train(corrupted_examples, build_standard_suite(MODELS)).predict(
        corrupted_examples.held_out
    )
    assert_same_rows(
        predictions_df.drop("label"),
        forecaster.predict(examples.held_out).drop("label"),
        tolerance=1e-6,
    )


@pytest.mark.parametrize("cut", [Examples.in_time_order, Examples.shuffled])
def test_out_of_fold_predictions_have_no_label_leakage(spark, cut):
    noise_df = synthetic_loads(spark).withColumn("label", randn(3))
    examples = cut(noise_df, STEP_SERIES, min_rows=1, folds=3)
    overfitting_suite = ModelSuite(
        pooled={
            "tree": DecisionTreeRegressor(
                featuresCol=CENTERED_COL, maxDepth=20, maxBins=128
            )
        }
    )
    forecaster, out_of_fold = train_and_validate(examples, overfitting_suite)
    assert forecaster.predict(examples.training).corr("tree", "label") > 0.5
    assert all(
        abs(row[1]) < 0.2
        for row in out_of_fold.groupBy("fold").agg(corr("tree", "label")).collect()
    )


def test_weighted_median(spark):
    predictions_df = spark.createDataFrame(
        [(3.0, 1.0, 2.0), (1.0, 2.0, 3.0), (2.0, 3.0, 1.0)],
        "a double, b double, c double",
    )
    median = WeightedMedian(
        inputCols=["a", "b", "c"], weights=[2.0, 1.0, 1.0], outputCol="median"
    )
    assert median.transform(predictions_df).collect() == [(2.0,), (1.0,), (2.0,)]


def make_curve_df(spark, label_fn):
    x = col("id") / 100 - 2
    return spark.range(400).withColumns(
        {"x": array(x), "features": array_to_vector(array(x)), "label": label_fn(x)}
    )


def compute_mae(model, df):
    return (
        model.transform(df).agg(avg(F.abs(col("prediction") - col("label")))).first()[0]
    )


def test_adaboost_beats_single_tree_and_stops_on_perfect_fit(spark):
    sine_df = make_curve_df(spark, lambda x: sin(2 * x))
    boosted = AdaBoostRegressor(maxIter=18, patience=18).fit(sine_df)
    assert compute_mae(boosted, sine_df) < 0.9 * compute_mae(
        AdaBoostRegressor(maxIter=1).fit(sine_df), sine_df
    )
    assert (
        len(AdaBoostRegressor().fit(make_curve_df(spark, lambda x: lit(2.0))).stages)
        == 2
    )


@pytest.mark.parametrize("name", ["bagging", "extra_trees"])
def test_forest_isolates_rare_peak_in_separate_leaf(spark, name):
    peak = (col("id") % 400 == 0).cast("double")
    columns = {
        RAW_FEATURES_COL: array_to_vector(array(peak)),
        "label": 10 * peak,
        VALIDATION_COL: col("id") % 7 == 1,
    }
    df = spark.range(8000, numPartitions=1).withColumns(columns)
    assert compute_mae(make_pooled_learner(name).fit(df), df.where("label > 0")) < 0.1


def test_booster_continues_while_small_steps_reduce_validation_error(spark):
    df = (
        make_curve_df(spark, lambda x: x)
        .withColumn(VALIDATION_COL, col("id") % 7 == 1)
        .coalesce(1)
    )
    stumps = GBTRegressor(maxDepth=1, stepSize=0.01, validationTol=1.0, seed=1)
    model = RoundBooster(stumps, maxIter=12, validationIndicatorCol=VALIDATION_COL).fit(
        df
    )
    gains = model.stages[-1].getOrDefault("gains")
    assert len(gains) == 12 and min(gains) > 0


def test_booster_scores_each_tree_once(spark, monkeypatch):
    df = (
        make_curve_df(spark, lambda x: x)
        .withColumn(VALIDATION_COL, col("id") % 7 == 1)
        .coalesce(1)
    )
    scored_row_count = spark.sparkContext.accumulator(0)
    original_transform = GBTRegressionModel._transform

    @arrow_udf("double")
    def count_predictions(predictions):
        scored_row_count.add(len(predictions))
        return predictions

    def transform_and_count(model, dataset):
        return original_transform(model, dataset).withColumn(
            model.getPredictionCol(), count_predictions(model.getPredictionCol())
        )

    monkeypatch.setattr(GBTRegressionModel, "_transform", transform_and_count)
    stumps = GBTRegressor(maxDepth=1, stepSize=0.01, validationTol=1.0, seed=1)
    RoundBooster(stumps, maxIter=4, validationIndicatorCol=VALIDATION_COL).fit(df)
    assert scored_row_count.value == 4 * 400


def test_kernel_regression_fits_curve_despite_outliers(spark):
    with_outliers_df = make_curve_df(
        spark, lambda x: sin(2 * x) + when(col("id") % 25 == 0, 20.0).otherwise(0.0)
    )
    model = KernelRegressor(
        featuresCol="x", gamma=2.0, cost=20, epsilon=0.008, numLandmarks=30
    ).fit(with_outliers_df)
    assert compute_mae(model, make_curve_df(spark, lambda x: sin(2 * x))) < 0.02


def test_kernel_model_reads_examples_without_shuffling_features(
    spark, recorded_plans, monkeypatch
):
    examples = Examples.in_time_order(
        synthetic_loads(spark), STEP_SERIES, min_rows=100, folds=2
    )
    plan_offset = len(recorded_plans())
    expected_df = train(examples, build_standard_suite(["kernel"])).predict(
        examples.held_out
    )
    assert not re.search(
        r"\) Exchange\nInput \[\d+\]: .*features", recorded_plans()[plan_offset:]
    )
    monkeypatch.setattr(training, "_PARTITION_ROWS", 400)
    partitioned_df = train(examples, build_standard_suite(["kernel"])).predict(
        examples.held_out
    )
    assert_same_rows(partitioned_df, expected_df, tolerance=1e-6)


def test_kernel_fit_iterations_do_not_shuffle(spark):
    kernel = KernelRegressor(featuresCol="x", gamma=2.0, numLandmarks=30)
    assert shuffled(spark, lambda: kernel.fit(make_curve_df(spark, sin))) == (0, 0)
