"""Tests that queries avoid unnecessary shuffles, sorts and recomputation."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import array, col, randn

from meterflow import runtime
from meterflow.forecasting.examples import Examples
from meterflow.forecasting.learners import build_standard_suite
from meterflow.forecasting.training import cross_validate, train
from meterflow.operators.series import SeriesSpec
from meterflow.plans import features, learning_tasks, profiling, provisioning
from meterflow.plans.fleet import HOURLY_SERIES, Fleet
from meterflow.streaming import replay
from tests.helpers import assert_same_rows, get_sample_dir, override_settings, shuffled

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_columns(plans):
    """Return the input columns of each shuffle exchange in the formatted query plans."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans)


@pytest.fixture(scope="module")
def examples(spark):
    features_col = array(*(randn(seed) for seed in range(5))).alias("features")
    df = spark.range(3000).select(
        (col("id") % 3).alias("home"), "id", features_col, randn(9).alias("label")
    )
    return Examples.in_time_order(df, SeriesSpec(("home",), "id"), min_rows=100)


def test_hourly_correlations_do_not_shuffle_moments(spark, recorded_plans):
    profiling.correlation_matrix(spark, get_sample_dir()).collect()
    shuffles = get_shuffle_columns(recorded_plans())
    assert shuffles and not any("_pair" in columns for columns in shuffles)


def test_cross_validation_shuffles_only_models(spark, examples):
    with override_settings(spark, NO_BROADCAST):
        shuffled_rows, _ = shuffled(
            spark,
            lambda: cross_validate(examples, build_standard_suite(["ridge"])).collect(),
        )
    assert shuffled_rows == 3 * 10 and not spark.catalog.listTables(
        pattern="meterflow*"
    )


@pytest.mark.parametrize(
    "task", [learning_tasks.next_hour_examples, learning_tasks.day_ahead_examples]
)
def test_examples_are_stored_without_shuffling_features(spark, recorded_plans, task):
    Examples.in_time_order(
        task(Fleet.read(spark, get_sample_dir())), HOURLY_SERIES, min_rows=100
    )
    shuffles = get_shuffle_columns(recorded_plans())
    assert shuffles and not any("features" in columns for columns in shuffles)


@pytest.mark.parametrize("name", ["ridge", "elastic_net", "lasso"])
def test_linear_forecast_shuffles_only_models(spark, examples, name):
    with override_settings(spark, NO_BROADCAST):
        shuffled_rows, _ = shuffled(
            spark,
            lambda: train(examples, build_standard_suite([name]))
            .predict(examples.held_out)
            .collect(),
        )
    assert shuffled_rows == 3


def test_example_bucket_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(runtime, "_WIDE_TASK_INPUT_BYTES", 1000)
    df = spark.range(3000).selectExpr(
        "id % 500 home", "id", "array(1D) features", "1D label"
    )
    assert (
        len(
            Examples.in_time_order(
                df, SeriesSpec(("home",), "id"), min_rows=1
            ).rows.inputFiles()
        )
        == 3000 * 8 // 1000
    )


def test_demand_join_does_not_shuffle_forecast_steps(spark, recorded_plans):
    with override_settings(spark, NO_BROADCAST):
        provisioning.regret_on_demand(spark, get_sample_dir()).collect()
    shuffles = get_shuffle_columns(recorded_plans())
    assert shuffles and not any("forecast_kw" in columns for columns in shuffles)


def test_gappy_meter_features_do_not_shuffle_after_row_numbering(spark, recorded_plans):
    features.gappy_meter_features_job(spark, get_sample_dir())
    shuffles = get_shuffle_columns(recorded_plans())
    assert shuffles and not any(
        re.search("row_no|_cycle", columns) for columns in shuffles
    )


def test_replay_splits_rows_without_sorting(spark, tmp_path, recorded_plans):
    replay._write_deliveries(spark.range(900), col("id"), 3, str(tmp_path / "staged"))
    assert "Sort" not in recorded_plans()
    staged_df = spark.read.parquet(str(tmp_path / "staged"))
    assert_same_rows(staged_df.select("id"), spark.range(900))
    delivery_ids = staged_df.orderBy("id").toPandas().delivery
    assert delivery_ids.is_monotonic_increasing and set(delivery_ids) == {0, 1, 2}


def test_daily_correlations_do_not_shuffle_moments(spark, recorded_plans):
    profiling.redundant_features(spark, get_sample_dir()).collect()
    shuffles = get_shuffle_columns(recorded_plans())
    assert shuffles and not any("_pair" in columns for columns in shuffles)


@pytest.mark.parametrize(
    "task", [learning_tasks.next_hour_examples, learning_tasks.day_ahead_examples]
)
def test_history_features_avoid_higher_order_functions(spark, task):
    plan = (
        task(Fleet.read(spark, get_sample_dir()))
        ._jdf.queryExecution()
        .optimizedPlan()
        .toJSON()
    )
    assert "LambdaFunction" not in plan and "GetArrayStructFields" in plan


@pytest.mark.parametrize(
    "task", [learning_tasks.next_hour_examples, learning_tasks.day_ahead_examples]
)
def test_example_shuffle_partitions_scale_with_input_size(
    spark, recorded_plans, monkeypatch, task
):
    monkeypatch.setattr(runtime, "_wide_partitions", lambda _: 13)
    with override_settings(spark, NO_BROADCAST):
        Examples.in_time_order(
            task(Fleet.read(spark, get_sample_dir())), HOURLY_SERIES, min_rows=100
        )
    assert set(
        re.findall(r"Arguments: hashpartitioning\(.*, (\d+)\), [A-Z]", recorded_plans())
    ) == {"13"}
    assert (
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        is None
    )
