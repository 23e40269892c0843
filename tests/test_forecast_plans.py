"""Tests for the held-out accuracy of the forecasting queries and jobs on the sample tables."""

from __future__ import annotations

import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from meterflow.forecasting.blending import MODELS, PRESETS
from meterflow.plans import learning_tasks
from meterflow.plans.features_sql import (
    DAY_AHEAD_FEATURES_SQL,
    FEATURES_FOR_DAY_SQL,
    NEXT_HOUR_FEATURES_SQL,
)
from meterflow.plans.fleet import Fleet
from meterflow.plans.fleet_sql import HOURS_CTE
from meterflow.plans.preparation_sql import DAILY_LOAD_WEATHER_SQL
from tests.helpers import (
    to_sorted_pandas,
    run_sql,
    run_queries_concurrently,
    get_sample_dir,
)

# Each fold retrains every model. The next-hour job runs with its defaults; the other jobs share its code,
# so they run the same models on fewer folds.
NUM_FOLDS = 2

NEXT_HOUR_ACTUALS_SQL = (
    f"SELECT home_id, ts, label_kw AS actual_kw FROM ({NEXT_HOUR_FEATURES_SQL})"
)
SAME_DAY_ACTUALS_SQL = f"SELECT home_id, day, use_kw AS actual_kw FROM ({DAILY_LOAD_WEATHER_SQL}) WHERE COLUMNS(*) IS NOT NULL"
SAME_HOUR_ACTUALS_SQL = f"""
    WITH {HOURS_CTE} SELECT home_id, ts, use_kw AS actual_kw FROM hours
    WHERE COLUMNS(* EXCLUDE (gen_kw, grid_kw, cutover_ts, plan_start)) IS NOT NULL
"""


def split(sql, time_col="ts", min_rows=100, tenths_held_out=2):
    """Split each home's examples chronologically into training and held-out sets, with the lag-2 label as a baseline."""
    examples = to_sorted_pandas(run_sql(get_sample_dir(), sql), "home_id", time_col)
    by_home = examples.groupby("home_id").actual_kw
    n_rows = by_home.transform("size")
    examples["baseline_kw"], is_held_out = (
        by_home.shift(2),
        by_home.cumcount() >= n_rows * (10 - tenths_held_out) // 10,
    )
    return (
        examples[(n_rows >= min_rows) & ~is_held_out],
        examples[(n_rows >= min_rows) & is_held_out],
    )


def compute_mae(result, predictions):
    assert np.isfinite(predictions).all()
    return (result.actual_kw - predictions).abs().mean()


def predict_home_means(result, train_examples):
    return result.home_id.map(train_examples.groupby("home_id").actual_kw.mean())


def assert_blend_and_reports(
    spark, output_dir, result, preset, split_name, num_folds=NUM_FOLDS
):
    """Assert that the blend uses the preset weights and that both reports cover every home and model."""
    np.testing.assert_allclose(
        result.blend,
        sum(weight * result[name] for name, weight in PRESETS[preset].items()),
    )
    models = [name for name in MODELS if name in result]
    cv_report = spark.read.parquet(f"{output_dir}/cross_validation").toPandas()
    assert len(cv_report) == result.home_id.nunique() * (len(models) - 1)
    assert set(zip(cv_report.folds, cv_report.split)) == {
        (num_folds, "cross_validation")
    }
    assert (cv_report.mae_std >= 0).all()

    leaderboard = spark.read.parquet(f"{output_dir}/leaderboard").toPandas()
    assert set(leaderboard.split) == {split_name} and (
        "baseline" in set(leaderboard.model_name)
    ) == (split_name == "held_out")
    for home_id, group in result.groupby("home_id"):
        ranked_mae = (
            leaderboard[leaderboard.home_id == home_id]
            .sort_values("place")
            .set_index("model_name")
            .mae
        )
        assert ranked_mae.round(9).is_monotonic_increasing
        np.testing.assert_allclose(
            ranked_mae[[*models, "blend"]],
            [compute_mae(group, group[name]) for name in [*models, "blend"]],
        )


@pytest.fixture(scope="module")
def sample_forecasts(request, spark):
    return run_queries_concurrently(
        request, lambda query: query(spark, get_sample_dir()).toPandas()
    )


def test_examples_exclude_infinite_readings(spark):
    fleet = Fleet.read(spark, get_sample_dir())
    load_with_inf = when(col("reading_id") % 200 == 0, float("inf")).otherwise(
        col("use_kw")
    )
    corrupted_fleet = replace(
        fleet, readings=fleet.readings.withColumn("use_kw", load_with_inf)
    )
    for task in (learning_tasks.next_hour_examples, learning_tasks.same_hour_examples):
        examples = task(corrupted_fleet).toPandas()
        assert (
            len(examples)
            and np.isfinite(
                np.column_stack([np.stack(examples.features), examples.label])
            ).all()
        )
