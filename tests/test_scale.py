"""Scalability tests for physical plans, predicate pushdown, fault tolerance and scratch storage."""

from __future__ import annotations

import inspect
import re
from types import SimpleNamespace

import pytest
from meterflow.functions.clock import HOUR
from meterflow.operators.series import SeriesSpec
from meterflow.operators.splits import shuffled_folds
from meterflow.plans import (
    appliances,
    features,
    power,
    provisioning,
    streams,
)
from meterflow.runtime import materialize, new_scratch_path
from tests.helpers import assert_same_rows

HOURLY_SERIES = SeriesSpec(("meter",), "ts", HOUR)

# These queries need Python UDFs because no built-in operator can express a recurrence over a series.
PYTHON_UDF_QUERIES = {
    "provision_ogd",
    "ogd_step_sweep",
    "backtest_rhc_on_demand",
    "policy_decision_table",
    "regret_on_demand",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job",
    [
        provisioning.provisioning_regret_job,
        appliances.disaggregation_job,
        streams.stream_half_hour_demand,
    ],
)
def test_job_avoids_cartesian_products_broadcasts_and_row_udfs(
    spark, odd_dir, recorded_plans, job
):
    job(spark, odd_dir).write.format("noop").mode("append").save()
    assert not re.search("CartesianProduct|Broadcast|BatchEvalPython", recorded_plans())


@pytest.mark.parametrize(
    ("query", "filters"),
    [
        (
            features.features_for_day,
            [
                "GreaterThanOrEqual(ts,2014-11-07T17:00",
                "GreaterThanOrEqual(epoch_seconds,",
            ],
        ),
        (power.normalized_training_pairs, ["LessThan(ts,2011-04-30T00:00"]),
    ],
)
def test_time_filters_are_pushed_down(spark, odd_dir, plan_of, query, filters):
    pushed_filters = " ".join(
        re.findall("PushedFilters: .*", plan_of(query(spark, odd_dir)))
    )
    assert all(condition in pushed_filters for condition in filters)


@pytest.mark.parametrize("query", [provisioning.provision_dynamic])
def test_results_are_unchanged_after_losing_shuffle_output_and_cached_blocks(
    spark, odd_dir, query
):
    result_df = query(spark, odd_dir)
    expected = result_df.toArrow()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert_same_rows(result_df, expected)


def test_scratch_files_are_written_under_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "anything")
