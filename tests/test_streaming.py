"""Streaming jobs match their batch results regardless of row order or the number of restarts."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, floor, lit, rand, spark_partition_id

from meterflow.disaggregation import curves, signals
from meterflow.disaggregation.pairs import join_observed_pairs
from meterflow.functions.clock import MINUTE, tick_to_timestamp
from meterflow.plans import streams, streams_sql
from meterflow.plans.power import read_channels
from meterflow.runtime import materialize
from meterflow.sources.batches import AppendTable
from meterflow.sources.folders import SharedPath
from meterflow.sources.tables import read_table, get_table_ddl
from meterflow.streaming.appliances import (
    StreamingApplianceEstimator,
    StreamingEstimateScorer,
    StreamingCurveTrainer,
)
from meterflow.streaming.demand import HalfHourDemand
from meterflow.streaming.descent import OnlineGradientDescent, assign_step_numbers
from meterflow.streaming.horizon import RecedingHorizonControl
from meterflow.streaming.replay import replay
from meterflow.streaming.sections import StreamingSectionMerger
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    to_sorted_pandas,
    assert_same_rows,
    run_sql,
    override_settings,
)


@pytest.fixture
def folder(spark, tmp_path):
    return SharedPath(spark, str(tmp_path / "job"))


@pytest.fixture
def shaky_replay(spark, odd_dir, monkeypatch):
    """Replay a table, by default in random order, crashing right after each commit of the second micro-batch."""

    def replay_with_crashes(job, table, order=None):
        original_commit = AppendTable.commit
        crashed_folders = []

        def commit_then_crash(self, batch_id, *args):
            original_commit(self, batch_id, *args)
            if batch_id == 1 and self.folder not in crashed_folders:
                crashed_folders.append(self.folder)
                raise RuntimeError("simulated crash")

        source_df = read_table(spark, odd_dir, table)
        with monkeypatch.context() as patch:
            patch.setattr(AppendTable, "commit", commit_then_crash)
            while True:
                try:
                    result = replay(
                        job, source_df.withColumn("draw", rand(1)), order or "draw"
                    )
                except StreamingQueryException as error:
                    assert "simulated crash" in str(error)
                else:
                    assert crashed_folders
                    return result

    return replay_with_crashes


def test_half_hour_demand_matches_batch_sql(odd_dir, folder, shaky_replay):
    result = shaky_replay(HalfHourDemand(folder), "meter_readings", "reading_id")
    assert_same_rows(result, run_sql(odd_dir, streams_sql.HALF_HOUR_DEMAND_SQL))


def test_online_gradient_descent_matches_single_batch_run(
    spark, odd_dir, folder, shaky_replay
):
    with override_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        result = shaky_replay(
            OnlineGradientDescent(folder), "meter_readings", "reading_id"
        )
    assert_same_rows(result, streams.stream_ogd(spark, odd_dir, deliveries=1))


def test_assign_step_numbers_filters_and_numbers_skewed_home_across_partitions(spark):
    minute = col("id") - 9 * (col("id") % 5 == 4).cast("int")
    readings = spark.range(4000, numPartitions=1).select(
        floor(col("id") / 10_000).alias("home_id"),
        col("id").alias("reading_id"),
        tick_to_timestamp(minute, MINUTE).alias("ts"),
        minute.cast("double").alias("demand_kw"),
    )
    readings = materialize(readings, "one-file")
    last_step = readings.where("reading_id = 100").withColumn("step_no", lit(70))
    with override_settings(
        spark,
        LARGE_DATA_SETTINGS | {"spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        steps = to_sorted_pandas(
            assign_step_numbers(readings, last_step).withColumn(
                "task", spark_partition_id()
            ),
            "step_no",
        )
    expected = enumerate(
        (reading_id for reading_id in range(101, 4000) if reading_id % 5 != 4), 71
    )
    assert list(zip(steps.step_no, steps.demand_kw)) == list(expected)
    assert steps.task.value_counts(normalize=True).max() < 0.35


def test_receding_horizon_matches_batch_sql_and_evicts_completed_windows(
    odd_dir, folder, shaky_replay
):
    job = RecedingHorizonControl(folder)
    job.open_windows = replace(job.open_windows, snapshot_every=2)
    result = shaky_replay(job, "load_forecasts")
    assert_same_rows(result, run_sql(odd_dir, streams_sql.THREE_STEP_DECISIONS_SQL))
    state = job.open_windows.read()
    assert (
        not state.isEmpty()
        and state.join(result, list(job.open_windows.keys)).isEmpty()
    )


def test_merged_sections_match_batch_sql(odd_dir, folder, shaky_replay):
    job = StreamingSectionMerger(folder)
    assert_same_rows(
        shaky_replay(job, "power_readings"),
        run_sql(odd_dir, streams_sql.USABLE_SECTIONS_SQL),
    )
    assert job.sections.changes(2).where("samples = 0").count() > 0


def test_estimate_scores_match_batch_sql(spark, odd_dir, folder, shaky_replay):
    result = shaky_replay(
        StreamingEstimateScorer(folder, *read_channels(spark, odd_dir)),
        "appliance_estimates",
    )
    assert_same_rows(result, run_sql(odd_dir, streams_sql.ESTIMATE_SAMPLE_SCORES_SQL))


def test_streaming_training_and_inference_match_batch_results(
    spark, odd_dir, folder, shaky_replay
):
    readings, meters = read_channels(spark, odd_dir)
    trainer = StreamingCurveTrainer(folder / "training", meters)
    assert_same_rows(
        shaky_replay(trainer, "power_readings"),
        run_sql(odd_dir, streams_sql.APPLIANCE_CURVE_POINTS_SQL),
    )

    result = shaky_replay(
        StreamingApplianceEstimator(folder / "estimates", trainer.models(), meters),
        "power_readings",
    )
    batch_estimates = curves.disaggregate(
        signals.mains_signal(readings, meters), trainer.models(), signals.BUILDING_KEYS
    )
    assert_same_rows(
        result,
        batch_estimates.withColumnRenamed("input_watts", "mains_watts").select(
            result.columns
        ),
    )
    ground_truth = signals.target_signal(
        readings, signals.select_target_meters(meters, "dish washer")
    )
    assert (
        join_observed_pairs(result, ground_truth).corr("estimate_watts", "target_watts")
        > 0.9
    )


def test_job_stays_active_with_processing_time_trigger(spark, odd_dir, folder):
    source = spark.readStream.schema(get_table_ddl("meter_readings")).parquet(
        odd_dir, pathGlobFilter="meter_readings*"
    )
    job = HalfHourDemand(folder)
    query = job.start(source, interval="200 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_same_rows(job.result(), run_sql(odd_dir, streams_sql.HALF_HOUR_DEMAND_SQL))
