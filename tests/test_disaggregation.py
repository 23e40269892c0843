"""Tests for appliance models: output rows are checked against reference SQL, and estimates by held-out error."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from meterflow.disaggregation import curves
from meterflow.disaggregation.evaluation import align_meters, score_estimates
from meterflow.plans import appliances, streams
from meterflow.plans.power_sql import POWER_MINUTES_CTE, TOP_SUBMETER_SIGNAL_SQL
from meterflow.sources.folders import SharedPath
from meterflow.sources.power_store import get_estimate_store, build_run_metadata
from tests.helpers import (
    to_sorted_pandas,
    assert_same_rows,
    run_sql,
    shuffled,
    write_tables,
)

TRAIN_CUTOFF = datetime(2011, 4, 30)
BUILDING_MINUTE_KEYS = ["building_id", "ts"]


def minutes(data_dir, sql):
    return to_sorted_pandas(
        run_sql(data_dir, f"WITH {POWER_MINUTES_CTE} {sql}"), "ts"
    ).dropna()


def build_expected_rows(inputs, targets, keys):
    """Return the training pairs, and each trained target's test rows with its actual power and training mean."""
    targets = targets.rename(columns={"watts": "actual_watts"})
    train_pairs = inputs[inputs.ts < TRAIN_CUTOFF].merge(
        targets, on=BUILDING_MINUTE_KEYS
    )
    train_means = train_pairs.groupby(keys, as_index=False).agg(
        usual=("actual_watts", "mean")
    )
    return train_pairs, inputs[inputs.ts >= TRAIN_CUTOFF].merge(
        train_means, on="building_id"
    ).merge(targets, "left", on=[*keys, "ts"])


def assert_estimates(result, expected, model_keys, input_col, max_error_ratio):
    common_cols = [name for name in result if name in expected]
    assert_same_rows(result[common_cols], expected[common_cols])
    assert (
        np.isfinite(result.estimate_watts).all() and (result.estimate_watts >= 0).all()
    )
    assert (
        result.groupby([*model_keys, input_col]).estimate_watts.nunique() == 1
    ).all()
    join_keys = list({*BUILDING_MINUTE_KEYS, *model_keys})
    joined = expected.dropna().merge(
        result[[*join_keys, "estimate_watts"]], on=join_keys
    )
    model_sse, baseline_sse = (
        np.square(joined[name] - joined.actual_watts).sum()
        for name in ("estimate_watts", "usual")
    )
    assert model_sse < max_error_ratio * baseline_sse


def test_all_appliances(spark, data_dir):
    submeters_sql = "SELECT power_minutes.* FROM power_minutes NATURAL JOIN power_meters WHERE NOT is_mains"
    keys = ["building_id", "meter_no"]
    _, expected = build_expected_rows(
        minutes(data_dir, "FROM mains_minutes"), minutes(data_dir, submeters_sql), keys
    )
    result = appliances.disaggregate_all_appliances(spark, data_dir).toPandas()
    assert_estimates(result, expected, keys, "mains_watts", 0.8)


def test_streaming_estimates(spark, data_dir):
    inputs_and_targets = minutes(data_dir, "FROM mains_minutes"), minutes(
        data_dir, "FROM target_minutes"
    )
    _, expected = build_expected_rows(*inputs_and_targets, ["building_id"])
    result = streams.stream_disaggregate(spark, data_dir).toPandas()
    assert_estimates(result, expected, ["building_id"], "mains_watts", 0.5)


@pytest.mark.parametrize(
    "query",
    [appliances.disaggregate_across_buildings, appliances.disaggregate_by_pooled_stack],
)
def test_pooled_model_across_buildings(spark, data_dir, query):
    mains = minutes(data_dir, "FROM mains_minutes")
    targets = minutes(data_dir, "FROM target_minutes")
    train_pairs, _ = build_expected_rows(mains, targets, ["building_id"])
    pairs_per_building = train_pairs.groupby("building_id").size().min()
    expected = mains[mains.ts >= TRAIN_CUTOFF].merge(
        targets.rename(columns={"watts": "actual_watts"}),
        "left",
        on=BUILDING_MINUTE_KEYS,
    )
    train_mean = (
        train_pairs.sort_values("ts")
        .groupby("building_id")
        .head(pairs_per_building)
        .actual_watts.mean()
    )
    expected = expected.assign(
        pairs_each=pairs_per_building,
        scale_watts=train_pairs.mains_watts.max(),
        usual=train_mean,
    )
    assert_estimates(
        query(spark, data_dir).toPandas(), expected, [], "mains_watts", 0.8
    )


def test_job_writes_estimates_metadata_and_scores(spark, data_dir, tmp_path):
    inputs = to_sorted_pandas(
        run_sql(data_dir, TOP_SUBMETER_SIGNAL_SQL), *BUILDING_MINUTE_KEYS
    ).rename(columns={"watts": "input_watts"})
    section_ids = (
        ~(inputs.groupby(["building_id", "period"]).ts.diff() <= timedelta(minutes=2))
    ).cumsum()
    valid_inputs = inputs[
        (inputs.ts < TRAIN_CUTOFF)
        | (section_ids.map(section_ids.value_counts()) >= 100)
    ]
    _, expected = build_expected_rows(
        valid_inputs,
        minutes(data_dir, "FROM target_minutes"),
        ["building_id", "meter_no"],
    )
    result = appliances.disaggregation_job(spark, data_dir, str(tmp_path)).toPandas()
    assert_estimates(result, expected, ["building_id"], "input_watts", 0.5)

    appliances.disaggregation_job(spark, data_dir, str(tmp_path))
    stored = (
        get_estimate_store(SharedPath(spark, f"{tmp_path}/store")).read().toPandas()
    )
    for kind, meter_no in (("estimate", result.meter_no), ("input", 1)):
        expected_stored = result.assign(
            kind=kind, meter_no=meter_no, watts=result[f"{kind}_watts"]
        )
        assert_same_rows(stored[stored.kind == kind], expected_stored[stored.columns])
    metadata, scores = (
        spark.read.parquet(f"{tmp_path}/{name}").toPandas()
        for name in ("metadata", "scores")
    )
    assert (
        metadata.groupby("building_id")
        .start_ts.min()
        .equals(result.groupby("building_id").ts.min())
    )
    assert (
        sorted(scores.building_id) == sorted(set(result.building_id))
        and (scores.rmse >= scores.mae).all()
    )


HELD_SECONDS_SQL = f"""
    WITH {POWER_MINUTES_CTE},
    means AS (
        SELECT building_id, meter_no, date_trunc('second', ts) AS measured, avg(watts) AS watts
        FROM power_readings NATURAL JOIN power_meters WHERE NOT is_mains AND isfinite(watts) GROUP BY ALL
    ),
    held AS (
        SELECT building_id, meter_no, measured + to_seconds(age) AS ts, arg_max(watts, measured) AS watts
        FROM means, range(121) AS ages(age) GROUP BY ALL
    ),
    phased AS (SELECT *, ts >= TIMESTAMP '{TRAIN_CUTOFF}' AS is_test FROM held),
    largest AS (
        SELECT building_id, meter_no, is_test FROM phased GROUP BY building_id, meter_no, is_test
        QUALIFY row_number() OVER (PARTITION BY building_id, is_test ORDER BY round(sum(watts), 3) DESC, meter_no) <= 5
    ),
    inputs AS (SELECT building_id, ts, sum(watts) AS input_watts FROM phased NATURAL JOIN largest GROUP BY ALL)
"""


def test_per_second_job(spark, data_dir, tmp_path):
    inputs = to_sorted_pandas(
        run_sql(data_dir, f"{HELD_SECONDS_SQL} FROM inputs"), *BUILDING_MINUTE_KEYS
    )
    targets = run_sql(
        data_dir, f"{HELD_SECONDS_SQL} FROM held NATURAL JOIN dish_washers"
    ).to_pandas()
    section_ids = (
        inputs.groupby(["building_id", inputs.ts < TRAIN_CUTOFF]).ts.diff()
        != timedelta(seconds=1)
    ).cumsum()
    valid_inputs = inputs[
        (inputs.ts < TRAIN_CUTOFF)
        | (section_ids.map(section_ids.value_counts()) >= 100)
    ]
    _, expected = build_expected_rows(
        valid_inputs, targets, ["building_id", "meter_no"]
    )
    result = appliances.disaggregate_by_second_job(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    assert_estimates(result, expected, ["building_id"], "input_watts", 0.5)
    metadata, scores = (
        spark.read.parquet(f"{tmp_path}/{name}").toPandas()
        for name in ("metadata", "scores")
    )
    assert set(metadata.sample_period) == {1} and scores.samples.sum() >= len(result)


def test_job_scores_every_second_without_shuffling_per_second_rows(spark, tmp_path):
    meter_key = {"building_id": 1, "meter_no": 2}
    second = timedelta(seconds=1)
    watts_by_offset = {
        100 * n + n % 7: 40.0 * (n % 5) for n in range(-100, 300) if not 90 < n < 99
    }
    data_dir = write_tables(
        tmp_path,
        power_meters=[meter_key | {"is_mains": False, "appliance": "dish washer"}],
        power_readings=[
            meter_key | {"ts": TRAIN_CUTOFF + offset * second, "watts": value}
            for offset, value in watts_by_offset.items()
        ],
    )
    shuffled_rows, _ = shuffled(
        spark,
        lambda: appliances.disaggregate_by_second_job(
            spark, data_dir, f"{tmp_path}/out"
        ),
    )
    estimates_df, scores_df, metadata_df = (
        spark.read.parquet(f"{tmp_path}/out/{n}")
        for n in ("estimates", "scores", "metadata")
    )
    assert shuffled_rows < estimates_df.count() / 4

    forward_filled = {
        offset + age: value
        for offset, value in watts_by_offset.items()
        for age in range(121)
    }
    rows = [
        (1, 2, TRAIN_CUTOFF + offset * second, value)
        for offset, value in forward_filled.items()
    ]
    ground_truth_df = spark.createDataFrame(
        rows, "building_id long, meter_no long, ts timestamp_ntz, watts double"
    )
    stored_df = get_estimate_store(SharedPath(spark, f"{tmp_path}/out/store")).read()
    assert dict(stored_df.groupBy("meter_no").count().collect()) == dict.fromkeys(
        [1, 2], estimates_df.count()
    )
    stored_df = stored_df.where("kind = 'estimate'")
    meters_df = spark.read.parquet(f"{data_dir}/power_meters.parquet")
    expected_scores_df = score_estimates(
        align_meters(stored_df, ground_truth_df, meters_df, every=second)
    )
    assert_same_rows(
        scores_df, expected_scores_df.withColumnRenamed("minutes", "samples")
    )
    assert_same_rows(metadata_df, build_run_metadata(stored_df, second, second))


def test_sample_weights_are_equivalent_to_repeated_rows(spark):
    columns = (
        "1 building_id",
        "id ts",
        "1 + id % 9 samples",
        "double(id) input_watts",
        "id + id % 4 * 9D target_watts",
    )
    pairs_df = spark.range(200).selectExpr(*columns)
    repeated_df = pairs_df.withColumn("copy", explode(sequence(lit(1), "samples")))
    keys = ["building_id"]
    models = curves.fit_stacked_disaggregator(
        pairs_df, keys, "samples"
    ), curves.fit_stacked_disaggregator(repeated_df, keys)
    assert_same_rows(*(curves.disaggregate(pairs_df, model, keys) for model in models))


def test_job_with_coarser_sample_period(spark, tmp_path):
    meter_key = {"building_id": 1, "meter_no": 1}
    data_dir = write_tables(
        tmp_path,
        power_meters=[meter_key | {"is_mains": False, "appliance": "dish washer"}],
        power_readings=[
            meter_key | {"ts": TRAIN_CUTOFF + timedelta(minutes=n), "watts": n % 10}
            for n in range(-100, 500)
        ],
    )
    result = to_sorted_pandas(
        appliances.disaggregation_job(spark, data_dir, sample_seconds=300), "ts"
    )
    assert list(result.ts) == [
        TRAIN_CUTOFF + timedelta(minutes=minute) for minute in range(0, 500, 5)
    ]
    np.testing.assert_allclose(result.estimate_watts, [2, 7] * 50)


def test_single_pair_building_does_not_truncate_pooled_stack_training_data(
    spark, tmp_path
):
    meters = [
        {
            "building_id": n // 2,
            "meter_no": n % 2,
            "is_mains": n % 2 == 0,
            "appliance": "oven",
        }
        for n in range(4)
    ]
    readings = [
        meter
        | {
            "ts": TRAIN_CUTOFF + timedelta(minutes=minute),
            "watts": 1000.0 * (minute % 3 == 1) + 100 * meter["is_mains"],
        }
        for meter in meters
        for minute in range(-300 if meter["building_id"] else -1, 30)
    ]
    data_dir = write_tables(tmp_path, power_meters=meters, power_readings=readings)
    result = appliances.disaggregate_by_pooled_stack(
        spark, data_dir, appliance="oven"
    ).toPandas()
    np.testing.assert_allclose(result.estimate_watts, result.actual_watts, atol=10)


def test_drops_sections_shorter_than_100_minutes(spark, tmp_path):
    minute_offsets = [
        *range(-50, 0),
        *range(10, 109),
        *range(111, 161),
        *range(162, 212),
    ]
    meter_key = {"building_id": 1, "meter_no": 1}
    data_dir = write_tables(
        tmp_path,
        power_meters=[meter_key | {"is_mains": False, "appliance": "dish washer"}],
        power_readings=[
            meter_key | {"ts": TRAIN_CUTOFF + timedelta(minutes=minute), "watts": 0.0}
            for minute in minute_offsets
        ],
    )
    result = to_sorted_pandas(appliances.disaggregation_job(spark, data_dir), "ts")
    assert list(result.ts) == [
        TRAIN_CUTOFF + timedelta(minutes=minute) for minute in minute_offsets[-100:]
    ]
    assert (result.estimate_watts == 0).all()


def test_curves_interpolate_and_clamp_to_endpoints(spark):
    values = [-1.0, 1.0, 1.5, 2.0, 3.5, 4.0, 9.0]
    for points in ([(1.0, 10.0), (2.0, 30.0), (4.0, 0.0)], [(2.0, 7.0)]):
        schema = "curve array<struct<input double, target double>>, x double"
        df = spark.createDataFrame([(points, x) for x in values], schema)
        interpolated = [
            row[0]
            for row in df.select(
                curves.interpolate_curve(col("curve"), col("x"))
            ).collect()
        ]
        assert interpolated == pytest.approx(np.interp(values, *zip(*points)))


@pytest.mark.parametrize(
    "query",
    [
        appliances.disaggregate_all_appliances,
        appliances.disaggregate_across_buildings,
        appliances.disaggregation_job,
        streams.stream_disaggregate,
    ],
)
def test_returns_no_rows_without_training_pairs(spark, tmp_path, query):
    meter_key = {"building_id": 1, "meter_no": 1}
    tables = {
        "power_meters": [meter_key | {"is_mains": True}],
        "power_readings": [meter_key | {"ts": TRAIN_CUTOFF, "watts": 5.0}],
    }
    assert query(spark, write_tables(tmp_path, **tables)).count() == 0
