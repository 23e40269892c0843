"""Tests for readers, stores and job restarts. All file contents are synthetic."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import array_join

from meterflow.plans import appliances, features, ingestion_sql, power, profiling
from meterflow.runtime import materialize
from meterflow.sources.batches import UpsertTable
from meterflow.sources.dated import UpdatableKeyedTable
from meterflow.sources.folders import SharedPath
from meterflow.sources.hourly_table import HourlyLoadTable
from meterflow.sources.lines import WHOLE_FILE_SETTING, TextFolder
from meterflow.sources.outputs import JobRun
from meterflow.sources.power_store import PowerStore
from meterflow.sources.tables import validate_schemas, read_table
from tests import odd_fleet
from tests.helpers import assert_same_rows, run_sql, override_settings, write_tables


def test_split_reads_match_whole_file_reads(spark, tmp_path):
    lines = [
        "\N{BYTE ORDER MARK}a,é",
        *(f"{n},x\ry" if n % 9 else "" for n in range(400)),
        "last",
    ]
    (tmp_path / "crlf.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "lf.csv").write_bytes("\n".join(lines).encode())
    for index, line_ending in enumerate(["\r", "\n", "\r\n", "\n\r", "\r\r\n\n"]):
        (tmp_path / f"marked-{index}.csv").write_bytes(
            ("\n".join(lines) + line_ending).encode()
        )
        (tmp_path / f"unmarked-{index}.csv").write_bytes(
            ("\n".join(lines[2:]) + line_ending).encode()
        )
    (tmp_path / "small.csv").write_text("b\n1")
    whole_file_df = (
        TextFolder(spark, str(tmp_path))
        .lines()
        .withColumn("header", array_join("header", "|"))
    )
    with override_settings(
        spark, {WHOLE_FILE_SETTING: 100, "spark.sql.files.maxPartitionBytes": 500}
    ):
        split_df = (
            TextFolder(spark, str(tmp_path))
            .lines()
            .withColumn("header", array_join("header", "|"))
        )
    assert_same_rows(split_df, whole_file_df)


def test_duplicate_or_out_of_order_week_is_applied_once(spark, odd_dir, tmp_path):
    readings = read_table(spark, odd_dir, "meter_readings")
    table = HourlyLoadTable(SharedPath(spark, str(tmp_path)))
    table.apply(
        readings.filter("received_at >= '2014-11-03' AND received_at < '2014-11-10'")
    )
    table.apply(readings)
    assert list(table.applied()) == [
        "2014-11-03",
        "2014-10-27",
        "2014-11-10",
        "2014-11-17",
    ]
    assert_same_rows(
        table.read(), run_sql(odd_dir, ingestion_sql.REFRESHED_HOURLY_LOAD_SQL)
    )


def test_late_row_lookup_prunes_partitions_and_hot_partitions_are_compacted(
    spark, tmp_path, capsys
):
    schema = "home_id bigint, ts timestamp_ntz, total bigint"
    table = UpdatableKeyedTable(
        SharedPath(spark, str(tmp_path)), schema, keys=("home_id", "ts"), compact_at=2
    )

    def make_daily_df(*day_offsets):
        return spark.createDataFrame(
            [
                (1, datetime(2014, 1, 1) + timedelta(offset), 1)
                for offset in day_offsets
            ],
            schema,
        )

    for batch_id in range(8):
        table.merge(
            batch_id, materialize(make_daily_df(batch_id, 300).coalesce(1), "rows")
        )
    matched_df = table.near(make_daily_df(1, 300), before=8)
    scanned_days = sorted(
        re.search("day=([^/]+)", file)[1] for file in matched_df.inputFiles()
    )
    assert (
        scanned_days[0] == "2014-01-02"
        and set(scanned_days[1:]) == {"2014-10-28"}
        and len(scanned_days) <= 4
    )
    matched_df.explain("formatted")
    assert re.search("PushedFilters: .*home_id.*2014-01-02", capsys.readouterr().out)
    assert sorted(row.total for row in matched_df.collect()) == [1, 8]
    assert [table.changes(batch_id).count() for batch_id in range(8)] == [
        2
    ] * 8 and table.read().count() == 9


def test_snapshots_contain_full_table_and_preserve_results(spark, tmp_path):
    table = UpsertTable(
        SharedPath(spark, str(tmp_path)),
        "id bigint, total bigint",
        keys=("id",),
        snapshot_every=2,
    )
    for batch_id, row in [
        (0, (1, 10)),
        (1, (2, 20)),
        (2, (1, 1)),
        (2, (1, 1)),
        (3, (2, 2)),
    ]:
        table.merge(batch_id, spark.createDataFrame([row], table.schema))
    assert sorted(table.changes(2).collect()) == [(1, 11), (2, 20)]
    assert sorted(table.read(before=2).collect()) == [(1, 10), (2, 20)]
    assert sorted(table.read().collect()) == [(1, 11), (2, 22)]


def test_appending_estimates_is_idempotent(spark, odd_dir, tmp_path):
    tables = odd_fleet.tables()
    single_meter_rows = [
        row for row in tables["appliance_estimates"] if row["meter_no"] == 3
    ]
    output_dir = str(tmp_path / "out")
    partial_data_dir = write_tables(
        tmp_path, **tables | {"appliance_estimates": single_meter_rows}
    )
    appliances.write_estimate_store(spark, partial_data_dir, output_dir)
    for _ in range(2):
        stored_df = appliances.write_estimate_store(spark, odd_dir, output_dir)
    assert_same_rows(stored_df, appliances.write_estimate_store(spark, odd_dir))


def test_power_store_filters_by_building_and_half_open_window(spark, odd_dir, tmp_path):
    power.power_store_windows(spark, odd_dir, str(tmp_path))
    readings = read_table(spark, odd_dir, "power_readings").filter(
        "building_id IN (2, 3)"
    )
    timestamps = sorted(row.ts for row in readings.collect())
    window_df = PowerStore(SharedPath(spark, f"{tmp_path}/power")).read(
        [2, 3], timestamps[10], timestamps[200]
    )
    assert sorted(row.ts for row in window_df.collect()) == [
        ts for ts in timestamps if timestamps[10] <= ts < timestamps[200]
    ]


def test_downcasting_numeric_types_preserves_row_count(spark, odd_dir, tmp_path):
    type_report = profiling.narrow_numeric_types(
        spark, odd_dir, str(tmp_path)
    ).collect()
    for name in ("meter_readings", "weather_hours"):
        downcast_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert downcast_df.count() == read_table(spark, odd_dir, name).count()
        assert {
            (row.column_name, row.new_type)
            for row in type_report
            if row.table_name == name
        } <= set(downcast_df.dtypes)


def test_missing_values_are_reported_before_they_are_dropped(spark, odd_dir, tmp_path):
    features.gappy_meter_features_job(spark, odd_dir, str(tmp_path))
    missing_counts = dict(
        spark.read.parquet(f"{tmp_path}/missing_values")
        .select("column_name", "missing")
        .collect()
    )
    assert (
        len(missing_counts) == 18
        and missing_counts["dryer_kw"] > missing_counts["gen_kw"] > 0
    )


def test_rejects_output_dir_reuse_with_different_settings_or_inputs(
    spark, odd_dir, empty_dir, tmp_path
):
    for _ in range(2):
        JobRun.start(spark, "job", odd_dir, ["homes"], str(tmp_path), size=1)
    for data_dir, size in ((odd_dir, 2), (empty_dir, 1)):
        with pytest.raises(ValueError, match="choose a new folder"):
            JobRun.start(spark, "job", data_dir, ["homes"], str(tmp_path), size=size)


def test_schema_validation_reports_type_mismatches_and_missing_columns(spark, tmp_path):
    spark.createDataFrame(
        [("1", 2)], "home_id string, station_id bigint"
    ).write.parquet(f"{tmp_path}/homes.parquet")
    with pytest.raises(
        ValueError,
        match="home_id is string, expected bigint; homes.cutover_ts is missing",
    ):
        validate_schemas(spark, str(tmp_path), ["homes"])
