"""Data quality and profiling reports for the fleet tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterflow.operators import profiling
from meterflow.plans.fleet import Fleet
from meterflow.runtime import repartition_for_compute
from meterflow.sources.outputs import JobRun
from meterflow.sources.tables import KW_COLUMNS, WEATHER_MEASURES, read_table

MEASURES = (*KW_COLUMNS, *WEATHER_MEASURES)


def meter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw readings per home: row counts, time span, most common interval, longest gap and column ranges."""
    readings_df = read_table(spark, data_dir, "meter_readings")
    stats_df = profiling.table_profile(readings_df, ["home_id"], ["ts", *KW_COLUMNS])
    return stats_df.join(
        profiling.cadence_profile(readings_df, ["home_id"]), "home_id"
    ).select(
        "home_id",
        "n_rows",
        "n_times",
        col("ts_min").alias("first_ts"),
        col("ts_max").alias("last_ts"),
        "usual_gap",
        "longest_gap",
        *(f"{name}_{stat}" for name in KW_COLUMNS for stat in ("min", "max")),
    )


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per home and column in the joined hourly table, ranked by descending count."""
    hourly_df = Fleet.read(spark, data_dir).hours(dense=True)
    return profiling.missing_profile(
        hourly_df, ["home_id"], MEASURES
    ).withColumnRenamed("n_rows", "hours")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the hourly load, circuit and weather columns for each home."""
    hourly_df = repartition_for_compute(
        Fleet.read(spark, data_dir).hours(dense=True), "home_id"
    )
    return profiling.correlation_matrix(
        hourly_df, ["home_id"], MEASURES
    ).withColumnRenamed("n_rows", "hours")


def redundant_features(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.9
) -> DataFrame:
    """Find each home's daily columns that are highly correlated with an earlier column and can be dropped."""
    daily_df = repartition_for_compute(Fleet.read(spark, data_dir).days(), "home_id")
    return profiling.redundant_features(daily_df, ["home_id"], MEASURES, threshold)


def approx_scaling_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet-wide quartiles of every kW column in one pass, for feature scaling in pooled models."""
    return profiling.approximate_quartiles(
        read_table(spark, data_dir, "meter_readings"), KW_COLUMNS
    )


def narrow_numeric_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Downcast each numeric column of the meter and weather tables to the smallest type that fits its range.

    Writes both tables under their original names, plus a ``types`` report listing the selected types.
    """
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("meter_readings", "weather_hours")
    }
    run = JobRun.start(
        spark, "narrow_numeric_types", data_dir, list(tables), output_dir
    )
    reports = (
        profiling.narrowest_types(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    types_df = run.table("types", lambda: reduce(DataFrame.union, reports))
    run.tables(
        {
            name: partial(
                profiling.narrow_numeric_types,
                df,
                types_df.filter(col("table_name") == name),
            )
            for name, df in tables.items()
        }
    )
    return types_df
