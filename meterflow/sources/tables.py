"""Schemas and readers for the fleet's input tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators.cleaning import drop_incomplete, nan_to_null

CIRCUIT_COLUMNS = ("furnace_kw", "fridge_kw", "washer_kw", "dryer_kw")
KW_COLUMNS = ("use_kw", "gen_kw", "grid_kw", *CIRCUIT_COLUMNS)
WEATHER_MEASURES = (
    "temperature",
    "apparent_temperature",
    "humidity",
    "visibility",
    "pressure",
    "wind_speed",
    "wind_bearing",
    "cloud_cover",
    "precip_intensity",
    "precip_probability",
    "dew_point",
)

SCHEMAS: dict[str, dict[str, str]] = {
    "homes": {
        "home_id": "bigint",
        "station_id": "bigint",
        "cutover_ts": "timestamp_ntz",
        "plan_start": "timestamp_ntz",
    },
    "meter_readings": {
        "reading_id": "bigint",
        "home_id": "bigint",
        "ts": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **dict.fromkeys(KW_COLUMNS, "double"),
    },
    "weather_hours": {
        "station_id": "bigint",
        "epoch_seconds": "bigint",
        "icon": "string",
        "summary": "string",
        **{
            name: "int" if name == "wind_bearing" else "double"
            for name in WEATHER_MEASURES
        },
    },
    "load_forecasts": {
        "home_id": "bigint",
        "model_name": "string",
        "step_no": "bigint",
        "prediction_kw": "double",
    },
    "meter_files": {
        "file_id": "bigint",
        "home_id": "bigint",
        "file_name": "string",
        "body": "string",
    },
    "weather_files": {
        "file_id": "bigint",
        "station_id": "bigint",
        "file_name": "string",
        "body": "string",
    },
    "forecast_files": {
        "file_id": "bigint",
        "home_id": "bigint",
        "model_name": "string",
        "file_name": "string",
        "body": "string",
    },
    "power_meters": {
        "building_id": "bigint",
        "meter_no": "bigint",
        "is_mains": "boolean",
        "appliance": "string",
        "on_threshold": "double",
    },
    "power_readings": {
        "building_id": "bigint",
        "meter_no": "bigint",
        "ts": "timestamp_ntz",
        "watts": "double",
    },
    "appliance_estimates": {
        "building_id": "bigint",
        "meter_no": "bigint",
        "ts": "timestamp_ntz",
        "watts": "float",
    },
}

# The entity and time key columns of each table. They must not be null.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "homes": ("home_id",),
    "meter_readings": ("home_id", "ts"),
    "weather_hours": ("station_id", "epoch_seconds"),
    "load_forecasts": ("home_id", "model_name", "step_no"),
    "meter_files": ("file_id",),
    "weather_files": ("file_id",),
    "forecast_files": ("file_id",),
    "power_meters": ("building_id", "meter_no"),
    "power_readings": ("building_id", "meter_no", "ts"),
    "appliance_estimates": ("building_id", "meter_no", "ts"),
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def get_table_ddl(table_name: str) -> str:
    """Return the schema of an input table as a DDL string."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in SCHEMAS[table_name].items()
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, dropping rows with null keys and converting NaN to null.

    Joins add null filters on their keys anyway. Applying them here keeps all branches of a query plan identical, so
    Spark can reuse a single scan and shuffle.
    """
    df = spark.read.schema(get_table_ddl(table_name)).parquet(
        get_table_path(data_dir, table_name)
    )
    return nan_to_null(drop_incomplete(df, TABLE_KEYS[table_name]))


def validate_schemas(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> None:
    """Raise ValueError if a stored table has a missing column or a type mismatch.

    Extra columns are allowed, and a table without a declared schema only has to be readable.
    """
    errors = []
    for table_name in table_names:
        actual_types = dict(
            spark.read.parquet(get_table_path(data_dir, table_name)).dtypes
        )
        errors += [
            f"{table_name}.{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
            for column, expected_type in SCHEMAS.get(table_name, {}).items()
            if actual_types.get(column) != expected_type
        ]
    if errors:
        raise ValueError("Unexpected input schema: " + "; ".join(errors))
