"""Test helpers for comparing results, running SQL and writing small tables."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from meterflow.runtime import BLOCK_ROWS_SETTING
from meterflow.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

NAN = math.nan

# Force small tables through the large-data code paths: many blocks per series and no automatic broadcast joins.
LARGE_DATA_SETTINGS = {
    BLOCK_ROWS_SETTING: 16,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

TableLike = DataFrame | pa.Table | pd.DataFrame | Sequence[Mapping]


def get_sample_dir(name: str = "sf0.001") -> str:
    """Return the path to a sample dataset under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def write_tables(output_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in SCHEMAS.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[data_type] for column, data_type in columns.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, [])), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with the input tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql).arrow())


def to_arrow_table(data: TableLike) -> pa.Table:
    """Convert a table-like result to an Arrow table."""
    if isinstance(data, DataFrame):
        return data.toArrow()
    if isinstance(data, pd.DataFrame):
        return pa.Table.from_pandas(data, preserve_index=False)
    return data if isinstance(data, pa.Table) else pa.Table.from_pylist(list(data))


def to_sorted_pandas(data: TableLike, *order_by: str) -> pd.DataFrame:
    """Convert a table-like result to a pandas DataFrame sorted by the given columns."""
    return (
        to_arrow_table(data).to_pandas().sort_values(list(order_by), ignore_index=True)
    )


def _is_floating_type(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(
        data_type.value_type if pa.types.is_list(data_type) else data_type
    )


def assert_same_rows(
    actual: TableLike, expected: TableLike, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order. Floats are compared with a tolerance, but null never equals NaN."""
    actual, expected = to_arrow_table(actual), to_arrow_table(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    if not expected.num_columns:
        return
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names}, expected {expected.column_names}"
    sort_fields = (
        field
        for field in actual.schema
        if not _is_floating_type(field.type) and not pa.types.is_list(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    if sort_keys:
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name].cast(field.type)
        if not _is_floating_type(field.type):
            assert left.equals(
                right
            ), f"{field.name}: {left.to_pylist()[:20]}, expected {right.to_pylist()[:20]}"
            continue
        if pa.types.is_list(field.type):
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        assert left.is_null().equals(
            right.is_null()
        ), f"{field.name} is null in other rows"
        rtol = 1e-6 if field.type == pa.float32() else tolerance
        np.testing.assert_allclose(
            left.to_numpy(), right.to_numpy(), rtol, tolerance, err_msg=field.name
        )


def run_queries_concurrently(
    request: pytest.FixtureRequest, run_query: Callable[[Callable], object]
) -> dict[Callable, Future]:
    """Concurrently run the ``query`` parameter of every selected test that uses the requesting fixture.

    A single small query leaves most cores idle. Any exception is raised in the test that reads that query's result.
    """
    cases = (
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    queries = [
        case["query"]
        for case in cases
        if case.get(request.fixturename) == getattr(request, "param", None)
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {query: pool.submit(run_query, query) for query in queries}


def shuffled(spark: SparkSession, action: Callable[[], object]) -> tuple[int, int]:
    """Run an action and return its total shuffle write records and bytes."""
    context = spark._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    store = context.statusStore()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = filter(
        tracker.getStageInfo,
        range(first_stage_id, context.dagScheduler().nextStageId()),
    )
    stages = [store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.shuffleWriteBytes() for stage in stages
    )


@contextmanager
def override_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
