"""Spark, Arrow and NumPy conversion helpers for the few steps that run in Python."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def extend_schema(schema: StructType, fields_ddl: str) -> StructType:
    """Return a nullable copy of ``schema`` with the fields of a DDL string appended."""
    return StructType([*schema.toNullable(), *StructType.fromDDL(fields_ddl)])


def build_table_with_keys(
    group: pa.Table | pa.RecordBatch,
    keys: Sequence[str],
    columns: Mapping[str, Sequence],
) -> pa.Table:
    """Build an Arrow table from ``columns``, prepending the group's key values to each row."""
    num_rows = len(next(iter(columns.values())))
    return pa.table(
        {**{key: pa.repeat(group[key][0], num_rows) for key in keys}, **columns}
    )


def to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    return np.asarray(pc.list_flatten(arrays)).reshape(len(arrays), -1)


def build_table_from_records(
    group: pa.Table, keys: Sequence[str], records: Sequence[Mapping], schema: StructType
) -> pa.Table:
    """Build an Arrow table from a small, possibly empty list of records, adding the group's key values to each."""
    key_values = {key: group[key][0].as_py() for key in keys}
    return pa.Table.from_pylist(
        [{**key_values, **record} for record in records], to_arrow_schema(schema)
    )
