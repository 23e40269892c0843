"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterflow.runtime import (
    temporary_default_setting,
    materialize,
    repartition_for_compute,
)
from meterflow.sources.tables import get_table_path

# Broadcast up to this many ids (at most 64 MB); larger sets use a shuffle join.
MAX_BROADCAST_IDS = 2_000_000

# Keep Arrow batches small, since the JVM and the Python worker each hold several off-heap copies.
_ARROW_BATCH_BYTES = 7 << 20
_PACKED_ROWS_PER_BATCH = 64
_PACKED_BATCH_BYTES = 1 << 20


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read one of the corpus tables: ``documents``, ``labels``, ``pages`` or ``conversations``."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def text_hash() -> Column:
    """Hash the text. Together with ``doc_id``, the hash identifies a row even if ids are null or duplicated."""
    return xxhash64(text_or_empty()).alias("text_hash")


def row_key() -> Column:
    """Build a null-safe composite join key from the document id and text hash."""
    return struct(col("doc_id").cast("long").alias("doc_id"), text_hash()).alias("row")


def null_safe_key(col_name: str) -> Column:
    """Build a join key from a string column, treating null as a distinct value."""
    return coalesce(concat(lit("="), col(col_name)), lit("null"))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stage(df: DataFrame, purpose: str, until: ExitStack | None = None) -> DataFrame:
    """Materialize ``df`` in shared scratch space so that Spark can clean up its upstream shuffle files."""
    spark = df.sparkSession
    with (
        temporary_default_setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        temporary_default_setting(
            spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_ARROW_BATCH_BYTES)
        ),
    ):
        return materialize(df, purpose, until=until, compression="zstd")


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids``.

    Up to ``MAX_BROADCAST_IDS`` ids are broadcast to avoid shuffling the documents.
    """
    ids = ids.select("doc_id")
    return docs.join(
        broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids,
        "doc_id",
        "left_semi",
    )


def wrap_in_struct(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest all columns in a ``document`` struct and add ``extra_cols`` alongside it, avoiding name collisions."""
    return docs.select(struct("*").alias("document"), *extra_cols)


def filter_by_row_keys(
    docs: DataFrame, keys_df: DataFrame, once: bool = False
) -> DataFrame:
    """Return the documents that match ``keys_df`` on ``doc_id`` and ``text_hash``.

    If ``once`` is set, rows with the same id and text are deduplicated.
    """
    row_keys = keys_df.select(struct("doc_id", "text_hash").alias("row"))
    matched_df = wrap_in_struct(docs, row_key()).join(row_keys, "row", "left_semi")
    return (matched_df.dropDuplicates(["row"]) if once else matched_df).select(
        "document.*"
    )


def _batch_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Batch rows by row count or total size of their binary values, whichever limit is reached first."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(
            len(value) for value in row.values() if isinstance(value, bytes)
        )
        if len(batch) == _PACKED_ROWS_PER_BATCH or batch_bytes >= _PACKED_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def map_packed(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields a few large rows as dicts. Missing fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(rows, arrow_schema)
            for rows in _batch_rows(func(batches))
        )

    return df.mapInArrow(map_partition, schema)


def iter_packed_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield large rows as dicts, converting a few at a time."""
    for batch in batches:
        chunk_size = min(
            _PACKED_ROWS_PER_BATCH,
            1 + batch.num_rows * _PACKED_BATCH_BYTES // (batch.nbytes + 1),
        )
        for start in range(0, batch.num_rows, chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def reduce_packed(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, Iterator[dict]], Iterable[dict]],
    schema: str,
    sort_cols: Sequence[str] = (),
) -> DataFrame:
    """Shuffle large rows by ``keys`` and stream each group, sorted by ``sort_cols``, through ``func(key, rows)``."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for key, rows in groupby(
            iter_packed_rows(batches), lambda row: tuple(row[name] for name in keys)
        ):
            yield from func(key, rows)

    return map_packed(
        repartition_for_compute(df, *keys).sortWithinPartitions(*keys, *sort_cols),
        reduce_partition,
        schema,
    )
