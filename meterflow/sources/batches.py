"""Parquet tables written in numbered batches, for incremental and streaming jobs.

Each batch is committed atomically as one ``batch=<n>`` folder, with IDs starting at 0. Commits are idempotent, so a
job can replay its last batch after a restart. Committed data is immutable, so writes do not affect concurrent
readers. A table supports only one writer at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by
from pyspark.sql.types import StructType

from meterflow.sources.folders import SharedPath

_LABEL_COLUMN = "_label"

Combine = Callable[[Column, Column], Column]


def null_safe_add(new: Column, stored: Column) -> Column:
    """Add two partial sums or counts, either of which may be null."""
    return coalesce(new + stored, new, stored)


def merge_partial_aggregates(
    partials: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    merge_funcs: Mapping[str, Combine],
) -> DataFrame:
    """Merge each partial aggregate with its key's stored row, summing columns not listed in ``merge_funcs``."""
    merged_columns = (
        merge_funcs.get(name, null_safe_add)(
            col(f"new.{name}"), col(f"stored.{name}")
        ).alias(name)
        for name in stored.columns
        if name not in keys
    )
    return (
        partials.alias("new")
        .join(stored.alias("stored"), list(keys), "left")
        .select(*keys, *merged_columns)
    )


def latest(history: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key, dropping the version column."""
    columns = [name for name in history.columns if name != version_col]
    latest_values = (
        max_by(name, version_col).alias(name) for name in columns if name not in keys
    )
    return history.groupBy(*keys).agg(*latest_values).select(columns)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table written in batches. ``schema`` is a DDL string."""

    folder: SharedPath
    schema: str

    @cached_property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return StructType.fromDDL(self.schema).names

    def next_batch(self) -> int:
        """Return the next batch ID (the committed batch count), using binary search to avoid listing all batches."""
        upper_bound = 1
        while self._batch_folder(upper_bound - 1).exists():
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            upper_bound // 2,
            key=lambda n: not self._batch_folder(n).exists(),
        )

    def commit(
        self, batch_id: int, build: Callable[[], DataFrame], label: str | None = None
    ) -> None:
        """Build and write a batch unless it is already committed. ``label`` optionally records its lineage."""

        def write_batch(uri: str) -> None:
            staging = SharedPath(self.folder.spark, uri)
            self._write(build().select(self.columns), batch_id, staging)
            if label is not None:
                (staging / _LABEL_COLUMN).write_text_once(label)

        if batch_id > 0 and not self._batch_folder(batch_id - 1).exists():
            raise ValueError(
                f"Batch {batch_id} of {self.folder.uri} cannot be committed before batch {batch_id - 1}."
            )
        self._batch_folder(batch_id).create_once(write_batch)

    def label(self, batch_id: int) -> str:
        """Return the label that a batch was committed with."""
        return (self._batch_folder(batch_id) / _LABEL_COLUMN).read_text()

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows written by a single batch."""
        return self._scan([self._batch_folder(batch_id)]).select(self.columns)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._scan([self.folder] if self.next_batch() else []).select(
            self.columns
        )

    def _batch_folder(self, batch_id: int) -> SharedPath:
        return self.folder / f"batch={batch_id}"

    def _write(self, df: DataFrame, batch_id: int, staging: SharedPath) -> None:
        df.write.parquet(staging.uri)

    def _scan(
        self, paths: Sequence[SharedPath], extra_fields: str = "batch bigint"
    ) -> DataFrame:
        spark = self.folder.spark
        schema = f"{self.schema}, {extra_fields}"
        if not paths:
            return spark.createDataFrame([], schema).limit(0)
        return (
            spark.read.schema(schema)
            .option("basePath", self.folder.uri)
            .parquet(*(path.uri for path in paths))
        )


@dataclass(frozen=True, kw_only=True)
class UpsertTable(AppendTable):
    """A job state table in which each batch upserts rows by ``keys``.

    Batches whose ID is a multiple of ``snapshot_every`` are full snapshots, and reads start from the latest snapshot.
    A row that fails the SQL predicate ``live`` is a tombstone: its key is hidden, then dropped by the next snapshot.
    """

    keys: tuple[str, ...]
    snapshot_every: int = 32
    live: str = "true"

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest row per live key, optionally as it was ``before`` a batch. Key filters are pushed down."""
        before = self.next_batch() if before is None else before
        snapshot_id = max(before - 1, 0) // self.snapshot_every * self.snapshot_every
        history = self._scan(
            [self._batch_folder(batch_id) for batch_id in range(snapshot_id, before)]
        )
        return latest(history, self.keys, "batch").filter(self.live)

    def merge(self, batch_id: int, partials: DataFrame) -> None:
        """Add ``partials`` (one row per key) to the stored aggregates and commit the result."""
        self.commit(
            batch_id,
            lambda: merge_partial_aggregates(
                partials, self.read(batch_id), self.keys, {}
            ),
        )

    def _write(self, df: DataFrame, batch_id: int, staging: SharedPath) -> None:
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            stored = self.read(batch_id).withColumn("batch", lit(batch_id - 1))
            df = latest(
                stored.unionByName(df.withColumn("batch", lit(batch_id))),
                self.keys,
                "batch",
            )
        df.write.parquet(staging.uri)
