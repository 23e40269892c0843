"""Date-partitioned batch tables, where the cost of a batch scales with the data it touches, not with table size.

Every batch is partitioned by day, sorted by key, and includes a small manifest mapping each day to the batches that
contain it. A lookup uses the manifest to prune partitions, then skips data within them by key and time. A row that
arrives a year late therefore reads only one extra day. Once a day has accumulated several parts at the same compaction
level, the next batch compacts them into one, so its part count grows logarithmically with its batch count.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from meterflow.sources.batches import (
    AppendTable,
    Combine,
    merge_partial_aggregates,
    latest,
)
from meterflow.sources.folders import SharedPath

_MANIFEST_FILE = "_days.json"
_DAY_PARTITION_PREFIX = "day="
_VERSION_COLUMN = "written_in"

# Above this many days, the predicate costs more in query planning than it saves in scanning.
_MAX_FILTERED_DAYS = 16

# Maps each day to its parts, oldest first, as (batch ID, compaction level).
Manifest = dict[str, list[tuple[int, int]]]


def get_affected_partitions(
    df: DataFrame, entity_col: str, time_col: str = "ts", day_expr: str = "date(ts)"
) -> tuple[list[str], Column]:
    """Return the days in ``df`` and a data-skipping predicate with literal entity and time bounds for each day."""
    dtypes = dict(df.dtypes)
    bounds = (
        agg_func(name).cast("string")
        for name in (entity_col, time_col)
        for agg_func in (F.min, F.max)
    )
    daily_bounds = df.groupBy(expr(day_expr).cast("string")).agg(*bounds).collect()

    def in_range(name: str, low: str, high: str) -> Column:
        return col(name).between(
            lit(low).cast(dtypes[name]), lit(high).cast(dtypes[name])
        )

    day_predicates = (
        in_range(entity_col, *row[1:3]) & in_range(time_col, *row[3:])
        for row in daily_bounds
    )
    predicate = (
        reduce(operator.or_, day_predicates, lit(False))
        if len(daily_bounds) <= _MAX_FILTERED_DAYS
        else lit(True)
    )
    return [row[0] for row in daily_bounds], predicate


@dataclass(frozen=True, kw_only=True)
class KeyedTable(AppendTable):
    """An insert-only table that keeps the first row written for each key.

    The first of ``keys`` identifies the entity and the last is its time column, which the SQL expression ``day`` uses.
    With ``rebalance`` off, rows are written without a shuffle, so they should already be clustered by output partition.
    """

    keys: tuple[str, ...]
    day: str = "date(ts)"
    partition_by: tuple[str, ...] = ()
    compact_at: int = 8
    rebalance: bool = True

    def insert(self, batch_id: int, df: DataFrame) -> None:
        """Commit the rows whose keys are not yet in the table. ``df`` must have one row per key."""
        self.commit(batch_id, lambda: self.unseen(df, batch_id))

    def unseen(self, df: DataFrame, before: int) -> DataFrame:
        """Return the rows of ``df`` whose keys were not stored prior to batch ``before``."""
        return df.join(self._around(df, before), list(self.keys), "left_anti")

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows added by a batch, excluding those it only rewrote during compaction."""
        batch_df = self._scan(
            [self._batch_folder(batch_id)], f"{_VERSION_COLUMN} bigint"
        )
        return batch_df.filter(col(_VERSION_COLUMN) == batch_id).select(self.columns)

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self._current(self._parts(self._manifest(self.next_batch())))

    def _current(self, versioned_df: DataFrame) -> DataFrame:
        return versioned_df.drop(_VERSION_COLUMN)

    def _around(self, df: DataFrame, before: int) -> DataFrame:
        manifest = self._manifest(before)
        if not manifest:
            return self._parts({})
        days, predicate = get_affected_partitions(
            df, self.keys[0], self.keys[-1], self.day
        )
        return self._parts({day: manifest.get(day, []) for day in days}).filter(
            predicate
        )

    def _manifest(self, before: int) -> Manifest:
        return (
            json.loads((self._batch_folder(before - 1) / _MANIFEST_FILE).read_text())
            if before
            else {}
        )

    def _parts(self, manifest: Manifest) -> DataFrame:
        paths = [
            self._batch_folder(batch_id) / f"{_DAY_PARTITION_PREFIX}{day}"
            for day, parts in manifest.items()
            for batch_id, _ in parts
        ]
        return self._scan(paths, f"{_VERSION_COLUMN} bigint").select(
            *self.columns, _VERSION_COLUMN
        )

    def _write(self, df: DataFrame, batch_id: int, staging: SharedPath) -> None:
        manifest = self._manifest(batch_id)
        threshold = self.compact_at
        recent_parts = {
            day: parts[-threshold:]
            for day, parts in manifest.items()
            if len(parts) >= threshold
        }
        parts_to_compact = {
            day: parts
            for day, parts in recent_parts.items()
            if parts[0][1] == parts[-1][1]
        }
        compacted_df = self._current(self._parts(parts_to_compact)).withColumn(
            _VERSION_COLUMN, lit(batch_id - 1).cast("bigint")
        )
        partition_cols = ["day", *self.partition_by]
        combined_df = (
            df.withColumn(_VERSION_COLUMN, lit(batch_id))
            .unionByName(compacted_df)
            .withColumn("day", expr(self.day))
        )
        partitioned_df = (
            combined_df.hint("rebalance", *partition_cols)
            if self.rebalance
            else combined_df
        )
        sorted_df = partitioned_df.sortWithinPartitions(*partition_cols, *self.keys)
        # The Parquet v2 writer delta-encodes the sorted timestamps.
        sorted_df.write.option("parquet.writer.version", "v2").partitionBy(
            *partition_cols
        ).parquet(staging.uri)
        for day in (
            name.removeprefix(_DAY_PARTITION_PREFIX)
            for name in staging.names()
            if name.startswith(_DAY_PARTITION_PREFIX)
        ):
            if day in parts_to_compact:
                manifest[day][-threshold:] = [
                    (batch_id, parts_to_compact[day][0][1] + 1)
                ]
            else:
                manifest.setdefault(day, []).append((batch_id, 0))
        (staging / _MANIFEST_FILE).write_text_once(json.dumps(manifest))


class UpdatableKeyedTable(KeyedTable):
    """A keyed table that supports upserts: a later batch can replace the row for a key."""

    def near(self, df: DataFrame, before: int, on: Sequence[str] = ()) -> DataFrame:
        """Look up the latest rows prior to batch ``before`` that match ``df`` on ``on`` (default: the table keys)."""
        on = list(on or self.keys)
        return self._current(
            self._around(df, before).join(df.select(on), on, "left_semi")
        ).select(self.columns)

    def merge(
        self,
        batch_id: int,
        partials: DataFrame,
        merge_funcs: Mapping[str, Combine] | None = None,
        label: str | None = None,
    ) -> None:
        """Merge ``partials`` (one row per key) with the stored aggregates and commit the result.

        Columns are summed unless ``merge_funcs`` maps them to another function of the new and stored values.
        """
        self.commit(
            batch_id,
            lambda: merge_partial_aggregates(
                partials, self.near(partials, batch_id), self.keys, merge_funcs or {}
            ),
            label,
        )

    def _current(self, versioned_df: DataFrame) -> DataFrame:
        return latest(versioned_df, self.keys, _VERSION_COLUMN)
