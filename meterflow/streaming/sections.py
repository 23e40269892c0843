"""Incrementally maintain the contiguous sections of power channels from readings that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterflow.disaggregation.signals import CHANNEL_KEYS
from meterflow.operators.sections import (
    MIN_SAMPLES,
    samples_to_spans,
    merge_spans,
    distinct_sample_times,
)
from meterflow.sources.batches import UpsertTable
from meterflow.sources.dated import KeyedTable
from meterflow.sources.folders import SharedPath
from meterflow.streaming.job import StreamJob

_SAMPLE_SCHEMA = "building_id bigint, meter_no bigint, ts timestamp_ntz"
_SECTION_SCHEMA = "building_id bigint, meter_no bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, samples bigint"


class StreamingSectionMerger(StreamJob):
    """Merges each micro-batch's new samples with the stored sections of their channels.

    New samples can extend or merge sections but never split them, so old samples are never re-sorted. A section merged
    into an earlier one is deleted by writing a tombstone row with zero samples.
    """

    def __init__(self, folder: SharedPath, min_samples: int = MIN_SAMPLES) -> None:
        super().__init__(folder)
        self.min_samples = min_samples
        self.samples = KeyedTable(
            folder / "samples", _SAMPLE_SCHEMA, keys=(*CHANNEL_KEYS, "ts")
        )
        self.sections = UpsertTable(
            folder / "sections",
            _SECTION_SCHEMA,
            keys=(*CHANNEL_KEYS, "start_ts"),
            live="samples > 0",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Insert the new samples, then upsert the sections they change."""
        self.samples.insert(
            batch_id, distinct_sample_times(batch_df, CHANNEL_KEYS, "watts")
        )
        self.sections.commit(
            batch_id, lambda: self._changed_sections(self.samples.changes(batch_id))
        )

    def result(self) -> DataFrame:
        """Return the sections with at least ``min_samples`` samples."""
        return self.sections.read().filter(col("samples") >= self.min_samples)

    def _changed_sections(self, samples: DataFrame) -> DataFrame:
        existing_sections = self.sections.read().join(
            samples.select(*CHANNEL_KEYS).distinct(), list(CHANNEL_KEYS), "left_semi"
        )
        merged = merge_spans(
            existing_sections.unionByName(samples_to_spans(samples, CHANNEL_KEYS)),
            CHANNEL_KEYS,
        )
        previous_counts = existing_sections.select(
            *self.sections.keys, col("samples").alias("earlier")
        )
        joined = merged.join(previous_counts, list(self.sections.keys), "full")
        return joined.filter(~col("samples").eqNullSafe(col("earlier"))).fillna(
            {"samples": 0}
        )
