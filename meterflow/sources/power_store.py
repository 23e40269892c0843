"""Storage for power readings and appliance estimates, partitioned by building."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from meterflow.functions.clock import MINUTE, SECOND
from meterflow.functions.numeric import clip_nonnegative
from meterflow.operators.cleaning import filter_window
from meterflow.operators.sections import MAX_GAP, good_sections
from meterflow.sources.dated import KeyedTable
from meterflow.sources.folders import SharedPath
from meterflow.sources.tables import get_table_ddl

# Meter number under which an estimate store records the model's input signal.
INPUT_METER = 1


@dataclass(frozen=True)
class PowerStore:
    """Raw readings partitioned by building and sorted by time, for partition pruning and data skipping."""

    folder: SharedPath

    def write(self, readings: DataFrame) -> None:
        """Create the store. Rebalancing lets Spark split a skewed building partition across tasks and files."""
        sorted_df = readings.hint("rebalance", "building_id").sortWithinPartitions(
            "building_id", "ts", "meter_no"
        )
        self.folder.create_once(
            lambda staging: sorted_df.write.partitionBy("building_id").parquet(staging)
        )

    def read(
        self,
        building_ids: Sequence[int] | None = None,
        start: date | None = None,
        end: date | None = None,
    ) -> DataFrame:
        """Return readings for ``building_ids`` in ``[start, end)``. Passing ``None`` disables that filter."""
        building_filter = (
            lit(True)
            if building_ids is None
            else col("building_id").isin(list(building_ids))
        )
        return filter_window(self._listed.filter(building_filter), start, end).select(
            "building_id", "meter_no", "ts", "watts"
        )

    @cached_property
    def _listed(self) -> DataFrame:
        return self.folder.spark.read.schema(get_table_ddl("power_readings")).parquet(
            self.folder.uri
        )


def get_estimate_store(folder: SharedPath) -> KeyedTable:
    """Return the table of power samples, where ``kind`` is either ``estimate`` or ``input``."""
    schema = "building_id bigint, kind string, meter_no bigint, ts timestamp_ntz, watts float"
    return KeyedTable(
        folder,
        schema,
        partition_by=("building_id",),
        keys=("building_id", "kind", "meter_no", "ts"),
    )


def append_estimates(
    store: KeyedTable, estimates: DataFrame, inputs: DataFrame | None = None
) -> None:
    """Append ``estimate_watts`` (clipped at zero) and ``input_watts`` to the store, skipping existing keys.

    If ``inputs`` is omitted, both columns are read from ``estimates``.
    """

    def build_sample(kind: str, meter_no: Column, watts: Column) -> Column:
        return struct(lit(kind), meter_no, watts).cast(
            "struct<kind: string, meter_no: bigint, watts: float>"
        )

    def explode_samples(df: DataFrame, *samples: Column) -> DataFrame:
        return df.select("building_id", "ts", inline(array(*samples)))

    estimate_sample = build_sample(
        "estimate", col("meter_no"), clip_nonnegative("estimate_watts")
    )
    input_sample = build_sample("input", lit(INPUT_METER), col("input_watts"))
    if inputs is None:
        store.insert(
            store.next_batch(),
            explode_samples(estimates, estimate_sample, input_sample),
        )
    else:
        store.insert(
            store.next_batch(),
            explode_samples(estimates, estimate_sample).union(
                explode_samples(inputs, input_sample)
            ),
        )


def build_timeframe_metadata(
    sections: DataFrame, sample_period: timedelta
) -> DataFrame:
    """Convert estimate sections to time frames annotated with the sample period and measurement type."""
    metadata = {
        "sample_period": sample_period // SECOND,
        "quantity": "power",
        "ac_type": "active",
    }
    return sections.drop("samples").withColumns(
        {name: lit(value) for name, value in metadata.items()}
    )


def build_run_metadata(
    estimates: DataFrame,
    sample_period: timedelta = MINUTE,
    max_gap: timedelta = MAX_GAP,
) -> DataFrame:
    """Return the time frames covered by each meter's estimates, with the sample period and measurement type."""
    return build_timeframe_metadata(
        good_sections(estimates, ["building_id", "meter_no"], "watts", max_gap),
        sample_period,
    )
