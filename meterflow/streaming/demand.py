"""Streaming aggregation of meter readings into half-hourly demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

from meterflow.operators.cleaning import deduplicate_by_arrival
from meterflow.operators.resample import resample
from meterflow.provisioning.demand import DEMAND_SERIES
from meterflow.sources.dated import KeyedTable, UpdatableKeyedTable
from meterflow.sources.folders import SharedPath
from meterflow.streaming.job import StreamJob

_DEDUP_KEYS = ("home_id", "ts")


class HalfHourDemand(StreamJob):
    """Deduplicates readings by home and timestamp, keeping the first, and aggregates them by half hour.

    Duplicates can arrive arbitrarily late, so seen keys are kept in a table rather than in the state store. Each
    micro-batch reads only the day partitions that its readings fall in.
    """

    def __init__(self, folder: SharedPath) -> None:
        super().__init__(folder)
        demand_schema = "home_id bigint, ts timestamp_ntz, readings bigint, n_values bigint, sum_kw double"
        self.counted = KeyedTable(
            folder / "counted",
            "home_id bigint, ts timestamp_ntz, use_kw double",
            keys=_DEDUP_KEYS,
        )
        self.demand = UpdatableKeyedTable(
            folder / "demand", demand_schema, keys=_DEDUP_KEYS
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Insert previously unseen readings, then merge them into the half-hourly aggregates."""
        self.counted.insert(
            batch_id, deduplicate_by_arrival(batch_df, _DEDUP_KEYS, ["reading_id"])
        )
        aggregates = [
            count("*").alias("readings"),
            count("use_kw").alias("n_values"),
            F.sum("use_kw").alias("sum_kw"),
        ]
        self.demand.merge(
            batch_id,
            resample(self.counted.changes(batch_id), DEMAND_SERIES, aggregates),
        )

    def result(self) -> DataFrame:
        """Return the ``readings`` count and mean ``demand_kw`` per home and half hour."""
        return self.demand.read().select(
            *_DEDUP_KEYS,
            "readings",
            try_divide("sum_kw", "n_values").alias("demand_kw"),
        )
