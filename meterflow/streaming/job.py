"""Base class for Structured Streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterflow.operators.cleaning import nan_to_null
from meterflow.sources.folders import SharedPath


class StreamJob(ABC):
    """Incrementally updates the tables in ``folder`` from any streaming source.

    Table commits are idempotent and keyed by micro-batch ID. When Spark retries a micro-batch after a restart,
    completed commits are skipped and the rest are applied, giving exactly-once results.
    """

    def __init__(self, folder: SharedPath) -> None:
        self.folder = folder

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running on a trigger ``interval`` such as ``1 minute``."""
        writer = nan_to_null(stream).writeStream.foreachBatch(self.apply)
        writer = (
            writer.trigger(availableNow=True)
            if interval is None
            else writer.trigger(processingTime=interval)
        )
        return writer.option(
            "checkpointLocation", (self.folder / "checkpoint").uri
        ).start()

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last micro-batch."""
