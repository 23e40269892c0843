"""Replay a stored table through a streaming job to backfill it or reproduce a live run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from meterflow.functions.numeric import as_column, total
from meterflow.streaming.job import StreamJob

DEFAULT_DELIVERIES = 3

_DELIVERY_PREFIX = "delivery="


def _write_deliveries(
    df: DataFrame, order_by: Column, num_deliveries: int, path: str
) -> None:
    probabilities = [index / num_deliveries for index in range(1, num_deliveries)]
    boundaries = (
        df.select(order_by.alias("order")).approxQuantile("order", probabilities, 0.01)
        if probabilities
        else []
    )
    delivery = total(
        [lit(0), *((order_by > boundary).cast("int") for boundary in boundaries)]
    )
    # A single partitioned write would make every task sort its input, so this empty write only creates the directory.
    df.limit(0).withColumn("delivery", delivery).write.partitionBy("delivery").parquet(
        path
    )
    for (delivery_id,) in df.select(delivery).distinct().collect():
        df.filter(delivery.eqNullSafe(delivery_id)).write.parquet(
            f"{path}/{_DELIVERY_PREFIX}{delivery_id}"
        )


def replay(
    job: StreamJob,
    df: DataFrame,
    order_by: str | Column,
    num_deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream ``df`` through a job in ascending ranges of the numeric ``order_by`` column and return the result.

    Each range is moved into the job's input directory as a whole and becomes one micro-batch. A file source would otherwise
    order files by modification time, which does not preserve range order. An interrupted replay resumes where it stopped.
    """
    staged_dir = job.folder / "staged"
    input_dir = job.folder / "inbox"
    staged_dir.create_once(
        lambda staging_path: _write_deliveries(
            df, as_column(order_by), num_deliveries, staging_path
        )
    )

    def process_available_files() -> None:
        stream = (
            df.sparkSession.readStream.schema(df.schema)
            .option("recursiveFileLookup", True)
            .parquet(input_dir.uri)
        )
        job.start(stream).awaitTermination()

    if input_dir.exists():
        process_available_files()
    for delivery_id in sorted(
        int(name.removeprefix(_DELIVERY_PREFIX))
        for name in staged_dir.names()
        if name.startswith(_DELIVERY_PREFIX)
    ):
        (staged_dir / f"{_DELIVERY_PREFIX}{delivery_id}").move_to(
            input_dir / str(delivery_id)
        )
        process_available_files()
    return job.result()
