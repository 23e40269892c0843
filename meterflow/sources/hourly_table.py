"""A persisted hourly load table that ingests readings incrementally by arrival week."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    greatest,
    least,
    lit,
    try_divide,
    try_element_at,
)

from meterflow.functions.clock import HOUR, week_start
from meterflow.operators.resample import resample
from meterflow.operators.series import SeriesSpec
from meterflow.runtime import materialize
from meterflow.sources.dated import UpdatableKeyedTable
from meterflow.sources.folders import SharedPath

_SCHEMA = (
    "home_id bigint, ts timestamp_ntz, readings bigint, n_values bigint, sum_kw double, "
    "first_batch date, last_batch date"
)


class HourlyLoadTable:
    """Stores counts and sums rather than means, so late readings can be added to their hour incrementally.

    Each batch is labelled with the high-water mark (highest ingested ``reading_id``) of every week. The label is
    committed atomically with the rows, so the two stay consistent after a failure.
    """

    def __init__(self, folder: SharedPath) -> None:
        self._hours = UpdatableKeyedTable(
            folder / "hours", _SCHEMA, keys=("home_id", "ts")
        )

    def applied(self) -> dict[str, int]:
        """Return the ``reading_id`` high-water mark per week start (Monday), in order of first ingestion."""
        batch_count = self._hours.next_batch()
        return json.loads(self._hours.label(batch_count - 1)) if batch_count else {}

    def apply(self, readings: DataFrame) -> None:
        """Upsert the readings week by week, oldest first.

        IDs increase in arrival order, so only readings above their week's high-water mark are applied.
        """
        high_water_marks = self.applied()
        high_water_mark_map = from_json(
            lit(json.dumps(high_water_marks)), "map<string, bigint>"
        )
        is_applied = col("reading_id") <= try_element_at(
            high_water_mark_map, col("week").cast("string")
        )
        pending = readings.withColumn("week", week_start("received_at")).filter(
            ~is_applied.eqNullSafe(True)
        )
        aggregates = [
            count("*").alias("readings"),
            count("use_kw").alias("n_values"),
            F.sum("use_kw").alias("sum_kw"),
        ]
        aggregates.append(F.max("reading_id").alias("mark"))
        partials = materialize(
            resample(pending, SeriesSpec(("week", "home_id"), "ts", HOUR), aggregates),
            "weeks",
            ["week"],
        )
        for week, max_reading_id in sorted(
            partials.groupBy("week").agg(F.max("mark")).collect()
        ):
            changes = partials.filter(col("week") == week).withColumns(
                {"first_batch": col("week"), "last_batch": col("week")}
            )
            high_water_marks[week.isoformat()] = max_reading_id
            merge_funcs = {"first_batch": least, "last_batch": greatest}
            self._hours.merge(
                self._hours.next_batch(),
                changes,
                merge_funcs,
                label=json.dumps(high_water_marks),
            )

    def read(self) -> DataFrame:
        """Return the ``readings`` count, mean ``use_kw``, and first and last arrival week per home and hour."""
        use_kw = try_divide("sum_kw", "n_values").alias("use_kw")
        return self._hours.read().select(
            "home_id", "ts", "readings", use_kw, "first_batch", "last_batch"
        )
