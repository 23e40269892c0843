"""Streaming capacity provisioning with online gradient descent."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, max_by, row_number, zeroifnull
from pyspark.sql.types import StructType

from meterflow.functions.numeric import floor_div, mark_non_nullable
from meterflow.operators.cleaning import drop_incomplete
from meterflow.operators.series import BLOCK_COLUMN, Batches, scan_series
from meterflow.provisioning.costs import DEFAULT_PRICES, Prices
from meterflow.provisioning.descent import DEFAULT_STEP_SIZE, Descent
from meterflow.runtime import get_block_rows
from meterflow.sources.batches import AppendTable, UpsertTable
from meterflow.sources.folders import SharedPath
from meterflow.streaming.job import StreamJob

_DECISION_SCHEMA = "home_id bigint, step_no bigint, ts timestamp_ntz, demand_kw double, level_kw double, previous_kw double"
_HOME_BLOCK_KEYS = ["home_id", BLOCK_COLUMN]


def _over_preceding_rows(agg_expr: Column, keys: list[str], order_by: str) -> Column:
    return agg_expr.over(
        Window.partitionBy(keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def assign_step_numbers(readings: DataFrame, last_steps: DataFrame) -> DataFrame:
    """Drop late or duplicate readings and number the rest, continuing from each home's last step.

    A reading is kept only if its timestamp exceeds all previous ones for its home. Filtering and numbering run within
    blocks of ``reading_id``, so the per-home windows only process one timestamp and one count per block.
    """

    def aggregate_preceding_blocks(
        df: DataFrame, block_agg: Column, seed_column: str, running_agg: Column
    ) -> DataFrame:
        blocks = df.groupBy(_HOME_BLOCK_KEYS).agg(block_agg.alias(seed_column))
        seeded = blocks.unionByName(
            last_steps.select("home_id", seed_column), allowMissingColumns=True
        )
        return seeded.select(
            *_HOME_BLOCK_KEYS,
            _over_preceding_rows(running_agg, ["home_id"], BLOCK_COLUMN).alias(
                "earlier"
            ),
        ).hint("merge")

    with_block_ids = readings.withColumn(
        BLOCK_COLUMN,
        mark_non_nullable(floor_div(col("reading_id"), get_block_rows(readings))),
    )
    high_watermark = greatest("reached", "earlier")
    in_order = (
        with_block_ids.withColumn(
            "reached", _over_preceding_rows(F.max("ts"), _HOME_BLOCK_KEYS, "reading_id")
        )
        .join(
            aggregate_preceding_blocks(with_block_ids, F.max("ts"), "ts", F.max("ts")),
            _HOME_BLOCK_KEYS,
        )
        .filter(high_watermark.isNull() | (col("ts") > high_watermark))
        .drop("reached", "earlier")
    )
    step_no = zeroifnull("earlier") + row_number().over(
        Window.partitionBy(_HOME_BLOCK_KEYS).orderBy("reading_id")
    )
    with_offsets = in_order.join(
        aggregate_preceding_blocks(in_order, count("*"), "step_no", F.sum("step_no")),
        _HOME_BLOCK_KEYS,
    )
    return with_offsets.select("home_id", step_no.alias("step_no"), "ts", "demand_kw")


def _resume(step_size: float, prices: Prices, batches: Batches) -> Batches:
    """Resume gradient descent for one home. Its last stored decision, if any, must precede its new steps."""
    descent = Descent(step_size, prices)
    for batch in batches:
        if batch["level_kw"][0].is_valid:
            (last_decision,) = batch[:1].to_pylist()
            descent.level, descent.previous, batch = (
                last_decision["level_kw"],
                last_decision["previous_kw"],
                batch[1:],
            )
            descent.decide([last_decision["demand_kw"]])
        levels = np.array(
            [descent.previous, *descent.decide(batch["demand_kw"].to_numpy().tolist())]
        )
        yield pa.record_batch(
            [*batch.columns[:-2], levels[1:], levels[:-1]], batch.column_names
        )


class OnlineGradientDescent(StreamJob):
    """Makes one decision per reading with a non-null load and a timestamp after its home's previous step.

    Decisions are append-only, and the state is the latest decision per home. Only the recurrence itself processes all of
    a home's new steps in one task, as a sorted scan with constant memory.
    """

    def __init__(
        self,
        folder: SharedPath,
        step_size: float = DEFAULT_STEP_SIZE,
        prices: Prices = DEFAULT_PRICES,
    ) -> None:
        super().__init__(folder)
        self._resume = partial(_resume, step_size, prices)
        self.decisions = AppendTable(folder / "decisions", _DECISION_SCHEMA)
        self.latest = UpsertTable(
            folder / "latest", _DECISION_SCHEMA, keys=("home_id",)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the new decisions, then upsert the latest decision for each home."""
        readings = drop_incomplete(
            batch_df.select(
                "home_id", "reading_id", "ts", col("use_kw").alias("demand_kw")
            )
        )
        last_steps = self.latest.read(batch_id)
        seeded = last_steps.unionByName(
            assign_step_numbers(readings, last_steps), allowMissingColumns=True
        )
        new_decisions = scan_series(
            seeded,
            ["home_id"],
            ["step_no"],
            self._resume,
            StructType.fromDDL(_DECISION_SCHEMA),
        )
        self.decisions.commit(batch_id, lambda: new_decisions)
        latest_values = (
            max_by(name, "step_no").alias(name)
            for name in self.latest.columns
            if name != "home_id"
        )
        self.latest.commit(
            batch_id,
            lambda: self.decisions.changes(batch_id)
            .groupBy("home_id")
            .agg(*latest_values),
        )

    def result(self) -> DataFrame:
        """Return the timestamp, ``demand_kw`` and provisioned ``level_kw`` for each home and ``step_no``."""
        return (
            self.decisions.read()
            .withColumn("level_kw", F.round("level_kw", 6))
            .drop("previous_kw")
        )
