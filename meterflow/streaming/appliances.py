"""Streaming jobs for appliance model training, inference and evaluation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
)

from meterflow.disaggregation import curves, signals
from meterflow.disaggregation.evaluation import align_samples
from meterflow.disaggregation.signals import (
    BUILDING_KEYS,
    CHANNEL_KEYS,
    CHANNEL_MINUTES,
)
from meterflow.functions.clock import MICROSECOND, MINUTE, tick_to_timestamp, to_tick
from meterflow.functions.metrics import confusion_counts
from meterflow.functions.numeric import zero_if_null
from meterflow.operators.cleaning import drop_incomplete
from meterflow.operators.joins import join_dimension
from meterflow.operators.resample import resample
from meterflow.sources.batches import UpsertTable
from meterflow.sources.dated import UpdatableKeyedTable, get_affected_partitions
from meterflow.sources.folders import SharedPath
from meterflow.streaming.job import StreamJob

_BUILDING_MINUTE_KEYS = (*BUILDING_KEYS, "ts")


class _MinuteMeans:
    """Running counts and sums per channel and minute, so that late readings can update the mean."""

    def __init__(self, folder: SharedPath) -> None:
        schema = "building_id bigint, meter_no bigint, ts timestamp_ntz, n_values bigint, sum_watts double"
        self._sums = UpdatableKeyedTable(
            folder / "minutes", schema, keys=(*CHANNEL_KEYS, "ts")
        )

    def add(self, readings: DataFrame, channels: DataFrame, batch_id: int) -> None:
        """Merge the readings for the given channels into the per-minute aggregates."""
        aggregates = [count("*").alias("n_values"), F.sum("watts").alias("sum_watts")]
        resample_to_minutes = partial(
            resample, series=CHANNEL_MINUTES, aggregates=aggregates
        )
        self._sums.merge(
            batch_id,
            signals.resample_channels(
                drop_incomplete(readings, ["watts"]), channels, resample_to_minutes
            ),
        )

    def touched_by(self, batch_id: int) -> DataFrame:
        """Return the mean ``watts`` of every channel for each building and minute that the batch updated."""
        sums = self._sums.near(
            self._sums.changes(batch_id), batch_id + 1, on=_BUILDING_MINUTE_KEYS
        )
        return sums.withColumn("watts", col("sum_watts") / col("n_values"))


class StreamingApplianceEstimator(StreamJob):
    """Estimates appliance power per minute from each building's mains, updating estimates as late data arrives."""

    def __init__(
        self, folder: SharedPath, models: DataFrame, meters: DataFrame
    ) -> None:
        super().__init__(folder)
        self.models = models
        self.feeds = signals.select_mains(meters).join(
            models, list(BUILDING_KEYS), "left_semi"
        )
        self.minutes = _MinuteMeans(folder)
        schema = "building_id bigint, ts timestamp_ntz, mains_watts double, estimate_watts double"
        self.estimates = UpdatableKeyedTable(
            folder / "estimates", schema, keys=_BUILDING_MINUTE_KEYS
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the per-minute mains aggregates, then recompute estimates for the affected minutes."""

        def compute_estimates() -> DataFrame:
            estimates = curves.disaggregate(
                signals.sum_by_building(self.minutes.touched_by(batch_id)),
                self.models,
                BUILDING_KEYS,
            )
            return estimates.withColumnRenamed("input_watts", "mains_watts")

        self.minutes.add(batch_df, self.feeds, batch_id)
        self.estimates.commit(batch_id, compute_estimates)

    def result(self) -> DataFrame:
        """Return per-minute ``mains_watts`` and ``estimate_watts`` for each building that has a model."""
        return self.estimates.read()


class StreamingCurveTrainer(StreamJob):
    """Incrementally fits each building's appliance curve, matching a full fit on all readings so far.

    A curve is stored as sums per input band. When a late reading changes a minute, its old (input, target) pair is
    retracted and the new pair is added. Bands use unscaled watts, since the maximum input is not known in advance.
    """

    def __init__(
        self,
        folder: SharedPath,
        meters: DataFrame,
        appliance: str = signals.DEFAULT_APPLIANCE,
    ) -> None:
        super().__init__(folder)
        targets = signals.select_target_meters(meters, appliance).withColumn(
            "is_mains", lit(False)
        )
        self.channels = (
            signals.select_mains(meters).select(targets.columns).union(targets)
        )
        self.minutes = _MinuteMeans(folder)
        pair_schema = "building_id bigint, ts timestamp_ntz, input_watts double, target_watts double"
        band_schema = "building_id bigint, band bigint, pairs bigint, input_sum double, target_sum double"
        self.pairs = UpdatableKeyedTable(
            folder / "pairs", pair_schema, keys=_BUILDING_MINUTE_KEYS
        )
        self.bands = UpsertTable(
            folder / "bands", band_schema, keys=(*BUILDING_KEYS, "band")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the per-minute aggregates, then the affected training pairs, then the per-band sums."""
        self.minutes.add(batch_df, self.channels, batch_id)
        self.pairs.commit(
            batch_id, lambda: self._pairs_of(self.minutes.touched_by(batch_id))
        )
        new_pairs = self.pairs.changes(batch_id)
        old_pairs = self.pairs.near(new_pairs, batch_id)
        sign = col("sign")
        signed_pairs = new_pairs.withColumn("sign", lit(1)).unionByName(
            old_pairs.withColumn("sign", lit(-1))
        )
        band_deltas = signed_pairs.groupBy(
            *BUILDING_KEYS, curves.log_bins(col("input_watts")).alias("band")
        ).agg(
            F.sum(sign).alias("pairs"),
            *(
                F.sum(sign * col(f"{prefix}_watts")).alias(f"{prefix}_sum")
                for prefix in ("input", "target")
            ),
        )
        self.bands.merge(batch_id, band_deltas)

    def result(self) -> DataFrame:
        """Return each building's curve points: the ``pairs`` count and mean input and target watts per ``band``."""
        means = (
            (col(f"{prefix}_sum") / col("pairs")).alias(f"{prefix}_watts")
            for prefix in ("input", "target")
        )
        return (
            self.bands.read()
            .filter(col("pairs") > 0)
            .select(*BUILDING_KEYS, "band", "pairs", *means)
        )

    def models(self) -> DataFrame:
        """Return the current curves as models for :class:`StreamingApplianceEstimator` and ``disaggregate``."""
        point = struct(
            col("input_watts").alias("input"), col("target_watts").alias("target")
        )
        fitted_curves = (
            self.result()
            .groupBy(*BUILDING_KEYS)
            .agg(array(sort_array(collect_list(point))).alias("curves"))
        )
        return fitted_curves.withColumns(
            {"scale_watts": lit(1.0), "weights": lit([1.0])}
        )

    def _pairs_of(self, minute_means: DataFrame) -> DataFrame:
        is_mains = col("is_mains")
        watts = col("watts")
        pairs = (
            join_dimension(minute_means, self.channels, CHANNEL_KEYS, "ts")
            .groupBy(*_BUILDING_MINUTE_KEYS)
            .agg(
                F.sum(when(is_mains, watts)).alias("input_watts"),
                F.sum(when(~is_mains, watts)).alias("target_watts"),
            )
        )
        return drop_incomplete(pairs)


class StreamingEstimateScorer(StreamJob):
    """Accumulates on/off confusion counts and error sums per meter as estimates arrive.

    Ground truth is read only for the building and minute ranges that a micro-batch covers on each day. A stream-static
    join would scan and shuffle the full table for every micro-batch.
    """

    def __init__(
        self,
        folder: SharedPath,
        readings: DataFrame,
        meters: DataFrame,
        missing_is_on: bool = True,
    ) -> None:
        super().__init__(folder)
        self.readings = readings
        self.meters = meters
        self.missing_is_on = missing_is_on
        schema = (
            "building_id bigint, meter_no bigint, samples bigint, tp bigint, tn bigint, fp bigint, fn bigint, "
            "estimate_sum double, true_sum double, absolute_error double, squared_error double"
        )
        self.scores = UpsertTable(folder / "scores", schema, keys=CHANNEL_KEYS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the micro-batch's counts and sums into the stored totals."""
        minute_start = tick_to_timestamp(to_tick("ts", MINUTE), MINUTE)
        minute_bounds = batch_df.withColumn(
            "ts", explode(array(minute_start, minute_start + lit(MINUTE - MICROSECOND)))
        )
        pruned_readings = self.readings.filter(
            get_affected_partitions(minute_bounds, "building_id")[1]
        )
        aligned_df = align_samples(
            batch_df, pruned_readings, self.meters, self.missing_is_on
        )
        estimate = zero_if_null("estimate_watts")
        actual = zero_if_null("true_watts")
        partials = aligned_df.groupBy(*CHANNEL_KEYS).agg(
            count("*").alias("samples"),
            *confusion_counts("estimate_on", "true_on"),
            F.sum(estimate).alias("estimate_sum"),
            F.sum(actual).alias("true_sum"),
            F.sum(F.abs(estimate - actual)).alias("absolute_error"),
            F.sum((estimate - actual) * (estimate - actual)).alias("squared_error"),
        )
        self.scores.merge(batch_id, partials)

    def result(self) -> DataFrame:
        """Return the counts, estimated and actual totals, ``mae`` and ``rmse`` for each estimated meter."""
        sample_count = col("samples")
        error_metrics = {
            "mae": col("absolute_error") / sample_count,
            "rmse": sqrt(col("squared_error") / sample_count),
        }
        return (
            self.scores.read()
            .withColumns(error_metrics)
            .drop("absolute_error", "squared_error")
        )
