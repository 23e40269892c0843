"""Labelled examples for multiple series, materialized once and split into cross-validation folds."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from meterflow.operators.series import SeriesSpec, add_row_numbers
from meterflow.operators.splits import (
    INITIAL_TRAIN_FOLD,
    expanding_fold,
    shuffled_folds,
    training_row_count,
)
from meterflow.runtime import (
    get_block_rows,
    materialize_bucketed,
    repartition_for_wide_sort,
)

# Fold ID of the holdout examples, which are never used for training.
HOLDOUT_FOLD = -2


@dataclass(frozen=True)
class FoldSplit:
    """The split for one model fit: the fold to predict and the folds to train on."""

    fold: int
    trains_on: tuple[int, ...]


@dataclass(frozen=True)
class Examples:
    """A dataset with a ``features`` array and ``label``, ``row_no``, ``n_rows`` and ``fold`` columns.

    ``validation_fits`` has one split per validation fold. A series has at most one example per grid step, regardless
    of the meter's sampling rate, so each is stored in a single bucket and can be fitted and scored without a shuffle.
    """

    rows: DataFrame
    series: SeriesSpec
    validation_fits: tuple[FoldSplit, ...]

    @classmethod
    def in_time_order(
        cls,
        df: DataFrame,
        series: SeriesSpec,
        min_rows: int,
        test_fraction: float = 0.2,
        folds: int = 10,
    ) -> Examples:
        """Hold out the end of each series with at least ``min_rows`` and split the rest into expanding-window folds."""
        n_training = training_row_count(test_fraction)
        fold = when(col("row_no") > n_training, HOLDOUT_FOLD).otherwise(
            expanding_fold(n_training, folds)
        )
        splits = tuple(
            FoldSplit(index, tuple(range(INITIAL_TRAIN_FOLD, index)))
            for index in range(folds)
        )
        numbered_df = add_row_numbers(
            repartition_for_wide_sort(df, *series.keys), series, in_blocks=False
        )
        return cls._store(
            numbered_df.withColumn("fold", fold), series, min_rows, splits
        )

    @classmethod
    def shuffled(
        cls,
        df: DataFrame,
        series: SeriesSpec,
        min_rows: int,
        folds: int = 10,
        seed: int = 42,
    ) -> Examples:
        """Assign all examples of each series with at least ``min_rows`` to random folds, with no holdout set."""
        splits = tuple(
            FoldSplit(index, tuple(other for other in range(folds) if other != index))
            for index in range(folds)
        )
        folds_df = shuffled_folds(
            repartition_for_wide_sort(df, *series.keys),
            series,
            folds,
            seed,
            in_blocks=False,
        )
        return cls._store(folds_df, series, min_rows, splits)

    @classmethod
    def _store(
        cls,
        df: DataFrame,
        series: SeriesSpec,
        min_rows: int,
        splits: tuple[FoldSplit, ...],
    ) -> Examples:
        eligible_df = df.filter(col("n_rows") >= min_rows)
        sort_cols = ["fold", *series.keys, "row_no"]
        return cls(
            materialize_bucketed(eligible_df, "examples", series.keys, sort_cols),
            series,
            splits,
        )

    def by_length(self) -> tuple[Examples, Examples]:
        """Split into series of at most one block, which fit in a task's memory, and longer series."""
        is_short = col("n_rows") <= get_block_rows(self.rows)
        return replace(self, rows=self.rows.filter(is_short)), replace(
            self, rows=self.rows.filter(~is_short)
        )

    @property
    def final_fit(self) -> FoldSplit:
        """The split that trains on all training examples and predicts the holdout set."""
        folds = {
            fold
            for split in self.validation_fits
            for fold in (split.fold, *split.trains_on)
        }
        return FoldSplit(HOLDOUT_FOLD, tuple(sorted(folds)))

    @property
    def out_of_fold_fits(self) -> tuple[FoldSplit, ...]:
        """The splits that together give an out-of-fold prediction for every training example."""
        val_folds = tuple(split.fold for split in self.validation_fits)
        return self.validation_fits + (
            (FoldSplit(INITIAL_TRAIN_FOLD, val_folds),)
            if INITIAL_TRAIN_FOLD in self.final_fit.trains_on
            else ()
        )

    @property
    def training(self) -> DataFrame:
        """All rows outside the holdout set."""
        return self.of_folds(*self.final_fit.trains_on)

    @cached_property
    def n_training(self) -> int:
        """The number of training rows."""
        return self.training.count()

    @property
    def held_out(self) -> DataFrame:
        """The holdout rows, which are never used for training."""
        return self.of_folds(HOLDOUT_FOLD)

    def of_folds(self, *folds: int) -> DataFrame:
        """Return the rows in the given folds."""
        return self.rows.filter(col("fold").isin(*folds))
