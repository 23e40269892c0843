"""Gradient boosting with squared or Huber loss, as an MLlib estimator built on ``GBTRegressor``."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCols,
    HasLabelCol,
    HasMaxIter,
    HasOutputCol,
    HasPredictionCol,
    HasValidationIndicatorCol,
)
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from meterflow.functions.numeric import total
from meterflow.runtime import checkpoint

_ROUNDS_PER_CHECKPOINT = 16


@contextmanager
def boosting_round_cache() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that caches each round's scored DataFrame, so that tree predictions are never recomputed.

    Only the last two rounds stay cached, and periodic checkpoints truncate the lineage.
    """
    cached_dfs, round_counter = [], count(1)

    def cache_round(df: DataFrame) -> DataFrame:
        if len(cached_dfs) > 1:
            cached_dfs.pop(0).unpersist()
        cached_dfs.append(
            (
                df if next(round_counter) % _ROUNDS_PER_CHECKPOINT else checkpoint(df)
            ).persist()
        )
        return cached_dfs[-1]

    try:
        yield cache_round
    finally:
        for df in reversed(cached_dfs):
            df.unpersist()


class HasValidationSplit(HasValidationIndicatorCol):
    """Mixin for estimators with an optional validation split for early stopping."""

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(validationIndicatorCol="")

    def _is_set_aside(self) -> Column:
        return (
            col(self.getValidationIndicatorCol())
            if self.getValidationIndicatorCol()
            else lit(False)
        )

    def _validation_error(self, error: Column) -> Column:
        """Return the mean error over the validation rows, falling back to all rows if there are none."""
        return coalesce(avg(when(self._is_set_aside(), error)), avg(error))


class BoostedSum(
    Transformer,
    HasInputCols,
    HasOutputCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Replaces the input columns with their sum plus the initial prediction ``start``."""

    start = Param(
        Params._dummy(),
        "start",
        "the prediction before any tree",
        TypeConverters.toFloat,
    )
    gains = Param(
        Params._dummy(),
        "gains",
        "the error that each input removed",
        TypeConverters.toListFloat,
    )

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction = total(
            [lit(self.getOrDefault(self.start)), *map(col, self.getInputCols())]
        )
        return dataset.withColumn(self.getOutputCol(), prediction).drop(
            *self.getInputCols()
        )


class RoundBooster(
    Estimator,
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasValidationSplit,
    HasMaxIter,
):
    """Boosts from the median label in rounds, each fitting ``trees`` to the residuals with its own early stopping.

    MLlib stops at the first tree that fails to improve, which can happen by chance when few features are sampled. This
    estimator stops at ``maxIter`` trees, or when a whole round fails to reduce the validation error, in which case that
    round is discarded.

    With ``huber`` enabled, residuals are clipped at the given ``quantile`` of their absolute values, so a spike has no
    more influence than any other large error. This is Huber's method of modified residuals: reducing their squared error
    also reduces the Huber loss. MLlib's own robust boosting, by contrast, fits its first tree to the raw labels.
    """

    quantile = Param(
        Params._dummy(),
        "quantile",
        "share of the residuals that are not large",
        TypeConverters.toFloat,
    )
    huber = Param(
        Params._dummy(),
        "huber",
        "whether large residuals are clipped",
        TypeConverters.toBoolean,
    )

    def __init__(self, trees: GBTRegressor, **params: object) -> None:
        super().__init__()
        self.trees = trees
        self._setDefault(maxIter=100, quantile=0.9, huber=False)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        with boosting_round_cache() as cache_round:
            return self._boost(dataset, cache_round)

    def _boost(
        self, dataset: DataFrame, cache_round: Callable[[DataFrame], DataFrame]
    ) -> PipelineModel:
        label = col(self.getLabelCol())
        residual = col("_residual")
        learner = (
            self.trees.copy()
            .setFeaturesCol(self.getFeaturesCol())
            .setLabelCol("_wanted")
        )
        learner.setValidationIndicatorCol(self.getValidationIndicatorCol())
        [(median_label,)] = dataset.agg(percentile_approx(label, 0.5)).collect()
        input_cols = filter(
            None, (self.getFeaturesCol(), self.getValidationIndicatorCol())
        )
        df = dataset.select(*input_cols, (label - median_label).alias("_residual"))
        abs_residual = F.abs(residual)
        agg_exprs = percentile_approx(
            abs_residual, self.getOrDefault(self.quantile)
        ), self._validation_error(abs_residual)
        round_models, val_errors = [], [math.inf]
        while True:
            [(huber_delta, val_error)] = df.agg(*agg_exprs).collect()
            if val_error >= val_errors[-1]:
                round_models.pop()
                break
            val_errors.append(val_error)
            remaining_trees = self.getMaxIter() - sum(
                model.getNumTrees for model in round_models
            )
            if not remaining_trees:
                break
            prediction_col = f"_{self.getPredictionCol()}_round_{len(round_models)}"
            learner.setPredictionCol(prediction_col).setMaxIter(
                remaining_trees
            ).setSeed(learner.getSeed() + 1)
            clipped = least(greatest(residual, lit(-huber_delta)), lit(huber_delta))
            pseudo_residual = clipped if self.getOrDefault(self.huber) else residual
            round_models.append(learner.fit(df.withColumn("_wanted", pseudo_residual)))
            df = cache_round(
                round_models[-1]
                .transform(df)
                .withColumn("_residual", residual - col(prediction_col))
                .drop(prediction_col)
            )

        prediction_cols = [model.getPredictionCol() for model in round_models]
        gains = [
            before - after for before, after in zip(val_errors[1:], val_errors[2:])
        ]
        sum_stage = BoostedSum(
            inputCols=prediction_cols,
            outputCol=self.getPredictionCol(),
            start=median_label,
            gains=gains,
        )
        return PipelineModel([*round_models, sum_stage])
