"""AdaBoost.R2 (Drucker, 1997) as an MLlib estimator. Examples are reweighted rather than resampled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCols,
    HasLabelCol,
    HasMaxIter,
    HasOutputCol,
    HasPredictionCol,
    HasSeed,
)
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    lit,
    sort_array,
    struct,
    when,
)

from meterflow.forecasting.boosting import HasValidationSplit, boosting_round_cache
from meterflow.functions.numeric import EPSILON


def weighted_median(value_cols: Sequence[str], weights: Sequence[float]) -> Column:
    """Return the smallest value among the columns at which the cumulative weight reaches half of the total."""
    weighted_values = (
        struct(col(name).alias("value"), lit(weight).alias("weight"))
        for name, weight in zip(value_cols, weights, strict=True)
    )
    return aggregate(
        sort_array(array(*weighted_values)),
        struct(lit(None).cast("double").alias("value"), lit(0.0).alias("weight")),
        lambda acc, x: when(acc.weight >= sum(weights) / 2, acc).otherwise(
            x.withField("weight", acc.weight + x.weight)
        ),
    ).value


class WeightedMedian(
    Transformer,
    HasInputCols,
    HasOutputCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Replaces the input columns with their weighted median."""

    weights = Param(
        Params._dummy(),
        "weights",
        "one weight per input column",
        TypeConverters.toListFloat,
    )

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        median = weighted_median(self.getInputCols(), self.getOrDefault(self.weights))
        return dataset.withColumn(self.getOutputCol(), median).drop(
            *self.getInputCols()
        )


class AdaBoostRegressor(
    Estimator,
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasValidationSplit,
    HasMaxIter,
    HasSeed,
):
    """Fits up to ``maxIter`` shallow trees, each upweighting the examples that earlier trees predicted poorly.

    Uses linear loss and predicts the weighted median of the trees. On noisy loads the sample weights quickly
    concentrate on unpredictable hours, and additional trees overfit. Training therefore stops early after ``patience``
    iterations without improvement, and the ensemble is truncated at the iteration with the lowest validation error.
    """

    maxDepth = Param(
        Params._dummy(), "maxDepth", "depth of each tree", TypeConverters.toInt
    )
    patience = Param(
        Params._dummy(),
        "patience",
        "trees to try after the best so far",
        TypeConverters.toInt,
    )

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._setDefault(maxIter=50, maxDepth=3, patience=2, seed=0)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        learner = DecisionTreeRegressor(
            featuresCol=self.getFeaturesCol(),
            labelCol=self.getLabelCol(),
            weightCol="_weight",
            maxDepth=self.getOrDefault(self.maxDepth),
            seed=self.getSeed(),
        )
        input_cols = filter(
            None,
            (
                self.getFeaturesCol(),
                self.getLabelCol(),
                self.getValidationIndicatorCol(),
            ),
        )
        df = dataset.select(
            *input_cols, when(~self._is_set_aside(), 1.0).alias("_weight")
        )
        label = col(self.getLabelCol())
        weight = col("_weight")
        trees = []
        prediction_cols = []
        tree_weights = []
        val_errors = []
        with boosting_round_cache() as cache_round:
            for iteration in range(self.getMaxIter()):
                prediction_cols.append(f"_{self.getPredictionCol()}_tree_{iteration}")
                trees.append(
                    learner.setPredictionCol(prediction_cols[-1]).fit(
                        df.filter(~self._is_set_aside())
                    )
                )
                scored = cache_round(trees[-1].transform(df))
                abs_error = when(
                    ~self._is_set_aside(), F.abs(col(prediction_cols[-1]) - label)
                )
                [(max_error, weighted_error, mean_weight)] = scored.agg(
                    F.max(abs_error), avg(weight * abs_error), avg(weight)
                ).collect()

                # A perfect tree is returned on its own. A tree no better than chance (loss >= 0.5) stops training
                # and is kept only if it is the first.
                loss = (
                    weighted_error / (mean_weight * max_error)
                    if max_error > EPSILON
                    else 0.0
                )
                if loss == 0 or (loss >= 0.5 and not tree_weights):
                    return self._ensemble(trees[-1:], [1.0])
                if loss >= 0.5:
                    break
                beta = loss / (1 - loss)
                tree_weights.append(-math.log(beta))
                val_errors += scored.agg(
                    self._validation_error(
                        F.abs(weighted_median(prediction_cols, tree_weights) - label)
                    )
                ).collect()[0]
                best_iteration = val_errors.index(min(val_errors))
                if iteration - best_iteration >= self.getOrDefault(self.patience):
                    break
                df = scored.withColumn(
                    "_weight",
                    weight / mean_weight * F.pow(beta, 1 - abs_error / max_error),
                )
        return self._ensemble(
            trees[: best_iteration + 1], tree_weights[: best_iteration + 1]
        )

    def _ensemble(
        self, trees: Sequence[Transformer], tree_weights: Sequence[float]
    ) -> PipelineModel:
        prediction_cols = [tree.getPredictionCol() for tree in trees]
        return PipelineModel(
            [
                *trees,
                WeightedMedian(
                    inputCols=prediction_cols,
                    weights=tree_weights,
                    outputCol=self.getPredictionCol(),
                ),
            ]
        )
