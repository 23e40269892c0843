"""Train a model suite on the full training set, and per fold for cross-validation and stacking."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from meterflow.forecasting.examples import HOLDOUT_FOLD, Examples, FoldSplit
from meterflow.forecasting.forecaster import (
    STACK,
    STACK_FEATURES,
    Forecaster,
    stack_features,
    with_model_inputs,
)
from meterflow.forecasting.histograms import HistogramBooster
from meterflow.forecasting.kernel import KernelRegressor
from meterflow.forecasting.learners import RAW_FEATURES_COL, VALIDATION_COL, ModelSuite
from meterflow.forecasting.linear import fit_linear
from meterflow.forecasting.pools import POOL_COL, TreeLearner, fit_by_pool
from meterflow.forecasting.scaling import SCALER_COLS, fit_scalers
from meterflow.functions.numeric import floor_div
from meterflow.operators.series import BLOCK_COLUMN
from meterflow.runtime import checkpoint, run_in_parallel, materialize

# MLlib samples per partition, so the partition count must depend only on the row count, not on the cluster.
_PARTITION_ROWS = 50_000
_BLOCK_ROWS = 256

# Boosters hold out one in N training rows for early stopping. A prime stride covers every hour of the day.
_VALIDATION_STRIDE = 7

# Limit concurrency because each running fit caches its own training rows.
_CONCURRENT_FITS = 4


def training_partitions(n_rows: int) -> int:
    """Return the number of partitions to use for ``n_rows`` training rows."""
    return max(1, math.ceil(n_rows / _PARTITION_ROWS))


def _label(estimator: Estimator) -> str:
    return "label" if estimator.getFeaturesCol() == RAW_FEATURES_COL else "departure"


def _null_predictor(name: str) -> Transformer:
    return SQLTransformer(statement=f"SELECT *, double(NULL) {name} FROM __THIS__")


def fit_pooled(
    rows: DataFrame, estimators: Mapping[str, Estimator]
) -> dict[str, Transformer]:
    """Fit regressors in parallel on one cached copy of the rows, using each name as the prediction column.

    Estimators that read ``RAW_FEATURES_COL`` train on ``label``; the others train on ``departure``. The rows must have
    deterministic partitioning and order, so that seeded fits are reproducible regardless of the cluster or the other
    estimators. If the input is empty, the models predict null. A :class:`HistogramBooster` accepts any partitioning
    and caches only its own bins.
    """
    label_cols = {name: _label(estimator) for name, estimator in estimators.items()}
    required_cols = {
        *label_cols.values(),
        *(estimator.getFeaturesCol() for estimator in estimators.values()),
    }
    is_validation = monotonically_increasing_id() % _VALIDATION_STRIDE == 1
    train_df = rows.select(*sorted(required_cols), is_validation.alias(VALIDATION_COL))
    if not all(
        isinstance(estimator, HistogramBooster) for estimator in estimators.values()
    ):
        train_df.persist()

    def fit_estimator(name: str) -> Transformer:
        estimator = estimators[name]
        if not n_rows:
            return _null_predictor(name)
        params = {estimator.labelCol: label_cols[name], estimator.predictionCol: name}
        if (
            n_rows == 1
            and estimator.hasParam("validationIndicatorCol")
            and estimator.hasParam("maxIter")
        ):
            params[estimator.validationIndicatorCol] = ""
            params[estimator.maxIter] = 1
        if isinstance(estimator, HistogramBooster):
            is_validation_by_hash = (
                pmod(estimator.row_hash(VALIDATION_COL), lit(_VALIDATION_STRIDE)) == 1
            )
            return estimator.fit(
                rows.withColumn(VALIDATION_COL, is_validation_by_hash), params
            )
        return estimator.fit(train_df, params)

    try:
        n_rows = train_df.count()
        return dict(
            zip(
                estimators,
                run_in_parallel(rows.sparkSession, fit_estimator, estimators),
            )
        )
    finally:
        train_df.unpersist()


def _build_training_blocks(
    examples: Examples,
    rows: DataFrame,
    scalers_df: DataFrame,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Group training rows into sorted blocks with each fit's scaler, so that all pooled fits share one shuffle."""
    keys = [*examples.series.keys, BLOCK_COLUMN]
    n_partitions = training_partitions(examples.n_training)
    rows = rows.withColumn(BLOCK_COLUMN, floor_div(col("row_no"), _BLOCK_ROWS))
    sorted_rows = sort_array(
        collect_list(struct("row_no", "fold", "features", "label", *columns))
    )
    blocks_df = (
        rows.repartition(n_partitions, *keys)
        .groupBy(keys)
        .agg(sorted_rows.alias("rows"))
    )
    scalers_by_fit = map_from_entries(
        collect_list(struct("fit", struct(*SCALER_COLS)))
    ).alias("scalers")
    block_scalers_df = (
        rows.select(keys)
        .distinct()
        .join(scalers_df.groupBy(keys[:-1]).agg(scalers_by_fit), keys[:-1])
    )
    return checkpoint(
        blocks_df.join(
            block_scalers_df.repartition(n_partitions, *keys).hint("merge"), keys
        ).sortWithinPartitions(keys)
    )


def _inputs(blocks_df: DataFrame, fit: FoldSplit) -> DataFrame:
    """Return the training rows for one fit, scaled by that fit's medians, without another shuffle."""
    exploded_df = blocks_df.select(
        col("scalers")[fit.fold].alias("scaler"), "rows"
    ).select("scaler.*", inline("rows"))
    return with_model_inputs(exploded_df.filter(col("fold").isin(*fit.trains_on)))


def _fit_pools(
    examples: Examples, inputs: DataFrame, learners: Mapping[str, TreeLearner]
) -> dict[str, Transformer]:
    configured_learners = {
        name: learner.copy({learner.labelCol: _label(learner)})
        for name, learner in learners.items()
    }
    n_pools = training_partitions(examples.n_training)
    return fit_by_pool(
        inputs,
        configured_learners,
        n_pools,
        [*examples.series.keys, "row_no"],
        _VALIDATION_STRIDE,
    )


def _fit_kernel(
    rows: DataFrame, forecaster: Forecaster, name: str, kernel: KernelRegressor
) -> Transformer:
    """Fit a kernel regressor. It only sums over rows, so they need no shuffle into deterministic partitions."""
    if not (n_rows := rows.count()):
        return _null_predictor(name)
    inputs = forecaster.model_inputs(rows).coalesce(training_partitions(n_rows))
    return kernel.fit(
        inputs, {kernel.labelCol: _label(kernel), kernel.predictionCol: name}
    )


def _fit_base_models(
    examples: Examples, suite: ModelSuite, fits: Sequence[FoldSplit]
) -> dict[FoldSplit, Forecaster]:
    series_models_df = (
        fit_linear(examples, suite.linear, fits)
        if suite.linear
        else fit_scalers(examples, fits)
    )
    if suite.by_pool and (suite.pooled or suite.stack):
        n_pools = training_partitions(examples.n_training)
        series_models_df = series_models_df.withColumn(
            POOL_COL, pmod(xxhash64(*examples.series.keys), lit(n_pools)).cast("int")
        )
    series_models_df = materialize(series_models_df, "series-models")
    tree_learners = {
        name: estimator
        for name, estimator in suite.pooled.items()
        if suite.by_pool and isinstance(estimator, TreeLearner)
    }
    kernels = {
        name: estimator
        for name, estimator in suite.pooled.items()
        if isinstance(estimator, KernelRegressor)
    }
    other_estimators = {
        name: estimator
        for name, estimator in suite.pooled.items()
        if name not in tree_learners | kernels
    }
    blocks_df = (
        _build_training_blocks(examples, examples.training, series_models_df)
        if other_estimators
        else None
    )
    raw_feature_models = tuple(
        name
        for name, estimator in suite.pooled.items()
        if estimator.getFeaturesCol() == RAW_FEATURES_COL
    )

    def fit_fold(fit: FoldSplit) -> Forecaster:
        per_series_df = series_models_df.filter(col("fit") == fit.fold).drop("fit")
        linear_forecaster = Forecaster(
            examples.series, per_series_df, tuple(suite.linear)
        )
        models = (
            fit_pooled(_inputs(blocks_df, fit), other_estimators)
            if other_estimators
            else {}
        )
        train_df = examples.of_folds(*fit.trains_on)
        models |= {
            name: _fit_kernel(train_df, linear_forecaster, name, kernel)
            for name, kernel in kernels.items()
        }
        if tree_learners:
            models |= _fit_pools(
                examples, linear_forecaster.model_inputs(train_df), tree_learners
            )
        return replace(
            linear_forecaster,
            pooled={name: models[name] for name in suite.pooled},
            plain=raw_feature_models,
        )

    # Start the largest fits first to avoid stragglers.
    sorted_fits = sorted(fits, key=lambda fit: -len(fit.trains_on))
    return dict(
        zip(
            sorted_fits,
            run_in_parallel(
                examples.rows.sparkSession, fit_fold, sorted_fits, _CONCURRENT_FITS
            ),
        )
    )


def _predict_out_of_fold(
    examples: Examples, forecasters: Mapping[FoldSplit, Forecaster]
) -> DataFrame:
    def predict_fold(fit: FoldSplit) -> DataFrame:
        predictions_df = forecasters[fit].predict(examples.of_folds(fit.fold))
        # Materialize per fold: a single plan with every fold's trees would be slow to compile and send to executors.
        return (
            materialize(predictions_df, "out-of-fold")
            if forecasters[fit].pooled
            else predictions_df
        )

    return reduce(
        DataFrame.unionByName,
        run_in_parallel(examples.rows.sparkSession, predict_fold, forecasters),
    )


def _fit_stack(
    base_forecaster: Forecaster,
    examples: Examples,
    out_of_fold_df: DataFrame,
    suite: ModelSuite,
) -> Forecaster:
    stack = suite.stack
    features = stack_features(suite.stack.bases)
    estimators = {
        STACK: stack.estimator.copy({stack.estimator.featuresCol: STACK_FEATURES})
    }
    if suite.by_pool and isinstance(stack.estimator, TreeLearner):
        models = _fit_pools(
            examples,
            base_forecaster.model_inputs(out_of_fold_df).withColumns(features),
            estimators,
        )
    else:
        blocks_df = _build_training_blocks(
            examples,
            out_of_fold_df,
            base_forecaster.per_series.withColumn("fit", lit(HOLDOUT_FOLD)),
            stack.bases,
        )
        models = fit_pooled(
            _inputs(blocks_df, examples.final_fit).withColumns(features), estimators
        )
    return replace(
        base_forecaster,
        pooled={**base_forecaster.pooled, **models},
        stack_bases=stack.bases,
    )


def cross_validate(examples: Examples, suite: ModelSuite) -> DataFrame:
    """Return the examples in the validation folds with the base models' out-of-fold predictions."""
    return _predict_out_of_fold(
        examples, _fit_base_models(examples, suite, examples.validation_fits)
    )


def train_and_validate(
    examples: Examples, suite: ModelSuite
) -> tuple[Forecaster, DataFrame]:
    """Fit the suite on all training examples; return the forecaster and the examples with out-of-fold predictions.

    The same per-fold models provide both the validation scores and the stacking model's training data.
    """
    forecasters = _fit_base_models(
        examples, suite, [examples.final_fit, *examples.out_of_fold_fits]
    )
    final_forecaster = forecasters.pop(examples.final_fit)
    out_of_fold_df = _predict_out_of_fold(examples, forecasters)
    return (
        _fit_stack(final_forecaster, examples, out_of_fold_df, suite)
        if suite.stack
        else final_forecaster
    ), out_of_fold_df


def train(examples: Examples, suite: ModelSuite) -> Forecaster:
    """Fit the suite on all training examples. Pooled models are fitted per fold only when needed for stacking."""
    if suite.stack:
        return train_and_validate(examples, suite)[0]
    return _fit_base_models(examples, suite, [examples.final_fit])[examples.final_fit]
