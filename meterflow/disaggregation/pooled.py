"""Appliance model pooled across all buildings, built as a stacked ensemble of arbitrary MLlib regressors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from meterflow.runtime import checkpoint

_SEED = 42
_PARTITION_ROWS = 250_000


def _configure_estimator(
    estimator: Estimator, features_col: str, prediction_col: str
) -> Estimator:
    column_params = {
        estimator.featuresCol: features_col,
        estimator.labelCol: "_target",
        estimator.predictionCol: prediction_col,
    }
    return estimator.copy(column_params | {estimator.weightCol: "weight"})


def fit_pooled_stack(
    pairs: DataFrame,
    scale_watts: float,
    base_learners: Sequence[Estimator] = (),
    meta_learner: Estimator | None = None,
) -> PipelineModel:
    """Fit the base learners on the scaled input of all pairs, then the meta-learner on their predictions.

    Pairs are weighted by their ``weight`` column. The default base learners are a random forest and gradient-boosted
    trees with early stopping on a seventh of the pairs; the default meta-learner is linear regression. The fitted model
    reads ``input_watts`` and adds a non-negative ``estimate_watts``. It can be saved and also applied to streams.
    """
    scale = scale_watts if scale_watts > 0 else 1.0
    n_pairs = pairs.count()
    early_stopping = (
        {"maxIter": 1000, "validationIndicatorCol": "_set_aside", "validationTol": 1e-4}
        if n_pairs > 1
        else {}
    )
    base_learners = base_learners or (
        GBTRegressor(
            stepSize=0.2, maxDepth=3, maxBins=64, seed=_SEED, **early_stopping
        ),
        RandomForestRegressor(numTrees=10, maxDepth=5, maxBins=64, seed=_SEED),
    )
    prediction_cols = [f"_member_{index}" for index in range(len(base_learners))]
    stages = [
        SQLTransformer(
            statement=f"SELECT *, input_watts / {scale}D AS _input FROM __THIS__"
        ),
        VectorAssembler(inputCols=["_input"], outputCol="_inputs"),
        *(
            _configure_estimator(learner, "_inputs", name)
            for learner, name in zip(base_learners, prediction_cols)
        ),
        VectorAssembler(inputCols=prediction_cols, outputCol="_members"),
        _configure_estimator(
            meta_learner or LinearRegression(regParam=1e-6), "_members", "_head"
        ),
        SQLTransformer(
            statement=f"SELECT *, greatest(_head, 0) * {scale}D AS estimate_watts FROM __THIS__"
        ),
    ]
    df = pairs.select(
        "input_watts",
        (col("target_watts") / scale).alias("_target"),
        "weight",
        "building_id",
        "ts",
    )
    # MLlib samples per partition, so make partitioning and row order depend only on the data for reproducibility.
    repartitioned = df.repartition(
        1 + n_pairs // _PARTITION_ROWS, "building_id", "ts"
    ).sortWithinPartitions(df.columns)
    train_df = checkpoint(
        repartitioned.withColumn("_set_aside", monotonically_increasing_id() % 7 == 1)
    ).persist()
    try:
        return Pipeline(stages=stages).fit(train_df)
    finally:
        train_df.unpersist()
