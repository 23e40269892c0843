"""Gradient boosting and forests with one model per pool of complete series.

A single fleet-wide model needs a Spark job over all rows for every tree level, and its trees get deeper as the data
grows. Instead, each series is shuffled to its pool's task, which trains all trees for that pool. This uses every
example, fits in one job and scales linearly with fleet size. The trees are stored in a DataFrame and cogrouped with
the input rows for prediction.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, median, posexplode, zeroifnull
from pyspark.sql.types import DoubleType, StructField, StructType

from meterflow.forecasting.boosting import BoostedSum, RoundBooster
from meterflow.forecasting.branches import GrowthParams, predict_by_leaf_size
from meterflow.forecasting.forest import (
    HasBranches,
    ValidatedForest,
    feature_subset_size,
    candidate_leaf_sizes,
    select_leaf_size,
)
from meterflow.forecasting.small_trees import (
    NODE_DTYPE,
    BinnedFeatures,
    Boosting,
    Tree,
    gains_by_feature,
)
from meterflow.runtime import materialize, repartition_for_compute
from meterflow.tasks import to_matrix, build_table_with_keys

POOL_COL = "_pool"

TreeLearner = GBTRegressor | RoundBooster | ValidatedForest

# Trains a pool's trees from its features, labels and validation mask.
_TreeTrainer = Callable[[np.ndarray, np.ndarray, np.ndarray], list[Tree]]


def array_column_name(features: str) -> str:
    """Return the name of the column holding a feature vector as an array, the input format for per-pool models."""
    return f"_{features}_array"


def _as_floats(features: str) -> Column:
    return col(features).cast("array<float>").alias(f"{features}_floats")


def _to_feature_major(table: pa.Table, features: str) -> np.ndarray:
    return np.ascontiguousarray(to_matrix(table[f"{features}_floats"]).T)


def _deserialize_trees(serialized_trees: Sequence[bytes]) -> Iterator[Tree]:
    return (Tree(np.frombuffer(nodes, NODE_DTYPE)) for nodes in serialized_trees)


class PoolTreesModel(HasBranches, Transformer, HasFeaturesCol, HasPredictionCol):
    """Sums the tree predictions for a row's pool. ``branches`` holds each pool's ``trees`` and feature ``gains``."""

    maxBins = Param(
        Params._dummy(),
        "maxBins",
        "bins among which the splits were chosen",
        TypeConverters.toInt,
    )

    def getMaxBins(self) -> int:
        """Return the number of bins used to select splits."""
        return self.getOrDefault(self.maxBins)

    @property
    def trees(self) -> Iterator[Tree]:
        """The trees of all pools, for inspection."""
        return (
            tree
            for pool in self.branches.select("trees").toLocalIterator()
            for tree in _deserialize_trees(pool.trees)
        )

    def error_removed(self) -> np.ndarray:
        """Return each feature's total split gain across all pools, or an empty array if there was no training data."""
        gains_df = (
            self.branches.select(posexplode("gains").alias("feature", "gain"))
            .groupBy("feature")
            .sum("gain")
        )
        return np.array([gain for _, gain in sorted(gains_df.collect())])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return predict_by_pool(dataset, [self], dataset.columns)


def _get_stages(model: Transformer) -> list[Transformer]:
    return model.stages if isinstance(model, PipelineModel) else [model]


def get_pool_trees(model: Transformer) -> PoolTreesModel | None:
    """Return the tree stage of a model fitted by :func:`fit_by_pool`, or None for any other model."""
    return next(
        (stage for stage in _get_stages(model) if isinstance(stage, PoolTreesModel)),
        None,
    )


def _get_tree_estimator(learner: TreeLearner) -> GBTRegressor | RandomForestRegressor:
    return learner if isinstance(learner, GBTRegressor) else learner.trees


def _make_trainer(learner: TreeLearner) -> _TreeTrainer:
    return (
        _make_forest_trainer(learner.trees)
        if isinstance(learner, ValidatedForest)
        else _make_booster_trainer(learner)
    )


def _make_forest_trainer(forest: RandomForestRegressor) -> _TreeTrainer:
    n_bins = forest.getMaxBins()
    strategy = forest.getFeatureSubsetStrategy()
    seed = forest.getSeed() % 2**64
    n_trees = forest.getNumTrees()
    tree_params = (
        forest.getMinInstancesPerNode(),
        forest.getMaxDepth(),
        forest.getBootstrap(),
    )

    def train(
        values: np.ndarray, labels: np.ndarray, is_validation: np.ndarray
    ) -> list[Tree]:
        features = BinnedFeatures(values, n_bins)
        rng = np.random.default_rng(seed)
        growth_params = GrowthParams(
            n_bins, feature_subset_size(strategy, len(values)), *tree_params
        )
        bins = features.bins.T
        leaf_sizes = candidate_leaf_sizes(growth_params.smallest_leaf, len(labels))
        leaf_size = leaf_sizes[-1]
        if len(leaf_sizes) > 1:
            train_data = (
                features.bins.compress(~is_validation, axis=1).T,
                labels[~is_validation],
            )
            validation_bins = bins[is_validation]
            prediction_sums = sum(
                predict_by_leaf_size(
                    growth_params.grow(*train_data, rng), validation_bins, leaf_sizes
                )
                for _ in range(n_trees)
            )
            leaf_size = select_leaf_size(
                leaf_sizes,
                np.abs(prediction_sums / n_trees - labels[is_validation, None]).mean(
                    axis=0
                ),
            )
        final_params = replace(
            growth_params, smallest_parent=leaf_size + growth_params.smallest_leaf
        )
        unpruned_trees = (final_params.grow(bins, labels, rng) for _ in range(n_trees))
        return [
            Tree.pruned(tree, features.edges, leaf_size, 1 / n_trees)
            for tree in unpruned_trees
        ]

    return train


def get_subset_strategy(gbt: GBTRegressor) -> str:
    """Return the booster's feature subset strategy, resolving ``auto`` to ``all``."""
    return (
        "all"
        if gbt.getFeatureSubsetStrategy() == "auto"
        else gbt.getFeatureSubsetStrategy()
    )


def get_boosting_params(gbt: GBTRegressor, max_trees: int) -> dict[str, float]:
    """Return the :class:`Boosting` parameters that do not depend on the number of features."""
    if gbt.getMaxBins() > 256 or gbt.getLossType() != "squared":
        raise ValueError(
            "Boosting on packed bins needs the squared loss and at most 256 bins."
        )
    return {
        "most_trees": max_trees,
        # Double the step size because MLlib's squared error gradient is twice the residual.
        "rate": 2 * gbt.getStepSize(),
        "tolerance": gbt.getValidationTol(),
        "depth": gbt.getMaxDepth(),
        "row_share": gbt.getSubsamplingRate(),
        "smallest_leaf": gbt.getMinInstancesPerNode(),
    }


def _make_booster_trainer(learner: GBTRegressor | RoundBooster) -> _TreeTrainer:
    gbt, quantile = _get_tree_estimator(learner), None
    if isinstance(learner, RoundBooster):
        quantile = (
            learner.getOrDefault(learner.quantile)
            if learner.getOrDefault(learner.huber)
            else 1.0
        )
    n_bins = gbt.getMaxBins()
    strategy = get_subset_strategy(gbt)
    seed = gbt.getSeed() % 2**64
    boosting_params = get_boosting_params(gbt, learner.getMaxIter())

    def train(
        values: np.ndarray, labels: np.ndarray, is_validation: np.ndarray
    ) -> list[Tree]:
        boosting = Boosting(
            n_candidates=feature_subset_size(strategy, len(values)), **boosting_params
        )
        train_args = (
            BinnedFeatures(values, n_bins),
            labels,
            is_validation,
            np.random.default_rng(seed),
        )
        return (
            boosting.run(*train_args)[0]
            if quantile is None
            else boosting.run_in_rounds(*train_args, quantile)
        )

    return train


def fit_by_pool(
    df: DataFrame,
    learners: Mapping[str, TreeLearner],
    n_pools: int,
    sort_cols: Sequence[str],
    validation_stride: int,
) -> dict[str, Transformer]:
    """Fit the learners to each pool (numbered from 0) in one shuffle, naming each prediction column after its learner.

    ``sort_cols`` must uniquely identify rows within a pool. One in every ``validation_stride`` rows in that order is
    held out for early stopping, so the models do not depend on the input partitioning or the cluster.
    """
    label_cols = {name: learner.getLabelCol() for name, learner in learners.items()}
    feature_cols = {
        name: array_column_name(learner.getFeaturesCol())
        for name, learner in learners.items()
    }
    trainers, base_scores = {
        name: _make_trainer(learner) for name, learner in learners.items()
    }, {}
    if round_boosters := [
        name for name, learner in learners.items() if isinstance(learner, RoundBooster)
    ]:
        medians_df = df.groupBy(POOL_COL).agg(
            *(median(label_cols[name]).alias(name) for name in round_boosters)
        )
        base_scores = (
            medians_df.agg(
                *(zeroifnull(median(name)).alias(name) for name in round_boosters)
            )
            .collect()[0]
            .asDict()
        )

    def fit_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([(column, "ascending") for column in sort_cols])
        is_validation = np.arange(len(pool)) % validation_stride == 1
        serialized_trees = []
        gains = []
        for name, train in trainers.items():
            values = _to_feature_major(pool, feature_cols[name])
            trees = train(
                values,
                pool[label_cols[name]].to_numpy() - base_scores.get(name, 0.0),
                is_validation,
            )
            serialized_trees.append([tree.nodes.tobytes() for tree in trees])
            gains.append(gains_by_feature(trees, len(values)))
        columns = {
            "model": list(trainers),
            "trees": pa.array(serialized_trees, pa.list_(pa.binary())),
            "gains": gains,
        }
        return build_table_with_keys(pool, [POOL_COL], columns)

    input_df = df.select(
        POOL_COL,
        *sort_cols,
        *sorted({*label_cols.values()}),
        *map(_as_floats, sorted({*feature_cols.values()})),
    )
    schema = f"{POOL_COL} int, model string, trees array<binary>, gains array<double>"
    trees_df = materialize(
        input_df.repartitionById(n_pools, POOL_COL)
        .groupBy(POOL_COL)
        .applyInArrow(fit_pool, schema),
        "pool-trees",
    )

    def build_model(name: str) -> Transformer:
        params = {
            "featuresCol": feature_cols[name],
            "maxBins": _get_tree_estimator(learners[name]).getMaxBins(),
        }
        output_col = f"_{name}_trees" if name in base_scores else name
        tree_model = PoolTreesModel(
            trees_df.filter(col("model") == name).drop("model"),
            predictionCol=output_col,
            **params,
        )
        if name not in base_scores:
            return tree_model
        return PipelineModel(
            [
                tree_model,
                BoostedSum(
                    inputCols=[output_col], outputCol=name, start=base_scores[name]
                ),
            ]
        )

    return {name: build_model(name) for name in learners}


def predict_by_pool(
    df: DataFrame, models: Sequence[Transformer], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Apply models from :func:`fit_by_pool` in one shuffle and return ``passthrough_cols`` plus their predictions."""
    tree_models = {
        tree_model.getPredictionCol(): tree_model
        for tree_model in map(get_pool_trees, models)
    }
    feature_cols, passthrough_cols = {
        output_col: tree_model.getFeaturesCol()
        for output_col, tree_model in tree_models.items()
    }, list(passthrough_cols)

    def predict_pool(pool: pa.Table, trees_table: pa.Table) -> pa.Table:
        result = pool.select(passthrough_cols)
        serialized_trees = dict(
            zip(trees_table["output"].to_pylist(), trees_table["trees"].to_pylist())
        )
        for output_col, feature_col in feature_cols.items():
            predictions = pa.nulls(len(pool), pa.float64())
            if len(pool) and output_col in serialized_trees:
                values = _to_feature_major(pool, feature_col)
                predictions = sum(
                    (
                        tree.predict(values)
                        for tree in _deserialize_trees(serialized_trees[output_col])
                    ),
                    np.zeros(len(pool)),
                )
            result = result.append_column(output_col, [predictions])
        return result

    model_dfs = (
        tree_model.branches.select(POOL_COL, "trees", lit(name).alias("output"))
        for name, tree_model in tree_models.items()
    )
    trees_df = reduce(DataFrame.union, model_dfs)
    input_df = df.select(
        *dict.fromkeys([*passthrough_cols, POOL_COL]),
        *map(_as_floats, sorted({*feature_cols.values()})),
    )
    schema = StructType(
        [
            *df.select(passthrough_cols).schema,
            *(StructField(output_col, DoubleType()) for output_col in feature_cols),
        ]
    )
    scored_df = (
        repartition_for_compute(input_df, POOL_COL)
        .groupBy(POOL_COL)
        .cogroup(repartition_for_compute(trees_df, POOL_COL).groupBy(POOL_COL))
        .applyInArrow(predict_pool, schema)
    )
    return PipelineModel(
        [stage for model in models for stage in _get_stages(model)[1:]]
    ).transform(scored_df)
