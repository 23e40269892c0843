"""An MLlib estimator for deep random forests whose leaf size is selected by validation error.

MLlib sends a histogram for every node from every partition, so the cost is quadratic in the row count when trees grow
with the data. Here MLlib fits only the top levels (*trunks*). Each trunk leaf's rows are shuffled to one task, which
grows the subtree (*branch*) below it (Panda et al., 2009). Branches are stored in a table and joined for prediction.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from meterflow.forecasting.boosting import HasValidationSplit
from meterflow.forecasting.branches import (
    NODE_DTYPE,
    GrowthParams,
    predict_by_leaf_size,
)
from meterflow.functions.numeric import total
from meterflow.runtime import materialize, repartition_for_compute
from meterflow.tasks import to_matrix, extend_schema, build_table_with_keys

# The leaf size search starts with at most roughly this many leaves and divides the size by the factor at each step.
_INITIAL_NUM_LEAVES = 256
_LEAF_SIZE_FACTOR = 4

# Rows per trunk leaf and per trunk training task, as multiples of the square root of the row count. This keeps the
# number of histograms (nodes times tasks) linear in the row count.
_TRUNK_LEAF_SIZE = 16
_TRUNK_TASK_SIZE = 128

# Approximate sample size for computing quantile bin edges, as in MLlib.
_QUANTILE_SAMPLE_ROWS = 10_000

_TRUNK_LEAVES_COL = "_trunk_leaves"
_BRANCH_KEYS = ("tree", "leaf")
_DIGEST_COLS = ("_digest_0", "_digest_1")


def _group_by_branch(
    df: DataFrame, features_col: str, edges: Sequence[Sequence[float]], *keep_cols: str
) -> GroupedData:
    """Explode each row once per tree and group by branch, encoding the features as one-byte ``bins``."""

    @arrow_udf("binary")
    def encode_bins(values: pa.Array) -> pa.Array:
        bins = np.array(
            [
                np.searchsorted(*pair)
                for pair in zip(edges, to_matrix(values).T, strict=True)
            ],
            np.uint8,
        )
        packed = pa.Array.from_buffers(
            pa.binary(len(edges)), len(values), [None, pa.py_buffer(bins.T.tobytes())]
        )
        return packed.cast(pa.binary())

    leaves = posexplode(
        vector_to_array(col(_TRUNK_LEAVES_COL)).cast("array<int>")
    ).alias(*_BRANCH_KEYS)
    exploded_df = df.withColumn(
        "bins", encode_bins(vector_to_array(col(features_col)))
    ).select(*keep_cols, "bins", leaves)
    return repartition_for_compute(exploded_df, *_BRANCH_KEYS).groupBy(*_BRANCH_KEYS)


def _decode_bins(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows["bins"].to_numpy()), np.uint8).reshape(
        len(rows), -1
    )


def feature_subset_size(strategy: str, width: int) -> int:
    """Return how many of the ``width`` features each node samples under an MLlib feature subset strategy."""
    sizes = {
        "all": width,
        "auto": width / 3,
        "onethird": width / 3,
        "sqrt": width**0.5,
        "log2": math.log2(width),
    }
    count = (
        sizes[strategy]
        if strategy in sizes
        else float(strategy) * (1 if strategy.isdigit() else width)
    )
    return max(1, math.ceil(count))


def candidate_leaf_sizes(min_leaf_size: int, n_rows: int) -> list[int]:
    """Return the leaf sizes to evaluate for a forest trained on ``n_rows`` rows, in descending order."""
    sizes = [min_leaf_size]
    while sizes[0] * _INITIAL_NUM_LEAVES < n_rows:
        sizes.insert(0, sizes[0] * _LEAF_SIZE_FACTOR)
    return sizes


def select_leaf_size(sizes: Sequence[int], errors: Sequence[float]) -> int:
    """Return the first leaf size after which the validation error increases, or the last if it never does."""
    return next(
        (
            size
            for size, error, next_error in zip(sizes, errors, errors[1:])
            if next_error > error
        ),
        sizes[-1],
    )


class _BranchWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.branches.write.parquet(f"{path}/branches")


class _BranchReader(DefaultParamsReader):
    def load(self, path: str) -> HasBranches:
        model = super().load(path)
        model.branches = self.sparkSession.read.parquet(f"{path}/branches")
        return model


class HasBranches(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Mixin for models that store their trees or subtrees in the ``branches`` DataFrame."""

    def __init__(self, branches: DataFrame | None = None, **params: object) -> None:
        super().__init__()
        self.branches = branches
        self._set(**params)

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the branches along with the params."""
        return _BranchWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for models saved with :meth:`write`."""
        return _BranchReader(cls)


class BranchMean(HasBranches, Transformer, HasFeaturesCol, HasPredictionCol):
    """Replaces each row's trunk leaf indices with the mean prediction of the corresponding ``branches``."""

    numTrees = Param(
        Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt
    )
    leafSize = Param(
        Params._dummy(),
        "leafSize",
        "fewest training rows behind a prediction",
        TypeConverters.toInt,
    )
    edges = Param(
        Params._dummy(),
        "edges",
        "the bin edges of each feature",
        TypeConverters.toListListFloat,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features_col = self.getFeaturesCol()
        n_trees, leaf_size, edges = map(
            self.getOrDefault, (self.numTrees, self.leafSize, self.edges)
        )

        def predict(rows: pa.Table, branch: pa.Table) -> pa.Table:
            preds = np.empty(0)
            if len(rows):
                preds = predict_by_leaf_size(
                    np.frombuffer(branch["nodes"][0].as_py(), NODE_DTYPE),
                    _decode_bins(rows),
                    [leaf_size],
                )[:, 0]
            return rows.select([*_DIGEST_COLS, "tree"]).append_column("vote", [preds])

        # Rows with equal features get equal predictions, so a 128-bit feature hash can serve as the join key.
        keyed_df = dataset.withColumns(
            {name: xxhash64(lit(name), features_col) for name in _DIGEST_COLS}
        )
        branches = repartition_for_compute(self.branches, *_BRANCH_KEYS).groupBy(
            *_BRANCH_KEYS
        )
        schema = extend_schema(
            keyed_df.select(*_DIGEST_COLS).schema, "tree int, vote double"
        )
        preds_df = (
            _group_by_branch(keyed_df, features_col, edges, *_DIGEST_COLS)
            .cogroup(branches)
            .applyInArrow(predict, schema)
        )
        mean = (
            total(
                [
                    F.max(when(col("tree") == tree, col("vote")))
                    for tree in range(n_trees)
                ]
            )
            / n_trees
        )
        means = (
            repartition_for_compute(preds_df, *_DIGEST_COLS)
            .groupBy(*_DIGEST_COLS)
            .agg(mean.alias(self.getPredictionCol()))
        )
        return (
            keyed_df.drop(_TRUNK_LEAVES_COL)
            .join(means, list(_DIGEST_COLS), "left")
            .drop(*_DIGEST_COLS)
        )


class ValidatedForest(
    Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasValidationSplit
):
    """Fits ``forest`` on all rows and reduces the leaf size until the validation error increases.

    The error is measured on a second set of branches, trained without the validation rows. The minimum leaf size is
    the forest's ``minInstancesPerNode``, an absolute row count, so trees can grow with the data. Its ``maxDepth``
    applies to trunks and branches separately.
    """

    def __init__(self, forest: RandomForestRegressor, **params: object) -> None:
        super().__init__()
        if forest.getMaxBins() > 256:
            raise ValueError("A forest can have at most 256 bins.")
        self.trees = forest
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        forest = (
            self.trees.copy()
            .setFeaturesCol(self.getFeaturesCol())
            .setLabelCol(self.getLabelCol())
        )
        n_rows = dataset.count()
        sizes = candidate_leaf_sizes(forest.getMinInstancesPerNode(), n_rows)
        forest.setMinInstancesPerNode(
            max(sizes[-1], math.ceil(_TRUNK_LEAF_SIZE * math.sqrt(n_rows)))
        )
        trunks = forest.fit(
            dataset.coalesce(math.ceil(math.sqrt(n_rows) / _TRUNK_TASK_SIZE))
        )
        trunks.setPredictionCol("").setLeafCol(_TRUNK_LEAVES_COL)
        edges = self._bin_edges(dataset, n_rows)
        branches = materialize(
            self._branches(trunks.transform(dataset), edges, sizes),
            "branches",
            compression="zstd",
        )
        col_params = {
            "featuresCol": self.getFeaturesCol(),
            "predictionCol": self.getPredictionCol(),
        }
        tree_params = {
            "numTrees": forest.getNumTrees(),
            "leafSize": self._best_size(branches, sizes),
            "edges": edges,
        }
        return PipelineModel(
            [
                trunks,
                BranchMean(
                    branches.select(*_BRANCH_KEYS, "nodes").dropna(),
                    **col_params,
                    **tree_params,
                ),
            ]
        )

    def _bin_edges(self, dataset: DataFrame, n_rows: int) -> list[list[float]]:
        n_bins = self.trees.getMaxBins()
        sample_df = dataset.sample(
            min(1.0, _QUANTILE_SAMPLE_ROWS / n_rows), self.trees.getSeed()
        )

        def compute_edges(column: np.ndarray) -> list[float]:
            values = np.unique(column)
            midpoints = (values[:-1] + values[1:]) / 2
            if len(values) > n_bins:
                quantiles = np.quantile(
                    column, np.arange(1, n_bins) / n_bins, method="lower"
                )
                midpoints = np.unique(
                    midpoints.take(np.searchsorted(values, quantiles), mode="clip")
                )
            return midpoints.tolist()

        return list(
            map(
                compute_edges,
                to_matrix(
                    sample_df.select(
                        vector_to_array(col(self.getFeaturesCol()))
                    ).toArrow()[0]
                ).T,
            )
        )

    def _growth(self, n_features: int) -> GrowthParams:
        forest = self.trees
        n_candidates = feature_subset_size(
            self.trees.getFeatureSubsetStrategy(), n_features
        )
        limits = forest.getMinInstancesPerNode(), forest.getMaxDepth()
        return GrowthParams(
            forest.getMaxBins(), n_candidates, *limits, forest.getBootstrap()
        )

    def _branches(
        self, df: DataFrame, edges: Sequence[Sequence[float]], sizes: Sequence[int]
    ) -> DataFrame:
        """Grow each branch, returning one row of ``nodes`` and one per validation ``row`` with errors by leaf size."""
        growth = self._growth(len(edges))
        seed = self.trees.getSeed() % 2**64
        error_cols = [f"miss_{size}" for size in sizes]

        def fit_branch(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("row")
            bins = _decode_bins(rows)
            labels = rows["label"].to_numpy()
            is_val = rows["aside"].to_numpy()
            rng = np.random.default_rng(
                [seed, *(rows[key][0].as_py() for key in _BRANCH_KEYS)]
            )
            nodes = build_table_with_keys(
                rows,
                _BRANCH_KEYS,
                {"nodes": [growth.grow(bins, labels, rng).tobytes()]},
            )
            val_ids = np.empty(0, np.int64)
            errors = np.empty((0, len(sizes)))
            if len(sizes) > 1 and 0 < is_val.sum() < len(is_val):
                eval_branch = growth.grow(bins[~is_val], labels[~is_val], rng)
                val_ids = rows["row"].to_numpy()[is_val]
                errors = (
                    predict_by_leaf_size(eval_branch, bins[is_val], sizes)
                    - labels[is_val, None]
                )
            error_table = build_table_with_keys(
                rows,
                _BRANCH_KEYS,
                {"row": val_ids, **dict(zip(error_cols, errors.T.astype(np.float32)))},
            )
            return pa.concat_tables([nodes, error_table], promote_options="default")

        input_df = df.select(
            col(self.getFeaturesCol()).alias("features"),
            _TRUNK_LEAVES_COL,
            monotonically_increasing_id().alias("row"),
            col(self.getLabelCol()).cast("double").alias("label"),
            self._is_set_aside().alias("aside"),
        )
        schema = "tree int, leaf int, nodes binary, row bigint, " + ", ".join(
            f"{name} float" for name in error_cols
        )
        return _group_by_branch(
            input_df, "features", edges, "row", "label", "aside"
        ).applyInArrow(fit_branch, schema)

    @staticmethod
    def _best_size(branches: DataFrame, sizes: Sequence[int]) -> int:
        if len(sizes) == 1:
            return sizes[0]
        error_cols = [f"miss_{size}" for size in sizes]
        row_errors = (
            branches.dropna(subset="row")
            .groupBy("row")
            .agg(*(avg(name).alias(name) for name in error_cols))
        )
        [errors] = row_errors.agg(
            *(zeroifnull(avg(F.abs(name))) for name in error_cols)
        ).collect()
        return select_leaf_size(sizes, errors)
