"""Distributed histogram-based gradient boosting that fits a single model on any number of cached, binned rows.

MLlib caches every row several times, as doubles and as four-byte bins, which quickly exceeds cluster memory. Here each
value takes one byte. Each tree level is one distributed sum whose size depends only on the features and bins. Only the
smaller child of a split is aggregated, since its sibling's histogram is obtained by subtraction from the parent's.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Transformer
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
)
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    lit,
    var_pop,
    xxhash64,
)

from meterflow.forecasting.boosting import HasValidationSplit
from meterflow.forecasting.forest import feature_subset_size
from meterflow.forecasting.pools import get_boosting_params, get_subset_strategy
from meterflow.forecasting.small_trees import (
    NODE_DTYPE,
    BinnedFeatures,
    Boosting,
    Tree,
    gains_by_feature,
)
from meterflow.functions.numeric import EPSILON
from meterflow.runtime import ensure_checkpoint_dir
from meterflow.tasks import to_matrix

# Approximate sample size for computing quantile bin edges, as in MLlib.
_QUANTILE_SAMPLE_ROWS = 10_000

_FEWEST_TASK_ROWS = 100_000
_BATCHES_PER_BLOCK = 32

# Number of trees between updates of the cached residuals, and between checkpoints that truncate their lineage.
_TREES_PER_CACHE = 8
_TREES_PER_CHECKPOINT = 16 * _TREES_PER_CACHE


class _Block(NamedTuple):
    """A block of examples. Each row of ``pairs`` packs two features' bins into one integer to aggregate both at once."""

    pairs: np.ndarray
    draws: np.ndarray
    aside: np.ndarray
    residuals: np.ndarray


def _iter_blocks(packed: Iterable[Row]) -> Iterator[_Block]:
    def unpack(row: Row) -> _Block:
        pairs, *other_fields = map(
            np.frombuffer, row, (np.uint16, np.uint32, bool, float)
        )
        return _Block(pairs.reshape(-1, len(other_fields[0])), *other_fields)

    batches = map(unpack, packed)
    while chunk := list(islice(batches, _BATCHES_PER_BLOCK)):
        yield _Block(*(np.concatenate(arrays, axis=-1) for arrays in zip(*chunk)))


@dataclass(frozen=True)
class _TreeTaskContext:
    """Task state for one tree: row sampling settings and the ``pending`` trees not yet applied to cached residuals.

    Thresholds are bin indices here. Residuals are quantized to integer multiples of ``unit``, so their sums are exact
    and no split depends on the order of addition.
    """

    n_bins: int
    unit: float
    row_share: float
    multiplier: np.uint32
    pending: tuple[Tree, ...]

    def reached(self, block: _Block, tree: Tree) -> np.ndarray:
        """Return the index of the leaf that each example reaches."""
        node_ids = np.zeros(len(block.draws), np.min_scalar_type(len(tree.nodes)))
        for node, (_, _, threshold, feature, left) in enumerate(tree.nodes.tolist()):
            if left != node:
                pairs = block.pairs[feature // 2]
                first_bins = pairs // self.n_bins
                is_right = (
                    pairs - first_bins * self.n_bins if feature % 2 else first_bins
                ) > int(threshold)
                node_ids += (node_ids == node).view(np.uint8) * (
                    is_right.view(np.uint8) + node_ids.dtype.type(left - node)
                )
        return node_ids

    def settled(self, block: _Block) -> _Block:
        """Return the block with the pending trees' predictions subtracted from its residuals."""
        residuals = block.residuals.copy()
        for tree in self.pending:
            residuals -= tree.nodes["value"].take(self.reached(block, tree))
        return block._replace(residuals=residuals)

    def sums(self, block: _Block, tree: Tree, nodes: Sequence[int]) -> np.ndarray:
        """Return one block's partial aggregate for :meth:`run`: the flattened histograms, then the two error sums."""
        block, leaf_ids = self.settled(block), self.reached(block, tree)
        is_sampled = ~block.aside & (
            block.draws * self.multiplier <= math.ceil(self.row_share * 2**32) - 1
        )
        histograms = []
        for node in nodes:
            rows = np.flatnonzero(is_sampled & (leaf_ids == node))
            values = 1 + 1j * (
                np.rint(block.residuals.take(rows) / self.unit) * self.unit
            )
            joint_histograms = np.zeros(
                (len(block.pairs), self.n_bins, self.n_bins), complex
            )
            for cells, pairs in zip(joint_histograms, block.pairs):
                np.add.at(cells.ravel(), pairs.take(rows).astype(np.intp), values)
            histograms.append(
                np.stack(
                    [joint_histograms.sum(axis=2), joint_histograms.sum(axis=1)], axis=1
                )
            )
        squared_errors = block.residuals**2
        return np.append(
            histograms, [squared_errors.sum(), squared_errors @ block.aside]
        )

    def run(
        self, blocks: RDD, tree: Tree, nodes: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return histograms by node, feature and bin, and the squared error sums of all rows and of validation rows.

        Each cell holds its row count in the real part and its residual sum in the imaginary part.
        """
        total = blocks.map(lambda block: self.sums(block, tree, nodes)).reduce(
            operator.add
        )
        return total[:-2].reshape(len(nodes), -1, self.n_bins), total[-2:].real


class HistogramTrees(Transformer, HasFeaturesCol, HasPredictionCol):
    """Sums the predictions of ``trees``. ``gains`` holds each tree's reduction in mean squared error over all rows."""

    def __init__(
        self, trees: Sequence[Tree], gains: Sequence[float], **params: object
    ) -> None:
        super().__init__()
        self.trees, self.gains = trees, gains
        self._set(**params)

    def error_removed(self, n_features: int) -> np.ndarray:
        """Return feature importances: each feature's share of a tree's split gain times the tree's gain, summed."""
        split_gains = np.array(
            [gains_by_feature([tree], n_features) for tree in self.trees]
        )
        totals = split_gains.sum(axis=1)
        return np.maximum(self.gains, 0) / np.where(totals > 0, totals, 1) @ split_gains

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self.trees

        @arrow_udf("double")
        def predict(features: pa.Array) -> pa.Array:
            values = np.ascontiguousarray(to_matrix(features).T, np.float32)
            return pa.array(sum(tree.predict(values) for tree in trees))

        return dataset.withColumn(
            self.getPredictionCol(), predict(self.getFeaturesCol())
        )


class HistogramBooster(
    Estimator,
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasValidationSplit,
    HasMaxIter,
):
    """Fits gradient-boosted trees on an array feature column, following the params and semantics of ``trees``.

    Rows are sampled by a hash of their ``identity`` columns, so the model depends on neither the partitioning nor the
    cluster. The input is scanned three times, so it should be materialized.
    """

    def __init__(
        self, trees: GBTRegressor, identity: Sequence[str], **params: object
    ) -> None:
        super().__init__()
        self.trees, self.identity = trees, identity
        self._setDefault(maxIter=trees.getMaxIter())
        self._set(**params)

    def row_hash(self, salt: str) -> Column:
        """Return a deterministic hash of the seed, ``salt`` and each row's identity columns."""
        return xxhash64(lit(self.trees.getSeed()), lit(salt), *self.identity)

    def _fit(self, dataset: DataFrame) -> HistogramTrees:
        params = get_boosting_params(self.trees, self.getMaxIter())
        spark = dataset.sparkSession
        label = col(self.getLabelCol()).cast("double")
        is_val = self._is_set_aside()
        features = col(self.getFeaturesCol())
        agg_exprs = count("*"), count_if(is_val), F.max(F.abs(label)), var_pop(label)
        [(n_rows, n_val, max_abs_label, variance)] = dataset.agg(*agg_exprs).collect()
        is_sampled = (
            self.row_hash("edges") % max(1, n_rows // _QUANTILE_SAMPLE_ROWS) == 0
        )
        sample = to_matrix(dataset.filter(is_sampled).select(features).toArrow()[0])
        edges = BinnedFeatures(
            sample.T.astype(np.float32), self.trees.getMaxBins()
        ).edges

        n_partitions = min(
            math.ceil(n_rows / _FEWEST_TASK_ROWS), spark.sparkContext.defaultParallelism
        )
        packed = _pack_batches(
            dataset.select(features, self.row_hash("trees"), is_val, label), edges
        ).repartition(n_partitions)
        boosting = Boosting(
            n_candidates=feature_subset_size(
                get_subset_strategy(self.trees), len(edges)
            ),
            **params,
        )
        unit = 2.0 ** (math.frexp(max_abs_label * n_rows)[1] - 50)
        ensure_checkpoint_dir(spark)
        trees, errors = self._boost(
            packed.rdd.mapPartitions(_iter_blocks), boosting, edges, unit, n_rows, n_val
        )

        for tree in trees:
            nodes = tree.nodes
            is_split = tree.nodes["threshold"] < np.inf
            nodes["threshold"][is_split] = edges[
                nodes["feature"][is_split], nodes["threshold"][is_split].astype(int)
            ]
        gains = -np.diff(errors, prepend=variance)
        return HistogramTrees(
            trees,
            gains,
            featuresCol=self.getFeaturesCol(),
            predictionCol=self.getPredictionCol(),
        )

    def _boost(
        self,
        blocks: RDD,
        boosting: Boosting,
        edges: np.ndarray,
        unit: float,
        n_rows: int,
        n_val: int,
    ) -> tuple[list[Tree], list[float]]:
        """Boost with early stopping on validation error, returning the trees and the MSE over all rows after each."""
        rng, (n_features, n_bins) = (
            np.random.default_rng(self.trees.getSeed() % 2**64),
            edges.shape,
        )
        root = Tree(np.array([(0, 0, np.inf, 0, 0)], NODE_DTYPE))
        cached = [blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
        trees = []
        errors = []
        n_applied = 0
        best_mse = np.inf
        try:
            while True:
                multiplier = rng.integers(2**32, dtype=np.uint32) | np.uint32(1)
                context = _TreeTaskContext(
                    n_bins,
                    unit,
                    boosting.row_share,
                    multiplier,
                    tuple(trees[n_applied:]),
                )
                if len(context.pending) == _TREES_PER_CACHE:
                    cached.append(
                        cached[-1]
                        .map(context.settled)
                        .persist(StorageLevel.MEMORY_AND_DISK_DESER)
                    )
                    context, n_applied = _TreeTaskContext(
                        n_bins, unit, boosting.row_share, multiplier, ()
                    ), len(trees)
                    if n_applied % _TREES_PER_CHECKPOINT == 0:
                        cached[-1].checkpoint()
                # The pass that builds the next tree's root histogram also evaluates the previous tree.
                [histogram], (total_sse, val_sse) = context.run(cached[-1], root, [0])
                if len(cached) > 1:
                    cached.pop(0).unpersist()
                if trees:
                    eval_mse = val_sse / n_val if n_val else total_sse / n_rows
                    if boosting.has_stalled(best_mse, eval_mse):
                        return trees[:-1], errors
                    errors.append(total_sse / n_rows)
                    best_mse = eval_mse
                if len(trees) == boosting.most_trees:
                    return trees, errors
                rate = boosting.rate if trees else 1.0
                trees.append(
                    _grow(
                        cached[-1], context, boosting, histogram[:n_features], rate, rng
                    )
                )
        finally:
            for blocks in cached:
                blocks.unpersist()


def _pack_batches(rows: DataFrame, edges: np.ndarray) -> DataFrame:
    """Pack each batch of features, sampling hashes, validation flags and labels into one row of ``_Block`` fields."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bins = np.zeros((len(edges) + len(edges) % 2, len(batch)), np.uint16)
            for bin_ids, bin_edges, values in zip(
                bins, edges, np.ascontiguousarray(to_matrix(batch[0]).T, np.float32)
            ):
                bin_ids[:] = (values > bin_edges[:, None]).sum(axis=0, dtype=np.uint8)
            row_hashes, is_val, labels = map(np.asarray, batch.columns[1:])
            block = _Block(
                bins[::2] * edges.shape[1] + bins[1::2],
                row_hashes.astype(np.uint32),
                is_val,
                labels,
            )
            yield pa.record_batch(
                {name: [values.tobytes()] for name, values in block._asdict().items()}
            )

    return rows.toDF(*_Block._fields).mapInArrow(
        pack, ", ".join(f"{name} binary" for name in _Block._fields)
    )


def _grow(
    blocks: RDD,
    context: _TreeTaskContext,
    boosting: Boosting,
    root: np.ndarray,
    rate: float,
    rng: np.random.Generator,
) -> Tree:
    """Grow a tree level by level from the histogram of its ``root``."""
    nodes = []

    def add_leaf(total: complex) -> None:
        nodes.append((rate * total.imag / max(total.real, 1), 0, np.inf, 0, len(nodes)))

    add_leaf(root[0].sum())
    level = {0: root}
    for depth in range(1, boosting.depth + 1):
        splits = []
        for node, histogram in sorted(level.items()):
            candidates = rng.permutation(len(root))[: boosting.n_candidates]
            cumulative = histogram[candidates].cumsum(axis=1)
            total = cumulative[0, -1]
            centered_sums = cumulative.imag - cumulative.real * total.imag / max(
                total.real, 1
            )
            gains = boosting.cut_gains(cumulative.real, centered_sums, total.real)
            best, threshold = np.unravel_index(gains.argmax(), gains.shape)
            if gains[best, threshold] > EPSILON**2:
                left = cumulative[best, threshold]
                left_id = len(nodes)
                nodes[node] = (
                    nodes[node][0],
                    gains[best, threshold],
                    threshold,
                    candidates[best],
                    left_id,
                )
                add_leaf(left)
                add_leaf(total - left)
                smaller, larger = (
                    (left_id, left_id + 1)
                    if 2 * left.real <= total.real
                    else (left_id + 1, left_id)
                )
                splits.append((smaller, larger, histogram))
        if not splits or depth == boosting.depth:
            break
        histograms, _ = context.run(
            blocks,
            Tree(np.array(nodes, NODE_DTYPE)),
            [smaller for smaller, _, _ in splits],
        )
        level = {}
        for (smaller, larger, parent_histogram), histogram in zip(
            splits, histograms[:, : len(root)]
        ):
            level |= {smaller: histogram, larger: parent_histogram - histogram}
    return Tree(np.array(nodes, NODE_DTYPE))
