"""Array-backed regression trees and gradient boosting on the rows of a single pool."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from meterflow.functions.numeric import EPSILON

# The right child is stored at ``left + 1``. A leaf's ``left`` points to itself and its ``threshold`` is infinite.
NODE_DTYPE = np.dtype(
    [
        ("value", "<f8"),
        ("gain", "<f4"),
        ("threshold", "<f4"),
        ("feature", "<i4"),
        ("left", "<i4"),
    ]
)

# Lower bound on the error used to scale the early stopping tolerance, as in MLlib.
_MIN_ERROR = 0.01


@dataclass(frozen=True)
class Tree:
    """A regression tree with ``nodes`` in breadth-first order. A node's ``gain`` is its split's error reduction."""

    nodes: np.ndarray

    @classmethod
    def pruned(
        cls,
        binned_nodes: np.ndarray,
        bin_edges: np.ndarray,
        min_leaf_size: int,
        weight: float,
    ) -> Tree:
        """Build a pruned tree from binned nodes. Nodes smaller than ``min_leaf_size`` use their parent's mean."""
        nodes = np.zeros(len(binned_nodes), NODE_DTYPE)
        has_min_rows = binned_nodes["count"] >= min_leaf_size
        parents = np.append(0, np.flatnonzero(binned_nodes["left"]).repeat(2))
        nodes["value"] = weight * np.where(
            has_min_rows, binned_nodes["mean"], binned_nodes["mean"][parents]
        )
        is_split = has_min_rows & (binned_nodes["left"] > 0)
        nodes["feature"] = np.where(is_split, binned_nodes["feature"], 0)
        nodes["threshold"] = np.where(
            is_split, bin_edges[nodes["feature"], binned_nodes["cut"]], np.inf
        )
        nodes["left"] = np.where(
            is_split, binned_nodes["left"], np.arange(len(binned_nodes))
        )
        return cls(nodes)

    @property
    def depth(self) -> int:
        """The maximum number of splits from the root to a leaf."""
        last_child = np.maximum.accumulate(
            self.nodes["left"] + (self.nodes["threshold"] < np.inf)
        )
        depth = level_end = 0
        while last_child[level_end] > level_end:
            depth = depth + 1
            level_end = last_child[level_end]
        return depth

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return the leaf value for each example. ``values`` has shape ``(n_features, n_examples)``."""
        row_ids = np.arange(values.shape[1])
        node_ids = np.zeros(values.shape[1], np.intp)
        offsets = self.nodes["feature"].astype(np.intp) * len(row_ids)
        left_ids = self.nodes["left"].astype(np.intp)
        for _ in range(self.depth):
            node_ids = left_ids.take(node_ids) + (
                values.take(offsets.take(node_ids) + row_ids)
                > self.nodes["threshold"].take(node_ids)
            )
        return self.nodes["value"].take(node_ids)


def gains_by_feature(trees: Iterable[Tree], n_features: int) -> np.ndarray:
    """Return the total split gain per feature across all trees."""
    return sum(
        (
            np.bincount(tree.nodes["feature"], tree.nodes["gain"], n_features)
            for tree in trees
        ),
        np.zeros(n_features),
    )


class BinnedFeatures:
    """Feature ``values`` (one row per feature) with their bin indices (``bins``) and upper bin ``edges``."""

    def __init__(self, values: np.ndarray, n_bins: int) -> None:
        self.values = values
        self.bins = np.empty(values.shape, np.uint8)
        self.edges = np.full((len(values), n_bins), np.inf, np.float32)
        for column, bins, edges in zip(values, self.bins, self.edges):
            sorted_values = np.sort(column)
            bin_ends = np.flatnonzero(sorted_values[:-1] < sorted_values[1:])
            if len(bin_ends) >= n_bins:
                quantiles = np.arange(1, n_bins) * len(column) // n_bins
                bin_ends = np.unique(
                    bin_ends.take(np.searchsorted(bin_ends, quantiles), mode="clip")
                )
            edges[: len(bin_ends)] = (
                sorted_values[bin_ends] / 2 + sorted_values[bin_ends + 1] / 2
            )
            bins[:] = np.searchsorted(edges[: len(bin_ends)], column)


@dataclass(frozen=True)
class Boosting:
    """Squared-error gradient boosting. As in MLlib, the first tree has weight 1 and features are sampled per node."""

    most_trees: int
    rate: float
    tolerance: float
    depth: int
    row_share: float
    n_candidates: int
    smallest_leaf: int

    def has_stalled(self, previous_error: float, current_error: float) -> bool:
        """Return whether the validation error improved too little to keep the latest tree."""
        return previous_error - current_error < self.tolerance * max(
            current_error, _MIN_ERROR
        )

    def cut_gains(
        self, left_counts: np.ndarray, left_sums: np.ndarray, n_rows: float
    ) -> np.ndarray:
        """Compute each split's squared-error reduction from its left child's row count and sum of centered labels."""
        is_valid_split = (
            np.minimum(left_counts, n_rows - left_counts) >= self.smallest_leaf
        )
        return (
            is_valid_split
            * left_sums**2
            * n_rows
            / np.maximum(left_counts * (n_rows - left_counts), 1)
        )

    def run(
        self,
        features: BinnedFeatures,
        labels: np.ndarray,
        val_mask: np.ndarray,
        rng: np.random.Generator,
        n_prior_trees: int = 0,
    ) -> tuple[list[Tree], np.ndarray]:
        """Fit trees with early stopping on the validation rows, and return them with their summed predictions.

        ``n_prior_trees`` counts toward the tree limit.
        """
        trees = []
        predictions = np.zeros(len(labels))
        best_error = np.inf
        eval_mask = val_mask if val_mask.any() else ~val_mask
        while n_prior_trees + len(trees) < self.most_trees:
            row_ids = np.flatnonzero(
                ~val_mask & (rng.random(len(labels)) < self.row_share)
            )
            tree = self._grow(
                features,
                labels - predictions,
                row_ids,
                self.rate if trees else 1.0,
                rng,
            )
            new_predictions = predictions + tree.predict(features.values)
            error = np.mean((labels - new_predictions)[eval_mask] ** 2)
            if self.has_stalled(best_error, error):
                break
            trees.append(tree)
            predictions, best_error = new_predictions, error
        return trees, predictions

    def run_in_rounds(
        self,
        features: BinnedFeatures,
        labels: np.ndarray,
        val_mask: np.ndarray,
        rng: np.random.Generator,
        quantile: float,
    ) -> list[Tree]:
        """Boost in rounds on residuals clipped at a ``quantile`` of their magnitude, until MAE stops improving."""
        trees = []
        residuals = labels
        eval_mask = val_mask if val_mask.any() else ~val_mask
        while len(trees) < self.most_trees:
            bound = np.quantile(np.abs(residuals), quantile, method="inverted_cdf")
            new_trees, predictions = self.run(
                features, residuals.clip(-bound, bound), val_mask, rng, len(trees)
            )
            gain = (
                np.abs(residuals[eval_mask]).mean()
                - np.abs((residuals - predictions)[eval_mask]).mean()
            )
            if not gain > 0:
                break
            total_split_gain = sum(tree.nodes["gain"].sum() for tree in new_trees)
            for tree in new_trees:
                tree.nodes["gain"] *= gain * len(labels) / (total_split_gain or 1)
            trees = trees + new_trees
            residuals = residuals - predictions
        return trees

    def _grow(
        self,
        features: BinnedFeatures,
        labels: np.ndarray,
        row_ids: np.ndarray,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> Tree:
        nodes, node_queue = [], [(row_ids, 0)]
        while len(nodes) < len(node_queue):
            row_ids, level = node_queue[len(nodes)]
            node_labels = labels.take(row_ids)
            mean = node_labels.mean() if len(row_ids) else 0.0
            nodes.append((learning_rate * mean, 0, np.inf, 0, len(nodes)))
            if level == self.depth or len(row_ids) < 2 * self.smallest_leaf:
                continue
            candidates = rng.permutation(len(features.bins))[: self.n_candidates]
            gains = self._gains(features, candidates, row_ids, node_labels - mean)
            best_idx, split_bin = np.unravel_index(gains.argmax(), gains.shape)
            if gains[best_idx, split_bin] > EPSILON**2:
                feature = candidates[best_idx]
                gain = gains[best_idx, split_bin] * learning_rate * (2 - learning_rate)
                nodes[-1] = (
                    learning_rate * mean,
                    gain,
                    features.edges[feature, split_bin],
                    feature,
                    len(node_queue),
                )
                is_left = features.bins[feature].take(row_ids) <= split_bin
                node_queue += [
                    (row_ids.compress(child_mask), level + 1)
                    for child_mask in (is_left, ~is_left)
                ]
        return Tree(np.array(nodes, NODE_DTYPE))

    def _gains(
        self,
        features: BinnedFeatures,
        candidates: np.ndarray,
        row_ids: np.ndarray,
        centered_labels: np.ndarray,
    ) -> np.ndarray:
        """Compute the squared-error reduction from splitting a node after each bin of each candidate feature."""
        n_bins = features.edges.shape[1]
        histograms = np.empty((2, len(candidates), n_bins))
        for i, feature in enumerate(candidates):
            bins = features.bins[feature].take(row_ids).astype(np.intp)
            histograms[0, i] = np.bincount(bins, minlength=n_bins)
            histograms[1, i] = np.bincount(bins, centered_labels, n_bins)
        return self.cut_gains(*histograms.cumsum(axis=2), len(row_ids))
