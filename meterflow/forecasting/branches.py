"""Regression subtrees (branches), grown level by level from binned features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from meterflow.functions.numeric import EPSILON

# A node's right child is stored at ``left + 1``. Leaves have ``left`` set to 0.
NODE_DTYPE = np.dtype(
    [
        ("mean", "<f8"),
        ("count", "<i4"),
        ("left", "<i4"),
        ("feature", "<i2"),
        ("cut", "u1"),
    ]
)

# Input values and histogram cells processed per slice, sized to fit in the CPU cache.
_SLICE_VALUES = 1 << 14
_SLICE_CELLS = 1 << 15


@dataclass(frozen=True)
class GrowthParams:
    """Hyperparameters for growing a branch. Each node considers ``n_candidates`` randomly sampled features.

    Nodes with fewer rows than ``smallest_parent`` are not split, which avoids growing levels that would be pruned.
    """

    n_bins: int
    n_candidates: int
    smallest_leaf: int
    max_depth: int
    bootstrap: bool
    smallest_parent: int = 0

    def grow(
        self, bins: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Grow a branch on the given rows and return its nodes, root first."""
        n_rows = len(bins)
        bins = np.ascontiguousarray(bins)
        levels = []
        weights = (
            np.bincount(rng.integers(n_rows, size=n_rows)).astype(float)
            if self.bootstrap
            else np.ones(n_rows)
        )
        rows = np.flatnonzero(weights)
        sizes = np.array([len(rows)])
        while len(rows):
            level = np.zeros(len(sizes), NODE_DTYPE)
            node_ids = np.arange(len(sizes)).repeat(sizes)
            level_weights = weights.take(rows)
            level["count"] = np.add.reduceat(level_weights, sizes.cumsum() - sizes)
            level["mean"] = (
                np.bincount(node_ids, level_weights * labels.take(rows))
                / level["count"]
            )
            levels.append(level)
            can_split = level["count"] >= max(
                2 * self.smallest_leaf, self.smallest_parent
            )
            if len(levels) > self.max_depth or not can_split.any():
                break
            rows = rows[can_split.repeat(sizes)]
            sizes = sizes[can_split]
            values = weights.take(rows).astype(complex)
            values.imag = values.real * (
                labels.take(rows) - level["mean"][can_split].repeat(sizes)
            )
            features, cuts = self._best_splits(bins, rows, sizes, values, rng)
            level["feature"][can_split], level["cut"][can_split] = features, cuts
            is_split = features >= 0
            left_ids = np.arange(0, 2 * is_split.sum(), 2)
            level["left"][np.flatnonzero(can_split)[is_split]] = left_ids + sum(
                map(len, levels)
            )
            rows = rows[is_split.repeat(sizes)]
            sizes = sizes[is_split]
            is_right = bins.take(
                rows * bins.shape[1] + features[is_split].repeat(sizes)
            ) > cuts[is_split].repeat(sizes)
            node_ids = (
                left_ids.astype(np.min_scalar_type(2 * len(left_ids))).repeat(sizes)
                + is_right
            )
            rows = rows.take(node_ids.argsort(kind="stable"))
            sizes = np.bincount(node_ids)
        return np.concatenate(levels)

    def _best_splits(
        self,
        bins: np.ndarray,
        rows: np.ndarray,
        sizes: np.ndarray,
        values: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best split feature and last left bin, with feature -1 if no split reduces squared error.

        ``rows`` is grouped by node, in runs of the given ``sizes``. ``values`` holds each row's weight in the real part
        and its weighted residual from the node mean in the imaginary part, so one addition accumulates both.
        """
        n_features = bins.shape[1]
        bounds = np.append(0, sizes.cumsum())
        candidates = np.tile(np.arange(n_features)[:, None], len(sizes))
        subsample = self.n_candidates < n_features
        if subsample:
            candidates = rng.permuted(candidates, axis=0)[: self.n_candidates]
        candidates, count = np.ascontiguousarray(candidates.T), len(candidates)
        node_step = max(1, _SLICE_CELLS // (count * self.n_bins))
        row_step = max(1, _SLICE_VALUES // count)
        offsets = np.arange(
            node_step * count, dtype=np.min_scalar_type(node_step * count * self.n_bins)
        )
        offsets = offsets.reshape(-1, count)
        node_ids = (np.arange(len(sizes)) % node_step).repeat(sizes)
        splits = []
        row_starts = (
            np.arange(0, row_step * n_features, n_features)
            .repeat(count)
            .reshape(-1, count)
        )
        for first_node in range(0, len(sizes), node_step):
            batch = candidates[first_node : first_node + node_step]
            histograms = np.zeros(self.n_bins * batch.size, complex)
            end = bounds[first_node + len(batch)]
            for start in range(bounds[first_node], end, row_step):
                row_slice = slice(start, min(start + row_step, end))
                row_bins = bins.take(rows[row_slice], axis=0)
                if subsample:
                    row_bins = row_bins.take(
                        batch.take(node_ids[row_slice], axis=0)
                        + row_starts[: len(row_bins)]
                    )
                cells = row_bins * offsets.dtype.type(batch.size) + offsets.take(
                    node_ids[row_slice], axis=0
                )
                np.add.at(
                    histograms,
                    cells.ravel().astype(np.intp),
                    values[row_slice].repeat(count),
                )
            splits.append(self._best_cuts(histograms.reshape(self.n_bins, -1), batch))
        features, cuts = np.concatenate(splits, axis=1)
        return features, cuts.astype(np.uint8)

    def _best_cuts(
        self, histograms: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute :meth:`_best_splits` for a batch of nodes from histograms indexed by bin, then node and candidate."""
        for previous_bin, current_bin in pairwise(histograms.view(float)):
            current_bin += previous_bin
        left_counts = histograms.real[:-1].copy()
        totals = histograms.real[-1].copy()
        count_products = totals - left_counts
        count_products *= left_counts
        gains = np.square(histograms.imag[:-1])
        gains *= count_products >= self.smallest_leaf * (totals - self.smallest_leaf)
        gains /= np.maximum(count_products, 1, out=count_products)
        max_gains = gains.max(axis=0)
        best = (
            max_gains.reshape(candidates.shape).argmax(axis=1)
            + np.arange(len(candidates)) * candidates.shape[1]
        )
        has_gain = max_gains[best] > EPSILON**2
        return (
            np.where(has_gain, candidates.take(best), -1),
            gains[:, best].argmax(axis=0) * has_gain,
        )


def predict_by_leaf_size(
    branch: np.ndarray, bins: np.ndarray, leaf_sizes: Sequence[int]
) -> np.ndarray:
    """For each row and leaf size (descending), return the mean of the deepest node on its path at least that large."""
    node_ids = np.zeros(len(bins), int)
    predictions = []
    for leaf_size in leaf_sizes:
        rows = np.arange(len(bins))
        while len(rows := rows[branch["left"][node_ids[rows]] > 0]):
            parents = branch[node_ids[rows]]
            child_ids = parents["left"] + (
                bins[rows, parents["feature"]] > parents["cut"]
            )
            has_enough_rows = branch["count"][child_ids] >= leaf_size
            rows = rows[has_enough_rows]
            node_ids[rows] = child_ids[has_enough_rows]
        predictions.append(branch["mean"][node_ids])
    return np.column_stack(predictions)
