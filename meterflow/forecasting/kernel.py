"""MLlib estimator for scalable support vector regression with an approximate RBF kernel.

The fitted function is restricted to kernels centered on a fixed number of landmark examples (the Nyström method,
Williams and Seeger, 2001). The epsilon-insensitive loss is minimized by iteratively reweighted least squares (IRLS).
Each iteration is one distributed aggregation whose size depends only on the number of landmarks. The examples are
cached as packed matrices to avoid converting rows on every iteration.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasSeed,
    HasTol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from meterflow.tasks import to_matrix

# Lower bound on a residual's distance from a hinge point of the loss, which keeps the IRLS weights finite.
_LOSS_SMOOTHING_WIDTH = 0.01

# A wide kernel makes the landmark kernel matrix nearly singular. Diagonal jitter keeps it invertible.
_JITTER = 1e-8

# Kernel values with smaller exponents are effectively zero, and would slow the arithmetic as they approach underflow.
_MIN_EXPONENT = -100.0

# Rows per kernel evaluation against the landmarks; small enough to fit in the CPU cache.
_SLICE_ROWS = 512
_BAND_COLUMNS = 64

# Above this many partitions, partial sums are first combined in an intermediate treeReduce stage.
_MAX_DIRECT_SUMS = 64


def _rbf_kernel(
    features: np.ndarray, landmarks: np.ndarray, gamma: float
) -> np.ndarray:
    left = np.column_stack(
        [features, np.einsum("ij,ij->i", features, features), np.ones(len(features))]
    )
    right = np.column_stack(
        [
            -2 * landmarks,
            np.ones(len(landmarks)),
            np.einsum("ij,ij->i", landmarks, landmarks),
        ]
    )
    exponents = left @ (-gamma * right).T
    return np.exp(exponents.clip(_MIN_EXPONENT, 0, out=exponents), out=exponents)


def _iter_slices(rows: pa.Array | np.ndarray) -> Iterator[pa.Array | np.ndarray]:
    return (
        rows[start : start + _SLICE_ROWS] for start in range(0, len(rows), _SLICE_ROWS)
    )


def _pack_examples(df: DataFrame, n_candidates: int) -> DataFrame:
    """Pack slices of the examples into a binary ``matrix`` column holding the features followed by the label.

    The ``n_candidates`` examples with the lowest ``draw`` in each batch are also emitted individually as landmark
    candidates. Only those rows have a non-null ``draw``.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = np.column_stack(
                [to_matrix(batch["features"]), batch["label"]]
            ).astype(float, copy=False)
            draws = batch["draw"].to_numpy()
            slices, candidate_idx = (
                list(_iter_slices(values)),
                np.argsort(draws)[:n_candidates],
            )
            matrices = [
                matrix.tobytes() for matrix in (*slices, *values[candidate_idx])
            ]
            yield pa.record_batch(
                {
                    "draw": [None] * len(slices) + draws[candidate_idx].tolist(),
                    "matrix": matrices,
                }
            )

    return df.mapInArrow(pack_batches, "draw bigint, matrix binary")


class _KernelParams(HasFeaturesCol, HasPredictionCol):
    gamma = Param(
        Params._dummy(),
        "gamma",
        "the kernel is exp(-gamma * squared distance)",
        TypeConverters.toFloat,
    )


class KernelRegressionModel(
    Model, _KernelParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Predicts an intercept plus a weighted sum of the kernel values between an example and the landmarks."""

    landmarks = Param(
        Params._dummy(),
        "landmarks",
        "features of each landmark",
        TypeConverters.toListListFloat,
    )
    coefficients = Param(
        Params._dummy(),
        "coefficients",
        "one per landmark, then the intercept",
        TypeConverters.toListFloat,
    )

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        landmarks, coefficients = (
            np.array(self.getOrDefault(param))
            for param in (self.landmarks, self.coefficients)
        )
        gamma = self.getOrDefault(self.gamma)

        @arrow_udf("double")
        def predict(features: pa.Array) -> pa.Array:
            sums = (
                _rbf_kernel(to_matrix(chunk), landmarks, gamma) @ coefficients[:-1]
                for chunk in _iter_slices(features)
            )
            return pa.array(np.concatenate([[], *sums]) + coefficients[-1])

        return dataset.withColumn(
            self.getPredictionCol(), predict(self.getFeaturesCol())
        )


class KernelRegressor(
    Estimator, _KernelParams, HasLabelCol, HasMaxIter, HasTol, HasSeed
):
    """Fits a :class:`KernelRegressionModel` to an ``array<double>`` features column.

    Training stops when the relative decrease in the objective falls below ``tol``. A ``RuntimeError`` is raised if it
    does not converge within ``maxIter`` iterations.
    """

    cost = Param(
        Params._dummy(),
        "cost",
        "weight C of the loss against smoothness",
        TypeConverters.toFloat,
    )
    epsilon = Param(
        Params._dummy(),
        "epsilon",
        "errors up to this size cost nothing",
        TypeConverters.toFloat,
    )
    numLandmarks = Param(
        Params._dummy(),
        "numLandmarks",
        "size of the approximation",
        TypeConverters.toInt,
    )

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._setDefault(
            gamma=1.0,
            cost=1.0,
            epsilon=0.1,
            numLandmarks=192,
            maxIter=200,
            tol=1e-3,
            seed=0,
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> KernelRegressionModel:
        df = dataset.select(
            col(self.getFeaturesCol()).alias("features"),
            col(self.getLabelCol()).alias("label"),
        )
        df = df.withColumn("draw", xxhash64(lit(self.getSeed()), "features", "label"))
        packed_df = _pack_examples(df, self.getOrDefault(self.numLandmarks)).persist()
        try:
            landmark_rows = (
                packed_df.dropna()
                .orderBy("draw")
                .limit(self.getOrDefault(self.numLandmarks))
                .collect()
            )
            landmarks = np.unique(
                [np.frombuffer(row.matrix)[:-1] for row in landmark_rows], axis=0
            )
            slices_df = packed_df.filter(col("draw").isNull()).select("matrix")
            return self._solve(
                slices_df.coalesce(
                    dataset.sparkSession.sparkContext.defaultParallelism
                ).rdd,
                landmarks,
            )
        finally:
            packed_df.unpersist()

    def _solve(self, slices: RDD, landmarks: np.ndarray) -> KernelRegressionModel:
        gamma = self.getOrDefault(self.gamma)

        # In the whitened basis the smoothness penalty is an ordinary L2 penalty, and the system is well conditioned.
        landmark_kernel = _rbf_kernel(landmarks, landmarks, gamma) + _JITTER * np.eye(
            len(landmarks)
        )
        basis = np.linalg.inv(np.linalg.cholesky(landmark_kernel)).T
        penalty = np.pad(np.eye(len(landmarks)), (0, 1)) / self.getOrDefault(self.cost)
        solution, prev_objective = None, np.inf
        for _ in range(self.getMaxIter()):
            equations, loss = self._normal_equations(slices, landmarks, basis, solution)
            objective = (
                np.inf if solution is None else loss + solution @ penalty @ solution / 2
            )
            solution = np.linalg.solve(equations[:, :-1] + penalty, equations[:, -1])
            if prev_objective < objective * (1 + self.getTol()):
                break
            prev_objective = objective
        else:
            raise RuntimeError(
                f"Kernel regression did not converge in {self.getMaxIter()} passes."
            )
        return KernelRegressionModel(
            featuresCol=self.getFeaturesCol(),
            predictionCol=self.getPredictionCol(),
            gamma=gamma,
            landmarks=landmarks.tolist(),
            coefficients=np.append(basis @ solution[:-1], solution[-1]).tolist(),
        )

    def _normal_equations(
        self,
        slices: RDD,
        landmarks: np.ndarray,
        basis: np.ndarray,
        solution: np.ndarray | None,
    ) -> tuple[np.ndarray, float]:
        """Return the IRLS normal equations (right-hand side in the last column) and the loss at ``solution``."""
        gamma = self.getOrDefault(self.gamma)
        epsilon = self.getOrDefault(self.epsilon)
        shape = (len(landmarks) + 1, len(landmarks) + 2)

        def aggregate_partition(rows: Iterator[Row]) -> Iterator[np.ndarray]:
            equations, loss = np.zeros(shape), 0.0
            for row in rows:
                values = np.frombuffer(row.matrix).reshape(-1, landmarks.shape[1] + 1)
                kernel = _rbf_kernel(values[:, :-1], landmarks, gamma)
                design = np.ones((len(values), len(landmarks) + 1))
                # The basis is triangular, so each column band needs only the landmarks up to the end of that band.
                for start in range(0, len(landmarks), _BAND_COLUMNS):
                    end = min(start + _BAND_COLUMNS, len(landmarks))
                    np.matmul(
                        kernel[:, :end],
                        basis[:end, start:end],
                        out=design[:, start:end],
                    )
                # Up to a constant, the loss is the mean distance to the two bounds of the epsilon tube.
                tube_bounds = values[:, -1] + np.array([[-epsilon], [epsilon]])
                distances = (
                    np.ones_like(tube_bounds)
                    if solution is None
                    else np.abs(tube_bounds - design @ solution)
                )
                weights = 0.5 / np.maximum(distances, _LOSS_SMOOTHING_WIDTH)
                loss += (weights * distances**2 + 0.25 / weights).sum() / 2
                equations[:, -1] += (weights * tube_bounds).sum(axis=0) @ design
                design *= np.sqrt(weights.sum(axis=0))[:, None]
                equations[:, :-1] += design.T @ design
            yield np.append(equations, loss)

        depth = 1 if slices.getNumPartitions() <= _MAX_DIRECT_SUMS else 2
        totals = slices.mapPartitions(aggregate_partition).treeReduce(np.add, depth)
        return totals[:-1].reshape(shape), totals[-1]
