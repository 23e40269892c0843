"""Standard load regressors, defined once and shared by all queries and jobs.

Linear models are solved exactly per series. Gradient boosting models and forests are fitted per pool of series, and
the rest across all series. They follow MLlib, so they differ slightly from their single-machine equivalents:
splits are binned, and the randomized trees sample features rather than thresholds.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from meterflow.forecasting.adaboost import AdaBoostRegressor
from meterflow.forecasting.blending import MODELS
from meterflow.forecasting.boosting import RoundBooster
from meterflow.forecasting.forest import ValidatedForest
from meterflow.forecasting.kernel import KernelRegressor
from meterflow.forecasting.linear import Penalty

# Feature columns available to pooled estimators. CENTERED_COL is a vector centered on the series' medians, and
# SCALED_COL is an array of those values divided by the interquartile ranges; both train on the centered label.
# RAW_FEATURES_COL is a vector of raw features and trains on the raw label. Both vectors end with the median label.
CENTERED_COL = "centered"
SCALED_COL = "scaled"
RAW_FEATURES_COL = "plain"

# Indicator column for the training rows that a booster or forest holds out for early stopping.
VALIDATION_COL = "validation"

SEED = 42

# Candidate regularization hyperparameters.
RIDGE_ALPHAS = (14.5, 14.6, 14.7, 14.8, 14.9, 15.0, 15.1, 15.2, 15.3, 15.4, 15.5)
LASSO_ALPHAS = (0.00005, 0.0001, 0.0002, 0.0003, 0.0004, 0.0005, 0.0006, 0.0007, 0.0008)
ELASTIC_NET_ALPHAS = (0.0001, 0.0002, 0.0003, 0.0004, 0.0005, 0.0006, 0.0007)
ELASTIC_NET_L1_RATIOS = (0.8, 0.85, 0.9, 0.95, 0.99, 1.0)

# Grids start with the strongest penalty, which wins ties and is the fastest to solve without a warm start.
PENALTY_GRIDS = {
    "ridge": [Penalty(alpha) for alpha in reversed(RIDGE_ALPHAS)],
    "lasso": [Penalty(alpha, 1.0) for alpha in reversed(LASSO_ALPHAS)],
    "elastic_net": [
        Penalty(alpha, ratio)
        for alpha in reversed(ELASTIC_NET_ALPHAS)
        for ratio in ELASTIC_NET_L1_RATIOS
    ],
}


@dataclass(frozen=True)
class StackConfig:
    """A stacking meta-estimator trained on the features and the predictions of the models named in ``bases``."""

    bases: tuple[str, ...]
    estimator: Estimator


@dataclass(frozen=True)
class ModelSuite:
    """The models to train: per-series linear penalty grids, pooled MLlib regressors and an optional stacking model.

    If ``by_pool`` is set, gradient boosting models and forests are fitted per pool instead of across all series.
    """

    linear: Mapping[str, Sequence[Penalty]] = field(default_factory=dict)
    pooled: Mapping[str, Estimator] = field(default_factory=dict)
    stack: StackConfig | None = None
    by_pool: bool = False

    @property
    def base_names(self) -> list[str]:
        """The names of all models except the stacking model."""
        return [*self.linear, *self.pooled]


def _make_squared_error_booster(
    most_trees: int, rate: float, **tree_params: object
) -> GBTRegressor:
    # Halve the learning rate because MLlib's squared error gradient is twice the residual.
    early_stopping = {"validationIndicatorCol": VALIDATION_COL, "validationTol": 1e-4}
    return GBTRegressor(
        featuresCol=CENTERED_COL,
        maxIter=most_trees,
        stepSize=rate / 2,
        seed=SEED,
        **early_stopping,
        **tree_params,
    )


def _make_round_booster(gbt: GBTRegressor, huber: bool) -> RoundBooster:
    early_stopping = {
        "maxIter": gbt.getMaxIter(),
        "validationIndicatorCol": VALIDATION_COL,
    }
    return RoundBooster(gbt, featuresCol=CENTERED_COL, huber=huber, **early_stopping)


def _make_forest(**tree_params: object) -> ValidatedForest:
    forest = RandomForestRegressor(
        numTrees=10, maxDepth=30, minInstancesPerNode=5, seed=SEED, **tree_params
    )
    return ValidatedForest(
        forest, featuresCol=RAW_FEATURES_COL, validationIndicatorCol=VALIDATION_COL
    )


def make_pooled_learner(name: str) -> Estimator:
    """Create a standard pooled regressor by name.

    Each boosted tree takes several passes over the examples, so the boosters use a high learning rate with early
    stopping on validation error. AdaBoost and the forests average raw labels, so they cannot extrapolate beyond the
    range of the training labels.
    """
    match name:
        case "kernel":
            return KernelRegressor(
                featuresCol=SCALED_COL, cost=20, epsilon=0.008, gamma=0.0004, seed=SEED
            )
        case "boost_robust":
            tree_params = {
                "maxDepth": 4,
                "featureSubsetStrategy": "sqrt",
                "minInstancesPerNode": 20,
            }
            return _make_round_booster(
                _make_squared_error_booster(most_trees=3000, rate=0.4, **tree_params),
                huber=True,
            )
        case "boost_shallow":
            tree_params = {
                "maxDepth": 2,
                "maxBins": 200,
                "subsamplingRate": 0.75,
                "featureSubsetStrategy": "0.2",
            }
            return _make_round_booster(
                _make_squared_error_booster(most_trees=5000, rate=0.5, **tree_params),
                huber=False,
            )
        case "boost_subsampled":
            tree_params = {
                "maxDepth": 4,
                "subsamplingRate": 0.7,
                "featureSubsetStrategy": "0.7",
            }
            return _make_squared_error_booster(most_trees=4060, rate=0.3, **tree_params)
        case "adaboost":
            return AdaBoostRegressor(
                featuresCol=RAW_FEATURES_COL,
                maxIter=50,
                validationIndicatorCol=VALIDATION_COL,
                seed=SEED,
            )
        case "extra_trees":
            return _make_forest(bootstrap=False, featureSubsetStrategy="onethird")
        case "bagging":
            return _make_forest(featureSubsetStrategy="all")
    raise ValueError(f"Unknown model: {name}")


def build_standard_suite(names: Collection[str]) -> ModelSuite:
    """Build a suite of the named standard models.

    ``stack`` is a booster stacked on all other requested models except the kernel model. If it is the only name
    given, all nine eligible base models are included.
    """
    base_names = [name for name in names if name != "stack"] or [
        name for name in MODELS if name not in ("kernel", "stack")
    ]
    stack_bases = tuple(name for name in base_names if name != "kernel")
    return ModelSuite(
        linear={
            name: PENALTY_GRIDS[name] for name in base_names if name in PENALTY_GRIDS
        },
        pooled={
            name: make_pooled_learner(name)
            for name in base_names
            if name not in PENALTY_GRIDS
        },
        stack=(
            StackConfig(stack_bases, make_pooled_learner("boost_subsampled"))
            if "stack" in names
            else None
        ),
        by_pool=True,
    )
