"""Blending of model predictions with fixed weights. The weights are not normalized."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from meterflow.functions.numeric import total

MODELS = (
    "ridge",
    "lasso",
    "elastic_net",
    "kernel",
    "boost_robust",
    "boost_shallow",
    "boost_subsampled",
    "adaboost",
    "extra_trees",
    "bagging",
    "stack",
)

# Hand-tuned blend weights, one per model in the order above.
_WEIGHTS = {
    "hourly_1": (0.05, 0.05, 0.045, 0.1, 0.15, 0.001, 0.1, 0, 0.0005, 0.0005, 0.5),
    "hourly_2": (0.15, 0.5, 0.045, 0.1, 0.15, 0.001, 0.01, 0, 0.0005, 0.005, 0.01),
    "hourly_3": (0.15, 0, 0, 0, 0.2, 0.5, 0.2, 0, 0, 0, 0),
    "daily_1": (0.05, 0, 0, 0.1, 0.15, 0.001, 0.1, 0.15, 0.015, 0.005, 0.5),
    "daily_2": (0.05, 0, 0, 0.1, 0.15, 0.01, 0.1, 0.15, 0.015, 0.005, 0.4),
    "daily_3": (0.05, 0, 0, 0.1, 0.15, 0.01, 0.1, 0.15, 0.01, 0.05, 0.4),
    "day_ahead": (0.05, 0.05, 0.045, 0.1, 0.15, 0.1, 0.1, 0, 0, 0, 0.5),
    "same_hour": (
        0.05,
        0.05,
        0.045,
        0.1,
        0.15,
        0.001,
        0.1,
        0.0005,
        0.0005,
        0.0005,
        0.5,
    ),
}

PRESETS: dict[str, dict[str, float]] = {
    preset: {
        model: weight for model, weight in zip(MODELS, weights, strict=True) if weight
    }
    for preset, weights in _WEIGHTS.items()
}


def blend(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the models' prediction columns, or null if any of them is null."""
    return total(weight * col(model) for model, weight in weights.items())


def blend_forecasts(
    forecasts: DataFrame, keys: Sequence[str], presets: Sequence[str]
) -> DataFrame:
    """Pivot ``prediction_kw`` by ``model_name`` and blend it per ``preset``, dropping blends with a missing prediction."""
    pivot_cols = (
        F.max(when(col("model_name") == model, col("prediction_kw"))).alias(model)
        for model in MODELS
    )
    blends = (
        struct(lit(name).alias("preset"), blend(PRESETS[name]).alias("blend_kw"))
        for name in presets
    )
    return (
        forecasts.groupBy(*keys)
        .agg(*pivot_cols)
        .select(*keys, inline(array(*blends)))
        .filter(col("blend_kw").isNotNull())
        .select("preset", *keys, "blend_kw")
    )
