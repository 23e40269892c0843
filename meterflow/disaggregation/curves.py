"""Piecewise-linear models that predict appliance power from a single building-level reading.

For a single input, the conditional mean of the target minimizes squared error. A *curve* approximates it by
linearly interpolating between the means of a bounded number of input bins. Fitting is an aggregation, so
one job fits a model for every appliance in a fleet, and each model is stored as one row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    element_at,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from meterflow.disaggregation.pairs import compute_max_input, max_normalize
from meterflow.functions.numeric import (
    clip_nonnegative,
    weighted_mean,
    weighted_sum,
    zero_if_null,
)
from meterflow.operators.joins import join_dimension

BinningFn = Callable[[Column], Column]

_NUM_LINEAR_BINS = 16
_BINS_PER_OCTAVE = 4
_MIN_INPUT = 2.0**-16


def linear_bins(value: Column) -> Column:
    """Assign equal-width bins between zero and the maximum input. Best suited to large appliances."""
    return floor(greatest(value, lit(0.0)) * _NUM_LINEAR_BINS)


def log_bins(value: Column) -> Column:
    """Assign log-spaced bins, which resolve small appliances as well as large ones."""
    return floor(log2(greatest(value, lit(_MIN_INPUT))) * _BINS_PER_OCTAVE + 0.5)


def interpolate_curve(curve: Column, value: Column) -> Column:
    """Linearly interpolate the curve at ``value``, clamping to the endpoints outside its range."""
    left_index = size(F.filter(curve, lambda point: point.input <= value))
    segment = F.slice(curve, greatest(left_index, lit(1)), 2)

    def interpolate_segment(points: Column) -> Column:
        left = element_at(points, 1)
        right = element_at(points, -1)
        fraction = greatest(
            try_divide(value - left.input, right.input - left.input), lit(0.0)
        )
        return left.target + fraction * (right.target - left.target)

    # Transforming a one-element array binds the segment to a lambda variable, so the lookup is evaluated only once.
    return transform(array(segment), interpolate_segment)[0]


def _safe_scale(scale_watts: Column) -> Column:
    return when(scale_watts > 0, scale_watts).otherwise(1.0)


def _normalize_pairs(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    scales = compute_max_input(pairs, keys).withColumn(
        "scale_watts", _safe_scale(col("scale_watts"))
    )
    return max_normalize(join_dimension(pairs, scales, keys, "ts"))


def _fit_base_curves(
    normalized: DataFrame,
    keys: Sequence[str],
    binning_fns: Sequence[BinningFn],
    weight_col: str | None = None,
) -> DataFrame:
    means = (
        weighted_mean(col(name), weight_col).alias(name) for name in ("input", "target")
    )
    bins = posexplode(
        array(*(binning_fn(col("input")) for binning_fn in binning_fns))
    ).alias("member", "band")
    points = (
        normalized.select("*", bins)
        .groupBy(*keys, "member", "band")
        .agg(F.max("scale_watts").alias("scale_watts"), *means)
    )
    curves = (
        sort_array(
            collect_list(when(col("member") == index, struct("input", "target")))
        )
        for index in range(len(binning_fns))
    )
    return points.groupBy(*keys).agg(
        F.max("scale_watts").alias("scale_watts"), array(*curves).alias("curves")
    )


def _fit_single_curve(normalized: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _fit_base_curves(normalized, keys, [log_bins]).withColumn(
        "weights", lit([1.0])
    )


def fit_disaggregator(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a single-curve model per group, normalized by the group's maximum input (``scale_watts``)."""
    return _fit_single_curve(_normalize_pairs(pairs, keys), keys)


def fit_shared_disaggregator(pairs: DataFrame, scale_watts: float) -> DataFrame:
    """Fit one single-curve model on all pairs, normalized by the shared maximum ``scale_watts``."""
    normalized = max_normalize(
        pairs.withColumn("scale_watts", _safe_scale(lit(scale_watts)))
    )
    return _fit_single_curve(normalized, [])


def fit_stacked_disaggregator(
    pairs: DataFrame, keys: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Fit a stacked model per group: two base curves and a meta-learner on their predictions.

    The meta-learner is a least squares regression with non-negative ``weights`` that sum to one (Breiman, 1996).
    ``weight_col`` names an optional sample weight column; by default all pairs are weighted equally.
    """
    base_models = _fit_base_curves(
        _normalize_pairs(pairs, keys), keys, [linear_bins, log_bins], weight_col
    )
    linear_pred, log_pred = (
        interpolate_curve(col("curves")[index], col("input")) for index in range(2)
    )
    predictions = max_normalize(
        join_dimension(pairs, base_models, keys, "ts")
    ).withColumns({"even": linear_pred, "ratio": log_pred})
    delta = col("ratio") - col("even")
    residual = col("target") - col("even")
    coefficient = try_divide(
        weighted_sum(residual * delta, weight_col),
        weighted_sum(delta * delta, weight_col),
    )
    alpha = least(clip_nonnegative(zero_if_null(coefficient)), lit(1.0))
    return base_models.join(
        predictions.groupBy(*keys).agg(array(1 - alpha, alpha).alias("weights")),
        list(keys),
    )


def predict_watts() -> Column:
    """Apply each row's model to its ``input_watts`` and return the prediction in watts, clipped at zero."""
    value = col("input_watts") / col("scale_watts")
    weighted_preds = zip_with(
        "curves",
        "weights",
        lambda curve, weight: weight * interpolate_curve(curve, value),
    )
    prediction = aggregate(weighted_preds, lit(0.0), lambda acc, x: acc + x)
    return greatest(prediction, lit(0.0)) * col("scale_watts")


def disaggregate(
    inputs: DataFrame, models: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join inputs to models on ``keys`` and add ``estimate_watts``, giving one row per input minute and model."""
    return (
        join_dimension(inputs, models, keys, "ts")
        .withColumn("estimate_watts", predict_watts())
        .drop("curves", "weights")
    )


def disaggregate_with_shared(inputs: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``estimate_watts`` to every input minute using a model from :func:`fit_shared_disaggregator`."""
    with_model = inputs.withColumn(
        "_model", model.select(struct(*model.columns)).scalar()
    )
    flattened = with_model.select(*inputs.columns, "_model.*")
    return flattened.select(*inputs.columns, predict_watts().alias("estimate_watts"))
