"""Prediction and persistence for models trained on multiple series."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    raise_error,
    when,
    zip_with,
)

from meterflow.forecasting.learners import CENTERED_COL, RAW_FEATURES_COL, SCALED_COL
from meterflow.forecasting.linear import linear_prediction
from meterflow.forecasting.pools import (
    POOL_COL,
    array_column_name,
    get_pool_trees,
    predict_by_pool,
)
from meterflow.functions.numeric import is_finite
from meterflow.operators.joins import fits_broadcast
from meterflow.operators.series import SeriesSpec
from meterflow.sources.folders import SharedPath

STACK = "stack"
STACK_FEATURES = "stack_features"

_RESIDUALS_COL = "_departures"


def _vector_and_array_columns(name: str, values: Column) -> dict[str, Column]:
    return {name: array_to_vector(values), array_column_name(name): values}


def with_model_inputs(df: DataFrame) -> DataFrame:
    """Add the pooled models' feature and label columns to examples already joined with their series' scaler.

    Most models use values centered on the series' own medians, so no splits are spent on each home's baseline. Trees
    also get the median load, because a small or vacant home responds less to the same weather and hour.
    """
    centered_features = zip_with(
        "features", "center", lambda value, center: value - center
    )
    return df.withColumn(_RESIDUALS_COL, centered_features).withColumns(
        {
            **_vector_and_array_columns(
                CENTERED_COL, array_append(_RESIDUALS_COL, col("label_center"))
            ),
            SCALED_COL: zip_with(
                _RESIDUALS_COL, "scale", lambda centered, scale: centered / scale
            ),
            **_vector_and_array_columns(
                RAW_FEATURES_COL, array_append("features", col("label_center"))
            ),
            "departure": col("label") - col("label_center"),
        }
    )


def stack_features(base_models: Sequence[str]) -> dict[str, Column]:
    """Build the stacking model's input: the centered features followed by the centered base model predictions."""
    predictions = array(*(col(name) - col("label_center") for name in base_models))
    return _vector_and_array_columns(
        STACK_FEATURES, concat(_RESIDUALS_COL, predictions)
    )


def _validate_prediction(name: str, prediction: Column) -> Column:
    """Fail the query on a non-finite prediction, so the output of a bad fit is not mistaken for a valid load."""
    failure = raise_error(
        f"The model {name} predicted a value that is not a finite number."
    )
    return when(is_finite(prediction), prediction).otherwise(failure)


@dataclass(frozen=True)
class Forecaster:
    """Fitted models. ``per_series`` has one row per series with its scaler and its ``linear`` models.

    The ``pooled`` models predict labels centered on the series' median, except for those named in ``plain``.
    """

    series: SeriesSpec
    per_series: DataFrame
    linear: tuple[str, ...] = ()
    pooled: Mapping[str, Transformer] = field(default_factory=dict)
    plain: tuple[str, ...] = ()
    stack_bases: tuple[str, ...] = ()

    def model_inputs(self, df: DataFrame) -> DataFrame:
        """Add the pooled models' input columns, dropping series not seen in training."""
        return self._joined(df, self.per_series.drop(*self.linear))

    def _joined(self, df: DataFrame, per_series: DataFrame) -> DataFrame:
        # Materialized examples are bucketed by series, so either join strategy moves only the models.
        models = per_series.hint(
            "broadcast" if fits_broadcast(self.per_series) else "shuffle_hash"
        )
        return with_model_inputs(df.join(models, list(self.series.keys)))

    def _load(self, name: str) -> Column:
        return _validate_prediction(
            name, col(name) if name in self.plain else col(name) + col("label_center")
        )

    def _apply(
        self, scored_df: DataFrame, model_names: Sequence[str], keep_cols: Sequence[str]
    ) -> DataFrame:
        """Add load predictions from the named pooled models. Input columns not in ``keep_cols`` may be dropped."""
        per_pool_names = [
            name for name in model_names if get_pool_trees(self.pooled[name])
        ]
        global_names = [name for name in model_names if name not in per_pool_names]
        for name in global_names:
            scored_df = (
                self.pooled[name]
                .transform(scored_df)
                .withColumn(name, self._load(name))
            )
        if per_pool_names:
            passthrough_cols = [*keep_cols, *global_names, "label_center"]
            scored_df = predict_by_pool(
                scored_df,
                [self.pooled[name] for name in per_pool_names],
                passthrough_cols,
            )
            scored_df = scored_df.withColumns(
                {name: self._load(name) for name in per_pool_names}
            )
        return scored_df

    def predict(self, df: DataFrame) -> DataFrame:
        """Add one prediction column per model, dropping series not seen in training.

        Each linear model also adds its tuned hyperparameters as ``<name>_alpha`` and ``<name>_l1_ratio``.
        """
        penalties = {
            f"{name}_{param}": col(name)[param]
            for name in self.linear
            for param in ("alpha", "l1_ratio")
        }
        scored_df, keep_cols = self._joined(df, self.per_series), [
            *df.columns,
            *self.linear,
            *penalties,
        ]
        if self.linear:
            scored_df = scored_df.withColumns(
                penalties | {name: linear_prediction(name) for name in self.linear}
            )
        base_models = [name for name in self.pooled if name != STACK]
        if STACK in self.pooled:
            stack_input_cols = [
                name for name in (_RESIDUALS_COL, POOL_COL) if name in scored_df.columns
            ]
            scored_df = self._apply(
                scored_df, base_models, [*keep_cols, *stack_input_cols]
            )
            scored_df = scored_df.withColumns(stack_features(self.stack_bases))
            scored_df = self._apply(scored_df, [STACK], [*keep_cols, *base_models])
        else:
            scored_df = self._apply(scored_df, base_models, keep_cols)
        return scored_df.select(*df.columns, *self.linear, *self.pooled, *penalties)

    def save(self, path: str) -> None:
        """Save the models to a new folder."""
        folder = SharedPath(self.per_series.sparkSession, path)
        self.per_series.write.parquet((folder / "per_series").uri)
        for name, model in self.pooled.items():
            PipelineModel([model]).save((folder / "pooled" / name).uri)
        metadata = {
            "keys": self.series.keys,
            "order": self.series.order,
            "linear": self.linear,
            "pooled": list(self.pooled),
            "plain": self.plain,
            "stack_bases": self.stack_bases,
        }
        (folder / "contents.json").write_text_once(json.dumps(metadata, indent=2))

    @classmethod
    def load(cls, folder: SharedPath) -> Forecaster:
        """Load a forecaster written by :meth:`save`."""
        metadata = json.loads((folder / "contents.json").read_text())
        return cls(
            SeriesSpec(tuple(metadata["keys"]), metadata["order"]),
            folder.spark.read.parquet((folder / "per_series").uri),
            tuple(metadata["linear"]),
            {
                name: PipelineModel.load((folder / "pooled" / name).uri).stages[0]
                for name in metadata["pooled"]
            },
            tuple(metadata["plain"]),
            tuple(metadata["stack_bases"]),
        )
