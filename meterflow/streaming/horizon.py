"""Streaming receding horizon control over forecast steps that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when

from meterflow.functions.clock import DAY, HALF_HOUR
from meterflow.functions.numeric import zero_if_null
from meterflow.operators.cleaning import drop_incomplete
from meterflow.provisioning.costs import DEFAULT_PRICES, Prices
from meterflow.provisioning.demand import FORECAST_SERIES
from meterflow.provisioning.windows import WindowPlans
from meterflow.sources.batches import UpsertTable, merge_partial_aggregates
from meterflow.sources.dated import KeyedTable
from meterflow.sources.folders import SharedPath
from meterflow.streaming.job import StreamJob

_WINDOW_KEYS = (*FORECAST_SERIES.keys, "step_no")
_WINDOW_KEY_SCHEMA = "home_id bigint, model_name string, step_no bigint"


class RecedingHorizonControl(StreamJob):
    """Commits a step's level as soon as all forecasts in its window have arrived.

    Each step is exploded into the windows that contain it, so a long forecast does not cause skew. Only incomplete
    windows are kept as state. Redelivered steps are deduplicated against the stored decisions for their windows.
    """

    def __init__(
        self, folder: SharedPath, horizon: int = 3, prices: Prices = DEFAULT_PRICES
    ) -> None:
        super().__init__(folder)
        self.horizon, self.prices = horizon, prices
        self._slots = [f"ahead_{offset}" for offset in range(horizon)]
        window_schema = ", ".join(
            [_WINDOW_KEY_SCHEMA, *(f"{slot} double" for slot in self._slots)]
        )
        is_incomplete = " OR ".join(f"{slot} IS NULL" for slot in self._slots)
        self.open_windows = UpsertTable(
            folder / "windows", window_schema, keys=_WINDOW_KEYS, live=is_incomplete
        )
        day_expr = f"step_no div {DAY // HALF_HOUR}"
        self.decisions = KeyedTable(
            folder / "decisions",
            f"{_WINDOW_KEY_SCHEMA}, level_kw double",
            keys=_WINDOW_KEYS,
            day=day_expr,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge new forecast steps into the open windows, then commit decisions for the completed windows."""
        self.open_windows.commit(batch_id, lambda: self._filled(batch_df, batch_id))
        plans = WindowPlans(self._slots)
        (level,) = plans.plan(self.horizon, self.prices, steps=1)
        complete_windows = drop_incomplete(self.open_windows.changes(batch_id))
        self.decisions.commit(
            batch_id,
            lambda: plans.attach(complete_windows).withColumn("level_kw", level),
        )

    def result(self) -> DataFrame:
        """Return ``level_kw`` for each home, model and step with a complete window."""
        return self.decisions.read()

    def _filled(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        prediction = zero_if_null("prediction_kw")
        offset = col("offset")
        window_updates = (
            batch_df.withColumn("offset", explode(lit(list(range(self.horizon)))))
            .groupBy(*FORECAST_SERIES.keys, (col("step_no") - offset).alias("step_no"))
            .agg(
                *(
                    F.max(when(offset == index, prediction)).alias(slot)
                    for index, slot in enumerate(self._slots)
                )
            )
        )
        pending_updates = self.decisions.unseen(window_updates, batch_id)
        return merge_partial_aggregates(
            pending_updates,
            self.open_windows.read(batch_id),
            _WINDOW_KEYS,
            dict.fromkeys(self._slots, coalesce),
        )
