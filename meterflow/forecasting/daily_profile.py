"""Half-hourly load profile forecast that needs no weather data and covers every step despite missing readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    try_divide,
    when,
)

from meterflow.functions.numeric import clip_nonnegative, zero_if_null
from meterflow.operators.joins import join_dimension
from meterflow.operators.series import apply_window_in_blocks
from meterflow.provisioning.demand import PLAN_SERIES, explode_steps

STEPS_PER_DAY = 48
MIN_TRAINING_STEPS = 7 * STEPS_PER_DAY

# Number of most recent available steps used to estimate a home's deviation from its profile.
_RECENT_STEPS = 4


def forecast_from_profile(
    loads: DataFrame, horizon: int, lead: int, min_steps: int = MIN_TRAINING_STEPS
) -> DataFrame:
    """Return a ``prediction`` for steps 1 to ``horizon`` for each home with at least ``min_steps`` loads up to step 0.

    The prediction is the home's mean load at that time of day plus a fitted fraction of its recent residual.
    No prediction uses a load less than ``lead`` steps before it, either in training or as input.
    """
    step, load = col("step_no"), col("actual_kw")
    in_training = step <= 1 - lead
    slot = pmod(step, lit(STEPS_PER_DAY)).alias("slot")
    eligible_homes = (
        loads.filter(step <= 0)
        .groupBy("home_id")
        .agg(count(load).alias("steps"), avg(when(in_training, load)).alias("mean_kw"))
        .filter(col("steps") >= min_steps)
        .drop("steps")
    )
    profile = (
        loads.filter(in_training)
        .groupBy("home_id", slot)
        .agg(avg(load).alias("slot_kw"))
    )

    forecast_steps = explode_steps(eligible_homes.select("home_id"), horizon)
    steps = forecast_steps.join(
        loads.filter(step <= horizon), ["home_id", "step_no"], "full"
    ).select("*", slot)
    residuals = (
        join_dimension(steps, eligible_homes, ["home_id"], "step_no")
        .join(profile, ["home_id", "slot"], "left")
        .withColumn("usual", coalesce("slot_kw", "mean_kw"))
        .select("home_id", "step_no", "usual", (load - col("usual")).alias("departure"))
    )
    max_lag = lead + _RECENT_STEPS - 1
    lagged_df = apply_window_in_blocks(
        residuals,
        PLAN_SERIES,
        lambda df, window: df.withColumn(
            "recent", avg("departure").over(window.rangeBetween(-max_lag, -lead))
        ),
        before=max_lag,
    )

    recent = col("recent")
    least_squares = try_divide(F.sum(recent * col("departure")), F.sum(recent * recent))
    coefficients = (
        lagged_df.filter(in_training)
        .groupBy("home_id")
        .agg(least(greatest(least_squares, lit(0.0)), lit(1.0)).alias("share"))
    )
    prediction = clip_nonnegative(col("usual") + col("share") * zero_if_null(recent))
    return join_dimension(
        lagged_df.filter(step >= 1), coefficients, ["home_id"], "step_no"
    ).select("home_id", "step_no", prediction.alias("prediction"))
