"""Capacity provisioning plans for each home, based on measured demand or delivered forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterflow.forecasting.daily_profile import forecast_from_profile
from meterflow.functions.numeric import zero_if_null
from meterflow.operators.joins import join_dimension
from meterflow.operators.ranking import mark_best
from meterflow.operators.series import add_row_numbers
from meterflow.provisioning import descent, dynamic, horizon, regret, selection, static
from meterflow.provisioning.costs import DEFAULT_PRICES, Prices, schedule_cost
from meterflow.provisioning.demand import (
    DEMAND_SERIES,
    FORECAST_SERIES,
    PLAN_SERIES,
    PLAN_STEPS,
    forecast_period,
    forecast_series,
    half_hour_demand,
    number_dense_steps,
    filter_planned_homes,
    planning_period,
    find_incomplete_forecasts,
    step_loads,
)
from meterflow.provisioning.horizon import LONGEST_HORIZON, Control
from meterflow.provisioning.selection import Contest
from meterflow.runtime import materialize
from meterflow.sources.outputs import JobRun
from meterflow.sources.tables import read_table

# The last step of a planning period also needs a full forecast horizon.
FORECAST_STEPS_NEEDED = PLAN_STEPS + LONGEST_HORIZON - 1

_PLANNING_TABLES = ("homes", "meter_readings", "load_forecasts")


def _read_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return half_hour_demand(read_table(spark, data_dir, "meter_readings"))


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_series(read_table(spark, data_dir, "load_forecasts"))


def _read_forecasts_with_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the forecasts of planned homes to each step's measured ``demand_kw``, filling missing demand with zero."""
    homes, readings, forecasts = (
        read_table(spark, data_dir, name) for name in _PLANNING_TABLES
    )
    planned_forecasts = join_dimension(
        forecast_series(forecasts),
        filter_planned_homes(homes).select("home_id"),
        ["home_id"],
        "step_no",
    )
    joined = planned_forecasts.join(
        step_loads(readings, homes), ["home_id", "step_no"], "left"
    )
    return joined.withColumn("demand_kw", zero_if_null("actual_kw")).drop("actual_kw")


def _read_planning_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return row-numbered planning period demand and forecasts. Demand is materialized because three policies use it."""
    homes, readings, forecasts = (
        read_table(spark, data_dir, name) for name in _PLANNING_TABLES
    )
    demand = materialize(
        planning_period(readings, homes).select("home_id", "step_no", "demand_kw"),
        "plan-demand",
    )
    return number_dense_steps(demand, PLAN_STEPS), forecast_period(
        forecasts, homes, FORECAST_STEPS_NEEDED
    )


def _tally_policy_windows(
    spark: SparkSession, data_dir: str, contest: Contest
) -> DataFrame:
    costs = selection.rolling_policy_costs(
        _read_forecasts(spark, data_dir), FORECAST_SERIES, "forecast_kw", contest
    )
    return selection.tally_windows(costs, FORECAST_SERIES)


def planning_period_demand(
    spark: SparkSession, data_dir: str, *, steps: int = PLAN_STEPS
) -> DataFrame:
    """Return each home's demand over its planning period as numbered half-hour steps."""
    return planning_period(
        read_table(spark, data_dir, "meter_readings"),
        read_table(spark, data_dir, "homes"),
        steps,
    )


def provision_static(
    spark: SparkSession, data_dir: str, *, prices: Prices = DEFAULT_PRICES
) -> DataFrame:
    """Compute each home's offline-optimal constant capacity and its cost."""
    return static.provision_static(
        _read_demand(spark, data_dir), DEMAND_SERIES, "demand_kw", prices
    )


def approx_static_level(
    spark: SparkSession,
    data_dir: str,
    *,
    prices: Prices = DEFAULT_PRICES,
    tolerance: float = 0.005,
) -> DataFrame:
    """Approximate each home's optimal constant capacity in one pass, within a relative tolerance of the minimum cost."""
    return static.approximate_static(
        _read_demand(spark, data_dir), DEMAND_SERIES, "demand_kw", prices, tolerance
    )


def provision_pointwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provision each step independently under a flat capacity charge, for shortfall prices from 1 to 10."""
    return static.provision_pointwise(
        _read_demand(spark, data_dir), DEMAND_SERIES, "demand_kw", range(1, 11)
    )


def provision_dynamic(
    spark: SparkSession, data_dir: str, *, prices: Prices = DEFAULT_PRICES
) -> DataFrame:
    """Compute each home's offline-optimal schedule and its one-step-delayed variant, with the cost of each."""
    demand = materialize(
        add_row_numbers(_read_demand(spark, data_dir), DEMAND_SERIES), "demand"
    )
    schedule = materialize(
        dynamic.provision_dynamic(
            demand, DEMAND_SERIES, "demand_kw", prices, delayed=True
        ),
        "schedule",
    )
    cost_inputs = {
        "cost": (schedule, "level_kw"),
        "delayed_cost": (dynamic.without_last_step(schedule), "shortened_kw"),
    }
    cost, delayed_cost = (
        schedule_cost(df, DEMAND_SERIES, level_col, "demand_kw", prices).select(
            "home_id", col("cost").alias(name)
        )
        for name, (df, level_col) in cost_inputs.items()
    )
    delayed_levels = dynamic.one_step_late(
        schedule, DEMAND_SERIES, "delayed_kw", "shortened_kw"
    )
    schedule = schedule.join(delayed_levels, ["home_id", "row_no"], "left")
    return join_dimension(
        schedule, cost.join(delayed_cost, "home_id", "left"), ["home_id"], "row_no"
    ).select(
        "home_id",
        col("row_no").alias("step_no"),
        "ts",
        "demand_kw",
        "level_kw",
        "cost",
        *(zero_if_null(name).alias(name) for name in ("delayed_kw", "delayed_cost")),
    )


def provision_ogd(
    spark: SparkSession,
    data_dir: str,
    *,
    step_size: float = descent.DEFAULT_STEP_SIZE,
    prices: Prices = DEFAULT_PRICES,
    project: bool = False,
) -> DataFrame:
    """Provision each home with online gradient descent (OGD), using only past demand."""
    levels = descent.provision_ogd(
        _read_demand(spark, data_dir),
        DEMAND_SERIES,
        "demand_kw",
        step_size,
        prices,
        project,
    )
    rounded_level = F.round("level_kw", 6).alias("level_kw")
    return levels.select(
        "home_id", col("row_no").alias("step_no"), "ts", "demand_kw", rounded_level
    )


def ogd_step_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    prices: Prices = DEFAULT_PRICES,
    nested: bool = True,
) -> DataFrame:
    """Evaluate 1,000 online gradient descent step sizes for each home and flag the best."""
    sweep = descent.sweep_ogd_step(
        _read_demand(spark, data_dir),
        DEMAND_SERIES,
        "demand_kw",
        prices=prices,
        nested=nested,
    )
    return mark_best(sweep, DEMAND_SERIES.keys, "trial").drop("least_cost")


def lookahead_plans(
    spark: SparkSession,
    data_dir: str,
    *,
    steps: int = LONGEST_HORIZON,
    prices: Prices = DEFAULT_PRICES,
) -> DataFrame:
    """Return each step's look-ahead window of forecast values and the optimal capacity plan for that window."""
    plans = horizon.lookahead_plans(
        _read_forecasts(spark, data_dir), FORECAST_SERIES, "forecast_kw", steps, prices
    )
    return plans.select(
        *FORECAST_SERIES.keys, "step_no", "window_kw", "plan_kw", "plan_cost"
    )


def provision_rhc(
    spark: SparkSession,
    data_dir: str,
    *,
    steps: int = 5,
    prices: Prices = DEFAULT_PRICES,
) -> DataFrame:
    """Provision with receding horizon control (RHC): plan over the forecast horizon and commit only the first step."""
    control = Control(steps, 1, prices)
    levels = horizon.provision_by_control(
        _read_forecasts(spark, data_dir), FORECAST_SERIES, "forecast_kw", control
    )
    return levels.select(
        *FORECAST_SERIES.keys, "step_no", "forecast_kw", "level_kw", "step_cost"
    )


def provision_chc(
    spark: SparkSession,
    data_dir: str,
    *,
    steps: int = LONGEST_HORIZON,
    commitment: int = 9,
    prices: Prices = DEFAULT_PRICES,
    warm_start: bool = False,
) -> DataFrame:
    """Provision with committed horizon control (CHC): average each step's level across the most recent plans."""
    control = Control(steps, commitment, prices, warm_start)
    levels = horizon.provision_by_control(
        _read_forecasts(spark, data_dir), FORECAST_SERIES, "forecast_kw", control
    )
    return levels.select(*FORECAST_SERIES.keys, "step_no", "forecast_kw", "level_kw")


def rhc_horizon_sweep(
    spark: SparkSession, data_dir: str, *, prices: Prices = DEFAULT_PRICES
) -> DataFrame:
    """Compare the look-ahead horizons of receding horizon control for each forecast and flag the best."""
    trials = horizon.horizon_trials(prices=prices)
    sweep = horizon.sweep_controls(
        _read_forecasts(spark, data_dir), FORECAST_SERIES, "forecast_kw", trials
    )
    return mark_best(sweep, FORECAST_SERIES.keys, "horizon").drop("least_cost")


def chc_commitment_sweep(
    spark: SparkSession, data_dir: str, *, prices: Prices = DEFAULT_PRICES
) -> DataFrame:
    """Compare the commitment lengths of committed horizon control for each forecast and flag the best."""
    trials = horizon.commitment_trials(prices=prices)
    sweep = horizon.sweep_controls(
        _read_forecasts(spark, data_dir), FORECAST_SERIES, "forecast_kw", trials
    )
    return mark_best(sweep, FORECAST_SERIES.keys, "commitment").drop("least_cost")


def price_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    commitment: int = 3,
    prices: Prices = DEFAULT_PRICES,
) -> DataFrame:
    """Measure the cost sensitivity of committed horizon control to the shortfall and switching prices."""
    trials = horizon.price_trials(Control(LONGEST_HORIZON, commitment, prices))
    return horizon.sweep_controls(
        _read_forecasts(spark, data_dir), FORECAST_SERIES, "forecast_kw", trials
    )


def schedule_costs(
    spark: SparkSession, data_dir: str, *, prices: Prices = DEFAULT_PRICES
) -> DataFrame:
    """Evaluate each forecast as a capacity schedule against actual demand, under both cost formulas."""
    return schedule_cost(
        _read_forecasts_with_demand(spark, data_dir),
        FORECAST_SERIES,
        "forecast_kw",
        "demand_kw",
        prices,
    )


def backtest_rhc_on_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    steps: int = 3,
    prices: Prices = DEFAULT_PRICES,
) -> DataFrame:
    """Measure the cost of forecast error by comparing RHC's forecast and actual costs with the offline optimum."""
    forecasts = _read_forecasts_with_demand(spark, data_dir)
    decisions = horizon.provision_by_control(
        forecasts, FORECAST_SERIES, "forecast_kw", Control(steps, 1, prices)
    )
    decisions = materialize(
        decisions.withColumn("n_rows", col("n_rows") - (steps - 1)), "decisions"
    )
    keys = list(FORECAST_SERIES.keys)
    forecast_cost = decisions.groupBy(keys).agg(
        F.sum("step_cost").alias("forecast_cost")
    )
    actual_cost = schedule_cost(
        decisions, FORECAST_SERIES, "level_kw", "demand_kw", prices
    )
    hindsight_cost = dynamic.hindsight_cost(
        decisions, FORECAST_SERIES, "demand_kw", prices
    )
    return forecast_cost.join(
        actual_cost.select(*keys, col("cost").alias("actual_cost")), keys
    ).join(hindsight_cost.withColumnRenamed("cost", "hindsight_cost"), keys)


def rolling_policy_costs(
    spark: SparkSession,
    data_dir: str,
    *,
    prices: Prices = DEFAULT_PRICES,
    aligned: bool = False,
    rhc_horizon: int = 3,
) -> DataFrame:
    """Compute the costs of three online policies and the offline plan over each forecast's rolling four-step windows."""
    config = Contest(prices=prices, aligned=aligned, rhc_horizon=rhc_horizon)
    return selection.rolling_policy_costs(
        _read_forecasts(spark, data_dir), FORECAST_SERIES, "forecast_kw", config
    ).drop("row_no")


def policy_wins(
    spark: SparkSession,
    data_dir: str,
    *,
    prices: Prices = DEFAULT_PRICES,
    aligned: bool = False,
    rhc_horizon: int = 3,
) -> DataFrame:
    """For each forecast, select the online policy whose cost is most often nearest to the offline cost."""
    config = Contest(prices=prices, aligned=aligned, rhc_horizon=rhc_horizon)
    policy_stats = selection.policy_standings(
        _tally_policy_windows(spark, data_dir, config), FORECAST_SERIES
    )
    return policy_stats.select(*FORECAST_SERIES.keys, "policy", "wins", "chosen")


def policy_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    prices: Prices = DEFAULT_PRICES,
    aligned: bool = False,
    rhc_horizon: int = 3,
) -> DataFrame:
    """Weight the online policies per forecast, rewarding the nearest to the offline cost and penalising the farthest."""
    config = Contest(prices=prices, aligned=aligned, rhc_horizon=rhc_horizon)
    policy_stats = selection.policy_standings(
        _tally_policy_windows(spark, data_dir, config), FORECAST_SERIES
    )
    return policy_stats.select(
        *FORECAST_SERIES.keys, "policy", "nearest", "farthest", "weight"
    )


def policy_decision_table(
    spark: SparkSession, data_dir: str, *, prices: Prices = DEFAULT_PRICES
) -> DataFrame:
    """Return the demand and the decisions of all five tuned policies for each home, forecast and step."""
    return regret.decision_table(*_read_planning_inputs(spark, data_dir), prices)


def regret_on_demand(
    spark: SparkSession, data_dir: str, *, prices: Prices = DEFAULT_PRICES
) -> DataFrame:
    """Compare all tuned policies on actual demand, using the same cost formula."""
    return regret.policy_regret(
        *_read_planning_inputs(spark, data_dir), prices, like_for_like=True
    )


def policy_selection_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    prices: Prices = DEFAULT_PRICES,
    aligned: bool = False,
    rhc_horizon: int = 3,
) -> DataFrame:
    """Select an online policy per forecast by window win count, weight the policies, and compare the two approaches.

    Writes ``standings`` (wins and weight per policy) and ``comparison`` (total costs).
    """
    config = Contest(prices=prices, aligned=aligned, rhc_horizon=rhc_horizon)
    run = JobRun.start(
        spark,
        "policy_selection",
        data_dir,
        ["load_forecasts"],
        output_dir,
        contest=config,
    )
    window_stats = run.table(
        "tally", lambda: _tally_policy_windows(spark, data_dir, config)
    )
    reports = {
        "standings": lambda: selection.policy_standings(window_stats, FORECAST_SERIES),
        "comparison": lambda: selection.compare_selection(
            window_stats, FORECAST_SERIES
        ),
    }
    return run.tables(reports)["comparison"]


def provisioning_regret_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    prices: Prices = DEFAULT_PRICES,
) -> DataFrame:
    """Compute each tuned policy's cost over the planning period and its regret against the offline optima.

    Writes ``regret`` and ``short_forecasts``, which lists forecasts that lack required steps. Missing steps count as zero.
    """
    run = JobRun.start(
        spark,
        "provisioning_regret",
        data_dir,
        _PLANNING_TABLES,
        output_dir,
        prices=prices,
    )
    homes = read_table(spark, data_dir, "homes")
    forecasts = read_table(spark, data_dir, "load_forecasts")
    reports = {
        "short_forecasts": lambda: find_incomplete_forecasts(
            forecasts, homes, FORECAST_STEPS_NEEDED
        ),
        "regret": lambda: regret.policy_regret(
            *_read_planning_inputs(spark, data_dir), prices
        ),
    }
    return run.tables(reports)["regret"]


def forecast_then_provision(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    steps: int = 3,
    prices: Prices = DEFAULT_PRICES,
) -> DataFrame:
    """Build a half-hourly forecast from raw readings, publish it and use it to provision capacity.

    The forecast horizon matches the control horizon. Writes ``forecasts`` as CSV, then ``decisions`` from those
    files, then each home's ``costs`` against its actual load. A restart reuses completed outputs.
    """
    input_tables = ("meter_readings", "homes")
    run = JobRun.start(
        spark,
        "forecast_then_provision",
        data_dir,
        input_tables,
        output_dir,
        steps=steps,
        prices=prices,
    )
    loads = run.table(
        "step_loads",
        lambda: step_loads(
            *(read_table(spark, data_dir, name) for name in input_tables)
        ),
    )
    forecast_steps = PLAN_STEPS + steps - 1

    forecast_dir = run.folder / "forecasts"
    forecast_dir.create_once(
        lambda staging_path: forecast_from_profile(
            loads, forecast_steps, steps
        ).write.csv(staging_path, header=True)
    )
    forecasts = spark.read.csv(
        forecast_dir.uri,
        "home_id bigint, step_no bigint, prediction double",
        header=True,
    )

    def build_decisions() -> DataFrame:
        join_keys = ["home_id", "step_no"]
        control = Control(steps, 1, prices)
        levels = horizon.provision_by_control(
            number_dense_steps(forecasts, forecast_steps),
            PLAN_SERIES,
            "prediction",
            control,
        )
        return (
            forecasts.join(levels.select(*join_keys, "level_kw"), join_keys, "left")
            .join(loads, join_keys, "left")
            .select(
                *join_keys,
                "actual_kw",
                col("prediction").alias("prediction_kw"),
                "level_kw",
            )
        )

    decisions = run.table("decisions", build_decisions)
    schedule = number_dense_steps(
        decisions.filter(col("step_no") <= PLAN_STEPS), PLAN_STEPS
    )
    schedule_with_demand = schedule.withColumn("demand_kw", zero_if_null("actual_kw"))
    run.table(
        "costs",
        lambda: schedule_cost(
            schedule_with_demand, PLAN_SERIES, "level_kw", "demand_kw", prices
        ),
    )
    return decisions
