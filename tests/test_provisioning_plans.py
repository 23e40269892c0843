"""Tests comparing the provisioning queries with brute-force reference implementations."""

from __future__ import annotations

from collections import Counter
from functools import cache

import numpy as np
import pytest

from meterflow.plans import provisioning, streams
from meterflow.plans.provisioning_sql import (
    FORECASTS_CTE,
    PLANNING_PERIOD_DEMAND_SQL,
    STEP_LOADS_CTE,
)
from meterflow.plans.streams_sql import HALF_HOUR_DEMAND_SQL
from meterflow.provisioning.costs import Prices
from tests import brute_force as slow
from tests.helpers import to_sorted_pandas, assert_same_rows, run_sql

POLICIES = ("ogd", "rhc", "chc")


@cache
def load_demands(data_dir):
    """Return the key, half-hourly timestamps and demands for each home."""
    rows = to_sorted_pandas(run_sql(data_dir, HALF_HOUR_DEMAND_SQL), "ts").dropna()
    return [
        ({"home_id": home}, list(group.ts), tuple(group.demand_kw))
        for home, group in rows.groupby("home_id")
    ]


@cache
def load_forecast_series(data_dir):
    """Return the key, step numbers and forecast values for each home and model."""
    rows = to_sorted_pandas(
        run_sql(data_dir, f"WITH {FORECASTS_CTE} FROM forecasts"), "step_no"
    ).fillna({"prediction_kw": 0})
    return [
        (
            {"home_id": home, "model_name": model},
            list(group.step_no),
            tuple(group.prediction_kw),
        )
        for (home, model), group in rows.groupby(["home_id", "model_name"])
    ]


@cache
def load_actuals_by_step(data_dir):
    rows = run_sql(data_dir, f"WITH {STEP_LOADS_CTE} FROM step_loads").to_pylist()
    return {(row["home_id"], row["step_no"]): row["actual_kw"] for row in rows}


@cache
def load_planning_periods(data_dir):
    rows = to_sorted_pandas(run_sql(data_dir, PLANNING_PERIOD_DEMAND_SQL), "step_no")
    return {home: tuple(group.demand_kw) for home, group in rows.groupby("home_id")}


@cache
def load_padded_forecasts(data_dir):
    """Return forecasts per planned home and model, zero-padded to the 681 steps a planning period requires."""
    forecasts = {
        tuple(key.values()): dict(zip(steps, y))
        for key, steps, y in load_forecast_series(data_dir)
    }
    return {
        (home, model): tuple(values.get(step, 0.0) for step in range(1, 682))
        for (home, model), values in forecasts.items()
        if home in load_planning_periods(data_dir)
    }


@cache
def compute_control_levels(data_dir):
    """Compute the levels for each parameter value, keyed by planned home, control policy and model."""
    levels = {}
    for (home, model), y in load_padded_forecasts(data_dir).items():
        levels[home, "rhc", model] = {
            n: slow.run_committed_horizon_control(y, n, 1, 672) for n in range(1, 11)
        }
        levels[home, "chc", model] = {
            n: slow.run_committed_horizon_control(y, 10, n, 672) for n in range(1, 11)
        }
    return levels


@cache
def tune_policies(data_dir):
    """Return the best parameter, its cost and its levels for each home, policy and model."""
    tuned = {}
    for home, y in load_planning_periods(data_dir).items():
        level, static_cost = slow.find_best_constant_level(y)
        step_size, ogd_cost = slow.select_best_parameter(slow.sweep_step_sizes(y))
        tuned[home, "static", "none"] = (None, static_cost, [level] * 672)
        tuned[home, "dynamic", "none"] = (
            None,
            slow.cost(slow.find_optimal_schedule(y[:-1]), y),
            [0.0, *slow.find_optimal_schedule(y[:-1])],
        )
        tuned[home, "ogd", "none"] = (
            step_size,
            ogd_cost,
            slow.run_gradient_descent(y, step_size),
        )
    for key, candidates in compute_control_levels(data_dir).items():
        y = load_padded_forecasts(data_dir)[key[0], key[2]]
        best_param, min_cost = slow.select_best_parameter(
            {n: slow.cost(levels, y) for n, levels in candidates.items()}
        )
        tuned[key] = (float(best_param), min_cost, candidates[best_param])
    return tuned


def compute_policy_stats(y, rhc_horizon=3):
    """Return the chosen policy and per-policy wins, nearest/farthest counts (excluding the first window) and weights."""
    nearest, farthest = [], []
    for window in slow.compute_window_costs(y, rhc_horizon=rhc_horizon):
        gaps = {policy: abs(window[policy] - window["offline"]) for policy in POLICIES}
        nearest.append(
            next(
                policy
                for policy in POLICIES
                if gaps[policy] <= min(gaps.values()) + 1e-9
            )
        )
        farthest.append(
            next(
                policy
                for policy in POLICIES
                if gaps[policy] >= max(gaps.values()) - 1e-9
            )
        )
    wins = Counter(nearest)
    nearest_counts = Counter(nearest[1:])
    farthest_counts = Counter(farthest[1:])
    weights = {
        policy: 1 / 3 + 0.0005 * (nearest_counts[policy] - farthest_counts[policy])
        for policy in POLICIES
    }
    return (
        max(POLICIES, key=lambda policy: wins[policy]),
        wins,
        nearest_counts,
        farthest_counts,
        weights,
    )


def test_dynamic_schedule_matches_lowest_optimal_schedule(spark, data_dir):
    expected = []
    for key, timestamps, y in load_demands(data_dir):
        levels, delayed_levels = slow.find_optimal_schedule(
            y
        ), slow.find_optimal_schedule(y[:-1])
        cost, delayed_cost = slow.cost(levels, y), slow.cost(delayed_levels, y)
        expected += [
            key
            | {
                "step_no": t + 1,
                "ts": timestamps[t],
                "demand_kw": y[t],
                "level_kw": x,
                "cost": cost,
            }
            | {"delayed_kw": delayed, "delayed_cost": delayed_cost}
            for t, (x, delayed) in enumerate(zip(levels, [0.0, *delayed_levels]))
        ]
    assert_same_rows(provisioning.provision_dynamic(spark, data_dir), expected)


def test_approximate_static_level_is_near_optimal_with_exact_cost(spark, data_dir):
    rows = {
        row.home_id: row
        for row in provisioning.approx_static_level(spark, data_dir).collect()
    }
    assert len(rows) == len(load_demands(data_dir))
    for key, _, y in load_demands(data_dir):
        row = rows[key["home_id"]]
        assert row.n_steps == len(y) and row.level_kw >= 0
        assert row.cost == pytest.approx(slow.cost([row.level_kw] * len(y), y))
        assert row.cost <= 1.005 * slow.find_best_constant_level(y)[1] + 1e-9


@pytest.mark.parametrize("project", [False, True])
def test_online_gradient_descent(spark, data_dir, project):
    expected = [
        key
        | {
            "step_no": t + 1,
            "ts": timestamps[t],
            "demand_kw": y[t],
            "level_kw": round(level, 6),
        }
        for key, timestamps, y in load_demands(data_dir)
        for t, level in enumerate(slow.run_gradient_descent(y, 0.2, project=project))
    ]
    assert_same_rows(
        provisioning.provision_ogd(spark, data_dir, project=project), expected
    )


@pytest.mark.parametrize("nested", [True, False])
def test_step_size_sweep(spark, odd_dir, nested):
    expected = []
    for key, _, y in load_demands(odd_dir):
        costs = slow.sweep_step_sizes(y, nested)
        best_step_size = slow.select_best_parameter(costs)[0]
        expected += [
            key
            | {
                "trial": trial,
                "step_size": step_size,
                "cost": cost,
                "is_best": step_size == best_step_size,
            }
            for trial, (step_size, cost) in enumerate(costs.items(), 1)
        ]
    assert_same_rows(
        provisioning.ogd_step_sweep(spark, odd_dir, nested=nested), expected
    )


def test_streaming_ogd_skips_late_and_duplicate_readings(spark, data_dir):
    readings = to_sorted_pandas(
        run_sql(data_dir, "SELECT reading_id, home_id, ts, use_kw FROM meter_readings"),
        "reading_id",
    )
    expected = []
    for home, group in readings.dropna().groupby("home_id"):
        steps = group[~(group.ts <= group.ts.cummax().shift())]
        expected += [
            {
                "home_id": home,
                "step_no": step_no,
                "ts": ts,
                "demand_kw": y,
                "level_kw": round(level, 6),
            }
            for step_no, (ts, y, level) in enumerate(
                zip(
                    steps.ts, steps.use_kw, slow.run_gradient_descent(steps.use_kw, 0.2)
                ),
                1,
            )
        ]
    assert_same_rows(streams.stream_ogd(spark, data_dir), expected)


def test_lookahead_plans(spark, data_dir):
    expected = []
    for key, steps, y in load_forecast_series(data_dir):
        for t in range(len(y) - 9):
            window = y[t : t + 10]
            plan = slow.find_optimal_schedule(y[t : t + 10])
            cost = slow.cost(plan, window)
            expected.append(
                key
                | {
                    "step_no": steps[t],
                    "window_kw": window,
                    "plan_kw": plan,
                    "plan_cost": cost,
                }
            )
    assert_same_rows(provisioning.lookahead_plans(spark, data_dir), expected)


@pytest.mark.parametrize("warm_start", [False, True])
def test_committed_horizon_control(spark, data_dir, warm_start):
    expected = [
        key
        | {
            "step_no": steps[t],
            "forecast_kw": y[t],
            "level_kw": level * 9 / min(t + 1, 9) if warm_start else level,
        }
        for key, steps, y in load_forecast_series(data_dir)
        for t, level in enumerate(
            slow.run_committed_horizon_control(y, 10, 9, len(y) - 9)
        )
    ]
    assert_same_rows(
        provisioning.provision_chc(spark, data_dir, warm_start=warm_start), expected
    )


@pytest.mark.parametrize(
    ("query", "parameter", "shape"),
    [
        (provisioning.rhc_horizon_sweep, "horizon", lambda n: (n, 1)),
        (provisioning.chc_commitment_sweep, "commitment", lambda n: (10, n)),
    ],
)
def test_control_sweeps(spark, data_dir, query, parameter, shape):
    expected = []
    for key, _, y in load_forecast_series(data_dir):
        if len(y) >= 10:
            costs = {
                n: slow.cost(
                    slow.run_committed_horizon_control(y, *shape(n), len(y) - 9), y
                )
                for n in range(1, 11)
            }
            best_param = slow.select_best_parameter(costs)[0]
            expected += [
                key | {parameter: n, "cost": costs[n], "is_best": n == best_param}
                for n in costs
            ]
    assert_same_rows(query(spark, data_dir), expected)


def test_price_sensitivity(spark, data_dir):
    expected = [
        key
        | dict(
            varied=varied,
            price=price,
            cost=slow.cost(
                slow.run_committed_horizon_control(y, 10, 3, len(y) - 9, prices),
                y,
                prices,
            ),
        )
        for key, _, y in load_forecast_series(data_dir)
        if len(y) >= 10
        for price in range(1, 11)
        for varied, prices in (
            ("shortfall", Prices(0.2, price / 2, 2)),
            ("switching", Prices(0.2, 2, price / 2)),
        )
    ]
    assert_same_rows(provisioning.price_sensitivity(spark, data_dir), expected)


def test_backtest_against_actual_demand(spark, data_dir):
    expected = []
    for key, steps, y in load_forecast_series(data_dir):
        if len(y) >= 3 and key["home_id"] in load_planning_periods(data_dir):
            levels = slow.run_committed_horizon_control(y, 3, 1, len(y) - 2)
            actual = tuple(
                load_actuals_by_step(data_dir).get((key["home_id"], step), 0.0)
                for step in steps[:-2]
            )
            costs = (
                slow.cost(levels, y),
                slow.cost(levels, actual),
                slow.cost(slow.find_optimal_schedule(actual), actual),
            )
            expected.append(
                key
                | dict(zip(("forecast_cost", "actual_cost", "hindsight_cost"), costs))
            )
    assert_same_rows(provisioning.backtest_rhc_on_demand(spark, data_dir), expected)


@pytest.mark.parametrize("aligned", [False, True])
def test_rolling_costs(spark, data_dir, aligned):
    expected = [
        key
        | {"step_no": step}
        | {f"{policy}_cost": cost for policy, cost in window.items()}
        for key, steps, y in load_forecast_series(data_dir)
        for step, window in zip(steps[1:], slow.compute_window_costs(y, aligned))
    ]
    assert_same_rows(
        provisioning.rolling_policy_costs(spark, data_dir, aligned=aligned), expected
    )


def test_policy_selection(spark, data_dir, tmp_path):
    wins_rows, weight_rows, comparisons = [], [], []
    for key, _, y in load_forecast_series(data_dir):
        if len(y) >= 14:
            chosen, wins, nearest_counts, farthest_counts, weights = (
                compute_policy_stats(y)
            )
            wins_rows += [
                key | {"policy": p, "wins": wins[p], "chosen": p == chosen}
                for p in POLICIES
            ]
            weight_rows += [
                key
                | dict(
                    policy=p,
                    nearest=nearest_counts[p],
                    farthest=farthest_counts[p],
                    weight=weights[p],
                )
                for p in POLICIES
            ]
            totals = {
                name: sum(window[name] for window in slow.compute_window_costs(y))
                for name in (*POLICIES, "offline")
            }
            weighted_total = sum(weights[p] * totals[p] for p in POLICIES)
            cost_summary = {
                "chosen_total": totals[chosen],
                "offline_total": totals["offline"],
                "weighted_total": weighted_total,
            }
            comparisons.append(key | {"chosen": chosen} | cost_summary)
    assert_same_rows(provisioning.policy_wins(spark, data_dir), wins_rows)
    assert_same_rows(provisioning.policy_weights(spark, data_dir), weight_rows)
    assert_same_rows(
        provisioning.policy_selection_job(spark, data_dir, str(tmp_path)), comparisons
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/standings"),
        [a | b for a, b in zip(wins_rows, weight_rows)],
    )


def test_policy_selection_with_custom_horizon(spark, odd_dir):
    def build_expected_wins(horizon):
        win_counts = [
            (key, compute_policy_stats(y, horizon)[1])
            for key, _, y in load_forecast_series(odd_dir)
            if len(y) >= 14
        ]
        return [
            key | {"policy": policy, "wins": wins[policy]}
            for key, wins in win_counts
            for policy in POLICIES
        ]

    assert build_expected_wins(4) != build_expected_wins(3)
    assert_same_rows(
        provisioning.policy_wins(spark, odd_dir, rhc_horizon=4).drop("chosen"),
        build_expected_wins(4),
    )


def test_regret(spark, data_dir, tmp_path):
    tuned = tune_policies(data_dir)
    expected = [
        {
            "home_id": home,
            "policy": policy,
            "model_name": model,
            "parameter": parameter,
            "cost": cost,
        }
        | {
            f"{optimum}_regret": cost - tuned[home, optimum, "none"][1]
            for optimum in ("static", "dynamic")
        }
        for (home, policy, model), (parameter, cost, _) in tuned.items()
    ]
    assert_same_rows(
        provisioning.provisioning_regret_job(spark, data_dir, str(tmp_path)), expected
    )

    reported_keys = {
        (row.home_id, row.model_name)
        for row in spark.read.parquet(f"{tmp_path}/short_forecasts").collect()
    }
    incomplete_keys = {
        tuple(key.values())
        for key, _, y in load_forecast_series(data_dir)
        if len(y) < 681
    } & set(load_padded_forecasts(data_dir))
    assert incomplete_keys and incomplete_keys <= reported_keys


def test_dynamic_regret_on_actual_demand_is_non_negative(spark, odd_dir):
    rows = provisioning.regret_on_demand(spark, odd_dir).collect()
    assert {(row.home_id, row.policy, row.model_name) for row in rows} == set(
        tune_policies(odd_dir)
    )
    for row in rows:
        y = load_planning_periods(odd_dir)[row.home_id]
        optimal_cost = slow.cost(slow.find_optimal_schedule(y), y)
        if row.policy in ("rhc", "chc"):
            candidates = compute_control_levels(odd_dir)[
                row.home_id, row.policy, row.model_name
            ]
            expected = slow.select_best_parameter(
                {n: slow.cost(levels, y) for n, levels in candidates.items()}
            )
        elif row.policy == "ogd":
            expected = slow.select_best_parameter(
                slow.sweep_step_sizes(y, nested=False)
            )
        else:
            expected = (
                None,
                (
                    optimal_cost
                    if row.policy == "dynamic"
                    else slow.find_best_constant_level(y)[1]
                ),
            )
        assert (row.parameter, row.cost) == pytest.approx(expected)
        assert (
            row.dynamic_regret == pytest.approx(row.cost - optimal_cost, abs=1e-9)
            and row.dynamic_regret >= -1e-9
        )


def test_decision_table(spark, data_dir):
    tuned = tune_policies(data_dir)
    expected = [
        {"home_id": home, "model_name": model, "step_no": t + 1, "demand_kw": demand}
        | {
            f"{name}_kw": tuned[home, name, "none"][2][t]
            for name in ("static", "dynamic", "ogd")
        }
        | {f"{name}_kw": tuned[home, name, model][2][t] for name in ("rhc", "chc")}
        for home, policy, model in tuned
        if policy == "rhc"
        for t, demand in enumerate(load_planning_periods(data_dir)[home])
    ]
    assert_same_rows(provisioning.policy_decision_table(spark, data_dir), expected)


def test_forecast_then_provision(spark, data_dir, tmp_path, monkeypatch):
    decisions = to_sorted_pandas(
        provisioning.forecast_then_provision(spark, data_dir, str(tmp_path)),
        "home_id",
        "step_no",
    )
    loads = load_actuals_by_step(data_dir)
    past_loads = [(home, kw) for (home, step), kw in loads.items() if step <= 0]
    history = {
        home: [kw for home_id, kw in past_loads if home_id == home]
        for home in load_planning_periods(data_dir)
    }
    assert (
        set(decisions.home_id)
        == {home for home, values in history.items() if len(values) >= 336}
        != set()
    )

    costs = {
        row.home_id: row.cost
        for row in spark.read.parquet(f"{tmp_path}/costs").collect()
    }
    for home, group in decisions.groupby("home_id"):
        assert (
            list(group.step_no) == list(range(1, 675))
            and (group.prediction_kw >= 0).all()
        )
        np.testing.assert_allclose(
            group.actual_kw, [loads.get((home, step), np.nan) for step in group.step_no]
        )
        levels = slow.run_committed_horizon_control(
            tuple(group.prediction_kw), 3, 1, 672
        )
        np.testing.assert_array_equal(group.level_kw, [*levels, np.nan, np.nan])
        assert costs[home] == pytest.approx(
            slow.cost(levels, list(group.actual_kw.fillna(0)))
        )
    historical_mean = decisions.home_id.map(lambda home: np.mean(history[home]))
    assert (decisions.prediction_kw - decisions.actual_kw).abs().mean() < (
        historical_mean - decisions.actual_kw
    ).abs().mean()

    monkeypatch.setattr(
        provisioning, "forecast_from_profile", lambda *_: pytest.fail("trained again")
    )
    assert_same_rows(
        provisioning.forecast_then_provision(spark, data_dir, str(tmp_path)), decisions
    )
