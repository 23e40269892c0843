"""Brute-force reference implementations of the provisioning policies, independent of the library's algorithms."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np

from meterflow.provisioning.costs import DEFAULT_PRICES, Prices


def cost(
    levels: Sequence[float],
    demands: Sequence[float],
    prices: Prices = DEFAULT_PRICES,
    nested=False,
) -> float:
    """Return the total cost of a schedule against the first ``len(levels)`` demands."""
    x = np.array(levels)
    y = np.array(demands[: len(levels)])
    switching_costs = prices.switching * np.abs(np.diff(x, prepend=0))
    if nested:
        return float(
            np.sum(
                prices.energy * x
                + prices.shortfall * np.maximum(0, y - x + switching_costs)
            )
        )
    return float(
        np.sum(
            prices.energy * x
            + prices.shortfall * np.maximum(0, y - x)
            + switching_costs
        )
    )


@cache
def find_optimal_schedule(
    demands: tuple[float, ...], prices: Prices = DEFAULT_PRICES
) -> list[float]:
    """Find the minimum-cost schedule by dynamic programming over all demand levels, preferring lower levels on ties."""
    levels = np.unique(np.maximum([0.0, *demands], 0))
    ramp_costs = prices.switching * levels
    costs_by_step = []
    cost_to_go = np.zeros(len(levels))
    for demand in reversed(demands):
        costs_by_step.append(
            prices.energy * levels
            + prices.shortfall * np.maximum(0, demand - levels)
            + cost_to_go
        )
        ramp_down_costs = (
            np.minimum.accumulate(costs_by_step[-1] - ramp_costs) + ramp_costs
        )
        ramp_up_costs = (
            np.minimum.accumulate((costs_by_step[-1] + ramp_costs)[::-1])[::-1]
            - ramp_costs
        )
        cost_to_go = np.minimum(ramp_down_costs, ramp_up_costs)
    level_index, schedule = 0, []
    for remaining_costs in reversed(costs_by_step):
        candidate_costs = np.abs(ramp_costs - ramp_costs[level_index]) + remaining_costs
        level_index = np.argmax(candidate_costs <= candidate_costs.min() + 1e-10)
        schedule.append(float(levels[level_index]))
    return schedule


def find_best_constant_level(
    demands: Sequence[float], prices: Prices = DEFAULT_PRICES
) -> tuple[float, float]:
    """Return the minimum-cost constant level and its cost, preferring the lowest level on ties."""
    candidates = np.unique(np.maximum([0.0, *demands], 0))
    return select_best_parameter(
        {level: cost([level] * len(demands), demands, prices) for level in candidates}
    )


def run_gradient_descent(
    demands: Sequence[float],
    step_size: float,
    prices: Prices = DEFAULT_PRICES,
    project=False,
) -> list[float]:
    """Return the levels chosen by online gradient descent."""
    x = [0.0, 0.0]
    for demand in demands:
        has_shortfall = demand > x[-1] + 1e-9
        direction = 1 if x[-1] > x[-2] else -1
        gradient = (
            prices.energy
            - prices.shortfall * has_shortfall
            + prices.switching * direction
        )
        x.append(max(x[-1] - step_size * gradient, 0.0 if project else -np.inf))
    return x[1:-1]


def sweep_step_sizes(demands: Sequence[float], nested=True) -> dict[float, float]:
    """Return the gradient descent cost for each of 1,000 step sizes from 0.0001 to 0.1."""
    return {
        k
        / 10_000: cost(
            run_gradient_descent(demands, k / 10_000), demands, nested=nested
        )
        for k in range(1, 1001)
    }


def run_committed_horizon_control(
    forecast: tuple[float, ...],
    horizon: int,
    commitment: int,
    num_steps: int,
    prices: Prices = DEFAULT_PRICES,
) -> list[float]:
    """Return the first ``num_steps`` levels chosen by committed horizon control."""
    plans = [
        find_optimal_schedule(forecast[start : start + horizon], prices)
        for start in range(num_steps)
    ]
    return [
        sum(plans[t - lag][lag] for lag in range(min(commitment, t + 1))) / commitment
        for t in range(num_steps)
    ]


def select_best_parameter(costs: dict) -> tuple:
    """Return the first parameter whose cost is within tolerance of the minimum, along with the minimum cost."""
    min_cost = min(costs.values())
    return (
        next(
            parameter for parameter, value in costs.items() if value <= min_cost + 1e-7
        ),
        min_cost,
    )


def compute_window_costs(
    demands: tuple[float, ...], aligned=False, rhc_horizon=3
) -> list[dict[str, float]]:
    """Return each policy's cost for every four-step sliding window, starting at the second step."""
    window_costs = []
    for t in range(1, len(demands) - 12):
        window = demands[t : t + 4]
        shifted = demands[t + 1 : t + 5]
        window_costs.append(
            {
                "ogd": (
                    cost(run_gradient_descent(window, 0.017), window)
                    if aligned
                    else cost(
                        run_gradient_descent(demands[1:5], 0.017), shifted, nested=True
                    )
                ),
                "rhc": cost(
                    run_committed_horizon_control(demands[t:], rhc_horizon, 1, 4),
                    window,
                ),
                "chc": cost(
                    run_committed_horizon_control(demands[t:], 10, 9, 4), window
                ),
                "offline": (
                    cost(find_optimal_schedule(window), window)
                    if aligned
                    else cost(
                        [0, *find_optimal_schedule(window[:3])], shifted, nested=True
                    )
                ),
            }
        )
    return window_costs
