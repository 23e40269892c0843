"""Tests for the provisioning operators using worked examples and edge-case prices."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.forecasting.daily_profile import forecast_from_profile
from meterflow.operators.series import SeriesSpec
from meterflow.provisioning.costs import Prices
from tests import brute_force as slow
from tests import helpers

STEP_SERIES = SeriesSpec(("id",), "row_no")
DEMAND = (1, 3, 2, 0, 4, 4)

PRICES = [
    Prices(),
    Prices(0.2, 0.5, 2),
    Prices(0.3, 1.7, 4.1),
    Prices(1, 2, 1),
    Prices(0, 1, 1.5),
    Prices(0.5, 2, 0),
    Prices(3, 2, 1),
]


def make_series_df(spark, *series):
    rows = [
        (key, step, len(y), float(value))
        for key, y in enumerate(series)
        for step, value in enumerate(y, 1)
    ]
    return spark.createDataFrame(rows, "id int, row_no bigint, n_rows bigint, y double")


def collect_levels(df):
    return [
        list(group.level_kw)
        for _, group in helpers.to_sorted_pandas(df, "row_no").groupby("id")
    ]


def generate_random_series(count, max_length):
    """Generate series with many ties and some negative demand, plus one whose optimal level depends on its endpoints."""
    rng = np.random.default_rng(3)
    series = [
        tuple(rng.integers(-1, rng.integers(2, 12), rng.integers(1, max_length)) / 2)
        for _ in range(count)
    ]
    return [*series, (3.0, 3.0, *((3.0, *[1.0] * 9) * 6), 3.0)]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([-1.0, 0.0, 1.0, 2.5, 4.0]), min_size=1, max_size=5),
    st.sampled_from(PRICES),
)
def test_brute_force_schedule_is_elementwise_minimum_of_optimal_schedules(
    demands, prices
):
    costs = {
        x: slow.cost(x, demands, prices)
        for x in product([0.0, 1.0, 2.5, 4.0], repeat=len(demands))
    }
    min_cost = min(costs.values())
    optimal_schedules = [
        schedule for schedule, cost in costs.items() if cost <= min_cost + 1e-10
    ]
    assert slow.find_optimal_schedule(tuple(demands), prices) == list(
        np.min(optimal_schedules, axis=0)
    )


def test_profile_forecast_ignores_two_most_recent_steps(spark):
    rng = np.random.default_rng(5)
    loads = {
        step: 1 + np.sin(step / 7.6) + np.sin(step / 30) / 3 + rng.random() / 9
        for step in range(-400, 60)
    }

    def forecast(perturb_from_step):
        rows = [
            (1, step, float(kw + 5 * (step >= perturb_from_step)))
            for step, kw in loads.items()
            if step % 11
        ]
        actuals_df = spark.createDataFrame(
            rows, "home_id bigint, step_no bigint, actual_kw double"
        )
        return helpers.to_sorted_pandas(
            forecast_from_profile(actuals_df, 70, lead=3), "step_no"
        ).prediction

    baseline = forecast(100)
    for step in (-1, 20):
        differs = ~np.isclose(baseline, forecast(step), rtol=0, atol=1e-12)
        assert differs.argmax() + 1 == step + 3


@pytest.mark.parametrize("build", [lambda: Prices(-1, 2, 2), lambda: Prices(1, 0, 2)])
def test_rejects_invalid_prices(build):
    with pytest.raises(ValueError):
        build()
