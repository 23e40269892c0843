"""Prices and cost functions for capacity schedules. Every schedule starts from level zero."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lag, lit

from meterflow.functions.numeric import total
from meterflow.operators.series import SeriesSpec, apply_window_in_blocks


@dataclass(frozen=True)
class Prices:
    """Unit prices, per kW and step, for provisioned capacity, unmet demand and level changes."""

    energy: float = 0.2
    shortfall: float = 2.0
    switching: float = 2.0

    def __post_init__(self) -> None:
        if (
            not all(0 <= price < math.inf for price in astuple(self))
            or self.shortfall == 0
        ):
            raise ValueError(
                f"Prices must be finite and not negative, and shortfall must cost something: {self}"
            )

    @property
    def units(self) -> tuple[int, int, int]:
        """The prices scaled proportionally to integers, so that ties between schedules are detected exactly."""
        rational_prices = [
            Fraction(price).limit_denominator(1_000_000) for price in astuple(self)
        ]
        common_denominator = math.lcm(*(price.denominator for price in rational_prices))
        energy, shortfall, switching = (
            int(price * common_denominator) for price in rational_prices
        )
        return energy, shortfall, switching


DEFAULT_PRICES = Prices()

StepCost = Callable[[Column, Column, Column, Prices], Column]


def cost_terms(
    level: Column, previous: Column, demand: Column, prices: Prices
) -> dict[str, Column]:
    """Return the three cost components of one step, keyed by column name."""
    return {
        "energy_cost": prices.energy * level,
        "shortfall_cost": prices.shortfall * greatest(demand - level, lit(0.0)),
        "switching_cost": prices.switching * F.abs(level - previous),
    }


def step_cost(
    level: Column, previous: Column, demand: Column, prices: Prices
) -> Column:
    """Sum the energy, shortfall and switching costs of one step."""
    return total(cost_terms(level, previous, demand, prices).values())


def nested_step_cost(
    level: Column, previous: Column, demand: Column, prices: Prices
) -> Column:
    """Compute one step's cost, treating switching as extra demand that spare capacity can absorb."""
    excess_demand = demand - level + prices.switching * F.abs(level - previous)
    return prices.energy * level + prices.shortfall * greatest(excess_demand, lit(0.0))


def window_cost(
    levels: Sequence[Column],
    demands: Sequence[Column],
    prices: Prices,
    cost_fn: StepCost = step_cost,
) -> Column:
    """Compute the cost of a short schedule stored in a single row, with one column per step."""
    previous_levels = [lit(0.0), *levels[:-1]]
    return total(
        cost_fn(*step, prices)
        for step in zip(levels, previous_levels, demands, strict=True)
    )


def schedule_cost(
    numbered_df: DataFrame,
    series: SeriesSpec,
    level: str,
    demand: str,
    prices: Prices = DEFAULT_PRICES,
) -> DataFrame:
    """Aggregate schedule costs per series: ``n_steps``, the three components, their sum ``cost`` and ``nested_cost``."""
    steps = apply_window_in_blocks(
        numbered_df,
        series.by_row,
        lambda df, window: df.withColumn("_previous", lag(level, 1, 0.0).over(window)),
        before=1,
    )
    cost_args = (col(level), col("_previous"), col(demand), prices)
    return steps.groupBy(*series.keys).agg(
        count("*").alias("n_steps"),
        *(F.sum(term).alias(name) for name, term in cost_terms(*cost_args).items()),
        F.sum(step_cost(*cost_args)).alias("cost"),
        F.sum(nested_step_cost(*cost_args)).alias("nested_cost"),
    )
