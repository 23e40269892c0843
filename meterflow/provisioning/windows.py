"""Compute the minimum-cost schedule for a short look-ahead window using native column expressions.

This inverts the marginal cost recursion of :mod:`meterflow.provisioning.dynamic`. Instead of the marginal cost at
each level, it tracks the highest level whose marginal cost is below a given threshold. That level is the step's
demand clamped between two such levels of the next step, so a whole plan reduces to a few ``greatest`` and ``least``
calls and runs in Spark-generated code without a solver or Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import lead

from meterflow.provisioning.costs import Prices

_ZERO_LEVEL_SQL = "0.0D"
_UNBOUNDED_LEVEL_SQL = "double('inf')"


def with_lookahead(
    df: DataFrame, window: WindowSpec, value_col: str, horizon: int
) -> tuple[DataFrame, list[str]]:
    """Add lead columns and return the DataFrame with all ``horizon`` column names, starting with ``value_col``."""
    lead_cols = {
        f"_ahead_{offset}": lead(value_col, offset, 0.0).over(window)
        for offset in range(1, horizon)
    }
    return df.withColumns(lead_cols) if lead_cols else df, [value_col, *lead_cols]


class WindowPlans:
    """Builds capacity plan expressions over the same demand columns, reusing common subexpressions."""

    def __init__(self, demand_cols: Sequence[str]) -> None:
        self._names: dict[str, str] = {}
        self._depths: dict[str, int] = {}
        self._demands = [
            self._term(f"greatest(`{name}`, {_ZERO_LEVEL_SQL})") for name in demand_cols
        ]

    def plan(
        self, horizon: int, prices: Prices, steps: int | None = None
    ) -> list[Column]:
        """Return the first ``steps`` levels (all by default) of the plan for the first ``horizon`` demand columns.

        A plan is the minimum-cost non-negative schedule that starts from zero. Ties are broken by taking the lowest
        level at every step. The columns resolve against the result of :meth:`attach`.
        """
        energy, shortfall, switching = prices.units

        @cache
        def get_max_level(step: int, threshold: int) -> str:
            lower = get_bound(step + 1, threshold - energy)
            upper = get_bound(step + 1, threshold - energy + shortfall)
            return self._clamp(self._demands[step], lower, upper)

        def get_bound(step: int, threshold: int) -> str:
            max_margin = 0 if step == horizon else switching
            return (
                _ZERO_LEVEL_SQL
                if threshold <= -max_margin
                else (
                    _UNBOUNDED_LEVEL_SQL
                    if threshold > max_margin
                    else get_max_level(step, threshold)
                )
            )

        levels = [_ZERO_LEVEL_SQL]
        for step in range(horizon if steps is None else steps):
            levels.append(
                self._clamp(
                    levels[-1],
                    get_max_level(step, -switching),
                    get_max_level(step, switching),
                )
            )
        return [F.expr(level) for level in levels[1:]]

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the plans' subexpressions as columns in dependency order. Spark prunes the unused ones."""
        for depth in sorted(set(self._depths.values())):
            projections = (
                f"{expr} AS {name}"
                for expr, name in self._names.items()
                if self._depths[name] == depth
            )
            df = df.selectExpr("*", *projections)
        return df

    def _clamp(self, value: str, lower: str, upper: str) -> str:
        if lower == upper or value == _ZERO_LEVEL_SQL:
            return lower
        expr = value if upper == _UNBOUNDED_LEVEL_SQL else f"least({value}, {upper})"
        expr = expr if lower == _ZERO_LEVEL_SQL else f"greatest({expr}, {lower})"
        return value if expr == value else self._term(expr, value, lower, upper)

    def _term(self, expr: str, *dependencies: str) -> str:
        name = self._names.setdefault(expr, f"_term_{len(self._names)}")
        self._depths[name] = 1 + max(
            (self._depths.get(dependency, 0) for dependency in dependencies), default=0
        )
        return name
