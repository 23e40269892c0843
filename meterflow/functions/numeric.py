"""Arithmetic helpers that handle nulls and division by zero the same way with ANSI mode on or off."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    call_function,
    coalesce,
    col,
    lit,
    ln,
    when,
    zip_with,
)

# Differences below this tolerance are treated as floating-point rounding error.
EPSILON = 1e-9


def as_column(column: str | Column) -> Column:
    """Convert a name to a Column, quoting it so that dots and brackets do not select nested fields."""
    return (
        col("`" + column.replace("`", "``") + "`")
        if isinstance(column, str)
        else column
    )


def floor_div(value: Column, divisor: int) -> Column:
    """Compute exact integer floor division for positive and negative values within 2**61 of zero."""
    if divisor == 1:
        return value
    # Spark's div truncates toward zero. Adding an offset to make the value positive evaluates it only once;
    # subtracting the remainder would evaluate it twice.
    offset = 2**62 // divisor
    return call_function("div", value + offset * divisor, lit(divisor)) - offset


def mark_non_nullable(key: Column) -> Column:
    """Mark a computed integer join key as non-nullable. The key must never be null.

    Catalyst would otherwise push a null check down to the scan, which recomputes the key and prevents otherwise
    identical plan branches from reusing a scan and shuffle.
    """
    return coalesce(key, lit(0))


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum, or null if any term is null."""
    return reduce(operator.add, terms)


def all_not_null(columns: Iterable[str | Column]) -> Column:
    """Return true where all columns are non-null."""
    return reduce(
        operator.and_, (as_column(column).isNotNull() for column in columns), lit(True)
    )


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def log_transform(value: str | Column) -> Column:
    """Return the natural logarithm, or null if the value is not positive."""
    return ln(as_column(value))


def clip_nonnegative(value: str | Column) -> Column:
    """Clip negative values to zero. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return when(value < 0, 0.0).otherwise(value)


def zero_if_null(value: str | Column) -> Column:
    """Replace nulls with zero."""
    return coalesce(as_column(value), lit(0.0))


def weighted_sum(value: Column, weight_col: str | None) -> Column:
    """Return the group's sum, weighted by ``weight_col`` if given."""
    return F.sum(value * col(weight_col) if weight_col else value)


def weighted_mean(value: Column, weight_col: str | None) -> Column:
    """Return the group's mean, weighted as in :func:`weighted_sum`. ``value`` must not contain nulls."""
    return (
        weighted_sum(value, weight_col) / F.sum(weight_col)
        if weight_col
        else avg(value)
    )


def dot(left: str | Column, right: str | Column) -> Column:
    """Return the dot product of two arrays of equal length."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )
