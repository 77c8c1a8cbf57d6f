"""Exact sums and ratios. Money and published percentages never use floating-point arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_zero(value: Column | str) -> Column:
    """Return ``value``, or 0 if it is null."""
    return F.coalesce(value, F.lit(0))


def to_money(total: Column | str) -> Column:
    """Cast a monetary total to the report's decimal type, replacing null with 0."""
    return coalesce_zero(total).cast("decimal(22,2)")


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over rows matching ``condition``, returning 0 if none match."""
    return coalesce_zero(F.sum(F.when(condition, coalesce_zero(value))))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide integers, rounding half away from zero to two places; null if ``denominator`` is 0."""
    ratio = F.try_divide(
        numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)")
    )
    return F.round(ratio, 2).cast("decimal(12,2)")


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return a percentage rounded to two decimal places: 2 of 3 is 66.67."""
    return rounded_ratio(numerator * 100, denominator).cast("decimal(5,2)")


def whole_percentage(numerator: Column, denominator: Column) -> Column:
    """Return a percentage truncated to an integer: 2 of 3 is 66."""
    return F.call_function("div", numerator * 100, F.nullif(denominator, F.lit(0)))


def sums(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]
