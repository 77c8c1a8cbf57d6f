"""Rental duration metrics, as additive totals that can be summed, retracted and rolled up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltally.functions.numbers import coalesce_zero, rounded_ratio

RETURN_TOTAL_COLUMNS = (
    "returned",
    "total_days_held",
    "returned_early",
    "returned_on_time",
    "late_returns",
)


def is_late() -> Column:
    """Return whether ``days_held`` exceeds ``rental_duration``, or null if either is null."""
    return F.col("days_held") > F.col("rental_duration")


def return_totals(weight: Column | int = 1) -> list[Column]:
    """Build the ``RETURN_TOTAL_COLUMNS`` aggregates for rentals joined to their film.

    "On time" means held for exactly the allowed days. A ``weight`` of -1 retracts a rental.
    """
    days_held = F.col("days_held")
    allowed_days = F.col("rental_duration")
    values = (
        F.isnotnull(days_held),
        days_held,
        days_held < allowed_days,
        days_held == allowed_days,
        days_held > allowed_days,
    )
    return [
        coalesce_zero(F.sum(value.cast("bigint") * weight)).alias(name)
        for name, value in zip(RETURN_TOTAL_COLUMNS, values, strict=True)
    ]


def mean_days_held() -> Column:
    """Compute the mean duration of returned rentals from the totals, or null if there are none."""
    return rounded_ratio(F.col("total_days_held"), F.col("returned")).alias(
        "avg_rental_duration"
    )


def duration_columns() -> list[Column | str]:
    """Return the duration output columns, derived from ``rentals`` and the return totals."""
    total_rentals = F.col("rentals").alias("total_rentals")
    return [total_rentals, mean_days_held(), "returned_on_time", "late_returns"]
