"""Helpers for rebuilding selected days of the stored report without a full recompute."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.checks import require_unique_key
from reeltally.plans.lookups import with_rental_date_columns
from reeltally.plans.report import daily_report
from reeltally.sources.shop import Shop
from reeltally.sources.tables import StoredTable

# The (min, max) ``rental_id`` of a set of rentals; both are None if no rental has an ID.
IdRange = tuple[int | None, int | None]


def collect_id_ranges_by_day(shop: Shop) -> dict[date | None, IdRange]:
    """Return the rental ID range for each day. Only one row per day is collected to the driver."""
    id_ranges = (
        with_rental_date_columns(shop.rental)
        .groupBy("rental_day")
        .agg(F.min("rental_id"), F.max("rental_id"))
    )
    return {day: (min_id, max_id) for day, min_id, max_id in id_ranges.collect()}


def filter_rentals_by_day(shop: Shop, condition: Column) -> DataFrame:
    """Return the rentals matching ``condition``, a predicate on ``rental_day``.

    Rentals with a null date are included so that they fail the key check, as in a full run.
    """
    return (
        with_rental_date_columns(shop.rental)
        .where(condition | F.isnull("rental_day"))
        .select(*shop.rental.columns)
    )


def build_report_for_rentals(
    spark: SparkSession, shop: Shop, rentals: DataFrame, id_range: IdRange | None = None
) -> DataFrame:
    """Build the report for ``rentals``, which must include every rental of the days it covers.

    IDs increase over time, so filtering on their range lets the scan skip most unrelated payments.
    Pass ``id_range`` if it is already known to avoid an extra scan of the rentals.
    """
    min_id, max_id = (
        id_range or rentals.agg(F.min("rental_id"), F.max("rental_id")).first()
    )
    payments = shop.payment.where(F.col("rental_id").between(min_id, max_id))
    return daily_report(spark, shop.with_tables(rental=rentals, payment=payments))


def merge_report_days(report: StoredTable, changes: DataFrame, label: str) -> None:
    """Atomically merge inserted, updated and deleted days; fail on a null or duplicate day."""
    with report.merging(changes, label) as written:
        require_unique_key(written, "rental_day")
