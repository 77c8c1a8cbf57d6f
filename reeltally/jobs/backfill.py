"""Backfill date ranges in the stored report."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.times import day_literal
from reeltally.jobs.applied import AppliedChanges
from reeltally.jobs.days import (
    IdRange,
    collect_id_ranges_by_day,
    filter_rentals_by_day,
    build_report_for_rentals,
    merge_report_days,
)
from reeltally.jobs.publish import report_table
from reeltally.jobs.runs import resumable_run
from reeltally.operators.calendar import distinct_days
from reeltally.operators.checks import DataCheckError
from reeltally.plans.lookups import with_rental_date_columns
from reeltally.sources.scratch import Target, Workspace, resolve_target_folder
from reeltally.sources.shop import Shop, Source, open_shop
from reeltally.sources.tables import DELETED_COLUMN


class _BackfillRange(NamedTuple):
    """An inclusive date range to backfill.

    ``lead_in`` is the latest earlier day with rentals, the baseline for the first day's difference.
    ``ids`` covers the rentals from ``lead_in`` through ``last``.
    """

    first: date
    last: date
    lead_in: date
    ids: IdRange


def backfill_daily_report(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    first_day: date = date.min,
    last_day: date = date.max,
    run_id: str | None = None,
    view: str | None = None,
) -> DataFrame:
    """Rebuild the stored report from ``first_day`` through ``last_day`` (all days by default).

    The range is processed by calendar year, newest first. Each year is checkpointed in the commit
    that writes it; rerunning after an interruption, or with the same ``run_id``, skips completed
    years. Days outside the range and changes applied by earlier refreshes are preserved.
    Returns the full stored report.
    """
    if first_day > last_day:
        raise ValueError(f"first_day {first_day} is after last_day {last_day}")
    namespace = resolve_target_folder(spark, target)
    report = report_table(namespace)
    applied = AppliedChanges(namespace)
    shop = applied.over(open_shop(spark, source))
    with resumable_run(namespace / "daily_report_backfills", run_id) as run_label:
        for date_range in _plan_yearly_ranges(shop, report.read(), first_day, last_day):
            label = f"backfill_{run_label}_{date_range.first}_{date_range.last}"
            if not report.has(label):
                with Workspace() as workspace:
                    rentals = _get_rentals_in_range(shop, date_range)
                    # Materialize so changes are applied once, not in every aggregation pass.
                    rentals = (
                        workspace.store(rentals) if applied.touch_rentals() else rentals
                    )
                    rebuilt = build_report_for_rentals(
                        spark, shop, rentals, date_range.ids
                    )
                    merge_report_days(
                        report,
                        _build_range_changes(rebuilt, report.read(), date_range),
                        label,
                    )
    report.serve(view)
    return report.read()


def _plan_yearly_ranges(
    shop: Shop, existing: DataFrame, first_day: date, last_day: date
) -> list[_BackfillRange]:
    """Return one range per year with rows to write or delete, newest first."""
    id_ranges_by_day = collect_id_ranges_by_day(shop)
    report_days = distinct_days(existing, "rental_day")
    if None in id_ranges_by_day:
        raise DataCheckError(
            "rental_day must be filled, but some rentals have no rental_date"
        )
    years = {
        day.year
        for day in [*id_ranges_by_day, *report_days]
        if first_day <= day <= last_day
    }
    ranges = []
    for year in sorted(years, reverse=True):
        first, last = max(first_day, date(year, 1, 1)), min(
            last_day, date(year, 12, 31)
        )
        lead_in = max((day for day in id_ranges_by_day if day < first), default=first)
        id_bounds = {
            bound
            for day in id_ranges_by_day
            if lead_in <= day <= last
            for bound in id_ranges_by_day[day]
        } - {None}
        id_range = min(id_bounds, default=None), max(id_bounds, default=None)
        ranges.append(_BackfillRange(first, last, lead_in, id_range))
    return ranges


def _get_rentals_in_range(shop: Shop, date_range: _BackfillRange) -> DataFrame:
    """Return the rentals in ``date_range``, including its lead-in day.

    The ID filter does not change the result. It enables row group pruning for other years,
    which Spark cannot do on a ``timestamp_ntz`` column.
    """
    in_id_range = F.col("rental_id").between(*date_range.ids) | F.isnull("rental_id")
    return filter_rentals_by_day(
        shop, _rental_day_between(date_range.lead_in, date_range.last)
    ).where(in_id_range)


def _build_range_changes(
    rebuilt: DataFrame, existing: DataFrame, date_range: _BackfillRange
) -> DataFrame:
    joined = rebuilt.join(existing.select("rental_day"), "rental_day", "full")
    in_range = joined.where(_rental_day_between(date_range.first, date_range.last))
    return in_range.withColumn(DELETED_COLUMN, F.isnull("total_rentals"))


def _rental_day_between(first: date, last: date) -> Column:
    return F.col("rental_day").between(day_literal(first), day_literal(last))
