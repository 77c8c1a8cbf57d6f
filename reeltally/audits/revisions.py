"""Audits of report restatements, late-arriving rentals and payment lag."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.functions.numbers import to_money
from reeltally.functions.times import day_of, month_start
from reeltally.jobs.applied import AppliedChanges, apply_shop_updates
from reeltally.jobs.days import filter_rentals_by_day, build_report_for_rentals
from reeltally.jobs.publish import report_table
from reeltally.jobs.refresh import find_affected_days, build_report_changes
from reeltally.operators.calendar import distinct_days, day_filter, calendar_window
from reeltally.operators.ordered import OrderedGroups, sum_before
from reeltally.plans.lookups import with_rental_date_columns
from reeltally.sources.scratch import Target, materialize, resolve_target_folder
from reeltally.sources.shop import Shop, Source, open_shop
from reeltally.sources.tables import DELETED_COLUMN


def report_revisions(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Return the report metrics in ``target`` that the next refresh would change, as strings.

    Nothing is written to ``target``. If no report is stored yet, the baseline is computed from the
    snapshot. Added or removed days have null on one side of the diff.
    """
    snapshot = open_shop(spark, source)
    namespace = resolve_target_folder(spark, target)
    stored_report = report_table(namespace)
    applied = AppliedChanges(namespace)
    shop = applied.over(snapshot)
    pending = applied.pending(snapshot)
    stale_days = distinct_days(
        find_affected_days(shop, *pending).union(applied.stale_days()), "rental_day"
    )
    report = (
        stored_report.read()
        if stored_report.exists()
        else _build_report_with_adjacent_days(spark, shop, stale_days)
    )
    changes = materialize(
        build_report_changes(
            spark, apply_shop_updates(shop, *pending), report, stale_days
        )
    )
    published = _unpivot_report(report.join(changes, "rental_day", "semi"), "published")
    revised = _unpivot_report(
        changes.where(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN), "revised"
    )
    comparison = published.join(revised, ["rental_day", "figure"], "full")
    return comparison.where("published is distinct from revised")


def _build_report_with_adjacent_days(
    spark: SparkSession, shop: Shop, days: list[date]
) -> DataFrame:
    """Build the report for ``days`` and adjacent rental days, the only ones a change can affect."""
    rental_days = sorted(
        filter(None, distinct_days(with_rental_date_columns(shop.rental), "rental_day"))
    )
    selected_days = set()
    for day in days:
        selected_days.update(
            rental_days[
                max(bisect_left(rental_days, day) - 1, 0) : bisect_right(
                    rental_days, day
                )
                + 1
            ]
        )
    rentals = filter_rentals_by_day(
        shop, day_filter(F.col("rental_day"), sorted(selected_days))
    )
    return materialize(build_report_for_rentals(spark, shop, rentals))


def _unpivot_report(report: DataFrame, value_col: str) -> DataFrame:
    metrics = [
        F.col(metric).cast("string") for metric in report.drop("rental_day").columns
    ]
    string_report = report.select("rental_day", *metrics)
    return string_report.unpivot("rental_day", None, "figure", value_col)


def late_rental_entries(
    spark: SparkSession, source: Source, neighbours: int = 15
) -> DataFrame:
    """Find rentals entered after their rental day and estimate the delay in days.

    IDs increase in entry order. Rentals are split into blocks of ``neighbours`` rows, and each
    block's median day is a lower bound on the next block's entry date. Unlike the maximum, the
    median is robust to a single incorrect date.
    """
    rentals = with_rental_date_columns(open_shop(spark, source).rental).select(
        "rental_id", "rental_day"
    )
    ranked = OrderedGroups(rentals, [], ["rental_id"]).fold(
        rentals, rank=sum_before(F.lit(1))
    )
    entries = ranked.withColumn(
        "block", F.call_function("div", F.col("rank"), F.lit(neighbours))
    )
    median = F.get(F.sort_array(F.collect_list("rental_day")), (neighbours - 1) // 2)
    entry_bounds = entries.groupBy((F.col("block") + 1).alias("block")).agg(
        median.alias("entered_from")
    )
    return (
        entries.join(entry_bounds, "block")
        .select("rental_id", "rental_day", "entered_from")
        .withColumn(
            "days_late", F.datediff("entered_from", "rental_day").cast("bigint")
        )
        .where("days_late > 0")
    )


def revenue_maturity(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each month's revenue by the number of days between rental and payment.

    ``settled_share`` is the cumulative fraction of revenue paid by that lag. Prepayments count as
    day 0; payments with a null date or amount are excluded.
    """
    shop = open_shop(spark, source)
    lag_days = F.greatest(F.datediff(day_of("payment_date"), "rental_day"), F.lit(0))
    revenue_by_lag = (
        shop.payment.where("payment_date is not null and amount is not null")
        .join(with_rental_date_columns(shop.rental), "rental_id")
        .groupBy(month_start("rental_day"), lag_days.cast("bigint").alias("days_after"))
        .agg(F.count("*").alias("payments"), to_money(F.sum("amount")).alias("revenue"))
    )
    running_total = F.sum("revenue").over(
        calendar_window("days_after", ["month_start"])
    )
    monthly_total = F.sum("revenue").over(Window.partitionBy("month_start"))
    return revenue_by_lag.withColumn(
        "settled_share", F.try_divide(running_total.cast("double"), monthly_total)
    )
