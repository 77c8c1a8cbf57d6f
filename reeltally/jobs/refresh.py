"""Incrementally refresh the stored report from rental changes and uploaded payments.

A refresh has three steps and can be safely interrupted between any two:

1. record the days made stale by new changes and payments, along with any still marked stale;
2. add those changes and payments to the ones applied since the report was last published;
3. rebuild the stale days, which clears the stale marker in the same commit.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.jobs.applied import AppliedChanges
from reeltally.jobs.days import (
    filter_rentals_by_day,
    build_report_for_rentals,
    merge_report_days,
)
from reeltally.jobs.feed import get_undeleted_rentals
from reeltally.jobs.publish import publish_daily_report, report_table
from reeltally.operators.calendar import (
    change_from_previous,
    distinct_days,
    day_filter,
    calendar_window,
)
from reeltally.operators.frames import union_all
from reeltally.operators.narrowing import with_keys_of
from reeltally.operators.ranking import top_per_group
from reeltally.plans.lookups import with_rental_date_columns
from reeltally.sources.schemas import INCREMENTAL_TABLES, SCHEMAS
from reeltally.sources.scratch import Target, materialize, resolve_target_folder
from reeltally.sources.shop import Shop, Source, open_shop
from reeltally.sources.tables import DELETED_COLUMN


def refresh_daily_report(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    view: str | None = None,
    only: str | None = None,
) -> DataFrame:
    """Rebuild the days affected by the feed and uploads, and return the stored report.

    If no report exists, one is first published from the snapshot. The feed and uploads may contain
    all rows since the snapshot or only new ones. Set ``only`` to "rental_feed" or "payment_upload"
    to read just that input. Republishing resets the baseline to the snapshot.
    """
    if only not in (None, *INCREMENTAL_TABLES):
        raise ValueError(f"only must be one of {INCREMENTAL_TABLES}")
    skipped_tables = [name for name in INCREMENTAL_TABLES if only not in (None, name)]
    empty_tables = {
        name: spark.createDataFrame([], SCHEMAS[name]).limit(0)
        for name in skipped_tables
    }
    shop = open_shop(spark, source).with_tables(**empty_tables)
    namespace = resolve_target_folder(spark, target)
    report = report_table(namespace)
    if not report.exists():
        publish_daily_report(spark, shop, namespace.path)

    applied = AppliedChanges(namespace)
    changes, payments = applied.pending(shop)
    label = applied.note_stale(
        find_affected_days(applied.over(shop), changes, payments)
    )
    applied.add(changes, payments)
    if stale_days := distinct_days(applied.stale_days(), "rental_day"):
        merge_report_days(
            report,
            build_report_changes(spark, applied.over(shop), report.read(), stale_days),
            label,
        )
    report.serve(view)
    return report.read()


def find_affected_days(
    shop: Shop, changes: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the days that applying ``changes`` and ``payments`` to ``shop`` may affect.

    These are the old and new days of changed rentals, plus the days of rentals referenced by
    either the new or the replaced version of a payment.
    """
    replaced_payments = _look_up(shop.payment, payments, "payment_id")
    affected_ids = union_all(
        df.select("rental_id") for df in (changes, payments, replaced_payments)
    )
    rentals = _look_up(shop.rental, materialize(affected_ids.distinct()), "rental_id")
    return (
        with_rental_date_columns(rentals.unionByName(get_undeleted_rentals(changes)))
        .select("rental_day")
        .distinct()
    )


def _look_up(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``table`` whose key is in ``batch``, pruning the scan by key range."""
    min_id, max_id = batch.agg(F.min(key), F.max(key)).first()
    return with_keys_of(table.where(F.col(key).between(min_id, max_id)), batch, key)


def build_report_changes(
    spark: SparkSession, shop: Shop, report: DataFrame, stale_days: list[date]
) -> DataFrame:
    """Build the changes that sync ``report`` with ``shop``, which differs on ``stale_days``.

    The result contains rebuilt days, removed days (flagged with ``DELETED_COLUMN``), and days
    whose ``rental_difference`` changed because the preceding day did.
    """
    is_stale = day_filter(F.col("rental_day"), stale_days)
    # Materialize so changes are applied once, not in every aggregation pass.
    rebuilt = build_report_for_rentals(
        spark, shop, materialize(filter_rentals_by_day(shop, is_stale))
    )
    existing = report.withColumns(
        {"old_difference": F.col("rental_difference"), DELETED_COLUMN: is_stale}
    )
    is_rebuilt = F.isnull("old_difference")
    combined = union_all([rebuilt.withColumn(DELETED_COLUMN, F.lit(False)), existing])
    difference = change_from_previous(
        "total_rentals", calendar_window("rental_day", [DELETED_COLUMN])
    )
    return (
        top_per_group(combined, ["rental_day"], [is_rebuilt.desc()], 1)
        .withColumn("rental_difference", difference)
        .where(
            is_rebuilt
            | F.col(DELETED_COLUMN)
            | F.expr("rental_difference != old_difference")
        )
        .select(*report.columns, DELETED_COLUMN)
    )
