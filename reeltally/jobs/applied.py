"""Track incremental updates applied to the snapshot so that all jobs see consistent data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.concurrency import run_concurrently
from reeltally.jobs.feed import (
    apply_changes,
    latest_changes_table,
    filter_valid_changes,
)
from reeltally.jobs.publish import report_table
from reeltally.jobs.uploads import (
    upsert_payments,
    parse_payment_lines,
    get_valid_payments,
    uploaded_payments_table,
)
from reeltally.operators.ranking import latest_per_key, filter_newer_versions
from reeltally.sources.folders import Folder
from reeltally.sources.scratch import materialize_all
from reeltally.sources.shop import Shop
from reeltally.sources.tables import StoredTable


class AppliedChanges:
    """The rental changes and uploaded payments applied since the report was last published.

    Backfills preserve this state. Only a full publish from a snapshot resets it.
    """

    def __init__(self, namespace: Folder):
        self._spark = namespace.spark
        self._report = report_table(namespace)
        publish_folders = [
            commit.folder for commit in self._report.commits() if not commit.label
        ]
        folder = (
            namespace
            / "daily_report_refresh"
            / max(publish_folders, default="unpublished")
        )
        self._changes = latest_changes_table(folder / "changes")
        self._payments = uploaded_payments_table(folder / "payments")
        self._stale = StoredTable(
            folder / "stale_days", ["rental_day"], "rental_day date"
        )

    def touch_rentals(self) -> bool:
        """Return whether any rental changes have been applied to the snapshot."""
        return not self._changes.read().isEmpty()

    def over(self, shop: Shop) -> Shop:
        """Return the ``shop`` snapshot with all recorded updates applied."""
        return apply_shop_updates(shop, self._changes.read(), self._payments.read())

    def pending(self, shop: Shop) -> list[DataFrame]:
        """Return the latest change per rental and latest upload per payment, if not yet applied."""
        changes = latest_per_key(
            filter_valid_changes(shop.rental_feed), "rental_id", "change_id"
        )
        valid_payments = get_valid_payments(parse_payment_lines(shop.payment_upload))
        payments = latest_per_key(valid_payments, "payment_id", "line_id")
        return materialize_all(
            filter_newer_versions(
                changes, self._changes.read(), "rental_id", "change_id"
            ),
            filter_newer_versions(
                payments, self._payments.read(), "payment_id", "line_id"
            ),
        )

    def add(self, changes: DataFrame, payments: DataFrame) -> None:
        """Record pending changes and payments as applied.

        Empty batches are skipped because every later read would have to scan and join them.
        """
        batches = (self._changes, changes), (self._payments, payments)
        merges = [partial(table.merge, df) for table, df in batches if not df.isEmpty()]
        run_concurrently(self._spark, *merges)

    def stale_days(self) -> DataFrame:
        """Return the days that an interrupted refresh marked as stale but did not rebuild."""
        is_refresh_incomplete = self._stale.exists() and not self._report.has(
            self._label()
        )
        return self._stale.read().where(F.lit(is_refresh_incomplete))

    def note_stale(self, days: DataFrame) -> str:
        """Mark ``days`` as stale. A report commit with the returned label clears all stale days."""
        self._stale.replace(days.union(self.stale_days()).distinct())
        return self._label()

    def _label(self) -> str:
        return f"refresh_{self._stale.last_commit().folder}"


def apply_shop_updates(shop: Shop, changes: DataFrame, payments: DataFrame) -> Shop:
    """Return ``shop`` with the latest change per rental and latest upload per payment applied."""
    return shop.with_tables(
        rental=apply_changes(shop.rental, changes),
        payment=upsert_payments(shop.payment, payments),
    )
