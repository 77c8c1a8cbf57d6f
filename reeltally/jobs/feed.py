"""Merge the rental table's change data capture (CDC) feed and build its version history.

Changes are ordered only by ``change_id``. They may arrive late, duplicated or in arbitrary batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.concurrency import run_concurrently
from reeltally.operators.frames import union_all
from reeltally.operators.narrowing import build_key_filter, without_keys_of
from reeltally.operators.ordered import OrderedGroups, next_row, sum_before
from reeltally.operators.ranking import latest_per_key, filter_newer_versions
from reeltally.sources.folders import Folder
from reeltally.sources.schemas import RENTAL_FIELDS, SCHEMAS
from reeltally.sources.scratch import (
    Materializer,
    Target,
    materialize,
    resolve_target_folder,
)
from reeltally.sources.shop import Source, open_shop
from reeltally.sources.tables import StoredTable


def change_rejection_reason() -> Column:
    """Return the reason a change is rejected, or null if it is valid."""
    op = F.col("op")
    return F.when(~op.isin("I", "U", "D"), "unknown_op").when(
        (op != "D") & F.isnull("rental_date"), "no_rental_date"
    )


def filter_valid_changes(feed: DataFrame) -> DataFrame:
    """Keep all deletes, plus inserts and updates that have a rental date."""
    return feed.where(F.isnull(change_rejection_reason()))


def get_undeleted_rentals(versions: DataFrame) -> DataFrame:
    """Return the non-deleted rentals from ``versions``, which has one row per rental."""
    return versions.where(~_is_delete()).select("rental_id", *RENTAL_FIELDS)


def apply_changes(
    rentals: DataFrame,
    latest_changes: DataFrame,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Apply ``latest_changes``, at most one valid change per rental, to ``rentals``.

    Streaming callers pass their workspace's ``store`` as ``materializer`` so that scratch tables
    are cleaned up after each batch.
    """
    return without_keys_of(
        rentals, latest_changes, "rental_id", materializer
    ).unionByName(get_undeleted_rentals(latest_changes))


def latest_changes_table(folder: Folder) -> StoredTable:
    """Return the table of each rental's latest change.

    Deletes are retained as tombstones so that late-arriving changes cannot undo them.
    """
    return StoredTable(folder, ["rental_id"], SCHEMAS["rental_feed"])


def quarantine_changes(feed: DataFrame, namespace: Folder) -> None:
    """Insert deduplicated invalid changes and their reasons into ``rental_feed_quarantine``."""
    schema = f"{SCHEMAS['rental_feed']}, reason string"
    quarantine = StoredTable(
        namespace / "rental_feed_quarantine", ["change_id"], schema
    )
    invalid = feed.withColumn("reason", change_rejection_reason()).where(
        F.isnotnull("reason")
    )
    quarantine.insert_new(
        invalid.distinct(), only=build_key_filter(invalid, "change_id")
    )


def merge_rental_feed(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Merge the feed into a stored copy of the rental table and return that copy.

    The first run copies the snapshot. Later runs write only the rentals whose change is newer than
    the stored one, so the feed may be either cumulative or incremental.
    """
    shop = open_shop(spark, source)
    namespace = resolve_target_folder(spark, target)
    merged_table = latest_changes_table(namespace / "rental_merged")
    latest_changes = latest_per_key(
        filter_valid_changes(shop.rental_feed), "rental_id", "change_id"
    )

    def merge_changes() -> None:
        if merged_table.exists():
            applied_changes = merged_table.read().where(F.isnotnull("change_id"))
            merged_table.merge(
                filter_newer_versions(
                    latest_changes, applied_changes, "rental_id", "change_id"
                )
            )
        else:
            merged_table.replace(
                union_all(
                    [
                        shop.rental.join(latest_changes, "rental_id", "anti"),
                        latest_changes,
                    ]
                )
            )

    run_concurrently(
        spark, merge_changes, lambda: quarantine_changes(shop.rental_feed, namespace)
    )
    return get_undeleted_rentals(merged_table.read())


def rental_version_history(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write and return every version of every rental with its validity period (SCD Type 2).

    The snapshot row is the first version. A delete closes a version without opening a new one.
    """
    shop = open_shop(spark, source)
    changes = filter_valid_changes(shop.rental_feed).distinct()
    events = OrderedGroups(changes, ["rental_id"], ["change_id"]).fold(
        union_all([shop.rental, changes]),
        earlier_versions=sum_before((~_is_delete()).cast("int")),
        next_change=next_row("changed_at"),
    )
    versions = events.where(~_is_delete()).select(
        "rental_id",
        (F.col("earlier_versions") + 1).alias("version_no"),
        "change_id",
        *RENTAL_FIELDS,
        F.col("changed_at").alias("valid_from"),
        F.col("next_change.changed_at").alias("valid_to"),
        F.isnull("next_change").alias("is_current"),
    )
    folder = resolve_target_folder(spark, target) / "rental_history"
    return StoredTable(folder, ["rental_id", "version_no"]).replace(versions)


def _is_delete() -> Column:
    return F.col("op").eqNullSafe("D")
