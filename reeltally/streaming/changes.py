"""Streaming jobs over the rental table's change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.concurrency import run_concurrently
from reeltally.functions.times import day_of, hour_start
from reeltally.jobs.feed import (
    apply_changes,
    change_rejection_reason,
    latest_changes_table,
    get_undeleted_rentals,
    quarantine_changes,
    filter_valid_changes,
)
from reeltally.operators.frames import add_stored_totals
from reeltally.operators.narrowing import build_key_filter
from reeltally.operators.ranking import latest_per_key, filter_newer_versions
from reeltally.plans.lookups import with_rental_date_columns, with_film
from reeltally.plans.returns import duration_columns, mean_days_held, return_totals
from reeltally.sources.scratch import Target, Workspace, resolve_target_folder
from reeltally.sources.shop import Shop, open_shop
from reeltally.sources.tables import DELETED_COLUMN, StoredTable
from reeltally.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_stream,
    run_stream,
    read_stored_for_batch_days,
)


def stream_daily_duration_stats(
    spark: SparkSession, source: str, target: Target = None, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain daily rental duration and late-return statistics from the change feed.

    The snapshot is aggregated only once, so a new snapshot requires a new target. Each change then
    retracts the rental's previous version from the totals and adds the new one. Invalid changes
    are quarantined.
    """
    shop = open_shop(spark, source)
    folder = resolve_target_folder(spark, target) / "live_durations"
    changes_table = latest_changes_table(folder / "changes")
    daily_table = StoredTable(folder / "days", ["rental_day"])
    if not daily_table.exists():
        daily_table.replace(
            _aggregate_daily_totals(shop, _with_weight(shop.rental, 1)).select(
                "*", mean_days_held()
            )
        )

    def process_batch(batch: DataFrame, label: str) -> None:
        key_filter = build_key_filter(batch, "rental_id")
        applied_changes = changes_table.read(before=label, only=key_filter)
        latest_changes = latest_per_key(
            filter_valid_changes(batch), "rental_id", "change_id"
        )
        with Workspace() as workspace:
            new_changes = workspace.store(
                filter_newer_versions(
                    latest_changes, applied_changes, "rental_id", "change_id"
                )
            )
            current_rentals = apply_changes(
                key_filter(shop.rental), applied_changes, workspace.store
            )
            old_versions = current_rentals.join(new_changes, "rental_id", "semi")
            versions = workspace.store(
                _with_weight(old_versions, -1).union(
                    _with_weight(get_undeleted_rentals(new_changes), 1)
                )
            )
            deltas = _aggregate_daily_totals(
                _filter_catalogue(versions, shop), versions
            )
            totals = add_stored_totals(
                daily_table.read(before=label), deltas, "rental_day"
            ).select(
                "*", mean_days_held(), (F.col("rentals") == 0).alias(DELETED_COLUMN)
            )
            run_concurrently(
                spark,
                lambda: daily_table.merge(totals, label),
                lambda: changes_table.merge(new_changes, label),
                lambda: quarantine_changes(batch, folder),
            )

    run_stream(
        read_stream(spark, source, "rental_feed", pace), folder, process_batch, pace
    )
    return daily_table.read().select("rental_day", *duration_columns())


def _with_weight(rentals: DataFrame, weight: int) -> DataFrame:
    return rentals.withColumn("weight", F.lit(weight))


def _filter_catalogue(rentals: DataFrame, shop: Shop) -> Shop:
    """Return ``shop`` with only the inventory and film rows referenced by ``rentals``."""
    inventory = build_key_filter(rentals, "inventory_id")(shop.inventory)
    return shop.with_tables(
        inventory=inventory, film=build_key_filter(inventory, "film_id")(shop.film)
    )


def _aggregate_daily_totals(shop: Shop, rentals: DataFrame) -> DataFrame:
    by_day = with_film(with_rental_date_columns(rentals), shop).groupBy("rental_day")
    return by_day.agg(F.sum("weight").alias("rentals"), *return_totals(F.col("weight")))


def stream_feed_activity(
    spark: SparkSession, source: str, target: Target = None, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain hourly counts of distinct changes by type, including backdated changes.

    A redelivered change has the same timestamp, so deduplication only looks up that day's IDs.
    """
    op = F.col("op")
    is_valid = F.isnull(change_rejection_reason())
    conditions = {
        "inserts": is_valid & (op == "I"),
        "updates": is_valid & (op == "U"),
        "deletes": op == "D",
        "invalid": ~is_valid,
        "backdated": is_valid & (op != "D") & (day_of("rental_date") < F.col("day")),
    }
    folder = resolve_target_folder(spark, target) / "live_feed_activity"
    schema = ", ".join(
        ["hour_start timestamp_ntz", *(f"{metric} bigint" for metric in conditions)]
    )
    hourly_table = StoredTable(folder / "hours", ["hour_start"], schema)
    seen_table = StoredTable(
        folder / "seen", ["change_id"], "change_id long, day date", sort_by=["day"]
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        new_changes = batch.distinct().join(
            read_stored_for_batch_days(batch, seen_table, "day"), "change_id", "anti"
        )
        counts = [
            F.count_if(condition).alias(metric)
            for metric, condition in conditions.items()
        ]
        batch_counts = new_changes.groupBy(
            hour_start("changed_at").alias("hour_start")
        ).agg(*counts)
        hourly_table.merge(
            add_stored_totals(hourly_table.read(), batch_counts, "hour_start"), label
        )
        seen_table.merge(new_changes, label)

    changes = read_stream(spark, source, "rental_feed", pace).select(
        "change_id",
        "op",
        "changed_at",
        "rental_date",
        day_of("changed_at").alias("day"),
    )
    run_stream(changes, folder, process_batch, pace)
    return hourly_table.read()
