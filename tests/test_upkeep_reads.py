"""Tests that report refreshes and backfills scan little more than the affected rows."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from reeltally import Shop
from reeltally.jobs.applied import AppliedChanges
from reeltally.jobs.backfill import backfill_daily_report
from reeltally.jobs.feed import apply_changes
from reeltally.jobs.refresh import find_affected_days
from reeltally.operators.narrowing import without_keys_of
from reeltally.plans.report import daily_report
from reeltally.sources.folders import Folder
from reeltally.sources.scratch import Workspace
from tests.compare import collect_sorted_rows, count_scanned_rows, watching_writes
from tests.shops import TINY_TABLES, add_rows, at, write_shop

YEARS = (2022, 2023, 2024)
ROWS_PER_YEAR = 1000


@pytest.fixture
def history(tmp_path):
    """Create a shop dataset with one rental file and one payment file per year."""
    folder = write_shop(tmp_path / "shop", TINY_TABLES, rental=[], payment=[])
    for year_index, year in enumerate(YEARS):
        ids = range(year_index * ROWS_PER_YEAR, (year_index + 1) * ROWS_PER_YEAR)
        add_rows(
            folder,
            rental=[(n, datetime(year, 6, 1 + n % 7), None, 10, 1, 1) for n in ids],
            payment=[(n, n, Decimal("1.00"), 1, None) for n in ids],
        )
    return folder


def make_delete_event(change_id, rental_id):
    return change_id, "D", at("12-01 00:00"), rental_id, None, None, None, None, None


def pending_days(spark, shop_path, target_path):
    shop = Shop.from_folder(spark, shop_path)
    return find_affected_days(
        shop, *AppliedChanges(Folder(spark, target_path)).pending(shop)
    )


def test_recent_change_lookup_does_not_scan_earlier_years(spark, history, tmp_path):
    # The synthetic point-of-sale record reassigns a payment to another rental.
    add_rows(
        history,
        rental_feed=[make_delete_event(1, 2100)],
        payment_upload=[(1, "till", "2101,2102,5,,")],
    )
    affected_days_df = pending_days(spark, history, tmp_path)
    assert count_scanned_rows(affected_days_df) < 1.1 * ROWS_PER_YEAR
    assert collect_sorted_rows(affected_days_df) == [
        (date(2024, 6, day),) for day in (1, 2, 3)
    ]


@pytest.mark.parametrize(
    ("ids", "expected"),
    [([], []), ([None], []), ([4], [3, 9]), ([None, 1, 1, 6], [1, 4])],
)
def test_affected_days_with_null_and_duplicate_ids(spark, tmp_path, ids, expected):
    edge_cases = [
        (4, at("01-09 10:00"), None, 10, 1, 1),
        (None, at("01-20 10:00"), None, 10, 1, 1),
    ]
    delete_events = [
        make_delete_event(change_id, rental_id)
        for change_id, rental_id in enumerate(ids)
    ]
    shop_path = write_shop(
        tmp_path,
        TINY_TABLES,
        rental=TINY_TABLES["rental"] + edge_cases,
        rental_feed=delete_events,
    )
    assert [
        day.day
        for (day,) in collect_sorted_rows(pending_days(spark, shop_path, tmp_path))
    ] == expected


def test_anti_join_does_not_rescan_large_key_set(spark, history, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rentals_df = Shop.from_folder(spark, history).rental
    key_count = len(YEARS) * ROWS_PER_YEAR
    unmatched_df = without_keys_of(
        spark.range(-1, key_count + 1).toDF("rental_id"), rentals_df, "rental_id"
    )
    assert count_scanned_rows(unmatched_df) < key_count / 10
    assert collect_sorted_rows(unmatched_df) == [(-1,), (key_count,)]


def test_materialized_masks_are_deleted_on_workspace_exit(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    shop = Shop.from_folder(
        spark, write_shop(tmp_path, TINY_TABLES, rental_feed=[make_delete_event(1, 6)])
    )
    with Workspace() as workspace:
        rentals_df = apply_changes(shop.rental, shop.rental_feed, workspace.store)
        mask_files = [file for file in rentals_df.inputFiles() if "/reeltally-" in file]
    assert mask_files and not any(Folder(spark, file).names() for file in mask_files)


def test_empty_batches_add_no_input_files(spark, tmp_path):
    shop = Shop.from_folder(
        spark, write_shop(tmp_path, TINY_TABLES, rental_feed=[make_delete_event(1, 6)])
    )
    applied = AppliedChanges(Folder(spark, tmp_path))
    files_per_run = []
    for _ in range(2):
        applied.add(*applied.pending(shop))
        files_per_run.append(set(applied.over(shop).rental.inputFiles()))
    assert files_per_run[0] == files_per_run[1]
    assert applied.over(shop).payment.inputFiles() == shop.payment.inputFiles()
    assert collect_sorted_rows(applied.over(shop).rental) == TINY_TABLES["rental"][:5]


def test_backfill_scans_only_target_year_and_previous_day(spark, history):
    scanned_row_counts = []
    with watching_writes(lambda df: scanned_row_counts.append(count_scanned_rows(df))):
        report_df = backfill_daily_report(
            spark, history, None, date(2023, 6, 2), date(2023, 12, 31)
        )
    # Expect five scans of the year's rentals, one of its payments, plus the small lookups.
    assert 6 * ROWS_PER_YEAR <= sum(scanned_row_counts) < 7 * ROWS_PER_YEAR
    assert [row[1:3] for row in collect_sorted_rows(report_df)] == [
        *[(143, 0)] * 4,
        (142, -1),
        (143, 1),
    ]


def test_backfill_preserves_rentals_with_null_duplicate_and_out_of_order_ids(
    spark, tmp_path
):
    edge_cases = [
        (None, 2023),
        (None, 2023),
        (None, 2024),
        (1, 2024),
        (-5, 2024),
        (2**62, 2024),
    ]
    rentals = [
        (rental_id, datetime(year, 1, 2), None, 10, 1, 1)
        for rental_id, year in edge_cases
    ]
    shop_path = write_shop(tmp_path, TINY_TABLES)
    add_rows(shop_path, rental=rentals, payment=[(9, 2**62, Decimal("7.00"), 1, None)])
    assert collect_sorted_rows(
        backfill_daily_report(spark, shop_path)
    ) == collect_sorted_rows(daily_report(spark, shop_path))
