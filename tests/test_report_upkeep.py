"""Tests for staging, backfilling and refreshing the daily report across separate runs."""

from datetime import date
from decimal import Decimal

import pytest

from reeltally.audits.revisions import report_revisions
from reeltally.jobs.backfill import backfill_daily_report
from reeltally.jobs.publish import publish_daily_report, report_table
from reeltally.jobs.refresh import refresh_daily_report
from reeltally.operators.checks import DataCheckError
from reeltally.sources.folders import Folder
from tests.compare import collect_sorted_rows
from tests.shops import TINY_TABLES, add_rows, at, write_shop

NOW = at("02-01 00:00")


def make_update_event(change_id, rental_id, new_rental_date):
    return change_id, "U", NOW, rental_id, at(new_rental_date), None, 10, 1, 1


def make_delete_event(change_id, rental_id):
    return change_id, "D", NOW, rental_id, None, None, None, None, None


def last_written_days(spark, target):
    table = report_table(Folder(spark, target))
    last_commit_df = spark.read.parquet(
        (table.folder / table.commits()[-1].folder).path
    )
    return sorted(row.rental_day.day for row in last_commit_df.collect())


def test_backfill_computes_rental_difference_from_day_outside_range(
    spark, tiny, tmp_path
):
    report_df = backfill_daily_report(
        spark, tiny, tmp_path, date(2024, 1, 2), date(2024, 1, 3)
    )
    assert [row[:3] for row in collect_sorted_rows(report_df)] == [
        (date(2024, 1, 3), 2, -2)
    ]


def test_backfill_deletes_empty_days_and_leaves_other_days_unchanged(
    spark, tiny, empty, tmp_path
):
    first_row, _, last_row = collect_sorted_rows(
        publish_daily_report(spark, tiny, tmp_path)
    )
    report_df = backfill_daily_report(
        spark, empty, tmp_path, date(2024, 1, 2), date(2024, 1, 3)
    )
    assert collect_sorted_rows(report_df) == [first_row, last_row]
    assert last_written_days(spark, tmp_path) == [3]


def test_backfill_rejects_null_rental_dates_and_reversed_range(spark, tmp_path):
    shop = write_shop(tmp_path, TINY_TABLES, rental=[(9, None, None, 10, 1, 1)])
    with pytest.raises(DataCheckError):
        backfill_daily_report(spark, shop)
    with pytest.raises(ValueError, match="is after"):
        backfill_daily_report(spark, shop, None, date(2024, 1, 2), date(2024, 1, 1))


@pytest.mark.parametrize("backfilled", [date(2024, 1, 1), date(2024, 1, 4)])
def test_backfill_does_not_restore_deleted_rental(spark, tiny, tmp_path, backfilled):
    target = tmp_path / "target"
    expected = (date(2024, 1, 1), 3, 0, Decimal("3.99"))
    refresh_daily_report(
        spark,
        write_shop(tmp_path / "a", TINY_TABLES, rental_feed=[make_delete_event(1, 2)]),
        target,
    )
    assert (
        collect_sorted_rows(
            backfill_daily_report(spark, tiny, target, backfilled, backfilled)
        )[0][:4]
        == expected
    )
    shop_with_upload = write_shop(
        tmp_path / "b", TINY_TABLES, payment_upload=[(1, "till", "9,3,1.00,,")]
    )
    assert collect_sorted_rows(refresh_daily_report(spark, shop_with_upload, target))[
        0
    ][1:4] == (3, 0, Decimal("4.99"))


def test_revisions_list_changes_pending_for_next_refresh(spark, tmp_path):
    shop = write_shop(tmp_path, TINY_TABLES, rental_feed=[make_delete_event(1, 2)])
    target = tmp_path / "target"
    refresh_daily_report(spark, shop, target)
    assert collect_sorted_rows(report_revisions(spark, shop, target)) == []
    add_rows(shop, payment_upload=[(1, "till", "9,3,1.50,,")])
    revisions = collect_sorted_rows(report_revisions(spark, shop, target))
    assert revisions == [(date(2024, 1, 1), "total_revenue", "3.99", "5.49")]
