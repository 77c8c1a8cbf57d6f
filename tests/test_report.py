"""Test the daily report against hand-calculated values and verify how it is published."""

from datetime import date
from decimal import Decimal

import pytest

from reeltally import Shop
from reeltally.jobs.publish import publish_daily_report, report_table
from reeltally.operators.checks import DataCheckError
from reeltally.plans.report import daily_report
from reeltally.plans.summaries import (
    daily_bottom_category,
    daily_top_category,
    daily_top_city,
    daily_top_film,
    daily_top_staff,
)
from reeltally.sources.folders import Folder
from tests.compare import collect_sorted_rows
from tests.shops import TINY_TABLES, at, write_shop

NEW_YEAR = date(2024, 1, 1)


def to_decimals(*values):
    return [value and Decimal(value) for value in values]


# The only film rented on the last day has no category, so the summaries joined after it are null.
TINY_REPORT = {
    "rental_day": [NEW_YEAR, date(2024, 1, 3), date(2024, 1, 4)],
    "total_rentals": [4, 2, 1],
    "rental_difference": [0, -2, -1],
    "total_revenue": to_decimals("8.98", "0", "0.99"),
    "max_paid_amount": to_decimals("4.99", "0", "0.99"),
    "min_paid_amount": to_decimals("1", "0", "0.99"),
    "avg_rental_duration": to_decimals("4", "0", None),
    "returned_on_time": [1, 0, 0],
    "late_returns": [2, 0, 0],
    "percentage_late_returns": [66, 0, 0],
    "most_rented_category": ["Action", "Action", None],
    "total_rentals_per_cat": [2, 2, None],
    "least_rented_category": ["Comedy", "Action", None],
    "total_rentals_per_least_cat": [1, 2, None],
    "most_rented_movie": ["Alpha", "Alpha", None],
    "city_with_most_customers": ["Avon", "Bree", None],
    "most_rented_rating": ["G", "G", None],
    "rentals_per_rating": [2, 2, None],
    "total_customers": [3, 2, None],
    "total_active_customers": [2, 0, None],
    "active_customers_perc": to_decimals("66.67", "0", None),
    "total_customers_renting_more_than_one_movie_per_day": [1, 0, 0],
    "best_staff_name": ["Ann Lee", "Bo ", None],
    "best_staff_rental_count": [2, 2, None],
}
TINY_ROWS = list(zip(*TINY_REPORT.values()))


def test_report_matches_hand_calculated_values(spark, tiny):
    report_df = daily_report(spark, tiny)
    assert report_df.columns == list(TINY_REPORT)
    assert collect_sorted_rows(report_df) == TINY_ROWS


def test_staff_without_rentals_have_null_rental_day(spark, tiny):
    assert collect_sorted_rows(daily_top_staff(spark, tiny))[-1] == (None, "Cy Roe", 0)


def test_top_and_bottom_category_break_ties_by_name_ascending(spark, tmp_path):
    shop = write_shop(tmp_path, TINY_TABLES, rental=TINY_TABLES["rental"][:2])
    assert collect_sorted_rows(daily_top_category(spark, shop)) == [
        (NEW_YEAR, "Action", 1)
    ]
    assert collect_sorted_rows(daily_bottom_category(spark, shop)) == [
        (NEW_YEAR, "Action", 1)
    ]


def test_rental_is_counted_once_per_film_category_row(spark, tmp_path):
    shop = write_shop(
        tmp_path, TINY_TABLES, film_category=[(1, 1), (1, 2), (2, 2), (2, 2)]
    )
    assert collect_sorted_rows(daily_top_category(spark, shop))[0] == (
        NEW_YEAR,
        "Comedy",
        4,
    )


def test_top_film_groups_by_title(spark, tmp_path):
    films = [(1, "Alpha", 3, "G"), (2, "Twin", 3, "G"), (3, "Twin", 3, "G")]
    rentals = [
        (inventory_id, at("01-01 10:00"), None, inventory_id, 1, 1)
        for inventory_id in (10, 20, 30)
    ]
    shop = write_shop(tmp_path, TINY_TABLES, film=films, rental=rentals)
    assert collect_sorted_rows(daily_top_film(spark, shop)) == [(NEW_YEAR, "Twin")]


def test_publish_creates_namespace_and_overwrites_table(spark, tiny, empty, tmp_path):
    target = tmp_path / "not" / "there"
    view = "reporting.daily_report"
    for source, expected in [(tiny, TINY_ROWS), (tiny, TINY_ROWS), (empty, [])]:
        assert (
            collect_sorted_rows(publish_daily_report(spark, source, target, view))
            == expected
        )
        assert collect_sorted_rows(spark.table(view)) == expected


def test_publish_fails_on_null_rental_date_and_preserves_previous_report(
    spark, tiny, tmp_path
):
    target = tmp_path / "target"
    publish_daily_report(spark, tiny, target)
    invalid_shop = write_shop(tmp_path, TINY_TABLES, rental=[(9, None, None, 10, 1, 1)])
    with pytest.raises(DataCheckError, match="rental_day"):
        publish_daily_report(spark, invalid_shop, target)
    assert collect_sorted_rows(report_table(Folder(spark, target)).read()) == TINY_ROWS


def test_catalog_tables_are_cast_to_the_declared_schema(spark, tiny):
    file_shop = Shop.from_folder(spark, tiny)
    spark.sql("CREATE DATABASE shop")
    for name in ("rental", "address", "city"):
        file_shop.table(name).write.saveAsTable(f"shop.{name}")
    accounts_df = file_shop.renter.selectExpr(
        "'x' note", "active", "int(customer_id)", "address_id"
    )
    accounts_df.write.saveAsTable("shop.account")

    catalog_shop = Shop.from_catalog(spark, "shop", {"renter": "account"})
    assert catalog_shop.renter.dtypes == file_shop.renter.dtypes
    assert collect_sorted_rows(
        daily_top_city(spark, catalog_shop)
    ) == collect_sorted_rows(daily_top_city(spark, tiny))
