"""Tests for reports and audits against hand-computed results on small synthetic datasets."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from reeltally.analytics.affinity import film_bundles
from reeltally.analytics.catalogue import weekly_film_chart
from reeltally.analytics.customers import rolling_active_customers
from reeltally.analytics.revenue import (
    category_revenue_allocation,
    monthly_revenue_bridge,
)
from reeltally.analytics.stock import daily_open_rentals, return_time_curve
from reeltally.audits.payments import duplicate_payments, outlying_payments
from reeltally.audits.profiles import profile_source_tables
from reeltally.audits.rentals import copy_double_bookings
from reeltally.audits.revisions import late_rental_entries
from reeltally.sources.shop import Shop
from tests.compare import collect_sorted_rows
from tests.shops import TINY_TABLES, at, write_shop

ONE_MICROSECOND = timedelta(microseconds=1)


def make_rental(rental_id, rented_at, returned_at=None, copy=10, customer=1):
    return rental_id, at(rented_at), returned_at and at(returned_at), copy, customer, 1


def make_payments(*entries):
    """Build payment rows from ``(rental_id, amount[, paid_at])`` tuples, with IDs starting at 1."""
    return [
        (payment_id, rental_id, Decimal(amount), 1, at(*paid_at) if paid_at else None)
        for payment_id, (rental_id, amount, *paid_at) in enumerate(entries, 1)
    ]


def test_copy_is_unavailable_until_its_return_timestamp(spark, tmp_path):
    rentals = [
        make_rental(1, "01-01 10:00", "01-09 10:00"),
        make_rental(2, "01-02 10:00", "01-03 10:00"),
        make_rental(3, "01-03 10:00", "01-09 10:00:00.000001"),
        make_rental(5, "01-09 10:00"),
        make_rental(4, "01-09 10:00"),
        *(make_rental(rental_id, "01-01 10:00", copy=None) for rental_id in (6, 7)),
    ]
    actual = collect_sorted_rows(
        copy_double_bookings(spark, write_shop(tmp_path, rental=rentals))
    )
    assert [(row[0], *row[3:]) for row in actual] == [
        (2, 1, 1),
        (3, 1, 1),
        (4, 1, 3),
        (5, 2, 3),
    ]


def test_open_and_overdue_rentals_are_counted_at_end_of_day(spark, tmp_path):
    rentals = [
        make_rental(1, "01-01 00:00"),
        make_rental(2, "01-01 00:00:00.000001", "01-06 00:00"),
        make_rental(3, "01-01 10:00", "01-01 23:59"),
        make_rental(4, "01-01 10:00", copy=None),
        make_rental(5, "01-06 10:00", "01-02 10:00"),
    ]
    actual = collect_sorted_rows(
        daily_open_rentals(spark, write_shop(tmp_path, TINY_TABLES, rental=rentals))
    )
    assert [(day.day, *counts) for day, *counts in actual] == [
        (1, 4, 1, 3, 0),
        (2, 0, 0, 3, 0),
        (3, 0, 0, 3, 0),
        (4, 0, 0, 3, 1),
        (5, 0, 0, 3, 2),
        (6, 0, 1, 2, 1),
    ]


def test_customer_lapses_after_exactly_28_days(spark, tmp_path):
    visits = [
        ("01-01", 1),
        ("01-01", 1),
        ("01-01", 2),
        ("01-29", 1),
        ("01-30", 2),
        ("02-09", 99),
    ]
    rentals = [
        make_rental(n, f"{day} 10:00", customer=customer_id)
        for n, (day, customer_id) in enumerate(visits)
    ]
    actual = collect_sorted_rows(
        rolling_active_customers(
            spark, write_shop(tmp_path, TINY_TABLES, rental=rentals)
        )
    )
    assert len(actual) == 30
    assert [actual[day - 1][1:] for day in (1, 7, 8, 28, 29, 30)] == [
        (2, 2, 2, 2, 0, 0),
        (0, 2, 2, 0, 0, 0),
        (0, 0, 2, 0, 0, 0),
        (0, 0, 2, 0, 0, 0),
        (1, 1, 1, 0, 0, 1),
        (1, 2, 2, 0, 1, 0),
    ]


def test_weekly_chart_tracks_ranks_outside_top_n_and_resets_streaks_at_gaps(
    spark, tmp_path
):
    checkouts = [
        ("01-07 23:59", [20, 10, 30]),
        ("01-08 00:00", [30, 30, 10]),
        ("01-22 10:00", [30]),
    ]
    checkout_items = [
        (rented_at, inventory_id)
        for rented_at, inventory_ids in checkouts
        for inventory_id in inventory_ids
    ]
    rentals = [
        make_rental(n, rented_at, copy=inventory_id)
        for n, (rented_at, inventory_id) in enumerate(checkout_items)
    ]
    actual = collect_sorted_rows(
        weekly_film_chart(
            spark, write_shop(tmp_path, TINY_TABLES, rental=rentals), places=2
        )
    )
    assert [(week.day, *entry) for week, *entry in actual] == [
        (1, 1, 1, "Alpha", 1, None, 1),
        (1, 2, 2, "Beta", 1, None, 1),
        (8, 1, 3, "Gamma", 2, 3, 1),
        (8, 2, 1, "Alpha", 1, 1, 2),
        (22, 1, 3, "Gamma", 1, None, 1),
    ]


def test_flags_duplicate_payments_within_one_minute(spark, tmp_path):
    timestamps = ["01-01 10:00", "01-01 10:01", "01-01 10:02:00.000001"]
    non_duplicates = [
        (1, "3.00", timestamps[0]),
        (2, "2.00", timestamps[0]),
        *[(3, "-2.00", timestamps[0])] * 2,
    ]
    shop = write_shop(
        tmp_path,
        payment=make_payments(
            *((1, "2.00", paid_at) for paid_at in timestamps), *non_duplicates
        ),
    )
    assert [
        row[:2] for row in collect_sorted_rows(duplicate_payments(spark, shop))
    ] == [(2, 1)]


@pytest.mark.parametrize("rate", [Decimal("0.80"), Decimal("7.00")])
def test_flags_100x_amount_errors_but_not_large_valid_late_fees(spark, tmp_path, rate):
    rented_at = "01-01 10:00"
    return_times = ["01-05 10:00", "01-06 10:00", "03-04 10:00", "01-05 10:00"]
    rental_fees = [
        (n, amount, rented_at)
        for n, amount in enumerate(["2.99", "2.99", "299.00", "4.99"])
    ]
    late_fees = [
        (n, rate * multiplier, return_times[n])
        for n, multiplier in enumerate([1, 2, 60, 100])
    ]
    rentals = [
        make_rental(n, rented_at, returned_at)
        for n, returned_at in enumerate(return_times)
    ]
    shop = write_shop(
        tmp_path,
        TINY_TABLES,
        rental=rentals,
        payment=make_payments(*rental_fees, *late_fees),
    )
    assert [
        (row[0], *row[3:])
        for row in collect_sorted_rows(outlying_payments(spark, shop))
    ] == [
        (3, 299, 0, Decimal("2.99")),
        (8, 100 * rate, 1, max(rate, Decimal("2.99"))),
    ]


@pytest.mark.parametrize("first_year", [2024, 2034])
def test_single_future_date_does_not_mark_other_entries_late(
    spark, tmp_path, first_year
):
    timestamps = [at("01-01 00:00") + timedelta(hours=hour) for hour in range(240)]
    timestamps[0], timestamps[200] = timestamps[0].replace(year=first_year), at(
        "01-02 10:00"
    )
    shop = write_shop(
        tmp_path,
        rental=[
            (n, rented_at, None, 1, 1, 1) for n, rented_at in enumerate(timestamps)
        ],
    )
    assert collect_sorted_rows(late_rental_entries(spark, shop)) == [
        (200, date(2024, 1, 2), date(2024, 1, 8), 6)
    ]


def test_two_full_catalogue_checkouts_form_one_bundle(spark, tiny):
    films = spark.range(100_000)
    # Each film is also rented once on its own, so no two films have the same set of checkouts.
    rentals = spark.range(300_000).selectExpr(
        "id rental_id",
        *(
            f"timestamp_ntz'2024-01-01' {name}"
            for name in ("rental_date", "return_date")
        ),
        "id div 3 inventory_id",
        "if(id % 3 = 2, id, id % 3) customer_id",
        "1L staff_id",
    )
    shop = Shop.from_folder(spark, tiny).with_tables(
        rental=rentals,
        inventory=films.selectExpr("id inventory_id", "id film_id"),
        film=films.selectExpr("id film_id"),
    )
    assert collect_sorted_rows(
        film_bundles(spark, shop).drop("film_id").distinct()
    ) == [(0, 100_000)]


def test_rounding_remainder_is_allocated_to_lowest_category_ids(spark, tmp_path):
    shop = write_shop(
        tmp_path,
        TINY_TABLES,
        film_category=[(1, 1), (1, 2), (1, 2), (1, 3), (1, 99), (2, 3)],
        rental=[
            make_rental(n, "01-01 10:00", copy=inventory_id)
            for n, inventory_id in enumerate([10, 20, 30, None])
        ],
        payment=make_payments((0, "2.00"), (0, "-3.00"), (2, "0.05"), (3, "0.01")),
    )
    assert [
        (*row[1:3], *map(str, row[3:]))
        for row in collect_sorted_rows(category_revenue_allocation(spark, shop))
    ] == [
        (1, "Action", "-0.34", "-1.00"),
        (2, "Comedy", "-0.33", "-1.00"),
        (3, "Drama", "-0.33", "-1.00"),
        (None, None, "0.06", "0.06"),
    ]


def test_revenue_bridge_reconciles_all_months_including_empty_ones(spark, tmp_path):
    monthly_spend = [
        (1, 1, 5),
        (1, 2, 3),
        (1, None, 1),
        (2, 1, 7),
        (2, 2, 0),
        (4, 1, 4),
        (4, 99, 2),
    ]
    shop = write_shop(
        tmp_path,
        TINY_TABLES,
        rental=[
            make_rental(n, f"0{month}-15 10:00", customer=customer_id)
            for n, (month, customer_id, _) in enumerate(monthly_spend)
        ],
        payment=make_payments(
            *((n, amount) for n, (_, _, amount) in enumerate(monthly_spend) if amount)
        ),
    )
    assert [
        (month.month, *totals)
        for month, *totals in collect_sorted_rows(monthly_revenue_bridge(spark, shop))
    ] == [
        (1, 0, 8, 0, 0, 0, 0, 1, 9),
        (2, 9, 0, 0, 0, 2, -3, -1, 7),
        (3, 7, 0, 0, -7, 0, 0, 0, 0),
        (4, 0, 0, 4, 0, 0, 0, 2, 6),
    ]


def test_return_time_curve_treats_open_rentals_as_censored(spark, tmp_path):
    rentals = [
        make_rental(1, "01-01 10:00", "01-02 10:00"),
        make_rental(2, "01-08 10:00", "01-10 10:01"),
        make_rental(3, "01-07 10:00", "01-10 10:00"),
        make_rental(4, "01-01 10:00"),
        make_rental(5, "01-10 10:00", "01-01 10:00"),
    ]
    assert collect_sorted_rows(
        return_time_curve(spark, write_shop(tmp_path, TINY_TABLES, rental=rentals))
    ) == [
        (3, 1, 4, 1, 0, 0.75),
        (3, 2, 3, 0, 1, 0.75),
        (3, 3, 2, 1, 0, 0.375),
        (3, 9, 1, 0, 1, 0.375),
    ]


def test_profiles_use_native_ordering_and_preserve_precision(spark, tmp_path):
    dst_gap_timestamp = at("03-10 02:30")
    payments = [
        (9, 1, Decimal("-3"), None, dst_gap_timestamp),
        (10, 1, Decimal(".5"), None, dst_gap_timestamp + 10 * ONE_MICROSECOND),
    ]
    shop = write_shop(
        tmp_path,
        payment=payments,
        city=[(1, "a"), (2, "B"), (3, ""), (4, None), (5, None)],
    )
    profile = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(profile_source_tables(spark, shop))
    }
    assert len(profile) == 31
    assert profile["payment", "payment_id"] == (2, 0, 2, "9", "10", "9", 1)
    assert profile["payment", "amount"] == (2, 0, 2, "-3.00", "0.50", "-3.00", 1)
    assert profile["payment", "payment_date"][3:5] == (
        "2024-03-10 02:30:00.000000",
        "2024-03-10 02:30:00.000010",
    )
    assert profile["payment", "customer_id"] == (2, 2, 0, None, None, None, 0)
    assert profile["city", "city"] == (5, 2, 3, "", "a", "", 1)
    assert profile["staff", "last_name"] == (0, 0, 0, None, None, None, 0)
