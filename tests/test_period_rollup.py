"""Tests for the period rollup's shuffled columns and edge-case handling."""

import re
from decimal import Decimal

import pytest

from reeltally.analytics.periods import period_rollup
from tests.compare import explain_plan, collect_sorted_rows
from tests.shops import TINY_TABLES, add_rows, at, write_shop


def test_shuffles_with_id_columns_exclude_revenue_and_grain(spark, tiny, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = explain_plan(period_rollup(spark, tiny))
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert exchange_inputs and "Broadcast" not in plan
    for columns in (
        set(re.findall(r"(\w+)#", exchange_input)) for exchange_input in exchange_inputs
    ):
        if columns & {"inventory_id", "customer_id", "film_id"}:
            assert not columns & {"revenue", "sum", "grain"}


@pytest.mark.parametrize(
    ("added", "rentals", "revenue"),
    [
        ({"inventory": [(10, 1)]}, 8, "13.96"),
        ({"film": [TINY_TABLES["film"][1]]}, 7, "14.96"),
        ({"renter": [TINY_TABLES["renter"][0]]}, 9, "19.94"),
        (
            {"rental": [TINY_TABLES["rental"][0]], "renter": [(None, 1, 1)] * 2},
            7,
            "13.96",
        ),
    ],
)
def test_duplicate_keys_inflate_revenue_but_not_customer_or_film_counts(
    spark, tmp_path, added, rentals, revenue
):
    shop = write_shop(tmp_path, TINY_TABLES)
    add_rows(shop, **added)
    amounts = map(Decimal, (revenue, "4.99", "0.99"))
    assert collect_sorted_rows(period_rollup(spark, shop))[0] == (
        "all",
        None,
        rentals,
        *amounts,
        2,
        3,
        1,
    )


def test_periods_without_matching_customer_or_film_are_zero_filled(spark, tmp_path):
    unmatched_rentals = [
        (None, at("01-01 10:00"), None, 99, 99, 1),
        (9, None, None, None, None, None),
    ]
    actual = collect_sorted_rows(
        period_rollup(
            spark, write_shop(tmp_path, TINY_TABLES, rental=unmatched_rentals)
        )
    )
    period_starts = (at("01-01 00:00").date(), None)
    periods = [
        (grain, start, 1)
        for grain in ("month", "week", "year")
        for start in period_starts
    ]
    assert actual == [(*period, *[0] * 6) for period in [("all", None, 2), *periods]]
