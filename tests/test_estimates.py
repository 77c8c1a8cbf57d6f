"""Tests for sketch estimates and PageRank against exact results."""

import math
from datetime import timedelta
from itertools import combinations

import pytest

from reeltally.analytics.affinity import film_next_rental_rank
from reeltally.analytics.estimates import (
    approx_category_overlap,
    approx_distinct_customers,
    approx_frequent_films,
    approx_hold_time_quantiles,
)
from tests.compare import query, collect_sorted_rows, reference_page_rank
from tests.shops import TINY_TABLES, at, write_shop


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write a dataset with too many customers and films per month for any sketch to be exact."""

    def make_rental(n):
        start = at("01-01 10:00") + timedelta(days=n % 40)
        inventory_id = n % 9_000 if n % 3 else math.isqrt(n % 1_009)
        return (
            n,
            start,
            start + timedelta(seconds=n * n % 999_983),
            inventory_id,
            n * n % 199_999,
            1,
        )

    return write_shop(
        tmp_path_factory.mktemp("crowded"),
        TINY_TABLES,
        rental=[make_rental(n) for n in range(150_000)],
        inventory=[(n, n) for n in range(9_000)],
        film=[(n, "", n % 2, "") for n in range(9_000)],
        film_category=[(n, n % 4) for n in range(9_000)],
    )


@pytest.fixture(params=["awkward", "crowded", "empty"])
def shop(request):
    return request.getfixturevalue(request.param)


def test_distinct_customers_are_within_five_percent(spark, shop):
    exact = query(
        shop,
        """SELECT grain, if(grain = 'all', NULL, date_trunc(grain, rental_date))::DATE,
                  count(*), count(DISTINCT customer_id)
           FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain FROM rental)
           WHERE customer_id IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    for actual, expected in zip(
        collect_sorted_rows(approx_distinct_customers(spark, shop)), exact, strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, shop):
    exact = query(
        shop,
        """SELECT date_trunc('month', rental_date)::DATE, rental_duration,
                  list_sort(list(date_sub('second', rental_date, return_date)))
           FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
           WHERE return_date >= rental_date GROUP BY ALL ORDER BY 1, 2""",
    )
    estimates = collect_sorted_rows(approx_hold_time_quantiles(spark, shop))
    for actual, (*group_key, hold_times) in zip(estimates, exact, strict=True):
        n = len(hold_times)
        assert actual[:3] == (*group_key, n)
        for estimate, q in zip(actual[3:], (0.5, 0.9, 0.99), strict=True):
            min_rank = math.floor((q - 0.005) * n)
            max_rank = math.ceil((q + 0.005) * n) + 1
            assert (
                hold_times[max(min_rank, 1) - 1]
                <= estimate
                <= hold_times[min(max_rank, n) - 1]
            )


def test_frequent_films_include_all_heavy_hitters_and_no_rare_films(spark, shop):
    exact = query(
        shop,
        """SELECT date_trunc('month', rental_date)::DATE AS month, film_id, count(*),
                  sum(count(*)) OVER (PARTITION BY month)
           FROM rental JOIN inventory USING (inventory_id)
           WHERE film_id IS NOT NULL GROUP BY 1, 2""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_frequent_films(spark, shop))
    }
    for month, film_id, rental_count, total in exact:
        if estimate := estimates.pop((month, film_id), None):
            assert rental_count >= 0.008 * total
            assert estimate == (pytest.approx(rental_count, abs=0.002 * total), total)
        else:
            assert rental_count < 0.01 * total
    assert not estimates


def test_overlap_error_is_within_five_percent_of_union_size(spark, shop):
    customers_by_category = query(
        shop,
        """SELECT category_id, list(DISTINCT customer_id)
           FROM rental JOIN inventory USING (inventory_id)
                       JOIN film_category USING (film_id) JOIN category USING (category_id)
           WHERE customer_id IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    estimates = collect_sorted_rows(approx_category_overlap(spark, shop))
    for actual, ((category_a, customers_a), (category_b, customers_b)) in zip(
        estimates, combinations(customers_by_category, 2), strict=True
    ):
        union_size = len({*customers_a} | {*customers_b})
        intersection_size = len({*customers_a} & {*customers_b})
        assert actual[:2] == (category_a, category_b)
        assert actual[2:] == pytest.approx(
            (union_size, intersection_size), abs=0.05 * union_size
        )


@pytest.mark.parametrize("shop", ["awkward", "empty"], indirect=True)
def test_next_rental_rank_matches_reference_page_rank(spark, shop):
    transitions = query(
        shop,
        """SELECT earlier, film_id, count(*) FROM (
               SELECT film_id, lag(film_id)
                   OVER (PARTITION BY customer_id ORDER BY rental_date, rental_id) AS earlier
               FROM rental JOIN renter USING (customer_id)
                           JOIN inventory USING (inventory_id) JOIN film USING (film_id)
           ) GROUP BY ALL""",
    )
    edges = [
        transition
        for transition in transitions
        if transition[0] not in (None, transition[1])
    ]
    film_ids = sorted({transition[1] for transition in transitions})
    assert collect_sorted_rows(
        film_next_rental_rank(spark, shop)
    ) == reference_page_rank(film_ids, edges)
