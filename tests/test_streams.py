"""Test that streams match batch results regardless of arrival order, batching and restarts."""

import random
import time

import pytest
from reeltally.sources.tables import StoredTable, read_table
from reeltally.streaming.changes import (
    stream_daily_duration_stats,
    stream_feed_activity,
)
from reeltally.streaming.payments import stream_daily_revenue, stream_unpaid_rentals
from reeltally.streaming.rentals import (
    stream_customer_visits,
    stream_daily_leaders,
    stream_multi_film_customers,
)
from reeltally.streaming.runner import Pace
from tests.compare import assert_matches_definition, collect_sorted_rows
from tests.shops import TINY_TABLES, add_rows, at, generate_edge_case_tables, write_shop

# Each entry is (stream, source tables, stored table at which a failure is injected).
STREAMS = [
    (stream_daily_revenue, ["payment"], "/days/"),
    (stream_daily_duration_stats, ["rental_feed"], "/days/"),
    (stream_daily_duration_stats, ["rental_feed"], "/changes/"),
    (stream_daily_leaders, ["rental"], "/leaders/"),
    (stream_daily_leaders, ["rental"], "/counts/"),
    (stream_multi_film_customers, ["rental"], "/first_films/"),
    (stream_customer_visits, ["rental"], "/visits/"),
    (stream_unpaid_rentals, ["rental", "payment"], "/rentals/"),
    (stream_unpaid_rentals, ["rental", "payment"], "/waiting_payments/"),
    (stream_unpaid_rentals, ["rental", "payment"], "/settled/"),
    (stream_feed_activity, ["rental_feed"], "/hours/"),
    (stream_feed_activity, ["rental_feed"], "/seen/"),
]


def test_late_arriving_rental_merges_two_visits(spark, tmp_path):
    timestamps = [at("01-01 10:00"), at("01-01 10:30"), at("01-01 11:00")]
    first, middle, last = (
        (rental_id, timestamp, None, 1, 1, 1)
        for rental_id, timestamp in enumerate(timestamps)
    )
    shop = write_shop(tmp_path, rental=[first, last])
    target = tmp_path / "target"
    assert stream_customer_visits(spark, shop, target).count() == 2
    add_rows(shop, rental=[middle])
    assert collect_sorted_rows(stream_customer_visits(spark, shop, target)) == [
        (1, first[1], last[1], 3)
    ]


@pytest.mark.parametrize("stream", [stream_customer_visits, stream_unpaid_rentals])
def test_stream_is_correct_when_batch_count_exceeds_max_layers(
    spark, tmp_path, monkeypatch, stream
):
    monkeypatch.setattr(StoredTable, "max_layers", 3)
    tables = generate_edge_case_tables(seed=3)
    shop = write_shop(tmp_path, tables, rental=[], payment=[])
    for batch_index in range(5):
        add_rows(
            shop,
            **{name: tables[name][batch_index::5] for name in ("rental", "payment")}
        )
    result_df = stream(spark, shop, pace=Pace(files_per_batch=1))
    assert_matches_definition(result_df, stream.__name__, shop)


def test_late_fee_for_settled_rental_is_not_buffered(spark, tmp_path):
    rental_payment, late_fee, *_ = TINY_TABLES["payment"]
    shop = write_shop(
        tmp_path, rental=TINY_TABLES["rental"][:1], payment=[rental_payment]
    )
    target = tmp_path / "target"
    stream_unpaid_rentals(spark, shop, target)
    add_rows(shop, payment=[late_fee])
    assert collect_sorted_rows(stream_unpaid_rentals(spark, shop, target)) == []
    assert (
        collect_sorted_rows(
            read_table(spark, target / "live_unpaid" / "waiting_payments")
        )
        == []
    )
