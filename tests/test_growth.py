"""Scalability tests that check how shuffle volume and task counts grow with input size."""

import re

import numpy as np
import pytest

from reeltally import Shop
from reeltally.audits.profiles import profile_source_tables
from reeltally.audits.rentals import copy_double_bookings
from reeltally.jobs.applied import apply_shop_updates
from reeltally.jobs.refresh import find_affected_days
from reeltally.models import tastes
from reeltally.models.recommendations import film_recommendations, recommend_films
from reeltally.operators import graphs, narrowing
from reeltally.operators.paths import input_bytes
from reeltally.operators.tasks import TASK_BYTES_SETTING
from reeltally.sources.scratch import materialize
from tests.compare import (
    assert_matches_definition,
    max_shuffle_rows,
    explain_plan,
    collect_sorted_rows,
    shuffle_row_counts,
    reference_page_rank,
    watching_writes,
)
from tests.shops import at, write_shop

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_page_rank_avoids_reshuffling_edges_and_is_exact_with_split_hubs(
    spark, configure, monkeypatch
):
    configure(NO_BROADCASTS)
    monkeypatch.setattr(graphs, "_HUB_EDGES", 20)
    edges = [(a, b, 1 + a * b % 7) for a in range(60) for b in range(5 + a) if a != b]
    shuffle_sizes = []

    def record_shuffle_size(df):
        if "was" in df.columns:
            shuffle_sizes.append(max_shuffle_rows(df))

    edges_df = spark.createDataFrame(edges, "source long, target long, weight long")
    with watching_writes(record_shuffle_size):
        actual = graphs.page_rank(spark.range(70).toDF("node"), edges_df)
    assert max(shuffle_sizes) < len(edges) / 4
    assert collect_sorted_rows(actual) == reference_page_rank(range(70), edges)


def assert_iterations_shuffle_only_films(spark, tiny, job):
    """Run ``job``, assert that its iterations shuffle only film-level rows, and return its result.

    The input has 4,000 customers, each with 3 rentals from a catalogue of 40 films.
    """
    shop = Shop.from_folder(spark, tiny).with_tables(
        rental=spark.range(12_000).selectExpr(
            "id rental_id",
            *(
                f"timestamp_ntz'2024-01-01' {name}"
                for name in ("rental_date", "return_date")
            ),
            "pmod(hash(id), 20) * 2 + id % 2 inventory_id",
            "id % 4000 customer_id",
            "1L staff_id",
        ),
        renter=spark.range(4000).selectExpr("id customer_id"),
        inventory=spark.range(40).selectExpr("id inventory_id", "id film_id"),
        film=spark.range(40).selectExpr("id film_id", "3 rental_duration"),
    )
    shuffle_sizes = []

    def record_shuffle_size(df):
        if "strength" in df.columns:
            shuffle_sizes.append(max_shuffle_rows(df))

    with watching_writes(record_shuffle_size):
        result = job(spark, shop)
    assert 0 < max(shuffle_sizes) <= 40 * (spark.sparkContext.defaultParallelism + 3)
    return result


def test_audience_report_does_not_shuffle_edges_per_iteration(spark, tiny, configure):
    configure(NO_BROADCASTS)
    report = assert_iterations_shuffle_only_films(
        spark, tiny, tastes.daily_audience_report
    )
    assert sum(row.rentals for row in report.collect()) == 12_000
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition", None) is None


def test_recommendations_do_not_shuffle_edges_per_iteration(spark, tiny, configure):
    configure(NO_BROADCASTS)
    assert (
        assert_iterations_shuffle_only_films(spark, tiny, film_recommendations).count()
        == 40_000
    )


def test_signal_propagation_shuffles_blocks_instead_of_film_rows(spark):
    edges = spark.range(20_000).selectExpr(
        "pmod(hash(id), 50L) customer_id", "id % 10000 film_id"
    )
    edges = materialize(edges.distinct())
    shuffle_sizes = []
    with watching_writes(lambda df: shuffle_sizes.append(max_shuffle_rows(df))):
        films, _ = tastes.propagate_signals(edges)
    assert 0 < max(shuffle_sizes) < films.count() == 10_000


def test_recommendation_shuffles_do_not_exceed_output_row_count(spark):
    history = spark.range(3200).selectExpr("id customer_id", "id % 640 film_id")
    films = spark.range(640).selectExpr(
        "id film_id", "5L links", "int(id % 16) community"
    )
    history = materialize(history)
    films = materialize(films)
    shuffle_sizes = []
    with watching_writes(lambda df: shuffle_sizes.append(max_shuffle_rows(df))):
        recommendations = materialize(recommend_films(history, films, places=3))
    assert max(shuffle_sizes) <= 3200 * 3
    assert [row[:3] for row in collect_sorted_rows(recommendations)] == [
        (customer_id, rank, film_id)
        for customer_id in range(3200)
        for rank, film_id in enumerate(
            sorted({*range(customer_id % 16, 640, 16)} - {customer_id % 640})[:3], 1
        )
    ]


@pytest.fixture
def large(spark, awkward, configure):
    """Size tasks so the rentals need more tasks than cores; return the folder and task count."""
    n_tasks = spark.sparkContext.defaultParallelism + 10
    configure(
        {
            TASK_BYTES_SETTING: input_bytes(Shop.from_folder(spark, awkward).rental)
            // n_tasks
        }
    )
    return awkward, n_tasks


def max_shuffle_partitions(df):
    return max(
        map(int, re.findall(r"hashpartitioning\(.*, (\d+)\), ", explain_plan(df))),
        default=0,
    )


def test_profile_shuffle_partitions_scale_with_input_size(spark, large):
    (folder, n_tasks), partition_counts = large, []
    with watching_writes(
        lambda df: partition_counts.append(max_shuffle_partitions(df))
    ):
        profile = profile_source_tables(spark, folder)
    assert min(partition_counts) >= n_tasks
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
    assert_matches_definition(profile, "profile_source_tables", folder)


def test_community_detection_does_not_shuffle_edges_per_iteration(
    spark, tiny, configure
):
    configure(NO_BROADCASTS)
    members = assert_iterations_shuffle_only_films(
        spark, tiny, tastes.customer_taste_communities
    )
    assert members.count() == 4040


def test_intra_community_edges_are_counted_exactly_with_one_extra_shuffle(
    spark, tmp_path, configure
):
    configure(NO_BROADCASTS)
    same_community = np.arange(200)[:, None] % 3 == np.arange(90) % 3
    adjacency = np.random.default_rng(0).random((200, 90)) < np.where(
        same_community, 0.6, 0.4
    )
    edges = np.argwhere(adjacency).tolist()
    rented_at = at("01-01 10:00")
    shop = write_shop(
        tmp_path,
        rental=[
            (n, rented_at, None, film_id, customer_id, 1)
            for n, (customer_id, film_id) in enumerate(edges)
        ],
        renter=[(customer_id, None, 1) for customer_id in range(200)],
        inventory=[(film_id, film_id) for film_id in range(90)],
        film=[(film_id, None, None, None) for film_id in range(90)],
    )
    shuffle_sizes = []

    def record_shuffle_sizes(df):
        if "community" in df.columns:
            shuffle_sizes.extend(shuffle_row_counts(df))

    with watching_writes(record_shuffle_sizes):
        members = collect_sorted_rows(
            tastes.customer_taste_communities(spark, shop, communities=3)
        )
    # One shuffle assigns customers to communities, one assigns films, and one counts the edges.
    assert sum(row_count > len(edges) / 2 for row_count in shuffle_sizes) == 3
    community, degrees, internal_degrees = np.array([row[2:] for row in members]).T
    internal_adjacency = adjacency & (community[:200, None] == community[200:])
    assert degrees.tolist() == [*adjacency.sum(axis=1), *adjacency.sum(axis=0)]
    assert internal_degrees.tolist() == [
        *internal_adjacency.sum(axis=1),
        *internal_adjacency.sum(axis=0),
    ]


def test_tiled_signal_propagation_matches_dense_matrix_reference(spark, monkeypatch):
    monkeypatch.setattr(tastes, "_TILE_CUSTOMERS", 40)
    adjacency = np.random.default_rng(0).random((200, 30)) < np.linspace(0.02, 0.2, 30)
    adjacency[0] = True
    edges = spark.createDataFrame(
        np.argwhere(adjacency).tolist(), "customer_id long, film_id long"
    )
    films, n_iterations = tastes.propagate_signals(edges)

    signal_columns = [f"signal_{i}" for i in range(16)]
    signs = spark.range(30).selectExpr(
        *(f"signum(xxhash64('{name}', id))" for name in signal_columns)
    )
    film_degrees = adjacency.sum(axis=0)[:, None]
    customer_degrees = adjacency.sum(axis=1)[:, None]
    signals = np.c_[np.ones(30), np.array(signs.collect()) / np.sqrt(film_degrees)]
    for _ in range(n_iterations):
        signals = (
            adjacency.T @ (adjacency @ signals / (customer_degrees + 5)) / film_degrees
        )
    actual = collect_sorted_rows(
        films.select("film_id", "links", "strength", *signal_columns)
    )
    np.testing.assert_allclose(
        actual, np.c_[np.arange(30), film_degrees, signals], rtol=1e-9
    )


def test_applying_changes_does_not_shuffle_snapshot(spark, tiny, configure):
    configure(NO_BROADCASTS)

    def generate_with_schema_of(template_df, step, *columns):
        df = spark.range(0, 50_000, step).selectExpr("id rental_id", *columns)
        return template_df.limit(0).unionByName(df, allowMissingColumns=True)

    shop = Shop.from_folder(spark, tiny)
    rental_date_expr = "timestamp_ntz'2024-01-01' rental_date"
    changes = generate_with_schema_of(shop.rental_feed, 50, "'D' op")
    payments = generate_with_schema_of(shop.payment, 50, "id payment_id", "id line_id")
    shop = shop.with_tables(
        rental=generate_with_schema_of(shop.rental, 1, rental_date_expr),
        payment=generate_with_schema_of(shop.payment, 1, "id payment_id"),
    )
    updated = apply_shop_updates(shop, changes, payments)
    for df in (
        updated.rental,
        updated.payment,
        find_affected_days(shop, changes, payments),
    ):
        assert max_shuffle_rows(df) <= 3000
    assert (updated.rental.count(), updated.payment.count()) == (49_000, 50_000)


@pytest.mark.parametrize("limit", [0, 10])
def test_key_bitmasks_filter_exactly_and_broadcast_only_within_limit(
    spark, configure, monkeypatch, limit
):
    configure(NO_BROADCASTS)
    monkeypatch.setattr(narrowing, "MAX_BROADCAST_MASKS", limit)
    matched_ids = [-(2**63), -64, -1, 0, 0, 63, 96, 2**63 - 1]
    unmatched_ids = [-65, -2, 1, 1, 31, 32, 64, 127, 2**32, None]
    keys, table = (
        spark.createDataFrame([(key,) for key in ids], "id long")
        for ids in ([*matched_ids, None], matched_ids + unmatched_ids)
    )
    for filter_fn, expected in (
        (narrowing.with_keys_of, matched_ids),
        (narrowing.without_keys_of, unmatched_ids),
    ):
        filtered = filter_fn(table, keys, "id")
        assert ("Broadcast" in explain_plan(filtered)) == bool(limit)
        assert collect_sorted_rows(filtered) == [(key,) for key in expected]


def test_double_booking_audit_partitions_scale_with_input_size(spark, large):
    folder, n_tasks = large
    double_bookings = copy_double_bookings(spark, folder)
    assert double_bookings.rdd.getNumPartitions() >= n_tasks
    assert_matches_definition(double_bookings, "copy_double_bookings", folder)
