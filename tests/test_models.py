"""Evaluate the models against holdout labels, baselines and synthetic data with known structure."""

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltally import Shop
from reeltally.models.churn import customer_churn_model
from reeltally.models.demand import category_demand_forecast
from reeltally.models.lateness import late_return_model
from reeltally.models.learning import fit_logistic_regression, quality_table
from reeltally.models.recommendations import film_recommendations, recommend_films
from reeltally.models.segments import customer_segments
from reeltally.models.tastes import (
    customer_taste_communities,
    daily_audience_report,
    detect_film_communities,
    propagate_signals,
)
from reeltally.sources.folders import Folder
from reeltally.sources.scratch import materialize
from tests.compare import query, collect_sorted_rows
from tests.shops import TINY_TABLES, at, write_shop

KNOWN_RENTALS_SQL = """
    rental JOIN renter USING (customer_id)
           JOIN inventory USING (inventory_id) JOIN film USING (film_id)
"""
MODELS = [
    late_return_model,
    customer_churn_model,
    category_demand_forecast,
    film_recommendations,
    customer_segments,
    customer_taste_communities,
]


def read_quality_metrics(spark, target):
    (model_dir,) = target.iterdir()
    return quality_table(Folder(spark, model_dir)).read().first()


def area_under_roc(rows):
    positive_scores = np.array([score for _, label, score in rows if label])[:, None]
    negative_scores = np.array([score for _, label, score in rows if not label])
    return (
        (positive_scores > negative_scores) + (positive_scores == negative_scores) / 2
    ).mean()


def open_shop_before(spark, folder, cutoff_date):
    full_shop = Shop.from_folder(spark, folder)
    return full_shop.with_tables(
        rental=full_shop.rental.where(f"rental_date < timestamp_ntz'{cutoff_date}'")
    )


def test_late_return_model_meets_auc_threshold_without_leakage(spark, sample, tmp_path):
    rows = collect_sorted_rows(late_return_model(spark, sample, tmp_path))
    assert [row[:2] for row in rows] == query(
        sample,
        """SELECT rental_id, date_sub('day', rental_date, return_date) > rental_duration AS late
           FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
           WHERE late IS NOT NULL AND rental_date >= '2024-10-01' ORDER BY 1""",
    )
    assert area_under_roc(rows) >= 0.65
    recorded_auc = read_quality_metrics(spark, tmp_path).area_under_roc
    assert recorded_auc == pytest.approx(area_under_roc(rows), abs=1e-12)

    full_shop = Shop.from_folder(spark, sample)
    delay_expr = (
        "if(return_date >= timestamp_ntz'2024-10-01', interval 9 days, interval 0 days)"
    )
    other_columns = [name for name in full_shop.rental.columns if name != "return_date"]
    delayed_df = full_shop.rental.selectExpr(
        *other_columns, f"return_date + {delay_expr} as return_date"
    )
    rerun_rows = collect_sorted_rows(
        late_return_model(spark, full_shop.with_tables(rental=delayed_df))
    )
    assert [row[2] for row in rerun_rows] == pytest.approx(
        [row[2] for row in rows], abs=1e-9
    )


def test_churn_model_meets_auc_threshold_without_leakage(spark, sample, tmp_path):
    rows = collect_sorted_rows(customer_churn_model(spark, sample, tmp_path))
    assert [row[:2] for row in rows] == query(
        sample,
        """SELECT customer_id, NOT bool_or(day BETWEEN 0 AND 89)
           FROM (SELECT *, rental_date::DATE - DATE '2024-10-01' AS day FROM rental)
           JOIN renter USING (customer_id)
           GROUP BY 1 HAVING bool_or(day BETWEEN -180 AND -1) ORDER BY 1""",
    )
    assert area_under_roc(rows) >= 0.70
    assert read_quality_metrics(spark, tmp_path).held_out == len(rows)

    rerun_rows = collect_sorted_rows(
        customer_churn_model(spark, open_shop_before(spark, sample, "2024-10-01"))
    )
    assert [row[2] for row in rerun_rows] == pytest.approx(
        [row[2] for row in rows], abs=1e-9
    )


def test_forecast_beats_trailing_mean_baseline_without_leakage(spark, sample, tmp_path):
    counts = Counter(
        query(
            sample,
            """SELECT category_id, rental_date::DATE
               FROM rental JOIN inventory USING (inventory_id)
               JOIN (SELECT DISTINCT * FROM film_category) USING (film_id)""",
        )
    )
    trailing_mean = Counter()
    for (category, day), rental_count in counts.items():
        trailing_mean[category] += (
            rental_count / 28 * (1 <= (date(2024, 12, 4) - day).days <= 28)
        )

    rows = collect_sorted_rows(category_demand_forecast(spark, sample, tmp_path))
    assert len(rows) == 28 * len(query(sample, "FROM category"))
    assert all(actual == counts[category, day] for category, day, actual, _ in rows)
    model_error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    baseline_error = sum(
        abs(actual - trailing_mean[category]) for category, _, actual, _ in rows
    )
    assert model_error < baseline_error
    assert read_quality_metrics(spark, tmp_path)[1:] == pytest.approx(
        (model_error, baseline_error)
    )

    rerun_rows = collect_sorted_rows(
        category_demand_forecast(spark, open_shop_before(spark, sample, "2024-12-04"))
    )
    assert [row[3] for row in rerun_rows] == pytest.approx(
        [row[3] for row in rows], abs=1e-9
    )


def test_forecast_gives_nonzero_weight_to_old_rentals(spark, tmp_path):
    def run_forecast(rentals):
        shop = write_shop(tmp_path / str(len(rentals)), TINY_TABLES, rental=rentals)
        return collect_sorted_rows(
            category_demand_forecast(
                spark, shop, cut_off=date(2026, 1, 5), horizon_days=1
            )
        )

    # Both dates are Mondays, as is 2024-01-01, which has two action rentals and one comedy rental.
    assert [row[3] for row in run_forecast(TINY_TABLES["rental"][:3])] == pytest.approx(
        [2, 1, 0]
    )
    recent_rental = (9, at("12-29 10:00").replace(year=2025), None, 10, 1, 1)
    action, comedy, _ = (
        row[3] for row in run_forecast([*TINY_TABLES["rental"][:3], recent_rental])
    )
    assert 0 < comedy < 0.01 and action == pytest.approx(1, abs=0.01)


def test_logistic_regression_fits_small_scale_features(spark):
    training_df = spark.range(40).selectExpr("id / 1000 feature", "id >= 20 outcome")
    probability = fit_logistic_regression(training_df, [F.col("feature")], "outcome")
    assert training_df.where((probability > 0.5) != F.col("outcome")).isEmpty()


def rented_pairs(shop, date_filter):
    return set(
        query(
            shop,
            f"SELECT customer_id, film_id FROM {KNOWN_RENTALS_SQL} WHERE {date_filter}",
        )
    )


def unseen_by_popularity(shop):
    history = rented_pairs(shop, "rental_date < '2024-10-01'")
    renter_counts = Counter(film for _, film in history)
    films = sorted(renter_counts, key=lambda film: (-renter_counts[film], film))
    customers = {customer for customer, _ in history}
    return {
        customer: [film for film in films if (customer, film) not in history]
        for customer in customers
    }


def assert_complete_recommendations(rows, unseen, places):
    recommendations = {customer: [] for customer in unseen}
    for customer, *entry in rows:
        recommendations[customer].append(entry)
    for customer, entries in recommendations.items():
        expected_count = min(places, len(unseen[customer]))
        assert [rank for rank, _, _ in entries] == list(range(1, expected_count + 1))
        assert (
            len({film for _, film, _ in entries} & set(unseen[customer]))
            == expected_count
        )
        assert entries == sorted(entries, key=lambda entry: -entry[2])


def test_recommendations_beat_popularity_baseline(spark, sample, tmp_path, configure):
    rows = collect_sorted_rows(film_recommendations(spark, sample, tmp_path))
    unseen = unseen_by_popularity(sample)
    assert_complete_recommendations(rows, unseen, places=10)
    holdout_pairs = rented_pairs(sample, "rental_date >= '2024-10-01'")
    hits = sum((customer, film) in holdout_pairs for customer, _, film, _ in rows)
    assert hits > sum(
        (customer, film) in holdout_pairs
        for customer, films in unseen.items()
        for film in films[:10]
    )
    assert read_quality_metrics(spark, tmp_path).hits == hits

    configure({"spark.sql.shuffle.partitions": 3})
    rerun_rows = collect_sorted_rows(
        film_recommendations(spark, open_shop_before(spark, sample, "2024-10-01"))
    )
    assert [row[:3] for row in rerun_rows] == [row[:3] for row in rows]


def test_recommends_all_unseen_films_when_fewer_than_limit(spark, awkward):
    unseen = unseen_by_popularity(awkward)
    assert min(map(len, unseen.values())) < 30 < max(map(len, unseen.values()))
    assert_complete_recommendations(
        collect_sorted_rows(film_recommendations(spark, awkward, places=30)),
        unseen,
        places=30,
    )


def test_recommendations_match_brute_force_top_k(spark):
    rng = np.random.default_rng(0)
    community = np.minimum(rng.integers(40, size=2000), 15)
    popularity = 1 / rng.permutation(np.arange(2, 2002)) ** 0.7
    seen = rng.random((80, 2000)) < popularity * rng.uniform(0.1, 3, (80, 1))
    seen[0], seen[1] = True, np.argsort(np.argsort(-popularity)) < 1900
    degrees = seen.sum(axis=0)
    membership = np.eye(16)[community]
    volume = degrees @ membership
    affinity = (seen @ membership + 3 * volume / volume.sum()) / (
        seen.sum(axis=1, keepdims=True) + 3
    )
    scores = np.where(seen, 0, affinity[:, community] * degrees / volume[community])

    history_df = spark.createDataFrame(
        np.argwhere(seen).tolist(), "customer_id long, film_id long"
    )
    films = np.c_[np.arange(2000), degrees, community].tolist()
    films = spark.createDataFrame(films, "film_id long, links long, community int")
    actual = collect_sorted_rows(
        recommend_films(materialize(history_df), materialize(films), places=10)
    )
    top_scores = -np.sort(-scores)[:, :10]
    assert [row[3] for row in actual] == pytest.approx(
        top_scores[top_scores > 0].tolist()
    )
    assert all(
        scores[customer, film] == pytest.approx(score)
        for customer, _, film, score in actual
    )


def test_weak_communities_are_detected_with_extra_iterations(spark):
    rng = random.Random(0)
    pairs = {
        (customer, 2 * rng.randrange(1500) + (customer + (rng.random() < 0.04)) % 2)
        for customer in range(12_000)
        for _ in range(3)
    }
    edges_df = materialize(
        spark.createDataFrame(sorted(pairs), "customer_id long, film_id long")
    )
    assert propagate_signals(edges_df)[1] > 3
    label_mismatches = [
        (film + community) % 2
        for film, _, community in detect_film_communities(edges_df, 2).collect()
    ]
    assert abs(np.mean(label_mismatches) - 0.5) > 0.45


def test_segments_are_compact_and_converged(spark, sample):
    rows = collect_sorted_rows(customer_segments(spark, sample))
    assert [row[:5] for row in rows] == query(
        sample,
        f"""SELECT customer_id, count(*), count(DISTINCT rental_date::DATE),
                   (SELECT max(rental_date) FROM rental)::DATE - max(rental_date)::DATE,
                   count(*) FILTER (date_sub('day', rental_date, return_date) > rental_duration)
            FROM {KNOWN_RENTALS_SQL} GROUP BY 1 ORDER BY 1""",
    )
    _, rentals, active_days, recency, late_returns, labels = np.array(rows).T
    features = np.c_[
        np.log1p(recency),
        np.log1p(rentals),
        np.log1p(rentals / active_days),
        late_returns / rentals,
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.55 * (features**2).sum()


def test_planted_communities_are_detected_despite_high_degree_customer(spark, tmp_path):
    rng = random.Random(0)
    pairs = [(0, film) for film in range(90)] * 20
    for customer in range(1, 151):
        favourites = rng.sample(range(customer % 3, 90, 3), 12)
        pairs += [(customer, film) for film in [*favourites, *rng.sample(range(90), 2)]]
    shop = write_shop(
        tmp_path,
        rental=[
            (n, at("01-01 10:00"), None, film, customer, 1)
            for n, (customer, film) in enumerate(pairs)
        ],
        renter=[(customer, None, 1) for customer in range(151)],
        inventory=[(film, film) for film in range(90)],
        film=[(film, None, None, None) for film in range(90)],
    )
    members = collect_sorted_rows(
        customer_taste_communities(spark, shop, tmp_path / "target", communities=3)
    )
    assert len(members) == 151 + 90
    label_pairs = {
        (member % 3, community) for _, member, community, _, _ in members[1:]
    }
    assert len(label_pairs) == len({community for _, community in label_pairs}) == 3
    assert read_quality_metrics(spark, tmp_path / "target").modularity > 0.5


def test_audience_metrics_sum_to_daily_totals(spark, awkward):
    grouped_by_day = daily_audience_report(spark, awkward).groupBy("rental_day")
    assert collect_sorted_rows(
        grouped_by_day.sum("rentals", "revenue", "customers")
    ) == query(
        awkward,
        """SELECT rental_date::DATE, count(DISTINCT rental_id), coalesce(sum(amount), 0),
                  count(DISTINCT rental.customer_id)
           FROM rental LEFT JOIN payment USING (rental_id) GROUP BY 1 ORDER BY 1""",
    )


def test_rentals_and_late_returns_are_aggregated_per_audience(spark, tmp_path):
    # Customers 0-3 return films 0-3 after a week; customers 4-6 return films 4-7 just in time.
    rentals = [
        (customer, film, timedelta(7)) for customer in range(4) for film in range(4)
    ]
    rentals += [
        (customer, film, timedelta(4, -1))
        for customer in range(4, 7)
        for film in range(4, 8)
    ]
    rentals.append((None, 0, timedelta(4)))
    noon = at("01-01 12:00")
    shop = write_shop(
        tmp_path,
        rental=[
            (n, noon, noon + duration, film, customer, 1)
            for n, (customer, film, duration) in enumerate(rentals)
        ],
        payment=[
            (1, 0, Decimal(2), 0, noon),
            (2, 0, Decimal(1), 0, noon),
            (3, 16, Decimal(5), 4, noon),
        ],
        renter=[(customer, None, 1) for customer in range(7)],
        inventory=[(film, film) for film in range(8)],
        film=[(film, None, 3, None) for film in range(8)],
    )
    *known_audiences, unknown_audience = collect_sorted_rows(
        daily_audience_report(spark, shop, communities=2)
    )
    assert [row[1] for row in known_audiences] == [0, 1]
    assert sorted(row[2:] for row in known_audiences) == [(12, 5, 3, 0), (16, 3, 4, 16)]
    assert unknown_audience[1:] == (None, 1, 0, 0, 1)


@pytest.mark.parametrize("model", MODELS[:3])
def test_predictions_are_finite_on_edge_case_data(spark, awkward, model):
    rows = collect_sorted_rows(model(spark, awkward, cut_off=date(2024, 3, 1)))
    assert rows and all(0 <= row[-1] < float("inf") for row in rows)


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_empty_input(spark, empty, model):
    assert all(row[-1] == 0 for row in collect_sorted_rows(model(spark, empty)))


@pytest.mark.parametrize(("rentals", "customers"), [(1, 1), (6, 2)])
def test_fewer_customers_than_segments(spark, tmp_path, rentals, customers):
    shop = write_shop(tmp_path, TINY_TABLES, rental=TINY_TABLES["rental"][:rentals])
    assert {
        row[-1] for row in collect_sorted_rows(customer_segments(spark, shop))
    } == set(range(customers))
