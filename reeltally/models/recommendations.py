"""Film recommendations based on taste communities.

A film's score for a customer is the customer's affinity to the film's community times the film's
share of that community's links. All customers therefore rank a community's films in the same order,
so the exact top-k is found by scoring only the top of each ranking instead of the full catalogue.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.functions.numbers import coalesce_zero
from reeltally.functions.times import start_of_day
from reeltally.models.learning import quality_table, result_table
from reeltally.models.tastes import (
    COMMUNITIES,
    community_sizes,
    detect_film_communities,
    build_customer_film_links,
)
from reeltally.operators.frames import for_each
from reeltally.operators.narrowing import with_keys_of
from reeltally.operators.ordered import OrderedGroups, sum_before
from reeltally.operators.ranking import top_per_group
from reeltally.plans.lookups import film_rentals
from reeltally.sources.scratch import Target, materialize, resolve_target_folder
from reeltally.sources.shop import Source, open_shop

# Pseudo-count of films that smooths each customer's affinities towards the global average.
_PREFERENCE_PRIOR_FILMS = 3
_FIRST_PAGE_FILMS = 16
_BROADCAST_PAGES = 6


def film_recommendations(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    cut_off: date = date(2024, 10, 1),
    places: int = 10,
) -> DataFrame:
    """Recommend films each customer had not rented by ``cut_off``, training on earlier rentals.

    The stored metrics count the recommended films that the customer went on to rent.
    """
    shop = open_shop(spark, source)
    folder = resolve_target_folder(spark, target) / "recommendations"
    is_training = F.col("rental_date") < start_of_day(cut_off)
    history = build_customer_film_links(
        shop.with_tables(rental=shop.rental.where(is_training))
    )
    films = detect_film_communities(history, COMMUNITIES)
    recommendations = result_table(folder).replace(
        recommend_films(history, films, places)
    )

    join_keys = ["customer_id", "film_id"]
    holdout = (
        film_rentals(shop)
        .where(~is_training)
        .select(*join_keys, F.lit(1).alias("hit"))
        .distinct()
    )
    labelled = recommendations.join(holdout, join_keys, "left")
    metrics = labelled.agg(F.count("*").alias("listed"), F.count("hit").alias("hits"))
    quality_table(folder).replace(metrics)
    return recommendations


def recommend_films(history: DataFrame, films: DataFrame, places: int) -> DataFrame:
    """Return up to ``places`` top-scoring unseen ``films`` for each customer in ``history``."""
    sortable = films.withColumn("shortfall", -F.col("links"))
    by_popularity = OrderedGroups(sortable, ["community"], ["shortfall", "film_id"])
    ranked = by_popularity.fold(sortable, position=sum_before(F.lit(1)))
    ranked = materialize(ranked.withColumn("page", _page(F.col("position"))))
    candidate_pages = materialize(
        _select_candidate_pages(_compute_affinities(history, ranked), ranked, places)
    )

    # Most customers need only the broadcast pages, where seen films are filtered via `seen_first`.
    # Only customers who need later pages require a shuffle to anti-join against their history.
    is_head = _is_first_page()
    join_keys = ["community", "page"]
    head_candidates = candidate_pages.join(
        F.broadcast(ranked.where(is_head)), join_keys
    )
    head_candidates = _score_candidates(
        head_candidates.where(~F.array_contains("seen_first", F.col("film_id")))
    )
    tail_candidates = _score_candidates(
        candidate_pages.join(ranked.where(~is_head), join_keys)
    )
    seen_films = with_keys_of(history, candidate_pages.where(~is_head), "customer_id")
    candidates = head_candidates.union(
        tail_candidates.join(seen_films, ["customer_id", "film_id"], "anti")
    )
    top_films = top_per_group(
        candidates, ["customer_id"], [F.desc("score"), "film_id"], places
    )
    return top_films.select("customer_id", "place", "film_id", "score")


def _score_candidates(candidates: DataFrame) -> DataFrame:
    """Add a ``score`` to ``candidates`` and prune those that cannot reach the customer's top-k."""
    scored = candidates.withColumn("score", _recommendation_score("links"))
    eligible = scored.where("position < depth and score >= assured")
    return eligible.select("customer_id", "film_id", "score")


def _recommendation_score(links_col: str) -> Column:
    return F.col("affinity") * F.col(links_col) / F.col("volume")


def _page(position: Column) -> Column:
    """Return the page of ``position``. Page sizes double, so even heavy renters need few pages."""
    return F.floor(F.log2(position / _FIRST_PAGE_FILMS + 1))


def _is_first_page() -> Column:
    """Check whether the page is broadcast. These pages hold about 1,000 films per community."""
    return F.col("page") < _BROADCAST_PAGES


def _compute_affinities(history: DataFrame, ranked: DataFrame) -> DataFrame:
    """Compute each customer's ``affinity`` and number of films ``seen`` for each community.

    ``seen_first`` lists the seen films on the community's broadcast pages. Rows for communities
    that a customer has never rented from are added only after the last shuffle.
    """
    seen_head_films = F.collect_list(F.when(_is_first_page(), F.col("film_id")))
    community_entry = F.when(
        F.isnotnull("community"), F.struct("community", F.struct("seen", "seen_first"))
    )
    community_stats = F.try_element_at("visits", F.col("community"))
    smoothed_count = F.col("seen") + _PREFERENCE_PRIOR_FILMS * F.col("market_share")
    return (
        history.join(ranked, "film_id", "left")
        .groupBy("customer_id", "community")
        .agg(F.count("*").alias("seen"), seen_head_films.alias("seen_first"))
        .groupBy("customer_id")
        .agg(
            F.sum("seen").alias("films"),
            F.map_from_entries(F.collect_list(community_entry)).alias("visits"),
        )
        .transform(for_each, ranked.select("community"))
        .join(F.broadcast(community_sizes(ranked)), "community")
        .withColumn("seen", coalesce_zero(community_stats["seen"]))
        .withColumn("seen_first", F.coalesce(community_stats["seen_first"], F.array()))
        .withColumn(
            "affinity", smoothed_count / (F.col("films") + _PREFERENCE_PRIOR_FILMS)
        )
    )


def _select_candidate_pages(
    affinities: DataFrame, ranked: DataFrame, places: int
) -> DataFrame:
    """Select the pages, across all communities, that can contain each customer's top-k films.

    A ranking read down to ``depth`` (films seen plus ``places``) contains enough unseen films. Their
    lowest score gives the lower bound ``assured``, and pages with a lower maximum score are pruned.
    """
    link_bounds = F.max("links").alias("most"), F.min("links").alias("fewest")
    page_stats = F.broadcast(ranked.groupBy("community", "page").agg(*link_bounds))
    last_page = _page(F.col("depth") - 1)
    covers_depth = (F.col("page") == last_page) & (F.col("depth") <= F.col("members"))
    lower_bound = F.max(F.when(covers_depth, _recommendation_score("fewest"))).over(
        Window.partitionBy("customer_id")
    )
    scoring_cols = "depth", "affinity", "volume", "assured", "seen_first"
    return (
        affinities.withColumn("depth", F.col("seen") + places)
        .join(page_stats, "community")
        .where(F.col("page") <= last_page)
        .withColumn("assured", coalesce_zero(lower_bound))
        .where(_recommendation_score("most") >= F.col("assured"))
        .select("customer_id", "community", "page", *scoring_cols)
    )
