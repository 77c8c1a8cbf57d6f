"""Audits of the daily rankings: first-place ties and duplicate or inconsistent labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.labels import plain_label
from reeltally.functions.numbers import coalesce_zero
from reeltally.operators.frames import count_rows, union_all
from reeltally.operators.ranking import top_and_bottom_labels
from reeltally.plans.lookups import staff_names
from reeltally.plans.rankings import RANKING_LABEL_COLUMNS, label_counts
from reeltally.plans.summaries import RANKING_METRICS
from reeltally.sources.shop import Source, open_shop


def daily_winner_ties(spark: SparkSession, source: Source) -> DataFrame:
    """Return all labels tied for first place in a daily ranking; the report shows only one."""
    counts = label_counts(open_shop(spark, source), list(RANKING_LABEL_COLUMNS))
    extremes = (
        count_rows(counts, ["rental_day", "ranking", "rentals"], "tied_labels")
        .groupBy("rental_day", "ranking")
        .agg(*top_and_bottom_labels("tied_labels", "rentals"))
    )
    metric_structs = [
        F.when(
            F.col("ranking") == metric.ranking,
            F.struct(F.lit(name).alias("award"), F.col(metric.end).alias("won")),
        )
        for name, metric in RANKING_METRICS.items()
    ]
    ties = (
        extremes.select("rental_day", "ranking", F.inline(F.array(*metric_structs)))
        .select("rental_day", "ranking", "award", "won.rentals", "won.tied_labels")
        .where("tied_labels > 1")
    )
    # Broadcast the ties (at most six rows per day) to avoid shuffling the label counts.
    return counts.join(F.broadcast(ties), ["rental_day", "ranking", "rentals"]).select(
        F.col("award").alias("ranking"), "rental_day", "label", "rentals", "tied_labels"
    )


def shared_label_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count rentals for labels shared by multiple IDs, ignoring case and surrounding spaces."""
    shop = open_shop(spark, source)
    films = _select_labels(shop.film, "film", "film_id", "title")
    categories = _select_labels(shop.category, "category", "category_id", "name")
    cities = _select_labels(shop.city, "city", "city_id", "city")
    staff = _select_labels(staff_names(shop), "staff", "staff_id", "staff_name")
    group_keys = ["dimension", "plain_label"]

    def count_rentals_by(join_key: str, lookup: DataFrame) -> DataFrame:
        return (
            count_rows(shop.rental, [join_key], "rentals")
            .join(lookup, join_key)
            .select(*group_keys, "rentals")
        )

    # Deduplicate so that a film linked to two spellings of a category is not double-counted.
    film_categories = (
        shop.film_category.join(categories, "category_id")
        .select("film_id", *group_keys)
        .distinct()
    )
    address_cities = shop.address.join(cities, "city_id")
    rental_counts = [
        count_rentals_by(
            "inventory_id",
            shop.inventory.join(union_all([films, film_categories]), "film_id"),
        ),
        count_rentals_by("customer_id", shop.renter.join(address_cities, "address_id")),
        count_rentals_by("staff_id", staff),
    ]
    return (
        union_all([films, categories, cities, staff, *rental_counts])
        .groupBy(*group_keys)
        .agg(
            F.count("label").alias("ids"),
            F.count_distinct("label").alias("spellings"),
            coalesce_zero(F.sum("rentals")).alias("rentals"),
        )
        .where("ids > 1")
    )


def _select_labels(
    df: DataFrame, dimension: str, key_col: str, label_col: str
) -> DataFrame:
    return df.where(F.isnotnull(label_col)).select(
        key_col,
        F.lit(dimension).alias("dimension"),
        plain_label(label_col).alias("plain_label"),
        F.col(label_col).alias("label"),
    )
