"""Standalone plans for the report's daily summaries, each reading only the tables it needs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.numbers import (
    to_money,
    coalesce_zero,
    percentage,
    whole_percentage,
)
from reeltally.operators.calendar import change_from_previous, calendar_window
from reeltally.operators.frames import count_rows, union_all
from reeltally.operators.ranking import top_label
from reeltally.plans.lookups import (
    with_rental_date_columns,
    film_rentals,
    is_active,
    filter_known_customers,
    rentals_with_payments,
    staff_names,
)
from reeltally.plans.rankings import label_counts
from reeltally.plans.returns import duration_columns, return_totals
from reeltally.sources.shop import Shop, Source, open_shop

MULTI_FILM_CUSTOMERS = "total_customers_renting_more_than_one_movie_per_day"


class RankingMetric(NamedTuple):
    """A daily top or bottom ranking metric and its output column names."""

    ranking: str
    label_column: str
    count_column: str
    fewest: bool = False

    @property
    def end(self) -> str:
        """The name of the :func:`top_and_bottom_labels` column that holds this metric."""
        return "fewest" if self.fewest else "most"

    def columns(self, top_entry: Column) -> list[Column]:
        """Return the output columns from a struct with the selected ``label`` and ``rentals``."""
        return [
            top_entry["label"].alias(self.label_column),
            top_entry["rentals"].alias(self.count_column),
        ]


RANKING_METRICS = {
    "top_category": RankingMetric(
        "category", "most_rented_category", "total_rentals_per_cat"
    ),
    "bottom_category": RankingMetric(
        "category", "least_rented_category", "total_rentals_per_least_cat", fewest=True
    ),
    "top_film": RankingMetric("film", "most_rented_movie", "total_rentals_per_movie"),
    "top_rating": RankingMetric("rating", "most_rented_rating", "rentals_per_rating"),
    "top_city": RankingMetric("city", "city_with_most_customers", "total_customers"),
    "top_staff": RankingMetric("staff", "best_staff_name", "best_staff_rental_count"),
}


def several_films() -> Column:
    """Check whether a group has at least two distinct films, without collecting them in a set."""
    return (F.min("film_id") < F.max("film_id")).alias("several_films")


def activity_columns() -> list[Column]:
    """Return the customer output columns, derived from ``rentals`` and ``active_rentals``."""
    rentals = F.col("rentals")
    active_rentals = F.col("active_rentals")
    return [
        rentals.alias("total_customers"),
        active_rentals.alias("total_active_customers"),
        percentage(active_rentals, rentals).alias("active_customers_percentage"),
    ]


def with_rental_change(daily_totals: DataFrame) -> DataFrame:
    """Add ``previous_day`` (the lagged ``total_rentals``) and ``rental_difference``."""
    day_window = calendar_window("rental_day")
    return daily_totals.withColumns(
        {
            "previous_day": F.lag("total_rentals", 1, 0).over(day_window),
            "rental_difference": change_from_previous("total_rentals", day_window),
        }
    )


def daily_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rental count, revenue, and maximum and minimum payment for each rental day.

    Payments are attributed to the rental day. A rental counts once per payment, or once if unpaid.
    """
    return (
        rentals_with_payments(open_shop(spark, source))
        .groupBy("rental_day")
        .agg(
            F.sum(F.coalesce("payments", F.lit(1))).alias("total_rentals"),
            to_money(F.sum("revenue")).alias("total_revenue"),
            coalesce_zero(F.max("max_paid")).alias("max_paid_amount"),
            coalesce_zero(F.min("min_paid")).alias("min_paid_amount"),
        )
    )


def daily_rental_change(spark: SparkSession, source: Source) -> DataFrame:
    """Return each day's change in rental count from the previous day with rentals."""
    return with_rental_change(
        daily_revenue(spark, source).select("rental_day", "total_rentals")
    )


def daily_duration_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean duration and counts of exactly on-time and late returns per rental day."""
    return (
        film_rentals(open_shop(spark, source))
        .groupBy("rental_day")
        .agg(F.count("*").alias("rentals"), *return_totals())
        .select("rental_day", *duration_columns())
    )


def daily_late_percentage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute late returns as an integer percentage of daily rentals, including unreturned ones."""
    late_percentage = whole_percentage(F.col("late_returns"), F.col("total_rentals"))
    duration_stats = daily_duration_stats(spark, source)
    return duration_stats.select(
        "rental_day", late_percentage.alias("percentage_late_returns")
    )


def daily_top_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return each day's most rented category. A rental counts once per film-category link."""
    return daily_ranking_metric(
        open_shop(spark, source), RANKING_METRICS["top_category"]
    )


def daily_bottom_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return each day's least rented category, among those with at least one rental."""
    return daily_ranking_metric(
        open_shop(spark, source), RANKING_METRICS["bottom_category"]
    )


def daily_top_film(spark: SparkSession, source: Source) -> DataFrame:
    """Return each day's most rented title."""
    metric = RANKING_METRICS["top_film"]
    return daily_ranking_metric(open_shop(spark, source), metric).drop(
        metric.count_column
    )


def daily_top_rating(spark: SparkSession, source: Source) -> DataFrame:
    """Return each day's most rented age rating. Unrated films are ranked as their own group."""
    return daily_ranking_metric(open_shop(spark, source), RANKING_METRICS["top_rating"])


def daily_top_city(spark: SparkSession, source: Source) -> DataFrame:
    """Return each day's top customer city by rentals; ``total_customers`` counts those rentals."""
    return daily_ranking_metric(open_shop(spark, source), RANKING_METRICS["top_city"])


def daily_top_staff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the staff member who handled the most rentals on each day.

    If any staff have no rentals at all, an extra row with a null ``rental_day`` holds the one
    whose name sorts first.
    """
    shop = open_shop(spark, source)
    metric = RANKING_METRICS["top_staff"]
    staff_without_rentals = (
        staff_names(shop)
        .join(shop.rental.select("staff_id").distinct(), "staff_id", "anti")
        .agg(
            F.min("staff_name").alias(metric.label_column),
            F.lit(0).alias(metric.count_column),
        )
        .where(F.isnotnull(metric.label_column))
    )
    return union_all([daily_ranking_metric(shop, metric), staff_without_rentals])


def daily_customer_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily rental counts for known customers and the share from currently active ones."""
    shop = open_shop(spark, source)
    return (
        with_rental_date_columns(shop.rental)
        .join(shop.renter, "customer_id")
        .groupBy("rental_day")
        .agg(
            F.count("*").alias("rentals"),
            F.count_if(is_active()).alias("active_rentals"),
        )
        .select("rental_day", *activity_columns())
    )


def daily_multi_film_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Count customers who rented two or more distinct films per day, omitting days with none."""
    shop = open_shop(spark, source)
    by_customer_day = (
        film_rentals(shop).groupBy("rental_day", "customer_id").agg(several_films())
    )
    multi_film_customers = filter_known_customers(
        by_customer_day.where("several_films"), shop
    )
    return count_rows(multi_film_customers, ["rental_day"], MULTI_FILM_CUSTOMERS)


def daily_ranking_metric(shop: Shop, metric: RankingMetric) -> DataFrame:
    """Return each day's first-ranked label for ``metric``, with its rental count."""
    return (
        label_counts(shop, [metric.ranking])
        .groupBy("rental_day")
        .agg(top_label("label", "rentals", fewest=metric.fewest).alias("won"))
        .select("rental_day", *metric.columns(F.col("won")))
    )
