"""The 24-column daily report.

Summaries with the same join path are computed together, so all ten take five passes over the
rentals. Each pass returns one row per day with one struct column per summary, which is null on
days that the summary has no data for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.numbers import coalesce_zero, sum_where, sums, whole_percentage
from reeltally.operators.frames import conform_to_schema
from reeltally.operators.ranking import top_label
from reeltally.plans.lookups import (
    with_rental_date_columns,
    is_active,
    with_city,
    with_film,
)
from reeltally.plans.rankings import label_counts
from reeltally.plans.returns import (
    RETURN_TOTAL_COLUMNS,
    duration_columns,
    return_totals,
)
from reeltally.plans.summaries import (
    RANKING_METRICS,
    MULTI_FILM_CUSTOMERS,
    activity_columns,
    daily_revenue,
    daily_top_staff,
    daily_ranking_metric,
    several_films,
    with_rental_change,
)
from reeltally.sources.shop import Shop, Source, open_shop

# The output columns, in order. Downstream consumers depend on these names.
REPORT_SCHEMA = f"""
    rental_day date,
    total_rentals bigint,
    rental_difference bigint,
    total_revenue decimal(22,2),
    max_paid_amount decimal(12,2),
    min_paid_amount decimal(12,2),
    avg_rental_duration decimal(12,2),
    returned_on_time bigint,
    late_returns bigint,
    percentage_late_returns bigint,
    most_rented_category string,
    total_rentals_per_cat bigint,
    least_rented_category string,
    total_rentals_per_least_cat bigint,
    most_rented_movie string,
    city_with_most_customers string,
    most_rented_rating string,
    rentals_per_rating bigint,
    total_customers bigint,
    total_active_customers bigint,
    active_customers_perc decimal(5,2),
    {MULTI_FILM_CUSTOMERS} bigint,
    best_staff_name string,
    best_staff_rental_count bigint
"""

# Nulls cascade in this order: if a summary is missing for a day, all later ones are null too.
SUMMARY_ORDER = (
    "revenue",
    "duration",
    "top_category",
    "bottom_category",
    "top_film",
    "top_city",
    "top_rating",
    "customers",
    "top_staff",
    "multi_film",
)


def summary_as_struct(summary: DataFrame, name: str) -> DataFrame:
    """Keep ``rental_day`` and pack the remaining columns into a struct column ``name``."""
    metric_cols = [column for column in summary.columns if column != "rental_day"]
    return summary.select("rental_day", F.struct(*metric_cols).alias(name))


def _top_label_struct(name: str, condition: Column) -> Column:
    """Aggregate a ranking metric's columns into a struct, null if no row matches ``condition``."""
    metric = RANKING_METRICS[name]
    top_entry = top_label("label", "rentals", fewest=metric.fewest, among=condition)
    return F.when(F.isnotnull(top_entry), F.struct(*metric.columns(top_entry))).alias(
        name
    )


def _build_payment_summaries(spark: SparkSession, shop: Shop) -> DataFrame:
    return summary_as_struct(with_rental_change(daily_revenue(spark, shop)), "revenue")


def _build_staff_summary(spark: SparkSession, shop: Shop) -> DataFrame:
    return summary_as_struct(daily_top_staff(spark, shop), "top_staff")


def _build_title_summary(spark: SparkSession, shop: Shop) -> DataFrame:
    """Rank titles separately: with nearly one group per rental, they would slow a shared pass."""
    return summary_as_struct(
        daily_ranking_metric(shop, RANKING_METRICS["top_film"]), "top_film"
    )


def _build_catalogue_summaries(spark: SparkSession, shop: Shop) -> DataFrame:
    is_category, is_rating = (
        F.col("ranking") == name for name in ("category", "rating")
    )
    # Each rental of a known film has exactly one rating, so summing over ratings gives daily totals.
    totals = [
        sum_where(is_rating, name).alias(name)
        for name in ("rentals", *RETURN_TOTAL_COLUMNS)
    ]
    by_day = (
        label_counts(shop, ["category", "rating"], return_totals())
        .groupBy("rental_day")
        .agg(
            _top_label_struct("top_category", is_category),
            _top_label_struct("bottom_category", is_category),
            _top_label_struct("top_rating", is_rating),
            *totals,
        )
    )
    duration = F.when(F.col("rentals") > 0, F.struct(*duration_columns())).alias(
        "duration"
    )
    return by_day.select(
        "rental_day", duration, "top_category", "bottom_category", "top_rating"
    )


def _build_customer_summaries(spark: SparkSession, shop: Shop) -> DataFrame:
    by_city = (
        with_film(with_rental_date_columns(shop.rental), shop, "left")
        .groupBy("rental_day", "customer_id")
        .agg(F.count("*").alias("rentals"), several_films())
        .transform(with_city, shop, "left")
        .where("has_customer")
        .groupBy("rental_day", "has_city", F.col("city").alias("label"))
        .agg(
            F.sum("rentals").alias("rentals"),
            sum_where(is_active(), "rentals").alias("active_rentals"),
            F.count_if("several_films").alias(MULTI_FILM_CUSTOMERS),
        )
    )
    by_day = by_city.groupBy("rental_day").agg(
        _top_label_struct("top_city", F.col("has_city")),
        *sums("rentals", "active_rentals", MULTI_FILM_CUSTOMERS),
    )
    return by_day.select(
        "rental_day",
        "top_city",
        F.struct(*activity_columns()).alias("customers"),
        F.when(F.col(MULTI_FILM_CUSTOMERS) > 0, F.struct(MULTI_FILM_CUSTOMERS)).alias(
            "multi_film"
        ),
    )


class AggregationPass(NamedTuple):
    """One pass over the rentals and the summaries that it produces."""

    build: Callable[[SparkSession, Shop], DataFrame]
    summaries: tuple[str, ...]


AGGREGATION_PASSES = (
    AggregationPass(_build_payment_summaries, ("revenue",)),
    AggregationPass(
        _build_catalogue_summaries,
        ("duration", "top_category", "bottom_category", "top_rating"),
    ),
    AggregationPass(_build_title_summary, ("top_film",)),
    AggregationPass(_build_customer_summaries, ("top_city", "customers", "multi_film")),
    AggregationPass(_build_staff_summary, ("top_staff",)),
)


def daily_report(spark: SparkSession, source: Source) -> DataFrame:
    """Build the daily revenue, returns, catalogue, customer and staff report without writing it."""
    shop = open_shop(spark, source)
    return assemble_report(
        agg_pass.build(spark, shop) for agg_pass in AGGREGATION_PASSES
    )


def assemble_report(summary_dfs: Iterable[DataFrame]) -> DataFrame:
    """Join DataFrames holding all ten summary structs into the report. Revenue must come first."""
    joined = reduce(lambda acc, df: acc.join(df, "rental_day", "left"), summary_dfs)

    all_present, masked_summaries = F.lit(True), {}
    for name in SUMMARY_ORDER:
        all_present &= F.isnotnull(name)
        masked_summaries[name] = F.when(all_present, F.col(name))

    late_percentage = whole_percentage(
        F.col("duration.late_returns"), F.col("duration.total_rentals")
    )
    report = joined.withColumns(masked_summaries).select(
        "rental_day",
        "revenue.*",
        "duration.avg_rental_duration",
        "duration.returned_on_time",
        "duration.late_returns",
        late_percentage.alias("percentage_late_returns"),
        "top_category.*",
        "bottom_category.*",
        "top_film.most_rented_movie",
        "top_city.city_with_most_customers",
        "top_rating.*",
        "customers.total_customers",
        "customers.total_active_customers",
        F.col("customers.active_customers_percentage").alias("active_customers_perc"),
        coalesce_zero(f"multi_film.{MULTI_FILM_CUSTOMERS}").alias(MULTI_FILM_CUSTOMERS),
        "top_staff.*",
    )
    return conform_to_schema(report, REPORT_SCHEMA)
