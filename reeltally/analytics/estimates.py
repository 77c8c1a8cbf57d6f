"""Estimates from Spark's mergeable sketches, which shuffle kilobytes per group instead of ids."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.functions.numbers import sums
from reeltally.functions.times import month_start, full_seconds_between
from reeltally.operators.calendar import expand_to_periods
from reeltally.plans.lookups import (
    with_rental_date_columns,
    film_rentals,
    rentals_by_category,
)
from reeltally.sources.scratch import Target, resolve_target_folder
from reeltally.sources.shop import Source, open_shop
from reeltally.sources.tables import StoredTable

# 2**14 entries give a standard error of about 0.8% in distinct counts.
_SKETCH_LG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# The error in a frequent film's count is at most 3.5 / 4096 (0.09%) of the month's rentals.
_MAX_TRACKED_FILMS = 4_096
_MIN_FREQUENT_SHARE = 0.009


def approx_distinct_customers(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Estimate distinct customers by day, week, month and overall.

    Writes one HLL sketch per day to ``customer_sketches`` and merges them for longer periods.
    """
    daily_sketches = (
        with_rental_date_columns(open_shop(spark, source).rental)
        .where(F.isnotnull("customer_id"))
        .groupBy("rental_day")
        .agg(
            F.count("*").alias("rentals"),
            F.hll_sketch_agg("customer_id", _SKETCH_LG_K).alias("customers"),
        )
    )
    table = StoredTable(
        resolve_target_folder(spark, target) / "customer_sketches", ["rental_day"]
    )
    return estimate_customers_by_period(
        table.replace(daily_sketches), ["day", "week", "month", "all"]
    )


def estimate_customers_by_period(
    sketches: DataFrame, grains: Sequence[str]
) -> DataFrame:
    """Estimate distinct customers from any subset of daily sketches without rescanning rentals."""
    approx_customers = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return (
        expand_to_periods(sketches, "rental_day", grains)
        .groupBy("grain", "period_start")
        .agg(*sums("rentals"), approx_customers.alias("approx_customers"))
    )


def approx_hold_time_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p50, p90 and p99 hold time in seconds, by month and allowed rental duration."""
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    hold_seconds = full_seconds_between("rental_date", "return_date")
    estimates = F.percentile_approx(
        hold_seconds, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        film_rentals(open_shop(spark, source))
        .where("return_date >= rental_date")
        .groupBy(month_start("rental_day"), "rental_duration")
        .agg(
            F.count("*").alias("returned"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def approx_frequent_films(spark: SparkSession, source: Source) -> DataFrame:
    """Return estimated rental counts for all films with at least 1% of a month's rentals.

    The threshold is 0.9% to allow for sketch error. Films below 0.8% are never returned.
    """
    shop = open_shop(spark, source)
    top_k = F.lit(math.ceil(1 / _MIN_FREQUENT_SHARE) * 2)
    top_films = F.call_function(
        "approx_top_k", F.col("film_id"), top_k, F.lit(_MAX_TRACKED_FILMS)
    )
    exploded_films = F.inline("leaders").alias("film_id", "approx_rentals")
    return (
        with_rental_date_columns(shop.rental)
        .join(shop.inventory.where(F.isnotnull("film_id")), "inventory_id")
        .groupBy(month_start("rental_day"))
        .agg(top_films.alias("leaders"), F.count("*").alias("month_rentals"))
        .select("month_start", exploded_films, "month_rentals")
        .where(F.col("approx_rentals") >= _MIN_FREQUENT_SHARE * F.col("month_rentals"))
    )


def approx_category_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the customer union and intersection sizes for each pair of categories.

    Rentals are aggregated into one theta sketch per category. Only the sketches are compared, so
    the number of comparisons does not grow with rental volume.
    """
    shop = open_shop(spark, source)
    sketches = (
        rentals_by_category(shop)
        .where(F.isnotnull("customer_id"))
        .groupBy("category_id")
        .agg(F.theta_sketch_agg("customer_id", _SKETCH_LG_K).alias("audience"))
    )
    following_window = Window.orderBy("category_a").rowsBetween(
        1, Window.unboundedFollowing
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("audience_a", "audience_b", _SKETCH_LG_K)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("audience_a", "audience_b")
    )
    return (
        sketches.toDF("category_a", "audience_a")
        .withColumn("category_b", F.collect_list("category_a").over(following_window))
        .withColumn("category_b", F.explode("category_b"))
        .join(sketches.toDF("category_b", "audience_b"), "category_b")
        .select(
            "category_a",
            "category_b",
            union_size.alias("approx_either"),
            F.least(intersection_size, union_size).alias("approx_both"),
        )
    )
