"""Film and category demand reports, grouped by id because names may not be unique."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.functions.numbers import to_money, coalesce_zero, sums
from reeltally.functions.times import week_start
from reeltally.operators.calendar import calendar_window
from reeltally.operators.frames import count_rows, for_each, global_aggregate
from reeltally.operators.ordered import OrderedGroups, sum_before
from reeltally.operators.ranking import top_per_group
from reeltally.plans.lookups import (
    with_rental_date_columns,
    film_rentals,
    rentals_by_category,
    rentals_with_payments,
)
from reeltally.sources.scratch import materialize
from reeltally.sources.shop import Shop, Source, open_shop


def count_daily_category_rentals(shop: Shop, days: DataFrame) -> DataFrame:
    """Count distinct rentals per category for each ``rental_day`` in ``days``, defaulting to 0."""
    keys = ["rental_day", "category_id"]
    counts = count_rows(rentals_by_category(shop), keys, "rentals")
    grid = for_each(shop.category, days).join(counts, keys, "left")
    return grid.withColumn("rentals", coalesce_zero("rentals"))


def category_daily_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return rental count, share and rank per category and rental day, including zero counts."""
    shop = open_shop(spark, source)
    day_window = Window.partitionBy("rental_day")
    return count_daily_category_rentals(
        shop, with_rental_date_columns(shop.rental).select("rental_day")
    ).withColumns(
        {
            "share": F.try_divide("rentals", F.sum("rentals").over(day_window)),
            "day_rank": F.rank()
            .over(day_window.orderBy(F.desc("rentals")))
            .cast("bigint"),
        }
    )


def weekly_film_chart(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Return each week's most rented films, with prior-week rank and consecutive weeks charted.

    To avoid sorting entire weeks, the prior-week rank is 1 plus the count of higher-ranked films.
    Each broadcast holds at most ``places`` rows per calendar week.
    """
    shop = open_shop(spark, source)
    keys = ["week_start", "film_id"]
    rentals = film_rentals(shop).select(week_start("rental_day"), "film_id")
    counts = materialize(count_rows(rentals, keys, "rentals"))
    rank_order = [F.desc("rentals"), "film_id"]
    chart = materialize(top_per_group(counts, ["week_start"], rank_order, places))

    sort_key = F.struct((-F.col("rentals")).alias("shortfall"), "film_id")
    next_week = (F.col("week_start") + 7).alias("week_start")
    previous_week = counts.select(next_week, "film_id", sort_key.alias("standing"))
    charted_films = previous_week.join(F.broadcast(chart), keys, "semi")
    previous_ranks = count_rows(
        previous_week.select("week_start", F.col("standing").alias("rival"))
        .join(F.broadcast(charted_films), "week_start")
        .where("rival <= standing"),
        keys,
        "previous_place",
    )

    # Gaps and islands: week_start - 7 * row_number is constant across consecutive weeks.
    row_number = F.row_number().over(calendar_window("week_start", ["film_id"]))
    streaks = chart.withColumn("run", F.col("week_start") - row_number * 7)
    streak_length = F.count("*").over(calendar_window("week_start", ["film_id", "run"]))
    entries = streaks.withColumn("weeks_running", streak_length).join(
        F.broadcast(previous_ranks), keys, "left"
    )
    return shop.film.join(F.broadcast(entries), "film_id").select(
        "week_start",
        F.col("place").cast("bigint"),
        "film_id",
        "title",
        "rentals",
        "previous_place",
        "weeks_running",
    )


def daily_film_movers(
    spark: SparkSession, source: Source, places: int = 3
) -> DataFrame:
    """Return each day's films with the largest absolute change in rental count.

    Each day is compared with the previous day that had rentals. Only the list of days is broadcast.
    """
    shop = open_shop(spark, source)
    day_window = calendar_window("rental_day")
    days = (
        with_rental_date_columns(shop.rental)
        .select("rental_day")
        .distinct()
        .withColumn("before", F.lag("rental_day").over(day_window))
        .withColumn("after", F.lead("rental_day").over(day_window))
    )
    # Each rental counts toward its own day and toward the next rental day's baseline.
    day_pairs = [
        F.struct(F.col(day_col).alias("day"), F.col(baseline_col).alias("compared_day"))
        for day_col, baseline_col in [("rental_day", "before"), ("after", "rental_day")]
    ]
    changes = (
        film_rentals(shop)
        .select("rental_day", "film_id")
        .join(F.broadcast(days), "rental_day")
        .select("film_id", "rental_day", F.inline(F.array(*day_pairs)))
        .where("day is not null and compared_day is not null")
        .groupBy("day", "compared_day", "film_id")
        .agg(
            F.count_if(F.col("rental_day") == F.col("day")).alias("rentals"),
            F.count_if(F.col("rental_day") != F.col("day")).alias("previous_rentals"),
        )
        .withColumn("difference", F.col("rentals") - F.col("previous_rentals"))
        .where("difference != 0")
    )
    return top_per_group(
        changes, ["day"], [F.abs("difference").desc(), "film_id"], places
    ).select(
        F.col("day").alias("rental_day"),
        F.col("place").cast("bigint"),
        "compared_day",
        "film_id",
        "rentals",
        "previous_rentals",
        "difference",
    )


def film_revenue_pareto(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all films by revenue, with cumulative revenue and its share of the total."""
    shop = open_shop(spark, source)
    inventory_totals = (
        rentals_with_payments(shop)
        .groupBy("inventory_id")
        .agg(F.count("*").alias("rentals"), *sums("revenue"))
    )
    film_totals = (
        shop.inventory.join(inventory_totals, "inventory_id", "left")
        .groupBy("film_id")
        .agg(F.count("*").alias("copies"), *sums("rentals", "revenue"))
    )
    films = materialize(
        shop.film.join(film_totals, "film_id", "left").select(
            "film_id",
            coalesce_zero("copies").alias("copies"),
            coalesce_zero("rentals").alias("rentals"),
            to_money("revenue").alias("revenue"),
        )
    )
    with_sort_key = films.withColumn("shortfall", -F.col("revenue"))
    ranked = OrderedGroups(with_sort_key, [], ["shortfall", "film_id"]).fold(
        with_sort_key,
        films_ahead=sum_before(F.lit(1)),
        revenue_ahead=sum_before(F.col("revenue")),
    )
    running_revenue = F.col("revenue_ahead") + F.col("revenue")
    total_revenue = global_aggregate(films, F.sum("revenue").cast("double"))
    return ranked.select(
        *films.columns,
        (F.col("films_ahead") + 1).alias("place"),
        to_money(running_revenue).alias("running_revenue"),
        F.try_divide(running_revenue.cast("double"), total_revenue).alias(
            "running_share"
        ),
    )
