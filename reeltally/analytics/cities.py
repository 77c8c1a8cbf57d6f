"""Reports by customer home city, grouped by id because city names may not be unique."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.functions.numbers import to_money, coalesce_zero, sum_where, sums
from reeltally.functions.times import day_of, month_start
from reeltally.operators.calendar import (
    change_from_previous,
    date_range,
    calendar_window,
)
from reeltally.operators.frames import count_rows, for_each
from reeltally.operators.ranking import top_label
from reeltally.plans.lookups import (
    film_rentals,
    rentals_with_payments,
    with_city,
    with_film,
)
from reeltally.plans.returns import (
    RETURN_TOTAL_COLUMNS,
    is_late,
    mean_days_held,
    return_totals,
)
from reeltally.sources.shop import Source, open_shop


def city_daily_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report daily rentals, change, revenue, customers, late returns and top title per city."""
    shop = open_shop(spark, source)
    keys = ["city_id", "rental_day"]
    customer_keys = [*keys, "customer_id"]
    title_keys = [*keys, "has_film", "title"]
    is_customer_row = F.isnotnull("customer_id")
    daily_totals = (
        rentals_with_payments(shop)
        .transform(with_city, shop)
        .transform(with_film, shop, "left")
        .groupingSets([customer_keys, title_keys], *customer_keys, "has_film", "title")
        .agg(
            F.count("*").alias("rentals"),
            *sums("revenue"),
            F.count_if(is_late()).alias("late"),
        )
        .groupBy(*keys)
        .agg(
            sum_where(is_customer_row, "rentals").alias("rentals"),
            sum_where(is_customer_row, "revenue").alias("revenue"),
            sum_where(is_customer_row, "late").alias("late_returns"),
            F.count("customer_id").alias("customers"),
            top_label("title", "rentals", among=F.col("has_film"))["title"].alias(
                "most_rented_movie"
            ),
        )
    )
    difference = change_from_previous(
        "rentals", calendar_window("rental_day", ["city_id"])
    )
    return daily_totals.join(shop.city, "city_id").select(
        *keys,
        "city",
        "rentals",
        to_money("revenue").alias("revenue"),
        difference.alias("rental_difference"),
        "customers",
        "late_returns",
        "most_rented_movie",
    )


def late_returns_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate return metrics by month, rating and city, including all subtotals.

    ``rolled_up`` is the grouping id bitmask (month = 4, rating = 2, city = 1), which distinguishes
    subtotals from null values. Rentals are pre-aggregated so the cube expands only grouped rows.
    """
    shop = open_shop(spark, source)
    dimensions = ["month_start", "rating", "city_id"]
    return (
        film_rentals(shop)
        .transform(with_city, shop, "left")
        .groupBy(month_start("rental_day"), "rating", "city_id")
        .agg(F.count("*").alias("rentals"), *return_totals())
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *sums("rentals", *RETURN_TOTAL_COLUMNS),
        )
        .select(
            "rolled_up",
            *dimensions,
            "rentals",
            (F.col("rentals") - F.col("returned")).alias("unreturned"),
            "returned_early",
            "returned_on_time",
            "late_returns",
            mean_days_held(),
        )
    )


def unusual_city_days(
    spark: SparkSession, source: Source, threshold: float = 4.0
) -> DataFrame:
    """Find days when a city's rental count is an outlier relative to its median for that weekday.

    The score is scaled by the median absolute deviation, floored at 1, so that outliers such as
    outages and promotions do not inflate the spread. Days without rentals count as 0.
    """
    shop = open_shop(spark, source)
    keys = ["city_id", "calendar_day"]
    rentals = shop.rental.withColumn("calendar_day", day_of("rental_date"))
    counts = count_rows(with_city(rentals, shop), keys, "rentals")
    date_span = rentals.agg(
        date_range(F.min("calendar_day"), F.max("calendar_day")).alias("days")
    )
    calendar = date_span.select(F.explode("days").alias("calendar_day"))

    weekday_window = Window.partitionBy("city_id", F.weekday("calendar_day"))
    deviation = F.col("rentals") - F.col("usual_rentals")
    return (
        for_each(shop.city.select("city_id"), calendar)
        .join(counts, keys, "left")
        .withColumn("rentals", coalesce_zero("rentals"))
        .withColumn("usual_rentals", F.median("rentals").over(weekday_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(weekday_window))
        .withColumn("score", deviation / F.greatest("spread", F.lit(1.0)))
        .where(F.abs("score") > threshold)
    )
