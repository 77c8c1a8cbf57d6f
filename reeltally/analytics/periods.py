"""Daily KPIs, gap-filled revenue trends, and weekly, monthly and yearly rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.numbers import to_money, coalesce_zero, percentage, sums
from reeltally.functions.times import day_of, month_start, week_start
from reeltally.operators.calendar import fill_gaps, expand_to_periods, calendar_window
from reeltally.operators.frames import join_null_safe, count_rows, union_all
from reeltally.operators.tasks import tasks_for
from reeltally.plans.lookups import (
    customer_accounts,
    with_rental_date_columns,
    film_rentals,
    is_active,
    rentals_with_payments,
    with_film,
)
from reeltally.plans.returns import is_late
from reeltally.sources.schemas import PRIMARY_KEYS
from reeltally.sources.shop import Shop, Source, open_shop

_GRAINS = ("week", "month", "year", "all")
_PERIOD_KEYS = ("grain", "period_start")


def daily_corrected_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the daily report's KPIs with definitions corrected to match their names.

    Each rental and customer counts once, early returns count as on time, the rental difference is
    relative to the previous calendar day, and a missing lookup row does not null unrelated metrics.
    """
    shop = open_shop(spark, source)
    daily_totals = (
        rentals_with_payments(shop)
        .transform(with_film, shop, "left")
        .groupBy("rental_day", "customer_id")
        .agg(
            F.count("*").alias("rentals"),
            F.sum("revenue").alias("revenue"),
            F.count_if(~is_late()).alias("returned_on_time"),
            F.count_if(is_late()).alias("late_returns"),
        )
        .join(customer_accounts(shop), "customer_id", "left")
        .groupBy("rental_day")
        .agg(
            *sums("rentals", "revenue", "returned_on_time", "late_returns"),
            F.count("has_customer").alias("customers"),
            F.count_if(is_active()).alias("active_customers"),
        )
    )
    day_window = calendar_window("rental_day")
    late_returns = F.col("late_returns")
    gap_days = F.datediff("rental_day", F.lag("rental_day").over(day_window))
    previous_rentals = F.when(gap_days == 1, F.lag("rentals").over(day_window)).when(
        gap_days > 1, 0
    )
    return daily_totals.select(
        "rental_day",
        "rentals",
        to_money("revenue").alias("revenue"),
        (F.col("rentals") - previous_rentals).alias("rental_difference"),
        "customers",
        "active_customers",
        "returned_on_time",
        "late_returns",
        percentage(late_returns, late_returns + F.col("returned_on_time")).alias(
            "late_percentage"
        ),
        percentage(F.col("active_customers"), F.col("customers")).alias(
            "active_percentage"
        ),
    )


def calendar_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue per calendar day with 7-day, 28-day, month-to-date and prior-year values."""
    daily_totals = (
        rentals_with_payments(open_shop(spark, source))
        .groupBy(day_of("rental_date").alias("calendar_day"))
        .agg(F.count("*").alias("rentals"), to_money(F.sum("revenue")).alias("revenue"))
    )
    day_window = calendar_window("calendar_day")
    month_window = calendar_window("calendar_day", [F.trunc("calendar_day", "month")])
    return fill_gaps(daily_totals, "calendar_day").withColumns(
        {
            "revenue_7d": to_money(
                F.sum("revenue").over(day_window.rowsBetween(-6, 0))
            ),
            "revenue_28d": to_money(
                F.sum("revenue").over(day_window.rowsBetween(-27, 0))
            ),
            "revenue_month_to_date": to_money(F.sum("revenue").over(month_window)),
            "revenue_year_earlier": F.lag("revenue", 52 * 7).over(day_window),
        }
    )


def period_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up rentals, revenue and exact distinct customer and film counts by period.

    The grains are week, month, year and overall. Rentals are pre-aggregated into segments split at
    week and month boundaries. Every period consists of whole segments, so only those rows are
    expanded to the four grains. Totals, customers and films are aggregated separately so that each
    shuffles only the columns it needs.
    """
    shop = open_shop(spark, source)
    periods = join_null_safe(
        _aggregate_period_totals(shop), _count_period_customers(shop), _PERIOD_KEYS
    )
    return join_null_safe(periods, _count_period_films(shop), _PERIOD_KEYS).select(
        *_PERIOD_KEYS,
        "rentals",
        to_money("revenue").alias("revenue"),
        coalesce_zero("max_paid").alias("max_paid_amount"),
        coalesce_zero("min_paid").alias("min_paid_amount"),
        *(
            coalesce_zero(name).alias(name)
            for name in ("customers", "films", "multi_film_customers")
        ),
    )


def _aggregate_period_totals(shop: Shop) -> DataFrame:
    rentals = rentals_with_payments(shop).withColumn("rentals", F.lit(1))
    # A rental counts once per matching lookup row, so the joins are only needed for duplicate ids.
    if _has_duplicate_ids(shop, "inventory", "film", "renter"):
        rentals = with_film(rentals, shop, "left").join(
            customer_accounts(shop), "customer_id", "left"
        )
    segments = rentals.groupBy(_period_segment_start()).agg(*_rollup_aggregates())
    return (
        expand_to_periods(segments, "piece", _GRAINS)
        .groupBy(*_PERIOD_KEYS)
        .agg(*_rollup_aggregates())
    )


def _count_period_customers(shop: Shop) -> DataFrame:
    segments = (
        with_film(with_rental_date_columns(shop.rental), shop, "left")
        .groupBy(_period_segment_start(), "customer_id")
        .agg(F.min("film_id").alias("low_film"), F.max("film_id").alias("high_film"))
        .repartition(_tasks(shop), "customer_id")
        .join(customer_accounts(shop), "customer_id")
    )
    return (
        expand_to_periods(segments, "piece", _GRAINS)
        .groupBy(*_PERIOD_KEYS, "customer_id")
        .agg((F.min("low_film") < F.max("high_film")).alias("several_films"))
        .groupBy(*_PERIOD_KEYS)
        .agg(
            F.count("*").alias("customers"),
            F.count_if("several_films").alias("multi_film_customers"),
        )
    )


def _count_period_films(shop: Shop) -> DataFrame:
    segments = film_rentals(shop).select(_period_segment_start(), "film_id").distinct()
    # Repartition by film first to avoid shuffling the rows after expanding them to four grains.
    return (
        expand_to_periods(
            segments.repartition(_tasks(shop), "film_id"), "piece", _GRAINS
        )
        .groupBy(*_PERIOD_KEYS)
        .agg(F.count_distinct("film_id").alias("films"))
    )


def _has_duplicate_ids(shop: Shop, *tables: str) -> bool:
    ids = union_all(
        shop.table(name).select(
            F.lit(name).alias("table"), F.col(PRIMARY_KEYS[name]).alias("id")
        )
        for name in tables
    )
    counts = count_rows(
        ids.dropna().repartition(_tasks(shop), "id"), ["table", "id"], "times"
    )
    return counts.where("times > 1").count() > 0


def _tasks(shop: Shop) -> int:
    """Return an explicit shuffle partition count.

    Spark would otherwise coalesce these narrow rows into a few partitions with large hash tables.
    """
    shuffle_partitions = int(
        shop.rental.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(shuffle_partitions, tasks_for(shop.rental))


def _period_segment_start() -> Column:
    return F.greatest(week_start("rental_day"), month_start("rental_day")).alias(
        "piece"
    )


def _rollup_aggregates() -> list[Column]:
    min_max_aggs = [
        F.max("max_paid").alias("max_paid"),
        F.min("min_paid").alias("min_paid"),
    ]
    return [*sums("rentals", "revenue"), *min_max_aggs]
