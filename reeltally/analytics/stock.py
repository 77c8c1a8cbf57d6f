"""Inventory analytics: open and overdue rentals, peak demand and copy utilization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.numbers import coalesce_zero
from reeltally.functions.times import day_of, full_days_between, full_seconds_between
from reeltally.operators.calendar import (
    aggregate_over_calendar,
    count_events,
    fill_gaps,
    calendar_window,
)
from reeltally.operators.frames import join_null_safe, count_rows, global_aggregate
from reeltally.operators.ordered import OrderedGroups, max_before, sum_before
from reeltally.operators.ranking import top_label
from reeltally.plans.lookups import film_rentals, with_city, with_film
from reeltally.sources.shop import Source, open_shop

# Exceeds the number of days in years 1-9999. Rentals with this or a null duration are never due.
_OPEN_ENDED_DAYS = 4_000_000


def daily_open_rentals(spark: SparkSession, source: Source) -> DataFrame:
    """Count open and overdue rentals as of midnight at the end of each day.

    Rentals with a return date before their rental date are excluded from all counts.
    """
    shop = open_shop(spark, source)
    rental_day = day_of("rental_date")
    return_day = day_of("return_date")
    is_valid = F.isnull("return_date") | (F.col("return_date") >= F.col("rental_date"))

    # Only a rental starting exactly at midnight accrues a full day by the end of its first day.
    partial_day_offset = (F.col("rental_date") > rental_day.cast("timestamp_ntz")).cast(
        "bigint"
    )
    allowed_days = F.least(
        F.col("rental_duration") + partial_day_offset, F.lit(_OPEN_ENDED_DAYS)
    )
    days_to_due = F.greatest(allowed_days, F.lit(0))
    overdue_day = rental_day + days_to_due.cast("int")
    becomes_overdue = (days_to_due < _OPEN_ENDED_DAYS) & (
        F.isnull("return_date") | (overdue_day < return_day)
    )

    events = count_events(
        with_film(shop.rental, shop, "left"),
        "calendar_day",
        entered=rental_day,
        went_out=F.when(is_valid, rental_day),
        came_back=F.when(is_valid, return_day),
        fell_due=F.when(becomes_overdue, overdue_day),
        settled=F.when(becomes_overdue, return_day),
    )
    last_day = aggregate_over_calendar(
        F.max(F.when(F.col("entered") > 0, F.col("calendar_day")))
    )
    day_window = calendar_window("calendar_day")
    return fill_gaps(events, "calendar_day", through=last_day).select(
        "calendar_day",
        "went_out",
        "came_back",
        F.sum(F.expr("went_out - came_back")).over(day_window).alias("open_rentals"),
        F.sum(F.expr("fell_due - settled")).over(day_window).alias("overdue_rentals"),
    )


def overdue_rentals(spark: SparkSession, source: Source) -> DataFrame:
    """Find unreturned rentals that are overdue as of the latest rental timestamp.

    ``lent_again`` flags copies that have since been rented again, suggesting a missed return scan.
    """
    shop = open_shop(spark, source)
    as_of = global_aggregate(shop.rental, F.max("rental_date"))
    overdue = (
        film_rentals(shop)
        .where(F.isnull("return_date"))
        .withColumn("days_out", full_days_between("rental_date", as_of))
        .where("days_out > rental_duration")
        .transform(with_city, shop, "left")
    )
    last_rentals = shop.rental.groupBy("inventory_id").agg(
        F.max("rental_date").alias("last_rented")
    )
    return join_null_safe(overdue, last_rentals, ["inventory_id"], "inner").select(
        "rental_id",
        "customer_id",
        "city",
        "title",
        "days_out",
        (F.col("days_out") - F.col("rental_duration")).alias("days_overdue"),
        (F.col("last_rented") > F.col("rental_date")).alias("lent_again"),
    )


def film_peak_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each film's peak concurrent rentals with its number of copies in inventory."""
    shop = open_shop(spark, source)
    event_structs = [
        F.struct(F.col(timestamp_col).alias("at"), F.lit(delta).alias("step"))
        for timestamp_col, delta in [("rental_date", 1), ("return_date", -1)]
    ]
    events = (
        shop.rental.where("return_date is null or return_date > rental_date")
        .join(shop.inventory, "inventory_id")
        .select("film_id", "rental_id", F.inline(F.array(*event_structs)))
        .where("film_id is not null and at is not null")
    )
    # Returns sort before rentals with the same timestamp, so they do not count as overlapping.
    peaks = (
        OrderedGroups(events, ["film_id"], ["at", "step", "rental_id"])
        .fold(events, already_out=sum_before(F.col("step")))
        .where("step = 1")
        .groupBy("film_id")
        .agg(top_label("at", "already_out").alias("peak"))
    )
    peak_rentals = coalesce_zero(F.col("peak.already_out") + 1)
    return (
        count_rows(shop.inventory, ["film_id"], "copies")
        .join(shop.film, "film_id", "semi")
        .join(peaks, "film_id", "left")
        .select(
            "film_id",
            "copies",
            peak_rentals.alias("peak_out"),
            F.col("peak.at").alias("peak_at"),
            (peak_rentals >= F.col("copies")).alias("sold_out"),
        )
    )


def copy_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fraction of time each copy was rented between the shop's first and last rental.

    Overlapping intervals count once: each rental adds only the time not covered by earlier ones.
    """
    shop = open_shop(spark, source)
    last_rented = F.max("rental_date")
    seconds = full_seconds_between(F.min("rental_date"), last_rented)
    period = global_aggregate(
        shop.rental, F.struct(last_rented.alias("end"), seconds.alias("seconds"))
    )
    interval_end = F.least("return_date", period["end"]).alias("until")
    intervals = shop.rental.where(F.isnotnull("inventory_id")).select(
        "inventory_id", "rental_date", "rental_id", interval_end
    )
    effective_start = F.greatest("rental_date", "covered_until")
    copy_usage = (
        OrderedGroups(intervals, ["inventory_id"], ["rental_date", "rental_id"])
        .fold(intervals, covered_until=max_before(F.col("until")))
        .groupBy("inventory_id")
        .agg(
            F.count("*").alias("rentals"),
            last_rented.alias("last_rented"),
            F.sum(F.greatest("until", effective_start) - effective_start)
            .cast("bigint")
            .alias("seconds_out"),
        )
    )
    return (
        shop.inventory.join(copy_usage, "inventory_id", "left")
        .withColumns({name: coalesce_zero(name) for name in ("rentals", "seconds_out")})
        .withColumn("utilization", F.try_divide("seconds_out", period["seconds"]))
    )


def return_time_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the fraction of rentals still open after each number of days, by rental duration.

    Uses the Kaplan-Meier estimator as of the latest rental timestamp. Open rentals are
    right-censored at their current age, whereas the report's mean excludes them entirely.
    """
    shop = open_shop(spark, source)
    is_returned = (F.col("return_date") <= F.col("check_time")).eqNullSafe(True)
    days_held = full_days_between(
        "rental_date", F.least("return_date", "check_time")
    ).alias("days_held")
    at_risk_window = calendar_window(F.desc("days_held"), ["rental_duration"])
    survival = F.product(1 - F.col("returned") / F.col("at_risk"))
    return (
        with_film(
            shop.rental.where("return_date is null or return_date >= rental_date"), shop
        )
        .withColumn("check_time", global_aggregate(shop.rental, F.max("rental_date")))
        .groupBy("rental_duration", days_held)
        .agg(
            F.count_if(is_returned).alias("returned"),
            F.count_if(~is_returned).alias("still_open"),
        )
        .withColumn(
            "at_risk",
            F.sum(F.col("returned") + F.col("still_open")).over(at_risk_window),
        )
        .select("rental_duration", "days_held", "at_risk", "returned", "still_open")
        .withColumn(
            "share_out",
            survival.over(calendar_window("days_held", ["rental_duration"])),
        )
    )
