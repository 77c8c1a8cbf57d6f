"""Customer summaries, rental histories, cohort retention and RFM scores.

Rentals are heavily skewed toward the walk-in account. Per-customer windows therefore run only
over distinct days or months, or use ``OrderedGroups``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.functions.numbers import to_money, coalesce_zero, sums
from reeltally.functions.times import month_start, full_seconds_between
from reeltally.operators.calendar import (
    aggregate_over_calendar,
    count_events,
    fill_gaps,
    calendar_window,
)
from reeltally.operators.frames import count_rows
from reeltally.operators.ordered import OrderedGroups, previous_row, sum_before
from reeltally.operators.quantiles import with_quantile_scores
from reeltally.operators.ranking import top_label
from reeltally.plans.lookups import (
    customer_days,
    film_categories,
    filter_known_customers,
    rentals_with_payments,
    through_copies,
    with_film,
)
from reeltally.plans.returns import is_late
from reeltally.sources.scratch import materialize
from reeltally.sources.shop import Source, open_shop


def customer_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each customer's date range, volume, revenue, late returns and top category."""
    shop = open_shop(spark, source)
    totals = (
        rentals_with_payments(shop)
        .transform(with_film, shop, "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("rentals"),
            F.sum("revenue").alias("revenue"),
            F.min("rental_day").alias("first_day"),
            F.max("rental_day").alias("last_day"),
            F.count_distinct("film_id").alias("films"),
            F.count_if(is_late()).alias("late_returns"),
        )
    )
    category_names = (
        film_categories(shop)
        .where(F.isnotnull("name"))
        .select("film_id", "name")
        .distinct()
    )
    favourites = (
        count_rows(
            through_copies(shop.rental, shop, category_names),
            ["customer_id", "name"],
            "rentals",
        )
        .groupBy("customer_id")
        .agg(top_label("name", "rentals")["name"].alias("favourite_category"))
    )
    return (
        shop.renter.select("customer_id")
        .join(totals, "customer_id", "left")
        .join(favourites, "customer_id", "left")
        .withColumns(
            {name: coalesce_zero(name) for name in ("rentals", "films", "late_returns")}
        )
        .withColumn("revenue", to_money("revenue"))
    )


def customer_rental_sequence(spark: SparkSession, source: Source) -> DataFrame:
    """Number each customer's rentals, adding time since the previous one and a repeat-film flag."""
    shop = open_shop(spark, source)
    order_cols = ["rental_date", "rental_id"]
    customer_rentals = shop.rental.where(F.isnotnull("customer_id"))
    rentals = customer_rentals.join(shop.inventory, "inventory_id", "left")
    customer_groups = OrderedGroups(customer_rentals, ["customer_id"], order_cols)
    sequenced = customer_groups.fold(
        rentals, earlier=sum_before(F.lit(1)), previous=previous_row(*order_cols)
    )
    customer_film_groups = OrderedGroups(
        rentals, ["customer_id", "film_id"], order_cols
    )
    return customer_film_groups.fold(sequenced, viewings=sum_before(F.lit(1))).select(
        "rental_id",
        "customer_id",
        (F.col("earlier") + 1).alias("rental_no"),
        F.col("previous.rental_id").alias("previous_rental_id"),
        full_seconds_between("previous.rental_date", "rental_date").alias(
            "gap_seconds"
        ),
        "film_id",
        (F.isnotnull("film_id") & (F.col("viewings") > 0)).alias("seen_before"),
    )


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first rental month."""
    shop = open_shop(spark, source)
    customer_months = (
        rentals_with_payments(shop)
        .groupBy("customer_id", month_start("rental_day"))
        .agg(*sums("revenue"))
    )
    cohort_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    activity = (
        filter_known_customers(customer_months, shop)
        .withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            _months_since_cohort(F.col("month_start")).alias("months_since"),
        )
        .agg(F.count("*").alias("customers"), *sums("revenue"))
    )
    last_month = aggregate_over_calendar(
        F.max(F.add_months("cohort_month", "months_since"))
    )
    cohort_size = F.first("customers").over(
        calendar_window("months_since", ["cohort_month"])
    )
    max_month_offset = _months_since_cohort(last_month)
    return fill_gaps(
        activity, "months_since", ["cohort_month"], through=max_month_offset
    ).select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "customers",
        to_money("revenue").alias("revenue"),
        (F.col("customers") / cohort_size).alias("retention"),
    )


def _months_since_cohort(month: Column) -> Column:
    return (
        (F.year(month) - F.year("cohort_month")) * 12
        + F.month(month)
        - F.month("cohort_month")
    )


def rolling_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact 1-, 7- and 28-day active customer counts, with daily gains and losses.

    A customer enters an N-day window on their first rental or after a gap of more than N days, and
    exits after N inactive days. Running sums of these events avoid exploding each day into 28 rows.
    """
    shop = open_shop(spark, source)
    day = F.col("rental_day")
    customer_window = calendar_window("rental_day", ["customer_id"])
    visits = customer_days(shop).select(
        day,
        F.datediff(day, F.lag(day).over(customer_window)).alias("pause_before"),
        F.datediff(F.lead(day).over(customer_window), day).alias("pause_after"),
    )

    def gap_exceeds(gap_col: str, days: int) -> Column:
        return F.isnull(gap_col) | (F.col(gap_col) > days)

    events = count_events(
        visits,
        "calendar_day",
        customers_1d=day,
        entered_7d=F.when(gap_exceeds("pause_before", 7), day),
        left_7d=F.when(gap_exceeds("pause_after", 7), day + 7),
        new_customers=F.when(F.isnull("pause_before"), day),
        won_back=F.when(F.col("pause_before") > 28, day),
        lapsed=F.when(gap_exceeds("pause_after", 28), day + 28),
    )
    active_day = F.when(F.col("customers_1d") > 0, F.col("calendar_day"))
    day_window = calendar_window("calendar_day")
    last_day = aggregate_over_calendar(F.max(active_day))
    return fill_gaps(events, "calendar_day", through=last_day).select(
        "calendar_day",
        "customers_1d",
        F.sum(F.expr("entered_7d - left_7d")).over(day_window).alias("customers_7d"),
        F.sum(F.expr("new_customers + won_back - lapsed"))
        .over(day_window)
        .alias("customers_28d"),
        "new_customers",
        "won_back",
        "lapsed",
    )


def customer_rfm_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score customers with rentals by exact quintile (1-5) of recency, frequency and revenue."""
    shop = open_shop(spark, source)
    customers = (
        rentals_with_payments(shop)
        .groupBy("customer_id")
        .agg(
            F.max("rental_day").alias("last_day"),
            F.count_distinct("rental_day").alias("rental_days"),
            to_money(F.sum("revenue")).alias("revenue"),
        )
    )
    return with_quantile_scores(
        materialize(filter_known_customers(customers, shop)),
        levels=5,
        recency_score=F.unix_date("last_day"),
        frequency_score=F.col("rental_days"),
        revenue_score=F.col("revenue"),
    )
