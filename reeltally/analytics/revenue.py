"""Revenue allocation by category and the month-over-month revenue bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.functions.numbers import to_money, coalesce_zero, sum_where
from reeltally.operators.calendar import (
    aggregate_over_calendar,
    fill_gaps,
    calendar_window,
)
from reeltally.plans.lookups import (
    customer_accounts,
    film_categories,
    rentals_with_payments,
    through_copies,
)
from reeltally.sources.shop import Source, open_shop

_CHANGE_CATEGORIES = ("new", "won_back", "lost", "growing", "shrinking", "unknown")


def category_revenue_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate daily revenue to categories without double-counting multi-category films.

    A rental's revenue is split equally in whole cents, with the remainder going to the lowest
    category ids. Uncategorized rentals are grouped under null, so ``allocated_revenue`` sums to the
    daily total. ``unsplit_revenue`` is the revenue of the same rentals before allocation.
    """
    shop = open_shop(spark, source)
    film_window = Window.partitionBy("film_id")
    categories = film_categories(shop).select("film_id", "category_id").distinct()
    categories = categories.withColumns(
        {
            "place": F.row_number().over(film_window.orderBy("category_id")),
            "ways": F.count("*").over(film_window),
        }
    )
    cents = (F.abs("revenue") * 100).cast("bigint")
    num_categories = F.coalesce("ways", F.lit(1))
    extra_cent = coalesce_zero((F.col("place") <= cents % num_categories).cast("int"))
    allocated_cents = F.signum("revenue").cast("int") * (
        F.call_function("div", cents, num_categories) + extra_cent
    )
    return (
        through_copies(rentals_with_payments(shop), shop, categories, "left")
        .groupBy("rental_day", "category_id")
        .agg(
            to_money(F.sum(allocated_cents.cast("decimal(20,0)")) / 100).alias(
                "allocated_revenue"
            ),
            to_money(F.sum("revenue")).alias("unsplit_revenue"),
        )
        .join(shop.category, "category_id", "left")
        .select(
            "rental_day", "category_id", "name", "allocated_revenue", "unsplit_revenue"
        )
    )


def monthly_revenue_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Break down monthly revenue change by new, won-back, lost, growing and shrinking customers.

    A customer is active in any month with a rental, paid or not. Rentals without an account count
    as ``from_unknown``, so ``previous_revenue`` and the six changes sum to ``revenue``.
    """
    shop = open_shop(spark, source)
    month = (F.year("rental_day") * 12 + F.month("rental_day") - 1).alias("month")
    customer_months = (
        rentals_with_payments(shop)
        .groupBy("customer_id", month)
        .agg(to_money(F.sum("revenue")).alias("revenue"))
        .join(customer_accounts(shop), "customer_id", "left")
    )

    # Emit a change for each active month, plus a loss in the next month if the customer churns.
    customer_window = calendar_window("month", ["customer_id"])
    month = F.col("month")
    revenue = F.col("revenue")
    gap_months = month - F.lag(month).over(customer_window)
    change = revenue - coalesce_zero(
        F.when(gap_months == 1, F.lag(revenue).over(customer_window))
    )
    cause = F.when(F.isnull("has_customer"), "unknown").when(
        F.isnull(gap_months), "new"
    )
    cause = (
        cause.when(gap_months > 1, "won_back")
        .when(change > 0, "growing")
        .otherwise("shrinking")
    )
    churns_next_month = ~F.lead(month).over(customer_window).eqNullSafe(month + 1)
    movements = customer_months.withColumns(
        {
            "cause": cause,
            "change": to_money(change),
            "loss": F.when(churns_next_month, -revenue),
        }
    ).selectExpr(
        """stack(2, month, cause, change, revenue,
                    month + 1, if(has_customer, 'lost', 'unknown'), loss, null)
           as (month, cause, change, revenue)"""
    )

    change_aggs = [
        sum_where(F.col("cause") == name, "change").alias(name)
        for name in _CHANGE_CATEGORIES
    ]
    monthly_totals = movements.groupBy("month").agg(
        *change_aggs, F.sum("revenue").alias("revenue")
    )
    last_month = aggregate_over_calendar(F.max(F.when(F.isnotnull("revenue"), month)))
    return fill_gaps(monthly_totals, "month", through=last_month).select(
        F.expr("make_date(month div 12, month % 12 + 1, 1)").alias("month_start"),
        to_money(F.lag("revenue").over(calendar_window("month"))).alias(
            "previous_revenue"
        ),
        *(to_money(name).alias(f"from_{name}") for name in _CHANGE_CATEGORIES),
        to_money("revenue").alias("revenue"),
    )
