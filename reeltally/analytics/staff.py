"""Monthly staff performance metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.functions.numbers import to_money, coalesce_zero, sums
from reeltally.functions.times import month_start
from reeltally.operators.frames import count_rows, for_each
from reeltally.plans.lookups import rentals_with_payments, staff_names
from reeltally.sources.scratch import materialize
from reeltally.sources.shop import Source, open_shop


def staff_monthly_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly rentals, revenue, days worked, days ranked first and rank per staff member.

    Staff with no rentals are included, and staff with the same name are reported separately. Tied
    staff share the monthly rank or the day's first place.
    """
    shop = open_shop(spark, source)
    daily_totals = materialize(
        rentals_with_payments(shop)
        .groupBy("staff_id", "rental_day")
        .agg(F.count("*").alias("rentals"), *sums("revenue"))
    )
    known_staff_totals = daily_totals.join(shop.staff, "staff_id", "semi")
    # Small enough to broadcast: at most one row per calendar day.
    daily_max = F.broadcast(
        known_staff_totals.groupBy("rental_day").agg(F.max("rentals").alias("best"))
    )
    monthly_totals = (
        known_staff_totals.join(daily_max, "rental_day")
        .groupBy("staff_id", month_start("rental_day"))
        .agg(
            *sums("rentals", "revenue"),
            F.count("*").alias("days_worked"),
            F.count_if(F.col("rentals") == F.col("best")).alias("days_best"),
        )
    )
    scorecards = materialize(
        for_each(staff_names(shop), daily_totals.select(month_start("rental_day")))
        .join(monthly_totals, ["staff_id", "month_start"], "left")
        .withColumns(
            {
                name: coalesce_zero(name)
                for name in ("rentals", "days_worked", "days_best")
            }
        )
        .withColumn("revenue", to_money("revenue"))
    )

    # Rank each month's distinct rental counts, limiting the window to ~sqrt(2n) rows for n rentals.
    rank_window = Window.partitionBy("month_start").orderBy(F.desc("rentals"))
    rank = F.sum("clerks").over(rank_window) - F.col("clerks") + 1
    ranks = count_rows(scorecards, ["month_start", "rentals"], "clerks").withColumn(
        "month_rank", rank
    )
    return scorecards.join(ranks, ["month_start", "rentals"]).select(
        *scorecards.columns, "month_rank"
    )
