"""Daily rental demand forecasting by category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from reeltally.analytics.catalogue import count_daily_category_rentals
from reeltally.functions.numbers import coalesce_zero
from reeltally.functions.times import day_literal, day_of
from reeltally.models.learning import quality_table, result_table
from reeltally.plans.lookups import with_rental_date_columns
from reeltally.sources.scratch import Target, resolve_target_folder
from reeltally.sources.shop import Source, open_shop

LEVEL_HALF_LIFE_DAYS = 35
WEEKDAY_HALF_LIFE_DAYS = 364
_BASELINE_DAYS = 28


def category_demand_forecast(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    cut_off: date = date(2024, 12, 4),
    horizon_days: int = 28,
) -> DataFrame:
    """Return forecast and actual daily rentals per category, starting at ``cut_off``.

    The forecast is the chain's median volume for the weekday, which is robust to promotion days,
    times the category's rentals relative to that volume. Both are estimated from all earlier days
    on which the chain had rentals, with exponentially decaying weights. The stored metrics compare
    the forecast with a 28-day mean baseline.
    """
    shop = open_shop(spark, source)
    folder = resolve_target_folder(spark, target) / "demand_forecast"
    cut_off_day = day_literal(cut_off)
    shop = shop.with_tables(
        rental=shop.rental.where(day_of("rental_date") < cut_off_day + horizon_days)
    )
    date_spine = spark.range(-_BASELINE_DAYS, horizon_days, 1, 1).select(
        cut_off_day + F.col("id").cast("int")
    )
    daily_counts = count_daily_category_rentals(
        shop,
        with_rental_date_columns(shop.rental).select("rental_day").union(date_spine),
    )

    age_days = F.datediff(cut_off_day, "rental_day")
    rentals = F.col("rentals")
    training_age = F.when((age_days > 0) & (F.col("volume") > 0), age_days)
    weekday_window = Window.partitionBy(F.weekday("rental_day"))
    category_window = Window.partitionBy("category_id")

    def decay_weight(half_life: int, window: WindowSpec) -> Column:
        """Decay from the latest training day, so a long gap cannot underflow all weights to 0."""
        return F.pow(0.5, (training_age - F.min(training_age).over(window)) / half_life)

    cumulative_weight = F.sum("weight").over(weekday_window.orderBy("volume"))
    median_candidate = F.when(
        2 * cumulative_weight >= F.sum("weight").over(weekday_window), F.col("volume")
    )
    observed, expected = (
        F.sum(F.col("weight") * F.col(name)) for name in ("rentals", "usual")
    )
    level = F.try_divide(observed.over(category_window), expected.over(category_window))
    forecast = (
        daily_counts.withColumn(
            "volume", F.sum(rentals).over(Window.partitionBy("rental_day"))
        )
        .withColumn("weight", decay_weight(WEEKDAY_HALF_LIFE_DAYS, weekday_window))
        .withColumn("usual", median_candidate)
        .withColumn("usual", F.min("usual").over(weekday_window))
        .withColumn("weight", decay_weight(LEVEL_HALF_LIFE_DAYS, category_window))
        .select(
            "category_id",
            F.col("rental_day").alias("calendar_day"),
            rentals.alias("actual_rentals"),
            coalesce_zero(level * F.col("usual")).alias("forecast_rentals"),
            F.avg(F.when(age_days.between(1, _BASELINE_DAYS), rentals))
            .over(category_window)
            .alias("recent_mean"),
        )
    )
    stored = result_table(folder).replace(
        forecast.where(F.col("calendar_day") >= cut_off_day)
    )
    quality_table(folder).replace(
        stored.selectExpr(
            "sum(actual_rentals) actual_rentals",
            "sum(abs(actual_rentals - forecast_rentals)) absolute_error",
            "sum(abs(actual_rentals - recent_mean)) recent_mean_error",
        )
    )
    return stored.drop("recent_mean")
