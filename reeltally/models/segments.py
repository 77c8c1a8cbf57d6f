"""Behavioural customer segmentation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.numbers import sums
from reeltally.functions.times import day_of
from reeltally.models.learning import with_cluster
from reeltally.operators.frames import global_aggregate
from reeltally.plans.lookups import film_rentals, filter_known_customers
from reeltally.plans.returns import is_late
from reeltally.sources.scratch import materialize
from reeltally.sources.shop import Source, open_shop


def customer_segments(
    spark: SparkSession, source: Source, segments: int = 5
) -> DataFrame:
    """Cluster customers with k-means on recency, volume, rentals per day and late return rate."""
    shop = open_shop(spark, source)
    as_of_day = day_of(global_aggregate(shop.rental, F.max("rental_date")))
    totals = (
        film_rentals(shop)
        .groupBy("customer_id", "rental_day")
        .agg(F.count("*").alias("rentals"), F.count_if(is_late()).alias("late_returns"))
        .groupBy("customer_id")
        .agg(
            *sums("rentals", "late_returns"),
            F.count("*").alias("rental_days"),
            F.max("rental_day").alias("last_day"),
        )
    )
    idle_days = F.datediff(as_of_day, "last_day").cast("bigint").alias("idle_days")
    columns = ["customer_id", "rentals", "rental_days", idle_days, "late_returns"]
    customers = materialize(filter_known_customers(totals, shop).select(*columns))
    features = [
        F.log1p("idle_days"),
        F.log1p("rentals"),
        F.log1p(F.col("rentals") / F.col("rental_days")),
        F.col("late_returns") / F.col("rentals"),
    ]
    scaled_features = _standardise_features(customers, features)
    return with_cluster(customers, "customer_id", scaled_features, segments, "segment")


def _standardise_features(df: DataFrame, features: list[Column]) -> Column:
    """Return an array of the features scaled to mean 0 and variance 1. Constant ones become 0."""
    stats = df.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    ]
    return F.array(*scaled)
