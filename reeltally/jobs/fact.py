"""Build the denormalized rental fact table, a shared base for reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.numbers import to_money, coalesce_zero
from reeltally.functions.times import month_start
from reeltally.operators.checks import require_same_keys
from reeltally.plans.lookups import rentals_with_payments, with_details
from reeltally.plans.returns import is_late
from reeltally.sources.scratch import Target, resolve_target_folder
from reeltally.sources.shop import Source, open_shop
from reeltally.sources.tables import StoredTable


def build_rental_fact(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write and return one row per rental, enriched with film, customer, staff and payment data.

    The ``rental_fact`` table is partitioned by ``month_start``. Unmatched lookups yield null.
    """
    shop = open_shop(spark, source)
    categories = F.when(
        F.size("category_names") > 0, F.array_join("category_names", "|")
    )
    facts = with_details(rentals_with_payments(shop), shop).select(
        "rental_id",
        "rental_day",
        "customer_id",
        "film_id",
        "title",
        "rating",
        categories.alias("categories"),
        "active",
        "city",
        "staff_name",
        coalesce_zero("payments").alias("payments"),
        to_money("revenue").alias("revenue"),
        "days_held",
        is_late().alias("is_late"),
        month_start("rental_day"),
    )
    folder = resolve_target_folder(spark, target) / "rental_fact"
    table = StoredTable(folder, ["rental_id"], partition_by=["month_start"])
    # Rebalance for even file sizes: this splits skewed months and avoids one small file per task.
    with table.replacing(facts.hint("rebalance", "month_start")) as written:
        require_same_keys(written, shop.rental, "rental_id")
    return table.read().drop("month_start")
