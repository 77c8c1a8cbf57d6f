"""Referential integrity audits for rows that the report's inner joins silently drop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.numbers import coalesce_zero, sum_where, sums
from reeltally.operators.frames import count_rows, union_all
from reeltally.plans.lookups import rentals_with_payments, with_details
from reeltally.sources.schemas import PRIMARY_KEYS
from reeltally.sources.shop import Source, open_shop

# (child table, foreign key column, parent table)
FOREIGN_KEYS = (
    ("rental", "inventory_id", "inventory"),
    ("rental", "customer_id", "renter"),
    ("rental", "staff_id", "staff"),
    ("payment", "rental_id", "rental"),
    ("inventory", "film_id", "film"),
    ("film_category", "film_id", "film"),
    ("film_category", "category_id", "category"),
    ("renter", "address_id", "address"),
    ("address", "city_id", "city"),
)


def source_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null references, orphan rows and unreferenced parent rows for each foreign key.

    Each table is scanned once, and all foreign keys are checked in one aggregation without joins.
    """
    shop = open_shop(spark, source)
    refs_by_table: dict[str, list[Column]] = {}
    for fk_index, (child, column, parent) in enumerate(FOREIGN_KEYS):
        refs_by_table.setdefault(child, []).append(
            _key_reference_struct(fk_index, column, children=1, parents=0)
        )
        refs_by_table.setdefault(parent, []).append(
            _key_reference_struct(fk_index, column, children=0, parents=1)
        )
    key_counts = (
        union_all(
            shop.table(name).select(F.inline(F.array(*refs)))
            for name, refs in refs_by_table.items()
        )
        .groupBy("number", "key")
        .agg(*sums("children", "parents"))
    )

    all_fk_indexes = spark.range(0, len(FOREIGN_KEYS), 1, 1).select(
        F.col("id").cast("int").alias("number")
    )
    fk_names = F.lit([f"{child}.{column}" for child, column, _ in FOREIGN_KEYS])
    is_orphan = F.isnotnull("key") & (F.col("parents") == 0)
    return (
        union_all([key_counts, all_fk_indexes])
        .groupBy(F.get(fk_names, "number").alias("link"))
        .agg(
            coalesce_zero(F.sum("children")).alias("child_rows"),
            sum_where(F.isnull("key"), "children").alias("null_rows"),
            sum_where(is_orphan, "children").alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
            sum_where(F.col("children") == 0, "parents").alias("unused_parents"),
        )
    )


def _key_reference_struct(
    fk_index: int, column: str, children: int, parents: int
) -> Column:
    return F.struct(
        F.lit(fk_index).alias("number"),
        F.col(column).alias("key"),
        F.lit(children).alias("children"),
        F.lit(parents).alias("parents"),
    )


def daily_count_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the report's daily counts and identify the first summary with no matching rows."""
    shop = open_shop(spark, source)
    daily_counts = (
        with_details(rentals_with_payments(shop), shop)
        .groupBy("rental_day")
        .agg(
            F.count("*").alias("rentals"),
            F.count_if(F.isnull("payments")).alias("unpaid"),
            F.count_if(F.col("payments") > 1).alias("multi_paid"),
            F.sum(F.coalesce("payments", F.lit(1))).alias("reported_rentals"),
            F.count_if("has_film").alias("with_film"),
            coalesce_zero(F.sum("category_links")).alias("category_rows"),
            F.count_if("has_customer").alias("with_customer"),
            F.count_if("has_city").alias("with_city"),
            F.count_if("has_staff").alias("with_staff"),
        )
    )
    first_empty_summary = (
        F.when(F.col("with_film") == 0, "film")
        .when(F.col("category_rows") == 0, "category")
        .when(F.col("with_city") == 0, "city")
        .when(F.col("with_staff") == 0, "staff")
    )
    return daily_counts.withColumn("blanked_from", first_empty_summary)


def source_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows and distinct, null and duplicate keys for each table with a primary key.

    Files do not enforce primary key constraints, and duplicate keys cause join fan-out.
    Empty tables, which indicate a failed load, are reported with zero counts.
    """
    shop = open_shop(spark, source)
    keys = union_all(
        shop.table(name).select(
            F.lit(name).alias("table_name"), F.col(key).alias("key")
        )
        for name, key in PRIMARY_KEYS.items()
    )
    all_tables = spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(PRIMARY_KEYS))).alias("table_name")
    )
    return (
        union_all([count_rows(keys, ["table_name", "key"], "times"), all_tables])
        .groupBy("table_name")
        .agg(
            coalesce_zero(F.sum("times")).alias("table_rows"),
            F.count("key").alias("distinct_keys"),
            sum_where(F.isnull("key"), "times").alias("null_keys"),
            F.count_if(F.isnotnull("key") & (F.col("times") > 1)).alias(
                "repeated_keys"
            ),
        )
    )
