"""Streaming jobs over payments."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.concurrency import run_concurrently
from reeltally.functions.numbers import to_money, coalesce_zero
from reeltally.operators.frames import join_null_safe, union_all
from reeltally.operators.narrowing import build_key_filter
from reeltally.plans.lookups import with_rental_date_columns
from reeltally.sources.scratch import Target, Workspace, resolve_target_folder
from reeltally.sources.shop import open_shop
from reeltally.sources.tables import DELETED_COLUMN, StoredTable
from reeltally.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

PAYMENT_TERM = timedelta(hours=24)
_DAY_SCHEMA = """
    rental_day date, payments bigint, total_revenue decimal(22,2),
    max_paid_amount decimal(12,2), min_paid_amount decimal(12,2), has_amount boolean
"""


def stream_daily_revenue(
    spark: SparkSession, source: str, target: Target = None, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain payment counts and revenue per rental day, however late the payments arrive.

    Each batch is aggregated by rental, then only those rentals are looked up and their days updated.
    """
    shop = open_shop(spark, source)
    folder = resolve_target_folder(spark, target) / "live_revenue"
    daily_table = StoredTable(folder / "days", ["rental_day"], _DAY_SCHEMA)
    amount_columns = ("total_revenue", "max_paid_amount", "min_paid_amount")
    payments = read_stream(spark, source, "payment", pace).select(
        "rental_id",
        F.lit(1).alias("payments"),
        *(F.col("amount").alias(name) for name in amount_columns),
        F.isnotnull("amount").alias("has_amount"),
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        rentals = with_rental_date_columns(
            build_key_filter(batch, "rental_id")(shop.rental)
        )
        rental_totals = (
            batch.groupBy("rental_id")
            .agg(*_payment_totals())
            .join(rentals, "rental_id")
        )
        by_day = union_all([rental_totals, daily_table.read(before=label)]).groupBy(
            "rental_day"
        )
        totals = by_day.agg(
            *_payment_totals(), F.count("rental_id").alias("rentals_paid")
        )
        daily_table.merge(totals.where("rentals_paid > 0"), label)

    run_stream(payments, folder, process_batch, pace)
    return daily_table.read().drop("has_amount")


def _payment_totals() -> list[Column]:
    """Return aggregate expressions that work on both individual payments and stored totals."""
    has_amount = F.col("has_amount")
    return [
        F.sum("payments").alias("payments"),
        to_money(F.sum("total_revenue")).alias("total_revenue"),
        coalesce_zero(F.max(F.when(has_amount, F.col("max_paid_amount")))).alias(
            "max_paid_amount"
        ),
        coalesce_zero(F.min(F.when(has_amount, F.col("min_paid_amount")))).alias(
            "min_paid_amount"
        ),
        F.bool_or(has_amount).alias("has_amount"),
    ]


def stream_unpaid_rentals(
    spark: SparkSession, source: str, target: Target = None, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain a table of rentals with no positive payment within 24 hours before or after them.

    A late-arriving payment removes its rental from the table. A payment is buffered only until its
    rental arrives; settled rental IDs are retained for that check. Each batch touches only the
    rentals it references.
    """
    folder = resolve_target_folder(spark, target) / "live_unpaid"
    rental_columns = ["rental_id", "rental_date", "customer_id"]
    rentals = read_stream(spark, source, "rental", pace).select(*rental_columns)
    payments = (
        read_stream(spark, source, "payment", pace)
        .where("rental_id is not null and payment_date is not null and amount > 0")
        .select("payment_id", "rental_id", "payment_date")
    )
    unpaid_table = StoredTable(
        folder / "rentals", ["rental_id"], rentals.schema.toDDL()
    )
    pending_table = StoredTable(
        folder / "waiting_payments", ["payment_id"], payments.schema.toDDL()
    )
    settled_table = StoredTable(folder / "settled", ["rental_id"], "rental_id bigint")

    def process_batch(batch: DataFrame, label: str) -> None:
        key_filter = build_key_filter(batch, "rental_id")

        def union_stored_and_new(
            table: StoredTable, batch_condition: Column
        ) -> DataFrame:
            stored = table.read(before=label, only=key_filter)
            new_rows = batch.where(batch_condition).select(
                *stored.columns, F.lit(True).alias("is_new")
            )
            return stored.withColumn("is_new", F.lit(False)).union(new_rows)

        def update_state(
            table: StoredTable, df: DataFrame, is_resolved: Column
        ) -> None:
            """Insert new unresolved rows and delete stored rows that are now resolved."""
            table.merge(
                df.withColumn(DELETED_COLUMN, is_resolved).where(
                    F.col("is_new") != is_resolved
                ),
                label,
            )

        unpaid_rentals = union_stored_and_new(unpaid_table, F.isnull("payment_id"))
        known_rentals = union_all(
            [unpaid_rentals, settled_table.read(before=label, only=key_filter)]
        )
        known_rentals = known_rentals.select(
            "rental_id", "rental_date", F.lit(True).alias("has_rental")
        )
        pending_payments = union_stored_and_new(
            pending_table, F.isnotnull("payment_id")
        )
        is_within_term = F.abs(F.col("payment_date") - F.col("rental_date")) <= F.lit(
            PAYMENT_TERM
        )
        with Workspace() as workspace:
            joined = workspace.store(
                join_null_safe(pending_payments, known_rentals, ["rental_id"])
            )
            paid = (
                joined.where(is_within_term)
                .select("rental_id", F.lit(True).alias("paid"))
                .distinct()
            )
            run_concurrently(
                spark,
                lambda: update_state(
                    unpaid_table,
                    unpaid_rentals.join(paid, "rental_id", "left"),
                    F.isnotnull("paid"),
                ),
                lambda: update_state(pending_table, joined, F.isnotnull("has_rental")),
                lambda: settled_table.merge(paid, label),
            )

    run_stream(union_all([rentals, payments]), folder, process_batch, pace)
    return unpaid_table.read()
