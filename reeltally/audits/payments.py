"""Audits for payments that the report attributes to another day, double-counts or drops."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.numbers import to_money, coalesce_zero, sum_where
from reeltally.functions.times import day_of
from reeltally.operators.frames import global_aggregate, union_all
from reeltally.operators.ordered import OrderedGroups, max_before, previous_row
from reeltally.operators.quantiles import lower_medians
from reeltally.plans.lookups import with_rental_date_columns, with_film
from reeltally.sources.scratch import materialize
from reeltally.sources.shop import Source, open_shop


def daily_cash_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile revenue by rental date with cash received by payment date.

    Cash from payments with a null date is reported in a row with a null ``book_day``.
    """
    shop = open_shop(spark, source)
    is_matched = F.isnotnull("rental_day")
    is_cash = F.col("entry") == 0
    entries = (
        shop.payment.join(with_rental_date_columns(shop.rental), "rental_id", "left")
        .select(
            "rental_day",
            "amount",
            F.posexplode(F.array(day_of("payment_date"), "rental_day")).alias(
                "entry", "book_day"
            ),
        )
        .where(is_cash | is_matched)
    )
    daily_totals = (
        union_all(
            [entries, shop.rental.select(day_of("rental_date").alias("book_day"))]
        )
        .groupBy("book_day")
        .agg(
            sum_where(~is_cash, "amount").alias("reported_revenue"),
            sum_where(is_cash & is_matched, "amount").alias("matched_cash"),
            sum_where(is_cash & ~is_matched, "amount").alias("unmatched_cash"),
        )
    )
    difference = to_money(F.col("reported_revenue") - F.col("matched_cash"))
    return daily_totals.withColumn("timing_difference", difference)


def duplicate_payments(
    spark: SparkSession, source: Source, within_seconds: int = 60
) -> DataFrame:
    """Find likely duplicate charges: same rental and positive amount within ``within_seconds``."""
    charges = (
        open_shop(spark, source)
        .payment.where(
            "rental_id is not null and payment_date is not null and amount > 0"
        )
        .drop("customer_id")
    )
    charge_groups = OrderedGroups(
        charges, ["rental_id", "amount"], ["payment_date", "payment_id"]
    )
    time_since_previous = F.col("payment_date") - F.col("previous.payment_date")
    return (
        charge_groups.fold(charges, previous=previous_row("payment_id", "payment_date"))
        .where(time_since_previous <= F.lit(timedelta(seconds=within_seconds)))
        .select(
            "payment_id",
            F.col("previous.payment_id").alias("previous_payment_id"),
            "rental_id",
            "amount",
            "payment_date",
        )
    )


def attribute_unmatched_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each unmatched payment to the customer's latest rental as of the payment time.

    The as-of join unions and sorts rentals and payments per customer, avoiding a pairwise join.
    Payments with a null date sort first, and those with a null customer form a group without
    rentals, so neither gets a match.
    """
    shop = open_shop(spark, source)
    unmatched = shop.payment.join(shop.rental, "rental_id", "anti").select(
        "customer_id",
        F.col("payment_date").alias("at"),
        F.lit(True).alias("is_payment"),
        F.col("payment_id").alias("id"),
        "amount",
    )
    rentals = shop.rental.where(F.isnotnull("customer_id")).select(
        "customer_id",
        F.col("rental_date").alias("at"),
        F.lit(False).alias("is_payment"),
        F.col("rental_id").alias("id"),
    )
    events = union_all([materialize(unmatched), rentals])
    return (
        OrderedGroups(events, ["customer_id"], ["at", "is_payment", "id"])
        .fold(
            events,
            rental=max_before(F.when(~F.col("is_payment"), F.struct("at", "id"))),
        )
        .where("is_payment")
        .select(
            F.col("id").alias("payment_id"),
            "amount",
            F.col("rental.id").alias("suggested_rental_id"),
            day_of("rental.at").alias("rental_day"),
        )
    )


def outlying_payments(
    spark: SparkSession, source: Source, factor: int = 10
) -> DataFrame:
    """Find likely data entry errors: charges of at least ``factor`` times their ``usual_amount``.

    The baseline is the median checkout charge on the rental day. A charge on a late rental may be
    a late fee unless it was made closer to checkout than to return. Its baseline is then at least
    the median daily fee times ``days_late``, which covers all days held if the film is unknown.
    """
    shop = open_shop(spark, source)
    paid_at = F.col("payment_date")
    days_overdue = F.col("days_held") - coalesce_zero("rental_duration")
    is_checkout = F.abs(paid_at - F.col("rental_date")) <= F.abs(
        paid_at - F.col("return_date")
    )
    days_late = F.when(
        (days_overdue > 0) & ~is_checkout.eqNullSafe(True), days_overdue
    ).otherwise(0)
    output_cols = ["payment_id", "rental_id", "rental_day", "amount", "days_late"]
    charges = materialize(
        shop.payment.where("amount > 0")
        .join(
            with_film(with_rental_date_columns(shop.rental), shop, "left"), "rental_id"
        )
        .withColumn("days_late", days_late)
        .select(*output_cols, "rental_duration")
    )

    late_fees = charges.where("days_late > 0 and rental_duration is not null")
    rates = late_fees.selectExpr("(amount * 100 div days_late) * 0.01 as rate")
    expected_fee = global_aggregate(
        lower_medians(rates, [], "rate"), F.max("rate")
    ) * F.nullifzero("days_late")
    # Small enough to broadcast: one row per calendar day.
    median_prices = lower_medians(
        charges.where("days_late = 0"), ["rental_day"], "amount"
    )
    return (
        charges.join(
            F.broadcast(median_prices.toDF("rental_day", "price")), "rental_day", "left"
        )
        .select(
            *output_cols,
            F.greatest("price", expected_fee)
            .cast("decimal(22,2)")
            .alias("usual_amount"),
        )
        .where(F.col("amount") >= F.col("usual_amount") * factor)
    )
