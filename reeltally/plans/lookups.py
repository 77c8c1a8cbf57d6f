"""Lookup joins from a rental to its film, categories, customer, city, staff member and payments.

The lookup tables grow with the business, so they are only broadcast when small enough. For larger
tables, the joins are structured so that Spark can split partitions skewed by hot inventory and
customer keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.labels import staff_name
from reeltally.functions.times import day_of, full_days_between
from reeltally.operators.paths import JoinStep, join_path
from reeltally.sources.shop import Shop


def with_rental_date_columns(rentals: DataFrame) -> DataFrame:
    """Add ``rental_day`` and ``days_held`` (full days until the return, null if not returned).

    Applying this before any join lets Spark prune both timestamp columns right after the scan.
    """
    days_held = full_days_between("rental_date", "return_date")
    return rentals.withColumns(
        {"rental_day": day_of("rental_date"), "days_held": days_held}
    )


def through_copies(
    rows: DataFrame, shop: Shop, films: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` via the inventory table to ``films``, any table with a ``film_id``."""
    return join_path(
        rows,
        JoinStep(shop.inventory, "inventory_id", how),
        JoinStep(films, "film_id", how),
    )


def with_film(rows: DataFrame, shop: Shop, how: str = "inner") -> DataFrame:
    """Add the film columns. A left join keeps unmatched rows, with a null ``film_id``."""
    joined = through_copies(rows, shop, _with_match_flag(shop.film, "has_film"), how)
    return _nullify_unmatched_key(joined, "film_id", "has_film")


def with_city(rows: DataFrame, shop: Shop, how: str = "inner") -> DataFrame:
    """Add the customer account columns and the customer's ``city``.

    A left join keeps all rows: ``has_customer`` and ``has_city`` are true or null, and ``city_id``
    is null if no city row matches.
    """
    joined = join_path(
        rows,
        JoinStep(customer_accounts(shop), "customer_id", how),
        JoinStep(shop.address, "address_id", how),
        JoinStep(_with_match_flag(shop.city, "has_city"), "city_id", how),
    )
    return _nullify_unmatched_key(joined, "city_id", "has_city")


def with_details(rentals: DataFrame, shop: Shop) -> DataFrame:
    """Enrich ``rentals`` with every lookup, without dropping or duplicating rows.

    ``has_film``, ``has_category``, ``has_customer``, ``has_city`` and ``has_staff`` are true or
    null. They distinguish an unmatched lookup from a matched row with a null label.
    """
    categories_by_film = film_categories(shop).groupBy("film_id")
    category_summary = categories_by_film.agg(
        F.lit(True).alias("has_category"),
        F.count("*").alias("category_links"),
        F.sort_array(F.collect_set("name")).alias("category_names"),
    )
    films = _with_match_flag(shop.film, "has_film").join(
        category_summary, "film_id", "full"
    )
    # Titles can be long, so join them last to avoid shuffling them again.
    return (
        rentals.join(
            _with_match_flag(staff_names(shop), "has_staff"), "staff_id", "left"
        )
        .transform(with_city, shop, "left")
        .transform(through_copies, shop, films, "left")
    )


def film_categories(shop: Shop) -> DataFrame:
    """Return film links to existing categories with the category ``name``, keeping duplicates."""
    return shop.film_category.join(shop.category, "category_id")


def customer_accounts(shop: Shop) -> DataFrame:
    """Return the customer accounts with a ``has_customer`` match flag for left joins."""
    return _with_match_flag(shop.renter, "has_customer")


def is_active() -> Column:
    """Return whether an account is currently active. Only the value 1 counts as active."""
    return F.col("active") == 1


def filter_known_customers(rows: DataFrame, shop: Shop) -> DataFrame:
    """Keep rows whose ``customer_id`` matches a customer account."""
    return rows.join(shop.renter, "customer_id", "semi")


def staff_names(shop: Shop) -> DataFrame:
    """Return the ``staff_id`` and ``staff_name`` of each staff member."""
    return shop.staff.select("staff_id", staff_name().alias("staff_name"))


def film_rentals(shop: Shop) -> DataFrame:
    """Return the rentals that match a film row, with the film columns added."""
    return with_film(with_rental_date_columns(shop.rental), shop)


def rentals_by_category(shop: Shop) -> DataFrame:
    """Return one row per rental and distinct ``category_id``, even if the film row is missing."""
    category_links = film_categories(shop).select("film_id", "category_id").distinct()
    return through_copies(with_rental_date_columns(shop.rental), shop, category_links)


def customer_days(shop: Shop) -> DataFrame:
    """Return distinct (``customer_id``, ``rental_day``) pairs for customers with an account."""
    return filter_known_customers(
        with_rental_date_columns(shop.rental)
        .select("customer_id", "rental_day")
        .distinct(),
        shop,
    )


def rentals_with_payments(shop: Shop) -> DataFrame:
    """Return one row per rental, with ``payments``, ``revenue``, ``max_paid`` and ``min_paid``.

    All four are null for an unpaid rental. Payments are pre-aggregated, so the join is one-to-one
    even if most payments belong to a single rental.
    """
    payment_stats = shop.payment.groupBy("rental_id").agg(
        F.count("*").alias("payments"),
        F.sum("amount").alias("revenue"),
        F.max("amount").alias("max_paid"),
        F.min("amount").alias("min_paid"),
    )
    return with_rental_date_columns(shop.rental).join(
        payment_stats, "rental_id", "left"
    )


def _with_match_flag(table: DataFrame, flag_col: str) -> DataFrame:
    return table.withColumn(flag_col, F.lit(True))


def _nullify_unmatched_key(rows: DataFrame, key: str, flag_col: str) -> DataFrame:
    return rows.withColumn(key, F.when(F.col(flag_col), F.col(key)))
