"""Declared schemas of the source tables. Timestamps are local times without a time zone."""

RENTAL_FIELDS = (
    "rental_date",
    "return_date",
    "inventory_id",
    "customer_id",
    "staff_id",
)

_RENTAL_SCHEMA = (
    "rental_id bigint, rental_date timestamp_ntz, return_date timestamp_ntz, "
    "inventory_id bigint, customer_id bigint, staff_id bigint"
)

SCHEMAS = {
    "rental": _RENTAL_SCHEMA,
    "payment": (
        "payment_id bigint, rental_id bigint, amount decimal(12,2), customer_id bigint, "
        "payment_date timestamp_ntz"
    ),
    "inventory": "inventory_id bigint, film_id bigint",
    "film": "film_id bigint, title string, rental_duration int, rating string",
    "film_category": "film_id bigint, category_id bigint",
    "category": "category_id bigint, name string",
    "renter": "customer_id bigint, address_id bigint, active int",
    "address": "address_id bigint, city_id bigint",
    "city": "city_id bigint, city string",
    "staff": "staff_id bigint, first_name string, last_name string",
    "rental_feed": f"change_id bigint, op string, changed_at timestamp_ntz, {_RENTAL_SCHEMA}",
    "payment_upload": "line_id bigint, file_name string, raw_line string",
}

INCREMENTAL_TABLES = ("rental_feed", "payment_upload")
SNAPSHOT_TABLES = tuple(name for name in SCHEMAS if name not in INCREMENTAL_TABLES)

# The primary key of each table that has one. Lookup joins assume these are non-null and unique.
PRIMARY_KEYS = {
    "rental": "rental_id",
    "payment": "payment_id",
    "inventory": "inventory_id",
    "film": "film_id",
    "category": "category_id",
    "renter": "customer_id",
    "address": "address_id",
    "city": "city_id",
    "staff": "staff_id",
}


def column_names(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return [column.split()[0] for column in SCHEMAS[table].split(", ")]
