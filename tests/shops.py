"""Small shop datasets for tests. All names, payments and malformed lines are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reeltally.sources.schemas import SCHEMAS

Tables = dict[str, list[tuple]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def at(text: str) -> datetime:
    """Parse ``MM-DD HH:MM`` as a timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def add_rows(folder: str | Path, **tables: list[tuple]) -> None:
    """Append the given rows to each named table as a new Parquet file."""
    for name, rows in tables.items():
        columns = [column.split() for column in SCHEMAS[name].split(", ")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        table_dir = Path(folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(records, schema), table_dir / "_arriving")
        (table_dir / "_arriving").rename(part_file)


def write_shop(
    folder: Path, tables: Tables | None = None, **overrides: list[tuple]
) -> str:
    """Write all source tables and return the folder path. Unspecified tables are empty."""
    add_rows(folder, **{name: [] for name in SCHEMAS} | (tables or {}) | overrides)
    return str(folder)


TINY_TABLES: Tables = {
    "film": [(1, "Alpha", 3, "G"), (2, "Beta", 3, "PG"), (3, "Gamma", 5, "PG")],
    "category": [(1, "Action"), (2, "Comedy"), (3, "Drama")],
    "film_category": [(1, 1), (2, 2)],
    "inventory": [(10, 1), (11, 1), (20, 2), (30, 3)],
    "city": [(1, "Avon"), (2, "Bree")],
    "address": [(1, 1), (2, 2)],
    "renter": [(1, 1, 1), (2, 2, 0)],
    "staff": [(1, "Ann", "Lee"), (2, "Bo", None), (3, "Cy", "Roe")],
    "payment": [
        (1, 1, Decimal("2.99"), 1, at("01-01 23:00")),
        (2, 1, Decimal("1.00"), 1, at("01-05 01:00")),
        (3, 2, Decimal("4.99"), 1, at("01-01 10:00")),
        (4, 6, Decimal("0.99"), 1, at("01-04 09:00")),
    ],
    "rental": [
        (1, at("01-01 23:00"), at("01-05 01:00"), 10, 1, 1),
        (2, at("01-01 10:00"), at("01-06 10:00"), 20, 1, 1),
        (3, at("01-01 12:00"), at("01-05 13:00"), 11, 2, 2),
        (4, at("01-03 09:00"), None, 10, 2, 2),
        (5, at("01-03 10:00"), at("01-04 09:00"), 11, 2, 2),
        (6, at("01-04 09:00"), None, 30, 1, 1),
    ],
}

# The last two sort differently in UTF-8 and UTF-16; the two before differ in Unicode form only.
_LABELS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    'b,\t"\n',
    "\u00e9",
    "e\u0301",
    "\uff21",
    "\U0001d504",
]
_AMOUNTS = [
    None,
    *map(Decimal, ["0", "-1.50", "0.99", "2.99", "2.99", "9999999999.99"]),
]
_ONE_MICROSECOND = timedelta(microseconds=1)


def generate_edge_case_tables(seed: int) -> Tables:
    """Generate tables with ties, nulls, dangling foreign keys, skew and boundary timestamps."""
    rng = random.Random(seed)

    def generate_foreign_key(max_id: int) -> int | None:
        return rng.choices([None, 2**62, 1, rng.randint(1, max_id)], [1, 1, 7, 12])[0]

    def generate_timestamp() -> datetime:
        # Cover a year boundary, a leap day and the start of daylight saving time in New York.
        day_offset = rng.choice(
            [-30, -29, -2, -1, 0, 1, 7, 59, 69, 69, 69, rng.randint(-370, 100)]
        )
        time_offset = timedelta(
            minutes=30 * rng.randint(0, 7)
        ) + _ONE_MICROSECOND * rng.choice([0, 0, 0, 1, -1])
        return at("01-01 00:00") + timedelta(days=day_offset) + time_offset

    def generate_rental() -> tuple:
        start = generate_timestamp()
        end = (
            start
            + timedelta(days=rng.randint(-2, 6))
            + _ONE_MICROSECOND * rng.randint(-1, 1)
        )
        return (
            start,
            rng.choices([end, None], [9, 1])[0],
            generate_foreign_key(100),
            generate_foreign_key(30),
            generate_foreign_key(6),
        )

    def generate_payment(rentals: list[tuple]) -> tuple:
        rental_id = generate_foreign_key(len(rentals))
        start = (
            rentals[rental_id - 1][0]
            if rental_id in range(1, len(rentals) + 1)
            else generate_timestamp()
        )
        delay = timedelta(seconds=rng.choice([0, 60, 120, 86_400, -86_400, 900_000]))
        paid_at = rng.choices(
            [start + delay + _ONE_MICROSECOND * rng.randint(-1, 1), None], [9, 1]
        )[0]
        return rental_id, rng.choice(_AMOUNTS), generate_foreign_key(30), paid_at

    def generate_csv_line(rentals: list[tuple]) -> str | None:
        *fields, paid_at = rng.randint(650, 750), *generate_payment(rentals)
        fields.append(paid_at and f"{paid_at:%Y-%m-%d %H:%M:%S}")
        field_strings = ["" if field is None else str(field) for field in fields]
        line = rng.choice([",", " , "]).join(field_strings)
        return rng.choice(
            [line] * 9 + [line[:-3], f"{line},", line.replace(".", "x"), None]
        )

    rental_rows = [generate_rental() for _ in range(450)]
    rental_rows += [rental_rows[0]] * 30 + rng.sample(rental_rows, 20)
    for customer_id in (1, 2, 3):
        inventory_ids = rng.sample(range(100), 70)
        rental_rows += [
            (at("03-10 02:30"), None, inventory_id, customer_id, 1)
            for inventory_id in inventory_ids
        ]
    rng.shuffle(rental_rows)

    change_feed = []
    for change_id in range(1, 200):
        op = rng.choice("IUUUDi?")
        row = (None,) * 5 if op == "D" or rng.random() < 0.1 else generate_rental()
        change_feed.append(
            (
                change_id,
                op,
                generate_timestamp(),
                rng.choice([7, rng.randint(680, 730), change_id]),
                *row,
            )
        )

    def generate_rows_with_ids(n_rows: int, row_factory) -> list[tuple]:
        return [(row_id, *row_factory()) for row_id in range(1, n_rows + 1)]

    film_categories = [
        (rng.choice([None, *range(1, 75)]), generate_foreign_key(9)) for _ in range(110)
    ]
    durations = [None, -1, 0, 1, 3, 3, 5, 2**31 - 1]
    return {
        "rental": [(rental_id, *row) for rental_id, row in enumerate(rental_rows, 1)],
        "payment": generate_rows_with_ids(700, lambda: generate_payment(rental_rows)),
        "inventory": [
            (
                inventory_id,
                (
                    generate_foreign_key(70)
                    if inventory_id % 3 == 0
                    else inventory_id % 75
                ),
            )
            for inventory_id in range(1, 105)
        ],
        "film": generate_rows_with_ids(
            70, lambda: map(rng.choice, [_LABELS, durations, _LABELS])
        ),
        "film_category": [*film_categories, (1, 2), (1, 2)],
        "category": generate_rows_with_ids(10, lambda: [rng.choice(_LABELS)]),
        "renter": generate_rows_with_ids(
            33, lambda: (generate_foreign_key(20), rng.choice([1, 1, 0, 2, None]))
        ),
        "address": generate_rows_with_ids(20, lambda: [generate_foreign_key(8)]),
        "city": generate_rows_with_ids(9, lambda: [rng.choice(_LABELS)]),
        "staff": generate_rows_with_ids(8, lambda: rng.choices(_LABELS[:5], k=2)),
        "rental_feed": change_feed + rng.sample(change_feed, 40),
        "payment_upload": generate_rows_with_ids(
            150, lambda: ("till.csv", generate_csv_line(rental_rows))
        ),
    }
