"""Small test corpora and brute-force reference implementations. All texts here are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.compare import collect_sorted_rows

DOCS_SCHEMA = "doc_id long, text string"
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "One  TWO\tthree ",
    "  don't  \n\n we'll 's\r\n",
    "Ärger İ ß é\u00a0 no\u2003 break\u0085 here \u3000 x",
    "日本語 😀😀 \U0001d504 \x00 end",
    "x" * 70 + " " + "x" * 69 + "y",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "row key size score spans position positions start length kept label node ids shard a".split()


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a JVM-backed DataFrame, so that reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in [*CONFLICTING_COLUMNS, "odd.name"] if name not in df.columns
    ]
    return df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def fold(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", fold(text))


def generate_text(rng: random.Random, n_words: int) -> str:
    syllables = "ba de ki lo mu na pe ri so tu an el or é".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def query_sample(folder: str, sql: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in ("documents", "labels", "embeddings", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection.sql(sql).fetchall()


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    assert collect_sorted_rows(result) == query_sample(
        folder, f"SELECT {', '.join(result.columns)} FROM ({sql}) ORDER BY ALL"
    )
