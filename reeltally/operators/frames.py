"""Helpers for reshaping and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltally.functions.numbers import coalesce_zero


def conform_to_schema(rows: DataFrame, schema: StructType | str) -> DataFrame:
    """Select, order and cast columns to match ``schema``. All of its columns must be present."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    types = {f"`{field.name}`": field.dataType.simpleString() for field in fields}
    return rows.selectExpr(
        *(f"cast({name} as {dtype}) as {name}" for name, dtype in types.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows(
    rows: DataFrame, keys: Sequence[Column | str], count_col: str
) -> DataFrame:
    """Group by ``keys`` and return each group's row count as ``count_col``."""
    return rows.groupBy(*keys).agg(F.count("*").alias(count_col))


def global_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Aggregate all of ``rows`` into a scalar subquery that any other DataFrame can use."""
    return rows.agg(aggregate).scalar()


def join_null_safe(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table that is unique on ``keys``, using null-safe equality.

    Also use this to join an aggregate back to rows with a hot key. A plain equi-join reuses the
    aggregate's partitioning, which stops Spark from splitting the skewed partition. The null-safe
    condition forces a new shuffle on both sides, so skew join optimisation can apply.
    """
    renamed = {key: f"_group_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in renamed.items()]
    return rows.join(lookup.withColumnsRenamed(renamed), conditions, how).drop(
        *renamed.values()
    )


def for_each(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Cross join ``rows`` with the distinct non-null values in the single column of ``values``.

    The values are sent to every task, so their cardinality must not grow with the data: days,
    months or a fixed number of groups.
    """
    (name,) = values.columns
    with_values = rows.withColumn(name, global_aggregate(values, F.collect_set(name)))
    return with_values.withColumn(name, F.explode_outer(name)).where(F.isnotnull(name))


def add_stored_totals(stored: DataFrame, increments: DataFrame, key: str) -> DataFrame:
    """Return updated totals for the keys in ``increments`` by adding any ``stored`` values."""
    total_cols = [name for name in increments.columns if name != key]
    joined = increments.join(
        stored.select(key, F.struct(*total_cols).alias("_stored")), key, "left"
    )
    totals = [
        (F.col(name) + coalesce_zero(f"_stored.{name}")).alias(name)
        for name in total_cols
    ]
    return joined.select(key, *totals)
