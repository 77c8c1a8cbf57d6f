"""Data quality checks that fail a job before it writes invalid data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.frames import count_rows


class DataCheckError(ValueError):
    """Raised when a job's output violates a constraint of its target table."""


def require_unique_key(df: DataFrame, key: str) -> None:
    """Raise ``DataCheckError`` if ``key`` contains nulls or duplicates."""
    counts = count_rows(df, [key], "times")
    if (
        violations := counts.where(F.isnull(key) | (F.col("times") > 1))
        .orderBy(key)
        .take(5)
    ):
        details = ", ".join(f"{row[key]} in {row.times} rows" for row in violations)
        raise DataCheckError(f"{key} must be filled and unique, but found {details}")


def require_same_keys(actual: DataFrame, expected: DataFrame, key: str) -> None:
    """Raise ``DataCheckError`` unless both DataFrames have the same keys, each exactly once."""
    tagged_keys = actual.select(key, F.lit(1).alias("side")).union(
        expected.select(key, F.lit(-1))
    )
    counts = tagged_keys.groupBy(key).agg(
        F.count("*").alias("times"), F.sum("side").alias("surplus")
    )
    if violations := counts.where("times != 2 or surplus != 0").orderBy(key).take(5):
        raise DataCheckError(
            f"rows were lost or repeated for {key} {[r[key] for r in violations]}"
        )
