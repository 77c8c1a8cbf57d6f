"""Exact medians and quantile scores without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.frames import join_null_safe, count_rows
from reeltally.operators.ordered import OrderedGroups, sum_before
from reeltally.sources.scratch import materialize


def lower_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``keys`` and lower median of ``value_col``, computed from value counts."""
    group_cols = [*keys, "_all"]
    counts = materialize(
        count_rows(df.withColumn("_all", F.lit(0)), [*group_cols, value_col], "_rows")
    )
    cumulative = OrderedGroups(counts, group_cols, [value_col]).fold(
        counts, _below=sum_before(F.col("_rows"))
    )
    totals = counts.groupBy(*group_cols).agg(F.sum("_rows").alias("_total"))
    is_median = "2 * _below < _total and _total <= 2 * (_below + _rows)"
    return (
        join_null_safe(cumulative, totals, group_cols)
        .where(is_median)
        .select(*keys, value_col)
    )


def with_quantile_scores(df: DataFrame, levels: int, **measures: Column) -> DataFrame:
    """Add a score from 1 to ``levels`` for each named numeric measure, which must not be null.

    If k of the n rows have a strictly lower value, a row scores 1 + levels * k // n, so ties get the
    same score. Only each score's lower bound is collected; ``df`` is read several times.
    """
    unpivoted = df.select(
        F.posexplode(F.array(*measures.values())).alias("measure", "value")
    )
    histogram = count_rows(unpivoted, ["measure", "value"], "rows")
    level = F.call_function("div", F.col("below") * levels, F.lit(max(df.count(), 1)))
    lower_bounds = (
        OrderedGroups(histogram, ["measure"], ["value"])
        .fold(histogram, below=sum_before(F.col("rows")))
        .groupBy("measure", (level + 1).alias("score"))
        .agg(F.min("value").alias("value"))
        .collect()
    )

    def build_score(measure_index: int, value: Column) -> Column:
        bounds = sorted(
            (bound for bound in lower_bounds if bound.measure == measure_index),
            reverse=True,
        )
        return F.coalesce(
            *(F.when(value >= bound.value, bound.score) for bound in bounds), F.lit(1)
        )

    scores = {
        name: build_score(index, value)
        for index, (name, value) in enumerate(measures.items())
    }
    return df.withColumns(scores)
