"""Merge overlapping or nearby time intervals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.ordered import OrderedGroups, max_before, sum_before


def merge_intervals(
    df: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    weight_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart, summing weights."""
    aggregates = [F.max(end_col).alias(end_col), F.sum(weight_col).alias(weight_col)]
    groups = OrderedGroups(df, [key], [start_col])
    with_max_end = groups.fold(
        df.groupBy(key, start_col).agg(*aggregates), _reach=max_before(F.col(end_col))
    )
    is_within_gap = F.col(start_col) - F.col("_reach") <= F.lit(max_gap)
    flagged = with_max_end.withColumn("_opens", F.when(is_within_gap, 0).otherwise(1))
    return (
        groups.fold(flagged, _opened=sum_before(F.col("_opens")))
        .groupBy(key, (F.col("_opened") + F.col("_opens")).alias("_run"))
        .agg(F.min(start_col).alias(start_col), *aggregates)
        .drop("_run")
    )
