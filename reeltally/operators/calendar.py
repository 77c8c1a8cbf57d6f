"""Operators for data that is already aggregated by day or month.

Their windows hold at most one row per calendar day regardless of the input size, so they need no
further partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reeltally.functions.numbers import coalesce_zero
from reeltally.functions.times import day_literal


def calendar_window(
    order_col: Column | str, group_cols: Sequence[Column | str] = ()
) -> WindowSpec:
    """Return a window over each group's rows in calendar order."""
    return Window.partitionBy(*group_cols).orderBy(order_col)


def aggregate_over_calendar(aggregate: Column) -> Column:
    """Evaluate ``aggregate`` over the whole calendar and return the result on every row."""
    return aggregate.over(Window.partitionBy())


def change_from_previous(value_col: str, window: WindowSpec) -> Column:
    """Return the difference from the previous row, ignoring calendar gaps; 0 for the first row."""
    return coalesce_zero(F.col(value_col) - F.lag(value_col).over(window))


def date_range(start: Column, end: Column) -> Column:
    """Return the array of dates from ``start`` to ``end`` inclusive, in any session time zone."""
    return F.transform(
        F.sequence(F.lit(0), F.datediff(end, start)), lambda offset: start + offset
    )


def distinct_days(df: DataFrame, date_col: str) -> list[date]:
    """Collect a column's distinct dates. The date range, not the row count, bounds the result."""
    return [row[date_col] for row in df.select(date_col).distinct().collect()]


def day_filter(date_col: Column, days: Sequence[date]) -> Column:
    """Return a predicate for ``date_col`` in ``days`` that is pushed down to the Parquet scan."""
    return date_col.isin([day_literal(day) for day in days])


def fill_gaps(
    df: DataFrame,
    order_col: str,
    group_cols: Sequence[str] = (),
    through: Column | None = None,
) -> DataFrame:
    """Add a row of zeros for each missing date or number in ``order_col``.

    Each group is filled from its first row to its last, or to ``through`` (inclusive) if given.
    Rows after ``through`` are dropped.
    """
    position = F.col(order_col)
    next_position = F.lead(position).over(calendar_window(order_col, group_cols))
    stop = (
        F.coalesce(next_position, position + 1)
        if through is None
        else F.least(next_position, through + 1)
    )
    expanded = (
        df.withColumn("_steps", (stop - position).cast("int"))
        .where("_steps > 0")
        .withColumn("_step", F.explode(F.sequence(F.lit(0), F.col("_steps") - 1)))
    )
    values = [
        F.when(F.col("_step") == 0, F.col(name)).otherwise(0).alias(name)
        for name in df.columns
        if name not in (order_col, *group_cols)
    ]
    return expanded.select(
        *group_cols, (position + F.col("_step")).alias(order_col), *values
    )


def expand_to_periods(df: DataFrame, date_col: str, grains: Sequence[str]) -> DataFrame:
    """Repeat each row for every grain: 'day', 'week' (from Monday), 'month', 'year' or 'all'.

    Adds ``grain`` and ``period_start``, which is null for 'all'.
    """
    untruncated = {"day": F.col(date_col), "all": F.lit(None).cast("date")}
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            untruncated.get(grain, F.trunc(date_col, grain)).alias("period_start"),
        )
        for grain in grains
    ]
    return df.select("*", F.inline(F.array(*periods)))


def count_events(df: DataFrame, date_col: str, **events: Column) -> DataFrame:
    """Count each type of event per day, returning the day as ``date_col``.

    Each keyword names a count column and gives a row's date for that event, or null if it has none.
    Running sums of these counts avoid a range join of every row to every day of its interval.
    """
    event_dates = df.select(
        F.posexplode(F.array(*events.values())).alias("_event", date_col)
    )
    counts = [
        F.count_if(F.col("_event") == index).alias(name)
        for index, name in enumerate(events)
    ]
    return event_dates.where(F.isnotnull(date_col)).groupBy(date_col).agg(*counts)
