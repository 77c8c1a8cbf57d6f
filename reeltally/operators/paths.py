"""Join a large table through a chain of lookup tables, shuffling it at most once."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class JoinStep(NamedTuple):
    """One join in a chain. Every step after a 'left' join must also be 'left'."""

    table: DataFrame
    key: str
    how: str = "inner"


def join_path(
    df: DataFrame, first_step: JoinStep, *remaining_steps: JoinStep
) -> DataFrame:
    """Join ``df`` to each table in turn.

    The tables in ``remaining_steps`` are broadcast if they all fit the broadcast threshold.
    Otherwise the lookup tables are joined to each other first, so that ``df`` is shuffled once
    instead of once per step. Spark cannot make this choice itself: without table statistics it
    estimates a join's size as the product of its inputs.
    """
    if not all(fits_broadcast(step.table) for step in remaining_steps):
        return df.join(
            join_path(first_step.table, *remaining_steps),
            first_step.key,
            first_step.how,
        )
    df = df.join(*first_step)
    for table, key, how in remaining_steps:
        df = df.join(F.broadcast(table), key, how)
    return df


def fits_broadcast(df: DataFrame) -> bool:
    """Whether all that ``table`` reads is within ``spark.sql.autoBroadcastJoinThreshold``.

    This runs no job. It suits tables that have no more rows than their inputs together.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return input_bytes(df) <= threshold


def input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df`` from plan statistics, without triggering a job."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    return sum(int(str(size)) for size in sizes)
