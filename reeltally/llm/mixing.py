"""Mixing sources by weights that change in the course of training. Built-in functions only.

A schedule lists a source's weight at equally spaced moments from the start of training to its end,
and is linear in between. Its integral decides how much of the source is taken, and its shape when.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.numbers import coalesce_zero
from reeltally.llm.columns import nest_row, task_count, unnest_row, word_count
from reeltally.operators.frames import join_null_safe, global_aggregate
from reeltally.operators.ordered import OrderedGroups, sum_before
from reeltally.sources.scratch import Workspace, materialize

_SLICE_BYTES = 32 << 20
_LEAST_SLICE_BITS, _MOST_SLICE_BITS = 10, 22


def assign_schedules_round_robin(
    docs: DataFrame, cycle: Sequence[Sequence[float]]
) -> DataFrame:
    """Each ``source`` of ``docs`` with a ``schedule``, dealt in turn by code point, null last."""
    sources = materialize(
        docs.select("source", F.isnull("source").alias("is_null")).distinct()
    )
    by_name = OrderedGroups(sources, [], ["is_null", "source"])
    ranked = by_name.fold(sources, rank=sum_before(F.lit(1)))
    schedules = F.array(*(F.lit([float(weight) for weight in each]) for each in cycle))
    return ranked.select(
        "source", schedules[F.col("rank") % len(cycle)].alias("schedule")
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, the source's ``target``, and their ``positions``.

    ``size`` is the number of words unless given. Sources divide ``share`` of the total size by the
    integrals of their ``schedules``; a target stops at ``max_epochs`` times its source's size, and
    the others take up the excess. A source is read in a shuffled order, again and again, and a
    document is taken each time its middle falls within the target, which is therefore missed by
    half a document at most. Its position, from 0 to 1, is the moment at which the source's
    cumulative demand reaches that middle.

    Null is a source like any other. Nothing is taken from a source without a schedule or with an
    integral of 0, nor is a document of size 0, such as a null or blank text. Null or negative
    weights and sizes are 0, and of several schedules for a source the greatest holds. Every row is
    planned on its own, also if its id is null or repeated. A long document is never cut. Columns
    named like the four new ones are replaced; an empty table gives no rows.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError("share must not be negative and max_epochs must be positive")
    size = F.greatest((word_count() if size is None else size).cast("long"), F.lit(0))
    rows = nest_row(docs, "doc_id", "source", size.alias("size"))
    # A source is read in the order of its tickets. It is sorted in slices that share their leading
    # bits, so no task has all of it, and the number of slices has no effect on the result.
    rows = rows.withColumn("ticket", F.xxhash64(F.lit(seed), "doc_id", "size"))
    rows = rows.withColumn("lead", F.shiftright("ticket", 64 - _slice_bits(docs)))
    rows = rows.withColumn("slice", F.xxhash64("source", "lead"))

    with Workspace() as work:
        slices = rows.groupBy("source", "lead", "slice")
        slices = work.store(slices.agg(F.sum("size").alias("size")))
        sizes = slices.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = work.store(
            join_null_safe(sizes, _with_cumulative_demand(schedules), ["source"])
        )
        slices = slices.withColumn(
            "slice_start", _cumulative_size_before("source", "lead")
        )
        slices = join_null_safe(
            slices, _with_targets(sources, share, max_epochs), ["source"]
        )
        slices = materialize(slices.drop("source", "lead", "size"))

    start = _cumulative_size_before("slice", "ticket", "doc_id")
    placed = rows.join(slices.hint("shuffle_hash"), "slice")
    placed = placed.withColumn(
        "middle", F.col("slice_start") + start + F.col("size") / 2
    )
    reached = F.transform(
        F.sequence(F.lit(0), F.lit(max_epochs - 1)),
        lambda epoch: epoch * F.col("source_size") + F.col("middle"),
    )
    taken = F.filter(
        reached, lambda words: (words < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        taken, lambda words: _invert_demand(words / F.col("target"))
    )
    figures = {name: F.col(name) for name in ("size", "source_size", "target")}
    return unnest_row(placed, **figures, positions=positions)


def build_training_order(plan: DataFrame) -> DataFrame:
    """One row for each of a plan's ``positions``, as its ``position``; range-sorted, ties by id."""
    taken = nest_row(plan, "doc_id", F.explode("positions").alias("position"))
    return unnest_row(
        taken.orderBy("position", "doc_id"), position=F.col("position")
    ).drop("positions")


def _slice_bits(docs: DataFrame) -> int:
    """Enough bits to keep slices small even if one source holds all of ``docs``."""
    wanted = task_count(docs, _SLICE_BYTES).bit_length()
    return min(max(wanted, _LEAST_SLICE_BITS), _MOST_SLICE_BITS)


def _cumulative_size_before(group: str, *order: str) -> Column:
    up_to_here = (
        Window.partitionBy(group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(up_to_here) - F.col("size")


def _with_cumulative_demand(schedules: DataFrame) -> DataFrame:
    """Add ``demand``, the area under a schedule up to each moment, and its mean ``weight``."""
    schedule, zero = F.col("schedule"), F.lit(0.0)
    weights = F.transform(
        F.max(schedule), lambda weight: F.greatest(weight.cast("double"), zero)
    )
    start_and_end = F.when(F.size(schedule) > 1, schedule).otherwise(
        F.concat(schedule, schedule)
    )
    schedules = schedules.groupBy("source").agg(weights.alias("schedule"))
    schedules = schedules.where(F.size(schedule) > 0).withColumn(
        "schedule", start_and_end
    )

    def area(weight: Column, moment: Column) -> Column:
        earlier = F.aggregate(
            F.slice(schedule, 1, moment), zero, lambda total, each: total + each
        )
        return earlier + (weight - schedule[0]) / 2

    schedules = schedules.withColumn("demand", F.transform(schedule, area))
    return schedules.withColumn(
        "weight", F.element_at("demand", -1) / (F.size(schedule) - 1)
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Water-filling without a loop: each ``target`` is ``level * weight``, or its cap if lower.

    Sources reach their caps in the order of cap over weight. If those before one are full, the rest
    of the budget over the rest of the weight is a level; the true level is the highest of these.
    """
    cap = F.col("source_size") * max_epochs
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    wanted = sources.where("weight > 0").withColumn("reach", cap / F.col("weight"))
    filled = OrderedGroups(wanted, [], ["reach", "source"]).fold(
        wanted, full_size=sum_before(cap), full_weight=sum_before(F.col("weight"))
    )
    open_weight = F.greatest((total_weight or 0) - F.col("full_weight"), "weight")
    level = global_aggregate(
        filled, F.max((share * (total_size or 0) - F.col("full_size")) / open_weight)
    )
    return sources.withColumn(
        "target", F.least(coalesce_zero(level * F.col("weight")), cap)
    )


def _invert_demand(part: Column) -> Column:
    """When a source has demanded ``part`` of its target. Between two moments, that is quadratic."""
    schedule = F.col("schedule")
    demand = F.col("demand")
    area = part * F.element_at(demand, -1)
    step = F.size(F.filter(demand, lambda reached: reached < area)) - 1
    first = schedule[step]
    slope = schedule[step + 1] - schedule[step]
    rest = area - demand[step]
    within = (
        2
        * rest
        / (first + F.sqrt(F.greatest(first * first + 2 * slope * rest, F.lit(0.0))))
    )
    return (step + within) / (F.size(schedule) - 1)
