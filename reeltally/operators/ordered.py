"""Skew-resistant running sums, running maxima, lag and lead over groups of any size.

A plain window processes a whole group in one task. Here, sampling identifies oversized groups and
range-partitions them into slices. Each slice is evaluated as an ordinary window, then combined with
a carry-over from the other slices, computed from one summary row per slice. Sampling only affects
load balancing: the result is exact for any slice boundaries.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from reeltally.functions.numbers import coalesce_zero
from reeltally.operators.frames import join_null_safe
from reeltally.operators.tasks import tasks_for

MIN_SLICE_ROWS_SETTING = "spark.reeltally.minSliceRows"
_MIN_SLICE_ROWS = 50_000
_SAMPLES_PER_SLICE = 16
_MIN_CUTS, _MAX_CUTS = 256, 65_536
_MICROSECOND_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class WindowAggregate(NamedTuple):
    """A window function that can be evaluated per slice and then merged.

    ``over`` evaluates it over a window of either rows or slice summaries. ``summarise`` reduces a
    slice's values and sort keys to its summary. ``combine`` merges the result within a slice with
    the carry-over from the other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> WindowAggregate:
    """Sum ``value`` over the group's preceding rows; 0 if there are none."""
    return WindowAggregate(
        value,
        over=lambda value, window: coalesce_zero(
            F.sum(value).over(_preceding_rows(window))
        ),
        summarise=lambda value, sort_key: F.sum(value),
        combine=lambda local, carry: local + coalesce_zero(carry),
    )


def max_before(value: Column) -> WindowAggregate:
    """Take the maximum ``value`` over the group's preceding rows; null if there are none."""
    return WindowAggregate(
        value,
        over=lambda value, window: F.max(value).over(_preceding_rows(window)),
        summarise=lambda value, sort_key: F.max(value),
        combine=F.greatest,
    )


def previous_row(*cols: str) -> WindowAggregate:
    """Get ``cols`` from the group's previous row as a struct; null for the first row."""
    return WindowAggregate(
        F.struct(*cols),
        over=lambda row, window: F.lag(row).over(window),
        summarise=F.max_by,
        combine=F.coalesce,
    )


def next_row(*cols: str) -> WindowAggregate:
    """Get ``cols`` from the group's next row as a struct; null for the last row."""
    return WindowAggregate(
        F.struct(*cols),
        over=lambda row, window: F.lead(row).over(window),
        summarise=F.min_by,
        combine=F.coalesce,
    )


class OrderedGroups:
    """A window partitioned by ``keys`` and sorted by ``order_cols``, ascending with nulls first.

    With no keys, all rows form one group. ``order_cols`` must be unique within a group and should
    end with an id: rows are sampled by the hash of that column, a filter that Spark pushes below
    joins. The constructor runs the sampling job on ``reference_df``, which may be any DataFrame with
    about the same distribution as those later passed to :meth:`fold`. The number of sort tasks
    scales with its size.
    """

    def __init__(
        self, reference_df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ):
        self.keys = list(keys)
        self.order = list(order_cols)
        self._group = F.xxhash64(*keys, F.lit(0))
        self._cuts_type = MapType(
            StringType(), ArrayType(reference_df.select(*order_cols).schema)
        )
        self._cuts = self._draw_cuts(reference_df)
        self._tasks = tasks_for(reference_df)

    def fold(self, df: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add a column to ``df`` for each named window aggregate."""
        is_large = self._tasks > df.sparkSession.sparkContext.defaultParallelism
        if not self._cuts:
            partitioned = (
                df.repartition(self._tasks, *self.keys)
                if is_large and self.keys
                else df
            )
            return self._fold_within(partitioned, self.keys, aggregates)

        slice_keys = [*self.keys, "_slice"]
        # Force a shuffle: input already partitioned by group would satisfy the window and stay skewed.
        repartition_args = [self._tasks, *slice_keys] if is_large else slice_keys
        partitioned = self._sliced(df).repartition(*repartition_args)
        local_results = self._fold_within(partitioned, slice_keys, aggregates)
        large_groups = self._sliced(df.where(self._group.isin(list(self._cuts))))
        # There are at most two slices per boundary, so at most 2 * _MAX_CUTS rows are broadcast.
        carry = F.broadcast(self._fold_slices(large_groups, aggregates))
        combined_cols = [
            agg.combine(F.col(name), F.col(f"_inherited_{name}")).alias(name)
            for name, agg in aggregates.items()
        ]
        return join_null_safe(local_results, carry, slice_keys).select(
            *df.columns, *combined_cols
        )

    def _fold_within(
        self, df: DataFrame, keys: list[str], aggregates: dict[str, WindowAggregate]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self.order)
        return df.withColumns(
            {name: agg.over(agg.value, window) for name, agg in aggregates.items()}
        )

    def _fold_slices(
        self, sliced: DataFrame, aggregates: dict[str, WindowAggregate]
    ) -> DataFrame:
        """Return one row per slice with its carry-over from the group's other slices."""
        sort_key = F.struct(*self.order)
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        summary_cols, carry_cols = [], []
        for name, agg in aggregates.items():
            summary_cols.append(agg.summarise(agg.value, sort_key).alias(name))
            carry_cols.append(agg.over(F.col(name), window).alias(f"_inherited_{name}"))
        summaries = sliced.groupBy(*self.keys, "_slice").agg(*summary_cols)
        return summaries.select(*self.keys, "_slice", *carry_cols)

    def _draw_cuts(self, df: DataFrame) -> dict[int, list[str]]:
        """Return each group's slice boundaries in order, as JSON; at most ``_MAX_CUTS`` in total.

        Every 16th sampled row of a group is a boundary. Slice size grows with the number of shuffle
        partitions, which keeps the whole sample below a sixteenth of an average partition.
        """
        conf = df.sparkSession.conf
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        default_rows = max(_MIN_SLICE_ROWS, 16 * _SAMPLES_PER_SLICE * num_partitions)
        slice_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(default_rows)))
        max_boundaries = min(max(2 * num_partitions, _MIN_CUTS), _MAX_CUTS)

        sample_hash = F.xxhash64(self.order[-1])
        is_sampled = (
            F.pmod(sample_hash, F.lit(max(slice_rows // _SAMPLES_PER_SLICE, 1))) == 0
        )
        sample_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*self.order)
        )
        boundaries_df = (
            df.select(*self.keys, *self.order)
            .where(F.isnotnull(self.order[-1]) & is_sampled)
            .orderBy(sample_hash)
            .limit(max_boundaries * _SAMPLES_PER_SLICE)
            .withColumn("_draw", sample_rank)
            .where(F.col("_draw") % _SAMPLES_PER_SLICE == 0)
            .select(
                self._group,
                "_draw",
                F.to_json(F.struct(*self.order), _MICROSECOND_FORMAT_OPTIONS),
            )
        )
        boundaries = defaultdict(list)
        for group, _, boundary in sorted(boundaries_df.collect()):
            boundaries[group].append(boundary)
        return boundaries

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of group boundaries at or before a row, using binary search."""
        sliced = self._with_cuts(df).withColumn("_slice", F.lit(0))
        for bit in reversed(range(max(map(len, self._cuts.values())).bit_length())):
            candidate = F.col("_slice") + (1 << bit)
            reaches_boundary = F.get("_cuts", candidate - 1) <= F.struct(*self.order)
            sliced = sliced.withColumn(
                "_slice", F.coalesce(F.when(reaches_boundary, candidate), "_slice")
            )
        return sliced.drop("_cuts")

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        """Add ``_cuts``, the array of the group's slice boundaries; null for an unsplit group."""
        json_entries = ",".join(
            f'"{group}":[{",".join(boundaries)}]'
            for group, boundaries in self._cuts.items()
        )
        by_group = F.from_json(F.lit(f"{{{json_entries}}}"), self._cuts_type)
        if not self.keys:
            return df.withColumn("_cuts", F.map_values(by_group)[0])
        entries = F.explode(by_group).alias("_group", "_cuts")
        boundaries_df = F.broadcast(df.sparkSession.range(0, 1, 1, 1).select(entries))
        is_same_group = self._group == F.col("_group").cast("bigint")
        return df.join(boundaries_df, is_same_group, "left").drop("_group")
