"""Tree aggregation of a fixed-size count matrix over a corpus of any size."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.arrays import (
    Batches,
    make_batch,
    binary_to_matrix,
    columns_to_numpy,
    matrix_to_binary,
)
from reeltally.llm.columns import task_count

_TASK_BYTES = 16 << 20
_FAN_IN = 1024
_PARTIAL_COUNTS_SCHEMA = "shard long, team long, counts binary"

Finalizer = Callable[[int, np.ndarray], np.ndarray]


def _identity(shard: int, counts: np.ndarray) -> np.ndarray:
    return counts


def tree_aggregate_counts(
    df: DataFrame,
    count_fn: Callable[[Batches], np.ndarray],
    finish: Finalizer = _identity,
) -> np.ndarray:
    """Sum the per-task results of ``count_fn``, each an int64 matrix with one row per shard.

    Each shard is tree-aggregated independently, so no task sums more than about a thousand partial
    results. A shard's final task applies ``finish`` to it. Only the finalized results are
    collected, and their size is independent of the corpus and cluster size.
    """

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = count_fn(batches)
        context = TaskContext.get()
        group_ids = np.full(len(counts), context.partitionId() if context else 0)
        yield make_batch(
            shard=np.arange(len(counts)),
            team=group_ids,
            counts=matrix_to_binary(counts),
        )

    n_groups = task_count(df, _TASK_BYTES)
    partial_counts = df.coalesce(n_groups).mapInArrow(
        count_partition, _PARTIAL_COUNTS_SCHEMA
    )
    while (n_groups := -(-n_groups // _FAN_IN)) > 1:
        partial_counts = _merge_partial_counts(partial_counts, n_groups, _identity)
    results = _merge_partial_counts(partial_counts, 1, finish).toArrow()
    if not results.num_rows:
        results = pa.Table.from_batches(_combine(finish, count_partition([])))
    return binary_to_matrix(
        results.sort_by("shard")["counts"].combine_chunks(), np.int64
    )


def _merge_partial_counts(
    partial_counts: DataFrame, n_groups: int, finish: Finalizer
) -> DataFrame:
    regrouped = partial_counts.withColumn("team", F.col("team") % n_groups).repartition(
        "shard", "team"
    )
    return regrouped.mapInArrow(partial(_combine, finish), _PARTIAL_COUNTS_SCHEMA)


def _combine(finish: Finalizer, batches: Batches) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for batch in batches:
        keys = zip(*columns_to_numpy(batch, "shard", "team"))
        for key, counts in zip(keys, binary_to_matrix(batch["counts"], np.int64)):
            totals[key] += counts
    for (shard, group_id), counts in totals.items():
        yield make_batch(
            shard=[shard], team=[group_id], counts=[finish(shard, counts).tobytes()]
        )
