"""Distributed exchange clustering of words into Brown classes (Uszkoreit and Brants, 2008).

Each pass counts the classes that precede and follow every unit across the corpus. Tasks then
compute the best target class for each of their units, and a fraction of those moves is applied.
Classes and counts are DataFrames with one row per unit, so the number of units is unbounded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.arrays import (
    Batches,
    make_batch,
    binary_to_matrix,
    flatten_bytes,
    columns_to_numpy,
    matrix_to_binary,
    text_slices,
)
from reeltally.llm.columns import task_count
from reeltally.llm.tallies import tree_aggregate_counts
from reeltally.sources.scratch import Workspace, materialize

END = 0
_SHARD_UNITS = 1024
_UNIT_BATCH_SIZE = 32
_FAN_IN = 256
_COUNTS_SCHEMA = "shard long, counts binary"
_UNIT_SCHEMA = "unit long, word long, class long"


class EncodedCorpus(NamedTuple):
    """Texts encoded as unit ids. The classes of the first ``n_shared`` units are broadcast.

    The ``units`` column of ``sequences`` holds each text as :func:`unit_dtype` ids, terminated by
    ``END``. Units beyond ``n_shared`` are replaced there by a shared placeholder. If any exist,
    ``corrections`` holds the ``count`` to add to each (``first``, ``second``) bigram to make its
    count exact.
    """

    sequences: DataFrame
    n_shared: int
    corrections: DataFrame | None


def exchange_classes(
    corpus: EncodedCorpus,
    classes: DataFrame,
    n_classes: int,
    tolerance: float,
    max_passes: int,
) -> tuple[DataFrame, np.ndarray]:
    """Optimize ``classes`` and return the best assignment and its class bigram count matrix.

    ``classes`` holds each ``unit``, its ``class``, and a ``word`` that is hashed to pick the passes
    in which it may move. Class ``END`` is reserved for unit ``END``. Iteration stops once the
    likelihood changes by less than ``tolerance`` nats per token. Simultaneous moves can conflict,
    so a pass that lowers the likelihood is rolled back and retried with half as many moves.
    """
    share, best_score, proposals = 0.75, -np.inf, None
    with Workspace() as workspace:
        for iteration in range(max_passes):
            contexts = workspace.store(_with_context_counts(corpus, classes, n_classes))
            bigrams = tree_aggregate_counts(
                contexts, partial(_count_bigrams, n_classes)
            ).reshape(n_classes, -1)
            score = mutual_information(bigrams)
            gain = score - best_score
            if gain > 0:
                best_score, best_classes, best_bigrams = score, classes, bigrams
            if abs(gain) < tolerance or iteration == max_passes - 1:
                break
            if gain > 0:
                new_proposals = contexts.mapInArrow(
                    partial(_propose_moves, bigrams), f"{_UNIT_SCHEMA}, wish long"
                )
                proposals = workspace.replace(proposals, new_proposals)
                best_classes = proposals.drop("wish")
            else:
                share /= 2
            workspace.release(contexts)
            classes = _apply_moves(proposals, share, iteration)
        return materialize(best_classes), best_bigrams


def collect_shared_classes(classes: DataFrame, n_shared: int) -> np.ndarray:
    """Collect the classes of the first ``n_shared`` units, ordered by unit id."""
    shared = classes.where(F.col("unit") < n_shared).select(
        "unit", F.col("class").cast("int")
    )
    return shared.toArrow().sort_by("unit")["class"].to_numpy()


def unit_dtype(n_units: int) -> np.dtype:
    """Return the smallest dtype that can hold every unit id."""
    return np.min_scalar_type(n_units)


def mutual_information(bigrams: np.ndarray) -> float:
    """Return the mutual information of adjacent classes, in nats.

    This is the per-token log-likelihood gain over a unigram model.
    """
    total = bigrams.sum()
    gain = (
        _n_log_n(bigrams).sum()
        - 2 * _n_log_n(bigrams.sum(axis=0)).sum()
        + _n_log_n(total)
    )
    return float(gain / max(total, 1))


def compute_move_gains(
    contexts: np.ndarray, current_classes: np.ndarray, bigrams: np.ndarray
) -> np.ndarray:
    """Return, per unit and class, the log-likelihood change from moving only that unit there.

    Each row of ``contexts`` holds a unit's successor class counts, predecessor class counts and
    self-transition count. ``current_classes`` holds each unit's class before the move.
    """
    n_classes = len(bigrams)
    one_hot = np.eye(n_classes)[current_classes]
    self_loops = contexts[:, -1:]
    successors = contexts[:, :n_classes] - self_loops * one_hot
    predecessors = contexts[:, n_classes:-1] - self_loops * one_hot
    unit_counts = contexts[:, :n_classes].sum(axis=1, keepdims=True)

    without_unit = bigrams - one_hot[:, :, None] * contexts[:, None, :n_classes]
    without_unit -= predecessors[:, :, None] * one_hot[:, None, :]
    class_counts = bigrams.sum(axis=0) - unit_counts * one_hot
    diagonal = np.einsum("ucc->uc", without_unit)
    baseline = _n_log_n(without_unit)
    off_diagonal = 1 - np.eye(n_classes)
    gains = (
        (_n_log_n(without_unit + successors[:, None, :]) - baseline) * off_diagonal
    ).sum(axis=2)
    gains += (
        (_n_log_n(without_unit + predecessors[:, :, None]) - baseline) * off_diagonal
    ).sum(axis=1)
    gains += _n_log_n(diagonal + successors + predecessors + self_loops) - _n_log_n(
        diagonal
    )
    gains -= 2 * (_n_log_n(class_counts + unit_counts) - _n_log_n(class_counts))
    return gains - (gains * one_hot).sum(axis=1, keepdims=True)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _apply_moves(proposals: DataFrame, share: float, iteration: int) -> DataFrame:
    """Return the classes after applying about ``share`` of the proposed moves, and at least one."""
    unit_hash = F.pmod(F.xxhash64("word", F.lit(iteration)), F.lit(1 << 32)) / (1 << 32)
    min_hash = (
        proposals.where(F.col("wish") != F.col("class"))
        .agg(F.min(unit_hash))
        .first()[0]
    )
    new_class = F.when(unit_hash <= max(share, min_hash or 0), F.col("wish")).otherwise(
        F.col("class")
    )
    return proposals.select("unit", "word", new_class.alias("class"))


def _with_context_counts(
    corpus: EncodedCorpus, classes: DataFrame, n_classes: int
) -> DataFrame:
    """Add a ``contexts`` column to ``classes`` in the layout :func:`compute_move_gains` expects."""
    shared = classes.sparkSession.sparkContext.broadcast(
        collect_shared_classes(classes, corpus.n_shared)
    )
    n_groups = task_count(corpus.sequences)
    count_fn = partial(_count_contexts, shared, n_classes)
    partial_counts = corpus.sequences.coalesce(n_groups).mapInArrow(
        count_fn, _COUNTS_SCHEMA
    )
    while (n_groups := -(-n_groups // _FAN_IN)) > 1:
        regrouped = partial_counts.withColumn("team", F.spark_partition_id() % n_groups)
        partial_counts = regrouped.groupBy("shard", "team").applyInArrow(
            _merge_shard_counts, _COUNTS_SCHEMA
        )
    if corpus.corrections is not None:
        partial_counts = partial_counts.union(
            _compute_context_corrections(corpus, classes, shared, n_classes)
        )
    shards = (
        _with_shard(classes).groupBy("shard").cogroup(partial_counts.groupBy("shard"))
    )
    return shards.applyInArrow(
        _append_shard_contexts, f"{_UNIT_SCHEMA}, contexts binary"
    )


def _with_shard(units: DataFrame) -> DataFrame:
    return units.withColumn("shard", F.expr(f"unit div {_SHARD_UNITS}"))


def _count_contexts(
    shared: Broadcast, n_classes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Count the contexts of the shared units in these sequences, yielding one row per shard."""
    classes = shared.value
    n_shards = -(-len(classes) // _SHARD_UNITS)
    width = 2 * n_classes + 1
    contexts = np.zeros(n_shards * _SHARD_UNITS * width, np.int64)
    for batch in batches:
        for chunk in text_slices(batch["units"]):
            units = (
                flatten_bytes(batch["units"][chunk])[0]
                .view(unit_dtype(len(classes)))
                .astype(np.intp)
            )
            prev_units = np.roll(units, 1)
            np.add.at(contexts, prev_units * width + classes[units], 1)
            np.add.at(contexts, units * width + n_classes + classes[prev_units], 1)
            np.add.at(contexts, units[units == prev_units] * width + 2 * n_classes, 1)
    counts = list(map(_compress_counts, contexts.reshape(n_shards, -1)))
    yield make_batch(shard=np.arange(n_shards), counts=counts)


def _compute_context_corrections(
    corpus: EncodedCorpus, classes: DataFrame, shared: Broadcast, n_classes: int
) -> DataFrame:
    """Convert the bigram corrections into per-shard context count deltas.

    Shared neighbours use a broadcast lookup because they would be hot keys in a join.
    """
    width = 2 * n_classes + 1

    @F.arrow_udf("int")
    def lookup_class(units: pa.Array) -> pa.Array:
        return pa.array(shared.value[units.to_numpy()])

    def build_shard_counts(cells: pa.Table) -> pa.Table:
        units, slots, counts = columns_to_numpy(cells, "unit", "slot", "count")
        contexts = np.zeros((_SHARD_UNITS, width), np.int64)
        contexts[units % _SHARD_UNITS, slots] = counts
        return pa.table(
            {"shard": cells["shard"][:1], "counts": [_compress_counts(contexts)]}
        )

    stack_expr = f"stack(2, first, second, 0, second, first, {n_classes}) as (unit, neighbour, side)"
    pairs = corpus.corrections.selectExpr(stack_expr, "count")
    is_shared = F.col("neighbour") < corpus.n_shared
    neighbour_classes = classes.select(F.col("unit").alias("neighbour"), "class").hint(
        "shuffle_hash"
    )
    shared_pairs = pairs.where(is_shared).withColumn("class", lookup_class("neighbour"))
    with_class = shared_pairs.unionByName(
        pairs.where(~is_shared).join(neighbour_classes, "neighbour")
    )
    self_loops = corpus.corrections.where("first = second").select(
        "first", F.lit(width - 1), "count"
    )
    cells = with_class.selectExpr("unit", "side + class as slot", "count").union(
        self_loops
    )
    totals = cells.groupBy("unit", "slot").agg(F.sum("count").alias("count"))
    return (
        _with_shard(totals)
        .groupBy("shard")
        .applyInArrow(build_shard_counts, _COUNTS_SCHEMA)
    )


def _compress_counts(counts: np.ndarray) -> bytes:
    """Serialize mostly small or zero counts as an item-size byte followed by compressed values."""
    downcast = counts.astype(np.min_scalar_type(-1 - int(np.abs(counts).max())))
    return bytes([downcast.itemsize]) + zlib.compress(downcast.tobytes(), 1)


def _total(tallies: pa.Table) -> np.ndarray:
    total = np.zeros(1, np.int64)
    for compressed in tallies["counts"].to_pylist():
        total = total + np.frombuffer(
            zlib.decompress(compressed[1:]), f"i{compressed[0]}"
        )
    return total


def _merge_shard_counts(tallies: pa.Table) -> pa.Table:
    return pa.table(
        {"shard": tallies["shard"][:1], "counts": [_compress_counts(_total(tallies))]}
    )


def _append_shard_contexts(units: pa.Table, tallies: pa.Table) -> pa.Table:
    contexts = _total(tallies).reshape(_SHARD_UNITS, -1)[
        units["unit"].to_numpy() % _SHARD_UNITS
    ]
    units = units.select(["unit", "word", "class"])
    return units.append_column("contexts", matrix_to_binary(contexts))


def _count_bigrams(n_classes: int, batches: Batches) -> np.ndarray:
    bigrams = np.zeros((n_classes, n_classes), np.int64)
    for batch in batches:
        successors = binary_to_matrix(batch["contexts"], np.int64)[:, :n_classes]
        np.add.at(bigrams, batch["class"].to_numpy(), successors)
    return bigrams.reshape(1, -1)


def _propose_moves(bigrams: np.ndarray, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contexts = binary_to_matrix(batch["contexts"], np.int64)
        classes = batch["class"].to_numpy()
        proposals = []
        for start in range(0, len(batch), _UNIT_BATCH_SIZE):
            current_classes = classes[start:][:_UNIT_BATCH_SIZE]
            gains = compute_move_gains(
                contexts[start:][:_UNIT_BATCH_SIZE], current_classes, bigrams
            )
            gains[:, END] = gains[current_classes == END] = 0
            proposals.append(
                np.where(
                    gains.max(axis=1) > 1e-6, gains.argmax(axis=1), current_classes
                )
            )
        yield batch.drop_columns("contexts").append_column(
            "wish", pa.array(np.concatenate(proposals))
        )
