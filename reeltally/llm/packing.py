"""Packing documents into training sequences by best-fit decreasing (Ding et al., 2024)."""

from __future__ import annotations

import os
from collections.abc import Generator, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltally.llm.arrays import (
    Batches,
    make_batch,
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
    split_text_batches,
)
from reeltally.llm.columns import limit_arrow_batch_size, task_count, unnest_row
from reeltally.llm.tokens import Loader, read_tokenizer, tokenizer_loader
from reeltally.sources.scratch import materialize

_NUMERIC_COLUMNS = (
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "sequence_tokens",
)
_TEXT_BATCH_BYTES = 4 << 20
_TOKENS_PER_BATCH = 1 << 18
_SEQUENCE_BITS = 36
_MIN_SHARD_WINDOWS = 256


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike | None = None,
    window: int = 1024,
    end_id: int = 0,
    carry: Sequence[str] = ("doc_id",),
    pool_tokens: int = 1 << 22,
    shard: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and pack into sequences of at most ``window`` tokens.

    Each document is split into full-window chunks and a shorter remainder. Remainders are assigned,
    longest first, to the best-fitting open sequence. Each task packs successive pools of about
    ``pool_tokens`` consecutive tokens, so no shuffle is needed.

    A task may read non-adjacent files of an ordered input, such as a curriculum, so the pool is
    also flushed when the value of the ``shard`` column changes. A shard of fewer than 256 windows
    is instead packed with the next one, to avoid extra padding from many small shards.

    Returns one row per chunk: the ``carry`` columns, its ``start`` in the document, its ``length``,
    ``doc_tokens``, ``sequence_id`` (unique but not consecutive), its ``offset`` in the sequence,
    ``sequence_tokens``, and its token ``ids`` as little-endian uint32.

    A null or empty text becomes a single ``end_id``. Every row is packed, even if its id is null or
    duplicated, and chunks of equal length keep their input order. Other columns are ignored. Empty
    input returns no rows.

    The layout depends on row order within a task, which after a shuffle can differ between task
    attempts. Materialize the chunks before regrouping them, as :func:`assemble_sequences` does.
    """
    if window < 1 or not carry:
        raise ValueError(
            "window must be positive and at least one column must be carried"
        )
    texts = docs.select(
        F.struct(*carry).alias("row"),
        F.xxhash64(shard or F.lit(0)).alias("shard"),
        F.make_valid_utf8("text").alias("text"),
    )
    schema = StructType([texts.schema["row"]])
    for name in _NUMERIC_COLUMNS:
        schema.add(name, "long")
    load_tokenizer = tokenizer_loader(read_tokenizer(tokenizer_path))
    pack = partial(_pack_partition, load_tokenizer, window, end_id, pool_tokens)
    # Coalesce small partitions: each task leaves a partial sequence and rebuilds its word cache.
    texts = limit_arrow_batch_size(texts).coalesce(task_count(texts))
    chunks = texts.mapInArrow(pack, schema.add("ids", "binary"))
    partition_offset = F.shiftleft(F.spark_partition_id().cast("long"), _SEQUENCE_BITS)
    output_columns = {name: F.col(name) for name in (*_NUMERIC_COLUMNS, "ids")}
    return unnest_row(
        chunks,
        **output_columns | {"sequence_id": partition_offset + F.col("sequence_id")},
    )


def assemble_sequences(
    chunks: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens`` and its ``ids`` padded to ``window``.

    Sequences whose length is a power of two already batch well and are left unpadded. The chunks
    are materialized first so that executor loss cannot mix two layouts of the same rows.
    """
    chunks = materialize(chunks.select("sequence_id", "offset", "length", "ids"))
    ordered_ids = F.array_sort(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(ordered_ids, F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(window)
        .cast("int")
    )
    return sequences.withColumn(
        "ids", F.rpad("ids", 4 * padded_length, F.lit(pad_id.to_bytes(4, "little")))
    )


class WindowCapacityTree:
    """A max segment tree that indexes windows by their remaining capacity."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, window_id: int, capacity: int) -> None:
        """Insert window ``window_id`` with a remaining capacity of ``capacity`` tokens."""
        self._by_room[capacity].append(window_id)
        self._update(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` as (id, capacity), or return None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        capacity = node - self._leaves
        window_id = self._by_room[capacity].pop()
        self._update(capacity)
        return window_id, capacity

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._most_room[node] = capacity if self._by_room[capacity] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def best_fit_decreasing(
    lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign a zero-based window id and an offset to each chunk of 1 to ``window`` tokens."""
    window_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    longest_first = np.argsort(-lengths, kind="stable")
    n_windows = int(np.count_nonzero(lengths == window))
    window_ids[longest_first[:n_windows]] = np.arange(n_windows)
    open_windows = WindowCapacityTree(window)
    remainders = longest_first[n_windows:]
    for chunk_index, length in zip(remainders.tolist(), lengths[remainders].tolist()):
        window_id, capacity = open_windows.take_tightest(length) or (n_windows, window)
        n_windows = max(n_windows, window_id + 1)
        window_ids[chunk_index], offsets[chunk_index] = window_id, window - capacity
        open_windows.add(window_id, capacity - length)
    return window_ids, offsets


def _pack_partition(
    load_tokenizer: Loader, window: int, end_id: int, pool_tokens: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    tokenizer, pool, n_sequences = load_tokenizer(), [], 0
    shard, shard_tokens = None, 0
    for batch in split_text_batches(
        _split_batches_by_shard(batches), min(_TEXT_BATCH_BYTES, pool_tokens)
    ):
        previous_shard = shard
        shard = batch["shard"][0].as_py()
        should_flush_shard = (
            shard != previous_shard and shard_tokens >= _MIN_SHARD_WINDOWS * window
        )
        if should_flush_shard or sum(len(docs.ids) for docs in pool) >= pool_tokens:
            n_sequences += yield from _pack_pool(pool, window, n_sequences)
            pool = []
        tokens, offsets = tokenizer.encode(batch["text"])
        rows = batch["row"].take(np.arange(len(batch)))
        pool.append(
            _TokenizedDocuments(
                rows, np.diff(offsets) + 1, np.insert(tokens, offsets[1:], end_id)
            )
        )
        shard_tokens = len(pool[-1].ids) + (0 if should_flush_shard else shard_tokens)
    if pool:
        yield from _pack_pool(pool, window, n_sequences)


def _split_batches_by_shard(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shards = batch["shard"].to_numpy()
        boundaries = np.flatnonzero(shards[1:] != shards[:-1]) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield batch[start:stop]


class _TokenizedDocuments(NamedTuple):
    """Unsplit documents: a copy of their pass-through columns, their token counts and token ids."""

    rows: pa.Array
    doc_tokens: np.ndarray
    ids: np.ndarray


def _pack_pool(
    pool: list[_TokenizedDocuments], window: int, first_sequence_id: int
) -> Generator[pa.RecordBatch, None, int]:
    """Pack a pool, yield its chunks in sequence order and return the number of sequences."""
    rows, doc_tokens, ids = zip(*pool)
    rows = pa.concat_arrays(rows)
    doc_tokens = np.concatenate(doc_tokens)
    ids = np.concatenate(ids)
    n_chunks = -(-doc_tokens // window)
    doc_indices = np.repeat(np.arange(len(rows)), n_chunks)
    starts = window * concat_ranges(np.zeros_like(n_chunks), n_chunks)
    lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
    window_ids, offsets = best_fit_decreasing(lengths, window)
    sequence_lengths = np.bincount(window_ids, lengths).astype(np.int64)
    pool_offsets = sizes_to_offsets(lengths)
    order = np.lexsort((offsets, window_ids))
    for batch_slice in slice_by_size(lengths[order], _TOKENS_PER_BATCH):
        chunk_indices = order[batch_slice]
        sizes = lengths[order[batch_slice]]
        yield make_batch(
            row=rows.take(doc_indices[chunk_indices]),
            start=starts[chunk_indices],
            length=sizes,
            doc_tokens=doc_tokens[doc_indices[chunk_indices]],
            sequence_id=first_sequence_id + window_ids[chunk_indices],
            offset=offsets[chunk_indices],
            sequence_tokens=sequence_lengths[window_ids[chunk_indices]],
            ids=to_binary_array(
                ids[concat_ranges(pool_offsets[chunk_indices], sizes)],
                sizes_to_offsets(sizes),
            ),
        )
    return len(sequence_lengths)
