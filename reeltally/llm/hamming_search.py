"""Exact nearest neighbours of binary codes by multi-index hashing (Norouzi et al., 2012)."""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.llm.arrays import (
    binary_to_matrix,
    to_binary_array,
    sizes_to_offsets,
    positions_in_runs,
    concat_ranges,
    slice_by_size,
)
from reeltally.llm.quantisation import hamming_distance
from reeltally.llm.vector_copies import is_finite_nonzero
from reeltally.sources.scratch import Workspace, materialize

_MIN_SHARD_ROWS = 4096
_SEGMENT_BITS = range(4, 21)
_LOOKUP_BATCH_SIZE = 1 << 19


def sign_code(vector: Column) -> Column:
    """Encode a vector as one bit per dimension, set where the value is positive.

    Returns null unless the vector is finite and nonzero.
    """

    @F.arrow_udf("binary")
    def pack_sign_bits(vectors: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(vectors).fill_null(0).to_numpy()
        offsets = sizes_to_offsets(-(-sizes // 8))
        bits = np.zeros(8 * offsets[-1], bool)
        bits[concat_ranges(8 * offsets[:-1], sizes)] = (
            vectors.flatten().to_numpy(zero_copy_only=False) > 0
        )
        return to_binary_array(np.packbits(bits), offsets)

    return F.when(is_finite_nonzero(vector), pack_sign_bits(vector))


def find_nearest_codes(
    queries: DataFrame,
    codes: DataFrame,
    k: int = 10,
    skip_self: bool = True,
    shard_rows: int = 1 << 20,
    block_queries: int = 1 << 16,
) -> DataFrame:
    """Find each query's exact ``k`` nearest neighbours in ``codes`` by Hamming distance.

    Both inputs need a ``vec_id`` and a binary ``code``. Returns ``query_id``, a one-based ``rank``,
    ``vec_id`` and ``distance``. Codes are hash-partitioned by id into shards of about
    ``shard_rows`` rows, so identical codes do not cause skew. Each query block searches every
    shard, and the results are merged into a global top ``k`` per query.

    Ties are broken by lowest id. With ``skip_self``, a query's own id is excluded. Shorter codes
    are right-padded with zeros. Rows with a null id or code are dropped from both inputs, duplicate
    rows count once, and other columns are ignored. If there are fewer than ``k`` candidates, all
    are returned. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    with Workspace() as workspace:
        queries, codes = (
            workspace.store(df.select(F.col("vec_id").cast("long"), "code")).dropna()
            for df in (queries, codes)
        )
        size_aggs = F.count("*"), F.greatest(F.max(F.length("code")), F.lit(1))
        (n_queries, n_codes), widths = zip(
            *(df.agg(*size_aggs).first() for df in (queries, codes))
        )
        parallelism = codes.sparkSession.sparkContext.defaultParallelism
        n_shards = max(
            math.ceil(n_codes / shard_rows),
            min(n_codes // _MIN_SHARD_ROWS, parallelism),
            1,
        )
        n_blocks = max(math.ceil(n_queries / block_queries), 1)

        def group_by_tile(
            df: DataFrame,
            hash_col: str,
            n_buckets: int,
            replica_col: str,
            n_replicas: int,
        ):
            return df.select(
                "vec_id",
                F.rpad("code", max(widths), F.lit(b"\0")).alias("code"),
                F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets))
                .cast("int")
                .alias(hash_col),
                F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(
                    replica_col
                ),
            ).groupBy("shard", "block")

        tiles = group_by_tile(queries, "block", n_blocks, "shard", n_shards)
        tiles = tiles.cogroup(
            group_by_tile(codes, "shard", n_shards, "block", n_blocks)
        )
        schema = "query_id long, code binary, vec_id long, distance long"
        candidates = tiles.applyInArrow(partial(_search_shard, k, skip_self), schema)
        rank_window = Window.partitionBy("query_id", "code").orderBy(
            "distance", "vec_id"
        )
        ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
        nearest = ranked.where(F.col("rank") <= k)
        return materialize(nearest.select("query_id", "rank", "vec_id", "distance"))


class MultiIndex:
    """An index of binary codes (rows of bytes), with a hash table per segment of ~log2(n) bits."""

    def __init__(self, codes: np.ndarray):
        self._n_rows = len(codes)
        self._n_bits = 8 * codes.shape[1]
        segment_bits = min(
            max(self._n_rows.bit_length(), _SEGMENT_BITS[0]), _SEGMENT_BITS[-1]
        )
        bounds = np.linspace(
            0, self._n_bits, math.ceil(self._n_bits / segment_bits) + 1
        ).astype(int)
        self._segments = list(pairwise(bounds.tolist()))
        self._words = _to_uint64_words(codes)
        self._tables = []
        for keys, (start_bit, end_bit) in zip(self._keys(codes), self._segments):
            offsets = sizes_to_offsets(
                np.bincount(keys, minlength=1 << end_bit - start_bit)
            )
            self._tables.append((offsets, np.argsort(keys).astype(np.int32)))

    def search(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, row indices and distances for each query's ``k`` nearest rows.

        Ties are broken by lowest row index. Step ``r`` increases one table's search radius by one
        bit. Any code not yet seen then differs in more than ``r`` bits, so a query can stop once
        its kth distance is at most ``r``.
        """
        keys = self._keys(queries)
        words = _to_uint64_words(queries)
        # Pack each result as distance * n_rows + row, so it sorts by distance and then by row.
        sentinel = (self._n_bits + 1) * self._n_rows
        top_k = np.full((len(queries), k), sentinel)
        active_queries = np.arange(len(queries))
        for step in range(self._n_bits + 1):
            radius, table_idx = divmod(step, len(self._tables))
            for query_idx, row_idx in self._rows_at(
                table_idx, radius, keys[table_idx], active_queries
            ):
                results = (
                    hamming_distance(words[query_idx], self._words[row_idx])
                    * self._n_rows
                    + row_idx
                )
                is_better = results < top_k[query_idx, -1]
                _merge_top_k(
                    top_k, query_idx[is_better], results[is_better], sentinel + 1
                )
            active_queries = active_queries[
                top_k[active_queries, -1] // self._n_rows > step
            ]
            if not len(active_queries):
                break
        distances, row_idx = np.divmod(top_k[top_k < sentinel], self._n_rows)
        return np.nonzero(top_k < sentinel)[0], row_idx, distances

    def _rows_at(
        self, table_idx: int, radius: int, keys: np.ndarray, query_idx: np.ndarray
    ):
        """Yield query and row indices whose keys in one table differ in exactly ``radius`` bits."""
        offsets, row_idx = self._tables[table_idx]
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(len(offsets) - 1)) == radius
        )
        for batch in slice_by_size(
            np.full(len(query_idx), len(flip_masks)), _LOOKUP_BATCH_SIZE
        ):
            buckets = (keys[query_idx[batch], None] ^ flip_masks).ravel()
            bucket_queries = np.repeat(query_idx[batch], len(flip_masks))
            starts = offsets[buckets]
            sizes = offsets[buckets + 1] - starts
            for chunk in slice_by_size(sizes, _LOOKUP_BATCH_SIZE):
                yield np.repeat(bucket_queries[chunk], sizes[chunk]), row_idx[
                    concat_ranges(starts[chunk], sizes[chunk])
                ]

    def _keys(self, codes: np.ndarray) -> list[np.ndarray]:
        keys = []
        for start_bit, end_bit in self._segments:
            key = np.zeros(len(codes), np.int64)
            for byte in range(start_bit // 8, -(-end_bit // 8)):
                key = key << 8 | codes[:, byte]
            keys.append((key >> -end_bit % 8) % (1 << end_bit - start_bit))
        return keys


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, [(0, 0), (0, -codes.shape[1] % 8)]).view(np.uint64)


def _merge_top_k(
    top_k: np.ndarray, query_idx: np.ndarray, results: np.ndarray, stride: int
) -> None:
    """Merge ``results`` into the sorted rows of ``top_k`` in place, dropping duplicates."""
    updated_queries = np.unique(query_idx)
    existing = updated_queries[:, None] * stride + top_k[updated_queries]
    result_queries, results = np.divmod(
        np.union1d(existing, query_idx * stride + results), stride
    )
    ranks = positions_in_runs(result_queries)
    in_top_k = ranks < top_k.shape[1]
    top_k[result_queries[in_top_k], ranks[in_top_k]] = results[in_top_k]


def _search_shard(
    k: int, skip_self: bool, queries: pa.Table, shard: pa.Table
) -> pa.Table:
    queries, shard = (
        table.group_by(["vec_id", "code"], use_threads=False)
        .aggregate([])
        .sort_by("vec_id")
        for table in (queries, shard)
    )
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    query_idx = row_idx = distances = np.zeros(0, np.int64)
    if len(query_ids) and len(vec_ids):
        n_candidates = k + skip_self * (int(positions_in_runs(vec_ids).max()) + 1)
        # Among rows with the same code, only those with the lowest ids can reach the top k.
        code_ids = shard["code"].combine_chunks().dictionary_encode().indices.to_numpy()
        code_order = np.argsort(code_ids, kind="stable")
        eligible_idx = np.sort(
            code_order[positions_in_runs(code_ids[code_order]) < n_candidates]
        )
        query_codes, shard_codes = (
            binary_to_matrix(table["code"].combine_chunks(), np.uint8)
            for table in (queries, shard)
        )
        query_idx, row_idx, distances = MultiIndex(shard_codes[eligible_idx]).search(
            query_codes, n_candidates
        )
        row_idx = eligible_idx[row_idx]
    results = {
        "query_id": query_ids[query_idx],
        "code": queries["code"].take(query_idx),
        "vec_id": vec_ids[row_idx],
        "distance": distances,
    }
    return pa.table(results).filter(
        (results["query_id"] != results["vec_id"]) | (not skip_self)
    )
