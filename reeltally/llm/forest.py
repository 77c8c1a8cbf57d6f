"""An LSH forest (Bawa, Condie and Ganesan, 2005) over MinHash signatures, as sorted tables.

Each tree rotates the signature by a different offset, and sorting by the rotated signature puts
the tree's leaves in order. Documents that share a ``root`` prefix of ``min_depth`` hashes form a
bucket. The longer their common prefix, the more similar they are likely to be.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.llm.arrays import (
    Batches,
    make_batch,
    binary_to_matrix,
    columns_to_numpy,
    sizes_to_offsets,
    positions_in_runs,
    matrix_to_binary,
    split_text_batches,
)
from reeltally.llm.overlaps import jaccard_upper_bounds
from reeltally.llm.tiles import (
    BLOCK_ROWS,
    replicate_to_tiles,
    map_tiles,
    pairs_in_tiles,
)
from reeltally.llm.words import Words, mix64
from reeltally.operators.frames import join_null_safe

_HASH_BYTES = 2
_SCREEN_DEVIATIONS = 4


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters and the operations that build and search the index.

    Two documents with similarity ``s`` share no bucket with probability
    ``(1 - s ** min_depth) ** trees``: by default 2 in 10,000 at 0.75, and 3 in a million at 0.8.
    Lower thresholds need more trees or a smaller ``min_depth``. The other parameters affect
    performance but not results.
    """

    trees: int = 32
    min_depth: int = 5
    max_depth: int = 12
    neighbours: int = 3
    block_rows: int = BLOCK_ROWS

    def __post_init__(self) -> None:
        if not 0 < self.min_depth < self.max_depth <= self.trees * self.min_depth:
            raise ValueError(
                "depths must satisfy 0 < min_depth < max_depth <= trees * min_depth"
            )

    def sign(self, docs: DataFrame, shingle_words: int) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, shingle set ``digest`` and ``signature``."""
        schema = "doc_id long, n_shingles long, digest binary, signature binary"
        return docs.mapInArrow(
            partial(
                _compute_minhash_signatures, self.trees * self.min_depth, shingle_words
            ),
            schema,
        )

    def shared_leaves(self, nodes: DataFrame) -> DataFrame:
        """Sort the leaves of all trees and keep those that may share a bucket with another leaf.

        Each row has ``tree``, ``root``, ``node``, the preceding node in the bucket (``before``)
        and the length of their common prefix (``depth``). Range partitioning splits even the
        largest bucket across tasks.
        """
        start = F.col("tree") * self.min_depth * _HASH_BYTES + 1
        root_bytes = self.min_depth * _HASH_BYTES
        path_bytes = self.max_depth * _HASH_BYTES - root_bytes
        wrapped_signature = F.concat(
            "signature", F.substring("signature", 1, path_bytes)
        ).alias("around")
        tree = F.explode(F.sequence(F.lit(0), F.lit(self.trees - 1)))
        leaves = nodes.select("node", wrapped_signature).withColumn("tree", tree)
        leaves = leaves.select(
            "tree",
            F.xxhash64("tree", F.substring("around", start, root_bytes)).alias("root"),
            F.substring("around", start + root_bytes, path_bytes).alias("path"),
            "node",
        )
        sort_keys = ["root", "path", F.xxhash64("tree", "node")]
        sorted_leaves = leaves.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        schema = "tree int, root long, node long, before long, depth long"
        return sorted_leaves.mapInArrow(
            partial(_find_shared_leaves, self.min_depth), schema
        )

    def deepest_neighbours(self, leaves: DataFrame) -> DataFrame:
        """Return pairs ``(a, b)`` linking each node to its longest-prefix neighbours in any tree.

        The depth adapts to the bucket: only long prefixes qualify in a dense bucket, while the
        root is enough in a sparse one.
        """
        symmetric_edges = F.array(
            F.struct(F.col("node"), F.col("before").alias("other")),
            F.struct(F.col("before").alias("node"), F.col("node").alias("other")),
        )
        edges = leaves.where(F.isnotnull("before")).select(
            F.inline(symmetric_edges), "depth"
        )
        rank_window = Window.partitionBy("node").orderBy(
            F.desc("depth"), F.desc("met"), "other"
        )
        return (
            edges.repartition("node")
            .groupBy("node", "other")
            .agg(F.max("depth").alias("depth"), F.count("*").alias("met"))
            .withColumn("place", F.row_number().over(rank_window))
            .where(F.col("place") <= self.neighbours)
            .select(
                F.least("node", "other").alias("a"),
                F.greatest("node", "other").alias("b"),
            )
            .distinct()
        )

    def unsettled_members(self, leaves: DataFrame) -> DataFrame:
        """Return the leaves of buckets that contain more than one ``component``.

        Leaves outside their bucket's largest component are flagged with ``is_probe``.
        """
        members = leaves.select(
            "tree", F.col("root").alias("bucket"), "node", "component"
        )
        component_sizes = members.groupBy("bucket", "component").count()
        bucket_stats = component_sizes.groupBy("bucket").agg(
            F.sum("count").alias("n_members"),
            (F.sum("count") - F.max("count")).alias("n_probes"),
            F.max(F.struct("count", "component"))["component"].alias("largest"),
        )
        unresolved = join_null_safe(
            members, bucket_stats.where("n_probes > 0"), ["bucket"], "inner"
        )
        is_probe = F.col("component") != F.col("largest")
        return unresolved.withColumn("is_probe", is_probe).drop("largest")

    def likely_pairs(
        self, members: DataFrame, threshold: float, most: int
    ) -> DataFrame:
        """Return cross-component candidate pairs ``(a, b)`` that may reach ``threshold``.

        Pairs are filtered by their Jaccard upper bound and signature agreement. Each probe emits
        up to ``most`` of its best candidates per tile, with ``has_more`` set if the list was
        truncated. ``members`` is the output of :meth:`unsettled_members` with ``n_shingles``,
        ``bins`` and ``signature`` added.
        """
        filter_pairs = partial(_filter_candidate_pairs, self.trees, threshold, most)
        tiled_members = replicate_to_tiles(members, self.block_rows)
        return map_tiles(
            tiled_members, filter_pairs, "a long, b long, has_more boolean"
        )


def _compute_minhash_signatures(
    n_hashes: int, shingle_words: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    multipliers = (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    for batch in split_text_batches(batches):
        shingle_sets = Words(batch["text"]).shingle_sets(shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        # Multiplying by an odd number permutes the odd 32-bit integers.
        shingles = np.concatenate(shingle_sets).astype(np.uint32) | 1
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        min_hashes = np.stack(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        signatures = np.zeros((len(shingle_sets), n_hashes), np.uint16)
        signatures[sizes > 0] = min_hashes.T >> 1
        yield make_batch(
            doc_id=batch["doc_id"],
            n_shingles=sizes,
            digest=[xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            signature=matrix_to_binary(signatures),
        )


def _find_shared_leaves(min_depth: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tree, root, node = columns_to_numpy(batch, "tree", "root", "node")
        has_predecessor = np.concatenate([[False], root[1:] == root[:-1]])
        may_share_bucket = has_predecessor | np.roll(has_predecessor, -1)
        # The bucket of the first or last leaf may continue in another batch.
        may_share_bucket[[0, -1]] = True
        indices = np.flatnonzero(may_share_bucket)
        paths = binary_to_matrix(batch["path"], np.uint16)
        common_prefix = np.logical_and.accumulate(
            paths[indices] == paths[indices - 1], axis=1
        )
        yield make_batch(
            tree=tree[indices],
            root=root[indices],
            node=node[indices],
            before=pa.array(node[indices - 1], mask=~has_predecessor[indices]),
            depth=min_depth + common_prefix.sum(axis=1),
        )


def _filter_candidate_pairs(
    trees: int, threshold: float, most: int, tiles: pa.RecordBatch
) -> Batches:
    tree, node, component, is_probe = columns_to_numpy(
        tiles, "tree", "node", "component", "is_probe"
    )
    signatures = binary_to_matrix(tiles["signature"], np.uint16)
    n_hashes = signatures.shape[1]
    std_dev = math.sqrt(n_hashes * threshold * (1 - threshold))
    for left, right in pairs_in_tiles(tiles):
        is_eligible = (component[left] != component[right]) & (
            (node[left] < node[right]) | ~is_probe[right]
        )
        is_eligible[is_eligible] = (
            jaccard_upper_bounds(tiles, left[is_eligible], right[is_eligible])
            >= threshold
        )
        left = left[is_eligible]
        right = right[is_eligible]
        hash_matches = signatures[left] == signatures[right]
        n_matches = np.count_nonzero(hash_matches, axis=1)
        candidates = np.flatnonzero(
            n_matches >= n_hashes * threshold - _SCREEN_DEVIATIONS * std_dev
        )
        # To avoid duplicates, emit a pair only from the first tree in which it shares a bucket.
        first_tree = (
            hash_matches[candidates]
            .reshape(-1, trees, n_hashes // trees)
            .all(axis=2)
            .argmax(axis=1)
        )
        candidates = candidates[first_tree == tree[left[candidates]]]
        candidates = candidates[np.lexsort((-n_matches[candidates], left[candidates]))]
        ranks = positions_in_runs(left[candidates])
        selected = candidates[ranks < most]
        endpoints = node[left[selected]], node[right[selected]]
        has_more = np.isin(left[selected], left[candidates[ranks == most]])
        yield make_batch(
            a=np.minimum(*endpoints), b=np.maximum(*endpoints), has_more=has_more
        )
