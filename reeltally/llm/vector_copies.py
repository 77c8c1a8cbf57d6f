"""Grouping of near-duplicate embeddings by cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.numbers import coalesce_zero
from reeltally.llm.arrays import (
    Batches,
    make_batch,
    binary_to_matrix,
    columns_to_numpy,
    matrix_to_binary,
    vectors_to_matrix,
)
from reeltally.llm.columns import (
    bounded_sample,
    fingerprint,
    broadcast_if_small,
    limit_arrow_batch_size,
)
from reeltally.llm.components import find_connected_components, union_components
from reeltally.llm.quantisation import (
    Quantiser,
    hamming_distance,
    learn_quantiser,
    normalize_rows,
)
from reeltally.llm.tiles import (
    BLOCK_ROWS,
    replicate_to_tiles,
    map_tiles,
    pairs_in_tiles,
)
from reeltally.operators.frames import join_null_safe
from reeltally.sources.scratch import Workspace, materialize

_KEY_BYTES = 4
_MIN_SEGMENT_BITS = 12


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    within: str | None = "label",
    recall: float = 0.98,
    sample_rows: int = 4096,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept`` flag.

    Vectors with the same dimension and the same value in the ``within`` column are linked if their
    double-precision cosine similarity is at least ``threshold``. Each connected component keeps
    its lowest id. Exact duplicates are merged first. The remaining vectors are all indexed by
    binary codes learned from a sample of at most ``sample_rows``, and only those with a nearby code
    in one of their buckets are fetched and compared. Roughly ``recall`` or more of the links are
    found, with no false positives. Counting a group's links takes time proportional to their
    number, but pairs are never shuffled.

    A vector that is null, empty, all zeros or has a null or non-finite element gets no links, nor
    does a row with a null id or ``within`` value. Repeated rows are duplicates of each other. An id
    with multiple vectors gets the links of all of them. Other columns are ignored, and empty input
    returns no rows.
    """
    if not 0 < threshold <= 1 or not 0 < recall <= 1:
        raise ValueError("threshold and recall must lie in (0, 1]")
    group = F.col(within) if within else F.lit(0)
    is_comparable = (
        is_finite_nonzero(F.col("embedding"))
        & F.isnotnull(group)
        & F.isnotnull("vec_id")
    )
    hashed = limit_arrow_batch_size(vectors).select(
        F.col("vec_id").cast("long"),
        F.when(is_comparable, fingerprint(group, "embedding")).alias("digest"),
        F.xxhash64(group, F.size("embedding")).alias("group"),
        "embedding",
    )
    with Workspace() as workspace:
        by_digest = hashed.where(F.isnotnull("digest")).groupBy(
            "digest", "group", "embedding"
        )
        nodes = workspace.store(
            by_digest.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        )
        quantiser = _fit_quantiser(nodes, threshold, recall, sample_rows)
        candidates = _find_hamming_candidates(
            workspace, nodes, quantiser, block_rows
        ).join(nodes.drop("digest"), "node")
        rerank = partial(_rerank, quantiser, threshold)
        matches = workspace.store(
            map_tiles(candidates, rerank, "node long, n_links long, root long")
        )

        edges = matches.where("node != root").selectExpr("root a", "node b").distinct()
        degrees = matches.groupBy("node").agg(F.sum("n_links").alias("to_others"))
        linked = degrees.join(find_connected_components(edges), "node")
        groups = nodes.select("digest", "node", "copies").join(linked, "node", "left")
        component = F.coalesce("component", "node", "vec_id")
        return materialize(
            join_null_safe(
                hashed.select("vec_id", "digest"), groups, ["digest"]
            ).select(
                "vec_id",
                (coalesce_zero("to_others") + coalesce_zero(F.col("copies") - 1)).alias(
                    "n_links"
                ),
                component.alias("component_id"),
                component.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )


def is_finite_nonzero(vector: Column) -> Column:
    """Return whether all elements are finite and any is nonzero. Relies on NaN sorting last."""
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return has_no_nulls & (max_abs > 0) & (max_abs < float("inf"))


def _fit_quantiser(
    nodes: DataFrame, threshold: float, recall: float, sample_rows: int
) -> Quantiser:
    """Fit a quantiser on a sample. Segments widen with the vector count to keep buckets small."""
    n_vectors, n_dims = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    embeddings = (
        bounded_sample(nodes, "node", sample_rows)
        .select("embedding")
        .toArrow()["embedding"]
    )
    sample = vectors_to_matrix(embeddings.combine_chunks(), n_dims or 1)
    sample = sample if len(sample) else np.ones((1, sample.shape[1]))
    segment_bits = min(
        max(n_vectors.bit_length() - 3, _MIN_SEGMENT_BITS), 8 * _KEY_BYTES
    )
    return learn_quantiser(normalize_rows(sample), threshold, recall, segment_bits)


def _find_hamming_candidates(
    workspace: Workspace, nodes: DataFrame, quantiser: Quantiser, block_rows: int
) -> DataFrame:
    """Return each ``node`` once per hash table ``tile`` in which it has a Hamming neighbour."""
    encode = partial(_encode, quantiser)
    schema = "node long, group long, keys binary, code binary"
    encoded = workspace.store(
        nodes.select("node", "group", "embedding").mapInArrow(encode, schema)
    )
    tables = F.explode(F.sequence(F.lit(0), F.lit(quantiser.n_tables - 1)))
    key = F.substring("keys", F.col("table") * _KEY_BYTES + 1, _KEY_BYTES)
    bucket = F.xxhash64("group", "table", key).alias("bucket")
    entries = encoded.withColumn("table", tables).select(
        bucket, "node", "table", "code"
    )
    bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("n_members"))
    hot_buckets = broadcast_if_small(
        workspace.store(bucket_sizes.where(F.col("n_members") > block_rows))
    )
    members = entries.join(hot_buckets, "bucket", "left")
    members = members.withColumns(
        {"is_probe": F.lit(True), "n_probes": F.col("n_members")}
    )

    schema = "tile long, node long, table int, asks boolean, answers boolean"
    filter_by_radius = partial(_filter_by_hamming_radius, quantiser.radius)
    return map_tiles(replicate_to_tiles(members, block_rows), filter_by_radius, schema)


def _encode(quantiser: Quantiser, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, codes = quantiser.encode(_normalize_embeddings(batch, quantiser))
        yield make_batch(
            node=batch["node"],
            group=batch["group"],
            keys=matrix_to_binary(keys),
            code=matrix_to_binary(codes),
        )


def _normalize_embeddings(batch: pa.RecordBatch, quantiser: Quantiser) -> np.ndarray:
    return normalize_rows(vectors_to_matrix(batch["embedding"], len(quantiser.centre)))


def _filter_by_hamming_radius(radius: int, tiles: pa.RecordBatch) -> Batches:
    """Yield the rows that have a neighbour within the Hamming radius in the same tile."""
    node = tiles["node"].to_numpy()
    codes = binary_to_matrix(tiles["code"], np.uint64)
    has_neighbour = np.zeros(len(tiles), bool)
    for left, right in pairs_in_tiles(tiles):
        in_radius = (node[left] < node[right]) & (
            hamming_distance(codes[left], codes[right]) <= radius
        )
        has_neighbour[left[in_radius]] = has_neighbour[right[in_radius]] = True
    yield tiles.select(["tile", "node", "table", "asks", "answers"]).filter(
        has_neighbour
    )


def _rerank(quantiser: Quantiser, threshold: float, tiles: pa.RecordBatch) -> Batches:
    """Yield each node's link count and lowest connected node in these tiles, by exact cosine."""
    node, table, group, copies = columns_to_numpy(
        tiles, "node", "table", "group", "copies"
    )
    unit_vectors = _normalize_embeddings(tiles, quantiser)
    keys, _ = quantiser.encode(unit_vectors)
    nodes, node_index = np.unique(node, return_inverse=True)
    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for left, right in pairs_in_tiles(tiles):
        is_candidate = (node[left] < node[right]) & (group[left] == group[right])
        left = left[is_candidate]
        right = right[is_candidate]
        # Count a pair only in the first table where it shares a bucket, to avoid double counting.
        is_first_table = (keys[left] == keys[right]).argmax(axis=1) == table[left]
        left = left[is_first_table]
        right = right[is_first_table]
        is_link = (
            np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right]) >= threshold
        )
        left, right = left[is_link], right[is_link]
        np.add.at(n_links, node_index[left], copies[right])
        np.add.at(n_links, node_index[right], copies[left])
        union_components(roots, node_index[left], node_index[right])
    linked = np.flatnonzero(n_links)
    yield make_batch(
        node=nodes[linked], n_links=n_links[linked], root=nodes[roots[linked]]
    )
