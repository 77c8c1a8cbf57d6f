"""Cluster near-duplicate pairs into connected components."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.arrays import Batches, make_batch, columns_to_numpy
from reeltally.llm.columns import task_count
from reeltally.llm.words import mix64
from reeltally.operators.graphs import connected_components

_TASK_BYTES = 32 << 20


def find_connected_components(
    links: DataFrame, block_links: int = 1 << 18
) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its ``component``, the lowest reachable ID.

    In each iteration, tasks run union-find over blocks of about ``block_links`` edges, and each
    node is contracted into the lowest-hash node that any block connects it to. This repeats until
    no edges remain, so neither the graph nor any single component has to fit in a task's memory.
    The result is materialized.
    """
    return connected_components(links, partial(_find_block_roots, block_links)).drop(
        "size"
    )


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run vectorized union-find, updating ``roots`` in place to each component's lowest index."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _find_block_roots(block_links: int, links: DataFrame, seed: int) -> DataFrame:
    emit_candidates = partial(_emit_candidate_roots, block_links, seed)
    schema = "node long, root long, hash long"
    candidates = links.coalesce(task_count(links, _TASK_BYTES)).mapInArrow(
        emit_candidates, schema
    )
    return candidates.groupBy("node").agg(F.min_by("root", "hash").alias("target"))


def _emit_candidate_roots(
    block_links: int, seed: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for endpoints in _iter_edge_blocks(batches, block_links):
        # The hash is bijective, so it uniquely identifies nodes and orders them pseudorandomly.
        endpoint_hashes = mix64(mix64(endpoints.view(np.uint64)) + seed).view(np.int64)
        hashes, first_indices, inverse_indices = np.unique(
            endpoint_hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints.ravel()[first_indices]
        roots = np.arange(len(hashes))
        union_components(roots, *inverse_indices.reshape(2, -1))
        yield make_batch(node=nodes, root=nodes[roots], hash=hashes[roots])


def _iter_edge_blocks(batches: Batches, block_links: int) -> Iterator[np.ndarray]:
    """Buffer batches and yield ``(2, n)`` endpoint arrays of about ``block_links`` edges each."""
    chunks = []
    for batch in batches:
        chunks.append(np.stack(columns_to_numpy(batch, "a", "b")))
        if sum(chunk.shape[1] for chunk in chunks) >= block_links:
            yield np.hstack(chunks)
            chunks = []
    if chunks:
        yield np.hstack(chunks)
