"""Near-duplicate document detection by Jaccard similarity of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.arrays import Batches, byte_lengths, slice_by_size
from reeltally.llm.columns import (
    broadcast_if_small,
    limit_arrow_batch_size,
    nest_row,
    unnest_row,
)
from reeltally.llm.components import find_connected_components
from reeltally.llm.forest import LSHForest
from reeltally.llm.overlaps import count_shared_shingles
from reeltally.llm.words import Words
from reeltally.operators.frames import join_null_safe
from reeltally.sources.scratch import Workspace, materialize

_FIRST_PARTNERS, _WIDENING = 3, 128


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Documents are connected if the Jaccard similarity of their case-folded shingles is at least
    ``threshold``. The lowest id in each connected component becomes its ``component_id`` and is
    kept. Identical shingle sets are merged first. The LSH ``forest`` then generates candidate pairs
    of distinct sets, each verified against the full texts. A near-duplicate cluster needs only a
    few comparisons per member, regardless of its size.

    A text with fewer than ``shingle_words`` words forms one shingle. Null or blank texts have no
    shingles and never match. A duplicated id represents the texts of all its rows, and every row is
    returned. A row with a null id only matches documents with an identical shingle set; otherwise
    it is kept with a null component. Long texts are not truncated. Other columns are ignored.
    Empty input returns no rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie in (0, 1] and shingle_words must be positive"
        )
    docs = limit_arrow_batch_size(docs.select(F.col("doc_id").cast("long"), "text"))
    with Workspace() as workspace:
        signatures = workspace.store(forest.sign(docs, shingle_words))
        valid_signatures = signatures.where("n_shingles > 0 and doc_id is not null")
        nodes = workspace.store(
            valid_signatures.groupBy("digest", "n_shingles", "signature").agg(
                F.min("doc_id").alias("node")
            )
        )
        search = _NearDuplicateSearch(
            workspace, forest, nodes, docs, threshold, shingle_words
        )
        search.settle_regions()

        digest_components = search.with_component(nodes).select("digest", "component")
        component = F.coalesce("component", "doc_id")
        return materialize(
            join_null_safe(signatures, digest_components, ["digest"]).select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` marks as kept, with all their columns.

    Rows sharing a kept id are deduplicated to one row whose text sorts last. All rows with a null
    id are retained.
    """
    id_stats = group_near_duplicates(docs, **options).groupBy("doc_id")
    id_stats = id_stats.agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    affected_ids = materialize(
        id_stats.where("doc_id is not null and (rows > 1 or not kept)")
    )
    rows = nest_row(docs, "doc_id")
    retained = rows.join(broadcast_if_small(affected_ids), "doc_id", "left_anti")
    if not (duplicate_ids := affected_ids.where("kept")).isEmpty():
        duplicates = rows.join(
            broadcast_if_small(duplicate_ids), "doc_id", "left_semi"
        ).groupBy("doc_id")
        retained = retained.union(duplicates.agg(F.max_by("row", F.struct("row.text"))))
    return unnest_row(retained)


class _NearDuplicateSearch:
    """Builds the similarity graph, starting from each node's deepest neighbours in the LSH forest."""

    def __init__(
        self,
        workspace: Workspace,
        forest: LSHForest,
        nodes: DataFrame,
        docs: DataFrame,
        threshold: float,
        shingle_words: int,
    ):
        self._work = workspace
        self._forest = forest
        self._nodes = nodes
        self._threshold = threshold
        self._shingle_words = shingle_words
        self._leaves = workspace.store(forest.shared_leaves(nodes))
        self._texts = workspace.store(
            self._among(docs.toDF("node", "text"), self._leaves)
        )
        self._tried = workspace.store(forest.deepest_neighbours(self._leaves))
        self._links = self._confirmed(self._tried, self._texts)
        self._components = find_connected_components(self._links)

    def with_component(self, df: DataFrame) -> DataFrame:
        """Add the current ``component`` of each row's ``node``."""
        joined = df.join(self._components, "node", "left")
        return joined.withColumn("component", F.coalesce("component", "node"))

    def settle_regions(self) -> None:
        """Search the forest regions that still span multiple components, up to their roots.

        The most likely candidates are verified first, since each new edge prunes all other pairs
        between its two components. The search ends once every pair that could merge two components
        has been checked.
        """
        workspace, forest = self._work, self._forest
        unresolved = forest.unsettled_members(self.with_component(self._leaves))
        texts = workspace.store(
            self.with_component(self._among(self._texts, unresolved))
        )
        shared_counts = count_shared_shingles(texts, self._shingle_words).join(
            self._nodes, "node"
        )
        can_match = F.col("n_shared") / F.col("n_shingles") >= self._threshold
        eligible_nodes = workspace.store(
            shared_counts.where(can_match).drop("digest", "n_shared")
        )
        leaves = self._leaves.join(
            broadcast_if_small(eligible_nodes.select("node")), "node", "left_semi"
        )

        max_candidates = _FIRST_PARTNERS
        has_more = not eligible_nodes.isEmpty()
        while has_more:
            members = forest.unsettled_members(self.with_component(leaves)).join(
                eligible_nodes, "node"
            )
            candidates = workspace.store(
                forest.likely_pairs(members, self._threshold, max_candidates)
            )
            pairs = candidates.select("a", "b")
            if not pairs.isEmpty():
                new_edges = self._confirmed(
                    pairs.join(self._tried, ["a", "b"], "left_anti"), texts
                )
                self._tried = self._tried.union(pairs)
                self._add_links(new_edges)
            max_candidates = max_candidates * _WIDENING
            has_more = not candidates.where("has_more").isEmpty()

    def _add_links(self, new_edges: DataFrame) -> None:
        if not new_edges.isEmpty():
            self._links = self._links.union(new_edges)
            self._components = find_connected_components(self._links)

    def _among(self, df: DataFrame, nodes: DataFrame) -> DataFrame:
        node_ids = self._work.store(nodes.select("node").distinct())
        return df.join(broadcast_if_small(node_ids), "node", "left_semi")

    def _confirmed(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(
                texts.select("node", "text").toDF(side, f"text_{side}"), side
            )
        verify_pairs = partial(_confirm, self._threshold, self._shingle_words)
        return self._work.store(pairs.mapInArrow(verify_pairs, "a long, b long"))


def _confirm(
    threshold: float, shingle_words: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(
            byte_lengths(batch["text_a"]) + byte_lengths(batch["text_b"]), 1 << 21
        ):
            pairs = batch[chunk]
            texts = pa.concat_arrays([pairs["text_a"], pairs["text_b"]]).fill_null("")
            texts = texts.dictionary_encode()
            shingle_sets = Words(texts.dictionary).shingle_sets(shingle_words)
            indices = texts.indices.to_numpy().reshape(2, -1)
            is_match = [
                _jaccard(shingle_sets[i], shingle_sets[j]) >= threshold
                for i, j in zip(*indices)
            ]
            yield pairs.select(["a", "b"]).filter(pa.array(is_match))


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    n_shared = len(np.intersect1d(left, right, assume_unique=True))
    return n_shared / max(len(left) + len(right) - n_shared, 1)
