"""A guaranteed upper bound on the shingle overlap between texts in different components.

Texts dominated by the same boilerplate look similar to MinHash, and there can be millions of them.
However, a shingle found in only one component cannot contribute to a cross-component overlap. The
remaining shingles are counted per text in a few hash bins. Within each bin, the overlap of two
texts is at most the smaller of their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.arrays import (
    Batches,
    make_batch,
    columns_to_numpy,
    split_text_batches,
)
from reeltally.llm.words import Words
from reeltally.operators.frames import join_null_safe

_BINS = 96


def count_shared_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """For each ``node``, count the shingles of ``text`` that also occur in another ``component``.

    Returns the total as ``n_shared`` and the per-bin counts as ``bins``. Nodes with no shared
    shingles are omitted.
    """
    schema = "node long, component long, shingle long"
    shingles = texts.mapInArrow(partial(_emit_shingles, shingle_words), schema)
    shared_flags = shingles.groupBy("shingle").agg(
        F.expr("min(component) < max(component) as spread")
    )
    bin_counts = [F.count_if(F.col("bin") == bin_index) for bin_index in range(_BINS)]
    return (
        join_null_safe(shingles, shared_flags.where("spread"), ["shingle"], "semi")
        .withColumn("bin", F.pmod("shingle", F.lit(_BINS)))
        .groupBy("node")
        .agg(
            F.count("*").alias("n_shared"),
            F.array(*bin_counts).cast("array<int>").alias("bins"),
        )
    )


def jaccard_upper_bounds(
    batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the Jaccard similarity of each pair of rows."""
    bins = batch["bins"].flatten().to_numpy().reshape(-1, _BINS)
    max_overlap = np.minimum(bins[left], bins[right]).sum(axis=1)
    sizes = batch["n_shingles"].to_numpy()
    return max_overlap / np.maximum(sizes[left] + sizes[right] - max_overlap, 1)


def _emit_shingles(shingle_words: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        shingle_sets = Words(batch["text"]).shingle_sets(shingle_words)
        sizes, (node, component) = list(map(len, shingle_sets)), columns_to_numpy(
            batch, "node", "component"
        )
        yield make_batch(
            node=np.repeat(node, sizes),
            component=np.repeat(component, sizes),
            shingle=np.concatenate(shingle_sets).view(np.int64),
        )
