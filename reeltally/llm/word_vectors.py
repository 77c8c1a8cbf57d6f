"""Word vectors built with random indexing (Kanerva et al., 2000), and per-text pooling.

Each word has a sparse random index vector, determined by the hashes of the word and its suffix. Its
context vector is the sum of the index vectors of its neighbours across the corpus. Context vectors
are stored in a fixed-size table, with one bucket for the word hash and one for the suffix hash, so
out-of-vocabulary words also get a vector. Case is preserved because all caps is a quality signal.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reeltally.llm.arrays import Batches, sum_runs, split_text_batches, text_slices
from reeltally.llm.columns import limit_arrow_batch_size
from reeltally.llm.tallies import tree_aggregate_counts
from reeltally.llm.words import Words

_WORD_ROWS, _ENDING_ROWS = 1 << 15, 1 << 13
_SHARDS = 64
_POOLING_BATCH_BYTES = 1 << 18
# Pseudo-count added to each text's word count, which shrinks the means of very short texts.
_NEUTRAL_WORDS = 3


def learn_context_vectors(docs: DataFrame, dimensions: int = 32) -> np.ndarray:
    """Learn the context vector table from ``docs``. Each vector has an L2 norm of 1 or 0."""
    texts = limit_arrow_batch_size(docs.select("text"))
    sums = tree_aggregate_counts(
        texts, partial(_sum_context_vectors, dimensions)
    ).reshape(-1, dimensions)
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)).astype(
        np.float32
    )


def pool_texts(texts: pa.Array, context_vectors: np.ndarray) -> np.ndarray:
    """Return one feature row per text, with all zeros for a text without words.

    The features are the mean context vector, the mean index vector, and two measures of repetition:
    the mean product of the index vectors of adjacent words, and of all word pairs.
    """
    pooled_batches = [
        _pool_batch(texts[batch_slice], context_vectors)
        for batch_slice in text_slices(texts, _POOLING_BATCH_BYTES)
    ]
    return np.vstack([np.zeros((0, 2 * context_vectors.shape[1] + 2)), *pooled_batches])


class _IndexedWords:
    """Tokenised texts with each word's context table ``rows`` and index vector ``entries``."""

    def __init__(self, texts: pa.Array, dimensions: int):
        words = Words(texts, fold_case=False)
        word_hashes = words.hashes().view(np.int64)
        suffix_hashes = words.endings().view(np.int64)
        self.counts = words.counts
        self.owners = np.repeat(np.arange(len(texts)), words.counts)
        self.has_next = self.owners[:-1] == self.owners[1:]
        self.rows = word_hashes & _WORD_ROWS - 1, _WORD_ROWS + (
            suffix_hashes & _ENDING_ROWS - 1
        )
        draws = [
            hashes >> shift & 0xFFFF
            for hashes in (word_hashes, suffix_hashes)
            for shift in (32, 48)
        ]
        self.entries = [(draw * dimensions >> 16, 2 * (draw & 1) - 1) for draw in draws]


def _sum_context_vectors(dimensions: int, batches: Batches) -> np.ndarray:
    sums = np.zeros((_WORD_ROWS + _ENDING_ROWS) * dimensions, np.int64)
    for batch in split_text_batches(batches):
        words = _IndexedWords(batch["text"], dimensions)
        row_offsets = [rows * dimensions for rows in words.rows]
        for axes, signs in words.entries:
            next_signs = signs[1:] * words.has_next
            prev_signs = signs[:-1] * words.has_next
            for offsets in row_offsets:
                np.add.at(sums, offsets[:-1] + axes[1:], next_signs)
                np.add.at(sums, offsets[1:] + axes[:-1], prev_signs)
    return sums.reshape(_SHARDS, -1)


def _pool_batch(texts: pa.Array, context_vectors: np.ndarray) -> np.ndarray:
    n_texts = len(texts)
    dimensions = context_vectors.shape[1]
    words = _IndexedWords(texts, dimensions)
    context_sums = sum_runs(
        sum(context_vectors.take(rows, axis=0) for rows in words.rows), words.counts
    )
    index_sums = np.zeros(n_texts * dimensions)
    adjacent_products = np.zeros(n_texts)
    for axes, signs in words.entries:
        index_sums += np.bincount(
            words.owners * dimensions + axes, signs, len(index_sums)
        )
        matches = np.flatnonzero((axes[:-1] == axes[1:]) & words.has_next)
        adjacent_products += np.bincount(
            words.owners[matches], signs[matches] * signs[matches + 1], n_texts
        )
    index_sums = index_sums.reshape(n_texts, dimensions)
    smoothed_counts = words.counts + _NEUTRAL_WORDS
    pairwise_products = (
        (index_sums**2).sum(axis=1) - len(words.entries) * words.counts
    ) / smoothed_counts
    return (
        np.column_stack(
            [context_sums, index_sums, adjacent_products, pairwise_products]
        )
        / smoothed_counts[:, None]
    )
