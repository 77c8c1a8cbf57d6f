"""A text quality classifier trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.arrays import Batches, make_batch, flatten_bytes, matrix_to_binary
from reeltally.llm.columns import (
    bounded_sample,
    broadcast_if_small,
    limit_arrow_batch_size,
    nest_row,
    unnest_row,
)
from reeltally.llm.network import Network, train_network
from reeltally.llm.word_vectors import learn_context_vectors, pool_texts
from reeltally.sources.scratch import Workspace


class QualityModel(NamedTuple):
    """Word vectors and a network that classifies a text from its pooled vectors."""

    contexts: np.ndarray
    network: Network


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = 30_000,
    dimensions: int = 32,
) -> QualityModel:
    """Train word vectors on all of ``docs`` and the classifier on up to ``max_examples`` of them.

    ``labels`` must contain ``doc_id`` and the column named by ``label_column``. Features come only
    from the text. Labels that are not 0 or 1, conflict with each other or have no matching document
    are dropped. Rows sharing an id are deduplicated to one example.
    """
    contexts = learn_context_vectors(docs, dimensions)
    contexts_bc = docs.sparkSession.sparkContext.broadcast(contexts)

    def extract_features(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = matrix_to_binary(
                pool_texts(batch["text"], contexts_bc.value).astype(np.float32)
            )
            yield make_batch(
                doc_id=batch["doc_id"], label=batch["label"], features=features
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    with Workspace() as workspace:
        valid_labels = workspace.store(
            _get_consistent_labels(labels, label_column).join(
                texts, "doc_id", "left_semi"
            )
        )
        sampled_labels = broadcast_if_small(
            workspace.store(bounded_sample(valid_labels, "doc_id", max_examples))
        )
        examples = (
            texts.join(sampled_labels, "doc_id")
            .mapInArrow(extract_features, "doc_id long, label int, features binary")
            .groupBy("doc_id", "label")
            .agg(F.min("features").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
    features = flatten_bytes(examples["features"].combine_chunks())[0].view(np.float32)
    features = features.reshape(-1, 2 * dimensions + 2).astype(np.float64)
    return QualityModel(contexts, train_network(features, examples["label"].to_numpy()))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column: the probability of label 1, based only on the full text.

    Null, empty and blank texts are all scored as a text with no words. Identical texts get
    identical scores. All rows and columns are preserved, except that an existing ``score`` is
    overwritten. No shuffle is needed. Words are weighted equally even in very long texts. Empty
    input returns no rows.
    """
    contexts_bc = docs.sparkSession.sparkContext.broadcast(model.contexts)
    network = model.network

    @F.arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(pool_texts(texts, contexts_bc.value)))

    # Round because the low-order bits of a matrix product depend on the row's position in its batch.
    return unnest_row(
        nest_row(limit_arrow_batch_size(docs)),
        score=F.round(predict_probability("row.text"), 9),
    )


def drop_low_quality_documents(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score``, with their columns unchanged."""
    scored = score_quality(nest_row(docs, "text"), model)
    return unnest_row(scored.where(F.col("score") >= min_score))


def _get_consistent_labels(labels: DataFrame, label_column: str) -> DataFrame:
    label = F.col(label_column).cast("int")
    labels_by_doc = labels.where(label.isin(0, 1)).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    label_ranges = labels_by_doc.agg(
        F.min(label).alias("label"), F.max(label).alias("highest")
    )
    return label_ranges.where("label = highest").drop("highest")
