"""Test the quality classifier on held-out labels and its components on synthetic data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from reeltally.llm import tallies
from reeltally.llm.network import fit_temperature, train_network
from reeltally.llm.quality import (
    drop_low_quality_documents,
    score_quality,
    train_quality_model,
)
from reeltally.llm.queries import quality_scores
from reeltally.llm.word_vectors import learn_context_vectors, pool_texts
from tests.compare import explain_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    generate_text,
    query_sample,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_labelled_texts(seed, count):
    """Yield synthetic (text, label) pairs, corrupting every third text in one of three ways."""
    rng = random.Random(seed)
    corruptions = [
        lambda words: [f"{word.upper()}!!" for word in words],
        lambda words: [f"{word} >>" for word in words],
        lambda words: [word for word in words[:4] for _ in range(20)],
    ]
    for i in range(count):
        words = generate_text(rng, rng.randint(30, 200)).split()
        yield " ".join(words if i % 3 else rng.choice(corruptions)(words)), int(
            i % 3 > 0
        )


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_labelled_texts(0, 400))
    invalid_labels = [(None, 1), (1, None), (2, 7), (3, 1), (9999, 0), (4, 1)]
    labels_df = with_conflicting_columns(
        create_dataframe(spark, [*enumerate(labels), *invalid_labels], LABELS_SCHEMA)
    )
    docs = with_conflicting_columns(
        create_dataframe(spark, [*enumerate(texts), (4, texts[4]), (None, None)])
    )
    return train_quality_model(docs, labels_df, max_examples=250)


def test_words_in_same_contexts_have_same_vectors(spark):
    texts = ["the cat sleeps", "the dog sleeps", "buy more now"]
    context_vectors = learn_context_vectors(
        create_dataframe(spark, enumerate(texts)), dimensions=64
    )
    cat, dog, more = pool_texts(pa.array(["cat", "dog", "more"]), context_vectors)[
        :, :64
    ]
    assert cat == pytest.approx(dog)
    assert abs(cat @ more) < 0.5 * cat @ dog


def test_tree_aggregation_produces_same_vectors(spark, monkeypatch):
    docs = create_dataframe(
        spark, ((label, text) for text, label in generate_labelled_texts(3, 20))
    )
    expected = learn_context_vectors(docs, dimensions=2)
    monkeypatch.setattr(tallies, "task_count", lambda *_: 5)
    monkeypatch.setattr(tallies, "_FAN_IN", 2)
    assert (learn_context_vectors(docs.repartition(5), dimensions=2) == expected).all()


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(1200, 2))
    labels = (points.prod(axis=1) > 0).astype(int)
    network = train_network(points[:800], labels[:800])
    assert ((network.probabilities(points[800:]) > 0.5) == labels[800:]).mean() > 0.95


@pytest.mark.parametrize("exaggeration", [0.5, 1, 3])
def test_fit_temperature_recovers_logit_scale(exaggeration):
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.logistic(size=20_000) < logits).astype(int)
    assert fit_temperature(exaggeration * logits, labels) == pytest.approx(
        exaggeration, rel=0.07
    )


def test_drops_unseen_low_quality_documents_and_preserves_others(spark, model):
    texts, labels = zip(*generate_labelled_texts(1, 150))
    docs = with_conflicting_columns(create_dataframe(spark, enumerate(texts)))
    filtered_df = drop_low_quality_documents(docs, model, 0.3)
    assert filtered_df.columns == docs.columns and "Exchange" not in explain_plan(
        filtered_df
    )
    assert collect_sorted_rows(filtered_df) == [
        row for row in collect_sorted_rows(docs) if labels[row[0]]
    ]


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = [(doc_id, text) for doc_id in (None, 1, 1, 2) for text in EDGE_CASE_TEXTS]
    scored_rows = score_quality(
        with_conflicting_columns(create_dataframe(spark, rows)), model
    ).collect()
    scores = {(row.text, row.score) for row in scored_rows}
    assert len(scored_rows) == len(rows) and len(scores) == len(EDGE_CASE_TEXTS)
    assert all(0 <= score <= 1 for _, score in scores)
    assert len({dict(scores)[text] for text in EDGE_CASE_TEXTS[:4]}) == 1


def test_scores_long_texts_without_truncation(spark, model):
    clean_text = generate_text(random.Random(2), 200_000)
    texts = [clean_text, clean_text[:50_000] + " spam" * 200_000]
    assert [
        row.doc_id
        for row in drop_low_quality_documents(
            create_dataframe(spark, enumerate(texts)), model, 0.3
        ).collect()
    ] == [0]


@pytest.mark.parametrize(("labels", "share"), [([], 1 / 2), ([(1, 1)], 2 / 3)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, share):
    docs = create_dataframe(spark, [(doc_id, "text") for doc_id, _ in labels])
    model = train_quality_model(docs, create_dataframe(spark, labels, LABELS_SCHEMA))
    assert score_quality(docs, model).count() == len(labels)
    assert score_quality(
        create_dataframe(spark, [(5, "other")]), model
    ).first().score == pytest.approx(share)


def test_predicts_held_out_sample_labels_without_leakage(spark, sample, tmp_path):
    labels = dict(query_sample(sample, "SELECT doc_id, quality FROM labels"))
    rows = sorted(quality_scores(spark, sample).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) >= 0.97

    flipped_labels = [
        (row.doc_id, labels[row.doc_id] ^ row.held_out)
        for row in rows
        if row.doc_id in labels
    ]
    create_dataframe(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = spark.read.parquet(f"{sample}/documents.parquet").select("doc_id", "text")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == rows
