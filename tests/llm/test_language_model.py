"""Test the class-based language model against reference counts, known classes and held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reeltally.llm import word_classes
from reeltally.llm.language_model import score_texts, train_class_model
from reeltally.llm.queries import language_model_scores
from reeltally.llm.word_classes import compute_move_gains, mutual_information
from reeltally.llm.words import Words
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    generate_text,
    query_sample,
    with_conflicting_columns,
    split_words,
)

# A synthetic language in which the three word classes always appear in this order.
WORD_CLASSES = [
    [f"{prefix}{i}" for i in range(8)] for prefix in ("who", "does", "what")
]


def generate_sentence(rng, order=(0, 1, 2)):
    return " ".join(
        rng.choice(WORD_CLASSES[class_id]) for _ in range(5) for class_id in order
    )


def reference_unigram_metrics(train_texts, texts):
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    total = counts.total() + len(counts) + 1
    for tokens in ([*split_words(text), None] for text in texts):
        score = sum(math.log10((counts[token] + 1) / total) for token in tokens)
        yield len(tokens), sum(token in counts for token in tokens), pytest.approx(
            score, rel=1e-9
        )


@pytest.fixture(scope="module")
def grammar(spark):
    rng = random.Random(0)
    return train_class_model(
        create_dataframe(
            spark, ((doc_id, generate_sentence(rng)) for doc_id in range(200))
        ),
        n_classes=4,
    )


def test_move_gains_match_recomputed_mutual_information():
    rng = np.random.default_rng(0)
    units = rng.integers(9, size=400)
    classes = rng.integers(4, size=9)
    counts = np.zeros((9, 9))
    np.add.at(counts, (np.roll(units, 1), units), 1)

    def count_bigrams(classes):
        return np.eye(4)[classes].T @ counts @ np.eye(4)[classes]

    contexts = np.c_[
        counts @ np.eye(4)[classes], counts.T @ np.eye(4)[classes], counts.diagonal()
    ]
    for (unit, target_class), gain in np.ndenumerate(
        compute_move_gains(contexts, classes, count_bigrams(classes))
    ):
        new_classes = np.where(np.arange(9) == unit, target_class, classes)
        delta = mutual_information(count_bigrams(new_classes)) - mutual_information(
            count_bigrams(classes)
        )
        assert gain == pytest.approx(400 * delta, abs=1e-8)


def test_exchange_clustering_recovers_true_classes(grammar):
    class_by_hash = dict(zip(grammar.common_words, grammar.classes[-24:]))
    learned_classes = [
        {
            class_by_hash[word_hash]
            for word_hash in Words(pa.array(words)).hashes().view(int)
        }
        for words in WORD_CLASSES
    ]
    assert sorted(map(list, learned_classes)) == [[1], [2], [3]]


def test_word_order_affects_score_but_not_base_score(spark, grammar):
    texts = ["who1 does2 what3", "what3 does2 who1"]
    ordered_row, reversed_row = sorted(
        score_texts(create_dataframe(spark, enumerate(texts)), grammar).collect()
    )
    assert ordered_row.base_score == pytest.approx(reversed_row.base_score)
    assert ordered_row.score == pytest.approx(math.log10(1 / 8**3 / 5), abs=0.2)
    assert reversed_row.score < reversed_row.base_score < ordered_row.score
    assert ordered_row.perplexity == pytest.approx(10 ** (-ordered_row.score / 4))


def test_class_probability_is_distributed_over_its_words(spark, grammar):
    single_word_rows = score_texts(
        create_dataframe(spark, enumerate(WORD_CLASSES[0])), grammar
    ).collect()
    class_id = grammar.bigrams[0].argmax()
    transitions = grammar.transitions()
    known_word_prob = 1 - 1 / grammar.emission_totals()[class_id]
    assert transitions.sum(axis=1) == pytest.approx(1)
    assert sum(10**row.score for row in single_word_rows) == pytest.approx(
        transitions[0, class_id] * known_word_prob * transitions[class_id, 0]
    )


def test_counts_are_exact_whether_words_are_broadcast_or_joined(spark):
    rng = random.Random(1)
    train_texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(rng, 250_000)]
    texts = [*EDGE_CASE_TEXTS, train_texts[-1], "unseen " + generate_text(rng, 50)]
    docs = with_conflicting_columns(create_dataframe(spark, enumerate(texts)))
    results = []
    for broadcast_limit in (10, 10_000):
        options = {"broadcast_words": broadcast_limit, "max_passes": 2}
        model = train_class_model(
            with_conflicting_columns(
                create_dataframe(spark, ((None, text) for text in train_texts))
            ),
            **options,
        )
        results.append(collect_sorted_rows(score_texts(docs, model)))
        assert [row[1:4] for row in results[-1]] == list(
            reference_unigram_metrics(train_texts, texts)
        )
    assert np.array(results[0]) == pytest.approx(np.array(results[1]))


def test_clusters_frequent_words_individually_in_large_vocabulary(spark):
    # These synthetic words share a suffix, so only their individual contexts distinguish them.
    pairs = [(f"who{i}ing", f"does{i}ing") for i in range(9000)]
    train_df = create_dataframe(
        spark, enumerate(f"the {subject} {verb}" for subject, verb in pairs * 20)
    )
    # Iterate until no word is reassigned, so that the exact class sizes can be asserted.
    model = train_class_model(
        train_df, n_classes=4, tolerance=1e-9, broadcast_words=1000
    )
    assert sorted(model.class_words) == [0, 1, 9000, 9000]
    eval_df = create_dataframe(
        spark, enumerate(f"the {subject} {verb}" for subject, verb in pairs)
    )
    scores = [row.score for row in score_texts(eval_df, model).collect()]
    assert scores == pytest.approx([math.log10(1 / 9000**2)] * 9000, abs=0.01)


def test_joined_vocabulary_and_tree_aggregation_produce_same_classes(
    spark, monkeypatch
):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "echo " * 25,
        *(generate_text(rng, 100) for _ in range(300)),
    ]
    docs = create_dataframe(spark, enumerate(texts))
    options = {"n_classes": 6, "max_passes": 3}
    broadcast_model = train_class_model(docs, **options)
    monkeypatch.setattr(word_classes, "task_count", lambda *_: 3)
    monkeypatch.setattr(word_classes, "_FAN_IN", 2)
    joined_model = train_class_model(docs.repartition(3), broadcast_words=8, **options)
    assert (
        joined_model.joined_classes.count()
        == len(broadcast_model.classes) - len(joined_model.classes)
        > 100
    )
    assert (joined_model.bigrams == broadcast_model.bigrams).all()
    assert (joined_model.class_words == broadcast_model.class_words).all()


def test_scores_each_row_with_null_or_duplicate_ids(spark, grammar):
    scores = score_texts(
        create_dataframe(spark, [(1, "a"), (1, "a"), (1, "a who1"), (None, None)]),
        grammar,
    )
    assert [row[:3] for row in collect_sorted_rows(scores)] == [
        (1, 2, 1),
        (1, 2, 1),
        (1, 3, 2),
        (None, 1, 1),
    ]


def test_handles_empty_input(spark):
    model = train_class_model(create_dataframe(spark, []))
    assert score_texts(create_dataframe(spark, []), model).collect() == []
    (row,) = score_texts(create_dataframe(spark, [(1, "a b")]), model).collect()
    assert row[:4] == (1, 3, 0, 0) and -10 < row.score < 0


def test_outperforms_unigram_baseline_on_held_out_texts(spark, sample):
    docs = query_sample(sample, "SELECT doc_id, text FROM documents ORDER BY 1")
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in docs]
    train_texts = [
        text for (_, text), is_held_out in zip(docs, held_out) if not is_held_out
    ]
    rows = sorted(language_model_scores(spark, sample).collect())
    assert [row.held_out for row in rows] == held_out
    assert {row.train_tokens for row in rows} == {
        sum(len(split_words(text)) + 1 for text in train_texts)
    }
    expected = reference_unigram_metrics(train_texts, [text for _, text in docs])
    assert [(row.n_tokens, row.n_known, row.base_score) for row in rows] == list(
        expected
    )
    gains = [
        (row.score - row.base_score) / row.n_tokens for row in rows if row.held_out
    ]
    assert np.median(gains) > 0.15
