"""Test near-duplicate grouping against brute-force pairwise comparison of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reeltally.llm import columns, near_copies
from reeltally.llm.components import find_connected_components
from reeltally.llm.definitions import NEAR_COPY_GROUPS_SQL
from reeltally.llm.forest import LSHForest
from reeltally.llm.near_copies import drop_near_duplicates, group_near_duplicates
from reeltally.llm.queries import near_copy_groups
from reeltally.llm.words import Words
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_dataframe,
    reference_components,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def shingles(text):
    words = split_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_duplicate_groups(texts):
    shingle_sets = list(map(shingles, texts))
    edges = [
        (i, j)
        for i, j in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[i]
        and 4 * len(shingle_sets[i] & shingle_sets[j])
        >= 3 * len(shingle_sets[i] | shingle_sets[j])
    ]
    component_ids = reference_components(range(len(shingle_sets)), edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id in component_ids
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"w{rng.getrandbits(30)}"
    return " ".join(words)


def test_word_hashes_match_iff_words_are_equal():
    texts = [
        *EDGE_CASE_TEXTS,
        *("x" * size + suffix for size in range(80) for suffix in ("", "\0", "Y y")),
    ]
    words = Words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_signature_agreement_estimates_jaccard_similarity(spark):
    word_lists = [[f"{pair_id}-{i}" for i in range(104)] for pair_id in range(200)]
    texts = [" ".join(words[:size]) for words in word_lists for size in (79, 104)]
    signature_rows = sorted(
        LSHForest().sign(create_dataframe(spark, enumerate(texts)), 5).collect()
    )
    hashes = np.array(
        [np.frombuffer(row.signature, np.uint16) for row in signature_rows]
    )
    agreement = (hashes[::2] == hashes[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.75, abs=0.01)
    assert agreement.std() == pytest.approx((0.75 * 0.25 / 160) ** 0.5, rel=0.2)


def test_handles_threshold_boundaries_transitive_matches_and_edge_cases(spark):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(2000)]
    long_text = generate_text(rng, 150_000)
    at_threshold = (words[:79], words[:104])
    below_threshold = (words[200:278], words[200:304])
    chain = [words[start : start + 100] for start in range(900, 500, -10)]
    texts = [
        *map(" ".join, [*at_threshold, *below_threshold, *chain]),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE two three",
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 50),
        long_text[: len(long_text) // 2] + generate_text(rng, 70_000),
    ]
    actual = collect_sorted_rows(
        group_near_duplicates(
            with_conflicting_columns(create_dataframe(spark, enumerate(texts)))
        )
    )
    assert actual == brute_force_duplicate_groups(texts)
    assert [row[2] for row in actual[:6]] == [0, 0, 2, 3, 4, 4]


@pytest.mark.parametrize(
    "forest", [LSHForest(), LSHForest(neighbours=0, block_rows=32)]
)
def test_dense_clusters_match_brute_force_groups(spark, monkeypatch, forest):
    monkeypatch.setattr(columns, "MAX_BROADCAST_IDS", 100)
    monkeypatch.setattr(near_copies, "_FIRST_PARTNERS", 1)
    rng = random.Random(1)
    original = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 60)
    texts = [
        apply_random_edits(rng, original, rng.choice([0, 1, 1, 2, 4, 5, 6]))
        for _ in range(250)
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(7, 40))}" for _ in range(120)
    ]
    rng.shuffle(texts)
    assert collect_sorted_rows(
        group_near_duplicates(create_dataframe(spark, enumerate(texts)), forest=forest)
    ) == brute_force_duplicate_groups(texts)


def test_large_group_avoids_all_pairs_comparison(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)
    original_confirm = near_copies._confirm

    def count_and_confirm(threshold, shingle_words, batches):
        for batch in batches:
            comparison_count.add(len(batch))
            yield from original_confirm(threshold, shingle_words, [batch])

    monkeypatch.setattr(near_copies, "_confirm", count_and_confirm)
    rng = random.Random(2)
    original = generate_text(rng, 200)
    groups = group_near_duplicates(
        create_dataframe(
            spark,
            ((doc_id, apply_random_edits(rng, original, 2)) for doc_id in range(3000)),
        )
    )
    assert collect_sorted_rows(groups.groupBy("component_id").count()) == [(0, 3000)]
    assert comparison_count.value < 5 * 3000


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "A"),
        (3, "b"),
        (3, "c"),
        (None, "a"),
        (None, "d"),
        (4, None),
        (4, None),
    ]
    docs = with_conflicting_columns(create_dataframe(spark, rows))
    assert collect_sorted_rows(group_near_duplicates(docs)) == [
        *[(1, 1, 1, True)] * 2,
        (2, 1, 1, False),
        *[(3, 1, 3, True)] * 2,
        *[(4, 0, 4, True)] * 2,
        (None, 1, 1, False),
        (None, 1, None, True),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[:2] for row in collect_sorted_rows(deduplicated_df)] == [
        (1, "a"),
        (3, "c"),
        (4, None),
        (None, "a"),
        (None, "d"),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_dataframe(spark, [])).collect() == []


@pytest.mark.parametrize("block_links", [16, 1000])
def test_connected_components_are_independent_of_block_size(
    spark, configure, block_links
):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": 128})
    rng = random.Random(3)
    edges = [(rng.randrange(-50, 150), rng.randrange(-50, 150)) for _ in range(110)]
    edges += [(node, node + 1) for node in range(200, 300)]
    edges += [(2**63 - 1, node) for node in (-(2**63), *range(400, 450))] + [
        (900, 900)
    ] * 2
    rng.shuffle(edges)
    expected = reference_components({node for edge in edges for node in edge}, edges)
    components_df = find_connected_components(
        create_dataframe(spark, edges, "a long, b long"), block_links
    )
    assert collect_sorted_rows(components_df) == sorted(expected.items())


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_sql(near_copy_groups(spark, sample), sample, NEAR_COPY_GROUPS_SQL)
