"""Test curriculum mixing against iterative water-filling and closed-form schedule integrals."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reeltally.llm import columns, mixing
from reeltally.llm.mixing import (
    assign_schedules_round_robin,
    plan_curriculum,
    build_training_order,
)
from reeltally.llm.queries import CURRICULUM, curriculum_mix
from reeltally.operators.ordered import MIN_SLICE_ROWS_SETTING
from tests.compare import explain_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    query_sample,
    with_conflicting_columns,
    split_words,
)

DOCS_SCHEMA = "doc_id long, source string, text string"
SCHEDULES_SCHEMA = "source string, schedule array<double>"


def compute_redistributed_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    targets, budget = {}, sum(sizes.values())
    while weights:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            budget -= 3 * sizes[source]
            del weights[source]


def assert_matches_weights(docs, plan_rows):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for (_, source, text), row in zip(docs, plan_rows, strict=True):
        assert row.size == len(split_words(text)) and row.taken in range(
            0, 3 * row.size + 1, row.size or 1
        )
        source_sizes[source] += row.size
        sampled_sizes[source] += row.taken
        max_doc_sizes[source] = max(max_doc_sizes[source], row.size)
    targets = compute_redistributed_targets(source_sizes)
    for (_, source, _), row in zip(docs, plan_rows):
        assert (row.source_size, row.target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1e-6
        for source in source_sizes
    )


@pytest.mark.parametrize("slice_rows", [1, 10**6])
def test_redistributes_excess_budget_from_capped_sources(spark, configure, slice_rows):
    configure({MIN_SLICE_ROWS_SETTING: slice_rows})
    rng = random.Random(0)
    sources = [None, "", "B", "a", "é", "\uff21", "\U0001d504", *map(str, range(40))]
    weights = [2 ** -(rank / 4) for rank in range(len(sources))]
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 60_000,
        *("w " * rng.randint(0, 200) for _ in range(1500)),
    ]
    docs = [
        (doc_id, rng.choices(sources, weights)[0], text)
        for doc_id, text in enumerate(texts)
    ]
    docs.append((len(docs), "silent", None))
    docs_df = with_conflicting_columns(create_dataframe(spark, docs, DOCS_SCHEMA))
    plan = plan_curriculum(docs_df, assign_schedules_round_robin(docs_df, CURRICULUM))
    assert "Python" not in explain_plan(plan)
    plan_rows = sorted(
        plan.withColumn("taken", F.col("size") * F.size("positions")).collect()
    )
    assert_matches_weights(docs, plan_rows)
    assert any(0 < row.target == 3 * row.source_size for row in plan_rows)


def test_cumulative_source_counts_match_schedule_integrals(spark):
    schedules = {
        "flat": [1.0],
        "rising": [0.0, 2.0],
        "late": [0.0, None, 4.0],
        "dip": [2.0, -1.0, 2.0],
    }
    integrals = {
        "flat": lambda t: t,
        "rising": lambda t: t**2,
        "late": lambda t: max(2 * t - 1, 0) ** 2,
        "dip": lambda t: (1 + abs(2 * t - 1) * (2 * t - 1)) / 2,
    }
    docs = create_dataframe(
        spark,
        ((doc_id, source, "w") for doc_id, source in enumerate([*schedules] * 500)),
        DOCS_SCHEMA,
    )
    ordered_df = build_training_order(
        plan_curriculum(
            docs, create_dataframe(spark, schedules.items(), SCHEDULES_SCHEMA), share=2
        )
    )
    assert "rangepartitioning" in explain_plan(ordered_df)
    rows = ordered_df.collect()
    cumulative_counts = Counter()
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    for row in rows:
        assert 1000 * integrals[row.source](row.position) == pytest.approx(
            cumulative_counts[row.source] + 0.5
        )
        cumulative_counts[row.source] += 1
    assert set(Counter(row.doc_id for row in rows).values()) == {2}


def test_finer_slices_for_large_corpus_produce_same_plan(spark, monkeypatch):
    docs = create_dataframe(
        spark,
        ((doc_id, "ab"[doc_id % 2], "w " * (doc_id % 7)) for doc_id in range(3000)),
        DOCS_SCHEMA,
    )
    schedules = create_dataframe(
        spark, [("a", [1.0, 3.0]), ("b", [1.0])], SCHEDULES_SCHEMA
    )
    coarse_plan = sorted(plan_curriculum(docs, schedules).collect())
    monkeypatch.setattr(columns, "input_bytes", lambda df: 100 << 40)
    assert (100 << 40) >> mixing._slice_bits(docs) <= 32 << 20
    assert sorted(plan_curriculum(docs, schedules).collect()) == coarse_plan


def test_handles_edge_case_ids_and_schedules(spark):
    rows = [
        (None, "a", "w"),
        (1, "a", "w"),
        (1, "a", "w"),
        (2, "none", "w"),
        (3, "zero", "w"),
        (4, "void", "w"),
    ]
    schedules = [
        ("a", [1.0]),
        ("a", [2.0]),
        ("zero", [0.0, 0.0]),
        ("void", None),
        ("unused", [1.0]),
    ]
    plan = plan_curriculum(
        create_dataframe(spark, rows, DOCS_SCHEMA),
        create_dataframe(spark, schedules, SCHEDULES_SCHEMA),
    )
    actual = collect_sorted_rows(plan.select("doc_id", "target", F.size("positions")))
    assert actual == [
        (1, 6, 2),
        (1, 6, 2),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
        (None, 6, 2),
    ]


def test_handles_empty_input(spark):
    docs = create_dataframe(spark, [], DOCS_SCHEMA)
    assert (
        build_training_order(
            plan_curriculum(docs, assign_schedules_round_robin(docs, CURRICULUM))
        ).collect()
        == []
    )


def test_sample_mix_matches_weights_and_is_deterministic(spark, sample, configure):
    plan_rows = sorted(curriculum_mix(spark, sample).collect())
    docs = query_sample(sample, "SELECT doc_id, source, text FROM documents ORDER BY 1")
    assert_matches_weights(docs, plan_rows)
    configure(
        {"spark.sql.shuffle.partitions": 3, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    assert sorted(curriculum_mix(spark, sample).collect()) == plan_rows
