"""Test the five-stage pipeline end to end, checking that each stage's output feeds the next."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, pack_sequences, run
from reeltally.llm.near_copies import group_near_duplicates
from reeltally.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    query_sample,
    with_conflicting_columns,
    split_words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_consumes_previous_stage_output(spark, sample):
    stage_dfs = [spark.read.parquet(f"{sample}/documents.parquet")]
    for _, stage in STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, cleaned, deduplicated, mixed, chunks = (
        df.collect() for df in stage_dfs
    )

    labels = query_sample(sample, "SELECT doc_id, quality FROM labels")
    retained_ids = {row.doc_id for row in filtered}
    assert set(filtered) < set(raw)
    assert sum(
        (doc_id in retained_ids) != quality for doc_id, quality in labels
    ) <= 0.01 * len(labels)

    doc_counts_by_line = Counter(
        line for row in cleaned for line in set(row.text.split("\n")) if len(line) >= 40
    )
    assert {row.doc_id for row in cleaned} == retained_ids and max(
        doc_counts_by_line.values()
    ) < 5
    assert all(row.n_chars == len(row.text) for row in cleaned)

    assert set(deduplicated) < set(cleaned)
    assert group_near_duplicates(stage_dfs[3]).where("not kept").isEmpty()

    n_words_before, n_words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (deduplicated, mixed)
    )
    assert set(mixed) < set(deduplicated) and max(Counter(mixed).values()) == 3
    assert n_words_after == pytest.approx(n_words_before, rel=0.02)

    packed_doc_counts = Counter(chunk.doc_id for chunk in chunks if chunk.start == 0)
    assert packed_doc_counts == Counter(row.doc_id for row in mixed)
    assert all(chunk.shard.startswith("part-") for chunk in chunks)


def test_sequences_follow_document_write_order(spark, configure):
    configure({"spark.sql.files.minPartitionNum": 1})
    text_expr = "repeat('word ', cast(300 + id * 7 % 400 as int)) text"
    docs = materialize(spark.range(0, 3000, 1, 3).selectExpr("id doc_id", text_expr))
    chunks = pack_sequences(spark, docs, "").collect()
    sorted_chunks = sorted(chunks, key=lambda chunk: (chunk.shard, chunk.sequence_id))
    assert [chunk.doc_id // 1000 for chunk in sorted_chunks] == [
        doc_id // 1000 for doc_id in range(3000)
    ]
    sequence_shard_pairs = {(chunk.sequence_id, chunk.shard) for chunk in chunks}
    assert len(dict(sequence_shard_pairs)) == len(sequence_shard_pairs)


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []])
def test_all_stages_handle_edge_case_rows_and_empty_input(spark, tmp_path, texts):
    rows = [
        (doc_id or None, text, None, None, None) for doc_id, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(create_dataframe(spark, rows * 2, DOCUMENTS_SCHEMA))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    create_dataframe(spark, [], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    packed_doc_ids = sorted(
        chunk.doc_id for chunk in run(spark, str(tmp_path)).collect()
    )
    assert packed_doc_ids == [
        doc_id for doc_id, text in enumerate(texts) if split_words(text)
    ]
