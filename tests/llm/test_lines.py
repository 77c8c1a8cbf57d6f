"""Test line deduplication at the boundary conditions of each rule."""

from reeltally.llm.definitions import DEDUPLICATED_LINES_SQL
from reeltally.llm.lines import drop_repeated_lines
from reeltally.llm.queries import deduplicated_lines
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_dataframe,
    with_conflicting_columns,
)

FOOTER = "é" + "f" * 39


def run_line_cleaning(spark, rows, **options):
    result = drop_repeated_lines(create_dataframe(spark, rows), **options)
    return collect_sorted_rows(result.select("doc_id", "text", "n_lines", "n_dropped"))


def test_line_in_five_documents_is_kept_only_in_last_document(spark):
    texts = [
        f"a\n{FOOTER}\nb",
        f" {FOOTER[0]}{FOOTER[1:].upper()}\t\r",
        f"{FOOTER}\n\n{FOOTER}\nc",
    ]
    texts += [f"{FOOTER}\n", f"{FOOTER}\n{FOOTER}", FOOTER.upper(), f"{FOOTER}\u00a0"]
    assert run_line_cleaning(spark, enumerate(texts)) == [
        (0, "a\nb", 3, 1),
        (1, "", 1, 1),
        (2, "\nc", 4, 2),
        (3, "", 2, 1),
        (4, texts[4], 2, 0),
        (5, texts[5], 1, 0),
        (6, texts[6], 1, 0),
    ]


def test_keeps_lines_below_length_or_document_count_threshold(spark):
    texts = [f"{FOOTER[:-1]}  \n{FOOTER}\n{FOOTER}"] * 4 + [FOOTER[:-1]] * 2
    rows = [*enumerate(texts), (0, texts[0])]
    assert [row[:2] for row in run_line_cleaning(spark, rows)] == sorted(rows)


def test_cleans_each_row_with_null_or_duplicate_ids(spark):
    rows = [
        (None, f"{FOOTER}\na"),
        (1, f"b\n{FOOTER}"),
        (1, f"{FOOTER}\nc"),
        (2, FOOTER),
        (2, FOOTER),
    ]
    assert [row[:2] for row in run_line_cleaning(spark, rows, min_documents=3)] == [
        (1, "b"),
        (1, "c"),
        (2, FOOTER),
        (2, FOOTER),
        (None, "a"),
    ]


def test_preserves_edge_case_texts_and_extra_columns(spark):
    docs = with_conflicting_columns(create_dataframe(spark, enumerate(EDGE_CASE_TEXTS)))
    result = drop_repeated_lines(docs.selectExpr("*", "'stale' N_LINES"))
    for row, text in zip(sorted(result.collect()), EDGE_CASE_TEXTS, strict=True):
        assert (row.text, row.n_lines, row.n_dropped) == (
            text,
            (text or "").count("\n") + 1,
            0,
        )
        assert row["odd.name"] == row.row == row.key == "extra"


def test_handles_long_text_with_broadcast_joins_disabled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    unique_lines = [f"line {i}" for i in range(100_000)]
    long_row, _ = run_line_cleaning(
        spark, [(1, f"\n{FOOTER}\n".join(unique_lines)), (2, FOOTER)], min_documents=2
    )
    assert long_row == (1, "\n".join(unique_lines), 199_999, 99_999)


def test_handles_empty_input(spark):
    assert run_line_cleaning(spark, []) == []


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_sql(
        deduplicated_lines(spark, sample), sample, DEDUPLICATED_LINES_SQL
    )
