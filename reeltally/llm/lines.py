"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.columns import (
    WHITE_SPACE,
    fingerprint,
    fold_case,
    nest_row,
    text_or_empty,
    unnest_row,
)
from reeltally.operators.frames import join_null_safe
from reeltally.sources.scratch import Workspace, materialize


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Deduplicate lines of ``text`` across documents, adding ``n_lines`` and ``n_dropped``.

    Lines are split on ``\\n`` and compared after trimming and case folding. A line of at least
    ``min_length`` characters that appears in at least ``min_documents`` documents is kept only in
    the document with the largest id, which retains every occurrence. Only line hashes and
    positions are shuffled to find duplicates; texts are shuffled once, to join with the positions
    to drop.

    Null or empty text counts as one empty line and is unchanged. If all lines are dropped, the
    text becomes empty. Rows that share an id count as one document, and a null id sorts lowest.
    Every row is returned with its other columns, except that existing ``n_lines`` and
    ``n_dropped`` columns are replaced. Texts are never truncated, and empty input returns no rows.
    """
    with Workspace() as workspace:
        lines = workspace.store(_hash_candidate_lines(docs, min_length))
        docs_by_line = lines.select("key", "doc_id").distinct().groupBy("key")
        repeated_lines = docs_by_line.agg(
            F.count("*").alias("documents"), F.max("doc_id").alias("keeper")
        )
        repeated_lines = workspace.store(
            repeated_lines.where(F.col("documents") >= min_documents)
        )
        dropped_positions = materialize(
            join_null_safe(lines, repeated_lines, ["key"], "inner")
            .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("doc_id", "version")
            .agg(F.collect_set("position").alias("lost"))
        )

    nested_docs = nest_row(docs, "doc_id", F.xxhash64("text").alias("version"))
    # A shuffle hash join built on the small positions table avoids sorting the texts.
    return _reassemble_documents(
        join_null_safe(
            nested_docs, dropped_positions.hint("shuffle_hash"), ["doc_id", "version"]
        )
    )


def _hash_candidate_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Compute a hash ``key`` for each line long enough to be deduplicated.

    ``version`` distinguishes different texts that share an id.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    lines = texts.select("doc_id", "version", F.posexplode(F.split("text", "\n")))
    trimmed_line = F.btrim("col", F.lit(WHITE_SPACE)).alias("line")
    return (
        lines.select("doc_id", "version", F.col("pos").alias("position"), trimmed_line)
        .where(F.length("line") >= min_length)
        .withColumn("line", fold_case(F.col("line")))
        .select("doc_id", "version", "position", fingerprint("line").alias("key"))
    )


def _reassemble_documents(df: DataFrame) -> DataFrame:
    df = df.withColumn("lines", F.split(text_or_empty("row.text"), "\n"))
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "lost"
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda position: F.col("lines")[position]), "\n"
    )
    return unnest_row(
        df,
        text=F.coalesce(cleaned_text, "row.text"),
        n_lines=F.size("lines").cast("long"),
        n_dropped=F.coalesce(F.array_size("lost"), F.lit(0)).cast("long"),
    )
