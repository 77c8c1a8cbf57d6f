"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory. All but
the last preserve their input columns, including any extra ones. Texts are processed in full
regardless of length, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm.columns import nest_row, unnest_row
from reeltally.llm.lines import drop_repeated_lines
from reeltally.llm.mixing import (
    assign_schedules_round_robin,
    plan_curriculum,
    build_training_order,
)
from reeltally.llm.near_copies import drop_near_duplicates
from reeltally.llm.packing import pack_documents
from reeltally.llm.quality import drop_low_quality_documents
from reeltally.llm.queries import (
    CURRICULUM,
    MIN_QUALITY,
    fit_quality_model,
    read_corpus_table,
)
from reeltally.sources.scratch import Workspace, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    The result depends only on the text, so duplicate rows are kept or dropped together, as are all
    null and blank texts.
    """
    return drop_low_quality_documents(
        docs, fit_quality_model(spark, docs, sf_dir), MIN_QUALITY
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines and update ``n_chars`` for the affected documents.

    Rows are kept even if all their lines are removed. Null and empty texts are unchanged.
    """
    cleaned = drop_repeated_lines(nest_row(docs, "doc_id", "text"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_length = F.when(F.col("n_dropped") > 0, F.length("text"))
        row = row.withField("n_chars", F.coalesce(updated_length, "row.n_chars"))
    return unnest_row(cleaned.select(row.alias("row")))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the lowest id in each cluster.

    Null and blank texts are not clustered, and rows with a null id are kept. Rows that share an id
    are deduplicated.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each sampled up to three times by the curriculum.

    Documents with no words are excluded. A null source is treated as its own source, and duplicate
    rows count separately.
    """
    schedules = assign_schedules_round_robin(docs, CURRICULUM)
    plan = plan_curriculum(nest_row(docs, "doc_id", "source", "text"), schedules)
    return unnest_row(build_training_order(plan))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Ordering by ``shard`` and ``sequence_id`` gives the curriculum order. Each occurrence of a
    document is packed separately, and a null or empty text produces a single end token.
    """
    sharded = docs.withColumn("shard", _input_shard(docs))
    return pack_documents(sharded, carry=("doc_id", "shard"), shard="shard")


def _input_shard(docs: DataFrame) -> Column:
    """Build a shard id from each row's input file and split, or null if not file-backed.

    Shard ids sort in write order.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return F.lit(None).cast("string")
    part_number = F.lpad(F.regexp_extract(metadata["file_name"], r"\d+", 0), 10, "0")
    return F.format_string("part-%s-%015d", part_number, metadata["file_block_start"])


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    with Workspace() as workspace:
        for _, stage in preprocessing_stages:
            docs = workspace.replace(docs, stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
