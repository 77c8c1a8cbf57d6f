"""Corpus operators with production settings, each run on a directory of ``NAME.parquet`` tables.

The queries return compact, comparable per-row metrics. Use the operators for texts, ids and spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm.columns import assign_fold, text_or_empty, word_count
from reeltally.llm.credentials import KNOWN_SECRET_PATTERNS, RANDOM, find_secrets
from reeltally.llm.hamming_search import find_nearest_codes, sign_code
from reeltally.llm.language_model import score_texts, train_class_model
from reeltally.llm.lines import drop_repeated_lines
from reeltally.llm.markov import samples_from_corpus, train_randomness_model
from reeltally.llm.mixing import assign_schedules_round_robin, plan_curriculum
from reeltally.llm.near_copies import group_near_duplicates
from reeltally.llm.packing import pack_documents
from reeltally.llm.quality import QualityModel, score_quality, train_quality_model
from reeltally.llm.url_filter import ALLOW, BLOCK, classify_pages, build_rule_table
from reeltally.llm.vector_copies import group_similar_vectors
from reeltally.sources.scratch import materialize

MIN_QUALITY = 0.3

# Weights at the start, middle and end of training, with means of 5, 2 and 1: high-weight
# sources decay, and low-weight sources ramp up towards the end.
CURRICULUM = ((6.0, 5.25, 3.5), (2.0, 2.0, 2.0), (0.0, 0.75, 2.5))

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a hash of the remaining text."""
    deduplicated = drop_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a 0.75 similarity threshold."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class bigram model trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(fold=2, folds=7)
    model = train_class_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group embeddings with the same label and a cosine similarity of at least 0.93."""
    return group_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def nearest_sign_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 100th embedding's ten nearest neighbours by sign-code Hamming distance."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    codes = vectors.select("vec_id", sign_code(F.col("embedding")).alias("code"))
    return find_nearest_codes(codes.where(F.col("vec_id") % 100 == 0), codes)


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality model on ``docs``, holding out a fifth of the labels for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return train_quality_model(docs, labels.where(~_is_held_out(fold=0, folds=5)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and whether it meets ``MIN_QUALITY``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality_model(spark, docs, data_dir)).select(
        "doc_id",
        _is_held_out(fold=0, folds=5).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples per document, ordered by first use."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    plan = plan_curriculum(
        doc_sizes,
        assign_schedules_round_robin(doc_sizes, CURRICULUM),
        size=F.col("size"),
    )
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        F.array_min("positions").alias("first_position"),
    ).orderBy(F.asc_nulls_last("first_position"), "doc_id")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a hash of the known-pattern matches.

    An assignment's span runs from the start of its name to the end of its value.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_randomness_model(samples_from_corpus(docs))

    def count_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    known_spans = F.filter("spans", lambda span: span["kind"] != RANDOM)
    patterns = [pattern._replace(whole_match=True) for pattern in KNOWN_SECRET_PATTERNS]
    return find_secrets(docs, model, patterns).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(format_spans(known_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, by a direct rule match or through an alias."""
    return classify_pages(
        read_corpus_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )


def _is_held_out(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` falls in the given fold. Null ids are always held out."""
    return F.coalesce(assign_fold("doc_id", folds) == fold, F.lit(True))
