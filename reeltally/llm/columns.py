"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.paths import input_bytes

WHITE_SPACE = " \t\n\x0b\x0c\r"
MAX_BROADCAST_IDS = 500_000
_MIN_TASK_BYTES = 2 << 20
_MAX_TASKS = 1 << 24
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(name: str = "text") -> Column:
    """Return a string column with nulls replaced by the empty string."""
    return F.coalesce(name, F.lit(""))


def fold_case(text: Column) -> Column:
    """Lowercase only A to Z in ``text``. Pure ASCII input uses the much faster ``lower``."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def word_count(name: str = "text") -> Column:
    """Return the number of words in a text, or 0 for null."""
    return F.regexp_count(text_or_empty(name), F.lit(r"\S+")).cast("long")


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash as two longs; collisions are negligible even for trillions of values."""
    return F.struct(
        *(F.xxhash64(F.lit(half), *columns).alias(half) for half in ("high", "low"))
    )


def assign_fold(name: str, folds: int) -> Column:
    """Assign an ID to a fold from 0 to ``folds - 1`` by CRC32, which other tools can reproduce."""
    return F.crc32(F.col(name).cast("string").cast("binary")) % folds


def nest_row(df: DataFrame, *working_columns: Column | str) -> DataFrame:
    """Select ``working_columns`` and nest each full row in a ``row`` struct to avoid name clashes."""
    return df.select(F.struct("*").alias("row"), *working_columns)


def unnest_row(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Expand the ``row`` struct and append ``result_columns``, replacing same-named columns."""
    # Compute results first: in a single projection, a restored column could shadow a working one.
    with_results = df.select(
        "row", *(column.alias(f"_{name}") for name, column in result_columns.items())
    )
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    restored_columns = [F.col("row")[name].alias(name) for name in names]
    return with_results.select(
        *restored_columns, *(F.col(f"_{name}").alias(name) for name in result_columns)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a join hint to a narrow, materialized DataFrame that is joined to much wider rows.

    Up to ``MAX_BROADCAST_IDS`` rows (by actual count) are broadcast to avoid shuffling the wide
    side. Larger inputs use a shuffle hash join, which at least avoids sorting the wide side.
    """
    return df.hint("broadcast" if df.count() <= MAX_BROADCAST_IDS else "shuffle_hash")


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to 3 MB, unless a limit is already configured.

    By default, a batch of texts takes up to 64 MB, with several copies across the JVM and Python.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, "3m")
    return df


def task_count(df: DataFrame, task_bytes: int = 128 << 20) -> int:
    """Return a task count for ``df``: one per ``task_bytes``, or more if cores would be idle."""
    size_bytes = input_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return min(
        max(size_bytes // task_bytes, min(size_bytes // _MIN_TASK_BYTES, cores), 1),
        _MAX_TASKS,
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, based on the hash of ``key``."""
    hash_bucket = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(max(df.count(), 1)))
    return (
        df.where(hash_bucket < 2 * max_rows).orderBy(hash_bucket, key).limit(max_rows)
    )
