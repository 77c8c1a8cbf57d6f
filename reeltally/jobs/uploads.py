"""Ingest payment files uploaded as raw text lines by point-of-sale (POS) terminals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltally.concurrency import run_concurrently
from reeltally.operators.frames import join_null_safe, conform_to_schema
from reeltally.operators.narrowing import without_keys_of
from reeltally.operators.ranking import latest_per_key, filter_newer_versions
from reeltally.sources.folders import Folder
from reeltally.sources.schemas import SCHEMAS
from reeltally.sources.scratch import Target, materialize, resolve_target_folder
from reeltally.sources.shop import Source, open_shop
from reeltally.sources.tables import StoredTable

_UPLOADED_SCHEMA = f"{SCHEMAS['payment']}, line_id bigint"
_QUARANTINE_SCHEMA = f"{SCHEMAS['payment_upload']}, reason string"

# Expected formats of IDs, amounts and timestamps in POS uploads.
_ID_PATTERN = r"[0-9]{1,18}"
_AMOUNT_PATTERN = r"-?[0-9]{1,10}(\.[0-9]{1,2})?"
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def parse_payment_lines(upload: DataFrame) -> DataFrame:
    """Parse each line into the five payment columns, or set its rejection ``reason``.

    A line contains the payment table's columns in order, comma-separated and unquoted. Only
    invalid lines keep their raw text. The result is materialized because Spark would otherwise
    push later filters below the parsing and re-split every line for each validation rule.
    """
    schema = StructType.fromDDL(SCHEMAS["payment"])
    raw_columns = {
        field.name: F.nullif(F.trim(F.get("fields", index)), F.lit(""))
        for index, field in enumerate(schema)
    }
    payment_date = F.col("payment_date")
    is_invalid_timestamp = F.isnotnull(payment_date) & F.isnull(
        payment_date.try_cast("timestamp_ntz")
    )
    reason = (
        F.when(F.isnull("raw_line") | (F.trim("raw_line") == ""), "blank")
        .when(F.size("fields") != len(schema), "bad_shape")
        .when(F.col("payment_id") == "payment_id", "header")
        .when(
            F.isnull("payment_id") | _is_malformed("payment_id", _ID_PATTERN), "bad_id"
        )
        .when(
            _is_malformed("rental_id", _ID_PATTERN)
            | _is_malformed("customer_id", _ID_PATTERN),
            "bad_id",
        )
        .when(_is_malformed("amount", _AMOUNT_PATTERN), "bad_amount")
        .when(
            _is_malformed("payment_date", _TIMESTAMP_PATTERN) | is_invalid_timestamp,
            "bad_date",
        )
    )
    typed_columns = [
        F.when(F.isnull("reason"), F.col(field.name).try_cast(field.dataType)).alias(
            field.name
        )
        for field in schema
    ]
    return materialize(
        upload.withColumn("fields", F.split("raw_line", ",", len(schema) + 1))
        .withColumns(raw_columns)
        .withColumn("reason", reason)
        .withColumn("raw_line", F.when(F.isnotnull("reason"), F.col("raw_line")))
        .select(*upload.columns, "reason", *typed_columns)
    )


def get_valid_payments(lines: DataFrame) -> DataFrame:
    """Return successfully parsed payments with their ``line_id``, without deduplicating."""
    return conform_to_schema(lines.where(F.isnull("reason")), _UPLOADED_SCHEMA)


def upsert_payments(payments: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Upsert ``uploaded`` into ``payments`` by ``payment_id`` and return the result."""
    return without_keys_of(payments, uploaded, "payment_id").unionByName(
        uploaded.drop("line_id")
    )


def uploaded_payments_table(folder: Folder) -> StoredTable:
    """Return the table of each uploaded payment's latest version and its source ``line_id``."""
    return StoredTable(folder, ["payment_id"], _UPLOADED_SCHEMA)


def load_payment_upload(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Upsert each payment's latest version, quarantine invalid lines, and return line statuses.

    Writes ``payment_accepted``, with the payment table's schema, and ``payment_quarantine``. The
    ``payment_lines`` table tracks each payment's source line, so duplicate or older lines have no
    effect. It is committed last, so an interrupted load can safely be rerun.
    """
    namespace = resolve_target_folder(spark, target)
    accepted = StoredTable(
        namespace / "payment_accepted", ["payment_id"], SCHEMAS["payment"]
    )
    quarantine = StoredTable(
        namespace / "payment_quarantine", ["line_id"], _QUARANTINE_SCHEMA
    )
    loaded = uploaded_payments_table(namespace / "payment_lines")
    lines = parse_payment_lines(open_shop(spark, source).payment_upload)

    def merge_valid_payments() -> None:
        latest_payments = latest_per_key(
            get_valid_payments(lines), "payment_id", "line_id"
        )
        with loaded.merging(
            filter_newer_versions(
                latest_payments, loaded.read(), "payment_id", "line_id"
            )
        ) as upserts:
            accepted.merge(upserts)

    run_concurrently(
        spark,
        merge_valid_payments,
        lambda: quarantine.insert_new(lines.where(F.isnotnull("reason"))),
    )

    latest_lines = loaded.read().select(
        "payment_id", F.col("line_id").alias("last_line_id")
    )
    version_status = F.when(
        F.col("line_id") == F.col("last_line_id"), "accepted"
    ).otherwise("superseded")
    status = F.coalesce("reason", version_status)
    lines_with_status = join_null_safe(lines, latest_lines, ["payment_id"]).withColumn(
        "status", status
    )
    return conform_to_schema(
        lines_with_status, f"line_id bigint, status string, {SCHEMAS['payment']}"
    )


def _is_malformed(column_name: str, pattern: str) -> Column:
    """Return whether a value fails to fully match ``pattern``, or null if the value is null."""
    return ~F.col(column_name).rlike(rf"\A{pattern}\z")
