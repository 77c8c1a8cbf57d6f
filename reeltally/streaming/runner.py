"""Helpers for reading the shop's tables as streams and writing streams to stored tables."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.calendar import distinct_days, day_filter
from reeltally.sources.folders import Folder
from reeltally.sources.schemas import SCHEMAS
from reeltally.sources.tables import StoredTable


@dataclass(frozen=True)
class Pace:
    """Trigger interval and batch size for a streaming query.

    If ``every`` is set, such as "5 minutes", the query runs until stopped. Otherwise it processes
    the available files and returns; the next run with the same target resumes from the checkpoint.
    """

    every: str | None = None
    files_per_batch: int = 1000


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession, folder: str, table_name: str, pace: Pace
) -> DataFrame:
    """Read ``<folder>/<table_name>.parquet`` as a stream, using the table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", pace.files_per_batch)
        .option("recursiveFileLookup", True)
        # By default Spark skips a file that arrives with a modification time a week in the past.
        .option("maxFileAge", "36500d")
        # A plain streaming source path must be a directory; a glob can also match a single file.
        .parquet(f"{os.fspath(folder)}/{{{table_name}.parquet}}")
    )


def run_stream(
    df: DataFrame,
    state_folder: Folder,
    process_batch: Callable[[DataFrame, str], None],
    pace: Pace,
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows and a commit label.

    On restart, Spark replays the unfinished batch with the same label. For streaming aggregations,
    ``process_batch`` must consume every row, or the query's state is not committed.
    """
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    query = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", (state_folder / "checkpoint").path)
        .foreachBatch(lambda batch, batch_id: process_batch(batch, f"batch_{batch_id}"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_stored_for_batch_days(
    batch: DataFrame, table: StoredTable, day_column: str
) -> DataFrame:
    """Read the table's rows for the days present in ``batch``, avoiding a full history scan."""
    days = distinct_days(batch, day_column) if table.exists() else []
    return table.read().where(day_filter(F.col(day_column), days))
