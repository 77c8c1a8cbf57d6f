"""Build the daily report from the source tables and store it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators.checks import require_unique_key
from reeltally.plans.report import REPORT_SCHEMA, daily_report
from reeltally.sources.folders import Folder
from reeltally.sources.scratch import Target, resolve_target_folder
from reeltally.sources.shop import Source
from reeltally.sources.tables import StoredTable


def report_table(namespace: Folder) -> StoredTable:
    """Return the daily report table in a target folder."""
    return StoredTable(namespace / "daily_report", ["rental_day"], REPORT_SCHEMA)


def publish_daily_report(
    spark: SparkSession, source: Source, target: Target = None, view: str | None = None
) -> DataFrame:
    """Overwrite the stored daily report and return the written rows.

    ``target`` is the reporting namespace, a folder that is created if missing. If ``view`` is set,
    e.g. "reporting.daily_report", the report is also registered in the catalog, creating the
    database if needed; the view reflects all later writes to the same target. A null or duplicate
    day raises ``DataCheckError`` and leaves the existing report in place.
    """
    return store_report(
        resolve_target_folder(spark, target), daily_report(spark, source), view
    )


def store_report(namespace: Folder, report: DataFrame, view: str | None) -> DataFrame:
    """Overwrite the stored report and return the written rows; fail on a null or duplicate day."""
    table = report_table(namespace)
    with table.replacing(report) as written:
        require_unique_key(written, "rental_day")
    table.serve(view)
    return written
