"""Publish the report from staged summaries without rereading the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs.publish import store_report
from reeltally.jobs.staging import stage_daily_summaries, summary_tables
from reeltally.operators.checks import DataCheckError
from reeltally.plans.report import assemble_report, summary_as_struct
from reeltally.sources.scratch import Target, resolve_target_folder
from reeltally.sources.shop import Source

REPORT_VIEW = "reporting_schema.daily_report"


def assemble_catalog_report(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    view: str = REPORT_VIEW,
    run_id: str | None = None,
) -> DataFrame:
    """Stage the ten summaries, publish the report from them, and return its catalog view.

    This is the end-to-end job for a source such as ``catalog:public``. An interrupted run resumes
    with the missing summaries.
    """
    namespace = resolve_target_folder(spark, target).path
    stage_daily_summaries(spark, source, namespace, run_id)
    return publish_from_summaries(spark, namespace, view)


def publish_from_summaries(
    spark: SparkSession, target: Target, view: str = REPORT_VIEW
) -> DataFrame:
    """Overwrite the stored report with one built only from the staged summaries.

    Raises ``DataCheckError`` and keeps the existing report unless all ten summaries exist and
    come from the same run.
    """
    namespace = resolve_target_folder(spark, target)
    tables = summary_tables(namespace)
    if missing := [name for name, table in tables.items() if not table.exists()]:
        raise DataCheckError(f"the summaries {missing} have not been stored")
    run_labels = {name: table.last_commit().label for name, table in tables.items()}
    if len(set(run_labels.values())) > 1:
        raise DataCheckError(f"the summaries come from different runs: {run_labels}")
    summaries = (
        summary_as_struct(table.read(), name) for name, table in tables.items()
    )
    store_report(namespace, assemble_report(summaries), view)
    return spark.table(view)
