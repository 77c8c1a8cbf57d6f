"""Stage the report's ten summaries as separate tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.concurrency import run_concurrently
from reeltally.jobs.runs import resumable_run
from reeltally.operators.frames import union_all
from reeltally.plans.report import AGGREGATION_PASSES, SUMMARY_ORDER, AggregationPass
from reeltally.plans.summaries import RANKING_METRICS, MULTI_FILM_CUSTOMERS
from reeltally.sources.folders import Folder
from reeltally.sources.scratch import Target, materialize, resolve_target_folder
from reeltally.sources.shop import Source, open_shop
from reeltally.sources.tables import StoredTable

_PRIMARY_METRICS = {
    "revenue": "total_rentals",
    "duration": "total_rentals",
    "customers": "total_customers",
    "multi_film": MULTI_FILM_CUSTOMERS,
    **{name: metric.count_column for name, metric in RANKING_METRICS.items()},
}


def summary_tables(namespace: Folder) -> dict[str, StoredTable]:
    """Return the ten summary tables in a target folder, in report order."""
    folder = namespace / "summaries"
    return {name: StoredTable(folder / name, ["rental_day"]) for name in SUMMARY_ORDER}


def stage_daily_summaries(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write each summary in full and return its label and primary metric for every day.

    A new run overwrites all ten. Rerunning after an interruption, or with the same ``run_id``,
    keeps completed summaries and runs only the aggregation passes needed for the rest.
    """
    shop = open_shop(spark, source)
    namespace = resolve_target_folder(spark, target)
    tables = summary_tables(namespace)

    def write_summary(aggregates: DataFrame, name: str, run_label: str) -> None:
        tables[name].replace(
            aggregates.where(F.isnotnull(name)).select("rental_day", f"{name}.*"),
            run_label,
        )

    def stage_missing_summaries(agg_pass: AggregationPass, run_label: str) -> None:
        if missing := [
            name for name in agg_pass.summaries if not tables[name].has(run_label)
        ]:
            aggregates = agg_pass.build(spark, shop)
            aggregates = materialize(aggregates) if len(missing) > 1 else aggregates
            run_concurrently(
                spark,
                *(
                    partial(write_summary, aggregates, name, run_label)
                    for name in missing
                ),
            )

    with resumable_run(namespace / "summaries" / "_runs", run_id) as run_label:
        run_concurrently(
            spark,
            *(
                partial(stage_missing_summaries, agg_pass, run_label)
                for agg_pass in AGGREGATION_PASSES
            ),
        )
    return union_all(
        _build_summary_overview(name, table.read()) for name, table in tables.items()
    )


def _build_summary_overview(name: str, summary: DataFrame) -> DataFrame:
    label = (
        F.col(RANKING_METRICS[name].label_column)
        if name in RANKING_METRICS
        else F.lit(None).cast("string")
    )
    return summary.where(F.isnotnull("rental_day")).select(
        F.lit(name).alias("summary"),
        "rental_day",
        label.alias("label"),
        F.col(_PRIMARY_METRICS[name]).alias("figure"),
    )
