"""Run a full report maintenance cycle and snapshot the catalog view after each stage."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.jobs.backfill import backfill_daily_report
from reeltally.jobs.publish import publish_daily_report
from reeltally.jobs.refresh import refresh_daily_report
from reeltally.operators.frames import union_all
from reeltally.sources.scratch import Target, materialize, resolve_target_folder
from reeltally.sources.shop import Source, open_shop


def serve_current_report(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    view: str = "reporting_schema.current_report",
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Publish the report, apply the feed, backfill a date range, then apply the uploads.

    Only the publish stage receives ``view``; the stored report keeps it current from then on.
    Returns the contents of the view after each stage, labeled by a ``stage`` column.
    """
    shop = open_shop(spark, source)
    namespace = resolve_target_folder(spark, target).path
    stages = {
        "published": partial(publish_daily_report, view=view),
        "feed": partial(refresh_daily_report, only="rental_feed"),
        "backfilled": partial(
            backfill_daily_report, first_day=first_day, last_day=last_day
        ),
        "uploads": partial(refresh_daily_report, only="payment_upload"),
    }
    snapshots = []
    for stage, run_stage in stages.items():
        run_stage(spark, shop, namespace)
        snapshot = spark.sql("SELECT * FROM IDENTIFIER(:view)", args={"view": view})
        snapshots.append(materialize(snapshot.select(F.lit(stage).alias("stage"), "*")))
    return union_all(snapshots)
