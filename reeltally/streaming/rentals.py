"""Streaming jobs over rentals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.numbers import coalesce_zero
from reeltally.functions.times import day_of
from reeltally.operators.frames import join_null_safe, global_aggregate, union_all
from reeltally.operators.intervals import merge_intervals
from reeltally.operators.ranking import top_label
from reeltally.operators.tasks import small_tasks
from reeltally.plans.lookups import (
    with_rental_date_columns,
    film_rentals,
    filter_known_customers,
)
from reeltally.plans.rankings import RANKING_LABEL_COLUMNS, label_counts
from reeltally.plans.summaries import several_films
from reeltally.sources.scratch import Target, cached, resolve_target_folder
from reeltally.sources.shop import open_shop
from reeltally.sources.tables import DELETED_COLUMN, StoredTable
from reeltally.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_stream,
    run_stream,
    read_stored_for_batch_days,
)

VISIT_GAP = timedelta(minutes=30)


def stream_daily_leaders(
    spark: SparkSession, source: str, target: Target = None, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain each day's top category, title, rating, city and clerk.

    Counts only increase, so the new leader is the previous one or a label whose count just changed.
    """
    folder = resolve_target_folder(spark, target) / "live_leaders"
    key = ["ranking", "rental_day"]
    schema = "ranking string, rental_day date, label string, rentals bigint"
    leaders_table = StoredTable(folder / "leaders", key, schema)
    counts_table = StoredTable(
        folder / "counts", [*key, "label"], schema, sort_by=["rental_day"]
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        if counts_table.has(label):
            return
        batch_counts = label_counts(
            open_shop(spark, source).with_tables(rental=batch),
            list(RANKING_LABEL_COLUMNS),
        )
        stored = read_stored_for_batch_days(
            with_rental_date_columns(batch), counts_table, "rental_day"
        )
        previous_counts = stored.withColumnRenamed("rentals", "earlier")
        total = F.col("rentals") + coalesce_zero("earlier")
        updated_counts = join_null_safe(
            batch_counts, previous_counts, counts_table.key
        ).withColumn("rentals", total)
        # Titles and clerks are high-cardinality: nearly one count row per rental in the batch.
        with small_tasks(batch, stored), counts_table.merging(
            updated_counts, label
        ) as staged_counts:
            candidates = union_all([leaders_table.read(), staged_counts])
            leaders = candidates.groupBy(*key).agg(
                top_label("label", "rentals").alias("won")
            )
            leaders_table.replace(leaders.select(*key, "won.label", "won.rentals"))

    run_stream(read_stream(spark, source, "rental", pace), folder, process_batch, pace)
    return leaders_table.read()


def stream_multi_film_customers(
    spark: SparkSession, source: str, target: Target = None, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append a customer once per day, as soon as they have rented a second distinct film.

    Only the first film per customer and day is kept as state.
    """
    folder = resolve_target_folder(spark, target) / "live_multi_film"
    key = ["customer_id", "rental_day"]
    schema = "customer_id bigint, rental_day date"
    sort_columns = ["rental_day"]
    output_table = StoredTable(
        folder / "customer_days", key, schema, sort_by=sort_columns
    )
    first_films_table = StoredTable(
        folder / "first_films", key, f"{schema}, film_id bigint", sort_by=sort_columns
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        shop = open_shop(spark, source).with_tables(rental=batch)
        new_film = F.min("film_id").alias("new")
        customer_days = film_rentals(shop).groupBy(*key).agg(several_films(), new_film)
        first_films = read_stored_for_batch_days(
            with_rental_date_columns(batch), first_films_table, "rental_day"
        )
        already_reported = read_stored_for_batch_days(
            with_rental_date_columns(batch), output_table, "rental_day"
        )
        with cached(
            filter_known_customers(customer_days, shop).join(first_films, key, "left")
        ) as joined:
            multi_film = joined.where("several_films or new != film_id")
            output_table.merge(multi_film.join(already_reported, key, "anti"), label)
            first_films_table.merge(
                joined.where(F.isnull("film_id")).withColumn("film_id", F.col("new")),
                label,
            )

    run_stream(read_stream(spark, source, "rental", pace), folder, process_batch, pace)
    return output_table.read()


def stream_customer_visits(
    spark: SparkSession, source: str, target: Target = None, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Sessionize each customer's rentals into visits, with at most 30 minutes between rentals.

    New rentals are merged with nearby stored visits, so a late-arriving one can merge two visits.
    """
    folder = resolve_target_folder(spark, target) / "live_visits"
    key = ["customer_id", "visit_start"]
    rental_events = (
        read_stream(spark, source, "rental", pace)
        .where(F.isnotnull("customer_id"))
        .selectExpr(
            "customer_id",
            "rental_date visit_start",
            "rental_date visit_end",
            "1L rentals",
        )
    )
    schema = f"{rental_events.schema.toDDL()}, last_day date"
    visits_table = StoredTable(folder / "visits", key, schema, sort_by=["last_day"])

    def process_batch(batch: DataFrame, label: str) -> None:
        earliest = (F.min("visit_start") - F.lit(VISIT_GAP)).alias("earliest")
        latest = (F.max("visit_end") + F.lit(VISIT_GAP)).alias("latest")
        first_day = day_of(global_aggregate(batch, earliest))
        recent_visits = visits_table.read(before=label).where(
            F.col("last_day") >= first_day
        )
        nearby_visits = (
            join_null_safe(
                recent_visits,
                batch.groupBy("customer_id").agg(earliest, latest),
                ["customer_id"],
            )
            .where("visit_end >= earliest and visit_start <= latest")
            .select(*batch.columns)
        )
        with cached(nearby_visits) as stored_visits:
            visits_table.merge(_compute_visit_changes(stored_visits, batch), label)

    run_stream(rental_events, folder, process_batch, pace)
    return visits_table.read().drop("last_day")


def _compute_visit_changes(
    stored_visits: DataFrame, rental_events: DataFrame
) -> DataFrame:
    """Return upserts for new or extended visits and tombstones for visits merged into another."""
    key = ["customer_id", "visit_start"]
    return (
        merge_intervals(
            rental_events.union(stored_visits), *key, "visit_end", "rentals", VISIT_GAP
        )
        .join(stored_visits.select(*key, F.col("rentals").alias("was")), key, "full")
        .where("rentals is distinct from was")
        .withColumns(
            {"last_day": day_of("visit_end"), DELETED_COLUMN: F.isnull("rentals")}
        )
    )
