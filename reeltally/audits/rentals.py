"""Audits for invalid rentals, duplicate scans and overlapping rentals of the same copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.concurrency import run_concurrently
from reeltally.operators.checks import DataCheckError
from reeltally.operators.frames import join_null_safe
from reeltally.operators.ordered import OrderedGroups, max_before, sum_before
from reeltally.plans.lookups import with_rental_date_columns, with_details
from reeltally.sources.schemas import RENTAL_FIELDS, SCHEMAS
from reeltally.sources.scratch import Target, resolve_target_folder
from reeltally.sources.shop import Shop, Source, open_shop
from reeltally.sources.tables import StoredTable


def find_invalid_rentals(shop: Shop) -> DataFrame:
    """Return one row per invalid rental, with all failed checks in the ``reasons`` array."""
    duplicates = (
        shop.rental.groupBy(*RENTAL_FIELDS)
        .agg(F.min("rental_id").alias("first_scan_id"), F.count("*").alias("scans"))
        .where("scans > 1")
    )
    violations = {
        "no_film": F.isnull("has_film"),
        "no_category": F.isnull("has_category"),
        "no_customer": F.isnull("has_customer"),
        "no_city": F.isnull("has_city"),
        "no_staff": F.isnull("has_staff"),
        "returned_before_rented": F.col("return_date") < F.col("rental_date"),
        "double_scan": F.col("rental_id") > F.col("first_scan_id"),
    }
    reasons = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in violations.items()))
    )
    return (
        with_details(join_null_safe(shop.rental, duplicates, RENTAL_FIELDS), shop)
        .where(F.greatest(*violations.values()))
        .select("rental_id", *RENTAL_FIELDS, reasons.alias("reasons"))
    )


def quarantine_rentals(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Split rentals into ``rental_clean`` and ``rental_quarantine``; return one row per violation.

    Neither table is updated unless their combined row count matches the input.
    """
    shop = open_shop(spark, source)
    namespace = resolve_target_folder(spark, target)
    clean_table = StoredTable(
        namespace / "rental_clean", ["rental_id"], SCHEMAS["rental"]
    )
    quarantine_table = StoredTable(namespace / "rental_quarantine", ["rental_id"])
    with (
        quarantine_table.replacing(find_invalid_rentals(shop)) as invalid,
        clean_table.replacing(shop.rental.join(invalid, "rental_id", "anti")) as valid,
    ):
        valid_count, invalid_count, input_count = run_concurrently(
            spark, valid.count, invalid.count, shop.rental.count
        )
        if valid_count + invalid_count != input_count:
            raise DataCheckError(
                f"{valid_count} clean and {invalid_count} faulty rentals do not add up to {input_count}"
            )
    reason = F.explode("reasons").alias("reason")
    return with_rental_date_columns(quarantine_table.read()).select(
        "rental_id", reason, "rental_day"
    )


def copy_double_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Find rentals of an already rented copy, with the overlap count and earliest blocking rental.

    A sweep line over each copy's events counts open rentals without a self-join. A rental can only
    be the earliest blocker if it ends after all earlier rentals, and only once they have all been
    returned, so it emits a marker event at that point.
    """
    far_future = F.lit("99999-12-31").cast("timestamp_ntz")
    rentals = open_shop(spark, source).rental.where(F.isnotnull("inventory_id"))
    intervals = rentals.select(
        "inventory_id",
        "rental_id",
        F.col("rental_date").alias("at"),
        F.lit(1).alias("step"),
        F.coalesce("return_date", far_future).alias("until"),
    )
    copy_groups = OrderedGroups(
        intervals, ["inventory_id"], ["at", "step", "rental_id"]
    )

    start, end = F.col("at"), F.col("until")
    marker_time = F.greatest(start, "earlier_until")
    event_structs = [
        _event(start, step=1, out=(end > start).cast("int")),
        _event(F.when((end > start) & (end < far_future), end), step=-1, out=F.lit(-1)),
        _event(F.when(end > marker_time, marker_time), step=0, out=F.lit(0)),
    ]
    events = (
        copy_groups.fold(intervals, earlier_until=max_before(end))
        .select("inventory_id", "rental_id", "until", F.inline(F.array(*event_structs)))
        .where(F.isnotnull("at"))
    )
    events_with_blockers = copy_groups.fold(
        events,
        blockers=sum_before(F.col("out")),
        first=max_before(F.when(F.col("step") == 0, F.struct("until", "rental_id"))),
    )
    return events_with_blockers.where("step = 1 and blockers > 0").select(
        "rental_id",
        "inventory_id",
        start.alias("rental_date"),
        "blockers",
        F.col("first.rental_id").alias("first_blocker_id"),
    )


def _event(timestamp: Column, step: int, out: Column) -> Column:
    """Build an event. ``step`` breaks timestamp ties: returns (-1), markers (0), rentals (1)."""
    return F.struct(timestamp.alias("at"), F.lit(step).alias("step"), out.alias("out"))
