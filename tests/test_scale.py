"""Tests for the query plan properties that keep jobs fast on large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from reeltally.jobs.days import build_report_for_rentals
from reeltally.operators import narrowing
from reeltally.operators.frames import join_null_safe, count_rows
from reeltally.operators.ordered import (
    MIN_SLICE_ROWS_SETTING,
    OrderedGroups,
    sum_before,
)
from reeltally.operators.ranking import top_per_group
from reeltally.plans.report import daily_report
from reeltally.plans.summaries import daily_top_rating
from reeltally.sources.shop import Shop
from tests.compare import explain_plan

ROW_COUNT = 300_000

# Spark's default AQE skew join handling, with thresholds scaled down for the test data.
SMALL_SKEW_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share the same key and time."""
    is_hot_key = F.col("id") % 3 == 0
    columns = {
        name: F.when(is_hot_key, 0).otherwise(F.col("id")) for name in ("key", "time")
    }
    return (
        spark.range(ROW_COUNT)
        .withColumns(columns)
        .withColumn("noise", F.xxhash64("id"))
    )


def test_report_plan_avoids_forced_broadcasts_and_extra_scans(spark, tiny, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = explain_plan(daily_report(spark, tiny))
    assert "Broadcast" not in plan
    assert plan.count("/rental.parquet]") == 5
    assert plan.count("/payment.parquet]") == 1


def test_summary_prunes_unused_columns(spark, tiny):
    assert set(
        re.findall(
            "ReadSchema: struct<(.*)>", explain_plan(daily_top_rating(spark, tiny))
        )
    ) == {
        "rental_date:timestamp_ntz,inventory_id:bigint",
        "inventory_id:bigint,film_id:bigint",
        "film_id:bigint,rating:string",
    }


def test_top_per_group_applies_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in explain_plan(
        top_per_group(skewed, ["key"], ["id"], 3)
    )


def test_fold_distributes_hot_key_across_partitions(skewed, configure):
    configure({MIN_SLICE_ROWS_SETTING: 1000})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    groups = OrderedGroups(skewed, ["key"], ["time", "id"])
    result_df = groups.fold(skewed.repartition("key"), n=sum_before(F.lit(1)))
    hot_row_index = F.when(F.col("key") == 0, F.col("n"))
    partition_stats = (
        result_df.groupBy(F.spark_partition_id())
        .agg(F.count(hot_row_index), F.max(hot_row_index))
        .collect()
    )
    assert max(stats[1] for stats in partition_stats) < ROW_COUNT / 3 / 4
    assert max(stats[2] or 0 for stats in partition_stats) == ROW_COUNT / 3 - 1


def test_joining_group_totals_uses_skew_join(skewed, configure):
    configure(SMALL_SKEW_LIMITS)
    joined_df = join_null_safe(skewed, count_rows(skewed, ["key"], "total"), ["key"])
    assert joined_df.toArrow().num_rows == ROW_COUNT
    assert "skew=true" in explain_plan(joined_df)


def test_report_uses_skew_joins_for_hot_inventory_and_staff_keys(
    spark, tiny, skewed, configure
):
    configure(SMALL_SKEW_LIMITS)
    rentals_df = skewed.selectExpr(
        "id rental_id",
        "timestamp_ntz'2024-01-01' + make_dt_interval(int(noise % 999)) rental_date",
        "timestamp_ntz'2024-01-01' return_date",
        *(f"key {name}" for name in ("inventory_id", "customer_id", "staff_id")),
    )
    report_df = daily_report(
        spark, Shop.from_folder(spark, tiny).with_tables(rental=rentals_df)
    )
    report_df.collect()
    assert len(re.findall(r"Join\(skew=true\).* \(\d+\)", explain_plan(report_df))) == 4


def test_partial_report_predicate_count_does_not_grow_with_day_count(spark, tiny):
    shop = Shop.from_folder(spark, tiny)
    daily_rentals_df = spark.range(3000).selectExpr(
        "id * 100 rental_id",
        "timestamp_ntz'2000-01-01' + make_dt_interval(int(id)) rental_date",
    )
    rentals_df = daily_rentals_df.unionByName(
        shop.rental.limit(0), allowMissingColumns=True
    )
    plan = explain_plan(build_report_for_rentals(spark, shop, rentals_df))
    assert re.findall(r"ThanOrEqual\(rental_id,(\d+)", plan) == ["0", "299900"]
    assert len(re.findall(r"rental_id#\d+L [<>]=", plan)) <= 4


@pytest.mark.parametrize("limit", [0, 10])
def test_key_filter_broadcasts_only_within_key_limit(
    spark, configure, monkeypatch, limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(narrowing, "MAX_BROADCAST_KEYS", limit)
    batch_df = spark.createDataFrame([(3,), (3,), (None,), (7,)], "id long")
    filtered_df = narrowing.build_key_filter(batch_df, "id")(spark.range(100))
    assert ("Broadcast" in explain_plan(filtered_df)) == bool(limit)
    assert sorted(filtered_df.collect()) == [(3,), (7,)]
