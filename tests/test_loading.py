"""Tests for the tables persisted by the loading jobs, in addition to their returned rows."""

import random
from datetime import datetime
from decimal import Decimal

import pytest

from reeltally import Shop
from reeltally.audits.links import source_key_audit
from reeltally.audits.rentals import quarantine_rentals
from reeltally.jobs.fact import build_rental_fact
from reeltally.jobs.feed import merge_rental_feed, rental_version_history
from reeltally.jobs.uploads import load_payment_upload
from reeltally.operators.checks import DataCheckError
from reeltally.sources.folders import Folder
from reeltally.sources.schemas import PRIMARY_KEYS, column_names
from reeltally.sources.tables import StoredTable, read_table
from reeltally.streaming.changes import stream_daily_duration_stats
from tests.compare import assert_matches_definition, collect_sorted_rows
from tests.shops import TINY_TABLES, at, generate_edge_case_tables, write_shop

# Deliberately malformed and edge-case lines, mapped to their expected status.
EXPECTED_STATUS_BY_LINE = {
    None: "blank",
    "   ": "blank",
    "\t": "bad_shape",
    "1,2,3,4": "bad_shape",
    "1,2,3,50,4,,,": "bad_shape",
    " payment_id ,,,,": "header",
    "PAYMENT_ID,,,,": "bad_id",
    ",2,3,4,": "bad_id",
    "+1,,,,": "bad_id",
    "1,٢,,,": "bad_id",
    "1,,x,7.0,": "bad_id",
    "1\n,,,,": "bad_id",
    "1234567890123456789,,,,": "bad_id",
    "1,,1.,,": "bad_amount",
    "1,,1.234,,x": "bad_amount",
    "1,,12345678901,,": "bad_amount",
    "1,,,,2023-02-29 10:00:00": "bad_date",
    "1,,,,0000-01-01 10:00:00": "bad_date",
    "1,,,,2024-01-01 24:00:00": "bad_date",
    "1,,,,2024-01-01 23:59:60": "bad_date",
    "1,,,,2024-1-01 10:00:00": "bad_date",
    "1,,,,2024-01-01T10:00:00": "bad_date",
    "1,,,,2024-01-01 10:00:00\n": "bad_date",
    "007,,,,0001-01-01 00:00:00": "superseded",
    "8,,,,1582-10-10 00:00:00": "accepted",
    " 7 , 2 , -0.5 , , 2024-03-10 02:30:00 ": "accepted",
}


def test_upload_lines_get_first_matching_status(spark, tmp_path):
    shop = write_shop(
        tmp_path,
        payment_upload=[
            (n, "till", line) for n, line in enumerate(EXPECTED_STATUS_BY_LINE)
        ],
    )
    result = load_payment_upload(spark, shop).orderBy("line_id").toArrow().to_pydict()
    assert (
        dict(zip(EXPECTED_STATUS_BY_LINE, result["status"])) == EXPECTED_STATUS_BY_LINE
    )
    assert result["amount"][-1] == Decimal("-0.50")
    assert result["payment_date"][-3:] == [
        datetime.min,
        datetime(1582, 10, 10),
        at("03-10 02:30"),
    ]


def test_upload_ignores_duplicate_and_stale_lines(spark, tmp_path):
    target = tmp_path / "target"
    lines = [(5, "a.csv", "1,,2.00,,"), (6, "a.csv", "cut,off")]
    load_payment_upload(spark, write_shop(tmp_path / "a", payment_upload=lines), target)
    all_lines = [*lines, (2, "b.csv", "1,,9.00,,"), (3, "b.csv", "2,,3.00,,")]
    shop = write_shop(tmp_path / "b", payment_upload=all_lines)

    assert_matches_definition(
        load_payment_upload(spark, shop, target), "load_payment_upload", shop
    )
    accepted_df = read_table(spark, target / "payment_accepted")
    assert accepted_df.dtypes == Shop.from_folder(spark, shop).payment.dtypes
    assert collect_sorted_rows(accepted_df.select("payment_id", "amount")) == [
        (1, 2),
        (2, 3),
    ]
    assert collect_sorted_rows(read_table(spark, target / "payment_quarantine")) == [
        (*lines[1], "bad_shape")
    ]


def test_feed_merge_handles_out_of_order_batches_and_interrupted_writes(
    spark, awkward, tmp_path, power_cut
):
    tables = generate_edge_case_tables(seed=1)
    target = tmp_path / "target"
    feed = random.Random(0).sample(tables["rental_feed"], len(tables["rental_feed"]))
    first_batch, *remaining_batches = (
        write_shop(
            tmp_path / str(batch_index), tables, rental_feed=feed[batch_index::3]
        )
        for batch_index in range(3)
    )

    initial_rows = collect_sorted_rows(merge_rental_feed(spark, first_batch, target))
    committed_rows = collect_sorted_rows(read_table(spark, target / "rental_merged"))
    with power_cut("/rental_merged/"):
        merge_rental_feed(spark, remaining_batches[0], target)
    assert (
        collect_sorted_rows(read_table(spark, target / "rental_merged"))
        == committed_rows
    )

    for batch in [*remaining_batches, first_batch]:
        merged_df = merge_rental_feed(spark, batch, target)
    assert_matches_definition(merged_df, "merge_rental_feed", awkward)
    assert collect_sorted_rows(merged_df) != initial_rows

    expected_rejects = {(row[0], "unknown_op") for row in feed if row[1] not in "IUD"}
    expected_rejects |= {
        (row[0], "no_rental_date") for row in feed if row[1] in "IU" and row[4] is None
    }
    quarantine_df = read_table(spark, target / "rental_feed_quarantine")
    assert collect_sorted_rows(quarantine_df.select("change_id", "reason")) == sorted(
        expected_rejects
    )


def test_version_history_is_idempotent(spark, awkward, tmp_path):
    initial_rows = collect_sorted_rows(rental_version_history(spark, awkward, tmp_path))
    rental_version_history(spark, awkward, tmp_path)
    assert (
        collect_sorted_rows(read_table(spark, tmp_path / "rental_history"))
        == initial_rows
    )


def test_clean_and_quarantined_rentals_reconcile_with_input(spark, awkward, tmp_path):
    violations = collect_sorted_rows(quarantine_rentals(spark, awkward, tmp_path))
    quarantined_rows = collect_sorted_rows(
        read_table(spark, tmp_path / "rental_quarantine").drop("reasons")
    )
    clean_rows = collect_sorted_rows(read_table(spark, tmp_path / "rental_clean"))
    assert [row[0] for row in quarantined_rows] == sorted(
        {row[0] for row in violations}
    )
    assert (
        sorted(clean_rows + quarantined_rows)
        == generate_edge_case_tables(seed=1)["rental"]
    )


def test_fact_table_is_partitioned_by_month(spark, awkward, tmp_path):
    fact_df = build_rental_fact(spark, awkward, tmp_path)
    (march_partition,) = tmp_path.glob("rental_fact/*/month_start=2024-03-01")
    expected_df = fact_df.where("trunc(rental_day, 'month') = '2024-03-01'")
    assert collect_sorted_rows(
        spark.read.parquet(str(march_partition))
    ) == collect_sorted_rows(expected_df)


def test_fact_build_fails_on_join_fan_out(spark, tmp_path):
    shop = write_shop(tmp_path, TINY_TABLES, staff=TINY_TABLES["staff"] * 2)
    with pytest.raises(DataCheckError, match="lost or repeated"):
        build_rental_fact(spark, shop, tmp_path / "target")
    assert not StoredTable(Folder(spark, tmp_path / "target" / "rental_fact")).exists()


@pytest.mark.parametrize("job", [merge_rental_feed, stream_daily_duration_stats])
def test_jobs_support_partitioned_source_tables(spark, awkward, tmp_path, job):
    unpartitioned_shop = Shop.from_folder(spark, awkward)
    for name in ("rental", "rental_feed", "inventory", "film"):
        df = unpartitioned_shop.table(name).selectExpr(
            "*", f"{column_names(name)[0]} % 2 part"
        )
        df.write.partitionBy("part").parquet(str(tmp_path / f"{name}.parquet"))
    assert_matches_definition(job(spark, tmp_path), job.__name__, awkward)


def test_key_audit_reports_null_keys_duplicate_keys_and_empty_tables(spark, tmp_path):
    shop = write_shop(
        tmp_path, city=[(1, "a"), (1, "b"), (1, "c"), (2, "d"), (None, "e")]
    )
    counts_by_table = {
        name: tuple(counts)
        for name, *counts in collect_sorted_rows(source_key_audit(spark, shop))
    }
    assert counts_by_table == dict.fromkeys(PRIMARY_KEYS, (0, 0, 0, 0)) | {
        "city": (5, 2, 1, 1)
    }
    assert len(counts_by_table) == 9
