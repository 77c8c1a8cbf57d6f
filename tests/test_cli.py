"""Tests for the command-line interface."""

import inspect
from datetime import date

import pytest

from reeltally.cli import build_parser, find_jobs, main
from tests.compare import assert_matches_definition


def test_every_job_appears_in_help_and_has_a_docstring():
    help_text = build_parser().format_help()
    assert all(
        name in help_text and inspect.getdoc(job) for name, job in find_jobs().items()
    )


def test_options_are_parsed_as_job_parameter_types():
    command_line = (
        "backfill_daily_report in --target out --first-day 2024-02-01 --run-id monday"
    )
    options = build_parser().parse_args(command_line.split())
    assert (options.first_day, options.last_day) == (date(2024, 2, 1), date.max)
    assert options.run_id == "monday"


def test_job_that_writes_tables_requires_target():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["publish_daily_report", "in"])


def test_output_option_writes_result_to_parquet(spark, tiny, tmp_path):
    output = str(tmp_path / "output")
    main(["daily_revenue", tiny, "--output", output])
    assert_matches_definition(spark.read.parquet(output), "daily_revenue", tiny)


def test_streaming_job_processes_backlog_and_prints_result(
    spark, tiny, tmp_path, capsys
):
    main(
        [
            "stream_daily_revenue",
            tiny,
            "--target",
            str(tmp_path),
            "--files-per-batch",
            "1",
        ]
    )
    assert "8.98" in capsys.readouterr().out
