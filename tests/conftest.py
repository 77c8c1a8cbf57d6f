from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reeltally import build_session
from reeltally.sources.folders import Folder
from tests.shops import TINY_TABLES, generate_edge_case_tables, write_shop

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Fail any test that runs a join without a join key, in any step of a job.
            "spark.sql.crossJoin.enabled": "false",
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
            # Large memory pages and the optimising JIT compiler only add overhead on small tables.
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the sample data folder. Tests that build their own rows do not need it."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def tiny(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("tiny"), TINY_TABLES)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_shop(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Create a shop with a catalogue, customers and staff, but no rentals or payments."""
    return write_shop(
        tmp_path_factory.mktemp("empty"), TINY_TABLES, rental=[], payment=[]
    )


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, object]], None]]:
    """Override Spark session settings for one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def power_cut(monkeypatch):
    """Simulate a crash just before a commit whose marker path contains all given substrings."""
    original_add_marker = Folder.add_marker

    @contextmanager
    def inject_failure(*substrings: str) -> Iterator[None]:
        def failing_add_marker(folder: Folder, name: str) -> None:
            if all(substring in f"{folder.path}/{name}" for substring in substrings):
                raise OSError("power cut")
            original_add_marker(folder, name)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(Folder, "add_marker", failing_add_marker)
            yield

    return inject_failure
