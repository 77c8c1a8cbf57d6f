"""Intermediate tables written to shared storage so that they survive executor loss."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reeltally.concurrency import run_concurrently
from reeltally.sources.folders import Folder, TemporaryFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

Target = str | os.PathLike | None
Materializer = Callable[[DataFrame], DataFrame]


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a folder under ``spark.checkpoint.dir`` that is deleted on application exit."""
    sc = spark.sparkContext
    base_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    return TemporaryFolder(Folder(spark, base_dir), "reeltally")


def resolve_target_folder(spark: SparkSession, target: Target) -> Folder:
    """Return a job's output folder, or a scratch folder for a dry run if ``target`` is None."""
    return create_scratch_folder(spark) if target is None else Folder(spark, target)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` and read them back to truncate lineage and get accurate size statistics."""
    return _materialize_to_folder(rows, create_scratch_folder(rows.sparkSession))


def _materialize_to_folder(rows: DataFrame, folder: Folder) -> DataFrame:
    path = (folder / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` concurrently on several independent DataFrames."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


class Workspace:
    """Context manager that materializes intermediate results and deletes them on exit.

    Any result needed after the block must be passed to :func:`materialize` inside it.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to files that are deleted when the workspace exits."""
        folder = create_scratch_folder(rows.sparkSession)
        materialized = _materialize_to_folder(rows, folder)
        self._folders[materialized] = folder
        return materialized

    def replace(self, previous: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize an iteration's result, then release the ``previous`` one it derives from."""
        materialized = self.store(rows)
        self.release(previous)
        return materialized

    def release(self, *tables: DataFrame) -> None:
        """Delete the files backing ``tables``, ignoring tables not stored by this workspace."""
        for table in tables:
            if folder := self._folders.pop(table, None):
                folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors within a block. Preserves lineage and leaves no files."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
