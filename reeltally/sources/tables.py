"""Parquet result tables with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Here every write goes
to a new folder and is committed by an empty marker file, so a job that is interrupted or fails
validation leaves the table unchanged. Each commit is either a full snapshot or a delta; deltas are
merged into the latest snapshot on read. A table supports only one writer at a time.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from itertools import islice
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltally.operators.frames import join_null_safe, conform_to_schema, union_all
from reeltally.operators.narrowing import KeyFilter
from reeltally.operators.ranking import top_per_group
from reeltally.sources.folders import Folder
from reeltally.sources.views import (
    VIEW_MARKERS_FOLDER,
    set_view_version,
    get_view_versions,
)

DELETED_COLUMN = "_deleted"
_COMMITS_FOLDER = "_commits"
# Markers are paged into subfolders of 1,000 commits, so long-running streams avoid a full listing.
_PAGE_DIGITS = 7


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class Commit(NamedTuple):
    """A committed write.

    It is a delta on top of the commit in folder ``base``, or a full snapshot if ``base`` is empty.
    Its ``label`` lets a restarted job identify the steps it has already completed.
    """

    folder: str
    base: str
    key: str
    label: str


class StoredTable:
    """A Parquet table with one row per ``key``.

    If ``schema`` is omitted, it is inferred from the rows written. Filters on the ``partition_by``
    and ``sort_by`` columns prune most files and row groups. A read merges at most ``max_layers``
    commits.
    """

    max_layers = 12

    def __init__(
        self,
        folder: Folder,
        key: Sequence[str] = (),
        schema: str | None = None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.folder, self.key = folder, list(key)
        self.partition_by = partition_by
        self.sort_by = sort_by
        self._declared = self._schema = StructType.fromDDL(schema) if schema else None
        self._spark = folder.spark

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return list(self._newest_first())[::-1]

    def last_commit(self) -> Commit | None:
        """Return the latest commit, if any."""
        return next(self._newest_first(), None)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.last_commit() is not None

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return any(commit.label == label for commit in self._newest_first())

    def read(self, before: str | None = None, only: KeyFilter = _identity) -> DataFrame:
        """Read the current rows, excluding the latest commits if their label is ``before``.

        ``only`` filters each layer before the merge. It must keep or drop all versions of a row
        together, as a filter on the key does.
        """
        layers = self._layers(before)
        if not layers and self._schema is None:
            raise FileNotFoundError(f"no table has been stored at {self.folder.path}")
        if not layers:
            return self._spark.createDataFrame([], self._schema).limit(0)
        snapshot = only(self._scan(layers[0]))
        if len(layers) == 1:
            return snapshot
        changes = self._newest(layers[1:], only)
        unchanged = join_null_safe(
            snapshot, changes.select(*self.key), self.key, "anti"
        )
        return unchanged.union(
            changes.where(~F.col(DELETED_COLUMN)).select(*snapshot.columns)
        )

    def replacing(
        self, rows: DataFrame, label: str = ""
    ) -> AbstractContextManager[DataFrame]:
        """Stage a full snapshot, yield it for validation, and commit unless the block raises."""
        return self._writing(rows, base="", label=label)

    def merging(
        self, changes: DataFrame, label: str = ""
    ) -> AbstractContextManager[DataFrame]:
        """Like :meth:`replacing`, but for a delta. Rows with ``DELETED_COLUMN`` set are deleted."""
        is_deleted = (
            F.col(DELETED_COLUMN).eqNullSafe(True)
            if DELETED_COLUMN in changes.columns
            else F.lit(False)
        )
        layers = self._layers()
        if not layers:
            return self.replacing(changes.where(~is_deleted), label)
        if len(layers) >= self.max_layers:
            self._combine(layers, self._first_small_layer(layers))
            layers = self._layers()
        return self._writing(
            changes.withColumn(DELETED_COLUMN, is_deleted), layers[-1].folder, label
        )

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``rows`` and return them as read back from storage."""
        with self.replacing(rows, label) as written:
            return written

    def merge(self, changes: DataFrame, label: str = "") -> None:
        """Upsert and delete rows by key, unless the latest commit already has ``label``."""
        last_commit = self.last_commit()
        if not (label and last_commit and last_commit.label == label):
            with self.merging(changes, label):
                pass

    def insert_new(self, rows: DataFrame, only: KeyFilter = _identity) -> None:
        """Insert rows whose key does not exist yet. ``only`` can limit the lookup to their keys."""
        self.merge(
            join_null_safe(
                rows, self.read(only=only).select(*self.key), self.key, "anti"
            )
        )

    def serve(self, view: str | None = None) -> None:
        """Publish the current rows as the catalog view ``view`` and refresh existing views.

        Later writes refresh the views automatically. A view needs a single plain Parquet folder, so
        deltas are compacted into a snapshot first; publish only tables that are cheap to rewrite.
        """
        if views := {*get_view_versions(self.folder), view} - {None}:
            layers = self._layers()
            if len(layers) != 1:
                self.replace(self.read(), layers[-1].label if layers else "")
            for name in views:
                set_view_version(self.folder, name, self.last_commit().folder)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders, which can be deleted while no job is running.

        An interrupted job can leave a view stale, so all commits from its last recorded version
        onward are retained.
        """
        used = {
            _COMMITS_FOLDER,
            VIEW_MARKERS_FOLDER,
            *(layer.folder for layer in self._layers()),
        }
        if view_versions := get_view_versions(self.folder).values():
            used |= {
                commit.folder
                for commit in self.commits()
                if commit.folder >= min(view_versions)
            }
        return [
            (self.folder / name).path
            for name in self.folder.names()
            if name not in used
        ]

    def _page(self, name: str) -> list[Commit]:
        markers = (self.folder / _COMMITS_FOLDER / name).names()
        return [
            Commit(*map(unquote, marker.split("+")))
            for marker in markers
            if marker[0].isdigit()
        ]

    def _newest_first(self) -> Iterator[Commit]:
        for page in reversed((self.folder / _COMMITS_FOLDER).names()):
            yield from reversed(self._page(page))

    def _layers(self, before: str | None = None) -> list[Commit]:
        """Return the latest snapshot followed by its deltas."""
        layers = list(
            islice(
                (commit for commit in self._newest_first() if commit.label != before), 1
            )
        )
        read_page = cache(self._page)
        while layers and (base := layers[0].base):
            layers.insert(
                0,
                next(
                    commit
                    for commit in read_page(base[:_PAGE_DIGITS])
                    if commit.folder == base
                ),
            )
        return layers

    def _first_small_layer(self, layers: list[Commit]) -> int:
        """Return the index of the oldest layer no larger than all later layers combined.

        Starting compaction there means a large table is rarely rewritten.
        """
        sizes = [(self.folder / layer.folder).size() for layer in layers]
        candidates = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        return next(candidates, len(layers) - 2)

    def _combine(self, layers: list[Commit], first: int) -> None:
        compacted = self._newest(layers[first:]) if first else self.read()
        with self._writing(compacted, layers[first].base, layers[-1].label):
            pass

    def _newest(self, layers: list[Commit], only: KeyFilter = _identity) -> DataFrame:
        """Return the latest change for each key in ``layers``."""
        changes = union_all(
            only(self._scan(layer)).withColumn("_age", F.lit(age))
            for age, layer in enumerate(reversed(layers))
        )
        if len(layers) > 1:
            changes = top_per_group(changes, self.key, ["_age"], 1, name="_age")
        return changes.drop("_age")

    def _scan(self, commit: Commit) -> DataFrame:
        reader = self._spark.read
        if self._schema is not None:
            reader = reader.schema(self._schema_of(commit))
        return reader.parquet((self.folder / commit.folder).path)

    def _schema_of(self, commit: Commit) -> StructType:
        schema = StructType(list(self._schema))
        return schema.add(DELETED_COLUMN, "boolean") if commit.base else schema

    @contextmanager
    def _writing(self, rows: DataFrame, base: str, label: str) -> Iterator[DataFrame]:
        last_commit = self.last_commit()
        version = int(last_commit.folder.partition("-")[0]) + 1 if last_commit else 1
        folder = f"{version:010d}-{uuid.uuid4().hex[:12]}"
        commit = Commit(folder, base, ",".join(self.key), label)
        self._schema = self._declared or rows.drop(DELETED_COLUMN).schema
        rows = conform_to_schema(rows, self._schema_of(commit))
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        rows.write.partitionBy(*self.partition_by).parquet((self.folder / folder).path)
        yield self._scan(commit)
        marker = "+".join(quote(part, safe=",") for part in commit)
        (self.folder / _COMMITS_FOLDER / folder[:_PAGE_DIGITS]).add_marker(marker)
        self.serve()


def read_table(spark: SparkSession, path: str | os.PathLike) -> DataFrame:
    """Read the current rows of the table stored at ``path``."""
    folder = Folder(spark, path)
    commits = StoredTable(folder).commits()
    return StoredTable(folder, commits[-1].key.split(",") if commits else ()).read()
