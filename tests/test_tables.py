"""Tests for stored tables and temporary storage."""

import tempfile
from types import SimpleNamespace

import pytest

from reeltally.sources import tables
from reeltally.sources.folders import Folder
from reeltally.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    Workspace,
    materialize,
    create_scratch_folder,
)
from reeltally.sources.tables import DELETED_COLUMN, StoredTable, read_table
from tests.compare import collect_sorted_rows

SCHEMA = "id int, name string"


@pytest.fixture
def table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(StoredTable, "max_layers", 3)
    return StoredTable(Folder(spark, tmp_path), ["id"], SCHEMA)


def changes(spark, *rows):
    return spark.createDataFrame(rows, f"{SCHEMA}, {DELETED_COLUMN} boolean")


def test_unwritten_table_reads_as_empty_or_missing(spark, table):
    assert table.read().dtypes == [("id", "int"), ("name", "string")]
    assert collect_sorted_rows(table.read()) == []
    with pytest.raises(FileNotFoundError):
        read_table(spark, table.folder.path)


def test_merge_applies_upserts_and_deletes_across_compactions(spark, table):
    expected = {}
    for step in range(6):
        rows = [(step, "new", False), (step - 2, None, True), (None, str(step), None)]
        table.merge(changes(spark, *rows))
        expected |= {step: "new", None: str(step)}
        expected.pop(step - 2, None)
        assert (
            dict(collect_sorted_rows(read_table(spark, table.folder.path))) == expected
        )
        assert len(table.commits()) - len(table.unused_folders()) <= 3


def test_small_merges_do_not_rewrite_large_table(spark, table):
    table.replace(spark.range(20_000).selectExpr("id", "md5(string(id)) name"))
    for step in range(6):
        table.merge(changes(spark, (step, None, True), (-1, str(step), False)))
    assert [bool(commit.base) for commit in table.commits()].count(False) == 1
    assert collect_sorted_rows(table.read().where("id < 6")) == [(-1, "5")]
    assert table.read().count() == 20_000 - 6 + 1


def test_write_lists_commit_markers_only_for_active_layers(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "_PAGE_DIGITS", 10)
    for step in range(4):
        table.replace(changes(spark, (step, "old", False)))
    listed_versions = set()
    original_page = table._page
    monkeypatch.setattr(
        table,
        "_page",
        lambda name: listed_versions.add(int(name)) or original_page(name),
    )
    table.merge(changes(spark, (9, "new", False)), "batch")
    assert collect_sorted_rows(table.read()) == [(3, "old"), (9, "new")]
    assert listed_versions == {4, 5}


def test_labelled_write_is_idempotent_and_supports_time_travel(spark, table):
    table.merge(changes(spark, (1, "a", False)), "first")
    table.merge(changes(spark, (1, "b", False)), "run/2+2: x")
    table.merge(changes(spark, (1, "c", False)), "run/2+2: x")
    assert collect_sorted_rows(table.read()) == [(1, "b")]
    assert collect_sorted_rows(table.read(before="run/2+2: x")) == [(1, "a")]


def test_failed_validation_preserves_existing_rows_and_files(spark, table, tmp_path):
    table.replace(spark.createDataFrame([(1, "kept")], SCHEMA))
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(ValueError), table.replacing(
        spark.createDataFrame([(2, "bad")], SCHEMA)
    ):
        raise ValueError
    assert collect_sorted_rows(table.read()) == [(1, "kept")]
    assert files_before < set(tmp_path.rglob("*"))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, tempfile.gettempdir())
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir in file for file in files)


def test_workspace_cleans_up_only_its_own_tables(spark):
    def exists(df):
        return bool(Folder(spark, df.inputFiles()[0]).names())

    external_df = materialize(spark.range(3))
    with Workspace() as workspace:
        first_df = workspace.replace(external_df, external_df)
        second_df = workspace.replace(first_df, first_df)
        assert (exists(first_df), exists(second_df)) == (False, True)
    assert (exists(external_df), exists(second_df)) == (True, False)


def test_create_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
