"""Catalog views that expose stored tables to SQL queries."""

from __future__ import annotations

from urllib.parse import quote, unquote

from reeltally.sources.folders import Folder

VIEW_MARKERS_FOLDER = "_views"


def get_view_versions(table_folder: Folder) -> dict[str, str]:
    """Map each of the table's views to its last recorded version folder."""
    markers = (
        name.split("+")
        for name in (table_folder / VIEW_MARKERS_FOLDER).names()
        if name[0].isdigit()
    )
    return {unquote(view): version for version, view in markers}


def set_view_version(table_folder: Folder, view: str, version: str) -> None:
    """Point ``view`` at a version folder and record the version. Create the database if needed."""
    parts = [_quote_identifier(part) for part in view.split(".")]
    if database := ".".join(parts[:-1]):
        table_folder.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    location = _quote_identifier((table_folder / version).uri())
    table_folder.spark.sql(
        f"CREATE OR REPLACE VIEW {'.'.join(parts)} AS SELECT * FROM parquet.{location}"
    )
    if get_view_versions(table_folder).get(view) != version:
        (table_folder / VIEW_MARKERS_FOLDER).add_marker(
            f"{version}+{quote(view, safe='')}"
        )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
