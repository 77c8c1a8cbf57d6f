"""Helpers for inspecting query plans and comparing results with references computed outside Spark."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from reeltally.definitions import load_query_sql
from reeltally.sources.schemas import SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query(folder: str | Path, sql: str) -> list[tuple]:
    return connect(folder).sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls last."""
    return _sort_rows(df.collect())


def explain_plan(df: DataFrame) -> str:
    """Return the output of ``df.explain("formatted")`` as a string."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def shuffle_row_counts(df: DataFrame) -> list[float]:
    """Execute ``df`` and return the row count of each shuffle."""
    df.collect()
    return list(
        map(float, re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", explain_plan(df)))
    )


def max_shuffle_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the largest shuffle row count, excluding cache materialization."""
    return max(_iter_plan_metrics(df, "Exchange", "shuffleRecordsWritten"), default=0)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows read from files, excluding skipped row groups."""
    return sum(_iter_plan_metrics(df, "Scan parquet", "numOutputRows"))


def _iter_plan_metrics(df: DataFrame, operator: str, metric: str) -> Iterator[int]:
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name.strip() == operator:
            yield node.metrics().apply(metric).value()
        nodes += (children.apply(index) for index in range(children.size()))


@contextmanager
def watching_writes(watch: Callable[[DataFrame], object]) -> Iterator[None]:
    """Call ``watch`` on each DataFrame before its Parquet write, including intermediate tables."""
    original_write = DataFrameWriter.parquet

    def patched_write(writer: DataFrameWriter, path: str) -> None:
        watch(writer._df)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", patched_write)
        yield


def assert_matches_definition(
    df: DataFrame, query_name: str, folder: str | Path
) -> None:
    """Assert that column names, column order, types and rows match the query's reference SQL."""
    expected = connect(folder).sql(load_query_sql(query_name))
    types = [str(dtype).lower() for dtype in expected.types]
    assert df.dtypes == [
        (n, _SPARK_TYPES.get(t, t)) for n, t in zip(expected.columns, types)
    ]
    actual_rows = collect_sorted_rows(df)
    expected_rows = _sort_rows(expected.fetchall())
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12)
    return one == other


def reference_page_rank(nodes, edges):
    """Solve PageRank as a linear system and return (node, weighted in-degree, score) tuples."""
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(node_index), len(node_index)))
    for source, target, weight in edges:
        transitions[node_index[target], node_index[source]] = weight
    transitions /= np.maximum(transitions.sum(axis=0), 1)
    scores = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * transitions, np.ones(len(node_index))
    )
    return [
        (
            node,
            sum(edge[2] for edge in edges if edge[1] == node),
            pytest.approx(score, abs=1e-9),
        )
        for node, score in zip(node_index, scores / scores.sum())
    ]
