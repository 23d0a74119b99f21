"""Helpers to compare Spark results with DuckDB queries on the same tables and capture query plans."""

from __future__ import annotations

import math
from itertools import takewhile
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
    "BIGINT[]": "array<bigint>",
}


def connect_duckdb(folder: str | Path):
    """Return an in-memory DuckDB connection with a view for each Parquet table in a data folder."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def assert_matches_sql(result_df: DataFrame, query: str, folder: str | Path) -> None:
    """Assert that column names, types and rows match the DuckDB query, ignoring row order."""
    connection = connect_duckdb(folder)
    expected_schema = connection.sql(f"DESCRIBE ({query})").fetchall()
    assert result_df.dtypes == [
        (name, _SPARK_TYPES.get(data_type, data_type.lower()))
        for name, data_type, *_ in expected_schema
    ]
    assert_same_rows(result_df.collect(), connection.sql(query).fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, tolerating floating-point summation error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def capture_executed_plans(spark: SparkSession, action) -> str:
    """Run an action and return the physical plans of all queries started meanwhile as one string."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions_newest_first():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(120_000)
        executions = status_store.executionsList().reverseIterator()
        while executions.hasNext():
            yield executions.next()

    last_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    action()
    new_executions = takewhile(
        lambda execution: execution.executionId() > last_id,
        iter_executions_newest_first(),
    )
    return "\n".join(
        _get_plan_text(status_store, execution) for execution in new_executions
    )


def _get_plan_text(status_store, execution) -> str:
    """Return an execution's plan description, falling back to the operator names in its graph."""
    if description := execution.physicalPlanDescription():
        return description
    nodes = status_store.planGraph(execution.executionId()).allNodes()
    return "\n".join(nodes.apply(i).name() for i in range(nodes.size()))


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | list | None)
    ]
    return exact_values, [
        f"{value + 0:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
