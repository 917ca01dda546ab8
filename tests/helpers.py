"""Test helpers for comparing results and building small inputs."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path
from threading import Lock

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wattshed.plans.statements import build_duckdb_sql
from wattshed.sources.feeds import REQUIRED_COLUMNS

# explain() prints to stdout, which is shared by all threads.
_STDOUT_LOCK = Lock()


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string without an offset as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def collect_records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps, sorted by the given columns."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_columns]
    )


def collect_single_row(df: DataFrame) -> dict:
    """Collect a DataFrame that must contain exactly one row and return that row."""
    (row,) = collect_records(df)
    return row


def collect_as_map(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect two columns as a key-value dict, asserting that the keys are unique."""
    pairs = [
        (row[key_column], row[value_column])
        for row in collect_records(df.select(key_column, value_column))
    ]
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns or "*")
    return [
        tuple(row.values())
        for row in collect_records(selected_df.orderBy(selected_df.columns))
    ]


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as a string."""
    with _STDOUT_LOCK, redirect_stdout(StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def count_shuffles(df: DataFrame) -> int:
    """Count the hash-partitioning exchanges in the physical plan."""
    return get_physical_plan(df, "simple").count("Exchange hashpartitioning")


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in REQUIRED_COLUMNS:
            path = Path(data_dir) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
        return pa.table(connection.sql(sql))


def _normalize_table(table: pa.Table) -> pd.DataFrame:
    is_measure = {
        field.name: pa.types.is_floating(field.type)
        and field.name not in ("latitude", "longitude")
        for field in table.schema
    }
    sort_columns = sorted(table.column_names, key=is_measure.get)
    sorted_table = table.sort_by([(name, "ascending") for name in sort_columns])
    pdf = sorted_table.to_pandas(integer_object_nulls=True)
    for name in pdf.select_dtypes("datetimetz"):
        pdf[name] = pdf[name].dt.tz_convert("UTC")
    return pdf


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a small tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for column in actual.columns:
        if pa.types.is_floating(column.type):
            assert True not in column.is_nan().unique().to_pylist()
    left = _normalize_table(actual)
    right = _normalize_table(expected)
    float_columns = list(left.select_dtypes("float"))
    pd.testing.assert_frame_equal(
        left.drop(columns=float_columns),
        right.drop(columns=float_columns),
        check_exact=True,
    )
    pd.testing.assert_frame_equal(
        left[float_columns], right[float_columns], rtol=1e-9, atol=2e-9
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Compare two DataFrames using `assert_same_table`."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> list[list]:
    """Return the sorted connected components of a small graph, using depth-first search."""
    neighbours = {node: set() for node in nodes}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components = []
    while neighbours:
        component, frontier = [], [next(iter(neighbours))]
        while frontier:
            node = frontier.pop()
            if node in neighbours:
                component.append(node)
                frontier += neighbours.pop(node)
        components.append(sorted(component))
    return sorted(components)


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame sorted by the given columns."""
    return _arrow_to_sorted_pandas(df.toArrow(), sort_columns)


def run_reference_sql(name: str, data_dir: str, *sort_columns: str) -> pd.DataFrame:
    """Run a named SQL statement in DuckDB and return a sorted pandas DataFrame."""
    return _arrow_to_sorted_pandas(
        run_duckdb(build_duckdb_sql(name), data_dir), sort_columns
    )


def _arrow_to_sorted_pandas(
    table: pa.Table, sort_columns: Iterable[str]
) -> pd.DataFrame:
    return table.to_pandas().sort_values(list(sort_columns)).reset_index(drop=True)
