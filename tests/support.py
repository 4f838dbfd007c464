"""Helpers for comparing results, inspecting query plans and injecting failures."""

import io
from collections.abc import Iterable
from contextlib import AbstractContextManager, redirect_stdout
from datetime import UTC, datetime
from itertools import count
from math import isclose
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

Rows = DataFrame | duckdb.DuckDBPyRelation | pa.Table


def utc(timestamp: str) -> datetime:
    """Parse an ISO timestamp without an offset as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values, nulls first: scalars if one column is named, otherwise tuples."""
    rows = _sort_rows(
        tuple(row.values()) for row in records(df.select(*columns or ["*"]))
    )
    return [value for (value,) in rows] if len(columns) == 1 else rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def fail_once(
    target: object, attribute: str, call_number: int = 1, after: bool = False
) -> AbstractContextManager:
    """Patch a function to raise ``InterruptedError`` on one call, before or ``after`` it runs."""
    original = getattr(target, attribute)
    call_counter = count(1)

    def wrapper(*args: object, **kwargs: object) -> object:
        if next(call_counter) != call_number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InterruptedError("a stop made up for the test")

    return patch.object(target, attribute, wrapper)


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection in UTC with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{pattern}'")
    return connection


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that columns, types and rows match in any order, allowing for float summation error."""
    left, right = _as_arrow(actual), _as_arrow(expected)
    assert _column_types(left) == _column_types(right), (
        _column_types(left).items() ^ _column_types(right).items()
    )
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows instead of {right.num_rows}"
    # Sort by double columns last so that floating-point error doesn't determine row order.
    columns = sorted(
        left.column_names, key=lambda name: _column_types(left)[name] == "double"
    )
    left, right = _sort_table(left, columns), _sort_table(right, columns)
    if left.columns == right.columns:
        return
    for actual_row, expected_row in zip(
        _to_tuples(left), _to_tuples(right), strict=True
    ):
        if actual_row != expected_row:
            differences = {
                name: pair
                for name, *pair in zip(columns, actual_row, expected_row, strict=True)
                if not _values_match(*pair)
            }
            assert not differences, f"{differences} in {actual_row}"


def _as_arrow(rows: Rows) -> pa.Table:
    if isinstance(rows, DataFrame):
        return rows.toArrow()
    return rows if isinstance(rows, pa.Table) else rows.to_arrow_table()


def _column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: str(field.type).split("<")[0].split("[")[0]
        for field in table.schema
    }


def _sort_table(table: pa.Table, columns: list[str]) -> pa.Table:
    sort_keys = [name for name in columns if not pa.types.is_list(table[name].type)]
    return table.select(columns).sort_by([(name, "ascending") for name in sort_keys])


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns), strict=True)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return actual == expected
