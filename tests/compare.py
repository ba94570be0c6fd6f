"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa

from logscope.sources.tables import SCHEMAS
from logscope.sql_specs import prepend_dependencies


def run_sql(tables_dir: Path | str, statement: str) -> pa.Table:
    """Run a statement in DuckDB, with the tables in `tables_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(tables_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
            )
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(tables_dir: Path | str, statement: str) -> list[tuple]:
    """Run a statement with its shared SQL dependencies prepended and return the rows."""
    result = run_sql(tables_dir, prepend_dependencies(statement))
    return list(zip(*(column.to_pylist() for column in result.columns)))


def assert_tables_equal(actual_table: pa.Table, expected_table: pa.Table) -> None:
    """Assert that column names, types and rows (with duplicates) match within float tolerance."""
    actual = _normalize_schema(actual_table)
    expected = _normalize_schema(expected_table)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types

    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual_rows, expected_rows = (
        Counter(_to_rows(t, exact_cols)) for t in (actual, expected)
    )
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert (
        not extra and not missing
    ), f"extra: {list(extra)[:3]}, missing: {list(missing)[:3]}"

    for name in float_cols:
        sides = (
            sorted(_to_rows(t, [*exact_cols, name]), key=repr)
            for t in (actual, expected)
        )
        for (*key, value), (*_, reference) in zip(*sides):
            assert _is_close(
                value, reference
            ), f"{name} of {key} is {value}, not {reference}"


def _normalize_schema(table: pa.Table) -> pa.Table:
    """Cast timestamps to timezone-naive microseconds and make all columns nullable."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _to_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    return list(zip(*(table[name].to_pylist() for name in columns)))


def _is_close(actual: float | None, expected: float | None) -> bool:
    if actual is None or expected is None:
        return actual is expected
    return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
