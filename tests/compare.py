"""Helpers for comparing Spark results with expected rows and reference SQL output."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from tidewaiter import specifications


def sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, optionally selecting only `columns`."""
    table = _to_arrow(result)
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_sort_key)


def records(result: DataFrame | pa.Table) -> list[dict]:
    return _to_arrow(result).to_pylist()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'").fetchall()
        return conn.sql(specifications.sql(query_name)).to_arrow_table()


def assert_results_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    actual = _to_arrow(actual)
    assert actual.column_names == expected.column_names
    actual_rows = sorted_tuples(actual)
    expected_rows = sorted_tuples(expected)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        if not all(map(_is_close, row, expected_row)):
            assert row == expected_row


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-12)
    return a == b


def _sort_key(row: tuple) -> list[tuple]:
    return [(0,) if value is None else (1, value) for value in row]
