"""Helpers for comparing DataFrames with each other and with the reference SQL."""

import io
import math
from collections import Counter
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wardhouse.definitions import RAW_TABLES


def run_sql(data_dir: str, query: str, **filters: str) -> pa.Table:
    """Run ``query`` on the raw tables in ``data_dir``, with optional per-table ``filters``."""
    with duckdb.connect() as conn:
        for table in RAW_TABLES:
            view_sql = (
                f"FROM '{data_dir}/{table}.parquet' WHERE {filters.get(table, 'true')}"
            )
            conn.execute(f"CREATE VIEW {table} AS {view_sql}")
        return conn.sql(query).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only ``columns``."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=_row_sort_key)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that both DataFrames contain the same rows, including duplicates, in any order."""
    assert sorted(actual.columns) == sorted(expected.columns)
    assert Counter(collect_sorted_rows(actual)) == Counter(
        collect_sorted_rows(expected, *actual.columns)
    )


def assert_matches_arrow_table(df: DataFrame, expected: pa.Table) -> None:
    """Assert that ``df`` matches the table's schema and rows, within floating-point tolerance."""
    actual = df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, object]]:
    return [
        (f.name, "list" if pa.types.is_list(f.type) else f.type) for f in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def _row_sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
