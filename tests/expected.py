"""Compute expected results with the DuckDB queries in ``lotledger/queries/sql`` and compare them with Spark's."""

import math
from collections.abc import Iterable, Sequence
from functools import cache
from importlib.resources import files
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SQL_FOLDER = files("lotledger.queries") / "sql"


def statement(name: str) -> str:
    return (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


@cache
def database(data_dir: str, *overrides: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB with a view per input table, then run ``overrides`` and the shared definitions."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
        )
    return connection.execute("".join([*overrides, statement("_definitions")]))


def query_expected_rows(data_dir: str, sql: str, *overrides: str) -> list[dict]:
    cursor = database(data_dir, *overrides).cursor().execute(sql)
    names = [column[0] for column in cursor.description]
    return [dict(zip(names, row, strict=True)) for row in cursor.fetchall()]


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    cursor = database(data_dir).cursor().execute(sql)
    assert result.columns == [column[0] for column in cursor.description]
    assert_same_rows(result.collect(), cursor.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance for differences in summation order."""
    actual = sorted(map(tuple, actual), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right
