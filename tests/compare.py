"""Assertions that compare DataFrames with expected rows and DuckDB query results."""

import math
from pathlib import Path

import duckdb

from cohortloom.sources.schemas import SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
}

_RESULT_COLUMN_LINES = (
    Path(__file__).with_name("result_columns.txt").read_text().splitlines()[1:]
)
RESULT_COLUMNS = dict(line.split(": ") for line in _RESULT_COLUMN_LINES)


def assert_result_schema(query, df):
    """Assert that the schema matches the query's entry in ``RESULT_COLUMNS``, if it has one."""
    actual = ", ".join(" ".join(column) for column in df.dtypes)
    assert actual == RESULT_COLUMNS.get(query.__name__, actual), actual


def _sort_key(row):
    non_floats = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(left, right, tolerance):
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=tolerance / 1000, abs_tol=tolerance)
    return left == right


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, exp_row in zip(actual, expected):
        pairs = zip(row, exp_row, strict=True)
        assert all(
            _values_match(a, b, tolerance) for a, b in pairs
        ), f"{row} instead of {exp_row}"


def connect(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(df, connection, sql):
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    result = connection.sql(sql)
    expected = [
        (col, SPARK_TYPES[str(dtype)])
        for col, dtype in zip(result.columns, result.types)
    ]
    assert df.dtypes == expected, f"{df.dtypes} instead of {expected}"
    assert_rows(df, result.fetchall())
