"""Order-insensitive assertions that compare DataFrames with expected rows or SQL results."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from reelmart.sources.tables import FILE_SCHEMAS


def rows(df: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to UTC."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    columns = [map(_to_utc, column.to_pylist()) for column in table.columns]
    return list(zip(*columns))


def assert_same_rows(df: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    expected = rows(expected) if isinstance(expected, DataFrame) else expected
    actual_rows = sorted(rows(df), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for one, other in zip(actual_rows, expected_rows):
        assert len(one) == len(other) and all(
            map(_values_equal, one, other)
        ), f"{one} is not {other}"
    assert len(actual_rows) == len(expected_rows)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in FILE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    expected = run_sql(query, data_dir)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_same_rows(df, rows(expected))


def _to_utc(value: object) -> object:
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _sort_key(row: tuple) -> str:
    return repr(
        [f"{value:.6g}" if isinstance(value, float) else value for value in row]
    )


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
