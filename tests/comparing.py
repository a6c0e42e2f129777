"""Helpers for comparing Spark results with DuckDB results over the same Parquet tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from feedlens.plans.definitions import sql_definition, with_common_views


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def select(statement: str, data_dir: str) -> list[tuple]:
    """Run a SQL statement with the common views available and return its rows."""
    return _to_tuples(run_sql(with_common_views(statement), data_dir))


def assert_matches_sql_definition(query, result_df: DataFrame, data_dir: str) -> None:
    """Assert that `result_df` has the columns, types and rows of the query's SQL definition."""
    actual = _normalize_schema(result_df.toArrow())
    expected = _normalize_schema(run_sql(sql_definition(query), data_dir))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"


def _normalize_schema(table: pa.Table) -> pa.Table:
    """Strip time zones and nullability constraints, which differ between Spark and DuckDB."""

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_list(data_type):
            return pa.list_(data_type.value_type)
        return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in _normalize_schema(table).columns))
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [value for value in row if isinstance(value, float)],
        [v is None for v in row],
    )
