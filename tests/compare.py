"""Helpers for comparing Spark results against DuckDB."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adgauge.sources.schemas import TABLES


def connect(
    data_dir: str, filters: dict[str, str] | None = None
) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``, applying its predicate from ``filters``."""
    connection = duckdb.connect()
    for name in TABLES:
        predicate = (filters or {}).get(name, "true")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet' WHERE {predicate}"
        )
    return connection


def run_sql(data_dir: str, sql: str, filters: dict[str, str] | None = None) -> pa.Table:
    with connect(data_dir, filters) as connection:
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        field.name
        for field in actual.schema
        if not (_is_double(field) or pa.types.is_list(field.type))
    ]
    sort_keys = [(name, "ascending") for name in sort_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name].cast(field.type)
        if _is_double(field):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{field.name} is null in other rows"
            actual_col = actual_col.drop_null().to_numpy()
            expected_col = expected_col.drop_null().to_numpy()
            is_close = np.abs(actual_col - expected_col) <= np.maximum(
                1e-9, 1e-9 * np.abs(expected_col)
            )
            assert (
                is_close.all()
            ), f"{field.name}: {actual_col[~is_close]} != {expected_col[~is_close]}"
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def _is_double(field: pa.Field) -> bool:
    return pa.types.is_floating(field.type)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "instant" if data_type.tz else "local time"
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )
