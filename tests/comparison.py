"""Helpers for running DuckDB SQL on a data directory and comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only doubles use a tolerance."""
    assert actual.column_names == expected.column_names
    assert list(map(_format_type, actual.schema.types)) == list(
        map(_format_type, expected.schema.types)
    )
    assert len(actual) == len(expected)
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _format_type(data_type: pa.DataType) -> str:
    return (
        f"list<{_format_type(data_type.value_type)}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort rows by all columns that are compared for exact equality."""
    keys = {}
    for name, column in zip(table.column_names, table.columns):
        if "double" not in _format_type(column.type):
            keys[name] = (
                list(map(_to_sort_key, column.to_pylist()))
                if pa.types.is_list(column.type)
                else column
            )
    if not len(table):
        return table
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )


def _to_sort_key(value: object) -> str:
    if isinstance(value, list):
        return ",".join(map(_to_sort_key, value))
    return repr(
        value + 0.0 if isinstance(value, float) and not math.isnan(value) else value
    )


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{name} has nulls in other places"
    actual = actual.drop_null()
    expected = expected.drop_null()
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name} has other lengths"
        _assert_same_values(actual.flatten(), expected.flatten(), name)
    elif pa.types.is_float64(actual.type):
        np.testing.assert_allclose(
            actual, expected, rtol=1e-12, atol=TOLERANCE, err_msg=name
        )
    else:
        np.testing.assert_array_equal(
            np.asarray(actual), np.asarray(expected), err_msg=name
        )
