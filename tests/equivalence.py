"""Helpers for running a query's reference SQL in DuckDB and comparing results as multisets of rows."""

import importlib
import importlib.util
import math
from collections.abc import Callable

import duckdb
import pyarrow as pa

from eventlayers.sources.dataset import TABLE_SCHEMAS


def get_reference_sql(query: Callable) -> str | None:
    """Return the SQL constant named after `query` in its sibling `_sql` module, or None if there is none."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql))


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: "instant" if getattr(field.type, "tz", None) else str(field.type)
        for field in table.schema
    }


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return sorted rows, comparing floating-point columns last so that rounding errors do not affect the order."""
    fields = sorted(
        table.schema, key=lambda field: (pa.types.is_floating(field.type), field.name)
    )
    columns = [
        (
            table[f.name].cast(pa.int64())
            if pa.types.is_timestamp(f.type)
            else table[f.name]
        )
        for f in fields
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=repr)


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
