"""Helpers for comparing Spark results against reference SQL queries."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tenderlake.sources.tables import TABLE_SCHEMAS, table_path

# JSON columns in which `free_json` ignores whitespace, key order and number formatting.
_JSON_COLUMNS = ("msg_value", "field_json")


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_result(
    actual: DataFrame,
    expected: pa.Table,
    ordered: bool = False,
    free_json: bool = False,
) -> None:
    """Assert that columns, types and rows match, allowing for floating-point rounding error."""
    actual_table = actual.toArrow()
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    actual_rows = _to_rows(actual_table, free_json)
    expected_rows = _to_rows(expected, free_json)
    if not ordered:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    differences = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(map(_values_match, *pair))
    ]
    assert not differences, f"{len(differences)} rows differ, first {differences[0]}"
    assert len(actual_rows) == len(expected_rows)


def _to_rows(table: pa.Table, free_json: bool) -> list[tuple]:
    columns = [
        (
            [_canonicalize_json(text) for text in values]
            if free_json and name in _JSON_COLUMNS
            else values
        )
        for name, values in table.to_pydict().items()
    ]
    return list(zip(*columns))


def _canonicalize_json(text: str) -> str:
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.6g}" if isinstance(value, float) else str(value)
        for value in row
    ]


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-14, abs_tol=1e-12)
    return ours == theirs
