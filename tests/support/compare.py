"""Run SQL against a data directory and compare tables, ignoring row order."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from turnfold import definitions


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(conn.sql(statement))


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition against a data directory."""
    return run_sql(definitions.sql(name), data_dir)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, including duplicates. Timestamps are compared in UTC."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        actual.to_pylist(), expected.to_pylist(), strict=True
    ):
        mismatches = {
            name: (actual_row[name], value)
            for name, value in expected_row.items()
            if not _values_match(actual_row[name], value)
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


def _values_match(actual: object, expected: object) -> bool:
    return (
        actual == expected
        or isinstance(expected, float)
        and actual == pytest.approx(expected, rel=1e-9, abs=1e-12)
    )


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, types, strict=True)))
    sort_keys = [
        field.name
        for field in table.schema
        if not (pa.types.is_floating(field.type) or field.type.num_fields)
    ]
    return table.sort_by([(name, "ascending") for name in sort_keys])
