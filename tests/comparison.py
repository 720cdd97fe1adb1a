"""Helpers for running a job's SQL in DuckDB and comparing results regardless of row order."""

import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

# Spark and DuckDB format infinite, very large and very small numbers differently in text output.
_EXTREME_NUMBER = re.compile(
    r"(?<==)-?(Infinity|inf|[0-9.]+[eE][-+]?[0-9]+|[0-9]{8,}\.[0-9]+|0\.000[0-9]+)(?=,)"
)


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet datasets in ``data_dir``.

    Datasets are loaded into tables first, as DuckDB relies on Parquet statistics, which omit NaN.
    """
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{file.stem}\b", query):
                connection.execute(
                    f"CREATE TABLE {file.stem} AS FROM read_parquet('{file}')"
                )
        return pa.table(connection.sql(query))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and small floating-point errors."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    actual = _canonicalize(actual)
    expected = _canonicalize(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, equal_nan=True
            )
            matches &= np.equal(actual_col.is_null(), expected_col.is_null())
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        mismatches = np.flatnonzero(~matches)[:2]
        assert (
            matches.all()
        ), f"{name}: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"


def _canonicalize(table: pa.Table) -> pa.Table:
    if "line" in table.column_names:
        lines = [
            _EXTREME_NUMBER.sub(lambda match: repr(float(match[0])), line)
            for line in table["line"].to_pylist()
        ]
        position = table.column_names.index("line")
        table = table.set_column(position, "line", pa.array(lines, pa.string()))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
