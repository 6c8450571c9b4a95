"""Compare results regardless of row order, with a tolerance for floating-point sums."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _sorted_rows(table: pa.Table) -> list[tuple]:
    exact_mask = [not pa.types.is_floating(dtype) for dtype in table.schema.types]

    def sort_key(row: tuple) -> list:
        keys = [value for value, is_exact in zip(row, exact_mask) if is_exact]
        keys += [
            value and float(f"{value:.7g}")
            for value, is_exact in zip(row, exact_mask)
            if not is_exact
        ]
        return [(key is None, key) for key in keys]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns in the same order, and the same multiset of rows."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for row, ref_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if row != ref_row:
            diffs = {
                name: pair
                for name, *pair in zip(actual.column_names, row, ref_row)
                if not _values_equal(*pair)
            }
            assert not diffs, f"[actual, expected] {diffs} in row {row}"
