"""Helpers for running SQL over Parquet tables and comparing results regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackside.definitions import load_sql_definitions
from trackside.schemas import SCHEMAS

DEFINITIONS = load_sql_definitions()


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named SQL definition against the tables in ``data_dir``."""
    return run_sql(DEFINITIONS[name], data_dir)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, with a 1e-9 tolerance for floats."""
    assert _describe_schema(actual) == _describe_schema(
        expected
    ), f"{_describe_schema(actual)} != {_describe_schema(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        is_equal = _to_numpy(pc.and_(left.is_null(), right.is_null()))
        if pa.types.is_floating(left.type):
            is_equal = is_equal | np.isclose(
                _to_numpy(left), _to_numpy(right), rtol=1e-9, atol=1e-9
            )
        else:
            is_equal = is_equal | _to_numpy(pc.equal(left, right).fill_null(False))
        for row_index in np.flatnonzero(~is_equal)[:1]:
            rows = [
                table.slice(row_index, 1).to_pylist() for table in (actual, expected)
            ]
            raise AssertionError(f"{name} differs: {rows[0]} != {rows[1]}")


def _describe_schema(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _to_numpy(values: pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns, then by the float columns at reduced precision."""
    exact_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_columns = [
        column for column in table.columns if pa.types.is_floating(column.type)
    ]
    sort_keys = exact_columns + [
        pc.floor(pc.add(pc.multiply(column, 1e5), np.pi)) for column in float_columns
    ]
    names = [str(index) for index in range(len(sort_keys))]
    order = pc.sort_indices(
        pa.table(sort_keys, names), [(name, "ascending") for name in names]
    )
    return table.take(order)
