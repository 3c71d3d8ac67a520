"""Helpers for order-insensitive table comparison and for running the jobs' reference SQL."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame

from wellstar.jobs import get_sql_definitions


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet input in `data_dir` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir: str, job_name: str) -> pa.Table:
    return run_sql(data_dir, get_sql_definitions()[job_name])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def approx_rows(rows: list[tuple], rel: float = 1e-6) -> list[tuple]:
    """Wrap the numeric values of expected rows in `pytest.approx` with a relative tolerance."""
    return [
        tuple(
            pytest.approx(value, rel) if isinstance(value, int | float) else value
            for value in row
        )
        for row in rows
    ]


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    """Sort by the non-float columns, then by the float columns cast to float32 to ignore rounding noise."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_cols
    }
    sort_keys |= {
        name: table[name].cast(pa.float32(), safe=False) for name in float_cols
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, including duplicates.

    Floats are compared with a tolerance because summation order may differ.
    """
    actual, expected = _sort_table(actual), _sort_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        np.testing.assert_array_equal(
            actual_col.is_null(), expected_col.is_null(), err_msg=f"nulls of {name}"
        )
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-10, err_msg=name
            )
        else:
            np.testing.assert_array_equal(
                actual_col.drop_null(), expected_col.drop_null(), err_msg=name
            )
