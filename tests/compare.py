"""Helpers for comparing DataFrames with each other and with DuckDB results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from repomart.sources import tables


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in (
            tables.LISTINGS,
            tables.DELIVERIES,
            tables.SNAPSHOTS,
            tables.VIEWS,
        ):
            path = Path(table.path_in(str(data_dir)))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table.name)
        return pa.table(connection.sql(statement))


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as sorted tuples, with floating-point columns last in the sort key."""
    table = _as_arrow(table)
    rows = zip(*(column.to_pylist() for column in table.columns))
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_indices
        ],
    )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, within a small tolerance for floating-point values."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert (
        from_arrow_schema(actual.schema).simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for got, wanted in zip(sorted_rows(actual), sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action, this is the plan that was executed."""
    return df._jdf.queryExecution().executedPlan().toString()


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted
