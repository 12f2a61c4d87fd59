"""Test helpers for comparing results, inspecting query plans and injecting failures."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from keywharf.schemas import SOURCE_TABLES


def run_sql(
    sql: str, data_dir: Path, tables: Iterable[str] = SOURCE_TABLES
) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in tables:
            path = data_dir / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(
        rows,
        key=lambda row: [
            f"{v + 0.0:.6g}" if isinstance(v, float) else repr(v) for v in row
        ],
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert left == right or all(
            map(_values_equal, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(expected_rows)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def fail_on_call(owner: object, name: str, *failing: int) -> Iterator[list[int]]:
    """Simulate a job crash by raising OSError on the given calls (1-based). Yields the list of calls made."""
    original, calls = getattr(owner, name), []

    def failing_wrapper(*args, **kwargs):
        calls.append(len(calls) + 1)
        if calls[-1] in failing:
            raise OSError("stopped for the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, failing_wrapper):
        yield calls
