"""Helpers for comparing Spark results with DuckDB results or expected rows, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts of Python values, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def to_sorted_pandas(df: DataFrame, *order_by: str) -> pd.DataFrame:
    return df.orderBy(*order_by).toArrow().to_pandas()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql: str, data_dir: str):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return is_close(list(actual.items()), list(expected.items()))
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    return actual == expected


def _sort_key(values):
    """Sort by exact values before floats, so floating-point error cannot change the order."""
    exact = [v for v in values if not isinstance(v, float | list | dict)]
    floats = [math.inf if math.isnan(v) else v for v in values if isinstance(v, float)]
    return [
        (v is not None, type(v).__name__, 0 if v is None else v) for v in exact
    ], floats


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    assert len(actual) == len(expected)
    ordered = (
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*ordered):
        assert is_close(
            actual_row, expected_row
        ), f"\nfound  {actual_row}\nwanted {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(collect_dicts(df), expected.to_pylist())


def assert_quantiles_close(values: list[float], estimates: dict[float, float]) -> None:
    """Assert that each quantile's rank error is at most 0.1% of the sample size, plus one."""
    tolerance = 0.001 * len(values) + 1
    for quantile, estimate in estimates.items():
        assert (
            sum(value < estimate for value in values)
            <= quantile * len(values) + tolerance
        )
        assert (
            sum(value <= estimate for value in values)
            >= quantile * len(values) - tolerance
        )
