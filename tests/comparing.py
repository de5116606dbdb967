"""Helpers for comparing DataFrames with DuckDB results or expected rows computed in Python."""

from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cuadre.sources.tables import SCHEMAS


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.11g}") if isinstance(value, float) else value


def assert_rows(actual: DataFrame, expected: Iterable) -> None:
    """Assert that ``actual`` has exactly the expected rows (tuples or dicts in column order), ignoring row order."""
    actual_counts = Counter(map(_normalize_value, collect_rows(actual)))
    expected_counts = Counter(map(_normalize_value, expected))
    unexpected = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"
        )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS.keys() - {"evento_procesado"}:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the columns and rows DuckDB returns for ``sql`` over the tables in ``data_dir``."""
    expected = run_sql(sql, data_dir)
    assert actual.columns == expected.column_names
    assert_rows(actual, expected.to_pylist())
