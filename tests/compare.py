"""Helpers for comparing query results as multisets of rows."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def rows(df):
    """Collect a DataFrame's rows as tuples with timezone-aware timestamps."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def run_duckdb_query(query, folder):
    """Run a DuckDB query over the Parquet tables in a folder and return its rows."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return connection.execute(query).fetchall()


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value + 1e-13, 9)
    return value


def assert_same(actual, expected):
    """Assert that both results are non-empty and have the same rows, including duplicates, in any order."""
    actual, expected = (
        Counter(
            tuple(map(_normalize_value, row))
            for row in (rows(side) if isinstance(side, DataFrame) else side)
        )
        for side in (actual, expected)
    )
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:4]}; {len(missing)} missing: {missing[:4]}"
    assert expected, "there was nothing to compare"
