"""Helpers for building test inputs and comparing results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyforge.sources.tables import TABLE_SCHEMAS, to_ddl_schema

NAN = float("nan")


def utc(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_table_df(spark, table_name, rows):
    """Build a DataFrame with the table's declared schema, filling omitted columns with null."""
    schema = TABLE_SCHEMAS[table_name]
    assert all(row.keys() <= schema.keys() for row in rows)
    return spark.createDataFrame(
        [tuple(map(row.get, schema)) for row in rows], to_ddl_schema(schema)
    )


def _to_utc_records(arrow_table):
    return [
        {
            name: (
                value.replace(tzinfo=value.tzinfo or UTC).astimezone(UTC)
                if isinstance(value, datetime)
                else value
            )
            for name, value in row.items()
        }
        for row in arrow_table.to_pylist()
    ]


def collect_records(df):
    """Collect the rows of a DataFrame as dictionaries."""
    return _to_utc_records(df.toArrow())


def run_sql(query, data_dir):
    """Run a DuckDB query on the Parquet tables in `data_dir` and return rows as dictionaries."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return _to_utc_records(connection.sql(query).to_arrow_table())


def _as_tuple(row):
    return tuple(row.values()) if isinstance(row, dict) else row


def _sort_key(row):
    return [
        f"{value + 0:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected, ordered=False):
    """Assert that DataFrames or lists of dictionaries or tuples match within floating-point tolerance."""
    datasets = [
        collect_records(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    if all(rows and isinstance(rows[0], dict) for rows in datasets):
        assert list(datasets[0][0]) == list(datasets[1][0])
    datasets = [list(map(_as_tuple, rows)) for rows in datasets]
    actual, expected = (
        datasets if ordered else (sorted(rows, key=_sort_key) for rows in datasets)
    )
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )
