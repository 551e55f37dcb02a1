"""Helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from thumbcast.frames import create_local_df
from thumbcast.sources.runs import find_latest_run
from thumbcast.sources.schemas import TABLE_SCHEMAS


def table(spark, name, *rows):
    """Create a DataFrame from dicts using the named input table's schema. Omitted columns are null."""
    return create_local_df(spark, rows, TABLE_SCHEMAS[name])


def evaluate_expression(spark, expression, values, data_type="STRING"):
    """Evaluate an expression over a ``value`` column holding ``values`` and return the results in input order."""
    df = create_local_df(
        spark, list(enumerate(values)), f"place INT, value {data_type}"
    )
    return [
        row[1]
        for row in sorted(
            df.select("place", expression).collect(), key=lambda row: row[0]
        )
    ]


def run_sql(sql, folder):
    """Run a DuckDB query against the Parquet tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if (path := Path(folder, f"{name}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def read_pandas(folder, name):
    """Read a Parquet table into pandas, replacing infinities with NaN."""
    return pd.read_parquet(f"{folder}/{name}.parquet").replace(
        [np.inf, -np.inf], np.nan
    )


def read_records(spark, output, name):
    """Read a small CSV output of the latest run into pandas."""
    return pd.read_csv(find_latest_run(spark, output).path(f"{name}.csv"))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two Spark or Arrow tables have the same columns and rows within ``tolerance``, ignoring row order."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def r_squared(actual, predicted):
    return 1 - ((actual - predicted) ** 2).mean() / np.var(actual)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings):
    """Override Spark session settings within a ``with`` block and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sorted_rows(arrow_table):
    float_cols = [
        field.name for field in arrow_table.schema if pa.types.is_floating(field.type)
    ]
    non_float_cols = [
        name for name in arrow_table.column_names if name not in float_cols
    ]

    def normalize_timestamp(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    def sort_key(row):
        return [repr(row[name]) for name in non_float_cols], [
            "" if row[name] is None else f"{row[name]:.5e}" for name in float_cols
        ]

    return sorted(
        (
            {name: normalize_timestamp(value) for name, value in row.items()}
            for row in arrow_table.to_pylist()
        ),
        key=sort_key,
    )


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b
