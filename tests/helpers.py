"""Helpers for building small test DataFrames and comparing results."""

import math
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from sensorferry.schema import READING_SCHEMA, SENSOR_HIT_SCHEMA, TARGET_READING_SCHEMA
from sensorferry.sources.tables import TABLE_SCHEMAS, table_location

NOON = datetime(2023, 3, 1, 12)


def minutes_after(minutes, start=NOON):
    return start + timedelta(minutes=minutes)


def create_df(spark, schema, rows):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def hits(spark, *rows):
    rows_with_positions = (
        {"file_name": "a.json", "line_no": n} | row for n, row in enumerate(rows, 1)
    )
    return create_df(spark, SENSOR_HIT_SCHEMA, rows_with_positions)


def readings(spark, *rows):
    return create_df(
        spark, READING_SCHEMA, ({"number": "A", "jptime": NOON} | row for row in rows)
    )


def target(spark, *rows):
    rows_with_metadata = (
        {"seq_no": n, "hit_id": f"id{n}", "hit_index": "co2_modbus"} | row
        for n, row in enumerate(rows, 1)
    )
    return create_df(spark, TARGET_READING_SCHEMA, rows_with_metadata)


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples, sorted so that their order is independent of the query plan."""
    return _sort_rows(df.select(*columns or df.columns).collect())


def collect_non_null_dicts(df):
    """Collect rows as dicts, omitting null values."""
    return [
        {name: value for name, value in zip(df.columns, row) if value is not None}
        for row in collect_sorted_rows(df)
    ]


def write_files(folder, contents):
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def run_sql(tables_dir, sql):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_location(tables_dir, name)).create_view(name)
        return pa.table(connection.sql(sql))


def fetch_sql_rows(tables_dir, sql):
    return _arrow_to_tuples(run_sql(tables_dir, sql))


def assert_same_rows(df, expected):
    """Assert that rows match in any order, including duplicates, with a small tolerance for floats."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approx_if_float, expected_row)
        )


def assert_matches_sql(df, tables_dir, sql):
    expected = run_sql(tables_dir, sql)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
    assert_same_rows(df, _arrow_to_tuples(expected))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _arrow_to_tuples(arrow_table):
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
        if type(value) is float
        else value
    )


def _sort_key(value):
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)


def _sort_rows(rows):
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])
