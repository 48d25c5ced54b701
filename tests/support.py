"""Helpers for comparing results and for building small tables."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from starhouse.functions.sql import with_columns
from starhouse.runtime import create_literal_df
from starhouse.sources.schemas import EXTRACT_SCHEMAS, to_ddl

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def get_data_folder(scale: str) -> str:
    """Return the folder of sample extracts for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_raw_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame with the schema of the named extract."""
    return create_literal_df(spark, rows, to_ddl(EXTRACT_SCHEMAS[table_name]))


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Add or replace a string column that raises an error in any task that evaluates it."""
    return with_columns(
        df.repartition(1), **{column: "string(raise_error('made-up fault'))"}
    )


def write_extracts(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write each extract as Parquet and return the folder path. Omitted tables are empty."""
    for name, schema in EXTRACT_SCHEMAS.items():
        arrow_schema = pa.schema(
            [(column, ARROW_TYPES[dtype]) for column, dtype in schema.items()]
        )
        records = [dict(zip(schema, row, strict=True)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), folder / f"{name}.parquet"
        )
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each extract in the folder."""
    connection = duckdb.connect()
    for name in EXTRACT_SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows for comparison, nulls first. Floats are compared last as they may differ slightly."""

    def sort_key(row: Sequence) -> list[tuple]:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (value is not None, 0 if value is None else value) for value in floats_last
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame has exactly the expected rows, counting duplicates, in any order."""
    actual_rows = sort_rows(df.collect())
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the schema and rows match DuckDB's result for the SQL on the same extracts."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        spark_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_rows_equal(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected
