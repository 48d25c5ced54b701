"""Test corpus queries that have a SQL equivalent against DuckDB on the sample tables."""

from __future__ import annotations

import duckdb
import pytest

from starhouse.definitions import load_statement
from starhouse.llm import queries
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "near_duplicates", "url_verdicts"]
)
def test_query_matches_reference_sql(spark, larger_sample, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{larger_sample}/{table}.parquet'"
            )
        expected = connection.sql(load_statement(name))
        result_df = getattr(queries, name)(spark, larger_sample)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())
