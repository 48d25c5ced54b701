"""Test what row comparisons do not cover: sort order, column pruning and physical plan shape."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from starhouse.registry import QUERIES
from tests.support import sort_rows, get_physical_plan

# The JVM does not JIT-compile methods above this bytecode size, so they run several times slower.
MAX_COMPILED_METHOD_BYTES = 8000

ASCENDING_SORT_COLUMNS = {
    "product_hierarchy": ["category", "subcategory", "product_name"],
    "new_customers_by_year": ["create_year"],
    "sales_by_year_month": ["month_start"],
    "product_year_over_year": ["product_name", "order_year"],
    "check_sales_consistency": ["layer", "sls_sales", "sls_quantity", "sls_price"],
}
DESCENDING_SORT_COLUMNS = {
    "customers_by_country": ["total_customers"],
    "revenue_by_customer": ["total_revenue"],
    "category_share": ["total_sales"],
    "top_products": ["total_revenue"],
}


@pytest.mark.parametrize("name", ASCENDING_SORT_COLUMNS | DESCENDING_SORT_COLUMNS)
def test_reports_are_sorted_with_nulls_lowest(spark, odd, name):
    columns = (ASCENDING_SORT_COLUMNS | DESCENDING_SORT_COLUMNS)[name]
    actual = [
        tuple(map(row.__getitem__, columns))
        for row in QUERIES[name](spark, odd).collect()
    ]
    assert actual == sort_rows(actual)[:: -1 if name in DESCENDING_SORT_COLUMNS else 1]


def test_order_lines_are_cleansed_without_shuffle(spark, sample):
    assert "Exchange" not in get_physical_plan(QUERIES["silver_sales"](spark, sample))


def test_fact_table_is_not_shuffled_when_dimensions_are_small(spark, sample):
    assert "Exchange hash" not in get_physical_plan(
        QUERIES["fact_sales"](spark, sample)
    )


def test_sales_scan_prunes_unused_columns(spark, sample):
    plan = get_physical_plan(QUERIES["revenue_by_category"](spark, sample))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    (sales_scan,) = (columns for columns in scans if "sls_sales" in columns)
    expected_columns = [
        "sls_prd_key",
        "sls_cust_id",
        "sls_sales",
        "sls_quantity",
        "sls_price",
    ]
    assert re.findall(r"sls_\w+", sales_scan) == expected_columns


@pytest.mark.parametrize(
    "name",
    [
        "sales_measures",
        "kpi_summary",
        "sales_by_day",
        "running_sales_monthly",
        "running_sales_partitioned",
        "running_sales_yearly",
        "moving_average_price",
        "entity_counts",
        "revenue_by_category",
        "sales_by_year",
    ],
)
def test_aggregations_weight_rows_instead_of_exploding_them(spark, odd, name):
    assert "explode(sequence(" not in get_physical_plan(QUERIES[name](spark, odd))


@pytest.mark.parametrize(
    "name",
    ["check_orphan_facts", "gold_quality_suite", "segment_sales_mix", "sales_by_day"],
)
def test_order_lines_are_not_staged_when_dimensions_are_large(
    shuffling_spark, odd, name, monkeypatch
):
    staged_columns = []
    original_write = DataFrameWriter.parquet

    def record_staged_columns(writer, path, **options):
        if "/stage_" in path:
            staged_columns.extend(writer._df.columns)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_staged_columns)
    QUERIES[name](shuffling_spark, odd)
    assert staged_columns and "order_date" not in staged_columns


@pytest.mark.parametrize(
    "name",
    [
        "silver_products",
        "fact_sales",
        "customer_revenue_concentration",
        "customer_cohorts",
        "margin_by_version",
        "top_products_by_market",
        "product_month_over_month",
    ],
)
def test_large_inputs_avoid_single_partition_broadcast_and_python_udfs(
    shuffling_spark, sample, name
):
    plan = get_physical_plan(QUERIES[name](shuffling_spark, sample))
    assert not re.search(
        "SinglePartition|Broadcast|Cartesian|Python|Arrow|Pandas", plan
    )


@pytest.mark.parametrize(
    "name", ["silver_sales", "fact_sales", "check_date_order", "read_feed"]
)
def test_codegen_methods_stay_within_jit_size_limit(spark, sample, name):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    query_execution = QUERIES[name](session, sample)._jdf.queryExecution()
    codegen_output = session._jvm.PythonSQLUtils.explainString(
        query_execution, "codegen"
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)
    assert max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES
