"""Test data quality check options and the tables written by the suites and the quality gate."""

from __future__ import annotations

import json
from collections import Counter

from starhouse.model.queries import silver_sales
from starhouse.quality import checks, gate, queries, suites
from starhouse.runtime import create_literal_df
from tests.support import assert_rows_equal, get_physical_plan


def test_whitespace_check_flags_trailing_spaces_unless_disabled(spark):
    df = create_literal_df(
        spark, [(" a",), ("b ",), (" ",), ("\tc",), ("",), (None,)], "s string"
    )
    assert_rows_equal(checks.check_whitespace(df, ["s"]), [(" a",), ("b ",), (" ",)])
    assert_rows_equal(
        checks.check_whitespace(df, ["s"], trailing=False), [(" a",), (" ",)]
    )


def test_single_null_violates_primary_key_but_not_uniqueness(spark):
    df = create_literal_df(spark, [(1, 1), (1, 1), (1, 2), (1, None)], "a int, b int")
    assert_rows_equal(
        checks.check_primary_key(df, ["a", "b"]), [(1, 1, 2), (1, None, 1)]
    )
    assert_rows_equal(checks.check_unique(df, ["a", "b"]), [(1, 1, 2)])


def test_null_parent_key_suppresses_violations_only_when_null_aware(spark):
    child_df = create_literal_df(spark, [(1,), (2,), (2,), (None,)], "c int")
    parent_df = create_literal_df(spark, [(1,), (1,), (None,)], "p int")
    assert_rows_equal(
        checks.check_references(child_df, "c", parent_df, "p"), [("2", 2)]
    )
    assert_rows_equal(
        checks.check_references(child_df, "c", parent_df, "p", null_aware=True), []
    )
    non_null_parent_df = parent_df.dropna()
    assert_rows_equal(
        checks.check_references(
            child_df, "c", non_null_parent_df, "p", null_aware=True
        ),
        [("2", 2)],
    )


def test_reference_check_aggregates_child_rows_before_join(spark):
    child_df = spark.range(1000).selectExpr("if(id % 3 = 0, 7, id % 7) AS c")
    missing_keys_df = checks.check_references(child_df, "c", spark.range(7), "id")
    plan = get_physical_plan(missing_keys_df)
    assert "Join" not in plan[plan.index("partial_count") :]
    assert_rows_equal(missing_keys_df, [("7", 334)])


def test_orphan_check_flags_keys_missing_from_dimensions(spark):
    fact_df = create_literal_df(
        spark, [(1, 1), (2, 1), (1, None)], "customer_key long, product_key long"
    )
    customers_df, products_df = (spark.range(2).toDF(key) for key in fact_df.columns)
    orphans_df = checks.check_orphan_facts(
        fact_df, customers_df, products_df.union(products_df)
    )
    assert_rows_equal(orphans_df, [(2, 1, True, False), (1, None, False, True)])


def test_silver_suite_persists_findings_and_value_domains(spark, warehouse, odd):
    results = queries.silver_quality_suite(spark, odd, warehouse=warehouse).collect()
    findings = warehouse.control[suites.SILVER_FINDINGS].collect()
    failure_counts = {
        result.check_name: result.findings for result in results if not result.passed
    }
    assert Counter(name for name, _ in findings) == failure_counts
    assert {
        json.loads(row)["prd_cost"] for name, row in findings if name == "product_cost"
    } == {-7}
    genders_df = (
        warehouse.control[suites.SILVER_DOMAINS]
        .filter("column_name = 'gen'")
        .select("value")
    )
    assert_rows_equal(genders_df, [("Female",), ("Male",), ("n/a",)])


def test_every_sales_row_is_trusted_or_quarantined_after_rerun(
    spark, warehouse, sample
):
    for _ in range(2):
        quarantined_df = queries.sales_quarantine(spark, sample, warehouse)
    combined_df = warehouse.silver[gate.TRUSTED_SALES].union(
        quarantined_df.drop("reasons")
    )
    assert_rows_equal(combined_df, silver_sales(spark, sample).collect())
