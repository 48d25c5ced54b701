"""Post-load data quality suites. Findings are persisted and counted but never fail a run."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from starhouse.functions.sql import aliased_columns, filter_without_pushdown
from starhouse.model.layers import Layers
from starhouse.model.silver import SALES_DATE_COLUMNS
from starhouse.model.star import StarSchema
from starhouse.operators.sizing import computed_once
from starhouse.operators.summaries import union_with_label
from starhouse.quality import checks
from starhouse.quality.profiles import profile_domain
from starhouse.runtime import run_in_parallel, create_literal_df, stage
from starhouse.sources.extracts import Tables
from starhouse.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starhouse.sources.warehouse import Layer, Warehouse

SILVER_FINDINGS = "silver_findings"
SILVER_DOMAINS = "silver_domains"
GOLD_FINDINGS = "gold_findings"

# Standardised columns whose distinct values are recorded after a load for manual review.
STANDARDISED_COLUMNS = {
    CUSTOMERS: "cst_marital_status",
    PRODUCTS: "prd_line",
    DEMOGRAPHICS: "gen",
    LOCATIONS: "cntry",
    CATEGORIES: "maintenance",
}


def silver_checks(
    silver: Tables, bronze_sales_df: DataFrame, as_of: date
) -> dict[str, DataFrame]:
    """Return the failing rows of each check on the silver tables and the bronze due dates."""
    customers_df = silver[CUSTOMERS]
    products_df = silver[PRODUCTS]
    sales_df = silver[SALES]
    order_date_column, *later_date_columns = SALES_DATE_COLUMNS
    check_leading_spaces = partial(checks.check_whitespace, trailing=False)
    return {
        "customer_id": checks.check_primary_key(customers_df, ["cst_id"]),
        "customer_key_spaces": check_leading_spaces(customers_df, ["cst_key"]),
        "product_id": checks.check_primary_key(products_df, ["prd_id"]),
        "product_name_spaces": check_leading_spaces(products_df, ["prd_nm"]),
        "product_cost": checks.check_non_negative(products_df, "prd_cost"),
        "product_dates": checks.check_validity_range(
            products_df, "prd_start_dt", "prd_end_dt"
        ),
        "due_dates": checks.check_int_dates(
            bronze_sales_df, ["sls_due_dt"], keep=["sls_ord_num", "sls_prd_key"]
        ),
        "sales_dates": checks.check_date_order(
            sales_df, order_date_column, later_date_columns
        ),
        "sales_amounts": checks.check_sales_consistency(sales_df),
        "birthdates": checks.check_date_range(
            silver[DEMOGRAPHICS], "bdate", checks.EARLIEST_BIRTHDATE, as_of
        ),
        "category_spaces": check_leading_spaces(
            silver[CATEGORIES], ["cat", "subcat", "maintenance"]
        ),
    }


def gold_checks(star: StarSchema) -> dict[str, DataFrame]:
    """Return the failing rows of each check on the star schema."""
    fact_df = star.sales()
    customers_df = star.customers()
    products_df = star.products()
    return {
        "customer_key_unique": checks.check_unique(customers_df, ["customer_key"]),
        "product_key_unique": checks.check_unique(products_df, ["product_key"]),
        "customer_fanout": checks.check_join_fanout(customers_df, "customer_id"),
        "product_fanout": checks.check_join_fanout(products_df, "product_number"),
        "orphan_facts": checks.check_orphan_facts(
            fact_df, customers_df, products_df, star.keys_can_dangle
        ),
    }


def run_suite(
    layer: Layer, table: str, offenders: Mapping[str, DataFrame]
) -> DataFrame:
    """Write all failing rows to one table as JSON and return each check's count and pass status."""
    json_expr = "to_json(struct(*), map('ignoreNullFields', 'false')) AS finding"
    findings = {name: df.selectExpr(json_expr) for name, df in offenders.items()}
    layer.replace(table, union_with_label("check_name", findings))
    zero_counts_df = create_literal_df(
        layer.spark, [(name, 0) for name in offenders], "check_name string, n long"
    )
    counts_df = zero_counts_df.union(layer[table].selectExpr("check_name", "1L"))
    return counts_df.groupBy("check_name").agg(
        *aliased_columns(findings="sum(n)", passed="sum(n) = 0")
    )


def run_silver_suite(layers: Layers, warehouse: Warehouse, as_of: date) -> DataFrame:
    """Run the silver checks and write the findings and domain profiles to the control layer."""
    silver = _prepare_check_inputs(layers.silver)
    domain_profiles = {
        table: profile_domain(silver[table], [name])
        for table, name in STANDARDISED_COLUMNS.items()
    }
    domains_df = union_with_label("table_name", domain_profiles).withColumnRenamed(
        "raw_value", "value"
    )
    control = warehouse.control
    violations = silver_checks(silver, layers.bronze[SALES], as_of)
    results_df, _ = run_in_parallel(
        warehouse.spark,
        [
            partial(run_suite, control, SILVER_FINDINGS, violations),
            partial(control.replace, SILVER_DOMAINS, domains_df),
        ],
    )
    return results_df


def run_gold_suite(star: StarSchema, warehouse: Warehouse) -> DataFrame:
    """Run the star schema checks and write the findings to the control layer."""
    return run_suite(warehouse.control, GOLD_FINDINGS, gold_checks(star))


def _prepare_check_inputs(silver: Tables) -> Tables:
    """Materialise the silver tables that several checks read, to avoid recomputing them.

    Customers and products are cleansed once. Sales is filtered to failing order lines in one pass.
    """
    sales_df, (order_date_column, *later_date_columns) = (
        silver[SALES],
        SALES_DATE_COLUMNS,
    )
    is_invalid = f"{checks.out_of_order_condition(order_date_column, later_date_columns)} OR {checks.AMOUNT_MISMATCH_CONDITION}"
    tasks = {
        CUSTOMERS: partial(computed_once, silver[CUSTOMERS]),
        PRODUCTS: partial(computed_once, silver[PRODUCTS]),
        SALES: partial(stage, filter_without_pushdown(sales_df, is_invalid)),
    }
    return {
        **silver,
        **dict(zip(tasks, run_in_parallel(sales_df.sparkSession, tasks.values()))),
    }
