"""Data quality checks and profiles that run against an extract directory or a loaded warehouse.

Queries that persist findings write to the given ``warehouse``, or to a scratch one by default.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starhouse.model.layers import REPORTING_DATE, Layers, open_layers, open_star
from starhouse.model.silver import SALES_DATE_COLUMNS
from starhouse.operators.summaries import union_with_label
from starhouse.quality import checks, gate, profiles, suites
from starhouse.quality.reconciliation import reconcile_sales
from starhouse.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starhouse.sources.warehouse import Warehouse

PRIMARY_KEYS = {CUSTOMERS: "cst_id", PRODUCTS: "prd_id"}
ORDER_LINE_KEY_COLUMNS = ("sls_ord_num", "sls_prd_key")

# Bronze string columns where leading or trailing spaces would break grouping or joins.
WHITESPACE_CHECK_COLUMNS = {
    CUSTOMERS: (
        "cst_key",
        "cst_firstname",
        "cst_lastname",
        "cst_marital_status",
        "cst_gndr",
    ),
    PRODUCTS: ("prd_nm",),
    SALES: ("sls_ord_num",),
    CATEGORIES: ("cat", "subcat", "maintenance"),
}

# Foreign keys between silver tables, as (child table, child column, parent table, parent key).
FOREIGN_KEYS = {
    "product_category": (PRODUCTS, "cat_id", CATEGORIES, "id"),
    "sales_product": (SALES, "sls_prd_key", PRODUCTS, "prd_key"),
    "sales_customer": (SALES, "sls_cust_id", CUSTOMERS, "cst_id"),
    "demographics_customer": (DEMOGRAPHICS, "cid", CUSTOMERS, "cst_key"),
    "location_customer": (LOCATIONS, "cid", CUSTOMERS, "cst_key"),
}


def check_primary_key(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate or null customer and product IDs in bronze."""
    bronze = open_layers(spark, location).bronze
    violations = {
        table: checks.check_primary_key(bronze[table], [key]).toDF(
            "key_value", "row_count"
        )
        for table, key in PRIMARY_KEYS.items()
    }
    return union_with_label("table_name", violations)


def check_unique(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate (order number, product key) pairs in bronze order lines."""
    return checks.check_unique(
        open_layers(spark, location).bronze[SALES], ORDER_LINE_KEY_COLUMNS
    )


def check_whitespace(spark: SparkSession, location: str) -> DataFrame:
    """Find bronze string values with leading or trailing spaces."""
    bronze = open_layers(spark, location).bronze
    violations = {
        table: profiles.profile_padding(bronze[table], columns)
        for table, columns in WHITESPACE_CHECK_COLUMNS.items()
    }
    return union_with_label("table_name", violations)


def check_non_negative(spark: SparkSession, location: str) -> DataFrame:
    """Find bronze product versions with a null or negative cost."""
    costs_df = (
        open_layers(spark, location)
        .bronze[PRODUCTS]
        .select("prd_id", "prd_key", "prd_cost")
    )
    return checks.check_non_negative(costs_df, "prd_cost")


def check_validity_range(spark: SparkSession, location: str) -> DataFrame:
    """Find product versions whose end date precedes their start date, in bronze and silver."""

    def find_invalid_ranges(products_df: DataFrame) -> DataFrame:
        return checks.check_validity_range(
            products_df, "prd_start_dt", "prd_end_dt"
        ).selectExpr(
            "prd_id",
            "prd_key",
            "date(prd_start_dt) AS start_date",
            "date(prd_end_dt) AS end_date",
        )

    return _check_bronze_and_silver(
        open_layers(spark, location), PRODUCTS, find_invalid_ranges
    )


def check_int_dates(spark: SparkSession, location: str) -> DataFrame:
    """Find integer dates in bronze order lines that are zero, the wrong length or out of range."""
    sales_df = open_layers(spark, location).bronze[SALES]
    return checks.check_int_dates(
        sales_df, SALES_DATE_COLUMNS, keep=ORDER_LINE_KEY_COLUMNS
    )


def check_date_order(spark: SparkSession, location: str) -> DataFrame:
    """Find silver order lines whose ship date or due date precedes the order date."""
    order_date_column, *later_date_columns = SALES_DATE_COLUMNS
    return checks.check_date_order(
        open_layers(spark, location).silver[SALES],
        order_date_column,
        later_date_columns,
    )


def check_sales_consistency(spark: SparkSession, location: str) -> DataFrame:
    """Find amounts that are not positive quantity times positive price, in bronze and silver."""
    violations_df = _check_bronze_and_silver(
        open_layers(spark, location), SALES, checks.check_sales_consistency
    )
    return violations_df.orderBy("layer", *checks.AMOUNT_COLUMNS)


def check_date_range(
    spark: SparkSession, location: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Find birthdates that are implausibly old or in the future, in bronze and silver."""
    return _check_bronze_and_silver(
        open_layers(spark, location, as_of),
        DEMOGRAPHICS,
        lambda df: checks.check_date_range(
            df, "bdate", checks.EARLIEST_BIRTHDATE, as_of
        ),
    )


def check_missing(spark: SparkSession, location: str) -> DataFrame:
    """Find bronze customer records whose ID or creation date is null or a placeholder."""
    customers_df = open_layers(spark, location).bronze[CUSTOMERS]
    selected_df = customers_df.select("cst_id", "cst_key", "cst_create_date")
    violations = {
        name: checks.check_missing(selected_df, name)
        for name in ("cst_id", "cst_create_date")
    }
    return union_with_label("column_name", violations)


def check_references(spark: SparkSession, location: str) -> DataFrame:
    """Find silver foreign key values with no parent record, across all five relationships."""
    silver = open_layers(spark, location).silver
    violations = {
        fk_name: checks.check_references(
            silver[child], child_column, silver[parent], parent_key
        )
        for fk_name, (child, child_column, parent, parent_key) in FOREIGN_KEYS.items()
    }
    return union_with_label("link_name", violations)


def check_join_fanout(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate business keys in the customer and product dimensions."""
    star = open_star(spark, location)
    duplicates = {
        "customers": checks.check_join_fanout(
            star.customers("customer_id"), "customer_id"
        ),
        "products": checks.check_join_fanout(
            star.products("product_number"), "product_number"
        ),
    }
    return union_with_label("dimension_name", duplicates)


def check_orphan_facts(spark: SparkSession, location: str) -> DataFrame:
    """Find fact rows with no match in the customer or product dimension."""
    star = open_star(spark, location)
    fact_df = star.sales()
    customers_df = star.customers()
    products_df = star.products()
    return checks.check_orphan_facts(
        fact_df, customers_df, products_df, star.keys_can_dangle
    )


def profile_domain(spark: SparkSession, location: str) -> DataFrame:
    """Return each distinct raw value of the coded columns with its cleansed value."""
    return profiles.profile_codes(open_layers(spark, location).bronze)


def profile_source_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Compare CRM and ERP gender values and show how conflicts are resolved."""
    return profiles.profile_source_conflicts(open_layers(spark, location).silver)


def profile_columns(
    spark: SparkSession, location: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the position, data type and null count of every column in the star schema."""
    tables = open_star(spark, location, as_of).tables()
    column_profiles = {
        name: profiles.profile_columns(df) for name, df in tables.items()
    }
    return union_with_label("object_name", column_profiles)


def layer_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Compare monthly order line counts and revenue across bronze, silver and gold."""
    return reconcile_sales(open_layers(spark, location))


def silver_quality_suite(
    spark: SparkSession,
    location: str,
    as_of: date = REPORTING_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run all silver checks, persist the findings and return their count per check."""
    layers = open_layers(spark, location, as_of)
    return suites.run_silver_suite(layers, warehouse or Warehouse.scratch(spark), as_of)


def gold_quality_suite(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run all star schema checks, persist the findings and return their count per check."""
    return suites.run_gold_suite(
        open_star(spark, location), warehouse or Warehouse.scratch(spark)
    )


def sales_quarantine(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write valid and quarantined order lines, and return the latter with their failed rules."""
    warehouse = warehouse or Warehouse.scratch(spark)
    gate.apply_sales_quality_gate(open_layers(spark, location).silver, warehouse)
    return warehouse.control[gate.QUARANTINED_SALES]


def _check_bronze_and_silver(
    layers: Layers, table: str, check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    violations = {
        "bronze": check(layers.bronze[table]),
        "silver": check(layers.silver[table]),
    }
    return union_with_label("layer", violations)
