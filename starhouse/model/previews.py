"""Previews that apply one transformation rule in isolation, to inspect it before use in a load.

When a rule changes values, the originals are returned alongside the result as ``raw_<column>``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starhouse.model import gold, silver
from starhouse.model.layers import REPORTING_DATE, open_layers
from starhouse.operators import cleansing, ordering, versions
from starhouse.sources.schemas import (
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)


def _select_with_raw(
    rows: DataFrame, keep: list[str], changed_columns: list[str]
) -> DataFrame:
    return rows.selectExpr(
        *keep, *(f"{name} AS raw_{name}" for name in changed_columns), *changed_columns
    )


def keep_latest(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest raw record for each customer ID."""
    raw_df = open_layers(spark, location).bronze[CUSTOMERS]
    parsed_df = cleansing.parse_text_dates(raw_df, ["cst_create_date"])
    return versions.keep_latest(parsed_df, ["cst_id"], silver.LATEST_CUSTOMER_ORDER)


def trim_columns(spark: SparkSession, location: str) -> DataFrame:
    """Return customer names before and after trimming."""
    name_columns = ["cst_firstname", "cst_lastname"]
    raw_df = open_layers(spark, location).bronze[CUSTOMERS]
    return cleansing.trim_columns(
        _select_with_raw(raw_df, ["cst_id"], name_columns), name_columns
    )


def decode_values(spark: SparkSession, location: str) -> DataFrame:
    """Return customer marital status and gender codes with their decoded labels."""
    raw_df = open_layers(spark, location).bronze[CUSTOMERS]
    code_mappings = silver.CUSTOMER_CODES
    return cleansing.decode_values(
        _select_with_raw(raw_df, ["cst_id"], list(code_mappings)), code_mappings
    )


def split_product_key(spark: SparkSession, location: str) -> DataFrame:
    """Return raw product keys with the product number and category ID parsed from them."""
    raw_df = open_layers(spark, location).bronze[PRODUCTS]
    return silver.split_product_key(_select_with_raw(raw_df, ["prd_id"], ["prd_key"]))


def fill_missing(spark: SparkSession, location: str) -> DataFrame:
    """Return product costs before and after filling nulls."""
    raw_df = open_layers(spark, location).bronze[PRODUCTS]
    return cleansing.fill_missing(
        _select_with_raw(raw_df, ["prd_id"], ["prd_cost"]), silver.PRODUCT_DEFAULTS
    )


def close_versions(spark: SparkSession, location: str) -> DataFrame:
    """Return each product version's raw end date and the one derived from the next version."""
    raw_df = open_layers(spark, location).bronze[PRODUCTS]
    end_dated_df = versions.close_versions(
        raw_df.withColumnRenamed("prd_end_dt", "raw_prd_end_dt"),
        ["prd_key"],
        "prd_start_dt",
        "prd_end_dt",
        silver.VERSION_TIEBREAKERS,
    )
    return end_dated_df.select(
        "prd_id", "prd_key", "prd_start_dt", "raw_prd_end_dt", "prd_end_dt"
    )


def parse_int_dates(spark: SparkSession, location: str) -> DataFrame:
    """Return the integer dates of order lines before and after parsing."""
    raw_df = open_layers(spark, location).bronze[SALES]
    date_columns = list(silver.SALES_DATE_COLUMNS)
    return cleansing.parse_int_dates(
        _select_with_raw(raw_df, ["sls_ord_num"], date_columns), date_columns
    )


def repair_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return order line amounts and prices before and after repair."""
    raw_df = open_layers(spark, location).bronze[SALES]
    passthrough_columns = ["sls_ord_num", "sls_quantity"]
    return silver.repair_sales(
        _select_with_raw(raw_df, passthrough_columns, ["sls_sales", "sls_price"])
    )


def normalize_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return both ERP feeds' customer numbers before and after normalizing to the CRM format."""
    bronze = open_layers(spark, location).bronze
    demographics_df, locations_df = (
        cleansing.normalize_keys(
            _select_with_raw(
                bronze[table_name], [f"'{table_name}' AS table_name"], ["cid"]
            ),
            "cid",
            **rule,
        )
        for table_name, rule in silver.ERP_KEY_NORMALIZATION_RULES.items()
    )
    return demographics_df.union(locations_df)


def null_future_dates(
    spark: SparkSession, location: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return birthdates before and after setting future dates to null."""
    raw_df = open_layers(spark, location).bronze[DEMOGRAPHICS]
    return cleansing.null_future_dates(
        _select_with_raw(raw_df, ["cid"], ["bdate"]), "bdate", as_of
    )


def normalize_country(spark: SparkSession, location: str) -> DataFrame:
    """Return raw ERP country values with their standardized names."""
    raw_df = open_layers(spark, location).bronze[LOCATIONS]
    return silver.normalize_country(
        _select_with_raw(raw_df, ["cid"], ["cntry"]), "cntry"
    )


def surrogate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Assign dense surrogate keys to silver customer IDs, before any fan-out from ERP joins."""
    customers_df = (
        open_layers(spark, location).silver[CUSTOMERS].select("cst_id", "cst_key")
    )
    return ordering.add_surrogate_keys(customers_df, ["cst_id"], "customer_key")


def prefer_source(spark: SparkSession, location: str) -> DataFrame:
    """Return each customer's CRM gender, ERP gender and resolved gender."""
    silver_tables = open_layers(spark, location).silver
    enriched_df = gold.enrich_customers(
        silver_tables[CUSTOMERS], silver_tables[DEMOGRAPHICS], silver_tables[LOCATIONS]
    )
    return enriched_df.select("cst_id", "cst_gndr", "gen", "new_gen")


def current_versions(spark: SparkSession, location: str) -> DataFrame:
    """Return the current silver product versions, from which the product dimension is built."""
    return versions.filter_current_versions(
        open_layers(spark, location).silver[PRODUCTS], "prd_end_dt"
    )
