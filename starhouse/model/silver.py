"""Silver layer: one cleansing function per feed, transforming raw rows into silver rows."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from starhouse.functions.numbers import int_divide
from starhouse.functions.sql import with_columns, quoted
from starhouse.functions.text import expand_codes
from starhouse.operators import cleansing
from starhouse.operators.versions import close_versions, keep_latest
from starhouse.sources.extracts import LazyTables, Tables
from starhouse.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SILVER_SCHEMAS,
    conform_to_schema,
)

# Mappings from source system codes to warehouse labels.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {"DE": "Germany", "US": "United States", "USA": "United States"}

# Prefixes and separators to strip from each ERP feed's customer numbers to match the CRM format.
ERP_KEY_NORMALIZATION_RULES = {
    DEMOGRAPHICS: {"prefix": "NAS"},
    LOCATIONS: {"drop": "-"},
}

CUSTOMER_CODES = {"cst_marital_status": MARITAL_STATUSES, "cst_gndr": CRM_GENDERS}
PRODUCT_DEFAULTS = {"prd_cost": 0}
SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")

# Customers are deduplicated by create date, with the remaining raw values as ordered tiebreakers.
LATEST_CUSTOMER_ORDER = (
    "cst_create_date",
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)

# Tiebreakers for product versions with the same start time.
VERSION_TIEBREAKERS = ("prd_id", "prd_nm", "prd_cost", "prd_line")

# Expressions that extract the two parts of a raw product key.
CATEGORY_ID_EXPR = "translate(left(prd_key, 5), '-', '_')"
PRODUCT_NUMBER_EXPR = "substr(prd_key, 7)"

# The amount is quantity times absolute price when both are non-null; otherwise the raw amount is
# kept only if positive. A null or non-positive price is derived from the raw amount and quantity.
REPAIRED_AMOUNT_EXPR = "coalesce(sls_quantity * abs(bigint(sls_price)), if(sls_sales > 0, sls_sales, NULL))"
REPAIRED_PRICE_EXPR = (
    f"if(sls_price > 0, sls_price, {int_divide('sls_sales', 'sls_quantity')})"
)


def repair_sales(sales_df: DataFrame) -> DataFrame:
    """Repair amounts and prices independently, computing both from the raw values."""
    return with_columns(
        sales_df, sls_sales=REPAIRED_AMOUNT_EXPR, sls_price=REPAIRED_PRICE_EXPR
    )


def split_product_key(products_df: DataFrame) -> DataFrame:
    """Split a key such as SH-TA-VJ-105 into the category SH_TA and the product number VJ-105."""
    return with_columns(
        products_df, cat_id=CATEGORY_ID_EXPR, prd_key=PRODUCT_NUMBER_EXPR
    )


def normalize_country(df: DataFrame, column: str) -> DataFrame:
    """Expand country codes to names, replace blanks with n/a and trim all other values."""
    return with_columns(df, **{column: expand_codes(quoted(column), COUNTRIES)})


def silver_customers(raw: DataFrame) -> DataFrame:
    """Return the latest record per customer ID, with names trimmed and codes decoded."""
    df = cleansing.parse_text_dates(raw, ["cst_create_date"])
    df = keep_latest(df, ["cst_id"], LATEST_CUSTOMER_ORDER)
    df = cleansing.trim_columns(df, ["cst_firstname", "cst_lastname"])
    return conform_to_schema(
        cleansing.decode_values(df, CUSTOMER_CODES), SILVER_SCHEMAS[CUSTOMERS]
    )


def silver_products(raw: DataFrame) -> DataFrame:
    """Return all product versions with category, number, cost, product line and validity range.

    Source end dates are unreliable, so each is derived from the next version's start date. This
    runs before the key is split, because the same product number in two categories identifies two
    different products.
    """
    df = close_versions(
        raw, ["prd_key"], "prd_start_dt", "prd_end_dt", VERSION_TIEBREAKERS
    )
    df = cleansing.fill_missing(split_product_key(df), PRODUCT_DEFAULTS)
    return conform_to_schema(
        cleansing.decode_values(df, {"prd_line": PRODUCT_LINES}),
        SILVER_SCHEMAS[PRODUCTS],
    )


def silver_sales(raw: DataFrame) -> DataFrame:
    """Parse order line dates and repair amounts and prices. Extra columns pass through."""
    return repair_sales(cleansing.parse_int_dates(raw, SALES_DATE_COLUMNS))


def silver_demographics(raw: DataFrame, as_of: date) -> DataFrame:
    """Normalize ERP customer numbers and genders, and set birthdates after ``as_of`` to null."""
    df = cleansing.normalize_keys(
        raw, "cid", **ERP_KEY_NORMALIZATION_RULES[DEMOGRAPHICS]
    )
    df = cleansing.null_future_dates(df, "bdate", as_of)
    return conform_to_schema(
        cleansing.decode_values(df, {"gen": ERP_GENDERS}), SILVER_SCHEMAS[DEMOGRAPHICS]
    )


def silver_locations(raw: DataFrame) -> DataFrame:
    """Return ERP locations with CRM-format customer numbers and standardized country names."""
    df = cleansing.normalize_keys(raw, "cid", **ERP_KEY_NORMALIZATION_RULES[LOCATIONS])
    return conform_to_schema(normalize_country(df, "cntry"), SILVER_SCHEMAS[LOCATIONS])


def silver_categories(raw: DataFrame) -> DataFrame:
    """Conform the category lookup table to its silver schema without cleansing it."""
    return conform_to_schema(raw, SILVER_SCHEMAS[CATEGORIES])


def build_silver_tables(bronze: Tables, as_of: date) -> Tables:
    """Return the six silver tables as lazy, unmaterialized views of the bronze tables."""
    transforms = {
        CUSTOMERS: silver_customers,
        PRODUCTS: silver_products,
        SALES: silver_sales,
        DEMOGRAPHICS: partial(silver_demographics, as_of=as_of),
        LOCATIONS: silver_locations,
        CATEGORIES: silver_categories,
    }
    return LazyTables(transforms, lambda name: transforms[name](bronze[name]))
