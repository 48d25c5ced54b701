"""Table names and schemas for the warehouse. All columns are nullable."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starhouse.functions.sql import quoted

Schema = Mapping[str, str]

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

CUSTOMER_DELTA = "crm_cust_delta"
PRODUCT_DELTA = "crm_prd_delta"
SALES_DELTA = "crm_sales_delta"
FEED_LINES = "feed_lines"

# Incremental batches after the initial load, in order. Each maps a feed to its extract name.
DELTA_BATCHES = tuple(
    {
        CUSTOMERS: CUSTOMER_DELTA + suffix,
        PRODUCTS: PRODUCT_DELTA + suffix,
        SALES: SALES_DELTA + suffix,
    }
    for suffix in ("", "_2", "_3")
)

METADATA_COLUMN_PREFIX = "dwh_"
LOAD_TIME_COLUMN = "dwh_create_date"

# Source schemas of the six CRM and ERP feeds, with fields in file order.
BRONZE_SCHEMAS: Mapping[str, Schema] = {
    CUSTOMERS: {
        "cst_id": "bigint",
        "cst_key": "string",
        "cst_firstname": "string",
        "cst_lastname": "string",
        "cst_marital_status": "string",
        "cst_gndr": "string",
        "cst_create_date": "string",
    },
    PRODUCTS: {
        "prd_id": "bigint",
        "prd_key": "string",
        "prd_nm": "string",
        "prd_cost": "int",
        "prd_line": "string",
        "prd_start_dt": "timestamp_ntz",
        "prd_end_dt": "timestamp_ntz",
    },
    SALES: {
        "sls_ord_num": "string",
        "sls_prd_key": "string",
        "sls_cust_id": "bigint",
        "sls_order_dt": "int",
        "sls_ship_dt": "int",
        "sls_due_dt": "int",
        "sls_sales": "int",
        "sls_quantity": "int",
        "sls_price": "int",
    },
    DEMOGRAPHICS: {"cid": "string", "bdate": "date", "gen": "string"},
    LOCATIONS: {"cid": "string", "cntry": "string"},
    CATEGORIES: {
        "id": "string",
        "cat": "string",
        "subcat": "string",
        "maintenance": "string",
    },
}

# Schemas of the cleansed tables, excluding the load timestamp appended on write.
SILVER_SCHEMAS: Mapping[str, Schema] = {
    **BRONZE_SCHEMAS,
    CUSTOMERS: {**BRONZE_SCHEMAS[CUSTOMERS], "cst_create_date": "date"},
    PRODUCTS: {
        "prd_id": "bigint",
        "cat_id": "string",
        **BRONZE_SCHEMAS[PRODUCTS],
        "prd_start_dt": "date",
        "prd_end_dt": "date",
    },
    SALES: {
        **BRONZE_SCHEMAS[SALES],
        "sls_order_dt": "date",
        "sls_ship_dt": "date",
        "sls_due_dt": "date",
        "sls_sales": "bigint",
        "sls_price": "bigint",
    },
}

STORED_SILVER_SCHEMAS: Mapping[str, Schema] = {
    name: {**schema, LOAD_TIME_COLUMN: "timestamp_ntz"}
    for name, schema in SILVER_SCHEMAS.items()
}

# Schemas of all supported extracts: source feeds, incremental batches and archived feed files.
EXTRACT_SCHEMAS: Mapping[str, Schema] = {
    **BRONZE_SCHEMAS,
    **{
        name: BRONZE_SCHEMAS[feed]
        for batch in DELTA_BATCHES
        for feed, name in batch.items()
    },
    FEED_LINES: {
        "file_path": "string",
        "line_no": "bigint",
        "feed": "string",
        "line_text": "string",
    },
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for DataFrame readers and CREATE TABLE."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to the declared types."""
    return df.selectExpr(
        *(
            f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
            for name, dtype in schema.items()
        )
    )


def drop_metadata_columns(df: DataFrame) -> DataFrame:
    """Drop the metadata columns added by the warehouse."""
    return df.drop(
        *(name for name in df.columns if name.startswith(METADATA_COLUMN_PREFIX))
    )
