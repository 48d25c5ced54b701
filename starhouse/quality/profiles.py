"""Descriptive data profiling with no pass/fail criteria. Each profile scans a table once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from starhouse.functions.sql import with_columns, literal, aliased_columns, quoted
from starhouse.functions.text import decode, expand_codes, is_padded
from starhouse.model import silver
from starhouse.model.gold import enrich_customers
from starhouse.operators.summaries import union_with_label
from starhouse.quality.checks import check_whitespace
from starhouse.runtime import create_literal_df
from starhouse.sources.extracts import Tables
from starhouse.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
)
from starhouse.sources.warehouse import DATA_LAYERS, Warehouse

# Coded columns in the bronze tables, mapped to their cleansing rules.
CODED_COLUMNS = {
    CUSTOMERS: {
        name: partial(decode, labels=labels)
        for name, labels in silver.CUSTOMER_CODES.items()
    },
    PRODUCTS: {"prd_line": partial(decode, labels=silver.PRODUCT_LINES)},
    DEMOGRAPHICS: {"gen": partial(decode, labels=silver.ERP_GENDERS)},
    LOCATIONS: {"cntry": partial(expand_codes, labels=silver.COUNTRIES)},
    CATEGORIES: {"maintenance": lambda column: column},
}


def count_nulls_expr(df: DataFrame) -> str:
    """Build a SQL aggregate expression that counts nulls across all columns."""
    return " + ".join(f"count_if({quoted(name)} IS NULL)" for name in df.columns)


def count_text_value_expr(df: DataFrame, value: str) -> str:
    """Build a SQL aggregate expression that counts ``value`` across all string columns."""
    string_columns = (name for name, dtype in df.dtypes if dtype == "string")
    return " + ".join(
        [
            "0L",
            *(
                f"count_if({quoted(name)} = {literal(value)})"
                for name in string_columns
            ),
        ]
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, data type, row count and null count."""
    stats_exprs = ", ".join(
        f"named_struct('column_name', {literal(name)}, 'ordinal_position', {position},"
        f" 'data_type', {literal(dtype)}, 'row_count', count(*),"
        f" 'null_count', count(*) - count({quoted(name)}))"
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    )
    return df.agg(*aliased_columns(described=f"array({stats_exprs})")).selectExpr(
        "inline(described)"
    )


def profile_domain(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per distinct ``raw_value`` in the given string columns, including nulls."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "raw_value")
    return unpivoted_df.groupBy("column_name", "raw_value").agg(
        *aliased_columns(row_count="count(*)")
    )


def profile_padding(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per distinct value with leading or trailing spaces, flagging leading spaces."""
    padded_df = profile_domain(check_whitespace(df, columns), columns).filter(
        is_padded("raw_value")
    )
    has_leading_space = is_padded("raw_value", trailing=False)
    return padded_df.selectExpr(
        "column_name", "raw_value", f"{has_leading_space} AS leading_space", "row_count"
    )


def profile_codes(bronze: Tables) -> DataFrame:
    """Return each distinct raw value of the coded columns with its cleansed value and row count."""
    profiles = {}
    for table, rules in CODED_COLUMNS.items():
        when_clauses = [
            f"WHEN '{name}' THEN {rule('raw_value')}" for name, rule in rules.items()
        ]
        domain_df = profile_domain(bronze[table], list(rules))
        profiles[table] = with_columns(
            domain_df, clean_value=f"CASE column_name {' '.join(when_clauses)} END"
        )
    return union_with_label("table_name", profiles).select(
        "table_name", "column_name", "raw_value", "clean_value", "row_count"
    )


def profile_source_conflicts(silver_tables: Tables) -> DataFrame:
    """Count rows per combination of CRM gender, ERP gender and resolved gender."""
    enriched_df = enrich_customers(
        silver_tables[CUSTOMERS], silver_tables[DEMOGRAPHICS], silver_tables[LOCATIONS]
    )
    return enriched_df.groupBy("cst_gndr", "gen", "new_gen").agg(
        *aliased_columns(row_count="count(*)")
    )


def table_inventory(warehouse: Warehouse) -> DataFrame:
    """List the catalog's tables and views in the three data layers, with column and row counts."""
    object_ddl = "layer string, object_name string, object_type string"
    inventory_df = create_literal_df(
        warehouse.spark, [], f"{object_ddl}, column_count int, row_count bigint"
    )
    for layer_name in DATA_LAYERS:
        layer = warehouse.layers[layer_name]
        views = layer.views()
        for name, df in layer.items():
            metadata = (
                layer_name,
                name,
                "view" if name in views else "table",
                len(df.columns),
            )
            inventory_df = inventory_df.union(
                df.selectExpr(*map(literal, metadata), "count(*)")
            )
    return inventory_df
