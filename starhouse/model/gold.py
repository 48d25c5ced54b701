"""Gold layer: a star schema of two dimensions with dense surrogate keys and the sales fact."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starhouse.functions.sql import with_columns
from starhouse.operators.cleansing import prefer_source
from starhouse.operators.joins import Lookup, join_lookups
from starhouse.operators.ordering import add_surrogate_keys
from starhouse.operators.sizing import stage_if_expensive
from starhouse.operators.versions import filter_current_versions
from starhouse.sources.extracts import Tables
from starhouse.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
)

# Gold column names, in output order, mapped to their silver source columns.
_CUSTOMER_COLUMN_MAP = {
    "customer_id": "cst_id",
    "customer_number": "cid",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
    "country": "cntry",
    "marital_status": "cst_marital_status",
    "gender": "new_gen",
    "birthdate": "bdate",
    "create_date": "cst_create_date",
}
_PRODUCT_COLUMN_MAP = {
    "product_id": "prd_id",
    "product_number": "prd_key",
    "product_name": "prd_nm",
    "category_id": "cat_id",
    "category": "cat",
    "subcategory": "subcat",
    "maintenance": "maintenance",
    "cost": "prd_cost",
    "product_line": "prd_line",
    "start_date": "prd_start_dt",
}
_SALES_COLUMN_MAP = {
    "order_number": "sls_ord_num",
    "order_date": "sls_order_dt",
    "shipping_date": "sls_ship_dt",
    "due_date": "sls_due_dt",
    "sales_amount": "sls_sales",
    "quantity": "sls_quantity",
    "price": "sls_price",
}

# Derived measures for ``summed``, so that counts and averages of fact rows can be built from sums.
MEASURE_EXPRESSIONS = {
    "lines": "1L",
    "numbered_lines": "bigint(order_number IS NOT NULL)",
    "valued_lines": "bigint(sales_amount IS NOT NULL)",
    "priced_lines": "bigint(price IS NOT NULL)",
    "unit_price": "try_divide(sales_amount, quantity)",
    "unit_priced_lines": "bigint(try_divide(sales_amount, quantity) IS NOT NULL)",
}

CUSTOMER_COLUMNS = ("customer_key", *_CUSTOMER_COLUMN_MAP)
PRODUCT_COLUMNS = ("product_key", *_PRODUCT_COLUMN_MAP)
FACT_COLUMNS = (
    "order_number",
    "product_key",
    "customer_key",
    "order_date",
    "shipping_date",
    "due_date",
    "sales_amount",
    "quantity",
    "price",
)

# Sort orders for assigning surrogate keys. Tied rows are identical, so the keys are deterministic.
_CUSTOMER_SORT_COLUMNS = ("customer_id", "country", "gender", "birthdate")
_PRODUCT_SORT_COLUMNS = (
    "start_date",
    "product_number",
    "product_id",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
)


def enrich_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Join CRM customers to their ERP records and add the resolved gender as ``new_gen``.

    The ERP feeds are not deduplicated, so a duplicate customer number fans out the customer's row.
    """
    joined_df = join_lookups(
        customers.withColumnRenamed("cst_key", "cid"),
        ("cid", demographics.selectExpr("cid", "bdate", "gen")),
        ("cid", locations.selectExpr("cid", "cntry")),
    )
    return prefer_source(joined_df, "cst_gndr", "gen", "new_gen")


def customer_rows(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build the customer dimension without surrogate keys."""
    return _select_aliased(
        enrich_customers(customers, demographics, locations), _CUSTOMER_COLUMN_MAP
    )


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the product dimension from current versions and categories, without surrogate keys."""
    category_lookup_df = categories.selectExpr(
        "id AS cat_id", "cat", "subcat", "maintenance"
    )
    current_df = filter_current_versions(products, "prd_end_dt")
    return _select_aliased(
        join_lookups(current_df, ("cat_id", category_lookup_df)), _PRODUCT_COLUMN_MAP
    )


@dataclass(frozen=True)
class Dimension:
    """A dimension definition. ``link`` is the order line column that joins to ``business_key``."""

    key: str
    business_key: str
    link: str
    order: Sequence[str]
    build: Callable[..., DataFrame]
    sources: Sequence[str]

    def rows(self, silver: Tables) -> DataFrame:
        """Build the dimension without surrogate keys."""
        return self.build(*(silver[name] for name in self.sources))

    def numbered(self, silver: Tables) -> DataFrame:
        """Build the dimension with surrogate keys assigned from 1 in its sort order."""
        return add_surrogate_keys(self.rows(silver), self.order, self.key)


PRODUCT = Dimension(
    key="product_key",
    business_key="product_number",
    link="sls_prd_key",
    order=_PRODUCT_SORT_COLUMNS,
    build=product_rows,
    sources=(PRODUCTS, CATEGORIES),
)
CUSTOMER = Dimension(
    key="customer_key",
    business_key="customer_id",
    link="sls_cust_id",
    order=_CUSTOMER_SORT_COLUMNS,
    build=customer_rows,
    sources=(CUSTOMERS, DEMOGRAPHICS, LOCATIONS),
)


def fact_sales(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per order line and matching product and customer; unmatched keys are null."""
    lookups = [
        build_dimension_lookup(PRODUCT, products, FACT_COLUMNS),
        build_dimension_lookup(CUSTOMER, customers, FACT_COLUMNS),
    ]
    return join_dimensions(sales, lookups, FACT_COLUMNS)


def build_dimension_lookup(
    dimension: Dimension, rows: DataFrame, columns: Sequence[str]
) -> Lookup:
    """Project a dimension to its requested ``columns``, keyed by the order lines' join key.

    A dimension with none of the requested columns can still fan out order lines. In that case the
    lookup holds only the few duplicated business keys and their row counts.
    """
    join_key = dimension.link
    selected_columns = [name for name in rows.columns if name in columns]
    lookup_df = rows.selectExpr(
        f"{dimension.business_key} AS {join_key}", *selected_columns
    )
    if not selected_columns:
        lookup_df = (
            lookup_df.groupBy(join_key)
            .count()
            .filter("count > 1")
            .toDF(join_key, _copies(join_key))
        )
    return join_key, stage_if_expensive(lookup_df)


def join_dimensions(
    sales: DataFrame,
    lookups: Sequence[Lookup],
    columns: Sequence[str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Join order lines to the dimension lookups and select the fact and dimension ``columns``.

    If ``summed`` measures are given, they are weighted by a line's duplicate count instead of
    exploding the line into repeated rows.
    """
    join_keys = {join_key: join_key for join_key, _ in lookups}
    fact_df = select_fact_columns(
        _select_aliased(sales, _SALES_COLUMN_MAP | join_keys), [*columns, *join_keys]
    )
    count_lookups = {
        join_key: lookup_df
        for join_key, lookup_df in lookups
        if _copies(join_key) in lookup_df.columns
    }
    if count_lookups:
        fanout_expr = " * ".join(
            f"coalesce({_copies(join_key)}, 1)" for join_key in count_lookups
        )
        weighted_measures = {name: f"{name} * {fanout_expr}" for name in summed}
        fact_df = join_lookups(fact_df, *count_lookups.items())
        fact_df = with_columns(
            fact_df,
            **weighted_measures or {"_copy": f"explode(sequence(1, {fanout_expr}))"},
        )
        fact_df = fact_df.drop("_copy", *count_lookups, *map(_copies, count_lookups))
    attribute_lookups = (lookup for lookup in lookups if lookup[0] not in count_lookups)
    return join_lookups(fact_df, *attribute_lookups, summed=summed).selectExpr(*columns)


def select_fact_columns(fact: DataFrame, wanted: Collection[str]) -> DataFrame:
    """Select the ``wanted`` columns and derived measures that come from the fact table itself."""
    measure_exprs = (
        f"{expr} AS {name}"
        for name, expr in MEASURE_EXPRESSIONS.items()
        if name in wanted
    )
    return fact.selectExpr(
        *(name for name in fact.columns if name in wanted), *measure_exprs
    )


def _copies(link: str) -> str:
    return f"{link}_copies"


def _select_aliased(rows: DataFrame, sources: Mapping[str, str]) -> DataFrame:
    return rows.selectExpr(
        *(f"{source} AS {alias}" for alias, source in sources.items())
    )
