"""Exploratory analysis: dimension values, KPIs, breakdowns and rankings.

Undated sales are included, and sales with no matching dimension row are grouped under null.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc

from starhouse.analytics.trends import AVG_PRICE_EXPR
from starhouse.functions.dates import year_diff
from starhouse.functions.numbers import int_mean
from starhouse.functions.sql import literal, aliased_columns
from starhouse.model.star import StarSchema
from starhouse.operators.ordering import add_surrogate_keys
from starhouse.operators.summaries import (
    union_with_label,
    aggregate_by_group,
    add_share_of_total,
    top_n,
    union_all,
)


def dimension_values(star: StarSchema) -> DataFrame:
    """Return the distinct customer countries and product categories."""
    dimensions = {
        "country": star.customers("country"),
        "category": star.products("category"),
    }
    values = {name: df.toDF("dimension_value") for name, df in dimensions.items()}
    return union_with_label("dimension_name", values).distinct()


def product_hierarchy(star: StarSchema) -> DataFrame:
    """Return the distinct category, subcategory and product name combinations, sorted."""
    levels = ("category", "subcategory", "product_name")
    return star.products(*levels).distinct().orderBy(*levels)


def order_date_range(sales: DataFrame) -> DataFrame:
    """Return the date range of cleansed order lines and the number of year boundaries it crosses."""
    min_expr = "min(sls_order_dt)"
    max_expr = "max(sls_order_dt)"
    span_expr = year_diff(min_expr, max_expr)
    return sales.agg(
        *aliased_columns(
            first_order_date=min_expr,
            last_order_date=max_expr,
            order_range_years=span_expr,
        )
    )


def customer_age_range(star: StarSchema, as_of: date) -> DataFrame:
    """Return the birthdate and age of the oldest and youngest customers."""
    return star.customers("birthdate").agg(
        *aliased_columns(
            oldest_customer_birthdate="min(birthdate)",
            oldest_customer_age=year_diff("min(birthdate)", literal(as_of)),
            youngest_customer_birthdate="max(birthdate)",
            youngest_customer_age=year_diff("max(birthdate)", literal(as_of)),
        )
    )


def sales_measures(star: StarSchema) -> DataFrame:
    """Compute total sales, units sold, average price and distinct orders in one fact table scan."""
    measures = ["sales_amount", "quantity", "price", "priced_lines"]
    return star.sales("order_number", summed=measures).agg(
        *aliased_columns(
            total_sales_amount="sum(sales_amount)",
            total_items_sold="sum(quantity)",
            avg_selling_price=AVG_PRICE_EXPR,
            total_orders="count(DISTINCT order_number)",
        )
    )


def entity_counts(star: StarSchema) -> DataFrame:
    """Count products, customers and customers with at least one order."""
    star = star.with_any_keys()
    ordering_customers = star.sales("customer_key", summed=["lines"]).select(
        "customer_key"
    )
    entities = {
        "total_products": star.products("product_number"),
        "total_customers": star.customers("customer_key"),
        "ordering_customers": ordering_customers.dropna().distinct(),
    }
    entity_rows = union_with_label(
        "entity", {name: df.select() for name, df in entities.items()}
    )
    return entity_rows.agg(
        *aliased_columns(**{name: f"count_if(entity = '{name}')" for name in entities})
    )


def kpi_summary(star: StarSchema) -> DataFrame:
    """Return the six main KPIs, one per row."""
    measure_dfs = [
        sales_measures(star).toDF(
            "Total Sales", "Total Quantity", "Average Price", "Total No. of Orders"
        ),
        star.products("product_name")
        .agg(count("product_name"))
        .toDF("Total No. of Products"),
        star.customers("customer_id").agg(count("*")).toDF("Total No. of Customers"),
    ]
    return union_all(
        df.unpivot([], None, "measure_name", "measure_value") for df in measure_dfs
    )


def customers_by(star: StarSchema, attribute: str) -> DataFrame:
    """Count customers grouped by a customer attribute."""
    return aggregate_by_group(
        star.customers(attribute), attribute, total_customers="count(*)"
    )


def products_by_category(star: StarSchema) -> DataFrame:
    """Count distinct product names per category."""
    products = star.products("category", "product_name")
    return aggregate_by_group(
        products, "category", total_products="count(DISTINCT product_name)"
    )


def avg_cost_by_category(star: StarSchema) -> DataFrame:
    """Return the average product cost per category as an integer."""
    return aggregate_by_group(
        star.products("category", "cost"), "category", avg_cost=int_mean("cost")
    )


def revenue_by(star: StarSchema, attribute: str) -> DataFrame:
    """Return revenue grouped by a customer or product attribute, in descending order."""
    return _aggregate_revenue_by(star, attribute).orderBy(
        desc("total_revenue"), attribute
    )


def revenue_by_customer(star: StarSchema) -> DataFrame:
    """Return revenue per customer in descending order. Names are joined after aggregation."""
    revenue = _aggregate_revenue_by(star, "customer_key")
    names = star.customers("customer_key", "first_name", "last_name")
    customers = revenue.join(names, "customer_key", "left").select(
        *names.columns, "total_revenue"
    )
    return customers.orderBy(desc("total_revenue"), "customer_key")


def items_by(star: StarSchema, attribute: str) -> DataFrame:
    """Return units sold grouped by a customer or product attribute, in descending order."""
    sales = star.sales(attribute, summed=["quantity"])
    return aggregate_by_group(sales, attribute, total_sold_items="sum(quantity)")


def top_products(star: StarSchema, n: int = 5) -> DataFrame:
    """Rank the top ``n`` product names by revenue, breaking ties by name."""
    order_by = [desc("total_revenue"), "product_name"]
    return top_n(
        _aggregate_revenue_by(star, "product_name"), order_by, n, "rank_products"
    )


def bottom_products(star: StarSchema, n: int = 5) -> DataFrame:
    """Return the ``n`` sold product names with the lowest revenue, breaking ties by name."""
    return (
        _aggregate_revenue_by(star, "product_name")
        .orderBy("total_revenue", "product_name")
        .limit(n)
    )


def ranked_products(star: StarSchema) -> DataFrame:
    """Rank all sold product names by revenue, so callers can filter on any range of ranks."""
    order_by = [desc("total_revenue"), "product_name"]
    return add_surrogate_keys(
        _aggregate_revenue_by(star, "product_name"), order_by, "rank_products"
    )


def category_share(star: StarSchema) -> DataFrame:
    """Return each category's sales as a percentage of total sales."""
    category_sales = _aggregate_revenue_by(star, "category").toDF(
        "category", "total_sales"
    )
    shares = add_share_of_total(
        category_sales, "total_sales", "overall_sales", "percentage_of_total"
    )
    return shares.orderBy(desc("total_sales"))


def _aggregate_revenue_by(star: StarSchema, attribute: str) -> DataFrame:
    sales = star.sales(attribute, summed=["sales_amount"])
    return sales.groupBy(attribute).agg(
        *aliased_columns(total_revenue="sum(sales_amount)")
    )
