"""Product analytics: cost ranges, margins, best sellers per market and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from starhouse.analytics import bands
from starhouse.analytics.trends import YEAR_EXPR
from starhouse.functions.sql import with_columns, aliased_columns
from starhouse.model.star import StarSchema
from starhouse.operators.baskets import frequent_pairs
from starhouse.operators.summaries import top_n
from starhouse.operators.versions import as_of_join


def product_cost_ranges(star: StarSchema) -> DataFrame:
    """Return each current product with its cost range."""
    products = star.products("product_key", "product_name", "cost")
    return with_columns(products, cost_range=bands.cost_range("cost"))


def cost_range_counts(star: StarSchema) -> DataFrame:
    """Count current products per cost range."""
    by_cost_range = star.products("cost").groupBy(
        *aliased_columns(cost_range=bands.cost_range("cost"))
    )
    return by_cost_range.agg(*aliased_columns(total_product_count="count(*)"))


def top_products_by_market(star: StarSchema, n: int = 5) -> DataFrame:
    """Return the top ``n`` product names by revenue for each year and country."""
    sales = star.sales(
        "order_date", "country", "product_name", "sales_amount", dated=True
    )
    revenue = (
        sales.filter("product_name IS NOT NULL AND sales_amount IS NOT NULL")
        .groupBy(*aliased_columns(order_year=YEAR_EXPR), "country", "product_name")
        .agg(*aliased_columns(total_revenue="sum(sales_amount)"))
    )
    partition_cols = ["order_year", "country"]
    ranked = top_n(
        revenue,
        [desc("total_revenue"), "product_name"],
        n,
        "rank_products",
        partition_cols,
    )
    return ranked.select(
        *partition_cols, "rank_products", "product_name", "total_revenue"
    )


def margin_by_version(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute yearly gross margin per product, using the cost in effect on each order date.

    The inputs are the cleansed order lines and all cleansed product versions. Lines without a
    version, an amount or a quantity are counted but not costed. The rebuilt validity ranges have
    no gaps, so an as-of join on the start date finds the right version among those valid for at
    least one day.
    """
    complete_filter = (
        "FILTER (WHERE sls_sales IS NOT NULL AND sls_quantity IS NOT NULL)"
    )
    daily_sales = (
        sales.filter("sls_order_dt IS NOT NULL")
        .groupBy(*aliased_columns(product_number="sls_prd_key", day="sls_order_dt"))
        .agg(
            *aliased_columns(
                lines="count(*)",
                complete_lines=f"count(*) {complete_filter}",
                amount=f"sum(sls_sales) {complete_filter}",
                units=f"sum(sls_quantity) {complete_filter}",
            )
        )
    )
    versions = products.filter(
        "prd_start_dt <= coalesce(prd_end_dt, prd_start_dt)"
    ).selectExpr(
        "prd_key AS product_number", "prd_start_dt AS day", "prd_id", "prd_cost"
    )
    sales_with_cost = as_of_join(
        daily_sales, versions, "product_number", "day", ["prd_id", "prd_cost"]
    )
    has_cost_filter = "FILTER (WHERE prd_cost IS NOT NULL)"
    yearly_totals = sales_with_cost.groupBy(
        *aliased_columns(order_year="year(day)"), "product_number"
    ).agg(
        *aliased_columns(
            line_count="sum(lines)",
            costed_lines=f"coalesce(sum(complete_lines) {has_cost_filter}, 0)",
            total_sales=f"sum(amount) {has_cost_filter}",
            total_cost="sum(units * prd_cost)",
        )
    )
    return with_columns(yearly_totals, margin="total_sales - total_cost")


def product_pairs(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    pairs = frequent_pairs(sales.select("sls_ord_num", "sls_prd_key"), min_orders)
    return pairs.toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b", "lift"
    )
