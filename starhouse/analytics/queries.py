"""Entry points for running analytics queries on an extract directory or a loaded warehouse.

Queries that persist results write to the given ``warehouse``, or to a scratch warehouse by default.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starhouse.analytics import (
    customers,
    estimates,
    exploration,
    orders,
    products,
    trends,
)
from starhouse.model.layers import REPORTING_DATE, open_layers, open_star
from starhouse.model.silver import silver_sales
from starhouse.sources.extracts import read_extract
from starhouse.sources.schemas import CUSTOMERS, DELTA_BATCHES, PRODUCTS, SALES
from starhouse.sources.warehouse import Warehouse


def dimension_values(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct customer countries and product categories."""
    return exploration.dimension_values(open_star(spark, location))


def product_hierarchy(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct category, subcategory and product name combinations."""
    return exploration.product_hierarchy(open_star(spark, location))


def order_date_range(spark: SparkSession, location: str) -> DataFrame:
    """Return the first and last order dates and the number of year boundaries between them."""
    return exploration.order_date_range(open_layers(spark, location).silver[SALES])


def customer_age_range(
    spark: SparkSession, location: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the birthdate and age of the oldest and youngest customers."""
    return exploration.customer_age_range(open_star(spark, location, as_of), as_of)


def sales_measures(spark: SparkSession, location: str) -> DataFrame:
    """Return total sales, units sold, average price and distinct orders in one row."""
    return exploration.sales_measures(open_star(spark, location))


def entity_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count products, customers and customers with at least one order."""
    return exploration.entity_counts(open_star(spark, location))


def kpi_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return the six main KPIs, one per row."""
    return exploration.kpi_summary(open_star(spark, location))


def customers_by_country(spark: SparkSession, location: str) -> DataFrame:
    """Count customers per country."""
    return exploration.customers_by(open_star(spark, location), "country")


def customers_by_gender(spark: SparkSession, location: str) -> DataFrame:
    """Count customers per resolved gender."""
    return exploration.customers_by(open_star(spark, location), "gender")


def products_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Count distinct product names per category."""
    return exploration.products_by_category(open_star(spark, location))


def avg_cost_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Return the average product cost per category as an integer."""
    return exploration.avg_cost_by_category(open_star(spark, location))


def revenue_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue per product category."""
    return exploration.revenue_by(open_star(spark, location), "category")


def revenue_by_customer(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue per customer."""
    return exploration.revenue_by_customer(open_star(spark, location))


def items_by_country(spark: SparkSession, location: str) -> DataFrame:
    """Return units sold per customer country."""
    return exploration.items_by(open_star(spark, location), "country")


def top_products(spark: SparkSession, location: str) -> DataFrame:
    """Return the five product names with the highest revenue."""
    return exploration.top_products(open_star(spark, location))


def bottom_products(spark: SparkSession, location: str) -> DataFrame:
    """Return the five sold product names with the lowest revenue."""
    return exploration.bottom_products(open_star(spark, location))


def ranked_products(spark: SparkSession, location: str) -> DataFrame:
    """Rank all sold product names by revenue."""
    return exploration.ranked_products(open_star(spark, location))


def category_share(spark: SparkSession, location: str) -> DataFrame:
    """Return each category's percentage of total sales."""
    return exploration.category_share(open_star(spark, location))


def sales_by_day(spark: SparkSession, location: str) -> DataFrame:
    """Return total sales per order date."""
    return trends.sales_by_day(open_star(spark, location))


def sales_by_year(spark: SparkSession, location: str) -> DataFrame:
    """Return sales, distinct customers and units per year."""
    return trends.sales_by_period(
        open_star(spark, location), "year", order_year=trends.YEAR_EXPR
    )


def sales_by_month_of_year(spark: SparkSession, location: str) -> DataFrame:
    """Return sales, distinct customers and units by month of year, to show seasonality."""
    star = open_star(spark, location)
    return trends.sales_by_period(star, "month", order_month=trends.MONTH_OF_YEAR_EXPR)


def sales_by_year_month(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly sales, distinct customers and units with year, month, start date and label."""
    return trends.sales_by_year_month(open_star(spark, location))


def sales_by_month_start(spark: SparkSession, location: str) -> DataFrame:
    """Return sales, distinct customers and units as a time series keyed by month start date."""
    return trends.sales_by_period(
        open_star(spark, location), "month", month_start="order_date"
    )


def sales_by_month_label(spark: SparkSession, location: str) -> DataFrame:
    """Return sales, distinct customers and units per month label (e.g. 2023-Sep), sorted by label."""
    monthly_sales = trends.sales_by_year_month(open_star(spark, location))
    return monthly_sales.select("month_label", *trends.SALES_MEASURES).orderBy(
        "month_label"
    )


def new_customers_by_year(spark: SparkSession, location: str) -> DataFrame:
    """Count new customers per year."""
    return trends.new_customers_by_year(open_star(spark, location))


def running_sales_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly sales with an all-time running total."""
    return trends.running_sales_monthly(open_star(spark, location))


def running_sales_partitioned(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly sales with running totals that reset every month and every year."""
    return trends.running_sales_partitioned(open_star(spark, location))


def running_sales_yearly(spark: SparkSession, location: str) -> DataFrame:
    """Return yearly sales with a running total and the cumulative moving average price."""
    return trends.running_sales_yearly(open_star(spark, location))


def moving_average_price(spark: SparkSession, location: str) -> DataFrame:
    """Return the yearly average price and its cumulative moving average."""
    return trends.moving_average_price(open_star(spark, location))


def product_vs_average(spark: SparkSession, location: str) -> DataFrame:
    """Compare each product's yearly sales with its average."""
    return trends.product_vs_average(open_star(spark, location))


def product_year_over_year(spark: SparkSession, location: str) -> DataFrame:
    """Compare each product's yearly sales with its average and its previous year with sales."""
    return trends.product_year_over_year(open_star(spark, location))


def product_month_over_month(spark: SparkSession, location: str) -> DataFrame:
    """Compare each product's monthly sales with its average and its previous month with sales."""
    return trends.product_month_over_month(open_star(spark, location))


def product_cost_ranges(spark: SparkSession, location: str) -> DataFrame:
    """Return each current product with its cost range."""
    return products.product_cost_ranges(open_star(spark, location))


def cost_range_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count current products per cost range."""
    return products.cost_range_counts(open_star(spark, location))


def top_products_by_market(spark: SparkSession, location: str) -> DataFrame:
    """Return the top five product names by revenue for each year and country."""
    return products.top_products_by_market(open_star(spark, location))


def margin_by_version(spark: SparkSession, location: str) -> DataFrame:
    """Compute yearly gross margin per product, using the cost in effect on each order date."""
    silver = open_layers(spark, location).silver
    return products.margin_by_version(silver[SALES], silver[PRODUCTS])


def product_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Return product pairs that are frequently ordered together, with their lift."""
    return products.product_pairs(open_layers(spark, location).bronze[SALES])


def customer_segment_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count VIP, Regular and New customers."""
    return customers.customer_segment_counts(open_star(spark, location))


def segment_sales_mix(
    spark: SparkSession, location: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Aggregate sales by customer segment, age group and product segment."""
    return customers.segment_sales_mix(open_star(spark, location, as_of), as_of)


def customer_revenue_concentration(spark: SparkSession, location: str) -> DataFrame:
    """Rank customers with positive revenue and compute their cumulative revenue share."""
    return customers.customer_revenue_concentration(open_star(spark, location))


def customer_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts defined by first order month."""
    return customers.customer_cohorts(open_star(spark, location))


def customer_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group customer ids that are linked by shared customer numbers."""
    return customers.customer_identity_groups(
        open_layers(spark, location).bronze[CUSTOMERS]
    )


def open_order_backlog(
    spark: SparkSession, location: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the daily backlog of unshipped orders per category."""
    return orders.open_order_backlog(open_star(spark, location, as_of), as_of)


def sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how each delta batch in ``folder`` changes monthly sales, including past months."""
    extract_names = (SALES, *(batch[SALES] for batch in DELTA_BATCHES))
    base_sales, *batches = (
        silver_sales(read_extract(spark, folder, name)) for name in extract_names
    )
    return orders.sales_restatements(base_sales, batches)


def approx_active_customers(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish monthly sketches, and estimate customers and orders per month, year and overall."""
    activity = estimates.monthly_activity(open_layers(spark, location).silver[SALES])
    return estimates.active_customers(
        _publish_table(estimates.MONTHLY_ACTIVITY_TABLE, activity, warehouse)
    )


def approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per month."""
    return estimates.order_value_quantiles(open_layers(spark, location).silver[SALES])


def approx_best_sellers(spark: SparkSession, location: str) -> DataFrame:
    """Return products that appear on at least one percent of a year's order lines."""
    return estimates.best_sellers(open_layers(spark, location).silver[SALES])


def _publish_table(
    name: str, rows: DataFrame, warehouse: Warehouse | None
) -> DataFrame:
    gold = (warehouse or Warehouse.scratch(rows.sparkSession)).gold
    gold.replace(name, rows)
    return gold[name]
