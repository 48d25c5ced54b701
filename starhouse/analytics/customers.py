"""Customer analytics: segmentation, revenue concentration, cohorts and identity resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from starhouse.analytics import bands
from starhouse.analytics.reports import LIFESPAN
from starhouse.analytics.trends import SALES_MEASURES
from starhouse.functions.dates import month_diff, year_diff
from starhouse.functions.sql import with_columns, literal, aliased_columns
from starhouse.model.star import StarSchema
from starhouse.operators.components import connected_components
from starhouse.operators.joins import join_lookups
from starhouse.operators.ordering import rank_with_running_sum
from starhouse.operators.summaries import aggregate_by_group
from starhouse.runtime import stage

_SEGMENT_EXPR = bands.customer_segment(LIFESPAN, "sum(sales_amount)")


def customer_segment_counts(star: StarSchema) -> DataFrame:
    """Count customers per spending segment, based on all sales including undated ones."""
    sales = _get_customer_monthly_sales(star, dated=False)
    segmented = sales.groupBy("customer_key").agg(
        *aliased_columns(customer_segment=_SEGMENT_EXPR)
    )
    return aggregate_by_group(
        segmented, "customer_segment", total_customers="count(customer_key)"
    )


def segment_sales_mix(star: StarSchema, as_of: date) -> DataFrame:
    """Aggregate sales by customer segment, age group and product segment.

    As in the reports, segments are derived from all dated sales. The output only includes sales
    that match both a customer and a product.
    """
    keys = ["customer_key", "product_key"]
    age_expr = year_diff("birthdate", literal(as_of))
    sales = star.with_any_keys().sales(
        *keys,
        "birthdate",
        "order_date",
        dated=True,
        summed=["sales_amount", "quantity"],
    )
    sum_exprs = {"sales_amount": "sum(sales_amount)", "quantity": "sum(quantity)"}
    purchases = stage(
        sales.groupBy(*keys, *aliased_columns(age_group=bands.age_group(age_expr))).agg(
            *aliased_columns(
                **sum_exprs, first_day="min(order_date)", last_day="max(order_date)"
            )
        )
    )
    product_segments = purchases.groupBy("product_key").agg(
        *aliased_columns(product_segments=bands.product_segment("sum(sales_amount)"))
    )
    # One row per customer and product segment keeps the window partitions below small.
    segment_totals = (
        join_lookups(
            purchases.filter("customer_key IS NOT NULL"),
            ("product_key", product_segments),
        )
        .groupBy("customer_key", "age_group", "product_segments")
        .agg(
            *aliased_columns(
                **sum_exprs, first_day="min(first_day)", last_day="max(last_day)"
            )
        )
    )
    window = "OVER (PARTITION BY customer_key)"
    lifespan_expr = month_diff(f"min(first_day) {window}", f"max(last_day) {window}")
    enriched = with_columns(
        segment_totals, lifespan=lifespan_expr, spent=f"sum(sales_amount) {window}"
    )
    segment_cols = aliased_columns(
        customer_segment=bands.customer_segment("lifespan", "spent")
    )
    matched = enriched.filter("product_segments IS NOT NULL")
    return matched.groupBy(*segment_cols, "age_group", "product_segments").agg(
        *aliased_columns(**SALES_MEASURES)
    )


def customer_revenue_concentration(star: StarSchema) -> DataFrame:
    """Rank customers with positive revenue and compute their cumulative revenue share."""
    sales = star.sales("customer_key", summed=["sales_amount"])
    revenue = sales.groupBy("customer_key").agg(
        *aliased_columns(total_revenue="sum(sales_amount)")
    )
    ranked, grand_total = rank_with_running_sum(
        revenue.filter("customer_key IS NOT NULL AND total_revenue > 0"),
        [desc("total_revenue"), "customer_key"],
        amount="total_revenue",
        rank="revenue_rank",
        running="running_revenue",
    )
    return with_columns(
        ranked, running_share=f"try_divide(running_revenue, {grand_total}L)"
    )


def customer_cohorts(star: StarSchema) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts defined by first order month."""
    sales = _get_customer_monthly_sales(star, dated=True)
    active_months = (
        sales.filter("customer_key IS NOT NULL")
        .groupBy("customer_key", *aliased_columns(active_month="order_date"))
        .agg(*aliased_columns(spent="sum(sales_amount)"))
    )
    months_since_expr = month_diff("cohort_month", "active_month")
    cohort_activity = (
        with_columns(
            active_months,
            cohort_month="min(active_month) OVER (PARTITION BY customer_key)",
        )
        .groupBy("cohort_month", *aliased_columns(months_since=months_since_expr))
        .agg(*aliased_columns(active_customers="count(*)", total_sales="sum(spent)"))
    )
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohorts = with_columns(
        cohort_activity,
        cohort_size="max(active_customers) OVER (PARTITION BY cohort_month)",
    )
    return cohorts.selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "total_sales",
    )


def customer_identity_groups(raw_customers: DataFrame) -> DataFrame:
    """Group raw customer ids into connected components linked by shared customer numbers.

    Each id gets an edge only to the smallest id with the same customer number, so the edge count
    stays linear in the number of records however many ids share a number.
    """
    with_id = raw_customers.filter("cst_id IS NOT NULL")
    key_id_pairs = with_id.filter("trim(cst_key) != ''").select("cst_key", "cst_id")
    shared_keys = (
        key_id_pairs.groupBy("cst_key")
        .agg(*aliased_columns(first_id="min(cst_id)", last_id="max(cst_id)"))
        .filter("first_id < last_id")
        .drop("last_id")
    )
    edges = join_lookups(key_id_pairs, ("cst_key", shared_keys)).select(
        "cst_id", "first_id"
    )
    components = connected_components(edges).toDF("cst_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        *aliased_columns(group_size="count(*)")
    )
    groups = join_lookups(components, ("group_id", group_sizes))
    all_customers = with_id.select("cst_id").distinct().join(groups, "cst_id", "left")
    return with_columns(
        all_customers,
        group_id="coalesce(group_id, cst_id)",
        group_size="coalesce(group_size, 1)",
    )


def _get_customer_monthly_sales(star: StarSchema, dated: bool) -> DataFrame:
    return star.with_any_keys().sales(
        "customer_key",
        "order_date",
        dated=dated,
        grain="month",
        summed=["sales_amount"],
    )
