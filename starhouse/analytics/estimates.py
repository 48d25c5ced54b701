"""Distinct counts, quantiles and heavy hitters over the cleansed order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from starhouse.functions.dates import month_start, year_start
from starhouse.functions.sql import aliased_columns

MONTHLY_ACTIVITY_TABLE = "monthly_activity"

# 2^14 registers give a standard error below 1% in about 16 KB per sketch.
SKETCH_PRECISION = 14

# The quantile rank error is at most 1 / QUANTILE_ACCURACY of a month's order count.
QUANTILE_ACCURACY = 10000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_activity(sales: DataFrame) -> DataFrame:
    """Return one bounded-size row per month with a line count and customer and order HLL sketches."""
    by_month = sales.groupBy(*aliased_columns(month=month_start("sls_order_dt")))
    return by_month.agg(
        *aliased_columns(
            line_count="count(*)",
            customers=f"hll_sketch_agg(sls_cust_id, {SKETCH_PRECISION})",
            # The sketch ignores empty strings, so add a prefix to count empty order numbers too.
            orders=f"hll_sketch_agg('#' || sls_ord_num, {SKETCH_PRECISION})",
        )
    ).filter("month IS NOT NULL")


def active_customers(activity: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per month, per year and overall from monthly sketches."""
    measures = aliased_columns(
        line_count="coalesce(sum(line_count), 0)",
        approx_customers="hll_sketch_estimate(hll_union_agg(customers))",
        approx_orders="hll_sketch_estimate(hll_union_agg(orders))",
    )
    periods = activity.selectExpr(
        f"stack(2, 'month', month, 'year', {year_start('month')}) AS (grain, period_start)",
        "*",
    )
    overall = activity.agg(
        *aliased_columns(grain="'all'", period_start="date(NULL)"), *measures
    )
    return periods.groupBy("grain", "period_start").agg(*measures).unionByName(overall)


def order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate order value quantiles per month, dating each order by its earliest line."""
    orders = (
        sales.dropna(subset=["sls_ord_num", "sls_order_dt", "sls_sales"])
        .groupBy("sls_ord_num")
        .agg(
            *aliased_columns(
                value="sum(sls_sales)", order_month=month_start("min(sls_order_dt)")
            )
        )
    )
    probabilities = ", ".join(map(str, QUANTILES.values()))
    monthly_quantiles = orders.groupBy("order_month").agg(
        *aliased_columns(
            order_count="count(*)",
            found=f"percentile_approx(value, array({probabilities}), {QUANTILE_ACCURACY})",
        )
    )
    quantile_exprs = (
        f"found[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    )
    return monthly_quantiles.selectExpr("order_month", "order_count", *quantile_exprs)


def best_sellers(sales: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return products that appear on at least ``min_percent`` percent of a year's order lines.

    Partial aggregation before the shuffle makes exact counts affordable. The broadcast totals
    have only one row per year.
    """
    line_counts = (
        sales.dropna(subset=["sls_order_dt", "sls_prd_key"])
        .groupBy(
            *aliased_columns(
                order_year="year(sls_order_dt)", product_number="sls_prd_key"
            )
        )
        .agg(*aliased_columns(approx_lines="count(*)"))
    )
    yearly_totals = line_counts.groupBy("order_year").agg(
        *aliased_columns(year_lines="sum(approx_lines)")
    )
    counts_with_totals = line_counts.join(broadcast(yearly_totals), "order_year")
    return counts_with_totals.filter(
        f"approx_lines * 100 >= year_lines * {min_percent}"
    )
