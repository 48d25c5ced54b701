"""Time series analytics: totals per period, running totals and period-over-period comparisons.

Undated sales are excluded, and periods with no sales are not gap-filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starhouse.functions.dates import month_label, month_start, year_start
from starhouse.functions.numbers import int_mean, int_divide
from starhouse.functions.sql import with_columns, aliased_columns
from starhouse.model.star import StarSchema
from starhouse.operators.summaries import (
    cumulative_window,
    aggregate_by_period,
    compare_to_average,
    compare_to_previous,
)

SALES_MEASURES = {
    "total_sales": "sum(sales_amount)",
    "total_customers": "count(DISTINCT customer_key)",
    "total_quantity": "sum(quantity)",
}

AVG_PRICE_EXPR = int_divide("sum(price)", "sum(priced_lines)")

YEAR_EXPR = "year(order_date)"
MONTH_OF_YEAR_EXPR = "month(order_date)"


def sales_by_day(star: StarSchema) -> DataFrame:
    """Return total sales per order date."""
    sales = star.sales("order_date", dated=True, summed=["sales_amount"])
    return aggregate_by_period(
        sales, {"order_date": "order_date"}, total_sales="sum(sales_amount)"
    )


def sales_by_period(
    star: StarSchema, grain: str | None, **period_exprs: str
) -> DataFrame:
    """Return sales, distinct customers and units per period.

    ``period_exprs`` are SQL expressions over ``order_date`` and must be no finer than ``grain``.
    """
    sales = star.with_any_keys().sales(
        "order_date",
        "customer_key",
        dated=True,
        grain=grain,
        summed=["sales_amount", "quantity"],
    )
    return aggregate_by_period(sales, period_exprs, **SALES_MEASURES)


def sales_by_year_month(star: StarSchema) -> DataFrame:
    """Return monthly sales, distinct customers and units with year, month, start date and label."""
    return sales_by_period(star, "month", month_start="order_date").selectExpr(
        "year(month_start) AS order_year",
        "month(month_start) AS order_month",
        "month_start",
        f"{month_label('month_start')} AS month_label",
        *SALES_MEASURES,
    )


def new_customers_by_year(star: StarSchema) -> DataFrame:
    """Count customers by record creation year, with null dates sorted first."""
    period_exprs = {"create_year": year_start("create_date")}
    return aggregate_by_period(
        star.customers("create_date"), period_exprs, total_customer="count(*)"
    )


def running_sales_monthly(star: StarSchema) -> DataFrame:
    """Return monthly sales with an all-time running total."""
    running_total_expr = f"sum(total_sales) {cumulative_window('order_date')}"
    return with_columns(
        _aggregate_monthly_sales(star), running_total_sales=running_total_expr
    )


def running_sales_partitioned(
    star: StarSchema, reset_periods: tuple[str, ...] = ("month", "year")
) -> DataFrame:
    """Return monthly sales with a running total for each reset period (month, quarter or year)."""
    period_literals = ", ".join(f"'{period}'" for period in reset_periods)
    monthly_sales = _aggregate_monthly_sales(star).selectExpr(
        f"explode(array({period_literals})) AS reset_period", "*"
    )
    window = cumulative_window(
        "order_date", restart="reset_period, trunc(order_date, reset_period)"
    )
    return with_columns(monthly_sales, running_total_sales=f"sum(total_sales) {window}")


def running_sales_yearly(star: StarSchema) -> DataFrame:
    """Return yearly sales with a running total and the cumulative moving average price."""
    return _compute_yearly_running_metrics(star).drop("avg_price")


def moving_average_price(star: StarSchema) -> DataFrame:
    """Return the yearly average price and its cumulative moving average, both as integers."""
    return _compute_yearly_running_metrics(star).select(
        "order_date", "avg_price", "moving_average_price"
    )


def product_vs_average(star: StarSchema) -> DataFrame:
    """Compare each product name's yearly sales with its yearly average."""
    return _aggregate_product_sales_by_period(star, "year", YEAR_EXPR).orderBy(
        "product_name", "order_year"
    )


def product_year_over_year(star: StarSchema) -> DataFrame:
    """Compare each product name's yearly sales with its average and its previous year with sales."""
    return _compute_period_over_period(star, "year", YEAR_EXPR, "py")


def product_month_over_month(star: StarSchema) -> DataFrame:
    """Compare each product name's monthly sales with its average and its previous month with sales."""
    return _compute_period_over_period(star, "month", "order_date", "pm")


def _aggregate_monthly_sales(star: StarSchema) -> DataFrame:
    sales = star.sales("order_date", dated=True, summed=["sales_amount"])
    by_month = sales.groupBy(*aliased_columns(order_date=month_start("order_date")))
    return by_month.agg(*aliased_columns(total_sales="sum(sales_amount)"))


def _compute_yearly_running_metrics(star: StarSchema) -> DataFrame:
    sales = star.sales(
        "order_date", dated=True, summed=["sales_amount", "price", "priced_lines"]
    )
    yearly_sales = sales.groupBy(
        *aliased_columns(order_date=year_start("order_date"))
    ).agg(*aliased_columns(total_sales="sum(sales_amount)", avg_price=AVG_PRICE_EXPR))
    return with_columns(
        yearly_sales,
        running_total_sales=f"sum(total_sales) {cumulative_window('order_date')}",
        moving_average_price=int_mean("avg_price", cumulative_window("order_date")),
    )


def _aggregate_product_sales_by_period(
    star: StarSchema, grain: str, period_expr: str
) -> DataFrame:
    columns = ("order_date", "product_name")
    sales = star.sales(*columns, dated=True, grain=grain, summed=["sales_amount"])
    period_sales = sales.groupBy(
        *aliased_columns(**{f"order_{grain}": period_expr}), "product_name"
    ).agg(*aliased_columns(current_sales="sum(sales_amount)"))
    return compare_to_average(
        period_sales, "product_name", "current_sales", "avg_sales"
    )


def _compute_period_over_period(
    star: StarSchema, grain: str, period_expr: str, prefix: str
) -> DataFrame:
    period_sales = _aggregate_product_sales_by_period(star, grain, period_expr)
    period_col = f"order_{grain}"
    comparison = compare_to_previous(
        period_sales,
        "product_name",
        period_col,
        "current_sales",
        f"{prefix}_sales",
        prefix,
    )
    return comparison.orderBy("product_name", period_col)
