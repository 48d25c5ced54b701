"""Monthly forecasts from a linear trend with month-of-year seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starhouse.functions.dates import month_index
from starhouse.functions.sql import with_columns, aliased_columns
from starhouse.model.star import StarSchema
from starhouse.runtime import stage_with_metrics

# Separating trend from seasonality requires two observations of every calendar month.
MIN_HISTORY_MONTHS = 24


def category_sales_forecast(star: StarSchema, horizon: int = 12) -> DataFrame:
    """Forecast each category's sales for the ``horizon`` months after the last order.

    All categories share one date range, and months without sales are zero-filled. The least-squares
    fit has a closed form: centre time and sales on their month-of-year means, then fit a single
    slope. This allows every category to be fitted with the same two windows.
    """
    sales_df = star.sales(
        "category", "order_date", dated=True, grain="month", summed=["sales_amount"]
    )
    by_month = sales_df.groupBy(
        "category", *aliased_columns(t=month_index("order_date"))
    )
    monthly_df, bounds = stage_with_metrics(
        by_month.agg(*aliased_columns(sales="sum(sales_amount)")),
        first="nvl(min(t), 0)",
        last="nvl(max(t), 0)",
    )
    first_month = bounds["first"]
    last_month = bounds["last"]
    forecast_months = (
        horizon if last_month - first_month + 1 >= MIN_HISTORY_MONTHS else 0
    )

    month_spine = (
        f"explode(sequence({first_month}, {last_month + forecast_months})) AS t"
    )
    zeros_df = (
        monthly_df.select("category")
        .distinct()
        .selectExpr("category", month_spine, "0L AS sales")
    )
    series_df = (
        monthly_df.union(zeros_df)
        .groupBy("category", "t")
        .agg(*aliased_columns(sales="double(sum(sales))"))
    )

    def mask_future(expr: str) -> str:
        return f"if(t <= {last_month}, {expr}, NULL)"

    season_window = "OVER (PARTITION BY category, t % 12)"
    category_window = "OVER (PARTITION BY category)"
    centred_df = with_columns(
        series_df,
        level=f"avg({mask_future('sales')}) {season_window}",
        offset=f"t - avg({mask_future('t')}) {season_window}",
    )
    sum_xy, sum_xx = (
        f"sum({mask_future(term)}) {category_window}"
        for term in ("offset * sales", "offset * offset")
    )
    fitted_df = with_columns(
        centred_df, forecast_sales=f"level + offset * try_divide({sum_xy}, {sum_xx})"
    )
    return fitted_df.filter(f"t > {last_month}").selectExpr(
        "category",
        "make_date(t div 12, t % 12 + 1, 1) AS forecast_month",
        "forecast_sales",
    )
