"""Test that approximate aggregates stay within their error bounds of the exact results."""

from __future__ import annotations

from collections import defaultdict

import pytest

from starhouse.analytics import estimates, queries
from starhouse.model.queries import silver_sales


@pytest.fixture(scope="module", params=["larger_sample", "odd", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def dated_lines(spark, folder):
    return silver_sales(spark, folder).filter("sls_order_dt IS NOT NULL").collect()


def test_approx_customer_and_order_counts_are_within_five_percent(
    spark, folder, dated_lines
):
    lines_by_period = defaultdict(list, {("all", None): []})
    for line in dated_lines:
        month = line.sls_order_dt.replace(day=1)
        for period in (
            ("month", month),
            ("year", month.replace(month=1)),
            ("all", None),
        ):
            lines_by_period[period].append(line)
    actual_rows = queries.approx_active_customers(spark, folder).collect()
    assert len(actual_rows) == len(lines_by_period)
    for row in actual_rows:
        lines = lines_by_period[row.grain, row.period_start]
        customers = {line.sls_cust_id for line in lines} - {None}
        orders = {line.sls_ord_num for line in lines} - {None}
        assert row.line_count == len(lines)
        assert row.approx_customers == pytest.approx(len(customers), rel=0.05)
        assert row.approx_orders == pytest.approx(len(orders), rel=0.05)


def test_monthly_sketch_size_is_bounded(spark):
    sales_df = spark.range(500_000).selectExpr(
        "DATE '2024-01-05' AS sls_order_dt",
        "id AS sls_cust_id",
        "string(NULL) AS sls_ord_num",
    )
    activity_df = estimates.monthly_activity(sales_df)
    assert len(activity_df.first().customers) < 20_000
    overall = estimates.active_customers(activity_df).filter("grain = 'all'").first()
    assert overall.approx_customers == pytest.approx(500_000, rel=0.05)
    assert overall.approx_orders == 0


def test_quantiles_are_order_values_within_half_percent_rank_error(
    spark, folder, dated_lines
):
    lines_by_order = defaultdict(list)
    order_values_by_month = defaultdict(list)
    for line in dated_lines:
        if None not in (line.sls_ord_num, line.sls_sales):
            lines_by_order[line.sls_ord_num].append(line)
    for lines in lines_by_order.values():
        month = min(line.sls_order_dt for line in lines).replace(day=1)
        order_values_by_month[month].append(sum(line.sls_sales for line in lines))
    actual_rows = queries.approx_order_value_quantiles(spark, folder).collect()
    assert len(actual_rows) == len(order_values_by_month)
    for row in actual_rows:
        values = order_values_by_month[row.order_month]
        assert row.order_count == len(values)
        for name, quantile in estimates.QUANTILES.items():
            assert row[name] in values
            assert sum(value < row[name] for value in values) <= (
                quantile + 0.005
            ) * len(values)
            assert sum(value <= row[name] for value in values) >= (
                quantile - 0.005
            ) * len(values)
