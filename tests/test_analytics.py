"""Test analytics queries against hand-computed results. The shop data is synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from starhouse.analytics import queries
from tests.support import assert_rows_equal, collect_rows, write_extracts

PRODUCT_NAMES = ["Tent", "Stove", "Mug", "Lamp", "Cord", "Axe", "Unsold"]
UNKNOWN_ID = 99


def make_order_line(
    order, product_number, customer_id, order_date, quantity, price, shipped=0
):
    return (
        order,
        product_number,
        customer_id,
        order_date,
        shipped,
        0,
        None,
        quantity,
        price,
    )


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Ann spends exactly 5000 over 12 months. Tent sales total exactly 50000, stove sales 10000."""
    return write_extracts(
        tmp_path_factory.mktemp("shop"),
        crm_cust_info=[
            (1, "K1", "Ann", "Lee", "S", "F", "2020-01-01"),
            (2, "K2", "Bo", None, "M", "M", "2020-01-01"),
            (3, "K3", "Cy", "Roe", "S", "M", "2020-01-01"),
            (4, "K4", "Di", "Fox", "S", "F", "2020-01-01"),
        ],
        erp_cust_az12=[("K1", date(2005, 12, 31), "F"), ("K2", date(1975, 6, 1), "M")],
        crm_prd_info=[
            (n, f"AA-BB-{name}", name, 10 * n, "M", datetime(2019, 1, n), None)
            for n, name in enumerate(PRODUCT_NAMES, 1)
        ],
        erp_px_cat_g1v2=[("AA_BB", "Camp", "Gear", "No")],
        crm_sales_details=[
            make_order_line("O1", "Tent", 1, 20210131, 1, 4000),
            make_order_line("O2", "Stove", 1, 20220101, 2, 500),
            make_order_line("O3", "Tent", 2, 20230301, 2, 20000),
            make_order_line("O3", "Stove", 2, 20230301, 9, 1000),
            make_order_line("O4", "Tent", 2, 20240301, 1, 6000),
            make_order_line("O5", "Mug", 3, 20210501, 1, 7),
            make_order_line(None, "Lamp", 3, 20230601, 1, 7),
            make_order_line("O6", "Cord", UNKNOWN_ID, 20240710, 1, 7),
            make_order_line("O6", "Gone", UNKNOWN_ID, 20240710, 3, 4),
            make_order_line("O7", "Axe", 3, 0, 1, 7),
            make_order_line("O8", "Mug", 3, 20210502, 1, None),
        ],
    )


def test_year_over_year_skips_years_without_sales(spark, shop):
    yoy_df = queries.product_year_over_year(spark, shop)
    assert collect_rows(
        yoy_df.filter("product_name IS NULL OR product_name = 'Tent'")
    ) == [
        (2024, None, 12, 12, 0, "Avg", None, None, "No Change"),
        (2021, "Tent", 4000, 16666, -12666, "Below Avg", None, None, "No Change"),
        (2023, "Tent", 40000, 16666, 23334, "Above Avg", 4000, 36000, "Increase"),
        (2024, "Tent", 6000, 16666, -10666, "Below Avg", 40000, -34000, "Decrease"),
    ]


def test_moving_average_price_is_truncated_twice(spark, shop):
    """The exact means 2003.5, 500, 7002.33 and 2003.67 would average to 1251.75, 3168.6, 2877.4."""
    assert_rows_equal(
        queries.moving_average_price(spark, shop),
        [
            (date(2021, 1, 1), 2003, 2003),
            (date(2022, 1, 1), 500, 1251),
            (date(2023, 1, 1), 7002, 3168),
            (date(2024, 1, 1), 2003, 2877),
        ],
    )


def test_duplicate_dimension_rows_count_in_sums_and_both_truncated_means(
    spark, tmp_path
):
    """The yearly means are 7/4 and 11/4. Truncating only their average would give 2 instead of 1."""
    folder = write_extracts(
        tmp_path,
        crm_cust_info=[(1, "K1", *[None] * 5)],
        erp_loc_a101=[("K1", "DE")] * 3,
        crm_sales_details=[
            make_order_line("O1", "P", 1, 20200101, 1, 2),
            make_order_line("O2", "P", None, 20200101, 1, 1),
            make_order_line("O3", "P", 1, 20210101, 1, 3),
            make_order_line("O4", "P", None, 20210101, 1, 2),
            make_order_line("O5", "P", 1, 20210101, 1, None),
        ],
    )
    expected = [(date(2020, 1, 1), 7, 7, 1), (date(2021, 1, 1), 11, 18, 1)]
    assert_rows_equal(queries.running_sales_yearly(spark, folder), expected)


def test_kpi_summary_includes_undated_and_unmatched_lines(spark, shop):
    assert dict(queries.kpi_summary(spark, shop).collect()) == {
        "Total Sales": 60040,
        "Total Quantity": 23,
        "Average Price": 3153,
        "Total No. of Orders": 8,
        "Total No. of Products": 7,
        "Total No. of Customers": 4,
    }


def test_top_and_bottom_products_break_ties_by_name(spark, shop):
    expected_top = [
        ("Tent", 50000, 1),
        ("Stove", 10000, 2),
        (None, 12, 3),
        ("Axe", 7, 4),
        ("Cord", 7, 5),
    ]
    assert collect_rows(queries.top_products(spark, shop)) == expected_top
    expected_bottom = [("Axe", 7), ("Cord", 7), ("Lamp", 7), ("Mug", 7), (None, 12)]
    assert collect_rows(queries.bottom_products(spark, shop)) == expected_bottom


def test_backlog_counts_order_once_per_day_until_last_line_ships(spark, tmp_path):
    order_lines = [
        make_order_line("O1", "P", 1, 20250124, 1, 10, shipped=20250126),
        make_order_line("O1", "P", 1, 20250125, 1, 5, shipped=20250128),
        make_order_line("O2", "P", 1, 20250127, 1, 9, shipped=20250127),
        make_order_line(None, "P", 1, 20250131, 1, None),
        make_order_line("O1", "P", 1, 20250201, 1, 2, shipped=20250301),
        make_order_line("O3", "P", 1, 20250202, 1, 2),
    ]
    backlog_df = queries.open_order_backlog(
        spark, write_extracts(tmp_path, crm_sales_details=order_lines)
    )
    expected = [
        (None, date(2025, 1, 24), 1, 1, 10, 0),
        (None, date(2025, 1, 25), 1, 2, 15, 1),
        (None, date(2025, 1, 26), 1, 1, 5, 1),
        (None, date(2025, 1, 27), 1, 1, 5, 2),
        (None, date(2025, 1, 31), 0, 1, None, 0),
        (None, date(2025, 2, 1), 1, 2, 2, 1),
    ]
    assert_rows_equal(backlog_df, expected)


def test_order_date_change_moves_sales_between_months(spark, tmp_path):
    folder = write_extracts(
        tmp_path,
        crm_sales_details=[
            make_order_line("O1", "P", 1, 20240105, 1, 10),
            make_order_line(None, "P", 1, 0, 1, 1),
        ],
        crm_sales_delta=[
            make_order_line("O1", "P", 1, 20240205, 1, 12),
            make_order_line(None, "P", 1, 0, 1, 99),
        ],
        crm_sales_delta_3=[make_order_line("O2", "P", 1, 20240206, 1, 5)],
    )
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    undated_row = (None, 1, 1, 1, 0, 0, 0, 1)
    expected = [
        (1, january, 1, 0, 10, 0, 0, 10, 0),
        (1, february, 0, 1, 0, 0, 12, 0, 12),
        (2, february, 1, 1, 12, 0, 0, 0, 12),
        (3, february, 1, 2, 12, 5, 0, 0, 17),
        *((batch_number, *undated_row) for batch_number in (1, 2, 3)),
    ]
    assert_rows_equal(queries.sales_restatements(spark, folder), expected)
