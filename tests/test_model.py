"""Test silver-layer cleansing and the star schema against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from starhouse.model import silver
from starhouse.model.layers import Layers, open_star
from starhouse.model.star import StoredStarSchema
from starhouse.runtime import stage
from starhouse.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SILVER_SCHEMAS,
)
from tests.support import assert_rows_equal, make_raw_df, collect_rows

AS_OF = date(2025, 2, 1)
BIRTHDATE = date(1990, 1, 1)

# Maps raw (amount, quantity, price) to the expected (amount, price) after repair.
REPAIR_CASES = {
    (20, 2, 10): (20, 10),
    (None, 2, 10): (20, 10),
    (-20, 2, 10): (20, 10),
    (25, 2, 10): (20, 10),
    (25, 2, None): (25, 12),
    (20, 2, -10): (20, 10),
    (30, 2, -10): (20, 15),
    (20, 2, 0): (0, 10),
    (20, 0, None): (20, None),
    (None, 2, None): (None, None),
    (-20, 2, None): (None, -10),
    (20, None, 10): (20, 10),
    (1, 3, -(2**31)): (3 * 2**31, 0),
}


@pytest.fixture(scope="module")
def layers(spark):
    first_start = datetime(2019, 3, 1)
    second_start = datetime(2020, 3, 1, 8)
    tables = {
        CUSTOMERS: [
            (20, "K2", " Bo ", "Old", "S", "F", "2019-01-01"),
            (20, "K2", " Bo ", None, " m", None, " 2020-01-01"),
            (10, "K1", "Ann", "Lee", "S", "M", "n/a"),
            (30, None, "Cy", "Ng", "x", "x", None),
            (None, "K1", "No", "Id", "S", "F", "2024-01-01"),
        ],
        DEMOGRAPHICS: [
            ("NASK1", date(2025, 2, 2), "F"),
            ("K2", BIRTHDATE, " female"),
            (None, BIRTHDATE, "M"),
        ],
        LOCATIONS: [("K-1", " "), ("K-2", "usa"), ("K2", " Peru ")],
        CATEGORIES: [("AB_CD", "Shelter", "Tents", "Yes")],
        PRODUCTS: [
            (1, "AB-CD-XY-1", "Old tent", 5, "M ", first_start, datetime(2001, 1, 1)),
            (2, "AB-CD-XY-1", "Tent", None, "r", second_start, second_start),
            (3, "ZZ-ZZ-Q", "Mug", -4, None, first_start, None),
        ],
        SALES: [
            ("O1", "XY-1", 10, 20190401, 0, 20190230, 20, 2, 10),
            ("O2", "Q", 20, 20210101, 0, 0, 5, 1, 5),
            ("O3", "q", 99, 0, 0, 0, 7, 1, 7),
        ],
    }
    bronze = {name: make_raw_df(spark, name, rows) for name, rows in tables.items()}
    return Layers.derive(bronze, AS_OF)


def test_amounts_and_prices_are_repaired_from_raw_values(spark):
    raw_df = make_raw_df(
        spark,
        SALES,
        [("O", "P", 1, 0, 0, 0, *raw_values) for raw_values in REPAIR_CASES],
    )
    repaired_df = silver.silver_sales(raw_df).select("sls_sales", "sls_price")
    assert collect_rows(repaired_df) == list(REPAIR_CASES.values())


def test_silver_tables_match_declared_schemas(layers):
    for name, schema in SILVER_SCHEMAS.items():
        assert layers.silver[name].dtypes == list(schema.items())


def test_product_version_ends_day_before_next_version_starts(layers):
    assert_rows_equal(
        layers.silver[PRODUCTS],
        [
            (
                1,
                "AB_CD",
                "XY-1",
                "Old tent",
                5,
                "Mountain",
                date(2019, 3, 1),
                date(2020, 2, 29),
            ),
            (2, "AB_CD", "XY-1", "Tent", 0, "Road", date(2020, 3, 1), None),
            (3, "ZZ_ZZ", "Q", "Mug", -4, "n/a", date(2019, 3, 1), None),
        ],
    )


def test_same_product_number_in_two_categories_is_versioned_separately(spark):
    versions = [
        (1, "AA-AA-P", "a", 1, "M", datetime(2020, 1, 1), None),
        (2, "BB-BB-P", "b", 1, "M", datetime(2021, 1, 1), None),
    ]
    products_df = silver.silver_products(make_raw_df(spark, PRODUCTS, versions))
    assert_rows_equal(
        products_df.select("prd_key", "prd_end_dt"), [("P", None), ("P", None)]
    )


def test_duplicate_erp_join_key_fans_out_customer_rows(layers):
    create_date = date(2020, 1, 1)
    assert_rows_equal(
        layers.star.customers(),
        [
            (1, 10, "K1", "Ann", "Lee", "n/a", "Single", "Male", None, None),
            (
                2,
                20,
                "K2",
                "Bo",
                None,
                "Peru",
                "Married",
                "Female",
                BIRTHDATE,
                create_date,
            ),
            (
                3,
                20,
                "K2",
                "Bo",
                None,
                "United States",
                "Married",
                "Female",
                BIRTHDATE,
                create_date,
            ),
            (4, 30, None, "Cy", "Ng", None, "n/a", "n/a", None, None),
        ],
    )


def test_product_dimension_contains_only_current_versions(layers):
    products_df = layers.star.products("product_key", "product_name", "category")
    assert_rows_equal(products_df, [(1, "Mug", None), (2, "Tent", "Shelter")])


def test_fact_keeps_orphan_rows_and_joins_current_product_version(layers):
    keys_df = layers.star.sales("order_number", "product_key", "customer_key")
    assert_rows_equal(
        keys_df, [("O1", 2, 1), ("O2", 1, 2), ("O2", 1, 3), ("O3", None, None)]
    )


@pytest.mark.parametrize(
    "columns", [["sales_amount"], ["country", "category", "order_date"]]
)
@pytest.mark.parametrize("dated", [False, True])
def test_derived_and_stored_star_schemas_return_same_sales(layers, columns, dated):
    derived_df = Layers.derive(layers.bronze, AS_OF).star.sales(*columns, dated=dated)
    stored_df = StoredStarSchema(layers.star.tables()).sales(*columns, dated=dated)
    assert derived_df.dtypes == stored_df.dtypes
    assert_rows_equal(derived_df, stored_df.collect())


@pytest.mark.parametrize("stored", [False, True])
def test_preaggregation_before_shuffle_join_preserves_sums(
    shuffling_spark, odd, stored
):
    star = open_star(shuffling_spark, odd)
    if stored:
        star = StoredStarSchema({name: stage(df) for name, df in star.tables().items()})
    group_columns = ("order_date", "country")
    detail_df = star.sales(*group_columns, "quantity", grain="year")
    preaggregated_df = star.sales(*group_columns, grain="year", summed=["quantity"])
    assert preaggregated_df.count() < detail_df.count() / 2
    assert_rows_equal(
        preaggregated_df.groupBy(*group_columns).sum(),
        detail_df.groupBy(*group_columns).sum().collect(),
    )
