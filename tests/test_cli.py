"""End-to-end CLI tests, from text feeds to reports and queries on the loaded warehouse."""

from __future__ import annotations

import pytest

from starhouse import cli
from starhouse.definitions import load_statement
from starhouse.registry import QUERIES
from starhouse.sources.schemas import SALES, drop_metadata_columns
from starhouse.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, assert_rows_equal, get_physical_plan

# A minimal batch of synthetic feed data.
FEEDS = {
    "crm_cust_info": "1,K1,Ann,Lee,S,F,2020-01-01",
    "crm_prd_info": "1,AB-CD-P,Tent,5,M,2020-01-01,",
    "crm_sales_details": "O1,P,1,20230105,20230106,20230110,20,2,10\ndamaged",
    "erp_cust_az12": "NASK1,1990-05-05,F",
    "erp_loc_a101": "K-1,DE",
    "erp_px_cat_g1v2": "AB_CD,Shelter,Tents,Yes",
}


def run(*args):
    return cli.main([str(arg) for arg in args])


def write_feeds(folder, lines):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "part.csv").write_text(f"header\n{lines}\n")
    return folder


@pytest.fixture(scope="module")
def loaded(spark, odd, tmp_path_factory):
    root = tmp_path_factory.mktemp("loaded")
    assert (
        run(
            "refresh",
            odd,
            root,
            "--typed",
            "--as-of",
            "2025-02-01",
            "--fail-on-findings",
        )
        == 1
    )
    return str(root)


def test_feeds_are_loaded_merged_streamed_and_reported(spark, tmp_path):
    source = tmp_path / "source"
    root = tmp_path / "shop"
    output = tmp_path / "output"
    for feed, lines in FEEDS.items():
        write_feeds(source / feed, lines)
    for _ in range(2):
        assert (
            run("refresh", source, root, "--as-of", "2025-02-01", "--fail-on-findings")
            == 0
        )
    report_sql = "SELECT customer_name, customer_age, total_sales FROM shop_gold.report_customers"
    assert_rows_equal(spark.sql(report_sql), [("Ann Lee", 35, 20)])
    rejected_df = spark.sql("SELECT feed, line_text FROM shop_control.rejected_lines")
    assert_rows_equal(rejected_df, [(SALES, "damaged")])
    assert (
        spark.table("shop_control.load_audit").select("run_id").distinct().count() == 2
    )

    sales_delta_dir = write_feeds(
        tmp_path / "next" / SALES, "O1,P,1,20230105,0,0,,3,10"
    )
    run("merge", "orders", sales_delta_dir, root, "--as-of", "2026-01-01")
    assert_rows_equal(spark.sql(report_sql), [("Ann Lee", 36, 30)])
    write_feeds(
        sales_delta_dir.with_name("crm_cust_info"), "0,K0,Bo,Ray,S,M,2025-01-01"
    )
    write_feeds(
        sales_delta_dir.with_name("crm_prd_info"), "2,AB-CD-P,Dome,6,M,2025-01-01,"
    )
    run("merge", "all", sales_delta_dir.parent, root)
    keys_sql = "SELECT customer_key, customer_id FROM shop_gold.dim_customers"
    assert_rows_equal(spark.sql(keys_sql), [(1, 1), (2, 0)])
    assert_rows_equal(
        spark.table("shop_gold.report_products").select("product_name"), [("Dome",)]
    )
    run(
        "stream",
        "ingest",
        write_feeds(tmp_path / "landing", "O2,P,1,20240105,0,0,,1,7"),
        root,
    )
    run("publish", root, "--as-of", "2030-01-01")
    assert_rows_equal(spark.sql(report_sql), [("Ann Lee", 40, 37)])
    run("query", "sales_by_year", root, "--output", output)
    assert_rows_equal(
        spark.read.parquet(str(output)), [(2023, 30, 1, 3), (2024, 7, 1, 1)]
    )


@pytest.mark.parametrize("name", ["fact_sales"])
def test_published_tables_match_reference_sql(spark, odd, loaded, name):
    assert_matches_sql(
        drop_metadata_columns(Warehouse(spark, loaded).gold[name]),
        load_statement(name),
        odd,
    )


@pytest.mark.parametrize(
    ("name", "layer", "table"),
    [
        ("approx_active_customers", "gold", "monthly_activity"),
        ("sales_quarantine", "control", "quarantined_sales"),
    ],
)
def test_query_persists_tables_only_with_store_flag(spark, loaded, name, layer, table):
    warehouse = Warehouse(spark, loaded)
    run("query", name, loaded)
    assert table not in warehouse.layers[layer]
    run("query", name, loaded, "--store")
    assert not warehouse.layers[layer][table].isEmpty()
    warehouse.layers[layer].drop(table)
    warehouse.silver.drop("trusted_sales")


def test_stored_fact_query_skips_unused_dimension_joins(spark, loaded):
    plan = get_physical_plan(QUERIES["sales_by_day"](spark, loaded))
    assert "Join" not in plan
    assert "PushedFilters: [IsNotNull(order_date)]" in plan
    assert "ReadSchema: struct<order_date:date,sales_amount:bigint>" in plan


def test_list_command_prints_every_query(capsys):
    assert run("list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
