"""Test warehouse tables: overwrites, appends, maintenance, write failures and catalog recovery."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from starhouse.quality.profiles import table_inventory
from starhouse.runtime import MAX_CONCURRENT_WRITERS_CONF, create_literal_df
from starhouse.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, with_failing_column

SCHEMA = "id int, day string, part int"
ROWS = [(1, " 2020-02-29", 1), (2, "n/a", 1), (None, None, 2), (4, "2021-02-29", 3)]


@pytest.fixture(params=[None, "part"], ids=["plain", "partitioned"])
def layer(request, spark, warehouse):
    warehouse.silver.replace(
        "t", create_literal_df(spark, ROWS, SCHEMA), partition_by=request.param
    )
    return warehouse.silver


def reopen_with_empty_catalog(warehouse):
    """Reopen the warehouse root under a new schema prefix to simulate an empty catalog."""
    return Warehouse(
        warehouse.spark, warehouse.root, prefix=f"again_{warehouse.gold.schema}_"
    )


def test_replace_can_read_from_target_table(spark, layer):
    original_df = layer["t"]
    assert (
        layer.replace(
            "t", original_df.filter("id > 1"), layer.snapshot("t").partition_by
        )
        == 2
    )
    assert_rows_equal(spark.sql(f"SELECT id FROM {layer.full_name('t')}"), [(2,), (4,)])


def test_failed_write_leaves_table_unchanged(layer):
    with pytest.raises(Exception, match="made-up fault"):
        layer.replace("t", with_failing_column(layer["t"], "day"))
    assert_rows_equal(layer["t"], ROWS)


def test_reopening_restores_missing_catalog_entries(spark, warehouse, layer):
    layer.publish_view("a_view", f"SELECT id FROM {layer.full_name('t')} WHERE id = 4")
    spark.sql(f"DROP VIEW {layer.full_name('a_view')}")
    spark.sql(f"DROP TABLE {layer.full_name('t')}")
    assert_rows_equal(Warehouse(spark, warehouse.root).silver["a_view"], [(4,)])


def test_append_resolves_columns_by_name(spark, warehouse):
    warehouse.silver.append("t", create_literal_df(spark, [(1, 2)], "a int, b int"))
    warehouse.silver.append("t", create_literal_df(spark, [(4, 3)], "b int, a int"))
    assert_rows_equal(
        reopen_with_empty_catalog(warehouse).silver["t"], [(1, 2), (3, 4)]
    )


def test_reset_drops_objects_but_keeps_data_files_and_control_tables(
    spark, warehouse, tmp_path
):
    for layer in (warehouse.silver, warehouse.control):
        layer.replace("t", spark.range(3))
    warehouse.gold.publish_view("v", f"SELECT * FROM {warehouse.silver.full_name('t')}")
    assert list(Warehouse(spark, warehouse.root).silver) == ["t"]
    data_files = set(tmp_path.rglob("*.parquet"))

    warehouse.reset()
    for instance in (warehouse, reopen_with_empty_catalog(warehouse)):
        assert [list(layer) for layer in instance.layers.values()] == [
            [],
            [],
            [],
            ["t"],
        ]
    assert set(tmp_path.rglob("*.parquet")) == data_files


def test_only_superseded_folders_are_reported_as_unused(spark, warehouse):
    warehouse.silver.replace("t", spark.range(3))
    original_location = warehouse.silver.snapshot("t").location
    accepted, rejected = warehouse.silver.write_split(
        "t", spark.range(3), aside="id = 0"
    )
    assert (accepted.rows_written, rejected.rows_written) == (2, 1)
    warehouse.control.publish("aside", rejected)
    warehouse.silver.replace("t", spark.range(5))
    assert warehouse.unused_folders() == [original_location]


def test_warehouses_with_different_roots_cannot_share_schemas(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "a" / "twin"))
    with pytest.raises(ValueError, match="twin_bronze is stored in"):
        Warehouse(spark, str(tmp_path / "b" / "twin"))


def test_inventory_lists_data_layer_tables_and_views(spark, warehouse):
    warehouse.bronze.define("unloaded", {"a": "int", "b": "date"})
    warehouse.gold.publish_view("numbers", "SELECT * FROM range(4)")
    warehouse.control.replace("not_data", spark.range(1))
    expected = [
        ("bronze", "unloaded", "table", 2, 0),
        ("gold", "numbers", "view", 1, 4),
    ]
    assert_rows_equal(table_inventory(warehouse), expected)


def test_write_split_avoids_sort_with_default_session_conf(
    spark, warehouse, monkeypatch
):
    session = spark.newSession()
    plans = []
    original_write = DataFrameWriter.parquet
    session.conf.set(MAX_CONCURRENT_WRITERS_CONF, "0")
    source_sql = "SELECT id, id % 2 AS side FROM range(9)"
    warehouse.silver.replace("sided", spark.sql(source_sql), partition_by="side")

    def record_insert_plan(writer, path, **options):
        table = warehouse.silver.full_name("sided")
        plans.append(
            session.sql(f"EXPLAIN INSERT INTO {table} {source_sql}").first()[0]
        )
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_insert_plan)
    accepted, rejected = warehouse.silver.write_split(
        "t", session.range(0, 5, 1, 1), aside="id % 2 = 1"
    )
    assert plans and not any("Sort" in plan for plan in plans)
    assert_rows_equal(accepted.read(spark), [(0,), (2,), (4,)])
    assert_rows_equal(rejected.read(spark), [(1,), (3,)])
    assert session.conf.get(MAX_CONCURRENT_WRITERS_CONF) == "0"
