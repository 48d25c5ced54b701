"""Test scratch storage and concurrent Spark actions."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from starhouse.runtime import run_in_parallel, new_scratch_path, scratch_scope, stage
from starhouse.sources import files
from starhouse.sources.warehouse import Warehouse


def test_scratch_path_uses_configured_checkpoint_dir():
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=None
    )
    assert new_scratch_path(session, "x").startswith("hdfs:///shared/x_")


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "x")


def test_scratch_scope_deletes_only_files_staged_by_it_and_its_threads(spark):
    def stage_file():
        return stage(spark.range(1, numPartitions=1)).inputFiles()[0]

    unscoped_path = stage_file()
    with scratch_scope(spark):
        scoped_paths = run_in_parallel(spark, [stage_file, stage_file])
        with scratch_scope(spark):
            nested_path = stage_file()
        assert [files.exists(spark, path) for path in (*scoped_paths, nested_path)] == [
            True,
            True,
            False,
        ]
    assert [files.exists(spark, path) for path in (*scoped_paths, unscoped_path)] == [
        False,
        False,
        True,
    ]


def test_scratch_warehouse_is_dropped_on_scope_exit(spark):
    with scratch_scope(spark):
        warehouse = Warehouse.scratch(spark)
        warehouse.gold.replace("t", spark.range(1))
    assert not spark.catalog.databaseExists(warehouse.gold.schema)
    assert not files.exists(spark, warehouse.root)


def test_run_in_parallel_waits_for_all_tasks_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
