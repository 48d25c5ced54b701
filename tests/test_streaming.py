"""Test stream crash recovery, restarts and writes to existing tables, using synthetic feed data."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from starhouse.definitions import load_statement
from starhouse.model.layers import open_star
from starhouse.plans import loads
from starhouse.runtime import create_literal_df
from starhouse.sources.extracts import read_extract
from starhouse.sources.schemas import CUSTOMERS, SALES, drop_metadata_columns
from starhouse.sources.warehouse import Layer
from starhouse.streaming import jobs, queries, sinks
from tests.support import assert_matches_sql, assert_rows_equal, make_raw_df

JOBS = {
    "fact_sales": (jobs.extend_fact, SALES, "gold", "fact_sales"),
    "daily_sales": (jobs.track_daily_sales, SALES, "gold", jobs.DAILY_SALES),
    "customer_segments": (
        jobs.track_customer_segments,
        SALES,
        "gold",
        jobs.CUSTOMER_SEGMENTS,
    ),
    "latest_customers": (
        jobs.track_latest_customers,
        CUSTOMERS,
        "silver",
        jobs.LATEST_CUSTOMERS,
    ),
}


def crash_and_restart_stream(create_job, monkeypatch):
    """Fail after publishing a batch but before the checkpoint commit, then restart to replay it."""
    original_publish = Layer.publish

    def publish_and_crash(*args):
        original_publish(*args)
        raise RuntimeError("made-up fault")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(Layer, "publish", publish_and_crash)
        create_job().drain()
    create_job().drain()


@pytest.mark.parametrize("name", JOBS)
def test_batch_replay_is_idempotent(spark, warehouse, odd, tmp_path, monkeypatch, name):
    job_factory, feed, layer, table = JOBS[name]
    if job_factory is jobs.extend_fact:
        star = open_star(spark, odd)
        warehouse.gold.replace("dim_customers", star.customers())
        warehouse.gold.replace("dim_products", star.products())
    rows = read_extract(spark, odd, feed).collect()
    landing_dir = str(tmp_path / "landing")

    def create_job():
        return job_factory(warehouse, jobs.stream_rows(spark, landing_dir, feed))

    make_raw_df(spark, feed, rows[20:]).write.parquet(f"{landing_dir}/first")
    create_job().drain()
    make_raw_df(spark, feed, rows[:20]).write.parquet(f"{landing_dir}/second")
    crash_and_restart_stream(create_job, monkeypatch)
    actual_df = drop_metadata_columns(warehouse.layers[layer][table])
    assert_matches_sql(actual_df, load_statement(f"stream_{name}"), odd)


@pytest.mark.parametrize("name", ["customer_segments", "latest_customers"])
def test_no_customers_are_lost_after_warehouse_reset(
    spark, warehouse, odd, tmp_path, name
):
    job_factory, feed, layer, table = JOBS[name]
    rows = read_extract(spark, odd, feed).collect()
    landing_dir = str(tmp_path / "landing")
    make_raw_df(spark, feed, rows[2:]).write.parquet(f"{landing_dir}/first")
    job_factory(warehouse, jobs.stream_rows(spark, landing_dir, feed)).drain()
    warehouse.reset()
    make_raw_df(spark, feed, rows[:2]).write.parquet(f"{landing_dir}/second")
    job_factory(warehouse, jobs.stream_rows(spark, landing_dir, feed)).drain()
    assert_matches_sql(
        warehouse.layers[layer][table], load_statement(f"stream_{name}"), odd
    )


def test_upsert_raises_if_target_table_is_missing(spark, warehouse):
    with pytest.raises(ValueError, match="t_rows is gone"):
        sinks.upsert_batch(warehouse.gold, "t", "id", spark.range(1), batch_id=3)


def test_append_compacts_batches_and_remains_idempotent(spark, warehouse):
    for batch_id in (0, 1, 2, 2, 3, 4, 4, 5, 6):
        batch_df = spark.range(batch_id, batch_id + 1)
        sinks.append_batch(warehouse.gold, "t", batch_df, batch_id, fold_after=2)
    assert_rows_equal(
        warehouse.gold["t"], [(0, 3), (1, 3), (2, 3), (3, 3), (4, 5), (5, 5), (6, 6)]
    )


def test_multi_file_history_is_streamed_in_place(spark, odd, tmp_path):
    read_extract(spark, odd, SALES).repartition(6).write.parquet(
        f"{tmp_path}/{SALES}.parquet"
    )
    daily_sales_df = queries.stream_daily_sales(spark, str(tmp_path))
    assert_matches_sql(daily_sales_df, load_statement("stream_daily_sales"), odd)


def test_upsert_compaction_keeps_latest_rows(spark, warehouse):
    for batch_id in (0, 1, 2, 2, 3):
        changes_df = create_literal_df(
            spark, [(-1, batch_id), (batch_id, None)], "k int, v int"
        )
        sinks.upsert_batch(warehouse.gold, "t", "k", changes_df, batch_id, fold_after=2)
    assert_rows_equal(
        warehouse.gold["t"], [(-1, 3), (0, None), (1, None), (2, None), (3, None)]
    )
    assert len(warehouse.gold.snapshot("t_rows").partitions) == 2


def test_append_rejects_earlier_batch_id_after_checkpoint_loss(spark, warehouse):
    sinks.append_batch(warehouse.gold, "t", spark.range(1), 5)
    with pytest.raises(ValueError, match="checkpoint"):
        sinks.append_batch(warehouse.gold, "t", spark.range(1), 0)


def test_daily_sales_limits_state_partitions_and_preserves_session_conf(
    spark, warehouse, odd, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    read_extract(spark, odd, SALES).write.parquet(landing_dir)
    job = jobs.track_daily_sales(warehouse, jobs.stream_rows(spark, landing_dir, SALES))
    query = job.start(availableNow=True)
    query.awaitTermination()
    (state_operator,) = query.lastProgress["stateOperators"]
    assert state_operator["numShufflePartitions"] == jobs.DAILY_STATE_PARTITIONS
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
