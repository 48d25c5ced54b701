"""Queries that backfill a streaming job from a directory of extracts and return its target table.

Each job runs in a scratch warehouse. An extract with many files is streamed in place. Any other
extract is split into batches, and the job is stopped and resumed between them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starhouse.model.layers import open_star
from starhouse.model.star import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from starhouse.runtime import run_in_parallel, new_scratch_path
from starhouse.sources.extracts import read_extract
from starhouse.sources.feeds import get_archived_lines
from starhouse.sources.schemas import (
    CUSTOMERS,
    FEED_LINES,
    SALES,
    drop_metadata_columns,
)
from starhouse.sources.warehouse import Warehouse
from starhouse.streaming import backfill, jobs


def stream_sales_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the silver order lines, validated, cleansed and appended as their text files land."""
    warehouse = Warehouse.scratch(spark)
    lines_df = get_archived_lines(read_extract(spark, folder, FEED_LINES), SALES)
    job = partial(jobs.ingest_sales, warehouse)
    backfill.backfill_lines(job, lines_df, SALES, new_scratch_path(spark, "landing"))
    return drop_metadata_columns(warehouse.silver[SALES])


def stream_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dimensions, then load the sales fact table incrementally and return it."""
    warehouse = Warehouse.scratch(spark)
    star = open_star(spark, folder)
    dimension_loads = [
        lambda: warehouse.gold.replace(DIM_CUSTOMERS, star.customers()),
        lambda: warehouse.gold.replace(DIM_PRODUCTS, star.products()),
    ]
    run_in_parallel(spark, dimension_loads)
    _backfill(spark, folder, SALES, partial(jobs.extend_fact, warehouse))
    return drop_metadata_columns(warehouse.gold[FACT_SALES])


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily line count, sales and quantity, including all late-arriving order lines."""
    warehouse = Warehouse.scratch(spark)
    _backfill(spark, folder, SALES, partial(jobs.track_daily_sales, warehouse))
    return warehouse.gold[jobs.DAILY_SALES]


def stream_latest_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest cleansed record per customer from out-of-order CRM records."""
    warehouse = Warehouse.scratch(spark)
    _backfill(spark, folder, CUSTOMERS, partial(jobs.track_latest_customers, warehouse))
    return warehouse.silver[jobs.LATEST_CUSTOMERS]


def stream_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's total sales, lifespan and segment, updated as order lines arrive."""
    warehouse = Warehouse.scratch(spark)
    _backfill(spark, folder, SALES, partial(jobs.track_customer_segments, warehouse))
    return warehouse.gold[jobs.CUSTOMER_SEGMENTS]


def _backfill(
    spark: SparkSession, folder: str, table: str, job: backfill.JobFactory
) -> None:
    history_df = read_extract(spark, folder, table)
    if len(history_df.inputFiles()) >= backfill.MIN_BACKFILL_BATCHES:
        backfill.backfill_in_place(spark, job, f"{folder}/{table}.parquet", table)
    else:
        backfill.backfill_rows(
            job, history_df, table, new_scratch_path(spark, "landing")
        )
