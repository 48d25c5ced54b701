"""Streaming job definitions. They share their cleansing and modelling rules with the batch loads.

Call ``start`` to run a job continuously, or ``drain`` from a scheduler. Checkpoints are stored in
the warehouse, so a restarted job resumes where it stopped, and starts over after a warehouse reset.

No job sets a watermark. Orders can arrive more than a year late and must still be counted, so state
is never evicted. It holds one row per day or per customer, partially aggregated before the shuffle.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starhouse.analytics.bands import customer_segment
from starhouse.functions.dates import month_diff
from starhouse.functions.sql import with_columns, aliased_columns
from starhouse.model.gold import fact_sales
from starhouse.model.silver import silver_customers, silver_sales
from starhouse.model.star import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from starhouse.plans.loads import add_load_timestamp
from starhouse.plans.merges import keeps_raw_rows
from starhouse.runtime import scratch_scope
from starhouse.sources import feeds
from starhouse.sources.schemas import BRONZE_SCHEMAS, SALES, to_ddl
from starhouse.sources.warehouse import Warehouse
from starhouse.streaming import sinks

STREAM_REJECTS = "streamed_sales_rejects"
DAILY_SALES = "daily_sales"
LATEST_CUSTOMERS = "latest_customers"
CUSTOMER_SEGMENTS = "customer_segments"

# Daily state has only a few thousand keys, so a few partitions suffice at any input volume.
DAILY_STATE_PARTITIONS = 4

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_job_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamingJob:
    """A configured streaming query that is ready to start.

    The number of state partitions is fixed permanently on the first start. It is
    ``state_partitions`` if set, otherwise the session's number of shuffle partitions.
    """

    spark: SparkSession
    writer: DataStreamWriter
    state_partitions: int | None = None

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with a Spark trigger, such as ``processingTime="5 minutes"``."""
        with _job_start_lock:
            original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
            # There is no per-query option for this; a query copies the session config on start.
            self.spark.conf.set(
                _SHUFFLE_PARTITIONS_CONF, self.state_partitions or original_partitions
            )
            try:
                return self.writer.trigger(**trigger).start()
            finally:
                self.spark.conf.set(_SHUFFLE_PARTITIONS_CONF, original_partitions)

    def drain(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


def stream_rows(
    spark: SparkSession, folder: str, table: str, **options: str | int
) -> DataFrame:
    """Stream raw rows of ``table`` from Parquet files, passing ``options`` to the file source."""
    reader = spark.readStream.schema(to_ddl(BRONZE_SCHEMAS[table]))
    return reader.options(recursiveFileLookup=True, **options).parquet(folder)


def ingest_sales(warehouse: Warehouse, lines: DataFrame) -> StreamingJob:
    """Parse text ``lines``, append them to bronze and silver sales, and quarantine malformed ones."""
    parsed_df = feeds.parse_lines(lines, BRONZE_SCHEMAS[SALES])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted, rejected = warehouse.bronze.write_split(
            SALES, batch_df, feeds.IS_REJECTED_CONDITION
        )
        accepted = accepted.only(BRONZE_SCHEMAS[SALES])
        rejected = rejected.only(feeds.REJECT_COLUMNS)
        cleansed_df = add_load_timestamp(silver_sales(accepted.read(warehouse.spark)))
        sinks.publish_batch(warehouse.control, STREAM_REJECTS, rejected, batch_id)
        if keeps_raw_rows(warehouse, SALES):
            sinks.publish_batch(warehouse.bronze, SALES, accepted, batch_id)
        sinks.append_batch(warehouse.silver, SALES, cleansed_df, batch_id)

    return _create_job(warehouse, SALES, parsed_df, "append", write_batch)


def extend_fact(warehouse: Warehouse, raw_sales: DataFrame) -> StreamingJob:
    """Append order lines to the fact table, looking up keys in the published gold dimensions.

    Each micro-batch uses the batch join logic, which retains its size checks and skew handling.
    """
    gold = warehouse.gold

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            fact_df = fact_sales(batch_df, gold[DIM_PRODUCTS], gold[DIM_CUSTOMERS])
            sinks.append_batch(gold, FACT_SALES, fact_df, batch_id)

    return _create_job(
        warehouse, FACT_SALES, silver_sales(raw_sales), "append", write_batch
    )


def track_daily_sales(warehouse: Warehouse, raw_sales: DataFrame) -> StreamingJob:
    """Maintain line count, sales and quantity per order date. One row per day keeps it small."""
    sales_by_date = silver_sales(raw_sales).groupBy(
        *aliased_columns(order_date="sls_order_dt")
    )
    totals_df = sales_by_date.agg(
        *aliased_columns(
            line_count="count(*)",
            total_sales="sum(sls_sales)",
            total_quantity="sum(sls_quantity)",
        )
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.gold.replace(DAILY_SALES, batch_df.filter("order_date IS NOT NULL"))

    return _create_job(
        warehouse,
        DAILY_SALES,
        totals_df,
        "complete",
        write_batch,
        DAILY_STATE_PARTITIONS,
    )


def track_latest_customers(
    warehouse: Warehouse, raw_customers: DataFrame
) -> StreamingJob:
    """Upsert each customer's latest cleansed record by date, regardless of arrival order."""
    write_batch = partial(
        sinks.upsert_batch, warehouse.silver, LATEST_CUSTOMERS, "cst_id"
    )
    return _create_job(
        warehouse,
        LATEST_CUSTOMERS,
        silver_customers(raw_customers),
        "update",
        write_batch,
    )


def track_customer_segments(warehouse: Warehouse, raw_sales: DataFrame) -> StreamingJob:
    """Maintain each customer's total sales, lifespan and segment from their dated order lines."""
    customer_totals_df = (
        silver_sales(raw_sales)
        .dropna(subset=["sls_cust_id", "sls_order_dt"])
        .groupBy(*aliased_columns(customer_id="sls_cust_id"))
        .agg(
            *aliased_columns(
                total_sales="sum(sls_sales)",
                first_order_date="min(sls_order_dt)",
                last_order_date="max(sls_order_dt)",
            )
        )
    )
    lifespan = month_diff("first_order_date", "last_order_date")
    segments_df = with_columns(
        customer_totals_df,
        customer_lifespan=lifespan,
        customer_segment=customer_segment(lifespan, "total_sales"),
    )
    write_batch = partial(
        sinks.upsert_batch, warehouse.gold, CUSTOMER_SEGMENTS, "customer_id"
    )
    return _create_job(warehouse, CUSTOMER_SEGMENTS, segments_df, "update", write_batch)


def _create_job(
    warehouse: Warehouse,
    target: str,
    df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    state_partitions: int | None = None,
) -> StreamingJob:
    writer = df.writeStream.option("checkpointLocation", warehouse.checkpoint(target))
    return StreamingJob(
        df.sparkSession,
        writer.outputMode(output_mode).foreachBatch(write_batch),
        state_partitions,
    )
