"""Entry points that run batch jobs on a folder of extracts and return the output or a summary.

Jobs write to the given ``warehouse``, or do a dry run in a new scratch warehouse if it is omitted.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from starhouse.functions.sql import aliased_columns
from starhouse.functions.text import NOT_AVAILABLE
from starhouse.model.gold import FACT_COLUMNS
from starhouse.model.layers import REPORTING_DATE, Layers, open_layers
from starhouse.model.silver import silver_sales
from starhouse.operators.summaries import union_with_label
from starhouse.plans import loads
from starhouse.quality import profiles
from starhouse.runtime import new_scratch_path
from starhouse.sources import feeds
from starhouse.sources.extracts import read_extract, read_extracts
from starhouse.sources.schemas import (
    BRONZE_SCHEMAS,
    CUSTOMER_DELTA,
    CUSTOMERS,
    DELTA_BATCHES,
    FEED_LINES,
    PRODUCT_DELTA,
    PRODUCTS,
    SALES,
    SALES_DELTA,
    drop_metadata_columns,
)
from starhouse.sources.warehouse import Warehouse

FEED_QUARANTINE = "feed_quarantine"


def read_feed(spark: SparkSession, folder: str, feed: str = PRODUCTS) -> DataFrame:
    """Parse one feed's files into typed, uncleansed rows, skipping malformed lines."""
    path = new_scratch_path(spark, "feed")
    lines_df = feeds.get_archived_lines(read_extract(spark, folder, FEED_LINES), feed)
    feeds.write_feed(lines_df, path, BRONZE_SCHEMAS[feed])
    return feeds.read_feed(spark, path, BRONZE_SCHEMAS[feed])


def feed_rejects(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate the archived feed files, and quarantine each line that cannot be loaded."""
    control = (warehouse or Warehouse.scratch(spark)).control
    control.replace(
        FEED_QUARANTINE, feeds.find_rejects(read_extract(spark, folder, FEED_LINES))
    )
    return control[FEED_QUARANTINE].drop("file_path")


def load_bronze(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load bronze from the feed files and return row, reject and null counts per table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    counts = {}
    for name in loads.load_bronze(warehouse, _unpack_feeds(spark, folder)):
        df = warehouse.bronze[name]
        counts[name] = df.agg(
            *aliased_columns(
                loaded_rows="count(*)", nulls=profiles.count_nulls_expr(df)
            )
        )
    reject_counts_df = (
        warehouse.control[loads.REJECTED_LINES]
        .groupBy(*aliased_columns(table_name="feed"))
        .count()
    )
    summary_df = union_with_label("table_name", counts).join(
        reject_counts_df, "table_name", "left"
    )
    return summary_df.selectExpr(
        "table_name",
        "loaded_rows",
        "nvl(count, 0) AS rejected_rows",
        "nulls AS null_values",
    )


def load_silver(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load silver and return source row, loaded row, null and n/a counts per table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    counts = {}
    for name in loads.load_silver(warehouse, as_of, read_extracts(spark, folder)):
        df = warehouse.silver[name]
        counts[name] = df.agg(
            *aliased_columns(
                loaded_rows="count(*)",
                null_values=profiles.count_nulls_expr(df),
                na_values=profiles.count_text_value_expr(df, NOT_AVAILABLE),
            )
        )
    source_counts_df = scan_table(spark, folder).withColumnRenamed(
        "row_count", "source_rows"
    )
    return source_counts_df.join(union_with_label("table_name", counts), "table_name")


def publish_gold(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load silver, publish the star schema and return column, row and null counts per gold table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    loads.load_silver(warehouse, as_of, read_extracts(spark, folder))
    counts = {}
    for name in loads.load_gold(warehouse):
        df = warehouse.gold[name]
        counts[name] = df.agg(
            *aliased_columns(
                column_count=str(len(df.columns)),
                row_count="count(*)",
                null_values=profiles.count_nulls_expr(df),
            )
        )
    return union_with_label("object_name", counts)


def scan_table(spark: SparkSession, location: str) -> DataFrame:
    """Return the row count of each bronze table."""
    bronze = open_layers(spark, location).bronze
    counts = {
        name: bronze[name].agg(*aliased_columns(row_count="count(*)"))
        for name in BRONZE_SCHEMAS
    }
    return union_with_label("table_name", counts)


def stamp_load(
    spark: SparkSession, location: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the silver customers with a load timestamp backdated to the start of ``as_of``."""
    customers_df = open_layers(spark, location).silver[CUSTOMERS]
    return loads.add_load_timestamp(customers_df, datetime.combine(as_of, time.min))


def full_refresh(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite only the silver sales table and return it without metadata columns."""
    warehouse = warehouse or Warehouse.scratch(spark)
    sales_df = silver_sales(read_extract(spark, folder, SALES))
    warehouse.silver.replace(SALES, loads.add_load_timestamp(sales_df))
    return drop_metadata_columns(warehouse.silver[SALES])


def _unpack_feeds(spark: SparkSession, folder: str) -> str:
    source_dir = new_scratch_path(spark, "feeds")
    feeds.unpack_archive(read_extract(spark, folder, FEED_LINES), source_dir)
    return source_dir
