"""Full refreshes of the bronze, silver and gold layers, and an entry point that runs all three.

Tables within a layer load in parallel. If one fails, the others finish, the error is recorded and
raised, and the failed table keeps its previous contents. Rerunning with the same ``run_id`` loads
only the remaining tables; a new or omitted ID reloads everything.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starhouse.analytics import reports
from starhouse.functions.dates import date_from_int
from starhouse.functions.sql import with_columns, literal
from starhouse.model import gold
from starhouse.model.layers import Layers
from starhouse.model.silver import build_silver_tables
from starhouse.model.star import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    DerivedStarSchema,
    StoredStarSchema,
)
from starhouse.plans import histories
from starhouse.plans.audit import audited_batch, has_started, new_run_id, utc_now
from starhouse.quality.suites import run_gold_suite, run_silver_suite
from starhouse.runtime import run_in_parallel, scratch_scope
from starhouse.sources import feeds
from starhouse.sources.extracts import Tables, read_extracts
from starhouse.sources.layout import write_by_month
from starhouse.sources.schemas import (
    BRONZE_SCHEMAS,
    LOAD_TIME_COLUMN,
    SALES,
    STORED_SILVER_SCHEMAS,
    Schema,
    conform_to_schema,
)
from starhouse.sources.warehouse import Layer, Snapshot, Warehouse

REJECTED_LINES = "rejected_lines"
RETIRED_KEYS = "retired_keys"

RAW_ORDER_DATE_EXPR = date_from_int("sls_order_dt")


@dataclass(frozen=True)
class RefreshResult:
    """The audit run ID and the silver and gold quality check results of a full refresh."""

    run_id: str
    silver_checks: DataFrame
    gold_checks: DataFrame


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    as_of: date,
    *,
    reset: bool = False,
    run_id: str | None = None,
    typed: bool = False,
    sales_by_month: bool = False,
) -> RefreshResult:
    """Load the six text feeds through bronze, silver and gold, build both reports and run checks.

    Existing objects are dropped only if ``reset`` is set, and only on a run's first attempt. Set
    ``typed`` if the source directory contains Parquet extracts instead of text feeds. For
    ``sales_by_month``, see ``load_silver``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run_id = run_id or new_run_id()
    if reset and not has_started(warehouse, run_id):
        warehouse.reset()
    if typed:
        load_bronze_extracts(
            warehouse, read_extracts(spark, source_dir), run_id, sales_by_month
        )
    else:
        load_bronze(warehouse, source_dir, run_id)
    load_silver(warehouse, as_of, run_id=run_id, sales_by_month=sales_by_month)
    load_gold(warehouse, as_of, run_id, sales_by_month)
    layers = Layers.stored_in(warehouse)
    suites = [
        partial(run_silver_suite, layers, warehouse, as_of),
        partial(run_gold_suite, layers.star, warehouse),
    ]
    with scratch_scope(spark):
        return RefreshResult(run_id, *run_in_parallel(spark, suites))


def create_missing_tables(layer: Layer, schemas: Mapping[str, Schema]) -> None:
    """Create any missing tables from their schemas, so they are readable even if a load fails."""
    run_in_parallel(
        layer.spark,
        [partial(layer.define, *table_spec) for table_spec in schemas.items()],
    )


def add_load_timestamp(df: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Append the load timestamp column, defaulting to the current UTC time."""
    return with_columns(df, **{LOAD_TIME_COLUMN: literal(load_time or utc_now())})


def load_bronze(
    warehouse: Warehouse, source_dir: str, run_id: str | None = None
) -> dict[str, int]:
    """Overwrite the bronze tables from ``source_dir/<table>`` and return row counts by table.

    Each file is read once. Malformed lines are written to the control layer with their rejection
    reason, and the ``rejected_lines`` view combines them across all feeds.
    """

    def load_table(name: str) -> int:
        lines_df = feeds.read_lines(warehouse.spark, f"{source_dir}/{name}")
        parsed_df = feeds.parse_lines(lines_df, BRONZE_SCHEMAS[name])
        accepted, rejected = warehouse.bronze.write_split(
            name, parsed_df, aside=feeds.IS_REJECTED_CONDITION
        )
        warehouse.control.publish(
            f"{name}_rejects", rejected.only(feeds.REJECT_COLUMNS)
        )
        warehouse.bronze.publish(name, accepted.only(BRONZE_SCHEMAS[name]))
        return accepted.rows_written

    with audited_batch(warehouse, "bronze", run_id) as batch:
        create_missing_tables(warehouse.bronze, BRONZE_SCHEMAS)
        batch.resume()
        batch.load({name: partial(load_table, name) for name in BRONZE_SCHEMAS})
        reject_queries = (
            f"SELECT '{name}' AS feed, * FROM {warehouse.control.full_name(f'{name}_rejects')}"
            for name in BRONZE_SCHEMAS
        )
        warehouse.control.publish_view(
            REJECTED_LINES, " UNION ALL ".join(reject_queries)
        )
    return batch.row_counts


def load_bronze_extracts(
    warehouse: Warehouse,
    extracts: Tables,
    run_id: str | None = None,
    sales_by_month: bool = False,
) -> dict[str, int]:
    """Overwrite the bronze tables from typed extracts and return row counts by table.

    For ``sales_by_month``, see ``load_silver``.
    """

    def load_table(name: str) -> int:
        df = conform_to_schema(extracts[name], BRONZE_SCHEMAS[name])
        if name != SALES or not sales_by_month:
            return warehouse.bronze.replace(name, df)
        snapshot = write_by_month(warehouse.bronze, name, df, RAW_ORDER_DATE_EXPR)
        warehouse.bronze.publish(name, snapshot)
        return snapshot.rows_written

    with audited_batch(warehouse, "bronze", run_id) as batch:
        create_missing_tables(warehouse.bronze, BRONZE_SCHEMAS)
        batch.resume()
        batch.load({name: partial(load_table, name) for name in BRONZE_SCHEMAS})
    return batch.row_counts


def load_silver(
    warehouse: Warehouse,
    as_of: date,
    raw_tables: Tables | None = None,
    run_id: str | None = None,
    sales_by_month: bool = False,
) -> dict[str, int]:
    """Overwrite the silver tables from ``raw_tables`` (default: bronze); return row counts by table.

    ``sales_by_month`` partitions the order lines by month, so that later merges rewrite only the
    affected partitions.
    """
    silver_tables = build_silver_tables(
        warehouse.bronze if raw_tables is None else raw_tables, as_of
    )
    load_time = utc_now()

    def load_table(name: str) -> int:
        df = conform_to_schema(
            add_load_timestamp(silver_tables[name], load_time),
            STORED_SILVER_SCHEMAS[name],
        )
        if name != SALES or not sales_by_month:
            return warehouse.silver.replace(name, df)
        snapshot = write_by_month(warehouse.silver, name, df, "sls_order_dt")
        warehouse.silver.publish(name, snapshot)
        return snapshot.rows_written

    with audited_batch(warehouse, "silver", run_id) as batch:
        create_missing_tables(warehouse.silver, STORED_SILVER_SCHEMAS)
        batch.resume()
        batch.load({name: partial(load_table, name) for name in silver_tables})
    return batch.row_counts


def load_gold(
    warehouse: Warehouse,
    as_of: date | None = None,
    run_id: str | None = None,
    sales_by_month: bool = False,
) -> dict[str, int]:
    """Publish the star schema from the silver layer, plus both reports if ``as_of`` is given.

    Surrogate keys can change between loads, so joining a stale fact table to new dimensions would
    silently give wrong results. All tables are therefore written before any is published, and a
    restart rewrites them all. ``sales_by_month`` prepares for incremental loads by partitioning
    the fact table by month and persisting the report histories.
    """
    silver = Layers.stored_in(warehouse).silver
    snapshots: dict[str, Snapshot] = {}
    written_tables: dict[str, DataFrame] = {}

    def write_table(name: str, build: Callable[[], DataFrame]) -> int:
        if name == FACT_SALES and sales_by_month:
            snapshots[name] = write_by_month(
                warehouse.gold, name, build(), "order_date"
            )
        else:
            snapshots[name] = warehouse.gold.write(name, build())
        written_tables[name] = snapshots[name].read(warehouse.spark)
        return snapshots[name].rows_written

    def build_fact() -> DataFrame:
        return gold.fact_sales(
            silver[SALES], written_tables[DIM_PRODUCTS], written_tables[DIM_CUSTOMERS]
        )

    def build_report(name: str) -> DataFrame:
        history = None
        if sales_by_month:
            totals = reports.HISTORIES[name](stored_star)
            history = histories.keep(
                warehouse, name, totals, written_tables[FACT_SALES]
            )
        return reports.REPORTS[name](stored_star, as_of, history)

    derived_star = DerivedStarSchema(silver)
    stored_star = StoredStarSchema(written_tables)
    steps = [
        {DIM_CUSTOMERS: derived_star.customers, DIM_PRODUCTS: derived_star.products},
        {FACT_SALES: build_fact},
    ]
    if as_of:
        steps.append({name: partial(build_report, name) for name in reports.REPORTS})
    with audited_batch(warehouse, "gold", run_id) as batch, scratch_scope(
        warehouse.spark
    ):
        for step in steps:
            batch.load(
                {
                    name: partial(write_table, name, build)
                    for name, build in step.items()
                }
            )
        for name, snapshot in snapshots.items():
            warehouse.gold.publish(name, snapshot)
        warehouse.control.drop(RETIRED_KEYS)
    return batch.row_counts
