"""Test layer loads and merges: audit logging, failures, restarts and reruns."""

from __future__ import annotations

import pytest
from starhouse.model import gold
from starhouse.model.layers import REPORTING_DATE
from starhouse.model.silver import silver_customers, silver_sales
from starhouse.plans import loads, queries
from starhouse.sources.extracts import read_extracts
from starhouse.sources.schemas import (
    BRONZE_SCHEMAS,
    CUSTOMER_DELTA,
    CUSTOMERS,
    PRODUCT_DELTA,
    PRODUCTS,
    SALES,
    SALES_DELTA,
)
from starhouse.streaming.sinks import append_batch
from tests.support import with_failing_column


def test_dimensions_are_not_published_when_fact_load_fails(
    spark, warehouse, odd, monkeypatch
):
    loads.load_silver(warehouse, REPORTING_DATE, read_extracts(spark, odd))
    snapshots_before = {
        name: warehouse.gold.snapshot(name) for name in loads.load_gold(warehouse)
    }
    original_fact_sales = gold.fact_sales
    monkeypatch.setattr(
        gold,
        "fact_sales",
        lambda *tables: with_failing_column(
            original_fact_sales(*tables), "order_number"
        ),
    )
    with pytest.raises(Exception, match="made-up fault"):
        loads.load_gold(warehouse)
    assert {
        name: warehouse.gold.snapshot(name) for name in warehouse.gold
    } == snapshots_before


def append_as_streaming_batch(warehouse, raw_df):
    append_batch(
        warehouse.silver,
        SALES,
        loads.add_load_timestamp(silver_sales(raw_df)),
        batch_id=0,
    )
