"""Reconcile order line counts and revenue across layers to explain differences in totals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starhouse.functions.dates import date_from_int, month_start
from starhouse.functions.sql import with_columns, aliased_columns
from starhouse.model.layers import Layers
from starhouse.model.silver import REPAIRED_AMOUNT_EXPR, REPAIRED_PRICE_EXPR
from starhouse.sources.schemas import SALES

_COUNT_COLUMNS = ("source_lines", "repaired_lines", "fact_lines", "orphan_lines")
_SUM_COLUMNS = ("bronze_sales", "silver_sales", "gold_sales")


def reconcile_sales(layers: Layers) -> DataFrame:
    """Return line counts and revenue by order month and layer; undated lines get a null month.

    Repairs change revenue between bronze and silver. Join fan-out from duplicate dimension rows
    adds lines and revenue in gold. Layers are aggregated independently, which also exposes stale data.
    """
    is_unchanged = (
        f"sls_sales <=> {REPAIRED_AMOUNT_EXPR} AND sls_price <=> {REPAIRED_PRICE_EXPR}"
    )
    bronze_by_date = layers.bronze[SALES].groupBy(
        *aliased_columns(order_date="sls_order_dt")
    )
    bronze_df = bronze_by_date.agg(
        *aliased_columns(
            source_lines="count(*)",
            repaired_lines=f"count_if(NOT ({is_unchanged}))",
            bronze_sales="sum(sls_sales)",
        )
    )
    silver_by_date = layers.silver[SALES].groupBy(
        *aliased_columns(order_date="sls_order_dt")
    )
    silver_df = silver_by_date.agg(*aliased_columns(silver_sales="sum(sls_sales)"))
    star = layers.star.with_any_keys()
    fact_df = star.sales("order_date", "sales_amount", "customer_key", "product_key")
    gold_df = fact_df.groupBy("order_date").agg(
        *aliased_columns(
            fact_lines="count(*)",
            orphan_lines="count_if(customer_key IS NULL OR product_key IS NULL)",
            gold_sales="sum(sales_amount)",
        )
    )
    daily_df = (
        with_columns(bronze_df, order_date=date_from_int("order_date"))
        .unionByName(silver_df, allowMissingColumns=True)
        .unionByName(gold_df, allowMissingColumns=True)
    )
    return daily_df.groupBy(
        *aliased_columns(order_month=month_start("order_date"))
    ).agg(
        *aliased_columns(
            **{name: f"coalesce(sum({name}), 0)" for name in _COUNT_COLUMNS}
        ),
        *aliased_columns(**{name: f"sum({name})" for name in _SUM_COLUMNS}),
    )
