"""A common read interface for the star schema, whether it is stored or derived on the fly."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame

from starhouse.functions.sql import with_columns
from starhouse.model import gold
from starhouse.model.gold import (
    CUSTOMER_COLUMNS,
    FACT_COLUMNS,
    PRODUCT_COLUMNS,
    Dimension,
)
from starhouse.operators.joins import Lookup, join_lookups
from starhouse.operators.ordering import add_unique_keys
from starhouse.runtime import run_in_parallel
from starhouse.sources.extracts import Tables
from starhouse.sources.schemas import SALES

DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
FACT_SALES = "fact_sales"

GRAINS = ("month", "quarter", "year")

DIMENSIONS = {DIM_PRODUCTS: gold.PRODUCT, DIM_CUSTOMERS: gold.CUSTOMER}


class StarSchema(ABC):
    """The fact table and its dimensions. Pass the columns to select, or none to select all."""

    # Whether the fact table may contain orphaned foreign keys with no matching dimension row.
    keys_can_dangle = True

    @abstractmethod
    def customers(self, *columns: str) -> DataFrame:
        """Return the customer dimension."""

    @abstractmethod
    def products(self, *columns: str) -> DataFrame:
        """Return the product dimension."""

    def sales(
        self,
        *columns: str,
        dated: bool = False,
        grain: str | None = None,
        summed: Sequence[str] = (),
    ) -> DataFrame:
        """Return fact rows with the requested fact and dimension columns.

        ``dated`` excludes rows with a null order date. ``summed`` adds measures, including those
        in ``gold.MEASURE_EXPRESSIONS``, that the caller will only sum. Equal rows may then be
        pre-aggregated, which avoids an expensive join and row duplication; sum the ``lines``
        measure to count them. A ``grain`` of month, quarter or year truncates each order date to
        the start of its period, so that more rows can be combined.
        """
        return self._sales((*columns, *summed) or FACT_COLUMNS, summed, dated, grain)

    @abstractmethod
    def _sales(
        self,
        columns: Sequence[str],
        summed: Sequence[str],
        dated: bool,
        grain: str | None,
    ) -> DataFrame:
        """Build the DataFrame returned by ``sales``."""

    def with_any_keys(self, dense_keys: Collection[str] = ()) -> StarSchema:
        """Return an equivalent star schema for queries that only count or group by surrogate keys.

        Keys may take arbitrary unique values, except for those listed in ``dense_keys``.
        """
        return self

    def tables(self) -> Tables:
        """Return the fact and dimension tables, keyed by their published names."""
        fact_df = self.sales()
        return {
            DIM_CUSTOMERS: self.customers(),
            DIM_PRODUCTS: self.products(),
            FACT_SALES: fact_df,
        }


class StoredStarSchema(StarSchema):
    """A star schema whose fact table stores surrogate keys. Dimensions are joined on demand."""

    def __init__(self, tables: Tables):
        self._tables = tables

    def customers(self, *columns: str) -> DataFrame:
        return self._tables[DIM_CUSTOMERS].selectExpr(*(columns or CUSTOMER_COLUMNS))

    def products(self, *columns: str) -> DataFrame:
        return self._tables[DIM_PRODUCTS].selectExpr(*(columns or PRODUCT_COLUMNS))

    def _sales(
        self,
        columns: Sequence[str],
        summed: Sequence[str],
        dated: bool,
        grain: str | None,
    ) -> DataFrame:
        lookups = []
        for read_dimension, (key, *attributes) in (
            (self.products, PRODUCT_COLUMNS),
            (self.customers, CUSTOMER_COLUMNS),
        ):
            if selected_attributes := [name for name in attributes if name in columns]:
                lookups.append((key, read_dimension(key, *selected_attributes)))
        required_columns = {*columns, *(key for key, _ in lookups)}
        fact_df = _apply_date_grain(
            self._tables[FACT_SALES], "order_date", dated, grain
        )
        return join_lookups(
            gold.select_fact_columns(fact_df, required_columns), *lookups, summed=summed
        ).selectExpr(*columns)


class DerivedStarSchema(StarSchema):
    """A star schema computed from silver tables.

    Dimension attributes are joined directly to order lines on the business key. Surrogate keys are
    generated only when requested, and a dimension is sorted only if it needs dense keys.
    """

    keys_can_dangle = False

    def __init__(
        self,
        silver: Tables,
        dense_keys: Collection[str] = (gold.PRODUCT.key, gold.CUSTOMER.key),
    ):
        self._silver = silver
        self._dense_keys = dense_keys
        self._keyed: dict[str, DataFrame] = {}

    def customers(self, *columns: str) -> DataFrame:
        columns = columns or CUSTOMER_COLUMNS
        return self._dimension(gold.CUSTOMER, columns).selectExpr(*columns)

    def products(self, *columns: str) -> DataFrame:
        columns = columns or PRODUCT_COLUMNS
        return self._dimension(gold.PRODUCT, columns).selectExpr(*columns)

    def _sales(
        self,
        columns: Sequence[str],
        summed: Sequence[str],
        dated: bool,
        grain: str | None,
    ) -> DataFrame:
        def build_lookup(dimension: Dimension) -> Lookup:
            return gold.build_dimension_lookup(
                dimension, self._dimension(dimension, columns), columns
            )

        sales_df = _apply_date_grain(self._silver[SALES], "sls_order_dt", dated, grain)
        tasks = [partial(build_lookup, dimension) for dimension in DIMENSIONS.values()]
        return gold.join_dimensions(
            sales_df, run_in_parallel(sales_df.sparkSession, tasks), columns, summed
        )

    def with_any_keys(self, dense_keys: Collection[str] = ()) -> StarSchema:
        return DerivedStarSchema(self._silver, dense_keys=dense_keys)

    def _dimension(self, dimension: Dimension, columns: Sequence[str]) -> DataFrame:
        key = dimension.key
        if key not in self._keyed:
            if key not in columns:
                return dimension.rows(self._silver)
            if key in self._dense_keys:
                self._keyed[key] = dimension.numbered(self._silver)
            else:
                self._keyed[key] = add_unique_keys(dimension.rows(self._silver), key)
        return self._keyed[key]


def _apply_date_grain(
    df: DataFrame, date_column: str, dated: bool, grain: str | None
) -> DataFrame:
    if dated:
        df = df.filter(f"{date_column} IS NOT NULL")
    if grain is None:
        return df
    if grain not in GRAINS:
        raise ValueError(f"The grain must be one of {', '.join(GRAINS)}, not {grain}")
    return with_columns(df, **{date_column: f"trunc({date_column}, '{grain}')"})
