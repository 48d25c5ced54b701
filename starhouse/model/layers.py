"""Read access to the bronze, silver and gold layers at a given location."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from starhouse.model.silver import build_silver_tables
from starhouse.model.star import DerivedStarSchema, StarSchema, StoredStarSchema
from starhouse.sources.extracts import LazyTables, Tables, read_extracts
from starhouse.sources.schemas import (
    BRONZE_SCHEMAS,
    SILVER_SCHEMAS,
    drop_metadata_columns,
)
from starhouse.sources.warehouse import Warehouse

# Default as-of date for queries. Ages, recency and future-date checks use an explicit date rather
# than the system clock so that reruns are reproducible.
REPORTING_DATE = date(2025, 2, 1)


@dataclass(frozen=True)
class Layers:
    """The bronze tables, silver tables and star schema of a dataset."""

    bronze: Tables
    silver: Tables
    star: StarSchema

    @classmethod
    def derive(cls, bronze: Tables, as_of: date) -> Layers:
        """Create layers that are computed lazily from the bronze tables."""
        silver = build_silver_tables(bronze, as_of)
        return cls(bronze, silver, DerivedStarSchema(silver))

    @classmethod
    def stored_in(cls, warehouse: Warehouse) -> Layers:
        """Create layers backed by the tables of a loaded warehouse."""
        bronze = LazyTables(
            BRONZE_SCHEMAS, lambda name: drop_metadata_columns(warehouse.bronze[name])
        )
        silver = LazyTables(
            SILVER_SCHEMAS, lambda name: drop_metadata_columns(warehouse.silver[name])
        )
        return cls(bronze, silver, StoredStarSchema(warehouse.gold))


def open_layers(
    spark: SparkSession, location: str, as_of: date = REPORTING_DATE
) -> Layers:
    """Open ``location`` as a loaded warehouse, falling back to a directory of raw extracts."""
    if Warehouse.is_at(spark, location):
        return Layers.stored_in(Warehouse(spark, location))
    return Layers.derive(read_extracts(spark, location), as_of)


def open_star(
    spark: SparkSession, location: str, as_of: date = REPORTING_DATE
) -> StarSchema:
    """Open the star schema of a loaded warehouse or a directory of raw extracts."""
    return open_layers(spark, location, as_of).star
