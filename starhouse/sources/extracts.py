"""Typed Parquet extract readers and the lazy table mapping used to read every layer."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starhouse.sources.schemas import BRONZE_SCHEMAS, EXTRACT_SCHEMAS, to_ddl

Tables = Mapping[str, DataFrame]


class LazyTables(Mapping[str, DataFrame]):
    """Mapping that builds each DataFrame on first access, so jobs read only the inputs they need."""

    def __init__(self, names: Collection[str], build: Callable[[str], DataFrame]):
        self._names = names
        self._build = cache(build)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return self._build(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_extract(spark: SparkSession, extract_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<extract_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(to_ddl(EXTRACT_SCHEMAS[name])).parquet(
        f"{extract_dir}/{name}.parquet"
    )


def read_extracts(spark: SparkSession, extract_dir: str) -> Tables:
    """Lazily read the six bronze tables from an extract directory."""
    return LazyTables(
        BRONZE_SCHEMAS, lambda name: read_extract(spark, extract_dir, name)
    )
