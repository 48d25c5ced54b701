"""Spark session utilities shared by all jobs: scratch space, staging and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from threading import Lock
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starhouse.functions.sql import aliased_columns
from starhouse.sources import files

T = TypeVar("T")

MAX_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# Performance tuning only; correctness does not depend on these settings.
RECOMMENDED_SETTINGS = {
    # Let each task write to its output partitions concurrently instead of sorting by partition.
    MAX_CONCURRENT_WRITERS_CONF: "100",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs and micro-batches repeat the same stages, so cache and share the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_current_scratch_scope: ContextVar[ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)

_active_unsorted_writes: Counter[SparkSession] = Counter()
_unsorted_writes_lock = Lock()


def session_builder() -> SparkSession.Builder:
    """Return a builder with the recommended settings. The cluster sets master and resources."""
    return SparkSession.builder.appName("starhouse").config(map=RECOMMENDED_SETTINGS)


def get_max_concurrent_writers(spark: SparkSession) -> int:
    """Return how many partitions a task can write concurrently within ``unsorted_writes``."""
    return int(spark.conf.get(MAX_CONCURRENT_WRITERS_CONF)) or int(
        RECOMMENDED_SETTINGS[MAX_CONCURRENT_WRITERS_CONF]
    )


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers, unless the session already uses them.

    By default, a task buffers and sorts all its rows before writing. The override is
    reference-counted, so the setting is restored when the last overlapping context exits.
    """
    with _unsorted_writes_lock:
        if (
            is_overridden := spark in _active_unsorted_writes
            or int(spark.conf.get(MAX_CONCURRENT_WRITERS_CONF)) == 0
        ):
            spark.conf.set(
                MAX_CONCURRENT_WRITERS_CONF,
                RECOMMENDED_SETTINGS[MAX_CONCURRENT_WRITERS_CONF],
            )
            _active_unsorted_writes[spark] += 1
    try:
        yield
    finally:
        if is_overridden:
            with _unsorted_writes_lock:
                _active_unsorted_writes[spark] -= 1
                if not _active_unsorted_writes[spark]:
                    del _active_unsorted_writes[spark]
                    spark.conf.set(MAX_CONCURRENT_WRITERS_CONF, "0")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder below the shared location that ``spark.checkpoint.dir`` points to."""
    path = new_persistent_path(spark, prefix)
    register_cleanup(lambda: files.remove(spark, path))
    return path


def new_persistent_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that outlives all scopes, for files new executors must fetch."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{prefix}_{uuid.uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starhouse-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created within this context.

    Consume the scope's DataFrames before it exits. Directories created outside any scope are kept.
    """
    with ExitStack() as stack:
        stack.callback(_current_scratch_scope.reset, _current_scratch_scope.set(stack))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register ``callback`` to run when the current scratch scope exits; a no-op without one."""
    if scope := _current_scratch_scope.get():
        scope.callback(callback)


def stage(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet in shared scratch space and read the result back.

    The result survives executor loss, truncates the lineage and has accurate size statistics,
    which Spark needs to choose a join strategy.
    """
    spark = rows.sparkSession
    staging_path = new_scratch_path(spark, "stage")
    rows.write.parquet(staging_path)
    return spark.read.schema(rows.schema).parquet(staging_path)


def stage_with_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    staged_df = stage(rows.observe(observation, *aliased_columns(**metrics)))
    return staged_df, observation.get


def run_in_parallel(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    All tasks run to completion before the first exception, if any, is raised.
    """
    tasks = list(tasks)
    if len(tasks) < 2:
        return [task() for task in tasks]
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of Python tuples, such as audit records."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
