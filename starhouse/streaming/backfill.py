"""Backfill a streaming job's target table and state from historical data."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starhouse.functions.sql import with_columns
from starhouse.operators.sizing import estimate_size_bytes
from starhouse.runtime import new_scratch_path
from starhouse.sources import feeds, files
from starhouse.sources.schemas import BRONZE_SCHEMAS, to_ddl
from starhouse.streaming.jobs import StreamingJob, stream_rows

JobFactory = Callable[[DataFrame], StreamingJob]

MIN_BACKFILL_BATCHES = 3
BATCH_BYTES = 64 * 1024**3
HISTORY_BYTES_PER_PARTITION = 128 * 1024**2


def backfill_in_place(
    spark: SparkSession,
    job_factory: JobFactory,
    folder: str,
    table: str,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Stream a directory of many Parquet files in place, in batches of about ``batch_bytes``."""
    history_df = spark.read.schema(to_ddl(BRONZE_SCHEMAS[table])).parquet(folder)
    max_bytes = max(
        1, min(batch_bytes, estimate_size_bytes(history_df) // MIN_BACKFILL_BATCHES)
    )
    _size_state_partitions(
        job_factory(stream_rows(spark, folder, table, maxBytesPerTrigger=max_bytes)),
        history_df,
    ).drain()


def backfill_rows(
    job_factory: JobFactory,
    history_df: DataFrame,
    table: str,
    landing_dir: str,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Replay the raw rows of ``history_df`` through a job reading Parquet from ``landing_dir``.

    Use this when the history is not already split across many files. Rows land in batches of about
    ``batch_bytes``. The job stops after each batch and resumes from its checkpoint for the next,
    just as it will for subsequent live files.
    """
    spark = history_df.sparkSession
    for index, batch_dir in enumerate(_split_into_batches(history_df, batch_bytes)):
        files.move(spark, batch_dir, f"{landing_dir}/history_{index}")
        _size_state_partitions(
            job_factory(stream_rows(spark, landing_dir, table)), history_df
        ).drain()


def backfill_lines(
    job_factory: JobFactory,
    history_df: DataFrame,
    feed: str,
    landing_dir: str,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Like ``backfill_rows``, but replay archived lines through a job that reads text files."""
    spark = history_df.sparkSession
    for index, batch_dir in enumerate(_split_into_batches(history_df, batch_bytes)):
        lines_df = spark.read.schema(history_df.schema).parquet(batch_dir)
        feeds.write_feed(
            lines_df, f"{landing_dir}/history_{index}", BRONZE_SCHEMAS[feed]
        )
        _size_state_partitions(
            job_factory(feeds.stream_lines(spark, landing_dir)), history_df
        ).drain()


def _split_into_batches(df: DataFrame, batch_bytes: int) -> list[str]:
    """Hash-partition the rows into new scratch directories in one pass and return the paths."""
    spark = df.sparkSession
    num_batches = max(MIN_BACKFILL_BATCHES, estimate_size_bytes(df) // batch_bytes)
    root = new_scratch_path(spark, "waves")
    with_columns(df, _wave=f"pmod(xxhash64(*), {num_batches})").write.parquet(
        root, partitionBy="_wave"
    )
    batch_dirs = [f"{root}/_wave={index}" for index in range(num_batches)]
    for batch_dir in batch_dirs:
        # Write a file even for an empty batch: a job only creates its table on its first batch.
        if not files.exists(spark, batch_dir):
            df.limit(0).write.parquet(batch_dir)
    return batch_dirs


def _size_state_partitions(job: StreamingJob, history_df: DataFrame) -> StreamingJob:
    """Use fewer state partitions for a small history, since each batch commits every state store."""
    cores = job.spark.sparkContext.defaultParallelism
    required_partitions = max(
        cores, estimate_size_bytes(history_df) // HISTORY_BYTES_PER_PARTITION
    )
    shuffle_partitions = int(job.spark.conf.get("spark.sql.shuffle.partitions"))
    return replace(
        job,
        state_partitions=job.state_partitions
        or min(shuffle_partitions, required_partitions),
    )
