"""Globally ordered row numbers and running sums without an unpartitioned window.

An unpartitioned window would move the whole table into one task. Instead, rows are
range-partitioned, sorted and staged. A row's number is its position within its partition plus the
row count of all preceding partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row

from starhouse.functions.sql import with_columns, aliased_columns, quoted
from starhouse.runtime import stage

SortOrder = Sequence[str | Column]


def add_surrogate_keys(
    df: DataFrame, order: SortOrder, key_col: str, first: int = 1
) -> DataFrame:
    """Prepend ``key_col``, which numbers the rows consecutively in ``order`` from ``first``."""
    staged_df, partition_stats = _stage_range_partitions(df, order)
    row_number_expr = _global_row_number_expr(partition_stats, first)
    return staged_df.selectExpr(
        f"{row_number_expr} AS {quoted(key_col)}", *map(quoted, df.columns)
    )


def add_unique_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Prepend ``key_col`` with a unique ID per row, in arbitrary order and without sorting.

    The result is staged so that task retries cannot assign different keys.
    """
    return stage(
        df.selectExpr(f"monotonically_increasing_id() AS {quoted(key_col)}", "*")
    )


def rank_with_running_sum(
    df: DataFrame, order: SortOrder, amount: str, rank: str, running: str
) -> tuple[DataFrame, int]:
    """Add ``rank`` and the ``running`` sum of an integer ``amount``; also return its total."""
    staged_df, partition_stats = _stage_range_partitions(
        df, order, amount=f"coalesce(sum({quoted(amount)}), 0)"
    )
    *offsets, total = accumulate((stats.amount for stats in partition_stats), initial=0)
    partition_running_sum = (
        f"sum({quoted(amount)}) OVER (PARTITION BY _range ORDER BY _position)"
    )
    ranked_df = staged_df.selectExpr(
        *map(quoted, df.columns),
        f"{_global_row_number_expr(partition_stats, 1)} AS {quoted(rank)}",
        f"{_partition_lookup_expr(partition_stats, offsets)} + coalesce({partition_running_sum}, 0) AS {quoted(running)}",
    )
    return ranked_df, total


def _stage_range_partitions(
    df: DataFrame, order: SortOrder, **aggregations: str
) -> tuple[DataFrame, list[Row]]:
    """Stage the sorted rows and collect one row of statistics per range partition.

    Range boundaries are sampled and vary between evaluations, so the statistics and the rows must
    be read from the same staged copy. The input partition ID is a tiebreaker, which lets many rows
    with the same sort key span several partitions.
    """
    sort_cols = [*order, "_origin"]
    sorted_df = (
        with_columns(df, _origin="spark_partition_id()")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    staged_df = stage(
        sorted_df.selectExpr(
            *map(quoted, df.columns),
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _position",
        )
    )
    stats_df = staged_df.groupBy("_range").agg(
        *aliased_columns(size="count(*)", start="min(_position)", **aggregations)
    )
    return staged_df, sorted(stats_df.collect())


def _global_row_number_expr(partition_stats: Sequence[Row], first: int) -> str:
    first_row_numbers = accumulate(
        (stats.size for stats in partition_stats), initial=first
    )
    offsets = (
        row_number - stats.start
        for stats, row_number in zip(partition_stats, first_row_numbers)
    )
    return f"(_position + {_partition_lookup_expr(partition_stats, offsets)})"


def _partition_lookup_expr(
    partition_stats: Sequence[Row], values: Iterable[int]
) -> str:
    """Build an expression that looks up the value for a row's partition in an array literal."""
    value_by_partition = {
        stats["_range"]: value for stats, value in zip(partition_stats, values)
    }
    elements = (
        value_by_partition.get(index, 0)
        for index in range(max(value_by_partition, default=0) + 1)
    )
    return f"array({', '.join(f'{value}L' for value in elements)})[_range]"
