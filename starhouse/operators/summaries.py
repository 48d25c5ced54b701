"""Reusable analytics: group totals, trends, rankings, shares of total and period comparisons.

Data is aggregated first, so windows run over one row per period or group, never over raw rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from starhouse.functions.numbers import format_percent, int_mean
from starhouse.functions.sql import (
    with_columns,
    case_when,
    literal,
    aliased_columns,
    quoted,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames, prepending ``label_col`` with the label of each row's source."""
    return union_all(
        df.selectExpr(f"{literal(label)} AS {quoted(label_col)}", "*")
        for label, df in dfs_by_label.items()
    )


def aggregate_by_group(rows: DataFrame, group_col: str, **measures: str) -> DataFrame:
    """Aggregate by group, including the null group, and sort by the first measure descending."""
    return (
        rows.groupBy(group_col)
        .agg(*aliased_columns(**measures))
        .orderBy(desc(next(iter(measures))), group_col)
    )


def aggregate_by_period(
    rows: DataFrame, period_exprs: Mapping[str, str], **measures: str
) -> DataFrame:
    """Aggregate and sort by period. ``period_exprs`` maps column names to SQL expressions."""
    return (
        rows.groupBy(*aliased_columns(**period_exprs))
        .agg(*aliased_columns(**measures))
        .orderBy(*period_exprs)
    )


def top_n(
    rows: DataFrame,
    order: Sequence[str | Column],
    n: int,
    rank_col: str,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows, overall or per ``partition_cols`` group, numbered in ``rank_col``.

    Spark applies the limit within each input partition, so a group receives at most ``n`` rows
    from each.
    """
    candidates_df = rows if partition_cols else rows.orderBy(*order).limit(n)
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order)
    )
    return candidates_df.withColumn(rank_col, row_number).filter(
        f"{quoted(rank_col)} <= {n}"
    )


def cumulative_window(period_col: str, restart: str | None = None) -> str:
    """Build an OVER clause for all periods to date, optionally partitioned by ``restart``."""
    partition_clause = f"PARTITION BY {restart}" if restart else ""
    return f"OVER ({partition_clause} ORDER BY {quoted(period_col)})"


def add_share_of_total(
    groups_df: DataFrame, amount_col: str, total_col: str, share_col: str
) -> DataFrame:
    """Add the grand total and each group's formatted percentage of it. Expects few groups."""
    with_total_df = with_columns(
        groups_df, **{total_col: f"sum({quoted(amount_col)}) OVER ()"}
    )
    return with_columns(
        with_total_df,
        **{share_col: format_percent(quoted(amount_col), quoted(total_col))},
    )


def compare_to_average(
    periods_df: DataFrame, entity_col: str, amount_col: str, average_col: str
) -> DataFrame:
    """Compare each period with the entity's integer mean, adding diff_avg and avg_change."""
    mean_expr = int_mean(
        quoted(amount_col), f"OVER (PARTITION BY {quoted(entity_col)})"
    )
    with_average_df = with_columns(periods_df, **{average_col: mean_expr})
    return _compare(
        with_average_df,
        amount_col,
        average_col,
        "avg",
        ("Above Avg", "Below Avg", "Avg"),
    )


def compare_to_previous(
    periods_df: DataFrame,
    entity_col: str,
    period_col: str,
    amount_col: str,
    previous_col: str,
    tag: str,
) -> DataFrame:
    """Compare each period with the entity's last available one, adding diff_<tag> and <tag>_change."""
    with_previous_df = with_columns(
        periods_df,
        **{
            previous_col: f"lag({quoted(amount_col)}) {cumulative_window(period_col, quoted(entity_col))}"
        },
    )
    return _compare(
        with_previous_df,
        amount_col,
        previous_col,
        tag,
        ("Increase", "Decrease", "No Change"),
    )


def _compare(
    rows: DataFrame,
    amount_col: str,
    baseline_col: str,
    tag: str,
    labels: tuple[str, str, str],
) -> DataFrame:
    above_label, below_label, equal_label = labels
    diff_expr = f"{quoted(amount_col)} - {quoted(baseline_col)}"
    change_expr = case_when(
        {above_label: f"{diff_expr} > 0", below_label: f"{diff_expr} < 0"}, equal_label
    )
    return with_columns(
        rows, **{f"diff_{tag}": diff_expr, f"{tag}_change": change_expr}
    )
