"""Operators for versioned records: deduplication, validity ranges and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starhouse.functions.sql import with_columns, aliased_columns, quoted

# Maximum number of buckets for the versions that share a key and start date.
NUM_DATE_BUCKETS = 256


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``order`` and dropping rows with a null key.

    Nulls sort lowest, and the remaining columns break ties. Using an aggregate reduces hot keys
    before the shuffle and also works on streaming DataFrames.
    """
    tiebreaker_cols = [name for name in df.columns if name not in (*keys, *order)]
    sort_fields = ", ".join(map(quoted, [*order, *tiebreaker_cols]))
    select_exprs = [
        quoted(name) if name in keys else f"_latest.{quoted(name)}"
        for name in df.columns
    ]
    return (
        df.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
        .groupBy(*keys)
        .agg(*aliased_columns(_latest=f"max(struct({sort_fields}))"))
        .selectExpr(*select_exprs)
    )


def close_versions(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    tiebreaker_cols: Sequence[str] = (),
) -> DataFrame:
    """Set ``end`` to the day before the key's next version starts, or null for the last version.

    Versions are ordered by ``start`` and then ``tiebreaker_cols``, nulls first, and null keys are
    grouped together. To avoid skew, versions are first bucketed by day and input partition. Every
    row but the last in a bucket has a successor on the same day, which determines its end date.
    Only the last rows go into the per-key window, whose size is thus bounded by the date range.
    """
    key_sql = ", ".join(map(quoted, keys))
    order_sql = ", ".join(map(quoted, [start, *tiebreaker_cols]))
    bucketed_df = with_columns(
        df,
        _day=f"date({quoted(start)})",
        _slice=f"spark_partition_id() % {NUM_DATE_BUCKETS}",
    )
    bucket_window = f"OVER (PARTITION BY {key_sql}, _day, _slice ORDER BY {order_sql})"
    flagged_df = with_columns(
        bucketed_df, _followed=f"lead(true, 1, false) {bucket_window}"
    )
    subpartition_sql = "if(_followed, _day, NULL), if(_followed, _slice, NULL)"
    next_start_date = f"lead(_day) OVER (PARTITION BY {key_sql}, {subpartition_sql} ORDER BY {order_sql}, _slice)"
    closed_df = with_columns(
        flagged_df, **{end: f"date_sub(if(_followed, _day, {next_start_date}), 1)"}
    )
    return closed_df.drop("_day", "_slice", "_followed")


def filter_current_versions(df: DataFrame, end: str) -> DataFrame:
    """Return the versions with no end date."""
    return df.filter(f"{quoted(end)} IS NULL")


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    key: str,
    date_col: str,
    prefer: Sequence[str] = (),
) -> DataFrame:
    """Add the attributes of the key's latest version that starts on or before each row's date.

    Both inputs must have the ``key`` and ``date_col`` columns. If several versions start on the
    same day, the greatest by ``prefer`` is used. Instead of a join, the inputs are unioned and
    forward-filled per key. Pre-aggregate ``df`` by key and date so that the date range bounds the
    size of each window partition.
    """
    attribute_cols = [
        name for name in versions_df.columns if name not in (key, date_col)
    ]
    daily_versions_df = keep_latest(versions_df, [key, date_col], prefer).selectExpr(
        quoted(key),
        quoted(date_col),
        f"struct({', '.join(map(quoted, attribute_cols))}) AS _version",
    )
    timeline_df = df.unionByName(daily_versions_df, allowMissingColumns=True)
    forward_fill_window = (
        f"OVER (PARTITION BY {quoted(key)} ORDER BY {quoted(date_col)}, _version IS NULL"
        " ROWS UNBOUNDED PRECEDING)"
    )
    return (
        with_columns(timeline_df, _valid=f"last(_version, true) {forward_fill_window}")
        .filter("_version IS NULL")
        .selectExpr(
            *map(quoted, df.columns),
            *(f"_valid.{quoted(name)}" for name in attribute_cols),
        )
    )
