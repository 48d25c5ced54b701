"""Left joins that handle data skew on either side."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from math import isqrt
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from starhouse.functions.sql import with_columns, literal, aliased_columns, quoted
from starhouse.operators.sizing import can_broadcast, stage_if_expensive
from starhouse.runtime import run_in_parallel

# A key counts as hot from about 10,000 rows. Keys outside the top 1,000 each hold at most 0.1% of
# the table; they are joined without salting, and adaptive execution handles the remaining skew.
SAMPLE_FRACTION = 0.01
HOT_KEY_MIN_SAMPLE_ROWS = 100
MAX_HOT_KEYS = 1000

# A hot key gets one salt bucket per shuffle partition; this minimum evens out hash collisions.
MIN_SALT_BUCKETS = 64

Lookup = tuple[str, DataFrame]


def join_lookups(
    rows: DataFrame, *lookups: Lookup, summed: Sequence[str] = ()
) -> DataFrame:
    """Left-join each ``(key, table)`` lookup to ``rows`` on a shared string or integer ``key``.

    The result matches plain left joins: null keys never match, and duplicate keys fan out. A table
    is broadcast if it is small enough; otherwise a shuffle join is used, with the hot keys of both
    sides salted across all partitions. Choosing the strategy may trigger Spark jobs.

    List columns in ``summed`` if only their sums matter. When there is a single lookup and it needs
    a shuffle, ``rows`` is then pre-aggregated by all other columns to reduce the shuffle size.
    """
    spark = rows.sparkSession
    prepared = run_in_parallel(
        spark, [partial(_prepare_lookup, key, table) for key, table in lookups]
    )
    shuffle_join_keys = sorted(
        {key for key, _, hot_values in prepared if hot_values is not None}
    )
    if shuffle_join_keys:
        rows = stage_if_expensive(
            _pre_aggregate(rows, summed) if summed and len(lookups) == 1 else rows
        )
    sampled_hot_keys = run_in_parallel(
        spark, [partial(hot_keys, rows, key) for key in shuffle_join_keys]
    )
    left_hot_keys = dict(zip(shuffle_join_keys, sampled_hot_keys))

    for key, table, right_hot_keys in prepared:
        if right_hot_keys is None:
            rows = rows.join(broadcast(table), key, "left")
        else:
            rows = salted_left_join(
                rows, table, key, left_hot_keys[key], right_hot_keys
            )
    return rows


def flag_matches(rows: DataFrame, keys_by_flag: Mapping[str, DataFrame]) -> DataFrame:
    """Add boolean columns indicating whether each row's key exists in a lookup.

    ``keys_by_flag`` maps each new column name to a single-column DataFrame, whose column has the
    same name as the join key in ``rows``.
    """
    lookups = [
        (keys_df.columns[0], with_columns(keys_df.distinct(), **{flag: "true"}))
        for flag, keys_df in keys_by_flag.items()
    ]
    return with_columns(
        join_lookups(rows, *lookups),
        **{flag: f"{quoted(flag)} IS NOT NULL" for flag in keys_by_flag},
    )


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows whose key is in ``keys_df``, which holds only the join key column."""
    flagged_df = flag_matches(rows, {"_listed": keys_df})
    return flagged_df.filter("_listed").selectExpr(*map(quoted, rows.columns))


def anti_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows whose key is null or not in ``keys_df``, which holds only the join key column."""
    flagged_df = flag_matches(rows, {"_listed": keys_df})
    return flagged_df.filter("NOT _listed").selectExpr(*map(quoted, rows.columns))


def hot_keys(rows: DataFrame, key: str) -> list[Any]:
    """Return the most frequent values of ``key``, including null, estimated from a sample.

    Hot keys only affect partitioning, so sampling errors cannot change a join's result.
    """
    counts_df = rows.select(key).sample(SAMPLE_FRACTION, seed=0).groupBy(key).count()
    hot_keys_df = counts_df.filter(f"count >= {HOT_KEY_MIN_SAMPLE_ROWS}").orderBy(
        desc("count")
    )
    return [row[0] for row in hot_keys_df.limit(MAX_HOT_KEYS).collect()]


def salted_left_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    left_hot_keys: Sequence[Any],
    right_hot_keys: Sequence[Any] = (),
) -> DataFrame:
    """Left-join by salting each hot key's rows and replicating their matches on the other side.

    A key that is hot on both sides uses a square grid of salts. Each side is salted along one axis
    and replicated along the other, so every pair of rows matches in exactly one cell.
    """
    if not left_hot_keys and not right_hot_keys:
        return rows.join(table, key, "left")
    left_df = rows.withColumn(
        "_salt",
        _build_salt_column(rows, key, left_hot_keys, right_hot_keys, across=True),
    )
    right_df = table.withColumn(
        "_salt",
        _build_salt_column(table, key, right_hot_keys, left_hot_keys, across=False),
    )
    joined_df = left_df.join(
        with_columns(right_df, _met="true"), [key, "_salt"], "left"
    )
    # A key that is hot on the right always has a match, so its unmatched replicas can be dropped.
    return joined_df.filter(f"_met OR NOT {_is_in_expr(key, right_hot_keys)}").drop(
        "_salt", "_met"
    )


def _prepare_lookup(
    key: str, table: DataFrame
) -> tuple[str, DataFrame, list[Any] | None]:
    """Return the join key, the prepared table and its hot keys (None if it can be broadcast)."""
    table = stage_if_expensive(table.filter(f"{quoted(key)} IS NOT NULL"))
    return key, table, None if can_broadcast(table) else hot_keys(table, key)


def _pre_aggregate(rows: DataFrame, summed: Sequence[str]) -> DataFrame:
    group_cols = (name for name in rows.columns if name not in summed)
    return rows.groupBy(*group_cols).agg(
        *aliased_columns(**{name: f"sum({quoted(name)})" for name in summed})
    )


def _build_salt_column(
    df: DataFrame,
    key: str,
    salted_keys: Sequence[Any],
    replicated_keys: Sequence[Any],
    across: bool,
) -> Column:
    """Build the exploded salt column for one side of a salted join.

    Salted keys get one salt, replicated keys get every salt, keys in both lists get one row or
    column of the salt grid, and all other keys get 0.

    The salt is a hash of the row and its input partition ID. This keeps it deterministic across
    task retries, while identical rows from different input partitions are still distributed.
    """
    num_buckets = max(
        MIN_SALT_BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    grid_width = isqrt(num_buckets)
    row_hash = f"hash(spark_partition_id(), {', '.join(map(quoted, df.columns))})"
    stride, step = (grid_width, 1) if across else (1, grid_width)
    first_salt = f"pmod({row_hash}, {grid_width}) * {stride}"
    hot_on_both_sides = _is_in_expr(
        key, [value for value in salted_keys if value in replicated_keys]
    )
    return expr(
        f"explode(CASE WHEN {hot_on_both_sides} THEN sequence({first_salt}, {first_salt} + {step * (grid_width - 1)}, {step})"
        f" WHEN {_is_in_expr(key, salted_keys)} THEN array(pmod({row_hash}, {num_buckets}))"
        f" WHEN {_is_in_expr(key, replicated_keys)} THEN sequence(0, {num_buckets - 1}) ELSE array(0) END)"
    )


def _is_in_expr(key: str, values: Sequence[Any]) -> str:
    in_list = ", ".join(literal(value) for value in values if value is not None)
    in_condition = f"{quoted(key)} IN ({in_list})" if in_list else "false"
    return f"if({quoted(key)} IS NULL, {None in values}, {in_condition})"
