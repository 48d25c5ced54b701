"""Test operators against reference results, and partition balance under key skew."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from itertools import accumulate

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import desc, spark_partition_id

from starhouse.operators import joins, sizing
from starhouse.operators.components import connected_components
from starhouse.operators.ordering import rank_with_running_sum, add_surrogate_keys
from starhouse.operators.versions import as_of_join, close_versions, keep_latest
from starhouse.runtime import create_literal_df, stage_with_metrics
from tests.support import assert_rows_equal, sort_rows, get_physical_plan


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def assert_dataframes_equal(actual_df, expected_df):
    assert (
        actual_df.exceptAll(expected_df).isEmpty()
        and expected_df.exceptAll(actual_df).isEmpty()
    )


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_join_lookups_balances_left_side_skew(shuffling_spark, hot):
    df = shuffling_spark.range(90_000).selectExpr(
        f"if(id % 3 = 0, {hot}, id % 5000) AS k", "id"
    )
    lookup_df = shuffling_spark.range(4500).selectExpr("id % 4000 AS k", "id AS v")
    joined_df = joins.join_lookups(df, ("k", lookup_df))
    assert_dataframes_equal(joined_df, df.join(lookup_df, "k", "left"))
    assert largest_partition_fraction(df.join(lookup_df, "k", "left")) > 0.33
    assert largest_partition_fraction(joined_df) < 0.2


def test_join_lookups_balances_lookup_side_skew(shuffling_spark):
    df = shuffling_spark.range(6000).selectExpr("string(id) AS k", "id")
    key_expr = "string(if(id % 3 = 0, 7, id % 5000)) AS k"
    lookup_df = shuffling_spark.range(90_000).selectExpr(key_expr, "id AS v")
    joined_df = joins.join_lookups(df, ("k", lookup_df))
    assert_dataframes_equal(joined_df, df.join(lookup_df, "k", "left"))
    assert largest_partition_fraction(joined_df) < 0.2


def test_salted_join_balances_skew_on_both_sides(shuffling_spark):
    df, lookup_df = (
        shuffling_spark.range(600).selectExpr("7 AS k", f"id AS {n}") for n in "ab"
    )
    joined_df = joins.salted_left_join(df, lookup_df, "k", [7], [7])
    assert joined_df.count() == joined_df.distinct().count() == 600 * 600
    assert largest_partition_fraction(joined_df) < 0.25


def test_join_lookups_balances_duplicate_rows(shuffling_spark):
    df = shuffling_spark.range(0, 90_000, 1, 60).selectExpr(
        "if(id % 3 = 0, 7, id) AS k"
    )
    lookup_df = shuffling_spark.range(100).selectExpr("id AS k", "id AS v")
    assert largest_partition_fraction(joins.join_lookups(df, ("k", lookup_df))) < 0.2


@pytest.mark.parametrize(
    "left, right", [([None, "a'"], ["b"]), (["b", "absent"], ["b", "a'"])]
)
def test_salted_join_matches_unsalted_join(spark, left, right):
    df = create_literal_df(
        spark, zip(["a'", "a'", "b", "b", "c", None], range(6)), "k string, n int"
    )
    lookup_df = create_literal_df(
        spark, zip(["a'", "a'", "b", "b", None], range(5)), "k string, v int"
    )
    expected = df.join(lookup_df, "k", "left").collect()
    assert_rows_equal(joins.salted_left_join(df, lookup_df, "k", left, right), expected)


@pytest.mark.parametrize("limit, broadcast", [(1_000_000, True), (10_000, False)])
def test_lookup_is_broadcast_only_if_measured_size_is_within_limit(
    spark, limit, broadcast
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    session.conf.set(sizing.BROADCAST_LIMIT_CONF, limit)
    lookup_df = session.range(100).selectExpr("id", "repeat('x', 1000) AS wide")
    assert (
        "Broadcast"
        in get_physical_plan(joins.join_lookups(session.range(1000), ("id", lookup_df)))
    ) is broadcast


def test_semi_and_anti_joins_do_not_duplicate_rows_or_match_nulls(spark):
    df = create_literal_df(
        spark, [("x", 1), ("x", 1), ("y", 2), ("z", None)], "v string, k int"
    )
    keys_df = create_literal_df(spark, [(1,), (1,), (None,)], "k int")
    assert_rows_equal(joins.semi_join(df, keys_df), [("x", 1), ("x", 1)])
    assert_rows_equal(joins.anti_join(df, keys_df), [("y", 2), ("z", None)])


def test_surrogate_keys_are_dense_and_ordered_across_range_partitions(shuffling_spark):
    rng = random.Random(0)
    numbers = [None, -5, 2**40, *range(50)]
    rows = [(rng.choice(numbers), rng.choice("aB😀")) for _ in range(900)]
    rows += [(7, "copy")] * 450
    df = create_literal_df(shuffling_spark, rows, "n long, s string").repartition(11)
    expected = [(key, *row) for key, row in enumerate(sort_rows(rows), start=101)]
    assert_rows_equal(add_surrogate_keys(df, ["n", "s"], "key", first=101), expected)


def test_add_surrogate_keys_balances_duplicate_rows(shuffling_spark):
    df = shuffling_spark.range(0, 30_000, 1, 40).selectExpr(
        "if(id % 3 = 0, 7, id) AS n"
    )
    assert largest_partition_fraction(add_surrogate_keys(df, ["n"], "key")) < 0.25


def test_surrogate_keys_and_row_counts_are_correct_after_task_retries(shuffling_spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up fault")

    df = shuffling_spark.range(0, 300, 1, 2).mapInArrow(fail_first_attempt, "id long")
    assert_rows_equal(
        add_surrogate_keys(df, ["id"], "key"), [(n + 1, n) for n in range(300)]
    )
    staged_df, metrics = stage_with_metrics(df, rows="count(*)")
    assert staged_df.count() == metrics["rows"] == 300


def test_running_sum_accumulates_across_range_partitions(shuffling_spark):
    rows = sorted(((n * 37 % 101 - 20, n) for n in range(500)), key=lambda row: -row[0])
    df = create_literal_df(shuffling_spark, rows, "amount long, n int").repartition(5)
    ranked_df, total = rank_with_running_sum(
        df, [desc("amount"), "n"], "amount", "rank", "sum"
    )
    running_sums = list(accumulate(amount for amount, _ in rows))
    assert total == running_sums[-1]
    assert_rows_equal(
        ranked_df, [(*row, i + 1, running_sums[i]) for i, row in enumerate(rows)]
    )


@pytest.mark.parametrize("partitions", [1, 4])
def test_keep_latest_returns_entire_row_and_breaks_ties_deterministically(
    spark, partitions
):
    rows = [
        (1, 1, "z"),
        (1, 3, None),
        (1, None, "z"),
        (2, 5, "a"),
        (2, 5, "b"),
        (None, 9, "x"),
    ]
    df = create_literal_df(spark, rows, "id int, day int, name string").repartition(
        partitions
    )
    assert_rows_equal(keep_latest(df, ["id"], ["day"]), [(1, 3, None), (2, 5, "b")])


def test_close_versions_matches_per_key_lead_window(shuffling_spark):
    rng = random.Random(1)
    start_times = [
        None,
        *(datetime(2020, 2, 26) + timedelta(hours=12 * n) for n in range(12)),
    ]
    versions = sort_rows(
        (
            rng.choice(["hot", "hot", "b", None]),
            rng.choice(start_times),
            rng.randrange(20),
        )
        for _ in range(1500)
    )
    expected = [
        (
            *row,
            (
                next_row[1].date() - timedelta(1)
                if next_row[0] == row[0] and next_row[1]
                else None
            ),
        )
        for row, next_row in zip(versions, [*versions[1:], ("", None)])
    ]
    df = create_literal_df(
        shuffling_spark, versions, "k string, start timestamp_ntz, n int"
    )
    assert_rows_equal(
        close_versions(df.repartition(7), ["k"], "start", "end", ["n"]), expected
    )


def test_close_versions_balances_skewed_key(shuffling_spark):
    df = shuffling_spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "DATE '2020-01-01' + int(id % 10) AS start", "id"
    )
    closed_df = close_versions(df, ["k"], "start", "end", ["id"])
    assert (
        largest_partition_fraction(
            closed_df.filter("end IS NULL OR end > DATE '2000-01-01'")
        )
        < 0.2
    )


def test_as_of_join_matches_latest_version_on_or_before_date(spark):
    day = {n: date(2020, 1, n) for n in range(1, 10)}
    rows = [("a", day[1]), ("a", day[2]), ("a", day[5]), ("a", day[9])]
    rows += [("b", day[9]), (None, day[9])]
    versions = [
        ("a", day[2], 10),
        ("a", day[5], 30),
        ("a", day[5], 20),
        (None, day[1], 5),
    ]
    joined_df = as_of_join(
        create_literal_df(spark, rows, "k string, day date"),
        create_literal_df(
            spark, [*versions, ("b", None, 7)], "k string, day date, cost int"
        ),
        "k",
        "day",
        prefer=["cost"],
    )
    assert_rows_equal(
        joined_df,
        [(*row, cost) for row, cost in zip(rows, [None, 10, 30, 30, None, None])],
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(1000, 1600), 600)
    edges = [*zip(chain, chain[1:]), *((2999, n) for n in range(2000, 2300))]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    edges_df = create_literal_df(
        spark, [*edges, *edges[:9], (5000, 5000), (5001, None)], "a long, b long"
    )
    assert_rows_equal(
        connected_components(edges_df),
        [(node, min(members)) for node, members in components.items()],
    )
