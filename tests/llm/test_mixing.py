"""Test source mixing against iteratively computed targets and the expected sampling distribution."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from math import comb

import numpy as np
import pytest

from starhouse.llm import mixing
from starhouse.runtime import create_literal_df
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    collect_documents,
    random_text,
    split_words,
)
from tests.support import assert_rows_equal, get_physical_plan

SOURCES = (
    ["hot"] * 150 + ["B"] * 60 + ["a"] * 60 + ["é"] * 20 + ["tiny"] * 2 + [None] * 8
)
ROWS = [(n, random_text(n, n * 7 % 60), source) for n, source in enumerate(SOURCES)]


def run_mix_sources(spark, rows, weight=None, **options):
    weight = mixing.cyclic_weights((1, 2, 3)) if weight is None else weight
    return mixing.mix_sources(
        documents(spark, rows), weight, shards=5, block_words=100, **options
    )


def reference_redistributed_targets(sizes, weights):
    targets, total_words = {}, sum(sizes.values())
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        scale = (total_words - sum(targets.values())) / sum(uncapped.values())
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if uncapped[source] * scale > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: weight * scale for source, weight in uncapped.items()
            }
        targets |= capped


@pytest.fixture(scope="module")
def mix(spark):
    return run_mix_sources(spark, ROWS)


def test_each_source_meets_its_capped_target_within_half_a_document(mix):
    sizes = Counter()
    sampled_words = Counter()
    report = mix.report().collect()
    for _, text, source in ROWS:
        sizes[source] += len(split_words(text))
    targets = reference_redistributed_targets(
        sizes, {"B": 1, "a": 2, "hot": 3, "tiny": 1, "é": 2, None: 3}
    )
    assert targets["tiny"] == 3 * sizes["tiny"] and len(report) == len(ROWS)
    for row in report:
        assert (row.size, row.source_size) == (row.doc_id * 7 % 60, sizes[row.source])
        assert row.target == pytest.approx(targets[row.source])
        assert not row.size or abs(row.copies - row.target / row.source_size) < 1
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 30 for source, target in targets.items()
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mix.report()))


def test_draws_are_deterministic_regardless_of_input_order(shuffling_spark, mix):
    assert_rows_equal(
        run_mix_sources(shuffling_spark, ROWS[::-1]).draws, mix.draws.collect()
    )


def test_apply_orders_documents_by_shard_and_shuffled_position(spark, mix):
    draws = mix.draws.orderBy("shard", "position").collect()
    mixed_rows = collect_documents(mix.apply(documents(spark, ROWS)))
    assert mixed_rows == [ROWS[draw.doc_id] for draw in draws]
    first_shard = [draw for draw in draws if draw.shard == 0]
    assert [draw.position for draw in first_shard] == list(range(len(first_shard)))
    assert len({draw.source for draw in first_shard[:15]}) > 2


def test_split_quotas_gives_balanced_disjoint_hypergeometric_shards(spark):
    quotas = {"a": 30_000, "b": 9_993, "c": 7, "d": 0}
    num_shards = 200
    quotas_df = create_literal_df(spark, quotas.items(), "key string, quota bigint")
    indices_by_key = defaultdict(list)
    shard_sizes = Counter()
    key_a_counts = []
    for row in mixing.split_quotas(quotas_df, num_shards).collect():
        indices_by_key[row.key] += range(row["first"], row["first"] + row.tickets)
        shard_sizes[row.shard] += row.tickets
        key_a_counts += [row.tickets] * (row.key == "a")
    assert all(
        sorted(indices_by_key[key]) == list(range(quota))
        for key, quota in quotas.items()
    )
    assert shard_sizes == dict.fromkeys(range(num_shards), 200)
    assert np.var(key_a_counts) == pytest.approx(200 * 0.75 * 0.25, rel=0.3)


def test_draws_follow_the_hypergeometric_distribution(spark):
    draws_df = spark.range(40_000).selectExpr(
        mixing.hypergeometric("20L", "14L", "9L", "id")
    )
    counts = dict(draws_df.toDF("k").groupBy("k").count().collect())
    assert counts.keys() <= set(range(3, 10))
    for k in range(3, 10):
        probability = comb(14, k) * comb(6, 9 - k) / comb(20, 9)
        assert counts.get(k, 0) / 40_000 == pytest.approx(probability, abs=0.01)


def test_edge_case_rows_are_sampled_to_epoch_cap_unless_empty_or_zero_weight(spark):
    rows = edge_case_documents()
    weight = mixing.weights_by_source({"web": 1, "books": 0.5, None: 2})
    mixed_df = run_mix_sources(spark, rows, weight, budget=10, most_epochs=2).apply(
        documents(spark, rows)
    )
    eligible_rows = [row for row in rows if split_words(row[1]) and row[2] != ""]
    assert Counter(collect_documents(mixed_df)) == Counter(eligible_rows * 2)


@pytest.mark.parametrize(
    ("session", "doc_id"), [("spark", 7), ("shuffling_spark", None)]
)
def test_duplicate_rows_meet_target_and_spread_across_shards(request, session, doc_id):
    """Half of the rows are identical, and their source's target is a third of all words."""
    spark = request.getfixturevalue(session)
    duplicate_row = (doc_id, random_text(1, 20), "a")
    rows = [duplicate_row] * 150 + [
        (100 + n, random_text(n, 20), "b") for n in range(150)
    ]
    mix = run_mix_sources(spark, rows)
    report_df = mix.report().where("source = 'a'").select("size", "taken")
    assert_rows_equal(report_df, [(20, 20)] * 100 + [(20, 0)] * 50)
    assert mix.draws.where("source = 'a'").select("shard").distinct().count() > 3
    assert (
        Counter(collect_documents(mix.apply(documents(spark, rows))))[duplicate_row]
        == 100
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, "", None)]])
def test_samples_nothing_when_corpus_has_no_words(spark, rows):
    report_df = (
        run_mix_sources(spark, rows)
        .report()
        .select("size", "source_size", "target", "taken")
    )
    assert_rows_equal(report_df, [(0, 0, 0.0, 0)] * len(rows))
