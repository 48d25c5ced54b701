"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, islice
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starhouse.llm.arrays import RaggedArray, mix64, lengths_to_offsets
from starhouse.llm.chosen_path import ChosenPath
from starhouse.llm.near_dedup import drop_near_duplicates, near_duplicates
from starhouse.llm.tasks import map_groups
from tests.llm.corpus import (
    documents,
    numbered,
    edge_case_documents,
    collect_documents,
    random_text,
    split_words,
)
from tests.support import assert_rows_equal


def reference_component_labels(sets):
    labels = list(range(len(sets)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= 80 * (len(a) + len(b) - overlap):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def reference_clusters(rows, width=5):
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (split_words(text) for _, text, _ in rows)
    ]
    labels = reference_component_labels(shingle_sets)
    for i, (doc_id, _, _) in enumerate(rows):
        members = (j for j, label in enumerate(labels) if label == labels[i])
        representative = min(
            members, key=lambda j: (rows[j][0] is None, rows[j][0] or 0)
        )
        yield doc_id, len(shingle_sets[i]), rows[representative][0], representative == i


def apply_edits(text, num_edits, seed):
    words, rng = text.split(), Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


@given(st.lists(st.sets(st.integers(0, 6), min_size=3), min_size=1, max_size=12))
def test_confirm_matches_brute_force_connected_components(sets):
    values = np.array([value for elements in sets for value in elements])
    ragged = RaggedArray(
        values, lengths_to_offsets(np.array([len(elements) for elements in sets]))
    )
    assert ChosenPath().confirm(ragged).tolist() == reference_component_labels(sets)


@pytest.mark.parametrize(("levels", "recall"), [(3, 0.999), (12, 0.95)])
def test_pairs_at_threshold_collide_and_pass_sketch_filter(levels, recall):
    chosen_path, num_pairs = ChosenPath(), 3000
    elements = mix64(np.arange(100 * num_pairs)).reshape(num_pairs, 100)
    set_pairs = np.stack([elements[:, :90], elements[:, 10:]], axis=1)
    sketches = chosen_path.sketch(
        RaggedArray(set_pairs.ravel(), 90 * np.arange(2 * num_pairs + 1))
    )
    set_ids = np.repeat(np.arange(2 * num_pairs), chosen_path.trees)
    paths, nodes = chosen_path.branch(
        sketches[set_ids], np.tile(chosen_path.roots(), 2 * num_pairs), levels
    )
    pair_node_counts = Counter(zip(set_ids[paths] // 2, nodes))
    assert (
        len({pair for (pair, _), count in pair_node_counts.items() if count > 1})
        >= recall * num_pairs
    )
    assert (
        len(set(chosen_path.screen(np.arange(2 * num_pairs) // 2, sketches)))
        == num_pairs
    )


def test_pairs_at_threshold_still_collide_at_depth_38():
    chosen_path, num_pairs = ChosenPath(), 2000
    elements = mix64(np.arange(100 * num_pairs)).reshape(num_pairs, 100)
    set_pairs = np.stack([elements[:, :90], elements[:, 10:]], axis=1)
    sets = RaggedArray(set_pairs.ravel(), 90 * np.arange(2 * num_pairs + 1))
    later_rounds = ((*step, 5) for step in islice(chosen_path.regrowth(3, 5), 7))
    set_ids = np.arange(2 * num_pairs)
    nodes = mix64(set_ids // 2)
    for round_trees, trees_per_node, levels in [
        (chosen_path, chosen_path.trees, 3),
        *later_rounds,
    ]:
        roots = mix64(
            np.add.outer(
                mix64(nodes), np.arange(trees_per_node, dtype=np.uint64)
            ).ravel()
        )
        set_ids = np.repeat(set_ids, trees_per_node)
        paths, nodes = round_trees.branch(
            round_trees.sketch(sets)[set_ids], roots, levels
        )
        _, node_index, node_sizes = np.unique(
            nodes, return_inverse=True, return_counts=True
        )
        set_ids = set_ids[paths][node_sizes[node_index] > 1]
        nodes = nodes[node_sizes[node_index] > 1]
    assert len(set(set_ids // 2)) >= chosen_path.recall * num_pairs


def test_copies_similar_only_to_original_join_its_cluster(spark):
    # Each copy has Jaccard similarity 0.804 to the original and below 0.8 to any other copy.
    # Branching alone would need more than 20 levels to reduce the original's nodes to leaf size.
    words = random_text(44, 104, 10**9).split()
    edit_positions = Random(0).choices(list(combinations(range(4, 100, 5), 2)), k=600)
    copies = [
        " ".join(
            f"edit{seed} more{seed}" if i in pair else word
            for i, word in enumerate(words)
        )
        for seed, pair in enumerate(edit_positions)
    ]
    rows = numbered([" ".join(words), *copies])
    assert {row[2] for row in reference_clusters(rows[:60])} == {100}
    assert all(row[3] for row in reference_clusters(rows[1:]))
    clusters_df = near_duplicates(documents(spark, rows), leaf_size=4)
    assert clusters_df.filter("component_id != 100").count() == 0


@pytest.mark.parametrize("group_shingles", [1_000_000, 60])
def test_handles_edge_cases_transitive_chains_and_threshold_boundary(
    spark, monkeypatch, group_shingles
):
    monkeypatch.setattr("starhouse.llm.near_dedup.GROUP_SHINGLES", group_shingles)
    words = random_text(30, 400, 10**9).split()
    at_threshold = (words[:104], words[:84])
    below_threshold = (words[200:304], words[200:283])
    chain = (
        random_text(31, 400, 10**9).split()[start : start + 104]
        for start in range(0, 200, 10)
    )
    rows = edge_case_documents() + numbered(
        map(" ".join, [*at_threshold, *below_threshold, *chain])
    )
    expected = list(reference_clusters(rows))
    assert [row[2] for row in expected[-24:]] == [100, 100, 102, 103, *[104] * 20]
    assert_rows_equal(near_duplicates(documents(spark, rows)), expected)


def test_oversized_nodes_from_duplicates_and_shared_passages_lose_no_edges(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr("starhouse.llm.near_dedup.LINKS_PER_TASK", 100)
    edited_copies = [
        apply_edits(random_text(40, 150), seed % 7, seed) for seed in range(150)
    ]
    shared_prefix_texts = [
        f"{random_text(41, 100)} {random_text(50 + seed // 2, 40)} {seed}"
        for seed in range(120)
    ]
    rows = numbered(edited_copies + shared_prefix_texts + [random_text(42, 30)] * 130)
    clusters_df = near_duplicates(documents(shuffling_spark, rows), leaf_size=16)
    assert_rows_equal(clusters_df, reference_clusters(rows))


@pytest.mark.parametrize(
    "doc_ids", [[None] * 50, range(50)], ids=["repeated", "numbered"]
)
def test_duplicate_texts_are_verified_only_once(spark, monkeypatch, doc_ids):
    def map_groups_spy(df, key, *args):
        if key == "group":
            assert (
                df.groupBy("group", "id").count().selectExpr("max(count)").first()[0]
                == 1
            )
        return map_groups(df, key, *args)

    monkeypatch.setattr("starhouse.llm.near_dedup.map_groups", map_groups_spy)
    text = random_text(43, 100)
    rows = [(doc_id, text, "web") for doc_id in doc_ids] + numbered([f"{text} more"])
    assert_rows_equal(near_duplicates(documents(spark, rows)), reference_clusters(rows))


def test_keeps_one_row_per_cluster(spark):
    rows = edge_case_documents() + numbered(
        apply_edits(random_text(40, 300), 1, seed) for seed in range(5)
    )
    actual = collect_documents(drop_near_duplicates(documents(spark, rows)))
    expected = [
        row
        for row, (*_, is_representative) in zip(rows, reference_clusters(rows))
        if is_representative
    ]
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_keeps_all_documents_without_words(spark, texts):
    rows = numbered(texts) * 2
    assert Counter(
        collect_documents(drop_near_duplicates(documents(spark, rows)))
    ) == Counter(rows)
