"""Test boosted trees against a manual tree traversal, and the classifier on held-out labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from starhouse.llm import queries
from starhouse.llm.boosting import BoostingParams, fit_forest
from starhouse.llm.quality import (
    compute_document_statistics,
    drop_low_quality,
    fit_quality_classifier,
    score_quality,
)
from starhouse.runtime import create_literal_df
from tests.llm.corpus import (
    documents,
    numbered,
    edge_case_documents,
    collect_documents,
    random_text,
)
from tests.support import assert_rows_equal, sort_rows, get_physical_plan

HIGH_QUALITY_DOCS = numbered(random_text(seed, 50 + seed) for seed in range(40))
# Synthetic, deliberately corrupted text.
LOW_QUALITY_DOCS = numbered((f"BUY{seed}!!! " * (50 + seed) for seed in range(40)), 200)


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def forest(spark):
    labels = [(row[0], 1) for row in HIGH_QUALITY_DOCS[::2]] + [
        (row[0], 0) for row in LOW_QUALITY_DOCS[::2]
    ]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (9, 1),
        (9, 1),
        (12345, 0),
        (4, 7),
        (200, 1),
    ]
    return fit_quality_classifier(
        documents(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + edge_case_documents()),
        make_labels_df(spark, labels + edge_case_labels),
    )


def test_forest_learns_feature_interaction_and_matches_manual_traversal():
    rows = np.random.default_rng(0).random((3000, 4))
    labels = (rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)
    forest = fit_forest(rows[:2000], labels[:2000].astype(int))
    assert ((forest.predict(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.97

    for row, score in zip(rows[:20], forest.predict(rows[:20])):
        margin = forest.base
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_document_statistics_match_hand_computed_values():
    stats = compute_document_statistics(pa.array(["Go go, GO 42.\n#x\n#x", None, ""]))
    expected = {
        "bytes": 19,
        "words": 6,
        "lines": 3,
        "upper_case_share": 3 / 19,
        "symbol_share": 2 / 19,
        "words_ending_in_a_letter": 4 / 6,
        "distinct_word_share": 4 / 6,
        "top_word_share": 2 / 6,
        "distinct_line_share": 2 / 3,
        "lines_ending_in_a_stop": 1 / 3,
    }
    assert {name: stats[name][0] for name in expected} == pytest.approx(expected)
    assert not any(values[1:].any() for values in stats.values())


def test_drops_only_low_quality_held_out_documents(spark, forest):
    docs_df = documents(spark, HIGH_QUALITY_DOCS[1::2] + LOW_QUALITY_DOCS[1::2])
    filtered_df = drop_low_quality(docs_df, forest)
    assert get_physical_plan(filtered_df).count("Exchange") == get_physical_plan(
        docs_df
    ).count("Exchange")
    assert sort_rows(collect_documents(filtered_df)) == HIGH_QUALITY_DOCS[1::2]


def test_edge_case_scores_depend_only_on_text(spark, forest):
    rows = score_quality(documents(spark, edge_case_documents()), forest).collect()
    assert len(rows) == len(edge_case_documents()) and all(
        0 <= row.score <= 1 for row in rows
    )
    scores = dict(rows)
    assert scores[1] == scores[2] and scores[9] == scores[10]
    assert score_quality(documents(spark, []), forest).isEmpty()


@pytest.mark.parametrize("rows", [[], HIGH_QUALITY_DOCS])
def test_score_defaults_to_one_half_without_labels(spark, rows):
    untrained_model = fit_quality_classifier(
        documents(spark, rows), make_labels_df(spark, [])
    )
    assert_rows_equal(
        score_quality(documents(spark, HIGH_QUALITY_DOCS[:1]), untrained_model),
        [(100, 0.5)],
    )


def test_training_respects_row_limit(spark):
    labels_df = make_labels_df(spark, [(row[0], 1) for row in HIGH_QUALITY_DOCS])
    forest = fit_quality_classifier(
        documents(spark, HIGH_QUALITY_DOCS * 2), labels_df, 7, BoostingParams(trees=1)
    )
    assert forest.base == pytest.approx(np.log(7.5 / 0.5))


def test_predicts_held_out_labels_without_leakage(spark, larger_sample, tmp_path):
    labels_df = queries.read_table(spark, larger_sample, "labels")
    scores_df = queries.quality_scores(spark, larger_sample)
    holdout_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    assert holdout_df.selectExpr("avg(int(predicted = quality))").first()[0] >= 0.95

    flipped_label_expr = (
        f"if({queries.HOLDOUT_CONDITION}, 1 - quality, quality) AS quality"
    )
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{larger_sample}/documents.parquet")
    assert_rows_equal(queries.quality_scores(spark, str(tmp_path)), scores_df.collect())
