"""Test language model scores against a recursive reference implementation using n-gram counters."""

from __future__ import annotations

from collections import Counter
from math import log10

import pytest
from pyspark.sql.functions import spark_partition_id

from starhouse.llm.lm_scoring import score_documents
from tests.llm.corpus import (
    documents,
    numbered,
    edge_case_documents,
    random_text,
    split_words,
)
from tests.support import assert_rows_equal, get_physical_plan


def reference_scores(rows, order, backoff=0.4, trusted=None):
    def count_ngrams(words):
        spans = (
            (end - n, end)
            for n in range(1, order + 1)
            for end in range(n, len(words) + 1)
        )
        return Counter(words[start:end] for start, end in spans) + Counter(
            {(): len(words)}
        )

    tokenized_texts = [tuple(split_words(text)) for _, text, _ in rows]
    corpus_counts = Counter()
    for _, text, _ in rows if trusted is None else trusted:
        corpus_counts.update(count_ngrams(tuple(split_words(text))))

    for (doc_id, _, _), words in zip(rows, tokenized_texts):
        doc_counts = count_ngrams(words) if trusted is None else Counter()
        log10_score, n_backoffs, n_unseen = 0.0, 0, 0
        for end in range(1, len(words) + 1):
            ngram = words[max(0, end - order) : end]
            discount = 1
            while ngram and corpus_counts[ngram] == doc_counts[ngram]:
                ngram = ngram[1:]
                discount = discount * backoff
                n_backoffs = n_backoffs + 1
            context_count = corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]]
            frequency = (
                (corpus_counts[ngram] - doc_counts[ngram]) / context_count
                if ngram
                else 1 / (context_count + 1)
            )
            log10_score = log10_score + log10(discount * frequency)
            n_unseen = n_unseen + (not ngram)
        perplexity = 10 ** (-log10_score / len(words)) if words else None
        yield doc_id, len(words), n_backoffs, n_unseen, log10_score, perplexity


@pytest.mark.parametrize(
    ("order", "session"), [(1, "spark"), (3, "spark"), (4, "shuffling_spark")]
)
def test_scores_match_reference(request, order, session):
    rows = edge_case_documents() + numbered(
        random_text(seed, seed, vocabulary=12) for seed in range(60)
    )
    docs_df = documents(request.getfixturevalue(session), rows)
    assert_rows_equal(
        score_documents(docs_df, order, block_bytes=20_000),
        reference_scores(rows, order),
    )


@pytest.mark.parametrize("trusted_texts", [0, 40])
def test_uses_only_trusted_corpus_counts_when_provided(spark, trusted_texts):
    rows = edge_case_documents() + numbered(
        random_text(seed, seed, vocabulary=12) for seed in range(60)
    )
    trusted_rows = numbered(
        random_text(seed, seed, vocabulary=10) for seed in range(trusted_texts)
    )
    scores_df = score_documents(
        documents(spark, rows), trusted=documents(spark, trusted_rows)
    )
    assert_rows_equal(scores_df, reference_scores(rows, 3, trusted=trusted_rows))


def test_duplicate_rows_do_not_cause_partition_skew(shuffling_spark):
    rows = [(None, random_text(0.5, 20), "web")] * 300 + numbered(
        random_text(n, 20) for n in range(600)
    )
    scores_df = score_documents(documents(shuffling_spark, rows))
    scored_rows = scores_df.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in scored_rows).values()) < len(rows) / 5
    assert_rows_equal(scores_df, reference_scores(rows, 3))


def test_score_matches_hand_computed_value(spark):
    """In the other documents, 'a' is two of six words, 'b' follows it once, and 'z' is unseen."""
    scores_df = score_documents(
        documents(spark, numbered(["A b z", "a b c", "c a c"], 1))
    )
    row = scores_df.filter("doc_id = 1").first()
    assert (row.n_words, row.n_backoffs, row.n_unseen) == (3, 3, 1)
    assert row.log10_score == pytest.approx(log10(2 / 6 * 1 / 2 * 0.4**3 / 7))


def test_plan_shuffles_texts_once_and_counts_twice(spark):
    scores_df = score_documents(
        spark.range(50).selectExpr("id AS doc_id", "'a b ' || id AS text")
    )
    scores_df.collect()
    final_plan = get_physical_plan(scores_df).partition("Initial Plan")[0]
    assert (final_plan.count("- Exchange "), final_plan.count("- ReusedExchange ")) == (
        3,
        1,
    )


@pytest.mark.parametrize("texts", [[], [None, ""], ["all alone, all alone"]])
def test_handles_empty_and_single_document_corpora(spark, texts):
    rows = numbered(texts)
    assert_rows_equal(
        score_documents(documents(spark, rows)), reference_scores(rows, 3)
    )
