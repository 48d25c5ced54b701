"""Test PII patterns against plain regexes, and the tagger against brute force and held-out data.

All names, addresses, numbers and keys in this file are synthetic test data.
"""

from __future__ import annotations

import re
import time
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starhouse.llm import pii, queries
from starhouse.llm.pii_examples import generate_synthetic_examples
from starhouse.llm.pii_patterns import PATTERNS, find_pattern_spans
from starhouse.llm.skip_chain import SKIP, TokenGraph, SkipChain
from tests.llm.corpus import documents, numbered, edge_case_documents, collect_documents
from tests.support import assert_rows_equal, sort_rows

FRAGMENTS = [
    *"a@.-+ (é0",
    "1.2.",
    "255",
    "256",
    "x@y.z",
    "4111 1111 1111 1111",
    "+49 30 1234",
]


def reference_spans(text):
    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        luhn_sum = sum(
            n if i % 2 == 0 else 2 * n - 9 * (n > 4) for i, n in enumerate(digits[::-1])
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def found_in(text, tagger):
    return [
        (kind, text[start:end])
        for kind, start, end in pii.tag_texts(pa.array([text]), tagger)[0]
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.fit_tagger_on_synthetic_data(documents(spark, edge_case_documents()))


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(pa.array([text])) == [reference_spans(text)]


def test_long_runs_do_not_cause_quadratic_backtracking():
    text = f"{'a' * 300_000} x@y.z {'0' * 300_000} {'0' * 9000}.2.3.4"
    start_time = time.process_time()
    (spans,) = find_pattern_spans(pa.array([text]))
    assert [span.kind for span in spans] == ["email", "ip"]
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(("edges", "tolerance"), [(3, 1e-9), (4, 0.02)])
def test_belief_propagation_is_exact_on_trees_and_approximate_on_cycles(
    edges, tolerance
):
    rng = np.random.default_rng(0)
    model = SkipChain(rng.normal(size=(4, 3)), np.array([0.6, 1.0]))
    edge_list = np.array([(0, 1, 0), (2, 3, 0), (0, 2, 1), (1, 3, 1)][:edges])
    expected = np.zeros((4, 3))
    for labels in map(np.array, product(range(3), repeat=4)):
        edge_scores = model.agreement[edge_list[:, 2]] * (
            labels[edge_list[:, 0]] == labels[edge_list[:, 1]]
        )
        expected[range(4), labels] += np.exp(
            model.unary[range(4), labels].sum() + edge_scores.sum()
        )
    actual, _ = model.marginals(TokenGraph(np.arange(4)[:, None], *edge_list.T))
    assert actual == pytest.approx(expected / expected[0].sum(), abs=tolerance)


def test_label_propagates_to_distant_mentions_only_through_skip_edges(tagger):
    filler = "größer und größer. " * 5000
    text = f"Élodie Vantrop spoke. {filler}We met Dr. Élodie Vantrop, and VANTROP won."
    names = ["Élodie Vantrop", "Élodie Vantrop", "VANTROP"]
    assert found_in(text, tagger) == [("name", name) for name in names]
    chain_only_weights = tagger.agreement.copy()
    chain_only_weights[SKIP] = 0
    assert ("name", "VANTROP") not in found_in(
        text, SkipChain(tagger.unary, chain_only_weights)
    )


@pytest.mark.parametrize("repeats", [1, 3, 200])
def test_repeated_mentions_inherit_label_from_mention_with_context_cue(tagger, repeats):
    text = f"ask Mrs. Quillon. {'then Quillon left. ' * repeats}"
    assert found_in(text, tagger) == [("name", "Quillon")] * (repeats + 1)
    assert (
        found_in(f"turn the key. Then go. {'so. Then stop. ' * repeats}", tagger) == []
    )


def test_detects_secrets_and_alternate_formats_alongside_pattern_matches(tagger):
    key = "9f2c41d07be35a68c90d1e2f3a4b5c6d"
    text = f'call +1 (555) 010-4477 or 555.010.4477, set token = "{key}" and paste {key} there'
    model_entities = [("identifier", "555.010.4477"), ("secret", key), ("secret", key)]
    assert found_in(text, tagger) == [("phone", "+1 (555) 010-4477"), *model_entities]


@pytest.mark.parametrize("setting", ['password = "{}"', "password: {}", "token = '{}'"])
def test_detects_lowercase_secret_after_context_cue(tagger, setting):
    secret = "correcthorse"  # Dummy value, not a real credential.
    text = f"set {setting.format(secret)} and then type {secret} and go"
    assert found_in(text, tagger) == [("secret", secret)] * 2


@pytest.mark.parametrize(
    "name", ["Quillon", "Квиллон", "Κιλλονάς", "Łukwil", "Šimbrel"]
)
def test_detects_titled_name_in_any_script_and_case(tagger, name):
    case_variants = [name.lower(), name, name.upper()]
    text = "so {} left, and Dr. {} left before {} left".format(*case_variants)
    assert found_in(text, tagger) == [("name", variant) for variant in case_variants]


def test_ignores_ordinary_words_after_context_cue(tagger):
    text = "the key is that the password is required. I miss the name of the account, the end"
    assert found_in(f"{text}. Here is the secret: the card was lost", tagger) == []


def test_rejects_tagger_with_mismatched_features(tagger):
    with pytest.raises(ValueError, match="fit it again"):
        found_in("Dear Ana,", SkipChain(tagger.unary[:-1], tagger.agreement))


def test_ignores_clean_text_and_does_not_leak_labels_across_documents(tagger):
    texts = ["we thank Mr. Marsh", "Marsh birds nest in May 2021."]
    texts += ["The key Findings: 42 of 365. Dr", "Who knows"]
    texts += ["mail x@y.org Today", "What is your name. Tell me."]
    kinds = [
        [span.kind for span in spans]
        for spans in pii.tag_texts(pa.array(texts), tagger)
    ]
    assert kinds == [["name"], [], [], [], ["email"], []]


def test_precision_and_recall_on_held_out_examples(tagger):
    texts, injected_spans = zip(
        *generate_synthetic_examples(["Some plain words. And some more."], 200, seed=99)
    )
    true_spans = [
        [*spans, *reference_spans(text)] for text, spans in zip(texts, injected_spans)
    ]
    predicted_spans = pii.tag_texts(pa.array(texts), tagger)
    expected, actual = (
        {(row, *span[1:]) for row, spans in enumerate(spans_by_doc) for span in spans}
        for spans_by_doc in (true_spans, predicted_spans)
    )
    assert len(expected & actual) >= 0.95 * max(len(expected), len(actual))


def test_tags_and_redacts_edge_case_rows_without_truncation(spark, tagger):
    long_prefix = "😀 " * 100_000
    rows = edge_case_documents() + numbered(
        [f"{long_prefix}a@b.cc", "at 10.0.0.1@b.cc, said Mr. Oke"]
    )
    spans_df = pii.detect_pii(documents(spark, rows), tagger)
    expected = [
        (100, [("email", 200_000, 200_006)]),
        (101, [("email", 3, 16), ("ip", 3, 11), ("name", 27, 30)]),
    ]
    assert_rows_equal(
        spans_df, [(row[0], []) for row in edge_case_documents()] + expected
    )
    redacted_rows = edge_case_documents() + numbered(
        [f"{long_prefix}[email]", "at [email], said Mr. [name]"]
    )
    assert sort_rows(
        collect_documents(pii.redact(documents(spark, rows), tagger))
    ) == sort_rows(redacted_rows)


def test_trains_tagger_on_empty_input(spark):
    tagger = pii.fit_tagger_on_synthetic_data(documents(spark, []))
    assert pii.detect_pii(documents(spark, []), tagger).isEmpty()
    assert found_in("Dear Ana,", tagger) == [("name", "Ana")]
    assert found_in("", tagger) == []


def test_personal_data_query_matches_reference_on_sample_corpus(spark, larger_sample):
    docs_df = queries.read_table(spark, larger_sample, "documents")
    text_by_id = dict(docs_df.select("doc_id", "text").collect())
    rows = queries.personal_data(spark, larger_sample).collect()
    assert len(rows) == len(text_by_id)
    for row in rows:
        spans = sorted(
            reference_spans(text_by_id[row.doc_id]), key=lambda span: span[1]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", text_by_id[row.doc_id])
