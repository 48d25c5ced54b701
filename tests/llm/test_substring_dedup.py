"""Test suffix arrays against sorted slices, and substring deduplication against window counts."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starhouse.llm import queries
from starhouse.llm.substring_dedup import remove_repeats
from starhouse.llm.suffix_array import (
    compute_lcp_array,
    s_type_mask,
    build_suffix_array,
)
from tests.llm.corpus import documents, numbered, edge_case_documents, random_text
from tests.support import assert_rows_equal

BYTES_STRATEGY = st.lists(
    st.sampled_from([b"\0", b"\1", b"a", b"\xff", b"ab" * 9, b"\0" * 9])
).map(b"".join)


def reference_substring_dedup(rows, length):
    texts = [(text or "").encode() for _, text, _ in rows]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for (doc_id, _, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        removed_spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(text), removed_spans, bytes(
            b for b, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_dedup_matches_reference(spark, rows, length, **options):
    result_df = remove_repeats(documents(spark, rows), length, **options).drop("text")
    assert_rows_equal(result_df, reference_substring_dedup(rows, length))


@settings(max_examples=300)
@given(BYTES_STRATEGY, st.sampled_from([1, 5, 20, 10_000]))
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffixes = build_suffix_array(data, depth)
    prefixes = [text[i : i + depth] for i in suffixes]
    assert sorted(suffixes) == list(range(len(text))) and prefixes == sorted(prefixes)
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert compute_lcp_array(data, suffixes, depth).tolist() == expected_lcp


@given(BYTES_STRATEGY.filter(bool))
def test_s_type_mask_marks_suffixes_smaller_than_their_successor(text):
    expected = [text[i:] < text[i + 1 :] for i in range(len(text))]
    assert s_type_mask(np.frombuffer(text, np.uint8)).tolist() == expected


def test_removes_repeats_at_min_length_and_keeps_shorter_ones(spark):
    at_threshold = random_text(20, 200)[:400]
    below_threshold = random_text(21, 200)[:399]
    split_passage = random_text(22, 200)[:600]
    texts = [
        f"<{at_threshold}>{random_text(23, 100)}<{below_threshold}>",
        f"[{below_threshold}]{random_text(24, 100)}[{at_threshold}]",
        f"({random_text(25, 90)})-{{{random_text(25, 90)}}}",
        "ab" * 200 + "a",
        "cd" * 201,
        split_passage[:300],
        split_passage[300:],
        split_passage,
    ]
    assert_dedup_matches_reference(spark, edge_case_documents() + numbered(texts), 400)


@pytest.mark.parametrize(
    ("session", "length", "bucket_pieces"),
    [("spark", 2, 256), ("spark", 13, 256), ("shuffling_spark", 13, 3)],
)
def test_dense_repeats_with_and_without_oversized_buckets(
    request, session, length, bucket_pieces
):
    rng = Random(length)
    texts = [
        "".join(rng.choices("abé", (8, 8, 1), k=rng.randrange(120))) for _ in range(60)
    ]
    spark = request.getfixturevalue(session)
    assert_dedup_matches_reference(
        spark, numbered(texts + texts[:3]), length, bucket_pieces=bucket_pieces
    )


def test_removes_passage_shared_by_a_third_of_documents(spark):
    passages = (random_text(n + 1000 if n % 3 else 0.5, 90) for n in range(900))
    texts = (
        f"{random_text(n, 9)} {passage} {random_text(n + 2000, 9)}"
        for n, passage in enumerate(passages)
    )
    assert_dedup_matches_reference(spark, numbered(texts), 400, bucket_pieces=50)


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    result_df = remove_repeats(documents(spark, numbered(["1abcdé", "2abcdè"])), 4)
    assert_rows_equal(
        result_df.select("kept", "text"), [(b"1\xa9", "1\ufffd"), (b"2\xa8", "2\ufffd")]
    )


@pytest.mark.parametrize("texts", [[], ["too short", None]])
def test_removes_nothing_when_texts_are_shorter_than_min_length(spark, texts):
    assert_dedup_matches_reference(spark, numbered(texts), 400)


def test_repeated_passages_query_matches_reference_on_sample_corpus(spark, sample):
    docs_df = queries.read_table(spark, sample, "documents")
    rows = docs_df.select("doc_id", "text", "source").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(removed_spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, removed_spans, kept_bytes in reference_substring_dedup(
            rows, 400
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, sample), expected)
