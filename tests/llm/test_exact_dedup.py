"""Test exact deduplication against a dictionary-based reference implementation."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    misra_gries,
)
from tests.llm.corpus import documents, numbered, edge_case_documents, collect_documents
from tests.support import assert_rows_equal

ROWS = edge_case_documents() + numbered(
    "hot" if n % 3 == 0 else f"text {n % 150}" for n in range(600)
)


def expected_duplicate_groups():
    groups = defaultdict(list)
    for doc_id, text, _ in ROWS:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        yield text, ids, max(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )


@given(st.lists(st.lists(st.integers(0, 9), min_size=1), min_size=1), st.integers(1, 5))
def test_misra_gries_respects_size_and_error_bounds(batches, counters):
    digests = [[bytes([value]) for value in batch] for batch in batches]
    ((candidates, counts),) = misra_gries(
        (pa.record_batch({"digest": batch}) for batch in digests), counters
    )
    summary = dict(zip(candidates.to_pylist(), counts))
    exact_counts = Counter(sum(digests, []))
    assert len(summary) <= counters
    for digest, count in exact_counts.items():
        assert (
            0 <= count - summary.get(digest, 0) <= exact_counts.total() / (counters + 1)
        )


@pytest.mark.parametrize("counters", [3, 4096])
def test_assigns_duplicate_groups_regardless_of_heavy_hitter_count(spark, counters):
    expected = [
        (
            doc_id,
            keep_id,
            len(ids),
            index == ids.index(keep_id),
            sha256(text.encode()).digest(),
        )
        for text, ids, keep_id in expected_duplicate_groups()
        for index, doc_id in enumerate(ids)
    ]
    assert_rows_equal(exact_duplicates(documents(spark, ROWS), counters), expected)


@pytest.mark.parametrize("counters", [3, 4096])
def test_keeps_one_row_per_distinct_text(spark, counters):
    deduplicated = collect_documents(
        drop_exact_duplicates(documents(spark, ROWS), counters)
    )
    expected = Counter(
        (keep_id, text) for text, _, keep_id in expected_duplicate_groups()
    )
    assert Counter((doc_id, text or "") for doc_id, text, _ in deduplicated) == expected


@pytest.mark.parametrize("operator", [exact_duplicates, drop_exact_duplicates])
def test_empty_input_returns_empty_result(spark, operator):
    assert operator(documents(spark, [])).isEmpty()
