"""Test fingerprints against exact Jaccard similarity and a row-per-bin reference implementation."""

from __future__ import annotations

import re

import numpy as np
import pytest

from starhouse.llm.fingerprints import (
    OnePermutationHash,
    fingerprint_to_hex,
    fingerprint_documents,
)
from starhouse.runtime import create_literal_df
from tests.llm.corpus import documents, edge_case_documents, random_text
from tests.support import get_physical_plan


def estimate_similarities(spark, scheme, pairs):
    pairs_df = create_literal_df(spark, pairs, "one string, other string")
    fingerprints_df = pairs_df.select(
        *(scheme.fingerprint(name).alias(name) for name in pairs_df.columns)
    )
    return np.array(
        fingerprints_df.select(scheme.likeness("one", "other")).collect()
    ).ravel()


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize("shingles", [2, 30, 1500])
def test_similarity_estimate_is_unbiased_regardless_of_empty_bins(
    spark, bits, shingles
):
    """Each pair shares half of its shingles, giving a Jaccard similarity of 1/3."""
    half = shingles // 2
    pairs = [
        tuple(
            f"{random_text(n, half + 4)} {random_text(n + seed_offset, half)}"
            for seed_offset in (1e6, 2e6)
        )
        for n in range(150)
    ]
    estimates = estimate_similarities(spark, OnePermutationHash(bits=bits), pairs)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.02)
    assert estimates.std() < (0.075 if bits == 1 else 0.055)


def test_similarity_is_low_for_unrelated_texts_and_one_for_equivalent_texts(spark):
    scheme = OnePermutationHash()
    unrelated = [
        (random_text(n, size), random_text(n + 1e6, size))
        for n in range(60)
        for size in (1, 200)
    ]
    assert 0 <= estimate_similarities(spark, scheme, unrelated).max() < 0.1
    equivalent = [
        (None, ""),
        ("", " \n"),
        ("A  b\tC", "a b c"),
        (random_text(1, 500), random_text(1, 500)),
    ]
    assert estimate_similarities(spark, scheme, equivalent).tolist() == [1] * len(
        equivalent
    )


def test_non_empty_bins_store_low_bits_of_min_hash(spark):
    scheme = OnePermutationHash(bins=16, shingle_words=1)
    text = random_text(3, 400)
    words_df = create_literal_df(
        spark, [(word,) for word in text.split()], "word string"
    )
    hashes_df = words_df.selectExpr(
        "shiftrightunsigned(xxhash64(0, xxhash64(word)), 1) AS hashed"
    )
    min_hashes_df = (
        hashes_df.selectExpr("int(shiftright(hashed, 59)) AS bin", "hashed")
        .groupBy("bin")
        .min()
    )
    expected_digits = (
        min_hashes_df.orderBy("bin")
        .selectExpr("xxhash64(bin, `min(hashed)`) & 15")
        .collect()
    )
    fingerprints_df = fingerprint_documents(documents(spark, [(1, text, None)]), scheme)
    assert fingerprints_df.select(fingerprint_to_hex("fingerprint")).first()[
        0
    ] == "".join(f"{n:x}" for (n,) in expected_digits)


def test_long_texts_are_not_truncated(spark):
    prefix = random_text(1, 30_000)
    pair = (f"{prefix} {random_text(2, 30_000)}", f"{prefix} {random_text(3, 30_000)}")
    assert estimate_similarities(spark, OnePermutationHash(), [pair])[
        0
    ] == pytest.approx(1 / 3, abs=0.12)


def test_edge_cases_get_fixed_length_fingerprints_without_python_udfs(spark):
    fingerprints_df = fingerprint_documents(documents(spark, edge_case_documents()))
    rows = fingerprints_df.select("doc_id", fingerprint_to_hex("fingerprint")).collect()
    assert len(rows) == len(edge_case_documents())
    assert all(re.fullmatch("[0-9a-f]{256}", digits) for _, digits in rows)
    by_id = dict(rows)
    assert by_id[1] == by_id[2] == by_id[3] != by_id[4] == by_id[5]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(fingerprints_df))
    assert fingerprint_documents(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "settings", [{"bins": 100}, {"bits": 3}, {"bins": 8}, {"shingle_words": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        OnePermutationHash(**settings)
