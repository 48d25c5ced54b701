"""Test URL filtering against brute-force rule matching. All hosts are synthetic."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from starhouse.llm.url_filter import (
    DigestArray,
    build_index,
    drop_blocked,
    classify_urls,
)
from starhouse.runtime import create_literal_df
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, numbered
from tests.support import assert_rows_equal, get_physical_plan

RULES = [
    ("test", "/", "allow"),
    ("a.test", "/x/", "block"),
    ("b.a.test", "/x/", "allow"),
    ("b.a.test", "/", "block"),
    ("test", "/x/a-long-path/", "block"),
    ("bücher.test", "/é", "block"),
    ("bare.test", "", "block"),
]


def make_index(spark, rules, **options):
    rules_df = create_literal_df(
        spark, rules, "host string, path string, verdict string"
    )
    return build_index(rules_df, **options)


def pages(spark, rows):
    return documents(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )


@pytest.fixture(scope="module")
def index(spark):
    return make_index(spark, RULES, segment_bytes=100)


def test_longest_matching_rule_takes_precedence(spark, index):
    hosts = [
        "test",
        "a.test",
        "b.a.test",
        "c.b.a.test",
        "ba.test",
        "a.test:80",
        "atest",
        "",
    ]
    hosts += ["bücher.test", "bare.test", "a." * 20_000 + "test"]
    paths = [
        "",
        "/",
        "/x",
        "/x/",
        "/X/",
        "/x/a-long-path/1",
        "/été",
        "/x/" + "y" * 50_000,
    ]
    url_parts = list(product(hosts, paths))
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matches = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                rule_host + path_prefix,
                verdict,
            )
            for rule_host, path_prefix, verdict in RULES
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        expected.append(
            (page_id, host, path, *max(matches, default=(0, 0, None, "allow"))[2:])
        )
    classified_df = classify_urls(
        pages(spark, numbered((f"https://{h}{p}" for h, p in url_parts), 0)), index
    )
    assert_rows_equal(classified_df, expected)


def test_handles_edge_case_urls_and_duplicate_rows(spark, index):
    cases = {
        None: ("", "", None, "block"),
        "": ("", "", None, "block"),
        "a.test/x/": ("", "", None, "block"),
        "HTTP://A.Test/x/?to=ftp://b/#c": ("a.test", "/x/", "a.test/x/", "block"),
        "://Ü.test#/x/": ("Ü.test", "", None, "block"),
        "x://test/line\nfeed": ("test", "/line\nfeed", "test/", "allow"),
    }
    classified_df = classify_urls(
        pages(spark, [(None, url, None) for url in cases] * 2), index, "block"
    )
    assert_rows_equal(
        classified_df, [(None, *expected) for expected in cases.values()] * 2
    )
    assert classify_urls(pages(spark, []), index).isEmpty()


def test_drops_blocked_pages_without_shuffle(spark, index):
    pages_df = pages(spark, numbered(["http://a.test/x/1", "http://a.test/y", None]))
    allowed_df = drop_blocked(pages_df, index)
    assert allowed_df.columns[3:] == CONFLICTING_COLUMNS
    assert_rows_equal(allowed_df.select("page_id"), [(101,), (102,)])
    assert get_physical_plan(allowed_df).count("Exchange") == get_physical_plan(
        pages_df
    ).count("Exchange")


def test_handles_edge_case_rules(spark):
    rules = [
        (None, "/", "block"),
        ("c.test", "/", None),
        ("A.test", None, "allow"),
        ("a.test", "", "block"),
        ("b.test", "x", "block"),
    ]
    pages_df = pages(spark, numbered(["x://a.test", "x://b.test/x", "x://c.test/"]))
    classified_df = classify_urls(pages_df, make_index(spark, rules)).select(
        "rule", "verdict"
    )
    assert_rows_equal(
        classified_df, [("a.test", "block"), ("b.test/x", "block"), (None, "allow")]
    )
    assert drop_blocked(pages_df, make_index(spark, [])).count() == 3
    with pytest.raises(ValueError, match="at most 10"):
        make_index(spark, rules, most_bytes=10)


def test_hash_collisions_are_resolved_by_comparing_keys():
    digest = np.uint64(xxhash.xxh64_intdigest(b"wanted", 42)).view(np.int64)
    for keys, verdict in ((["other", "wanted", "third"], "wanted"), (["other"], None)):
        segment = pa.record_batch(
            {"digest": [digest] * len(keys), "key": keys, "verdict": keys}
        )
        assert DigestArray([segment]).verdicts(["wanted", "absent"]) == [verdict, None]


def test_index_segments_are_written_without_collecting_to_driver(spark, monkeypatch):
    with monkeypatch.context() as patch:
        for method_name in ("collect", "toLocalIterator", "toArrow", "toPandas"):
            patch.setattr(
                type(spark.range(0)),
                method_name,
                lambda *_: pytest.fail("Rows were fetched."),
            )
        index = make_index(spark, RULES, segment_bytes=100)
    pages_df = pages(
        spark, numbered(["x://a.test/x/", "x://a.test/y", "x://bücher.test/é"])
    )
    assert len(index.file_names) > 1
    assert_rows_equal(drop_blocked(pages_df, index).select("page_id"), [(101,)])


def test_large_rule_list_is_split_into_segments(spark):
    even_ids_df = spark.range(0, 200_000, 2)
    rules_df = even_ids_df.selectExpr(
        "id || '.test' host", "'/' path", "'block' verdict"
    )
    index = build_index(rules_df, segment_bytes=1 << 20)
    pages_df = spark.range(20_000).selectExpr(
        "id", "'http://www.' || id || '.test/a' AS url"
    )
    assert len(index.file_names) > 5
    assert_rows_equal(
        drop_blocked(pages_df, index).select("id"), [(n,) for n in range(1, 20_000, 2)]
    )
