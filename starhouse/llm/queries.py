"""Queries that run the corpus operators on a folder of Parquet tables with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starhouse.functions.sql import literal
from starhouse.llm import (
    exact_dedup,
    lm_scoring,
    mixing,
    near_dedup,
    packing,
    pii,
    quality,
    substring_dedup,
    url_filter,
)
from starhouse.llm.boosting import Forest
from starhouse.llm.pii_patterns import PATTERNS
from starhouse.runtime import create_literal_df

TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SOURCE_WEIGHTS = (1, 2, 3)

# Hold out 20% of the documents from training so the classifier can be evaluated on them.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def find_tokenizer_file(folder: str | None = None) -> Path:
    """Return the path of the production tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def fit_quality_model(docs: DataFrame, folder: str) -> Forest:
    """Train the quality classifier on the folder's labels, excluding the holdout set."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return quality.fit_quality_classifier(
        docs, labels.filter(f"NOT ({HOLDOUT_CONDITION})")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document segment's position in the training sequences and its token id checksum."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_documents(docs, find_tokenizer_file(), EOS_TOKEN_ID).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    return lm_scoring.score_documents(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII pattern match counts, a digest of those matches, and all PII spans."""
    docs = read_table(spark, folder, "documents")
    serialize_template = "array_join(transform({}, one -> concat_ws(':', one.kind, one.start, one.end)), ',')"
    matches_expr = (
        f"filter(spans, span -> span.kind IN ({', '.join(map(literal, PATTERNS))}))"
    )
    return pii.detect_pii(docs, pii.fit_tagger_on_synthetic_data(docs)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERNS
        ),
        f"sha2({serialize_template.format(matches_expr)}, 256) AS base_sha256",
        f"{serialize_template.format('spans')} AS spans",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling 1, 2, 3."""
    docs = read_table(spark, folder, "documents")
    report = mixing.mix_sources(docs, mixing.cyclic_weights(SOURCE_WEIGHTS)).report()
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return substring deduplication statistics and a digest of the remaining bytes per document."""
    return substring_dedup.remove_repeats(
        read_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, folder, "documents")
    return quality.score_quality(docs, fit_quality_model(docs, folder)).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {quality.QUALITY_THRESHOLD}D) AS predicted",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    groups = exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using four-word shingles."""
    return near_dedup.near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=4
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return url_filter.classify_urls(
        read_table(spark, folder, "pages"), url_filter.build_index(rules)
    )
