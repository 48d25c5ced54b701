"""Skew-resistant exact deduplication that keeps frequent texts out of the shuffle.

Each task builds a Misra-Gries summary of its SHA-256 digests. The summaries yield heavy-hitter
candidates, a second pass computes their exact counts and the row to keep, and that small table is
broadcast. Only the remaining digests are shuffled, and none of them accounts for more than
``2 / counters`` of the rows.

Texts must match exactly, with null treated as empty. The row with the largest ``doc_id`` is kept,
with null IDs ranked lowest. If that ID is duplicated, exactly one of its rows is kept. Texts are
compared in full, other columns are ignored, and empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from starhouse.functions.sql import with_columns, aliased_columns
from starhouse.llm.tasks import Columns, map_partitions
from starhouse.operators.ordering import add_unique_keys
from starhouse.runtime import stage

NUM_COUNTERS = 4096

_DIGEST_EXPR = "unhex(sha2(coalesce(text, ''), 256)) AS digest"


def exact_duplicates(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row.

    ``keep_id`` and ``group_size`` describe the row's duplicate group. ``counters`` limits the size
    of each summary and of the broadcast table. It affects the query plan but never the result.
    """
    digests_df = _compute_digests(docs)
    joined_df = digests_df.join(
        broadcast(_resolve_heavy_hitters(digests_df, counters)), "digest", "left"
    )
    frequent_df = joined_df.filter("group_size IS NOT NULL")
    digest_window = (
        "OVER (PARTITION BY digest ORDER BY doc_id DESC, row DESC"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    infrequent_df = with_columns(
        joined_df.filter("group_size IS NULL"),
        keep_id=f"first(doc_id) {digest_window}",
        keep_row=f"first(row) {digest_window}",
        group_size=f"count(*) {digest_window}",
    )
    return frequent_df.unionByName(infrequent_df).selectExpr(
        "doc_id", "keep_id", "group_size", "row = keep_row AS kept", "digest"
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return one row per distinct text. Duplicates of frequent texts are dropped map-side."""
    heavy_hitters_df = _resolve_heavy_hitters(_compute_digests(docs), counters)
    candidates_df = (
        docs.selectExpr("struct(*) AS document", _DIGEST_EXPR)
        .join(broadcast(heavy_hitters_df), "digest", "left")
        .filter("group_size IS NULL OR document.doc_id <=> keep_id")
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY digest ORDER BY document.doc_id DESC)"
    )
    return (
        with_columns(candidates_df, place=row_number_expr)
        .filter("place = 1")
        .select("document.*")
    )


def misra_gries(batches: Iterable[pa.RecordBatch], counters: int) -> Iterator[Columns]:
    """Yield a Misra-Gries summary of at most ``counters`` digests and their counts.

    Each count is underestimated by at most ``rows / (counters + 1)``. Batches are merged as
    described in Agarwal et al., "Mergeable Summaries" (2012).
    """
    digests = pa.array([], pa.binary())
    counts = np.zeros(0, np.int64)
    for batch in batches:
        encoded = pa.concat_arrays([digests, batch["digest"]]).dictionary_encode()
        weights = np.concatenate([counts, np.ones(batch.num_rows)])
        counts = np.bincount(encoded.indices.to_numpy(), weights).astype(np.int64)
        if len(counts) > counters:
            counts -= np.partition(counts, -counters - 1)[-counters - 1]
        digests = encoded.dictionary.filter(counts > 0)
        counts = counts[counts > 0]
    yield digests, counts


def _compute_digests(docs: DataFrame) -> DataFrame:
    return add_unique_keys(
        docs.selectExpr("bigint(doc_id) AS doc_id", _DIGEST_EXPR), "row"
    )


def _resolve_heavy_hitters(digests_df: DataFrame, counters: int) -> DataFrame:
    """Return the exact count and row to keep for each heavy hitter (under ``counters`` rows)."""
    summaries_df = map_partitions(
        digests_df.select("digest"),
        partial(misra_gries, counters=counters),
        "digest binary, n bigint",
    )
    merged_df = summaries_df.groupBy("digest").agg(*aliased_columns(n="sum(n)"))
    candidates_df = merged_df.filter(
        f"n > {max(1, digests_df.count() // counters)}"
    ).select("digest")
    groups_df = (
        digests_df.join(broadcast(candidates_df), "digest")
        .groupBy("digest")
        .agg(*aliased_columns(winner="max(struct(doc_id, row))", group_size="count(*)"))
    )
    return stage(
        groups_df.selectExpr(
            "digest", "winner.doc_id AS keep_id", "winner.row AS keep_row", "group_size"
        )
    )
