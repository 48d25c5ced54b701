"""Exact substring deduplication: remove long repeated passages using suffix arrays.

A single suffix array would be many times the size of the corpus, so the work is partitioned by
content. A window is a substring of ``min_length`` bytes. Its anchor is its minimizer, the smallest
hash of the k-mers it contains, so identical windows have the same anchor wherever they occur.
Consecutive windows with the same anchor form a chunk (``pieces`` in parameter names).

Only chunk keys are shuffled at first, and chunks whose anchor occurs nowhere else are pruned. The
remaining chunks are deduplicated, fetched with their copy counts, and bucketed by anchor. Each
bucket is suffix-sorted, and the longest common prefixes (LCP) of adjacent suffixes identify the
repeats. If a skewed anchor has more distinct chunks than the bucket limit, its chunks are spread
evenly instead and their windows are counted by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from starhouse.functions.sql import with_columns, aliased_columns
from starhouse.llm.arrays import (
    RaggedArray,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)
from starhouse.llm.counting import CountLookup, join_counts
from starhouse.llm.documents import LOCATOR_EXPR, select_id_and_text
from starhouse.llm.suffix_array import compute_lcp_array, build_suffix_array
from starhouse.llm.tasks import Columns, map_groups, map_slices, compute_num_partitions
from starhouse.llm.text import sliding_reduce, window_hashes
from starhouse.operators.joins import join_lookups
from starhouse.runtime import stage, stage_with_metrics

MIN_LENGTH = 400
CHUNKS_PER_BUCKET = 256

# Cap the windows per chunk, because the anchor never changes in periodic text.
_WINDOWS_PER_CHUNK = 1024
_SLICE_BYTES = 1 << 18
_WINDOWS_PER_BLOCK = 1 << 20
_CHUNK_SCHEMA = "locator string, start int, windows int, anchor bigint, digest binary, periodic boolean"
_REPEAT_SCHEMA = "digest binary, first int, count int"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary"


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    bucket_pieces: int = CHUNKS_PER_BUCKET,
) -> DataFrame:
    """Remove every byte covered by a repeated substring of at least ``min_length`` UTF-8 bytes.

    Occurrences may be in the same document and may overlap, but never span documents. All copies
    are removed, including those in duplicate rows. Repeats are detected on the original input only.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges,
    the ``kept`` bytes, and those bytes decoded as ``text``, with split characters replaced by U+FFFD.
    Null texts are treated as empty, null ids are passed through, other columns are ignored, and empty
    input produces empty output. Texts may be of any length. ``bucket_pieces`` limits the distinct
    chunks per bucket and affects only the execution plan, not the result.
    """
    if min_length < 2:
        raise ValueError("min_length has to be at least 2.")
    texts = with_columns(select_id_and_text(docs), locator=LOCATOR_EXPR)
    chunks = stage(
        map_slices(
            texts,
            partial(_split_into_chunks, length=min_length),
            _CHUNK_SCHEMA,
            _SLICE_BYTES,
        )
    )
    anchors = chunks.groupBy("anchor").agg(
        *aliased_columns(recurs="count(*) > 1 OR bool_or(periodic)")
    )
    candidates = stage(
        chunks.join(stage(anchors.filter("recurs")), "anchor", "left_semi")
    )

    repeats = _find_repeats(
        _fetch_distinct_chunks(texts, candidates, min_length), min_length, bucket_pieces
    )
    span_expr = f"struct(start + first AS start, start + first + count + {min_length - 1} AS end)"
    matches = candidates.join(stage(repeats), "digest")
    spans = matches.groupBy("locator").agg(
        *aliased_columns(spans=f"collect_set({span_expr})")
    )
    texts_with_spans = join_lookups(texts, ("locator", stage(spans))).drop("locator")
    return with_columns(
        map_slices(texts_with_spans, _remove_spans, _RESULT_SCHEMA),
        text="make_valid_utf8(string(kept))",
    )


def _fetch_distinct_chunks(
    texts: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Return the ``digest``, ``anchor``, number of ``copies`` and ``content`` of each distinct chunk."""
    distinct_chunks = candidates.groupBy("digest", "anchor", "windows").agg(
        *aliased_columns(copies="count(*)", at="min(struct(locator, start))")
    )
    chunks_by_locator = distinct_chunks.groupBy("at.locator").agg(
        *aliased_columns(
            wanted="collect_list(struct(digest, anchor, copies, at.start, windows))"
        )
    )
    source_texts = join_lookups(texts, ("locator", stage(chunks_by_locator))).filter(
        "wanted IS NOT NULL"
    )
    schema = "digest binary, anchor bigint, copies bigint, content binary"
    contents = map_slices(
        source_texts.drop("doc_id"),
        partial(_extract_chunk_contents, length=length),
        schema,
    )
    return stage(contents.distinct())


def _find_repeats(pieces: DataFrame, length: int, bucket_pieces: int) -> DataFrame:
    """Find each chunk's runs of repeated windows, as ``count`` windows starting at offset ``first``."""
    bucket_sizes = pieces.groupBy("anchor").count()
    skewed_anchors, metrics = stage_with_metrics(
        bucket_sizes.filter(f"count > {bucket_pieces}"), pieces="sum(count)"
    )
    search = partial(_search_suffix_array, length=length)
    if not metrics["pieces"]:
        return map_groups(pieces, "anchor", search, _REPEAT_SCHEMA, _SLICE_BYTES)

    flagged_chunks = join_lookups(pieces, ("anchor", skewed_anchors))
    num_blocks = compute_num_partitions(
        pieces, metrics["pieces"] * length, _WINDOWS_PER_BLOCK
    )
    skewed_repeats = join_counts(
        with_columns(
            flagged_chunks.filter("count IS NOT NULL"),
            block=f"pmod(hash(digest), {num_blocks})",
        ),
        explode=partial(_iter_window_keys, length=length),
        finish=partial(_find_repeats_from_counts, length=length),
        schema=_REPEAT_SCHEMA,
        blocks=num_blocks,
        partitions=num_blocks,
    )
    unskewed_chunks = flagged_chunks.filter("count IS NULL")
    return map_groups(
        unskewed_chunks, "anchor", search, _REPEAT_SCHEMA, _SLICE_BYTES
    ).union(skewed_repeats)


def _window_start_mask(sequences: RaggedArray, length: int) -> np.ndarray:
    """Return a mask of the positions where a full window fits within its sequence."""
    num_windows = np.maximum(sequences.lengths - length + 1, 0)
    run_lengths = np.column_stack(
        [num_windows, sequences.lengths - num_windows]
    ).ravel()
    return np.repeat(np.tile([True, False], sequences.size), run_lengths)


def _split_into_chunks(batch: pa.RecordBatch, length: int) -> Columns:
    """Split texts into chunks. A chunk containing its anchor twice is periodic and may match itself."""
    texts = RaggedArray.from_binary(batch["text"])
    kmer_size = 1 << (length // 6).bit_length()
    hashes = window_hashes(texts.values, kmer_size)
    anchors = sliding_reduce(hashes, length - kmer_size + 1, np.minimum)
    is_valid = _window_start_mask(texts, length)[: len(anchors)]

    run_starts = np.flatnonzero(run_start_mask(anchors, is_valid))
    run_starts, run_ends = (
        run_starts[is_valid[run_starts]],
        np.append(run_starts, len(anchors))[1:][is_valid[run_starts]],
    )
    chunks_per_run = -(-(run_ends - run_starts) // _WINDOWS_PER_CHUNK)
    starts = np.repeat(run_starts, chunks_per_run) + _WINDOWS_PER_CHUNK * concat_ranges(
        0, chunks_per_run
    )
    num_windows = np.minimum(
        np.repeat(run_ends, chunks_per_run) - starts, _WINDOWS_PER_CHUNK
    )

    content = memoryview(texts.values)
    digests = []
    is_periodic = []
    for start, end in zip(
        starts.tolist(), (starts + num_windows + length - 1).tolist()
    ):
        digests.append(xxhash.xxh3_128_digest(content[start:end]))
        is_periodic.append(
            np.count_nonzero(hashes[start : end - kmer_size + 1] == anchors[start]) > 1
        )
    row_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    return (
        batch["locator"].take(row_indices),
        starts - texts.offsets[row_indices],
        num_windows,
        anchors[starts].view(np.int64),
        digests,
        is_periodic,
    )


def _extract_chunk_contents(batch: pa.RecordBatch, length: int) -> Columns:
    texts = RaggedArray.from_binary(batch["text"])
    chunk_refs = batch["wanted"]
    digests, anchors, copies, starts, num_windows = chunk_refs.flatten().flatten()
    starts = starts.to_numpy() + np.repeat(
        texts.offsets[:-1], chunk_refs.value_lengths().to_numpy()
    )
    ends = starts + num_windows.to_numpy() + length - 1
    data = texts.values.tobytes()
    return (
        digests,
        anchors,
        copies,
        [data[start:end] for start, end in zip(starts, ends)],
    )


def _search_suffix_array(pieces: pa.RecordBatch, length: int) -> Columns:
    """Find repeated windows as runs of equal suffix array entries with at least two copies in total."""
    contents = RaggedArray.from_binary(pieces["content"])
    copies = np.repeat(pieces["copies"].to_numpy(), contents.lengths)
    copies *= _window_start_mask(contents, length)
    suffixes = build_suffix_array(contents.values, length)
    run_ids = np.cumsum(compute_lcp_array(contents.values, suffixes, length) < length)
    is_repeated = np.zeros(len(suffixes), bool)
    is_repeated[suffixes] = np.bincount(run_ids, copies[suffixes])[run_ids] > 1
    return _encode_runs(pieces["digest"], contents, is_repeated & (copies > 0))


def _iter_window_keys(pieces: pa.Table, length: int) -> Iterator[np.ndarray]:
    contents = RaggedArray.from_binary(pieces["content"].combine_chunks())
    yield window_hashes(contents.values, length)[
        np.flatnonzero(_window_start_mask(contents, length))
    ]


def _find_repeats_from_counts(
    pieces: pa.Table, counts: CountLookup, length: int
) -> Columns:
    contents = RaggedArray.from_binary(pieces["content"].combine_chunks())
    is_window_start = _window_start_mask(contents, length)
    window_counts = counts(0, *_iter_window_keys(pieces, length))
    is_repeated = is_window_start & np.repeat(
        pieces["copies"].to_numpy() > 1, contents.lengths
    )
    is_repeated[is_window_start] |= window_counts > 1
    return _encode_runs(pieces["digest"], contents, is_repeated)


def _encode_runs(
    digests: pa.Array, contents: RaggedArray, is_repeated: np.ndarray
) -> Columns:
    starts, ends = find_true_runs(is_repeated)
    row_indices = np.searchsorted(contents.offsets, starts, "right") - 1
    return (
        digests.take(row_indices),
        starts - contents.offsets[row_indices],
        ends - starts,
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    """Merge and remove each text's spans. Offsets are padded so spans never merge across texts."""
    texts = RaggedArray.from_binary(batch["text"])
    spans = batch["spans"]
    padded_offsets = lengths_to_offsets(texts.lengths + 1)
    base_offsets = np.repeat(
        padded_offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        np.sort(base_offsets + bound.to_numpy()) for bound in spans.flatten().flatten()
    )
    has_gap = starts[1:] > ends[:-1]
    starts, ends = np.append(starts[:1], starts[1:][has_gap]), np.append(
        ends[:-1][has_gap], ends[-1:]
    )

    row_indices = np.searchsorted(padded_offsets, starts, "right") - 1
    keep_mask = np.ones(len(texts.values), bool)
    for start, end in zip(starts - row_indices, ends - row_indices):
        keep_mask[start:end] = False
    removed_lengths = np.bincount(row_indices, ends - starts, texts.size).astype(
        np.int64
    )
    bounds = [
        pa.array(bound - padded_offsets[row_indices], pa.int32())
        for bound in (starts, ends)
    ]
    removed_spans = pa.ListArray.from_arrays(
        np.searchsorted(starts, padded_offsets),
        pa.StructArray.from_arrays(bounds, ["start", "end"]),
    )
    remaining = RaggedArray(
        texts.values[keep_mask], lengths_to_offsets(texts.lengths - removed_lengths)
    )
    return batch["doc_id"], texts.lengths, removed_spans, remaining.to_binary()
