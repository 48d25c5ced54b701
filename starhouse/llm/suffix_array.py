"""Suffix array construction using the two-stage sort of Itoh and Tanaka (1999).

Only S-type suffixes (those smaller than the next suffix, about half of them) are sorted directly.
The order of the remaining L-type suffixes is induced in a single scan over the first-byte buckets.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from starhouse.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

# Approximate number of prefix bytes copied at a time for comparison.
_COPY_BYTES = 8 << 20


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` bytes."""
    if not len(data):
        return np.zeros(0, np.int64)
    is_s_type = s_type_mask(data)
    return _induced_sort(
        data, is_s_type, _sort_directly(data, np.flatnonzero(is_s_type), depth)
    )


def s_type_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, which sort before the suffix at the next position."""
    offsets = run_offsets(data)
    run_values = data[offsets[:-1]]
    return np.repeat(
        np.append(run_values[:-1] < run_values[1:], False), np.diff(offsets)
    )


def compute_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous entry, capped at ``depth``."""
    lcp = np.zeros(len(suffixes), np.int64)
    pending, offset = np.arange(1, len(suffixes)), 0
    while len(pending) and offset < depth:
        width = min(max(16, 4 * offset), depth - offset)
        prefixes = _prefix_view(data[offset:], width, len(data))
        for rows in np.array_split(pending, 1 + len(pending) * width // _COPY_BYTES):
            previous, current = (
                prefixes[suffixes[indices]].view(np.uint8)
                for indices in (rows - 1, rows)
            )
            mismatches = (previous != current).reshape(len(rows), width)
            first_mismatch = mismatches.argmax(axis=1)
            lcp[rows] += np.where(
                mismatches[np.arange(len(rows)), first_mismatch], first_mismatch, width
            )
        offset += width
        pending = pending[lcp[pending] == offset]
    return np.minimum(lcp, len(data) - np.maximum(suffixes, np.roll(suffixes, 1)))


def _prefix_view(data: np.ndarray, width: int, count: int) -> np.ndarray:
    """Return a zero-padded strided view of the ``width`` bytes at each of ``count`` positions."""
    padded = np.zeros(count + width, np.uint8)
    padded[: len(data)] = data
    return np.ndarray(count, f"S{width}", padded, strides=(1,))


def _sort_directly(data: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first eight bytes as an integer, then break ties on the full prefix.

    For equal prefixes the later position comes first, since its suffix may end within the prefix.
    """
    sort_keys = (
        _prefix_view(data, 8, len(data))[positions].view(">u8").astype(np.uint64)
    )
    ranks = np.unique(sort_keys, return_inverse=True)[1]
    ranks, offsets_from_end = np.divmod(
        np.sort(ranks * len(data) + len(data) - 1 - positions), len(data)
    )
    positions = len(data) - 1 - offsets_from_end

    tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    starts = run_offsets(ranks[tied])
    prefixes = _prefix_view(data, max(depth, 8), len(data))
    for start, end in pairwise(
        [*starts[run_start_mask(starts * depth // _COPY_BYTES)], len(tied)]
    ):
        chunk = positions[tied[start:end]]
        positions[tied[start:end]] = chunk[np.argsort(prefixes[chunk], kind="stable")]
    return positions


def _induced_sort(
    data: np.ndarray, is_s_type: np.ndarray, sorted_s_type: np.ndarray
) -> np.ndarray:
    """Induce the order of the L-type suffixes from the sorted S-type suffixes.

    Buckets are scanned in order, and each suffix appends its predecessor, if L-type, to the
    predecessor's bucket. L-type suffixes fill a bucket from the front and S-type suffixes occupy its
    end. A bucket's placed entries are scanned in one vectorised step, followed by any they added.
    """
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    s_type_counts = np.bincount(data[sorted_s_type], minlength=256)
    s_type_starts = bucket_offsets[1:] - s_type_counts
    suffixes = np.empty(len(data), np.int64)
    suffixes[concat_ranges(s_type_starts, s_type_counts)] = sorted_s_type
    next_free = bucket_offsets[:-1].copy()
    follows_l_type = np.append(False, ~is_s_type)

    def induce_from(positions: np.ndarray) -> None:
        predecessors = positions[follows_l_type[positions]] - 1
        if len(predecessors):
            first_bytes = data[predecessors]
            counts = np.bincount(first_bytes, minlength=256)
            suffixes[concat_ranges(next_free, counts)] = predecessors[
                np.argsort(first_bytes, kind="stable")
            ]
            next_free[:] += counts

    induce_from(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        while cursor < next_free[byte]:
            start, cursor = cursor, next_free[byte]
            induce_from(suffixes[start:cursor])
        induce_from(suffixes[s_type_starts[byte] : bucket_offsets[byte + 1]])
    return suffixes
