"""Vectorised 64-bit hashing of words and word n-grams over batches of texts.

A word is a maximal run of characters other than ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starhouse.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def to_terminated_bytes(texts: pa.Array) -> RaggedArray:
    """Return each text's UTF-8 bytes with a trailing newline, so words never span two texts."""
    return RaggedArray.from_binary(
        pc.binary_join_element_wise(texts.fill_null(""), "", "\n")
    )


def in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between characters ``first`` and ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == ord(" ")) | in_char_range(data, "\t", "\r")


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return data + in_char_range(data, "A", "Z").view(np.uint8) * np.uint8(
        ord("a") - ord("A")
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash variable-length byte spans in eight-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * GOLDEN_GAMMA

    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_counts)
    block_offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = (
        blocks[starts[span_indices] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - block_offsets, 8)]
    )
    hashes[long_spans] += RaggedArray(
        mix64(tail_blocks ^ mix64(block_offsets)), lengths_to_offsets(tail_counts)
    ).reduce()
    return hashes


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` bytes by combining the hashes of two shorter windows."""
    return sliding_reduce(
        mix64(data), width, lambda left, right: mix64(left * GOLDEN_GAMMA + right)
    )


def sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce every sliding window of ``width`` values in O(log width) passes.

    ``combine`` receives the results for two sub-windows, which may overlap.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def word_counts(texts: pa.Array) -> np.ndarray:
    """Return the number of words in each text."""
    data, offsets = to_terminated_bytes(texts)
    return np.diff(np.searchsorted(find_true_runs(~is_space(data))[0], offsets))


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Return the hashes of each text's words after ASCII lowercasing."""
    data, offsets = to_terminated_bytes(texts)
    starts, ends = find_true_runs(~is_space(data))
    hashes = hash_spans(ascii_lower(data), starts, ends - starts)
    return RaggedArray(hashes, np.searchsorted(starts, offsets))


def ngram_hashes(words: RaggedArray, max_order: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each word, for n from 1 to ``max_order``.

    Near the start of a text, the n-gram is truncated to the words available.
    """
    text_starts = words.offsets[:-1][words.lengths > 0]
    ngrams = mix64(words.values)
    yield ngrams
    for _ in range(1, max_order):
        prefix_hashes = np.roll(ngrams, 1)
        prefix_hashes[text_starts] = 0
        ngrams = mix64(prefix_hashes + words.values)
        yield ngrams


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    words = word_hashes(texts)
    *_, shingles = ngram_hashes(words, width)
    is_shingle_end = words.places() >= width - 1
    is_shingle_end[words.offsets[1:][words.lengths > 0] - 1] = True
    return RaggedArray(shingles, words.offsets).keep(is_shingle_end).tally()[0]
