"""NumPy helpers for hashing and for ragged arrays stored as flat values plus offsets."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64, a bijective mixer with full avalanche."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based dense rank, using less memory than ``np.unique``."""
    order = np.argsort(values)
    ranks = np.empty(len(values), np.int32)
    ranks[order] = np.cumsum(run_start_mask(values[order]), dtype=np.int32) - 1
    return ranks


class RaggedArray(NamedTuple):
    """Variable-length lists of numbers: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(
        cls, column: pa.Array, dtype: type | np.dtype = np.uint8
    ) -> RaggedArray:
        """Read an Arrow string or binary column without nulls as lists of ``dtype``."""
        binary = column.cast(pa.large_binary())
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def joined(cls, parts: Iterable[RaggedArray]) -> RaggedArray:
        """Concatenate one or more ragged arrays in order."""
        values, lengths = zip(*((part.values, part.lengths) for part in parts))
        return cls(np.concatenate(values), lengths_to_offsets(np.concatenate(lengths)))

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per list."""
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        offsets = pa.py_buffer(self.offsets.astype(np.int64) * self.values.itemsize)
        large_binary = pa.Array.from_buffers(
            pa.large_binary(), self.size, [None, offsets, data]
        )
        return large_binary.cast(pa.binary())

    @property
    def size(self) -> int:
        """The number of lists."""
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of each value's parent list."""
        return np.repeat(np.arange(self.size), self.lengths)

    def places(self) -> np.ndarray:
        """Return each value's position within its list."""
        return concat_ranges(0, self.lengths)

    def at(self, index: int) -> np.ndarray:
        """Return a view of the list at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the lists at ``indices``, in that order."""
        starts = self.offsets[indices]
        return gather_slices(self.values, starts, self.offsets[indices + 1] - starts)

    def keep(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values of each list by ``mask``, preserving the number of lists."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, ufunc: np.ufunc = np.add, dtype: type | None = None) -> np.ndarray:
        """Reduce each list to a single value. Empty lists reduce to 0."""
        non_empty = self.lengths > 0
        reduced = ufunc.reduceat(self.values, self.offsets[:-1][non_empty], dtype=dtype)
        result = np.zeros(self.size, reduced.dtype)
        result[non_empty] = reduced
        return result

    def tally(self) -> tuple[RaggedArray, RaggedArray]:
        """Return each list's distinct values in ascending order, and their counts."""
        sorted_lists = RaggedArray(self.values.copy(), self.offsets)
        for index in np.flatnonzero(self.lengths > 1):
            sorted_lists.at(index).sort()
        is_first = run_start_mask(sorted_lists.values)
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        distinct = sorted_lists.keep(is_first)
        counts = np.diff(np.flatnonzero(is_first), append=len(is_first))
        return distinct, RaggedArray(counts, distinct.offsets)


def gather_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> RaggedArray:
    """Copy the given slices of ``values`` into a ragged array, one list per slice."""
    return RaggedArray(
        values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )
