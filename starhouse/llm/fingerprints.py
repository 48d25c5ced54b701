"""Compact document fingerprints using one-permutation MinHash, implemented in pure Spark SQL.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum
hash. An empty bin copies the first non-empty bin in its own random probe sequence, following the
optimal densification of Shrivastava (2017). Only the lowest bits of each bin are stored, and the
similarity estimate corrects for chance collisions, as in Li and König (2010).

Shingles are n-grams of lowercased words. A text shorter than one shingle, including one with no
words, counts as a single shingle, so null, empty and blank texts have the same fingerprint. Rows
are processed independently, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from starhouse.functions.sql import literal, quoted
from starhouse.llm.text import WORD_PATTERN

# Number of unrolled densification probes per empty bin. Enough for texts of typical length.
_MAX_DIRECT_PROBES = 24


@dataclass(frozen=True)
class OnePermutationHash:
    """A fingerprinting scheme. Fingerprints are only comparable within the same scheme."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bins.bit_count() != 1 or self.bits not in (1, 2, 4, 8, 16):
            raise ValueError(
                "bins has to be a power of two, and bits one of 1, 2, 4, 8 and 16."
            )
        if self.bins * self.bits < 64 or self.shingle_words < 1:
            raise ValueError(
                "A fingerprint needs at least 64 bits, and a shingle a word."
            )

    def fingerprint(self, text_col: str) -> Column:
        """Return the fingerprint of ``text_col`` as ``bins * bits`` bits in an array of longs."""
        words_expr = f"regexp_extract_all(lower(coalesce({quoted(text_col)}, '')), {literal(WORD_PATTERN)}, 0)"
        return expr(
            _let_expr(
                self._packed("binned", "minima"),
                words=f"transform({words_expr}, word -> xxhash64(word))",
                hashes=f"sort_array({self._shingle_hashes('words')})",
                minima=self._least_per_bin("hashes"),
                binned=self._by_bin("minima"),
            )
        )

    def likeness(self, left_col: str, right_col: str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) between two fingerprint columns."""
        any_bit_differs = " | ".join(
            f"shiftrightunsigned(x ^ y, {bit})" for bit in range(self.bits)
        )
        low_bit_mask = sum(1 << bit for bit in range(0, 64, self.bits))
        mismatch_count = f"bit_count(({any_bit_differs}) & {-1 if self.bits == 1 else low_bit_mask}L)"
        mismatches_per_long = f"zip_with({quoted(left_col)}, {quoted(right_col)}, (x, y) -> {mismatch_count})"
        match_rate = f"1 - aggregate({mismatches_per_long}, 0, (total, n) -> total + n) / {self.bins}"
        collision_prob = literal(2.0**-self.bits)
        corrected = f"({match_rate} - {collision_prob}) / (1 - {collision_prob})"
        return expr(_let_expr("if(estimate < 0, 0D, estimate)", estimate=corrected))

    def _shingle_hashes(self, words: str) -> str:
        word_exprs = ", ".join(
            f"get({words}, at + {offset})" for offset in range(self.shingle_words)
        )
        starts = f"sequence(0, greatest(size({words}) - {self.shingle_words}, 0))"
        return f"transform({starts}, at -> shiftrightunsigned(xxhash64({self.seed}, {word_exprs}), 1))"

    def _bin(self, hash_expr: str) -> str:
        return f"int(shiftright({hash_expr}, {64 - self.bins.bit_length()}))"

    def _bins_skipped(self, sorted_hashes: str) -> str:
        """Build SQL counting the bins between ``hashed``, at index ``at``, and the previous hash."""
        previous_bin = self._bin(f"get({sorted_hashes}, at - 1)")
        return f"({self._bin('hashed')} - coalesce({previous_bin}, -1) - 1)"

    def _least_per_bin(self, sorted_hashes: str) -> str:
        return f"filter({sorted_hashes}, (hashed, at) -> {self._bins_skipped(sorted_hashes)} >= 0)"

    def _by_bin(self, minima: str) -> str:
        """Build SQL that places each minimum at its bin index, padding the gaps with nulls."""
        padding = f"array_repeat(bigint(NULL), {self._bins_skipped(minima)})"
        return f"flatten(transform({minima}, (hashed, at) -> concat({padding}, array(hashed))))"

    def _densified(self, binned: str, minima: str) -> str:
        """Build SQL for the densified value of ``bin``.

        If all direct probes miss, fall back to ranking the non-empty bins by hash.
        """
        probes = ", ".join(
            f"get({binned}, pmod(hash(bin, {attempt}), {self.bins}))"
            for attempt in range(_MAX_DIRECT_PROBES)
        )
        rank = f"xxhash64(bin, {self._bin('hashed')})"
        ranks = f"transform({minima}, hashed -> struct({rank}, hashed))"
        return f"coalesce(get({binned}, bin), {probes}, array_min({ranks}).hashed)"

    def _packed(self, binned: str, minima: str) -> str:
        """Build SQL that packs the low bits of every bin into an array of longs.

        Values are salted by bin index so that bins densified from the same source bin do not have
        correlated collisions.
        """
        bins_per_long = 64 // self.bits
        low_bits = (
            f"xxhash64(bin, {self._densified(binned, minima)}) & {2**self.bits - 1}"
        )
        bin_indices = f"sequence(head, head + {bins_per_long - 1})"
        append_bits = f"(held, bin) -> shiftleft(held, {self.bits}) | ({low_bits})"
        packed = f"aggregate({bin_indices}, 0L, {append_bits})"
        return f"transform(sequence(0, {self.bins - 1}, {bins_per_long}), head -> {packed})"


def fingerprint_documents(
    docs: DataFrame, scheme: OnePermutationHash = OnePermutationHash()
) -> DataFrame:
    """Return ``doc_id`` and the ``fingerprint`` of the full text for each row.

    Duplicate rows and null IDs are preserved, other columns are ignored, and empty input produces
    an empty result.
    """
    return docs.select("doc_id", scheme.fingerprint("text").alias("fingerprint"))


def fingerprint_to_hex(fingerprint_col: str) -> Column:
    """Format a fingerprint column as a lowercase hex string."""
    hex_chunks = (
        f"transform({quoted(fingerprint_col)}, part -> lpad(hex(part), 16, '0'))"
    )
    return expr(f"lower(array_join({hex_chunks}, ''))")


def _let_expr(body: str, **bindings: str) -> str:
    """Wrap ``body`` in let bindings, each evaluated once per row and visible to later bindings."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
