"""Convert texts into the tokens, features and edges used by the PII tagger.

Most tokens cannot be PII and are fixed to the 'outside' label, which keeps the graph small. A token
is a candidate if it, or a similar token anywhere in the same document, has evidence of being PII:
it matches a pattern, follows a cue word, is shaped like a key, or directly follows such a token in
a run of names or numbers. Tokens are similar if they are equal ignoring case (in any script) and
inner punctuation; numbers only need to share their last seven digits. A candidate's capitalisation
is passed to the tagger as a feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starhouse.llm.arrays import (
    RaggedArray,
    gather_slices,
    mix64,
    lengths_to_offsets,
    find_true_runs,
)
from starhouse.llm.pii_patterns import Span
from starhouse.llm.skip_chain import CHAIN, NO_FEATURE, SKIP, TokenGraph
from starhouse.llm.text import (
    hash_spans,
    ascii_lower,
    to_terminated_bytes,
    in_char_range,
    word_hashes,
)

Cue = IntEnum("Cue", "NONE TITLE NAMING SECRET PASSWORD ACCOUNT FILLER", start=0)
Shape = IntEnum(
    "Shape", "WORD LOWER CAPITALS SHORT_NUMBER LONG_NUMBER MIXED KEY", start=0
)
Gap = IntEnum("Gap", "SPACE STOP ASSIGNMENT QUOTED OTHER", start=0)

# Words that typically precede PII in English, German, French and Spanish. A filler word may appear
# between a cue and the PII. PASSWORD cues are unambiguous, whereas SECRET cues also have everyday
# meanings.
CUE_WORDS = {
    Cue.TITLE: "mr mrs ms miss dr prof herr frau monsieur madame mme señor señora sra",
    Cue.NAMING: "name surname dear signed regards sincerely nachname nom nombre apellido",
    Cue.SECRET: "token key secret bearer clave",
    Cue.PASSWORD: "api_key api-key apikey password passwd passwort",
    Cue.ACCOUNT: "account card iban ssn passport phone tel fax mobile konto compte cuenta",
    Cue.FILLER: "is number no ist nummer est numéro es número",
}

# Cardinality of each feature returned by ``_build_features``.
_FEATURE_SIZES = (
    2 * len(Shape),
    len(Cue) * len(Shape),
    2 * len(Cue) * len(Gap),
    len(Shape) ** 2,
)
FEATURE_COUNT = sum(_FEATURE_SIZES)

_MIN_LONG_NUMBER_DIGITS = 7
_MIN_KEY_BYTES = 20
_MAX_CUE_GAP = 6


@dataclass(frozen=True)
class Mentions:
    """Candidate tokens in a batch, with their row indices, code point offsets and token graph."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    matched: np.ndarray
    graph: TokenGraph


def find_mentions(texts: pa.Array, pattern_spans: Sequence[Sequence[Span]]) -> Mentions:
    """Return the candidate tokens in ``texts``, given the spans already matched by the patterns."""
    data, offsets = to_terminated_bytes(texts)
    lowered = ascii_lower(data)
    is_digit = in_char_range(data, "0", "9")
    is_alnum = in_char_range(lowered, "a", "z") | is_digit | _is_non_ascii_letter(data)
    starts, ends = find_true_runs(
        is_alnum | _is_token_connector(data, is_alnum, is_digit)
    )

    token_indices = np.arange(len(starts))
    rows = np.searchsorted(offsets, starts, "right") - 1
    positions = token_indices - np.searchsorted(starts, offsets)[rows]

    shapes, keys = _compute_shapes_and_keys(data, is_alnum, starts, ends)
    gaps = _classify_gaps(
        data, np.where(positions > 0, ends[token_indices - 1], starts), starts
    )
    cues = _find_preceding_cues(lowered, starts, ends, positions)
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    char_starts, char_ends, row_starts = (
        pos - np.searchsorted(continuation_bytes, pos)
        for pos in (starts, ends, offsets)
    )
    char_starts = char_starts - row_starts[rows]
    char_ends = char_ends - row_starts[rows]
    matched = find_covering_span(pattern_spans, rows, char_starts, char_ends) >= 0

    # Do not chain lowercase tokens, or a repeated mention would spread its label to common words.
    is_lower = shapes == Shape.LOWER
    is_chainable = (gaps == Gap.SPACE) & ~is_lower & ~np.roll(is_lower, 1)
    has_evidence = matched | (cues != Cue.NONE) | (shapes == Shape.KEY)
    for _ in range(2):
        has_evidence |= np.roll(has_evidence, 1) & is_chainable
    # Short numbers and single letters are too ambiguous to share evidence between occurrences.
    is_ambiguous = (shapes == Shape.SHORT_NUMBER) | (char_ends - char_starts < 2)
    group_ids = np.where(is_ambiguous, mix64(token_indices), keys + mix64(rows))
    candidates = np.flatnonzero(np.isin(group_ids, group_ids[has_evidence]))

    is_chained = (np.diff(candidates, prepend=-2) == 1) & is_chainable[candidates]
    features = _build_features(
        shapes[candidates],
        matched[candidates],
        cues[candidates],
        gaps[candidates],
        is_chained,
    )
    features[~has_evidence[candidates]] = NO_FEATURE
    graph = TokenGraph(features, *_build_edges(is_chained, group_ids[candidates]))
    return Mentions(
        rows[candidates],
        char_starts[candidates],
        char_ends[candidates],
        matched[candidates],
        graph,
    )


def find_covering_span(
    spans: Sequence[Sequence[Span]],
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """For each token, return the index in the flattened ``spans`` of one containing it, or -1."""
    bounds = [
        (row << 32 | span.start, row << 32 | span.end)
        for row, row_spans in enumerate(spans)
        for span in row_spans
    ]
    span_starts, span_ends = np.array([(-1, -1), *bounds]).T
    order = np.argsort(span_starts, kind="stable")
    running_max_end = np.maximum.accumulate(span_ends[order])
    max_ends = running_max_end[
        np.searchsorted(span_starts[order], rows << 32 | starts, "right") - 1
    ]
    return np.where(
        max_ends >= rows << 32 | ends,
        order[np.searchsorted(running_max_end, max_ends)] - 1,
        -1,
    )


def _is_non_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Flag non-ASCII bytes, except the punctuation ranges starting at U+0080 and U+2000."""
    is_c2_lead = data == 0xC2
    is_e2_lead = data == 0xE2
    return (data >= 0x80) & ~(
        is_c2_lead
        | is_e2_lead
        | np.roll(is_c2_lead | is_e2_lead, 1)
        | np.roll(is_e2_lead, 2)
    )


def _is_token_connector(
    data: np.ndarray, is_alnum: np.ndarray, is_digit: np.ndarray
) -> np.ndarray:
    """Flag punctuation inside a word and spaces between digits."""
    is_punctuation = (
        in_char_range(data, "-", "/")
        | (data == ord("_"))
        | (data == ord("@"))
        | (data == ord("+"))
    )
    is_digit_separator = (
        (data == ord(" ")) & np.roll(is_digit, 1) & np.roll(is_digit, -1)
    )
    return (
        is_punctuation & np.roll(is_alnum, 1) & np.roll(is_alnum, -1)
        | is_digit_separator
    )


def _compute_shapes_and_keys(
    data: np.ndarray, is_alnum: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's ``Shape`` and a normalised hash key shared by similar tokens."""
    stripped = gather_slices(data, starts, ends - starts).keep(
        gather_slices(is_alnum, starts, ends - starts).values
    )
    digit_counts = stripped.keep(in_char_range(stripped.values, "0", "9")).lengths
    is_number = digit_counts == stripped.lengths
    is_long = stripped.lengths >= _MIN_LONG_NUMBER_DIGITS
    words = stripped.to_binary().view(pa.string())
    shape_masks = {
        Shape.LONG_NUMBER: is_number & is_long,
        Shape.SHORT_NUMBER: is_number,
        Shape.KEY: (digit_counts > 1) & (stripped.lengths >= _MIN_KEY_BYTES),
        Shape.MIXED: digit_counts > 0,
        Shape.CAPITALS: np.asarray(pc.utf8_is_upper(words)),
        Shape.LOWER: np.asarray(pc.utf8_is_lower(pc.utf8_slice_codeunits(words, 0, 1))),
    }
    # Uppercasing first also case-folds letters with two lowercase forms, such as the Greek sigma.
    casefolded = RaggedArray.from_binary(pc.utf8_lower(pc.utf8_upper(words)))
    key_lengths = np.where(
        is_number & is_long, _MIN_LONG_NUMBER_DIGITS, casefolded.lengths
    )
    keys = hash_spans(
        casefolded.values, casefolded.offsets[1:] - key_lengths, key_lengths
    )
    return np.select(list(shape_masks.values()), list(shape_masks), Shape.WORD), keys


def _classify_gaps(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Classify the separator between each token and the previous one as a ``Gap``."""
    separators = gather_slices(data, starts, ends - starts)

    def contains_any(characters: bytes) -> np.ndarray:
        return RaggedArray(
            np.isin(separators.values, list(characters)), separators.offsets
        ).reduce(np.maximum)

    is_assignment = contains_any(b":=")
    gap_masks = {
        Gap.OTHER: contains_any(b"\n"),
        Gap.QUOTED: is_assignment & contains_any(b"\"'"),
        Gap.ASSIGNMENT: is_assignment,
        Gap.STOP: contains_any(b"."),
        Gap.SPACE: contains_any(b" ") & (separators.lengths == 1),
    }
    return np.select(list(gap_masks.values()), list(gap_masks), Gap.OTHER)


def _find_preceding_cues(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the cue before each token, given lowercase ``data`` and token ``positions`` per text."""
    cue_hashes = word_hashes(pa.array(CUE_WORDS.values()))
    previous_hashes = np.roll(hash_spans(data, starts, ends - starts), 1)
    is_near_previous = (positions > 0) & (starts - np.roll(ends, 1) <= _MAX_CUE_GAP)
    cue_masks = [
        is_near_previous & np.isin(previous_hashes, cue_hashes.at(row))
        for row in range(cue_hashes.size)
    ]
    adjacent_cues = np.select(cue_masks, list(CUE_WORDS), Cue.NONE)
    cues = np.where(
        adjacent_cues == Cue.FILLER, np.roll(adjacent_cues, 1), adjacent_cues
    )
    return np.where(cues == Cue.FILLER, Cue.NONE, cues)


def _build_features(
    shapes: np.ndarray,
    matched: np.ndarray,
    cues: np.ndarray,
    gaps: np.ndarray,
    is_chained: np.ndarray,
) -> np.ndarray:
    values = [
        matched * len(Shape) + shapes,
        cues * len(Shape) + shapes,
        2 * (cues * len(Gap) + gaps) + (shapes == Shape.LOWER),
        np.roll(shapes, 1) * len(Shape) + shapes,
    ]
    features = (
        np.column_stack(values) + lengths_to_offsets(np.array(_FEATURE_SIZES))[:-1]
    )
    features[~is_chained, -1] = NO_FEATURE
    return features


def _build_edges(
    is_chained: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build chain edges between adjacent tokens and skip edges between similar mentions.

    Skip edges connect only to each group's first mention, which keeps the edge count linear.
    """
    chain_targets = np.flatnonzero(is_chained)
    _, first_mentions, group_indices = np.unique(
        group_ids, return_index=True, return_inverse=True
    )
    skip_targets = np.flatnonzero(
        first_mentions[group_indices] != np.arange(len(group_ids))
    )
    return (
        np.concatenate(
            [chain_targets - 1, first_mentions[group_indices[skip_targets]]]
        ),
        np.concatenate([chain_targets, skip_targets]),
        np.repeat([CHAIN, SKIP], [len(chain_targets), len(skip_targets)]),
    )
