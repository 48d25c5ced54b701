"""Regex detection of structured PII: email addresses, IP addresses, card and phone numbers.

Matches are leftmost and non-overlapping within each kind. A match that fails validation is dropped
without retrying shorter substrings. Running time is linear in the text length for any input.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Regex for each kind of PII. Spans with the same start offset are listed in this order.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile("@" + PATTERNS["email"].partition("@")[2])
_NON_DIGIT_RE = re.compile("[^0-9]")


class Span(NamedTuple):
    """A labelled range of text, in code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


def find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    """Return each text's matches, grouped by kind. Arrow's regex engine prefilters the texts."""
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, finder in _FINDERS.items():
        is_candidate = pc.match_substring_regex(texts, PATTERNS[kind])
        for row in np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False)):
            spans[row] += (Span(kind, *bounds) for bounds in finder(texts[row].as_py()))
    return spans


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends with a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Match each domain, then scan left for the local part. Trying every start is quadratic."""
    min_start = 0
    for match in _EMAIL_DOMAIN_RE.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < match.start():
            yield start, match.end()
        min_start = match.end() if start < match.start() else match.start() + 1


def _find_validated_matches(
    pattern: str, check: Callable[[str], bool], text: str
) -> Iterator[tuple[int, int]]:
    return (match.span() for match in re.finditer(pattern, text) if check(match[0]))


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = _NON_DIGIT_RE.sub("", found)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 9 <= len(_NON_DIGIT_RE.sub("", found)) <= 15


_FINDERS = {
    "email": _find_emails,
    # The lookbehind skips redundant starts: a match inside a digit run also matches from its start.
    "ip": partial(_find_validated_matches, "(?<![0-9])" + PATTERNS["ip"], _is_ip),
    "card": partial(_find_validated_matches, PATTERNS["card"], _is_card),
    "phone": partial(_find_validated_matches, PATTERNS["phone"], _is_phone),
}
