"""String cleansing for codes, prefixes and padding. Only U+0020 counts as a space, not tabs etc."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from starhouse.functions.sql import literal

NOT_AVAILABLE = "n/a"


def ascii_upper(text: str) -> str:
    """Upper-case ASCII letters only, so that non-ASCII letters cannot case-fold into a code."""
    return f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"


def decode(
    text: str, labels: Mapping[str, str], otherwise: str = literal(NOT_AVAILABLE)
) -> str:
    """Map a code to its label, ignoring case and padding, with ``otherwise`` as the SQL default."""
    branches = " ".join(
        f"WHEN {literal(code.upper())} THEN {literal(label)}"
        for code, label in labels.items()
    )
    return f"CASE {ascii_upper(f'trim({text})')} {branches} ELSE {otherwise} END"


def expand_codes(text: str, labels: Mapping[str, str]) -> str:
    """Map known codes to labels and nulls or blanks to ``NOT_AVAILABLE``. Trim other values."""
    fallback = f"if(trim({text}) != '', trim({text}), {literal(NOT_AVAILABLE)})"
    return decode(text, labels, otherwise=fallback)


def strip_prefix(text: str, prefix: str) -> str:
    """Remove one leading occurrence of ``prefix``, ignoring case."""
    head = ascii_upper(f"substr({text}, 1, {len(prefix)})")
    return f"if({head} = {literal(prefix.upper())}, substr({text}, {len(prefix) + 1}), {text})"


def coalesce_available(primary: str, fallback: str) -> str:
    """Coalesce ``primary`` and ``fallback``, using ``NOT_AVAILABLE`` to mean a missing value."""
    not_available = literal(NOT_AVAILABLE)
    return f"if({primary} != {not_available}, {primary}, coalesce({fallback}, {not_available}))"


def is_padded(text: str, trailing: bool = True) -> str:
    """Check whether the text starts with a space or, if ``trailing`` is set, ends with one."""
    leading = f"startswith({text}, ' ')"
    return f"({leading} OR endswith({text}, ' '))" if trailing else leading
