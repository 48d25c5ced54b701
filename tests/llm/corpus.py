"""Small synthetic corpora for the tests."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from starhouse.functions.sql import with_columns
from starhouse.runtime import create_literal_df

Document = tuple[int | None, str | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row digest document locator size key id label score block kept keep_id group_size place spans"
    " shard position serial ids one_stays host path rule best verdict _salt _range odd.name"
).split()


def random_text(seed: float, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split_words(text: str | None) -> list[bytes]:
    """Split a text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def edge_case_documents() -> list[Document]:
    """Return rows with nulls in each column, empty and long texts, ties, and duplicate IDs and rows."""
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c ", "web"),
        (4, "one", "books"),
        (5, "ONE", ""),
        (6, "Größe: 日本語 😀\u00a0café\u2003İ \x00 end\x00", "books"),
        (7, random_text(7, 60_000), "web"),
        (8, "x" * 30_000, "books"),
        *[(9, random_text(9, 120), "web")] * 3,
        (10, random_text(9, 120), None),
        (11, random_text(11, 90), "web"),
        (11, random_text(12, 90), "books"),
        (None, random_text(13, 100), "web"),
        (None, random_text(11, 90), None),
        (None, None, None),
        (-(2**63), random_text(14, 3), "books"),
        (2**63 - 1, random_text(14, 3), "web"),
    ]


def numbered(texts: Iterable[str | None], start_id: int = 100) -> list[Document]:
    """Build documents with consecutive IDs and the same source."""
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts, start_id)]


def documents(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Create a multi-partition DataFrame of the rows, with extra columns whose names conflict."""
    df = create_literal_df(spark, rows, "doc_id bigint, text string, source string")
    return with_columns(
        df.repartition(3), **dict.fromkeys(CONFLICTING_COLUMNS, "'extra'")
    )


def collect_documents(result_df: DataFrame) -> list[Document]:
    """Collect the documents, asserting that the extra columns were passed through unchanged."""
    assert result_df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    rows = result_df.collect()
    assert all(set(row[3:]) == {"extra"} for row in rows)
    return [row[:3] for row in rows]
