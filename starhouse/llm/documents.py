"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from starhouse.functions.sql import quoted

# Row key that is stable across scans. Rows share a locator only if both ID and text match.
LOCATOR_EXPR = "concat_ws(':', doc_id, xxhash64(coalesce(text, '')))"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def sample_by_hash(df: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest hashes, independent of partitioning.

    Rows are pre-filtered by a hash threshold, so the final single task reads little more than the
    sample itself.
    """
    row_hash = shiftrightunsigned(xxhash64(lit(seed), *map(quoted, df.columns)), 1)
    fraction = (1.25 * max_rows + 100) / max(1, df.count())
    return df.filter(row_hash <= fraction * 2**63).orderBy(row_hash).limit(max_rows)
