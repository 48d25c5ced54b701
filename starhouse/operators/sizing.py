"""Size estimates and query plan checks that decide when to stage or broadcast a join input."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from starhouse.functions.sql import quoted
from starhouse.runtime import stage

BROADCAST_LIMIT_CONF = "spark.starhouse.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT_BYTES = 128 * 1024 * 1024

_SHUFFLE_OPERATOR_PATTERN = re.compile(
    r"\b(Aggregate|Window|Join(?!.*strategy=broadcast))\b"
)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, which is reliable for scans but far too high after a join."""
    return int(str(_get_optimized_plan(rows).stats().sizeInBytes()))


def has_shuffle(rows: DataFrame) -> bool:
    """Return whether recomputing the DataFrame would repeat a shuffle."""
    return bool(_SHUFFLE_OPERATOR_PATTERN.search(_get_optimized_plan(rows).toString()))


def computed_once(rows: DataFrame) -> DataFrame:
    """Stage the DataFrame if recomputing it would repeat a shuffle."""
    return stage(rows) if has_shuffle(rows) else rows


def stage_if_expensive(rows: DataFrame) -> DataFrame:
    """Stage the DataFrame if it exceeds the auto-broadcast threshold and involves a shuffle."""
    return (
        computed_once(rows)
        if estimate_size_bytes(rows) > _get_auto_broadcast_threshold(rows)
        else rows
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would auto-broadcast ``df`` or its measured size is within our limit.

    Spark estimates from compressed file sizes, so its threshold has to be low. Measuring the
    uncompressed size allows a higher limit. Returns False if the session disables broadcasts.
    """
    threshold = _get_auto_broadcast_threshold(df)
    if threshold < 0:
        return False
    if estimate_size_bytes(df) <= threshold:
        return True
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT_BYTES)
    )
    return _measure_size_bytes(df) <= int(limit)


def _measure_size_bytes(df: DataFrame) -> int:
    """Measure the uncompressed size: 8 bytes per row and per field, plus variable-length data."""
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({quoted(name)}), 0)")
        elif dtype.startswith(("array", "map", "struct")):
            # An element takes at least 3 characters when cast to string, and 8 bytes when stored.
            size_exprs.append(f"3L * coalesce(octet_length(string({quoted(name)})), 0)")
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def _get_auto_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _get_optimized_plan(rows: DataFrame):
    return rows._jdf.queryExecution().optimizedPlan()
