"""Helpers for building SQL expression strings and using them with the DataFrame API."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | date | None) -> str:
    """Render a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(value)


def null_safe_key(value: str) -> str:
    """Encode a value as a non-null string join key, so that nulls match each other."""
    return f"coalesce('=' || {value}, '')"


def case_when(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE returning the first label whose condition is true. Null counts as false."""
    branches = " ".join(
        f"WHEN {cond} THEN {literal(label)}" for label, cond in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select``, ``groupBy`` or ``agg``, each aliased to its keyword."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in expressions.items()]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    return rows.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def filter_without_pushdown(rows: DataFrame, condition: str) -> DataFrame:
    """Filter like ``where`` but block predicate pushdown, for conditions on expensive columns.

    Spark pushes a filter below the projection that feeds it, which computes those columns twice.
    It can also make the generated method too large for the JVM to compile. A generator that emits
    zero or one row is an equivalent filter that the optimiser does not push down.
    """
    return rows.selectExpr(
        "*", f"explode(if({condition}, array(0), NULL)) AS _kept"
    ).drop("_kept")
