"""Row-level cleansing transformations. All are shuffle-free and support streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame

from starhouse.functions import dates, text
from starhouse.functions.sql import with_columns, literal, quoted


def trim_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim leading and trailing spaces from the given columns."""
    return with_columns(rows, **{name: f"trim({quoted(name)})" for name in columns})


def decode_values(
    rows: DataFrame, labels: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Map each column's codes to labels; unmapped values and nulls become n/a."""
    decode_exprs = {
        name: text.decode(quoted(name), mapping) for name, mapping in labels.items()
    }
    return with_columns(rows, **decode_exprs)


def fill_missing(
    rows: DataFrame, defaults: Mapping[str, str | int | date]
) -> DataFrame:
    """Replace nulls with each column's default value."""
    fill_exprs = {
        name: f"coalesce({quoted(name)}, {literal(default)})"
        for name, default in defaults.items()
    }
    return with_columns(rows, **fill_exprs)


def parse_int_dates(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse yyyymmdd integers as dates; invalid values become null."""
    return with_columns(
        rows, **{name: dates.date_from_int(quoted(name)) for name in columns}
    )


def parse_text_dates(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse yyyy-MM-dd strings as dates, ignoring surrounding spaces; other values become null."""
    return with_columns(
        rows,
        **{name: dates.date_from_text(f"trim({quoted(name)})") for name in columns},
    )


def null_future_dates(rows: DataFrame, column: str, as_of: date) -> DataFrame:
    """Set dates after ``as_of`` to null."""
    date_expr = quoted(column)
    return with_columns(
        rows, **{column: f"if({date_expr} <= {literal(as_of)}, {date_expr}, NULL)"}
    )


def normalize_keys(
    rows: DataFrame, column: str, prefix: str = "", drop: str = ""
) -> DataFrame:
    """Normalize source keys by removing a leading ``prefix`` and all occurrences of ``drop``."""
    key_expr = text.strip_prefix(quoted(column), prefix) if prefix else quoted(column)
    return with_columns(
        rows, **{column: f"replace({key_expr}, {literal(drop)})" if drop else key_expr}
    )


def prefer_source(
    rows: DataFrame, primary: str, fallback: str, output_column: str
) -> DataFrame:
    """Set ``output_column`` to the ``primary`` value if available, otherwise to ``fallback``."""
    return with_columns(
        rows,
        **{output_column: text.coalesce_available(quoted(primary), quoted(fallback))},
    )
