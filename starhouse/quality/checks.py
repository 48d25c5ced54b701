"""Data quality checks that return violations, so an empty result means the check passed.

Comparisons with null are not violations, unless the check explicitly covers missing values.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from starhouse.functions.sql import (
    literal,
    aliased_columns,
    quoted,
    filter_without_pushdown,
)
from starhouse.functions.text import NOT_AVAILABLE, ascii_upper, is_padded
from starhouse.operators.joins import flag_matches
from starhouse.runtime import run_in_parallel, stage_with_metrics

# The range of plausible yyyymmdd integers, and the earliest plausible birthdate.
EARLIEST_INT_DATE = 19000101
LATEST_INT_DATE = 20500101
EARLIEST_BIRTHDATE = date(1924, 1, 1)

AMOUNT_COLUMNS = ("sls_sales", "sls_quantity", "sls_price")
AMOUNT_MISMATCH_CONDITION = (
    "(sls_quantity > 0 AND sls_price > 0 AND sls_sales = bigint(sls_quantity) * sls_price)"
    " IS NOT TRUE"
)


def out_of_order_condition(first_col: str, later_cols: Sequence[str]) -> str:
    """Build a SQL condition that is true if ``first_col`` is after any of ``later_cols``."""
    return f"{quoted(first_col)} > least({', '.join(map(quoted, later_cols))}, NULL)"


def check_primary_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their ``row_count``."""
    has_null_key = " OR ".join(f"{quoted(key)} IS NULL" for key in keys)
    counts_df = rows.groupBy(*keys).agg(*aliased_columns(row_count="count(*)"))
    return counts_df.filter(f"row_count > 1 OR {has_null_key}")


def check_unique(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``duplicate_count``. Nulls are treated as equal."""
    return (
        rows.groupBy(*keys)
        .agg(*aliased_columns(duplicate_count="count(*)"))
        .filter("duplicate_count > 1")
    )


def check_join_fanout(dimension_df: DataFrame, business_key: str) -> DataFrame:
    """Return business keys duplicated by enrichment joins, which would also duplicate their sales.

    Checking the surrogate key cannot detect this, because each duplicate gets its own key.
    """
    return check_unique(dimension_df, [business_key]).selectExpr(
        f"string({quoted(business_key)}) AS business_key",
        "duplicate_count AS row_count",
    )


def check_whitespace(
    rows: DataFrame, columns: Sequence[str], trailing: bool = True
) -> DataFrame:
    """Return rows where any of ``columns`` starts or, if ``trailing`` is set, ends with a space."""
    return rows.filter(
        " OR ".join(is_padded(quoted(name), trailing) for name in columns)
    )


def check_non_negative(rows: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null or negative."""
    return rows.filter(f"{quoted(column)} IS NULL OR {quoted(column)} < 0")


def check_date_order(
    rows: DataFrame, first_col: str, later_cols: Sequence[str]
) -> DataFrame:
    """Return rows where the date in ``first_col`` is after any of ``later_cols``."""
    return filter_without_pushdown(rows, out_of_order_condition(first_col, later_cols))


def check_validity_range(rows: DataFrame, start: str, end: str) -> DataFrame:
    """Return versions that end before they start."""
    return check_date_order(rows, start, [end])


def check_int_dates(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return one row per out-of-range yyyymmdd integer, with ``column_name`` and ``bad_value``.

    The source uses zero for a missing date, so zero is reported as null.
    """
    in_range = f"BETWEEN {EARLIEST_INT_DATE} AND {LATEST_INT_DATE}"
    invalid_df = rows.filter(
        " OR ".join(f"{quoted(name)} NOT {in_range}" for name in columns)
    )
    return (
        invalid_df.unpivot(list(keep), list(columns), "column_name", "_value")
        .filter(f"_value NOT {in_range}")
        .selectExpr(*map(quoted, keep), "column_name", "nullif(_value, 0) AS bad_value")
    )


def check_sales_consistency(lines: DataFrame) -> DataFrame:
    """Return distinct (sales, quantity, price) values that are null, non-positive or inconsistent."""
    return lines.select(*AMOUNT_COLUMNS).filter(AMOUNT_MISMATCH_CONDITION).distinct()


def check_date_range(
    rows: DataFrame, column: str, earliest: date, latest: date
) -> DataFrame:
    """Return distinct dates outside the inclusive range from ``earliest`` to ``latest``."""
    date_expr = quoted(column)
    out_of_range = (
        f"{date_expr} < {literal(earliest)} OR {date_expr} > {literal(latest)}"
    )
    return rows.select(column).filter(out_of_range).distinct()


def check_missing(
    rows: DataFrame, column: str, placeholders: Sequence[str] = (NOT_AVAILABLE,)
) -> DataFrame:
    """Return rows where ``column`` is null or a placeholder, ignoring case and trailing spaces."""
    normalized_expr = ascii_upper(f"rtrim(string({quoted(column)}))")
    placeholder_conditions = [
        f"{normalized_expr} = {literal(placeholder.upper())}"
        for placeholder in placeholders
    ]
    return rows.filter(
        " OR ".join([f"{quoted(column)} IS NULL", *placeholder_conditions])
    )


def check_references(
    child_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str,
    null_aware: bool = False,
) -> DataFrame:
    """Return non-null foreign keys that are missing from the parent, with their ``row_count``.

    With ``null_aware``, a null parent key makes the result empty, as with SQL's NOT IN. Both sides
    are unioned and aggregated, which reduces hot keys before the shuffle. An anti join is avoided
    because Spark pushes it below the aggregation and then sorts every child row.
    """
    child_keys_df = child_df.selectExpr(
        f"{quoted(foreign_key)} AS _key", "false AS _known"
    )
    parent_keys_df = parent_df.selectExpr(
        f"{quoted(parent_key)} AS _key", "true AS _known"
    )
    grouped = (
        child_keys_df.union(parent_keys_df).filter("_key IS NOT NULL").groupBy("_key")
    )
    missing_df = grouped.agg(
        *aliased_columns(row_count="count(*)", _known="bool_or(_known)")
    ).filter("NOT _known")
    if null_aware and not parent_keys_df.filter("_key IS NULL").isEmpty():
        missing_df = missing_df.filter("false")
    return missing_df.selectExpr("string(_key) AS missing_key", "row_count")


def check_orphan_facts(
    fact_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    check_dangling_keys: bool = True,
) -> DataFrame:
    """Return fact rows with no dimension match, adding ``missing_customer`` and ``missing_product``.

    Only the fact table's distinct keys are compared with the dimensions. If there are no dangling
    keys, a null check is sufficient and no fact rows are shuffled.
    """
    dimensions = {"customer": customers_df, "product": products_df}

    def find_dangling_keys(name: str) -> tuple[DataFrame, dict[str, int]]:
        fact_keys_df = fact_df.select(f"{name}_key").dropna().distinct()
        unmatched_df = fact_keys_df.join(dimensions[name], f"{name}_key", "left_anti")
        return stage_with_metrics(unmatched_df, keys="count(*)")

    tasks = [
        partial(find_dangling_keys, name) for name in dimensions if check_dangling_keys
    ]
    results = zip(dimensions, run_in_parallel(fact_df.sparkSession, tasks))
    keys_by_flag = {
        f"_{name}": keys_df for name, (keys_df, metrics) in results if metrics["keys"]
    }
    missing_conditions = {
        f"missing_{name}": f"{name}_key IS NULL"
        + (f" OR _{name}" if f"_{name}" in keys_by_flag else "")
        for name in dimensions
    }
    flagged_df = flag_matches(fact_df, keys_by_flag).select(
        *fact_df.columns, *aliased_columns(**missing_conditions)
    )
    return flagged_df.filter(" OR ".join(missing_conditions))
