"""Arithmetic on monetary amounts stored as whole currency units."""

from __future__ import annotations


def int_divide(dividend: str, divisor: str) -> str:
    """Divide, truncating toward zero. Return null when the divisor is zero."""
    return f"CASE WHEN ({divisor}) != 0 THEN bigint({dividend}) div ({divisor}) END"


def int_divide_or_zero(dividend: str, divisor: str) -> str:
    """Divide, truncating toward zero. Return 0 when the divisor is zero."""
    return f"if(({divisor}) = 0, 0, {int_divide(dividend, divisor)})"


def int_mean(value: str, over_clause: str = "") -> str:
    """Average the non-null values of a group or window, truncating toward zero."""
    return int_divide(f"sum({value}) {over_clause}", f"count({value}) {over_clause}")


def stable_round(value: str, scale: int) -> str:
    """Round a double half away from zero.

    The low-order bits of a floating-point sum depend on summation order. Rounding to nine decimals
    first prevents that noise from affecting ties.
    """
    return f"round(round({value}, 9), {scale})"


def format_percent(part: str, total: str) -> str:
    """Format a ratio as a percentage with up to two decimals, such as 7.5%, or "%" if undefined.

    Integer arithmetic keeps ties exact at any magnitude. Ties round away from zero.
    """
    abs_part, abs_total = (
        f"abs(CAST({value} AS DECIMAL(20, 0)))" for value in (part, total)
    )
    basis_points = f"({abs_part} * 20000 + {abs_total}) div ({abs_total} * 2)"
    percent = f"if(({part} < 0) = ({total} < 0), 0.01, -0.01) * ({basis_points})"
    formatted = f"regexp_replace(string({percent}), '([.]00|0)$', '')"
    return f"concat_ws('', CASE WHEN {total} != 0 THEN {formatted} END, '%')"
