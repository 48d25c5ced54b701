"""Strict date parsing and calendar arithmetic. Invalid input returns null instead of raising."""

from __future__ import annotations

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Maximum number of days in each month, indexed by month number.
_MAX_DAYS_BY_MONTH = "array(0, 31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)"


def date_from_text(text: str) -> str:
    """Parse ``text`` as a date, or return null unless it is a valid date in yyyy-MM-dd format."""
    return rf"CASE WHEN {text} RLIKE r'^{_DATE_PATTERN}\z' THEN try_cast({text} AS DATE) END"


def timestamp_from_text(text: str) -> str:
    """Parse yyyy-MM-dd (as midnight) or yyyy-MM-dd HH:mm:ss into a TIMESTAMP_NTZ."""
    pattern = rf"r'^{_DATE_PATTERN}( {_TIME_PATTERN})?\z'"
    return (
        f"CASE WHEN {text} RLIKE {pattern} THEN try_cast({text} AS TIMESTAMP_NTZ) END"
    )


def date_from_int(number: str) -> str:
    """Convert an eight-digit yyyymmdd integer to a date, or null if it is invalid.

    This runs three times per order line. Validating the digits arithmetically is several times
    faster than parsing them, and avoids throwing exceptions on invalid values.
    """
    year = f"{number} div 10000"
    month = f"{number} div 100 % 100"
    day = f"{number} % 100"
    has_eight_digits = f"{number} >= 10000000 AND {number} <= 99999999"
    day_in_range = f"({number} - 1L) % 100 < get({_MAX_DAYS_BY_MONTH}, {month})"
    # 29 February requires a year divisible by 4, or by 400 for century years.
    leap_cycle = f"if({number} % 1000000 = 229, 4000000, 40000)"
    leap_day_valid = f"({number} % 10000 != 229 OR {number} % {leap_cycle} = 229)"
    is_valid = f"{has_eight_digits} AND {day_in_range} AND {leap_day_valid}"
    return f"if({is_valid}, make_date({year}, {month}, {day}), NULL)"


def month_start(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date_expr}, 'month')"


def year_start(date_expr: str) -> str:
    """Truncate a date to 1 January of its year."""
    return f"trunc({date_expr}, 'year')"


def month_label(date_expr: str) -> str:
    """Format a date as year and English month, such as 2023-Sep, regardless of locale."""
    return f"date_format({date_expr}, 'yyyy-MMM')"


def month_index(date_expr: str) -> str:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return f"(year({date_expr}) * 12 + month({date_expr}) - 1)"


def month_diff(start: str, end: str) -> str:
    """Count the month boundaries between two dates: 31 January to 1 February counts as one."""
    return f"({month_index(end)} - {month_index(start)})"


def year_diff(start: str, end: str) -> str:
    """Count the year boundaries between two dates, ignoring month and day."""
    return f"(year({end}) - year({start}))"
