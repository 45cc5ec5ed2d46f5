"""Date arithmetic that avoids timestamp conversion, so results are independent of time zone and locale."""

from __future__ import annotations


def date_key(date_expr: str) -> str:
    """Convert a date to an integer yyyymmdd date key."""
    return f"(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}))"


def year_from_key(key: str) -> str:
    """Extract the year from a yyyymmdd date key."""
    return f"CAST({key} DIV 10000 AS int)"


def month_from_key(key: str) -> str:
    """Extract the month (1-12) from a yyyymmdd date key."""
    return f"CAST({key} DIV 100 % 100 AS int)"


def year_month(date_expr: str) -> str:
    """Format a date as 'yyyy-mm'."""
    return f"left(CAST({date_expr} AS string), 7)"


def month_index(date_expr: str) -> str:
    """Convert a date to the number of months since year 0, for computing month differences."""
    return f"(year({date_expr}) * 12 + month({date_expr}) - 1)"


def month_index_from_key(key: str) -> str:
    """Return the `month_index` of a yyyymmdd date key."""
    return f"({year_from_key(key)} * 12 + {month_from_key(key)} - 1)"


def month_end(index: str) -> str:
    """Return the last day of the month with the given `month_index`."""
    return f"last_day(make_date(CAST({index} DIV 12 AS int), {index} % 12 + 1, 1))"


def elapsed_units(start: str, end: str, days_per_unit: float) -> str:
    """Return the difference between two dates in units of `days_per_unit` days, truncated toward zero."""
    return f"CAST(datediff({end}, {start}) / {days_per_unit}D AS int)"
