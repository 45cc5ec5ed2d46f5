"""SQL expressions for ratios, percentages and monetary amounts. Division by zero always returns null."""

from __future__ import annotations


def ratio(numerator: str, denominator: str) -> str:
    """Divide `numerator` by `denominator`, returning a double."""
    return f"try_divide(CAST({numerator} AS double), {denominator})"


def percent(part: str, total: str) -> str:
    """Return `part` as a percentage of `total`."""
    return ratio(f"100D * ({part})", total)


def percent_where(condition: str) -> str:
    """Return the percentage of a group's rows that match the condition."""
    return percent(f"count_if({condition})", "count(*)")


def sum_where(value: str, condition: str) -> str:
    """Sum `value` over a group's rows that match the condition, returning 0 if none match."""
    return f"sum(if({condition}, {value}, 0))"


def share_where(value: str, condition: str) -> str:
    """Return the percentage of a group's total `value` contributed by rows that match the condition."""
    return percent(sum_where(f"double({value})", condition), f"sum(double({value}))")


def mean_where(value: str, condition: str) -> str:
    """Average `value` over a group's rows that match the condition, returning null if none match."""
    return f"avg({value}) FILTER (WHERE {condition})"


def value_where(value: str, condition: str) -> str:
    """Return `value` from the single row in a group that matches the condition, or null if there is none."""
    return f"max({value}) FILTER (WHERE {condition})"


def percent_of_total(agg_expr: str) -> str:
    """Return a group's aggregate as a percentage of the total across all groups.

    The unpartitioned window moves one row per group to a single task, so use it only for a fixed set of groups.
    """
    return percent(agg_expr, f"sum({agg_expr}) OVER ()")


def sum_in_millions(amount: str) -> str:
    """Sum `amount` over a group and express the result in millions."""
    return f"sum(CAST({amount} AS double)) / 1e6"


def clip_at_zero(amount: str) -> str:
    """Clip negative amounts to 0. Unlike `greatest`, this preserves nulls."""
    return f"if({amount} < 0, 0D, {amount})"


def to_cents(amount: str) -> str:
    """Convert an amount to integer cents, rounding half to even."""
    return f"CAST(rint({amount} * 100) AS bigint)"


def equal_in_cents(left: str, right: str) -> str:
    """Compare two amounts for null-safe equality after rounding to cents."""
    return f"rint({left} * 100) <=> rint({right} * 100)"


def round_half_up(value: str, decimals: int = 0) -> str:
    """Round half away from zero, including values just short of a tie due to floating-point error."""
    return f"round(round({value}, {decimals + 7}), {decimals})"
