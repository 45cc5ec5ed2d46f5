"""General-purpose SQL expression helpers: literals, aliases, flags and lookups."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

LiteralValue = str | int | float | date


def literal(value: LiteralValue) -> str:
    """Format `value` as a SQL literal. Floats become doubles, not decimals."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return f"{float(value)!r}D" if isinstance(value, float) else str(value)


def named_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for use in `select`, `groupBy` and `agg`."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def flag(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def is_in(value: str, choices: Iterable[LiteralValue]) -> str:
    """Build an IN predicate that tests `value` against `choices`."""
    return f"{value} IN ({', '.join(map(literal, choices))})"


def all_not_null(*columns: str) -> str:
    """Build a predicate that is true when all columns are non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def case_when(
    cases: Mapping[str, LiteralValue], otherwise: LiteralValue | None = None
) -> str:
    """Build a CASE expression that returns the result of the first true condition, or `otherwise`."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(result)}"
        for condition, result in cases.items()
    )
    else_clause = "" if otherwise is None else f" ELSE {literal(otherwise)}"
    return f"CASE {when_clauses}{else_clause} END"


def translate(
    code: str,
    mapping: Mapping[LiteralValue, LiteralValue],
    otherwise: LiteralValue | None = None,
) -> str:
    """Look up `code` in `mapping` by exact match, falling back to `otherwise` for unmapped codes."""
    entries = ", ".join(
        f"{literal(key)}, {literal(value)}" for key, value in mapping.items()
    )
    lookup = f"try_element_at(map({entries}), {code})"
    return lookup if otherwise is None else f"coalesce({lookup}, {literal(otherwise)})"


def evaluate_once(expr: str) -> str:
    """Evaluate an expensive expression once per row. Use only as a top-level column in a `select`.

    Predicate pushdown would otherwise inline the expression, and any upstream parsing, into every downstream
    filter that references the column. Catalyst cannot push those filters through a generator.
    """
    return f"explode(array({expr}))"


def bind_variable(name: str, value: str, body: str) -> str:
    """Evaluate `body` with `name` bound to `value`. The value is computed once, even if a lambda references it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def array_literal(values: Iterable[int | float], element_type: str = "bigint") -> str:
    """Build a numeric array from one JSON literal, which parses much faster than a long `array(...)` call."""
    return f"from_json('{json.dumps(list(values))}', 'array<{element_type}>')"


def bucket_index(key: str, boundaries: Sequence[int]) -> str:
    """Count the ascending `boundaries` at or below column `key` using binary search. A null key returns 0."""
    steps = array_literal(
        (1 << power for power in reversed(range(len(boundaries).bit_length()))), "int"
    )
    probe = f"get({array_literal(boundaries)}, passed + step - 1) <= {key}"
    return (
        f"aggregate({steps}, 0, (passed, step) -> if({probe}, passed + step, passed))"
    )
