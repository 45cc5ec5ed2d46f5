"""Independent DuckDB reference queries for validating job output on small datasets.

Each query lives in a `sql` directory next to the code it checks, and can reference the raw tables or any
other query by file name. The queries favour readability over scalability.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_WHITESPACE_PATTERN = r"[\s\v\x{85}\p{Z}]"
_TRIM_SQL = rf"regexp_replace(coalesce(@, ''), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"
_PARSE_NUMBER_SQL = (
    rf"CASE WHEN regexp_full_match({_TRIM_SQL}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    f" AND abs(TRY_CAST({_TRIM_SQL} AS DOUBLE)) < 1e15 THEN TRY_CAST({_TRIM_SQL} AS DOUBLE) END"
)

# Macros for parsing raw columns; @ is the placeholder for the column name.
_SQL_MACROS = {
    "as_text": "coalesce(@, '')",
    "as_trimmed": _TRIM_SQL,
    "as_number": _PARSE_NUMBER_SQL,
    "as_whole": f"trunc({_PARSE_NUMBER_SQL})::BIGINT",
    "as_date": rf"try_strptime('19' || regexp_extract({_TRIM_SQL}, '^\d{{6}}'), '%Y%m%d')::DATE",
}


@cache
def statements() -> dict[str, str]:
    """Load all reference queries, keyed by name, with macros expanded."""
    macro_pattern = re.compile(rf"\b({'|'.join(_SQL_MACROS)})\((\w+)\)")
    return {
        path.stem: macro_pattern.sub(
            lambda m: _SQL_MACROS[m[1]].replace("@", m[2]),
            path.read_text(encoding="utf-8"),
        )
        for path in Path(__file__).parent.rglob("sql/*.sql")
    }


def resolve_dependencies(sql: str) -> list[str]:
    """Return the names of the queries that `sql` depends on, directly or transitively, in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)
        if name in statements()
    ]
    return list(
        dict.fromkeys(
            n
            for name in dict.fromkeys(direct_deps)
            for n in [*resolve_dependencies(statements()[name]), name]
        )
    )


def inline_dependencies(sql: str) -> str:
    """Inline the dependencies of `sql` as CTEs so that it requires only the raw tables."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{statements()[name]})"
        for name in resolve_dependencies(sql)
    ]
    return (
        "WITH " + ",\n".join([*ctes, f"result AS (\n{sql})"]) + "\nSELECT * FROM result"
    )


def build_cross_check_sql(name: str) -> str:
    """Return the named reference query, ready to run against the raw tables."""
    return inline_dependencies(statements()[name])
