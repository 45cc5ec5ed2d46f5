"""Declarative data quality checks that count checked and failed rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import named_columns

Name = TypeVar("Name")


class Check(NamedTuple):
    """SQL aggregate expressions that count a table's failed and checked rows."""

    failed: str
    checked: str = "count(*)"


class CheckResult(NamedTuple):
    """The checked and failed row counts of a check."""

    checked: int
    failed: int


class ConstraintViolation(RuntimeError):
    """Raised when a stored table violates a constraint that its build should guarantee."""


def check_no_rows_where(condition: str) -> Check:
    """Build a check that counts rows matching `condition` as failures."""
    return Check(f"count_if({condition})")


def check_unique(*key: str) -> Check:
    """Build a check that counts rows beyond the first for each key as failures."""
    return Check(f"count(*) - count(DISTINCT {', '.join(key)})")


def run_checks(df: DataFrame, checks: Mapping[Name, Check]) -> dict[Name, CheckResult]:
    """Evaluate all checks on a table in a single aggregation, collecting only one row."""
    count_exprs = {
        f"_{i}": f"array({check.checked}, {check.failed})"
        for i, check in enumerate(checks.values())
    }
    (row,) = df.agg(*named_columns(**count_exprs)).collect()
    return {
        name: CheckResult(checked or 0, failed or 0)
        for name, (checked, failed) in zip(checks, row, strict=True)
    }


def enforce_constraints(
    table_name: str, df: DataFrame, key: Sequence[str], conditions: Sequence[str] = ()
) -> CheckResult:
    """Raise unless the key is unique and every row meets the conditions; return the uniqueness check result."""
    all_conditions = " AND ".join(["true", *conditions])
    results = run_checks(
        df,
        {
            "key": check_unique(*key),
            "conditions": check_no_rows_where(f"NOT ({all_conditions})"),
        },
    )
    if results["conditions"].failed:
        condition_results = run_checks(
            df,
            {
                condition: check_no_rows_where(f"NOT ({condition})")
                for condition in conditions
            },
        )
        violations = {
            condition: result.failed
            for condition, result in condition_results.items()
            if result.failed
        }
        raise ConstraintViolation(
            f"rows of {table_name} break its constraints: {violations}"
        )
    if results["key"].failed:
        raise ConstraintViolation(
            f"{results['key'].failed} rows of {table_name} lack or repeat the key {', '.join(key)}"
        )
    return results["key"]
