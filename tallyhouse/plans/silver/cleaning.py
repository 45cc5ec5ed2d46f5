"""Declarative specs for transforming a raw table into a silver table, quarantine rows and fix log entries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import literal, named_columns, translate
from tallyhouse.functions.parsing import parse_double, parse_doubles, sanitize_number
from tallyhouse.operators.lookups import keep_known, mark_known
from tallyhouse.operators.screening import (
    DuplicateKeys,
    ScreeningRule,
    filter_valid_rows,
    mark_rejected,
)
from tallyhouse.plans.tables import Tables
from tallyhouse.sources.registry import RawTable

ACCEPTED = "rule_id IS NULL"
REJECTED = "rule_id IS NOT NULL"
ALL_ROWS = "true"

# Above this limit, numeric columns are parsed in a loop. Inlining generates a method too large for the JVM to compile.
_MAX_INLINE_NUMBERS = 4

QUARANTINE_SCHEMA = "source string, tbl string, row_key bigint, row_ref string, rule_id string, detail string, payload string"


class Field(NamedTuple):
    """A silver column definition: its type, SQL expression and constraints.

    In `value`, `raw_x` is source column x with null strings replaced by '', and `number_x` is
    that column parsed as a number. Numbers cast to an integer type are truncated toward zero.
    """

    name: str
    type: str
    value: str
    nullable: bool = False
    check: str | None = None


class Fix(NamedTuple):
    """A correction applied during cleaning, counted once per true condition in `cases` on rows matching `among`."""

    fix_id: str
    description: str
    cases: Sequence[str] = (ALL_ROWS,)
    among: str = ACCEPTED

    @property
    def count_in_row(self) -> str:
        """SQL expression for the number of times the fix applies to a validated row."""
        return " + ".join(
            f"if(({self.among}) AND ({condition}), 1, 0)" for condition in self.cases
        )


def build_constraints(fields: Sequence[Field]) -> list[str]:
    """Return the fields' NOT NULL and CHECK constraints as SQL predicates that never evaluate to null."""
    not_null_checks = [
        f"{column.name} IS NOT NULL" for column in fields if not column.nullable
    ]
    return not_null_checks + [
        f"({column.name} {column.check}) IS NOT FALSE"
        for column in fields
        if column.check
    ]


def satisfies_constraints(fields: Sequence[Field], *extra_conditions: str) -> str:
    """Return a SQL predicate that requires all field constraints and `extra_conditions` to hold."""
    return " AND ".join([*build_constraints(fields), *extra_conditions])


def _parse_numeric_columns(
    raw_df: DataFrame, columns: Sequence[str], passthrough_exprs: Sequence[str]
) -> DataFrame:
    if len(columns) > _MAX_INLINE_NUMBERS:
        parse_exprs = [
            f"transform({parse_doubles(columns)}, n -> {sanitize_number('n')}) AS numbers"
        ]
        number_exprs = [
            f"numbers[{index}] AS number_{column}"
            for index, column in enumerate(columns)
        ]
    else:
        parse_exprs = [
            f"{parse_double(column)} AS numeral_{column}" for column in columns
        ]
        number_exprs = [
            f"{sanitize_number(f'numeral_{column}')} AS number_{column}"
            for column in columns
        ]
    return (raw_df.selectExpr("*", *parse_exprs) if parse_exprs else raw_df).selectExpr(
        *passthrough_exprs, *number_exprs
    )


@dataclass(frozen=True)
class CleaningSpec:
    """The cleaning specification for one silver table. The first field is the primary key.

    `numbers` lists the raw columns to parse as numbers. `parents` maps each foreign key to the silver
    table it references, and exposes a `known_<column>` flag to the rules. `for_rules` lists helper
    fields used by the rules but excluded from the output. `spread_by` lists the salt columns for parent
    lookups on skewed tables, where one parent key may have more rows than a single task can handle.
    """

    name: str
    raw: RawTable
    fields: Sequence[Field]
    rules: Sequence[ScreeningRule]
    numbers: Sequence[str] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    for_rules: Sequence[Field] = ()
    fixes: Sequence[Fix] = ()
    spread_by: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """The names of the silver columns."""
        return [column.name for column in self.fields]

    @property
    def schema(self) -> str:
        """The silver schema as a DDL string."""
        return ", ".join(f"{column.name} {column.type}" for column in self.fields)

    @property
    def key(self) -> str:
        """The primary key column of the silver table."""
        return self.fields[0].name

    @property
    def raw_row(self) -> str:
        """SQL expression for a struct of a validated row's raw values."""
        return f"struct({', '.join(f'raw_{column} AS {column}' for column in self.raw.columns)})"

    def typed(
        self, raw_df: DataFrame, evidence: bool = True, carried: Sequence[str] = ()
    ) -> DataFrame:
        """Convert raw batch or streaming rows to typed silver columns.

        The `carried` columns are passed through. If `evidence` is true, the raw values are included too.
        """
        raw_exprs = {
            f"raw_{c}": c if self.raw.is_id(c) else f"coalesce({c}, '')"
            for c in self.raw.columns
        }
        passthrough_exprs = [
            *(f"{expr} AS {name}" for name, expr in raw_exprs.items()),
            *carried,
        ]
        parsed_df = _parse_numeric_columns(raw_df, self.numbers, passthrough_exprs)
        cast_exprs = (
            f"try_cast({f.value} AS {f.type}) AS {f.name}"
            for f in (*self.fields, *self.for_rules)
        )
        return parsed_df.selectExpr(
            *cast_exprs, *(raw_exprs if evidence else ()), *carried
        )

    def accept(
        self,
        raw_df: DataFrame,
        tables: Tables | Mapping[str, DataFrame],
        wide: bool = False,
        repeats: DuplicateKeys | None = None,
    ) -> DataFrame:
        """Return only the accepted silver rows. This is the fast path when rejected rows are not needed.

        Set `wide` when too many columns are read downstream to shuffle them all. Pass precomputed
        duplicate keys as `repeats` to save a scan. Neither option changes the result.
        """
        df = self.typed(raw_df, evidence=False)
        for foreign_key, parent in self.parents.items():
            df = keep_known(df, foreign_key, tables[parent], self.spread_by)
        return filter_valid_rows(df, self.rules, wide, repeats).selectExpr(
            *self.columns
        )

    def screen(
        self,
        raw_df: DataFrame,
        tables: Tables | Mapping[str, DataFrame],
        repeats: DuplicateKeys | None = None,
    ) -> DataFrame:
        """Return all typed rows with the rejecting `rule_id`, or null if accepted. See `accept` for `repeats`."""
        df = self.typed(raw_df)
        for foreign_key, parent in self.parents.items():
            df = mark_known(df, foreign_key, tables[parent], self.spread_by)
        return self.with_evidence(mark_rejected(df, self.rules, repeats))

    def with_evidence(self, validated_df: DataFrame) -> DataFrame:
        """Add `row_key` and, for rejected rows, the full raw row as a JSON `payload`."""
        payload_expr = f"if({REJECTED}, to_json({self.raw_row}), NULL)"
        return validated_df.select(
            "*", *named_columns(row_key=f"raw_{self.raw.key}", payload=payload_expr)
        )

    def quarantine(self, validated_df: DataFrame) -> DataFrame:
        """Return the rejected rows in the quarantine schema."""
        return validated_df.where(REJECTED).select(
            *named_columns(
                source=literal(self.raw.source.name),
                tbl=literal(self.raw.name),
                row_key="row_key",
                row_ref=f"CAST({self.key} AS string)",
                rule_id="rule_id",
                detail=translate(
                    "rule_id", {rule.rule_id: rule.reason for rule in self.rules}
                ),
                payload="payload",
            )
        )
