"""Row validation rules, applied in order so that each sees only the rows that passed the earlier ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import literal, evaluate_once
from tallyhouse.operators.repeats import (
    first_copies,
    flag_duplicates,
    find_duplicate_digests,
    prefilter_by_digest,
)

# Maps each rule id to the key digests that are duplicated in the unfiltered input.
DuplicateKeys = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Require:
    """Rejects the rows for which `condition` is false or null."""

    rule_id: str
    reason: str
    condition: str

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows that pass this rule."""
        return (
            rows.selectExpr("*", f"{evaluate_once(self.condition)} AS _passes")
            .where("_passes")
            .drop("_passes")
        )

    def mark(self, rows: DataFrame) -> DataFrame:
        """Return all rows, setting `rule_id` where this rule is the first to reject the row."""
        rule_id_expr = (
            f"coalesce(rule_id, if({self.condition}, NULL, {literal(self.rule_id)}))"
        )
        return rows.withColumn("rule_id", F.expr(evaluate_once(rule_id_expr)))


@dataclass(frozen=True)
class Deduplicate:
    """Rejects duplicates by `key`, keeping the row with the lowest `arrival`.

    Set `is_id` if the key can be read without parsing the rest of the row. Ids are then counted up front by
    `find_duplicate_keys`, and only rows whose id may be in `repeated` are compared. A composite key is also
    counted up front, using its digest because the key may be as wide as the row.
    """

    rule_id: str
    reason: str
    key: Sequence[str]
    arrival: str
    is_id: bool = False

    @property
    def counts_first(self) -> bool:
        """Whether it is worth counting the keys before comparing the rows."""
        return self.is_id or len(self.key) > 1

    def keep(self, rows: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
        """Return the rows that pass this rule."""
        if repeated is None:
            return first_copies(rows, self.key, self.arrival)
        candidates_df, unique_df = prefilter_by_digest(rows, repeated, self.key)
        return first_copies(candidates_df, self.key, self.arrival).unionByName(
            unique_df
        )

    def mark(self, rows: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
        """Return all rows, setting `rule_id` where this rule is the first to reject the row."""
        flagged_df = flag_duplicates(
            rows, self.key, self.arrival, "rule_id IS NULL", repeated
        )
        rule_id_expr = f"if(is_repeat, {literal(self.rule_id)}, rule_id)"
        return flagged_df.withColumn("rule_id", F.expr(rule_id_expr)).drop("is_repeat")


ScreeningRule = Require | Deduplicate


def find_duplicate_keys(
    rows: DataFrame, rules: Sequence[ScreeningRule]
) -> DuplicateKeys:
    """Materialize the duplicate key digests of each `counts_first` rule, for reuse across validations of these rows."""
    dedup_rules = [
        rule for rule in rules if isinstance(rule, Deduplicate) and rule.counts_first
    ]
    return {
        rule.rule_id: find_duplicate_digests(rows, rule.key) for rule in dedup_rules
    }


def filter_valid_rows(
    rows: DataFrame,
    rules: Sequence[ScreeningRule],
    wide: bool = False,
    repeats: DuplicateKeys | None = None,
) -> DataFrame:
    """Return the rows that pass every rule. If `wide` is set, scan the keys first to avoid shuffling most rows.

    Pass a precomputed `find_duplicate_keys` result as `repeats` to use it in place of that scan.
    """
    if repeats is None:
        repeats = find_duplicate_keys(rows, rules) if wide else {}
    valid_df = rows
    for rule in rules:
        valid_df = (
            rule.keep(valid_df, repeats.get(rule.rule_id))
            if isinstance(rule, Deduplicate)
            else rule.keep(valid_df)
        )
    return valid_df


def mark_rejected(
    rows: DataFrame,
    rules: Sequence[ScreeningRule],
    repeats: DuplicateKeys | None = None,
) -> DataFrame:
    """Add `rule_id`: the first rule that rejects the row, or null if it passes every rule.

    Pass a precomputed `find_duplicate_keys` result as `repeats` to avoid recomputing it.
    """
    if repeats is None:
        repeats = find_duplicate_keys(rows, rules)
    marked_df = rows.selectExpr("*", "CAST(NULL AS string) AS rule_id")
    for rule in rules:
        marked_df = (
            rule.mark(marked_df, repeats.get(rule.rule_id))
            if isinstance(rule, Deduplicate)
            else rule.mark(marked_df)
        )
    return marked_df
