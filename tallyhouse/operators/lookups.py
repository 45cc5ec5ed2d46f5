"""Check foreign keys against a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import fits_broadcast, sparse_join
from tallyhouse.sources.storage import materialize


def mark_known(
    rows: DataFrame, column: str, keys: DataFrame, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Add `known_<column>`: true if the row's value exists in `keys`, otherwise null. `keys` must be unique.

    If a skewed value may have too many rows for one task, pass columns that distinguish those rows as `spread_by`.
    The keys are then broadcast if they fit, or else the values missing from them. If neither fits,
    only the rows that may have a missing key are shuffled, in a salted join.
    """
    lookup_df = keys.selectExpr(column, f"true AS known_{column}")
    if not spread_by:
        return rows.join(lookup_df, column, "left")
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), column, "left")
    joined_df = sparse_join(
        rows,
        _find_missing_or_duplicate_keys(rows, column, keys),
        [column],
        spread_by,
        "left",
    )
    known_expr = f"if({column} IS NULL OR _lacking, NULL, true) AS known_{column}"
    return joined_df.selectExpr("*", known_expr).drop("_lacking")


def keep_known(
    rows: DataFrame, column: str, keys: DataFrame, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that `mark_known` marks true. Spark can bound the size of a semi join, unlike an outer join."""
    return _filter_by_existing_key(
        rows, column, keys.select(column), spread_by
    ).selectExpr("*", f"true AS known_{column}")


def _filter_by_existing_key(
    rows: DataFrame, column: str, keys: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    if not spread_by:
        return rows.join(keys, column, "left_semi")
    if fits_broadcast(keys):
        return rows.join(F.broadcast(keys), column, "left_semi")
    missing_keys_df = (
        _find_missing_or_duplicate_keys(rows, column, keys)
        .where("_lacking")
        .select(column)
    )
    return sparse_join(
        rows.where(f"{column} IS NOT NULL"),
        missing_keys_df,
        [column],
        spread_by,
        "left_anti",
    )


def _find_missing_or_duplicate_keys(
    rows: DataFrame, column: str, keys: DataFrame
) -> DataFrame:
    """Return the values in `rows` that are missing from `keys` (once, flagged `_lacking`) or duplicated in it (once per copy)."""
    key_counts_df = (
        rows.select(column)
        .distinct()
        .join(keys.groupBy(column).count(), column, "left")
    )
    explode_expr = (
        "explode(array_repeat(count IS NULL, int(coalesce(count, 1)))) AS _lacking"
    )
    return materialize(
        key_counts_df.where("count IS DISTINCT FROM 1").selectExpr(column, explode_expr)
    )
