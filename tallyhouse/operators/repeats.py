"""Duplicate detection and deduplication that scale to heavily duplicated keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import named_columns, evaluate_once
from tallyhouse.operators.skew import (
    LARGE_BLOOM_FILTER_WORDS,
    fits_broadcast,
    split_by_bloom_filter,
)
from tallyhouse.sources.storage import materialize


def first_copies(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by `key`, keeping the first row according to the SQL ordering `order`.

    Spark plans this filter as a window group limit on both sides of the shuffle, so each task emits
    one row per key and a heavily duplicated key does not cause skew.
    """
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order})"
    )
    return rows.withColumn("_copy", row_number).where("_copy = 1").drop("_copy")


def prefilter_duplicates(
    rows: DataFrame, key: Sequence[str], reference_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into candidate duplicates and rows with a unique key, shuffling only the keys.

    `reference_df` must contain every key at least as often as `rows` does. For a composite key, only its
    digest is shuffled, so rows with colliding digests are also treated as candidates.
    """
    return prefilter_by_digest(rows, find_duplicate_digests(reference_df, key), key)


def find_duplicate_digests(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a materialized DataFrame of the key digests that occur more than once."""
    return materialize(
        _with_digest(rows, key)
        .groupBy("_digest")
        .count()
        .where("count > 1")
        .select("_digest")
    )


def prefilter_by_digest(
    rows: DataFrame, digests_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without a shuffle, into those whose key digest may be in `digests_df` and the rest."""
    candidates_df, unmatched_df = split_by_bloom_filter(
        _with_digest(rows, key), digests_df, ["_digest"], LARGE_BLOOM_FILTER_WORDS
    )
    return candidates_df.drop("_digest"), unmatched_df.drop("_digest")


def flag_duplicates(
    rows: DataFrame,
    key: Sequence[str],
    arrival: str,
    among: str = "true",
    digests_df: DataFrame | None = None,
) -> DataFrame:
    """Add `is_repeat`: among the rows matching `among`, true for all but the earliest `arrival` of each key.

    Keys are counted with map-side aggregation and only the duplicated ones are joined back, once for each
    of the 64 salts that their rows use. These keys are materialized first, and broadcast if they fit.
    Otherwise only the rows that may match them are shuffled. Pass the `find_duplicate_digests` result for
    these rows, or a superset, as `digests_df` to count the keys without shuffling rows whose key is unique.
    """
    salted_df = rows.select(
        "*", *named_columns(_salt=f"int(pmod(xxhash64({arrival}), 64))")
    )
    prefiltered_df = (
        salted_df
        if digests_df is None
        else prefilter_by_digest(salted_df, digests_df, key)[0]
    )
    duplicate_keys_df = materialize(
        prefiltered_df.where(among)
        .groupBy(*key)
        .agg(
            *named_columns(
                _first_arrival=f"min({arrival})",
                _copies="count(*)",
                _salts="bit_or(shiftleft(1L, _salt))",
            )
        )
        .where("_copies > 1")
        .selectExpr("*", "explode(sequence(0, 63)) AS _salt")
        .where("bit_get(_salts, _salt) = 1")
        .drop("_copies", "_salts")
    )
    flag_expr = f"(({among}) AND {arrival} > _first_arrival) IS TRUE AS is_repeat"
    if fits_broadcast(duplicate_keys_df):
        return salted_df.join(
            F.broadcast(duplicate_keys_df), [*key, "_salt"], "left"
        ).selectExpr(*rows.columns, flag_expr)
    candidates_df, unmatched_df = prefilter_by_digest(
        salted_df, _with_digest(duplicate_keys_df, key), key
    )
    flagged_df = candidates_df.join(
        duplicate_keys_df, [*key, "_salt"], "left"
    ).selectExpr(*rows.columns, flag_expr)
    return flagged_df.union(
        unmatched_df.selectExpr(*rows.columns, "false AS is_repeat")
    )


def _with_digest(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add `_digest`: the hash of a composite key, or the value itself for a single-column key."""
    # Without evaluate_once, Catalyst would inline each key column's parsing expression into the filter.
    return rows.select(
        "*",
        *named_columns(
            _digest=(
                key[0]
                if len(key) == 1
                else evaluate_once(f"xxhash64({', '.join(key)})")
            )
        ),
    )
