"""Joins and group totals that stay even when one key holds a third of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import named_columns
from tallyhouse.session import get_shuffle_partitions

BROADCAST_BYTES = 16 << 20

# By default a Bloom filter has at most this many rows of two longs, however many keys it holds.
_BLOOM_FILTER_WORDS = 1 << 18

# The largest filter that may be broadcast. Empty words are left out, so few keys still give a small one.
LARGE_BLOOM_FILTER_WORDS = BROADCAST_BYTES // 16


def _with_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    return rows.withColumn(
        "_salt",
        F.pmod(
            F.xxhash64(*spread_by), F.lit(get_shuffle_partitions(rows.sparkSession))
        ),
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join with each key's `rows` spread over all tasks by the columns `spread_by`.

    A row of `table` is copied only to the tasks that hold its key. `how` is inner or a left kind.
    """
    salted = _with_salt(rows, spread_by)
    copies = salted.select(*on, "_salt").distinct().join(table, list(on))
    return salted.join(copies, [*on, "_salt"], how).drop("_salt")


def fits_broadcast(table: DataFrame) -> bool:
    """Measure `table`, and say whether it stays below `BROADCAST_BYTES`."""
    (size,) = table.agg(
        F.expr("coalesce(sum(octet_length(to_json(struct(*)))), 0)")
    ).first()
    return size < BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Measure `table`, and broadcast it if it is within `BROADCAST_BYTES`. Beyond that, use `salted_join`."""
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(on), how)
    return salted_join(rows, table, on, spread_by, how)


def sparse_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    """A `lookup_join` for a table that few rows match: the rows that `sift` rules out are never shuffled.

    `how` is 'inner', 'left_semi', 'left' or 'left_anti'. Both sides need equal key types.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(on), how)
    maybe, others = split_by_bloom_filter(rows, table, on)
    joined = salted_join(maybe, table, on, spread_by, how)
    return (
        joined
        if how in ("inner", "left_semi")
        else joined.unionByName(others, allowMissingColumns=True)
    )


def with_group_totals(
    rows: DataFrame,
    by: Sequence[str],
    spread_by: Sequence[str],
    **totals: tuple[str, str],
) -> DataFrame:
    """Add each row's group totals, like a window over `by` but without gathering a group in one task.

    A total is a pair of an aggregate function and an expression. `by` holds no nulls.
    """
    salted = _with_salt(rows, spread_by)
    aggregates = {
        name: f"{function}({value})" for name, (function, value) in totals.items()
    }
    groups = salted.groupBy(*by).agg(
        *named_columns(**aggregates, _salts="collect_set(_salt)")
    )
    return salted.join(
        groups.selectExpr(*by, *totals, "explode(_salts) AS _salt"), [*by, "_salt"]
    ).drop("_salt")


def split_by_bloom_filter(
    rows: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    words: int = _BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without a shuffle, into those whose key may be among `keys` and those whose key is not.

    It keeps wide rows out of a join that few of them would pass. The test is a Bloom filter of `words` longs,
    a power of two, so it lets more rows through beyond some millions of keys. Both sides need equal key types.
    """
    digest = f"xxhash64({', '.join(on)})"
    word = f"{digest} & {words - 1}"
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright({digest}, {shift}) & 63))" for shift in (32, 48)
    )
    bloom = keys.groupBy(*named_columns(_word=word)).agg(
        *named_columns(_bits=f"bit_or({bits})")
    )
    passes = F.expr(f"_word = {word} AND ~_bits & ({bits}) = 0")
    return rows.join(F.broadcast(bloom), passes, "left_semi"), rows.join(
        F.broadcast(bloom), passes, "left_anti"
    )
