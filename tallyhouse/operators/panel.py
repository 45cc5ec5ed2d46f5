"""Fill in the missing periods of a sparse time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import named_columns


def fill_gaps(
    df: DataFrame,
    key: str,
    period: str,
    first_period: str,
    last_period: str,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return one row per `key` and integer `period`, from the key's first period through `last_period`.

    `df` must have at most one row per key and period, and none after `last_period`. The `first_period`
    column gives the key's first period and must be set on that period's row or an earlier one. Added
    rows are null, except that `carried` columns are forward-filled with their latest non-null value,
    even one from before the first period.

    Each input row is exploded into the periods up to the next row. This avoids both a calendar join
    and an as-of join, and each key's window holds at most one row per period.
    """
    key_window = f"PARTITION BY {key} ORDER BY {period}"
    ranges_df = df.select(
        "*",
        *named_columns(
            _from=f"greatest({period}, coalesce(max({first_period}) OVER ({key_window}), {last_period} + 1))",
            _until=f"coalesce(lead({period}) OVER ({key_window}) - 1, {last_period})",
            **{
                f"_carried_{column}": f"last({column}, true) OVER ({key_window})"
                for column in carried
            },
        ),
    )
    exploded_df = ranges_df.where("_from <= _until").selectExpr(
        "*", "explode(sequence(_from, _until, 1)) AS _period"
    )
    value_exprs = {
        column: (
            f"_carried_{column}"
            if column in carried
            else f"if(_period = {period}, {column}, NULL)"
        )
        for column in df.columns
        if column not in (key, period, first_period)
    }
    return exploded_df.select(key, *named_columns(**{period: "_period"}, **value_exprs))
