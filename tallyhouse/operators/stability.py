"""Population stability index (PSI) for measuring drift in numeric distributions between two periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import named_columns
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.operators.reshaping import unpivot
from tallyhouse.sources.storage import create_small_df


def population_stability_index(
    df: DataFrame,
    columns: Sequence[str],
    baseline_condition: str,
    num_bins: int = 10,
    decimals: int = 6,
) -> DataFrame:
    """Return one row per column: `variable`, non-null counts `n_base` and `n_recent`, and `psi` (null if either is 0).

    `baseline_condition` is a SQL predicate selecting the baseline period. Values are rounded to `decimals` and
    binned at the baseline's exact quantiles. Boundary values fall in the lower bin, so ties share a bin. Each bin's
    count is smoothed by adding 0.5 per period. Bins are derived from the count of smaller baseline values, which
    avoids a boundary lookup.
    """
    rounded_exprs = {
        column: f"round(double({column}), {decimals})" for column in columns
    }
    values_df = unpivot(
        df, rounded_exprs, keep=[f"({baseline_condition}) IS TRUE AS is_base"]
    ).where("value IS NOT NULL")
    counts_df = values_df.groupBy("variable", "value").agg(
        *named_columns(base="count_if(is_base)", recent="count_if(NOT is_base)")
    )
    cumulative_df = with_running_totals(
        counts_df, ["base", "recent"], order=["value"], by=["variable"]
    )
    bin_number = f"least({num_bins} * (running_base - base) DIV greatest(total_base, 1), {num_bins - 1})"
    smoothed_share = "(sum({0}) + 0.5D) / (max(total_{0}) + 0.5D)".format
    binned_df = cumulative_df.groupBy(
        "variable",
        *named_columns(n_base="total_base", n_recent="total_recent", bin=bin_number),
    ).agg(*named_columns(was=smoothed_share("base"), now=smoothed_share("recent")))
    psi_df = binned_df.groupBy("variable", "n_base", "n_recent").agg(
        *named_columns(
            psi="if(least(n_base, n_recent) > 0, sum((now - was) * ln(now / was)), NULL)"
        )
    )
    variables_df = create_small_df(
        df.sparkSession, [(column,) for column in columns], "variable string"
    )
    return variables_df.join(psi_df, "variable", "left").fillna(
        0, ["n_base", "n_recent"]
    )
